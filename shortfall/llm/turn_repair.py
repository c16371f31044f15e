"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn, or nothing at all. A turn may be kept, given the other role,
deleted, or a turn without text inserted. Blank and repeated turns must go, and
keeping a text that breaks off has its price.

The edits of a conversation are paths through a lattice: its columns lie between
the turns, and a column has one node for each state of the grammar. An auction
finds the shortest ones. A path grows from its origin along the cheapest arc; where
its end is priced below all ways on, the end's price rises and the path shrinks by
a node. Once the path arrives, the prices are distances, and an arc lies on a
shortest path exactly if its cost is the difference of its ends' prices. Of these
tight arcs, the trace takes the one whose edit comes first in the alphabet.

Conversations are dealt out whole and streamed, first from the last turn to the
first. The auction runs on blocks of ``BLOCK`` turns, with the prices of the block
behind as the costs of leaving, so it is exact at any length while memory
holds one block. The way back from the first turn then reads off the edits.

A null role or text counts as empty. A null turn number comes first. Turns with
one number are taken in the order of role and text. Repeated rows are repeated turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shortfall.llm.batches import map_batches

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: What it costs more to keep a text that breaks off.
TRUNCATED_COST = 3
BLOCK = 32

#: States of the grammar, by what came last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_STATES = range(4)
_STATE_OF_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_FOLLOWS = {NOTHING: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: The role that an inserted or changed turn gets in each state.
_NEXT = {state: follows[-1] for state, follows in _FOLLOWS.items()}
_ROLE = {USER: "user", ASSISTANT: "assistant"}

# A turn as the lattice sees it: the state its role leads to (0 if none), and what is wrong with it.
_MUST_GO, _TRUNCATED, _END = 4, 8, 16

_SPACES = " \t\n\x0b\x0c\r"
_TURN_SCHEMA = "conv_id long, turn long, role string, text string, fault string, plan string"
EDIT_SCHEMA = "conv_id long, position long, edit string, role string, text string, turn long, old_role string, fault string"
REPORT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)


def _turn_code(role: str, fault: str | None) -> int:
    wrong = {None: 0, "truncated": _TRUNCATED}.get(fault, _MUST_GO)
    return _STATE_OF_INITIAL.get(role[:1], 0) | wrong


def _arcs(code: int, column: int) -> Iterator[tuple[int, str, int, int]]:
    """``tail, edit, cost, head`` for all edits between two columns, and insertions within the first."""
    for state in _STATES:
        node, beyond = 4 * column + state, 4 * column + 4
        yield node, INSERT, COSTS[INSERT], 4 * column + _NEXT[state]
        if code == _END:
            if state in (NOTHING, ASSISTANT):
                yield node, "", 0, beyond + state
            continue
        yield node, DELETE, COSTS[DELETE], beyond + state
        if not code & _MUST_GO:
            more = TRUNCATED_COST if code & _TRUNCATED else 0
            yield node, REROLE, COSTS[REROLE] + more, beyond + _NEXT[state]
            if code & 3 in _FOLLOWS[state]:
                yield node, KEEP, COSTS[KEEP] + more, beyond + (code & 3)


def _bid(arcs: list[list[tuple[str, int, int]]], prices: list[int], origin: int) -> None:
    """Raise ``prices`` until a path of tight arcs leads from ``origin`` to the last node."""
    path = [origin]
    while path[-1] != len(arcs) - 1:
        end = path[-1]
        offer, head = min((cost + prices[head], head) for _, cost, head in arcs[end])
        if prices[end] < offer:
            prices[end] = offer
            if len(path) > 1:
                path.pop()
        else:
            path.append(head)


@lru_cache(1 << 16)
def solve(codes: bytes, leaving: tuple[int, ...]) -> tuple[tuple[int, ...], list[list[tuple[str, int]]]]:
    """Cheapest edits of a block of turns.

    ``leaving`` has the cost of all that follows the block, by state. Returns the
    same for the block's start, and for each turn and state the edits up to and
    including that turn, with the state after it.
    """
    last = 4 * len(codes) + 4
    arcs: list[list[tuple[str, int, int]]] = [[] for _ in range(last + 1)]
    for column, code in enumerate(codes):
        for tail, edit, cost, head in _arcs(code, column):
            arcs[tail].append((edit, cost, head))
    for state in _STATES:
        arcs[last - 4 + state].append(("", leaving[state], last))
    prices = [min(leaving)] * last + [0]
    for origin in _STATES:
        _bid(arcs, prices, origin)

    # Arcs elsewhere can be tight too, so only those are followed from which tight arcs lead to the end.
    best: dict[int, tuple[str, int]] = {last: ("", last)}
    for column in range(len(codes), -1, -1):
        nodes = range(4 * column, 4 * column + 4)
        for _ in nodes:  # insertions stay within the column, so its nodes may depend on each other
            for node in nodes:
                ways = [(edit, head) for edit, cost, head in arcs[node] if head in best and prices[node] == cost + prices[head]]
                if ways:
                    best[node] = min(ways)
    plans = []
    for column in range(len(codes)):
        plan = []
        for node in range(4 * column, 4 * column + 4):
            edits = ""
            while node in best and node < 4 * column + 4:
                edit, node = best[node]
                edits += edit
            plan.append((edits, node % 4))
        plans.append(plan)
    return tuple(prices[:4]), plans


_CLOSING_COSTS, (_CLOSING,) = solve(bytes([_END]), (0, 0, 0, 0))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 1000)):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _arrow(names: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in names.split(", "))])


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to turns, last one first, what to do with each in every state."""

    def planned() -> Iterator[tuple]:
        for _, turns in groupby(_rows(batches), key=lambda r: r[0]):
            leaving = _CLOSING_COSTS
            while block := list(islice(turns, BLOCK)):
                codes = bytes(_turn_code(role, fault) for _, _, role, _, fault in reversed(block))
                least = min(leaving)
                leaving, plans = solve(codes, tuple(cost - least for cost in leaving))
                for turn, plan in zip(block, reversed(plans)):
                    yield *turn, ",".join(f"{edits}{state}" for edits, state in plan)

    return _batches(planned(), _arrow(_TURN_SCHEMA))


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of conversations whose turns come in order, with their plans."""

    def edited() -> Iterator[tuple]:
        for conversation, turns in groupby(_rows(batches), key=lambda r: r[0]):
            state, position = NOTHING, 0

            def step(edit: str, role: str = "", text: str = "", turn: int | None = None, fault: str | None = None) -> tuple:
                nonlocal state, position
                old = None if edit == INSERT else role
                if edit in (INSERT, REROLE):
                    state = _NEXT[state]
                    role = _ROLE[state]
                elif edit == KEEP:
                    state = _STATE_OF_INITIAL[role[:1]]
                position += 1
                return conversation, position, edit, role, text, turn, old, fault

            for _, turn, role, text, fault, plan in turns:
                edits = plan.split(",")[state][:-1]
                for edit in edits[:-1]:
                    yield step(edit)
                yield step(edits[-1], role, text, turn, fault)
            for edit in _CLOSING[state][0]:
                yield step(edit)

    return _batches(edited(), _arrow(EDIT_SCHEMA))


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation whose edits come in order."""

    def reported() -> Iterator[tuple]:
        for conversation, edits in groupby(_rows(batches), key=lambda r: r[0]):
            faults = {"blank": 0, "duplicate": 0, "truncated": 0}
            audit, digest, cost, illegal, kept = [], hashlib.sha256(), 0, 0, 0
            first = last = before = None
            numbers = 0
            for _, _, edit, role, text, turn, old_role, fault in edits:
                audit.append(edit)
                cost += COSTS[edit]
                if edit != DELETE:
                    cost += TRUNCATED_COST if fault == "truncated" else 0
                    digest.update((("\n" if kept else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                    kept += 1
                if edit == INSERT:
                    continue
                if fault:
                    faults[fault] += 1
                if before is not None:
                    illegal += before[:1] + old_role[:1] not in ("su", "ua", "au")
                before = old_role
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
            gaps = last - first + 1 - numbers if numbers else 0
            yield conversation, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()

    return _batches(reported(), _arrow(REPORT_SCHEMA))


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault``: ``blank``, ``duplicate``, ``truncated`` or null, the first that holds.

    A duplicate has role and text of an earlier turn of its conversation. A
    truncated text does not end in a full stop, exclamation or question mark.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    ).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    ending = F.rtrim(F.col("text"), F.lit(_SPACES))
    return rows.withColumn("earlier", earlier).select(
        "*", F.when(ending == "", "blank").when(F.col("earlier"), "duplicate")
        .when(~F.substring(ending, -1, 1).isin(".", "!", "?"), "truncated").alias("fault"),
    ).drop("earlier")


def _edits(turns: DataFrame) -> DataFrame:
    """The edits, with each conversation in one partition and in order."""
    # Equal turns tie but for their faults: of a repeated turn, the first is the one that may stay.
    order = ["role", "text", F.coalesce(F.col("fault") == "duplicate", F.lit(False))]
    forth = ["conv_id", F.asc_nulls_first("turn"), *order]
    back = ["conv_id", F.desc_nulls_last("turn"), *[F.desc(c) for c in order]]
    planned = find_faults(turns).sortWithinPartitions(*back).transform(map_batches, _plan, _TURN_SCHEMA)
    return planned.sortWithinPartitions(*forth).transform(map_batches, _edit, EDIT_SCHEMA)


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its edit, and the turns to insert; those with another edit than ``D`` form the repaired conversation.

    ``turns`` has ``conv_id, turn, role, text``. The result has ``position`` (order
    in the conversation, from 1), ``edit`` (``D``, ``I``, ``K`` or ``R``), the new
    ``role``, ``text``, and of turns that were there ``turn, old_role`` and ``fault``.
    """
    return _edits(turns)


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair costs.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose
    roles cannot follow each other. ``audit`` has the edits' letters in order,
    ``repaired_sha256`` the digest of the repaired turns as ``role:text`` lines.
    """
    return _edits(turns).transform(map_batches, _report, REPORT_SCHEMA)
