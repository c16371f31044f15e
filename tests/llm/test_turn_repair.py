"""Repairs against a search over all edits. All conversations are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from heapq import heappop, heappush

import pytest

from shortfall.llm.turn_repair import repair_report, repair_turns

SOUND = re.compile("(s?(ua)+)?")


def expected(turns):
    """The report by definition; the cheapest edits by search in the order of cost and letters."""
    seen, faults = set(), []
    for _, role, text in turns:
        ending = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not ending else "duplicate" if (role, text) in seen else "truncated" if ending[-1] not in ".!?" else None
        faults.append(fault)
        seen.add((role, text))
    heap, done = [(0, "", 0, "^", ())], set()

    def push(cost, audit, i, initials, out):
        if initials in ("^", "s", "u", "a", "^s", "^u", "su", "ua", "au"):
            heappush(heap, (cost, audit, i, initials[-1:], out))

    while True:
        cost, audit, i, initials, out = heappop(heap)
        if i == len(turns) and initials in "^a":
            break
        if (i, initials) in done:
            continue
        done.add((i, initials))
        for role in ("user", "assistant"):
            push(cost + 3, audit + "I", i, initials + role[0], (*out, f"{role}:"))
        if i < len(turns):
            _, old, text = turns[i]
            push(cost + 4, audit + "D", i + 1, initials, out)
            if faults[i] in (None, "truncated"):
                more = 3 if faults[i] else 0
                push(cost + more, audit + "K", i + 1, initials + (old[:1] or "-"), (*out, f"{old}:{text}"))
                for role in ("user", "assistant"):
                    push(cost + 3 + more, audit + "R", i + 1, initials + role[0], (*out, f"{role}:{text}"))
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, sha256("\n".join(out).encode()).hexdigest()


def made_up_turns(seed, n):
    chooser = random.Random(seed)
    turns, number = [], 0
    for i in range(n):
        number += chooser.choice([0, 1, 1, 1, 1, 2, 5])
        role = chooser.choice(["user", "assistant"] * 4 + ["system", "tool", "", "User"])
        turns.append((number, role, chooser.choice(["Yes.", "No!", "Why?", " ", "", "cut off", f"Text {i}.", f"Text {i}. \n"])))
    return sorted(turns)


@pytest.fixture(scope="module")
def conversations():
    made = {i: made_up_turns(i, i % 9 + 1) for i in range(250)}
    made |= {1000 + i: made_up_turns(1000 + i, 120) for i in range(4)}  # several blocks each
    made[2000] = [(None, "user", "Hi."), (None, "user", "Hi."), (3, "assistant", "Hello.")]
    made[2001] = [(None, "", "")]
    made[2002] = [(i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(500)]
    return made


@pytest.fixture(scope="module")
def table(spark, conversations):
    rows = [(c, *turn, "extra", 1) for c, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string, position int")


def test_repairs_equal_a_search_over_all_edits(table, conversations):
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(table).collect()}
    for conversation, turns in conversations.items():
        assert found[conversation] == expected(turns), turns
    assert len(found) == len(conversations)


def test_repaired_turns_are_sound(table, conversations):
    repaired, kept = {}, {}
    for row in repair_turns(table).orderBy("conv_id", "position").collect():
        initials = repaired.setdefault(row.conv_id, [])
        if row.edit != "D":
            initials.append(row.role[0])
        if row.edit != "I":
            kept.setdefault(row.conv_id, []).append((row.turn, row.old_role, row.text))
    assert all(SOUND.fullmatch("".join(initials)) for initials in repaired.values())
    assert kept == conversations


def test_nulls_and_no_rows(spark, table):
    nulls = spark.createDataFrame([(1, None, None, None), (None, 1, "user", "a.")], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.blank, r.cost, r.audit) for r in repair_report(nulls).collect()}
    assert found == {1: (1, 4, "D"), None: (0, 3, "KI")}
    assert repair_report(table.limit(0)).count() == 0
