"""Rebuild conversations from their event logs and format them for training.

A log holds events of a conversation in sequence: whole messages, streamed
pieces of a message, edits, regenerations and deletions. Events are dealt out
by conversation and sorted by sequence; a task folds them one conversation at a
time into final messages and renders these with turn marks. Memory holds one
conversation, which the result keeps in one row anyway.

Control strings inside a text (turn marks of this and of other common chat
formats) get a backslash after their first character, and one more if they
already have some. ``parse`` undoes this exactly, so no text can forge a turn.

A null text is empty, a null role is an empty role. Events that tie in
sequence are taken in the order of kind, role and text, so reruns agree;
repeated rows are separate events.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.llm.batches import map_batches

START, END = "<|im_start|>", "<|im_end|>"
#: What follows the first character of a control string, after any backslashes put there.
_REST = r"(?=\\*(?:\||/?s>|</?SYS>>|/?INST\]))"
_ESCAPE = re.compile(r"([<\[])" + _REST)
_UNESCAPE = re.compile(r"([<\[])\\" + _REST)
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)

FORMATTED_SCHEMA = "conversation long, n_turns long, formatted string, loss_spans array<struct<start:bigint,end:bigint>>"


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def fold(events: Iterable[tuple[str | None, str | None, str | None, str | None]]) -> list[tuple[str, str]]:
    """Final ``(role, text)`` messages from ``(message, kind, role, text)`` events in sequence.

    ``message`` opens a message, or replaces one sent before; ``delta`` adds to
    one, opening it if needed; ``edit`` replaces its text; ``regenerate`` does
    so too and drops the messages after it; ``delete`` removes it. An event
    without a message name opens a message of its own.
    """
    messages: dict[object, tuple[str, list[str]]] = {}
    for number, (name, kind, role, text) in enumerate(events):
        key = number if name is None else name
        if kind == "delete":
            messages.pop(key, None)
        elif kind == "delta" and key in messages:
            messages[key][1].append(text or "")
        else:
            messages[key] = (role or messages.get(key, ("",))[0], [text or ""])
            if kind == "regenerate":
                for later in list(messages)[list(messages).index(key) + 1 :]:
                    del messages[later]
    return [(role, "".join(parts)) for role, parts in messages.values()]


def render(messages: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation and the spans to learn from: the texts of the ``learned`` role."""
    out, spans, at = [], [], 0
    for role, text in messages:
        head, body = f"{START}{_escape_role(role)}\n", escape(text)
        if role == learned:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out.append(f"{head}{body}{END}\n")
        at += len(out[-1])
    return "".join(out), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The messages of a formatted conversation."""
    return [(_unescape_role(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def _format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
    schema = pa.schema([
        ("conversation", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()),
        ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ])
    done, held = [], 0
    for conversation, events in groupby(rows, key=lambda r: r[0]):
        messages = fold(e[1:] for e in events)
        formatted, spans = render(messages)
        done.append((conversation, len(messages), formatted, spans))
        held += len(formatted)
        if held > 1 << 22:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
            done, held = [], 0
    if done:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)


def format_conversations(events: DataFrame) -> DataFrame:
    """``conversation, n_turns, formatted, loss_spans`` for each conversation of an event log.

    ``events`` has ``conversation, sequence, message, kind, role, text``.
    ``loss_spans`` are code points of ``formatted``, with an exclusive end.
    """
    return (
        events.select(F.col("conversation").cast("long"), "message", "kind", "role", "text", "sequence")
        .repartition("conversation")
        .sortWithinPartitions("conversation", "sequence", "kind", "role", "text")
        .drop("sequence")
        .transform(map_batches, _format_batches, FORMATTED_SCHEMA)
    )


def events_from_turns(turns: DataFrame) -> DataFrame:
    """A table of finished turns (``conv_id, turn, role, text``) as an event log."""
    return turns.select(
        F.col("conv_id").alias("conversation"), F.col("turn").alias("sequence"),
        F.lit(None).cast("string").alias("message"), F.lit("message").alias("kind"), "role", "text",
    )


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conversation, formatted, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            turns = parse(formatted)
            learned = "".join(unescape(formatted[s["start"] : s["end"]]) for s in spans)
            rows.append((
                conversation, len(turns), _sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
                len(learned), _sha256(learned), len(formatted),
            ))
        if rows:
            yield pa.record_batch(list(map(pa.array, zip(*rows))), names=[
                "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from the output alone, to compare with their source.

    ``turns_sha256`` covers role, line end, text and line end of each turn;
    ``loss_chars`` and ``loss_sha256`` cover the texts to learn from.
    """
    return formatted.select("conversation", "formatted", "loss_spans").transform(
        map_batches,
        _read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
