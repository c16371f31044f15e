"""Quality rules for documents, judged for each document and for its host.

Simple counts say whether a document fails a rule. A host whose documents
mostly fail is likely to deliver junk even where a single page passes, so
failures are summed by host. The rate of a host with few documents says little;
it is shrunk towards the rate of all hosts by a beta prior fitted to them
(method of moments). A host fails if both its own and its shrunk rate exceed
``host_limit``; all its documents are dropped then.

Texts are read once, and only their counts are joined with host verdicts. A
null or empty text has no words and fails. Documents without a host are judged
alone. Repeated rows count as separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shortfall.llm.batches import map_batches
from shortfall.llm.words import SPACED, Block, blocks, byte_class, windows
from shortfall.session import materialize

MIN_WORDS = 50
#: Per cent of a document's words that may lie in repeated three-word windows.
MAX_REPEATED = 50
HOST_LIMIT = 0.5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = ~byte_class("#*$%&|<>")
_LINE = byte_class("\n")


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between one bound and the next."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _repeated_words(hashes: np.ndarray, size: int = 3) -> int:
    """Words inside windows that occur twice or more in the text."""
    found = windows(hashes, size)
    if len(found) < 2:
        return 0
    order = np.argsort(found, kind="stable")
    same = found[order][1:] == found[order][:-1]
    if not same.any():
        return 0
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    hit = np.zeros(len(hashes), bool)
    for i in range(size):
        hit[starts + i] = True
    return int(hit.sum())


def _repeated_lines(words: Block, lines: Block) -> np.ndarray:
    """Lines of each text that have a word and equal an earlier line."""
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    out = np.zeros(len(lines.bounds) - 1, np.int64)
    for i, (lo, hi) in enumerate(zip(lines.word_bounds[:-1], lines.word_bounds[1:])):
        kept = lines.hashes[lo:hi][has_word[lo:hi]]
        out[i] = len(kept) - len(np.unique(kept))
    return out


def count_rules(texts: pa.Array) -> np.ndarray:
    """The ``COUNTS`` of each text, one row per text."""
    parts = []
    for words, lines in zip(blocks(texts, SPACED, lower=False), blocks(texts, _LINE, lower=False)):
        each = zip(words.word_bounds[:-1], words.word_bounds[1:])
        begins_char = (words.data & 0xC0) != 0x80
        parts.append(np.stack([
            np.diff(words.word_bounds), _per_text(begins_char & SPACED[words.data], words.bounds),
            _per_text(_SYMBOL[words.data], words.bounds), _repeated_lines(words, lines),
            np.array([_repeated_words(words.hashes[lo:hi]) for lo, hi in each], np.int64),
        ], axis=1))
    return np.concatenate(parts) if parts else np.zeros((0, len(COUNTS)), np.int64)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = count_rules(batch.column(batch.num_columns - 1)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], *(pa.array(c) for c in counts.T)], names=[*batch.schema.names[:-1], *COUNTS]
        )


def host_rates(judged: DataFrame) -> DataFrame:
    """``host, documents, failed, rate`` with each host's shrunk failure rate.

    The prior has the mean of all documents. Its weight, in documents, follows
    from how much more the hosts' rates vary than chance alone explains.
    """
    hosts = judged.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failed")
    )
    total = hosts.agg(F.sum("documents").alias("n"), F.sum("failed").alias("f"), F.count(F.lit(1)).alias("hosts"),
                      F.sum(F.pow("failed", F.lit(2)) / F.col("documents")).alias("squares")).first()
    if not total.n:
        return hosts.withColumn("rate", F.lit(0.0))
    mean = total.f / total.n
    within = mean * (1 - mean)
    # Share of the variance that lies between hosts, from the spread of their totals.
    spread = total.squares - total.n * mean**2
    between = (spread / within - total.hosts) / max(total.n - total.hosts, 1) if within else 0.0
    weight = 1 / min(max(between, 1e-3), 1.0)
    return hosts.withColumn("rate", (F.col("failed") + mean * weight) / (F.col("documents") + weight))


def judge(docs: DataFrame, host: str = "source", host_limit: float = HOST_LIMIT) -> DataFrame:
    """``doc_id, host``, the counts, ``base_failed`` and ``kept`` for every document."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("host", T.StringType()), *(T.StructField(c, T.LongType()) for c in COUNTS)])
    counted = docs.select("doc_id", F.col(host).cast("string").alias("host"), "text").transform(map_batches, _count_batches, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = materialize(counted.withColumn("base_failed", failed))
    over = (F.col("rate") > host_limit) & (F.col("failed") > host_limit * F.col("documents"))
    bad = materialize(host_rates(judged).where(over).select("host", F.lit(True).alias("bad_host")))
    return judged.join(bad, "host", "left").select(
        "doc_id", "host", *COUNTS, "base_failed", (~F.col("base_failed") & F.col("bad_host").isNull()).alias("kept")
    )
