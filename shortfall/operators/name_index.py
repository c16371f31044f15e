"""Pairs of names that could be similar, found by comparing signatures of their characters.

A name becomes a set of ``(character, occurrence)`` tokens, whose overlap bounds
the similarity of two names from above. Its signature has one bit for each token (some
share a bit, which can only hide a difference). The bits in which two signatures
differ limit that overlap, and so do the lengths of the names.

Signatures are small, and thousands of them are compared in the time that it takes to
look up a name in an index. So each name is compared with each, in tiles: every
task takes some names of either side, so it holds few of them however many there are.
Signatures are first compared folded into one word, which drops nearly all pairs.
Then the characters that two names share in the same order decide, as no others can match. The exact overlap is taken on the
pairs that are left.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.functions.similarity import char_tokens, length_bound, overlap_bound
from shortfall.session import materialize

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: 64-bit words of a signature.
SIGNATURE_WORDS = 3
#: Most signatures of either side that are sent to one task.
BROADCAST_KEYS = 65_536
#: The same below ``LOW_CUTOFF``, where a large part of all pairs passes.
BROADCAST_KEYS_LOW = 4_096
LOW_CUTOFF = 0.7
# Pairs that are worth a task of their own.
_PAIRS_PER_TASK = 10_000_000
# Names that are worth a task of their own.
_NAMES_PER_TASK = 250
# Pairs that a task looks at more closely at once.
_PAIRS_AT_ONCE = 200_000
_WORD_BITS = 64
_WORDS = [f"s{i}" for i in range(SIGNATURE_WORDS)]


def spread(df: DataFrame, *cols: str, most: int | None = None) -> DataFrame:
    """Spread a few-bytes, CPU-heavy stage over every core; rows equal in ``cols`` stay together.

    Adaptive execution sizes partitions by bytes, which would put a small
    table of name pairs (or the scoring of a few thousand of them) into one
    task; a repartition to at least twice the cluster's parallelism keeps
    every executor busy. ``most`` limits the partitions where there is too little
    work for so many tasks.
    """
    spark = df.sparkSession
    parts = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(parts if most is None else min(parts, most), *cols)


def spread_names(names: DataFrame) -> DataFrame:
    """Spread a written table of names; a short one goes to few tasks."""
    return spread(names, most=max(ceil(names.count() / _NAMES_PER_TASK), 1))


def _signature(tokens: Column) -> list[Column]:
    """The words of a signature, with a bit set for each token."""
    bits = F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(64 * SIGNATURE_WORDS)).cast("int"))

    def word(i: int) -> Column:
        ours = F.filter(bits, lambda b: F.floor(b / 64) == i)
        return F.aggregate(ours, F.lit(0).cast("long"), lambda all_bits, b: all_bits.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), b % 64)))

    return [word(i).alias(name) for i, name in enumerate(_WORDS)]


def _tiled(names: DataFrame, side: str, parts: int, other: str, other_parts: int) -> DataFrame:
    """The signatures of one side, dealt into ``parts``, once for each part of the other side."""
    return spread(names.select(
        "id", "name", "n", *_WORDS, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(side),
        F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other)), "l", "r", most=4 * parts * other_parts)


def _characters(names: np.ndarray) -> np.ndarray:
    """A row of characters for each name, told apart by their last eight bits, which can only make names more alike."""
    texts = names.astype("U")
    return texts.view("uint32").reshape(len(texts), -1).astype("uint8")


def _in_order(left: np.ndarray, right: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """At least the length of the longest common subsequence of each pair of names ``left[one], right[two]``.

    All names on the left have the same length.
    """
    ours, one = np.unique(one, return_inverse=True)
    theirs, two = np.unique(two, return_inverse=True)
    texts, others = _characters(left[ours]), _characters(right[theirs])
    every, words = np.arange(len(texts)), ceil(texts.shape[1] / _WORD_BITS)
    marks = np.zeros((words, len(texts), 256), dtype="uint64")
    for i, column in enumerate(texts.T):
        marks[i // _WORD_BITS, every, column] |= np.uint64(1 << i % _WORD_BITS)
    # A cleared bit is a character of the left name that takes part.
    free = np.full((words, len(one)), 2**64 - 1, dtype="uint64")
    for column in others.T:
        at, carry = column[two], None
        for w in range(words):
            hit = free[w] & marks[w, one, at]
            added, rest = free[w] + hit, free[w] - hit
            if w + 1 < words or carry is not None:
                over = added < hit
                if carry is not None:
                    added += carry
                    over |= added < carry
                carry = over.astype("uint64")
            free[w] = added | rest
    return np.bitwise_count(~free).sum(axis=0, dtype="int64")


def near_pairs(ours: pa.Table, theirs: pa.Table, cutoff: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of two tiles that could reach ``cutoff``: their places in either tile, and the most that they could score.

    Both tiles are sorted by length. All pairs of a name on the left come together.
    """
    (ln, left, lwords), (rn, right, rwords) = [
        (t["n"].to_numpy().astype("int64"), np.array(t["name"].to_pylist(), dtype=object), [t[w].to_numpy().view("uint64") for w in _WORDS])
        for t in (ours, theirs)]
    lfold, rfold = reduce(np.bitwise_xor, lwords), reduce(np.bitwise_xor, rwords)

    def confirmed(n: int, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        apart = sum(np.bitwise_count(a[one] ^ b[two]) for a, b in zip(lwords, rwords))
        near = apart <= (1 - cutoff) * (n + rn[two]) + 1e-6
        one, two = one[near], two[near]
        bound, long = np.zeros(len(one)), rn[two] > _WORD_BITS
        for some in (np.flatnonzero(~long), np.flatnonzero(long)):
            if len(some):
                bound[some] = 2.0 * _in_order(left, right, one[some], two[some]) / (n + rn[two[some]])
        fits = bound >= cutoff
        return one[fits], two[fits], bound[fits]

    lengths, firsts = np.unique(ln, return_index=True)
    for n, first, last in zip(lengths.tolist(), firsts.tolist(), [*firsts[1:].tolist(), len(ln)]):
        # A little more than the bounds allow, so that rounding loses no pair.
        start, end = np.searchsorted(rn, [n * cutoff / (2 - cutoff) - 1e-6, n * (2 - cutoff) / cutoff + 1e-6])
        if start == end:
            continue
        most, fold = np.uint8(min((1 - cutoff) * (n + int(rn[end - 1])) + 1e-6, 255)), rfold[start:end]
        places, hits, held = [], [], 0
        for place in range(first, last):
            places.append(place)
            hits.append(np.flatnonzero(np.bitwise_count(fold ^ lfold[place]) <= most))
            held += len(hits[-1])
            if held >= _PAIRS_AT_ONCE or place == last - 1:
                yield confirmed(n, np.repeat(places, [len(h) for h in hits]), np.concatenate(hits) + start)
                places, hits, held = [], [], 0


def in_tiles(left: DataFrame, right: DataFrame, most: int, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """The rows that ``compare`` gives for each tile: some names of either side, at most about ``most`` of each."""
    n_left, n_right = left.count(), right.count()
    tasks = min(4 * left.sparkSession.sparkContext.defaultParallelism, ceil(n_left * n_right / _PAIRS_PER_TASK))
    # A name is compared with all of the other side's part at once, so the left side is cut finer.
    columns = max(ceil(n_right / most), 1)
    rows = max(ceil(n_left / most), ceil(tasks / columns), 1)

    def sorted_tiles(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        return compare(ours.sort_by("n"), theirs.sort_by("n"))

    ours, theirs = _tiled(left, "l", rows, "r", columns), _tiled(right, "r", columns, "l", rows)
    return ours.groupBy("l", "r").cogroup(theirs.groupBy("l", "r")).applyInArrow(sorted_tiles, schema)


def candidate_pairs(left: DataFrame, right: DataFrame | None, cutoff: float) -> DataFrame:
    """``lid, rid`` of names whose bounds allow ``cutoff``; with no ``right``, each pair of ``left`` once.

    Both sides come from ``indexed``.
    """
    themselves = right is None
    most = max(BROADCAST_KEYS if cutoff >= LOW_CUTOFF else min(BROADCAST_KEYS, BROADCAST_KEYS_LOW), 16)

    def compare(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        lids, rids = ours["id"].to_numpy(), theirs["id"].to_numpy()
        found = [(lids[:0], rids[:0])]
        for one, two, _ in near_pairs(ours, theirs, cutoff):
            once = rids[two] > lids[one] if themselves else slice(None)
            found.append((lids[one[once]], rids[two[once]]))
        return pa.table({"lid": np.concatenate([f[0] for f in found]), "rid": np.concatenate([f[1] for f in found])})

    return in_tiles(left, left if themselves else right, most, compare, "lid long, rid long")


def could_match(cutoff: float) -> Column:
    """True unless the lengths (``ln, rn``) or the signatures (``ls0.., rs0..``) of two names rule ``cutoff`` out."""
    total = F.col("ln") + F.col("rn")
    apart = reduce(Column.__add__, [F.bit_count(F.col(f"l{w}").bitwiseXOR(F.col(f"r{w}"))) for w in _WORDS])
    return (length_bound(F.col("ln"), F.col("rn")) >= cutoff) & ((total - apart) * F.lit(1.0) / total >= cutoff)


def similar_pairs(left: DataFrame, right: DataFrame | None = None, cutoff: float = 0.75) -> DataFrame:
    """Pairs of names (``left_name, right_name``) whose shared characters allow ``cutoff``.

    ``left`` and ``right`` hold one column ``name`` of distinct non-null
    names. With ``right`` omitted, the left names are paired among
    themselves (each unordered pair once, ``left_name < right_name``). The
    result is a superset of every pair scoring at least ``cutoff`` in either
    direction, since all bounds are symmetric.
    """
    lp, rp = indexed(left, right)
    out = bounded_pairs(lp, rp, cutoff).select("left_name", "right_name")
    if right is None:
        out = out.select(
            F.least("left_name", "right_name").alias("left_name"),
            F.greatest("left_name", "right_name").alias("right_name"),
        )
    return spread(out)


def indexed(left: DataFrame, right: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
    """Both sides' distinct names, each with an ``id`` and all that the bounds need, written once: ``id, name, n, tokens`` and the signature."""
    def profiles(names: DataFrame) -> DataFrame:
        tokens = materialize(spread_names(materialize(names.select("name"))).select(
            F.monotonically_increasing_id().alias("id"), "name", char_tokens(F.col("name")).alias("tokens")))
        # A name without characters is like no other.
        return tokens.where(F.size("tokens") > 0).select("id", "name", F.size("tokens").alias("n"), "tokens", *_signature(F.col("tokens")))

    return materialize(profiles(left)), None if right is None else materialize(profiles(right))


def bounded_pairs(left: DataFrame, right: DataFrame | None, cutoff: float) -> DataFrame:
    """``left_name, right_name, bound`` of indexed names, where ``bound`` (the most they could score) reaches ``cutoff``."""
    return with_bounds(candidate_pairs(left, right, cutoff), left, right, cutoff)


def with_bounds(pairs: DataFrame, left: DataFrame, right: DataFrame | None, cutoff: float) -> DataFrame:
    """``left_name, right_name, bound`` of the pairs ``lid, rid`` whose shared characters allow ``cutoff``."""
    one = left.select(F.col("id").alias("lid"), F.col("name").alias("left_name"), F.col("n").alias("ln"), F.col("tokens").alias("lt"))
    two = (left if right is None else right).select(
        F.col("id").alias("rid"), F.col("name").alias("right_name"), F.col("n").alias("rn"), F.col("tokens").alias("rt"))
    bound = overlap_bound(F.col("lt"), F.col("rt"), F.col("ln"), F.col("rn"))
    return spread(pairs).join(one, "lid").join(two, "rid").select("left_name", "right_name", bound.alias("bound")).where(
        F.col("bound") >= cutoff)
