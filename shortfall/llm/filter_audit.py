"""How filters that run one after the other interact: what each removes in every order.

What a filter removes depends on those before it, but only on which they are,
not on their order. So the orders of ``n`` filters are paths through the
lattice of their subsets, and one edge (a filter added to a set) serves all
orders that pass it. Counting the ways that reach the edge's start, forwards,
and those that leave its end, backwards, gives the number of such orders: the
weight of the edge's removals in the filter's Shapley sum. Reading the edges
along one order gives its steps.

Rows are first counted by part and by the set of filters they fail. Only these
counts, at most ``2**n`` for a part, meet the lattice.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shortfall.session import materialize

#: The orders of more filters would no longer be a small table.
MOST_FILTERS = 6
#: The filters of ``text_failures``.
TEXT_FILTERS = ("A", "B", "C", "D", "E")

_WORD = r"[^\x20\x09-\x0D]+"


def path_counts(n: int) -> tuple[list[int], list[int]]:
    """For each subset of ``n`` filters (as bits): in how many orders it is reached, and left."""
    every = (1 << n) - 1
    reaching, leaving = [1] + [0] * every, [0] * every + [1]
    for state in range(every + 1):
        for bit in (1 << i for i in range(n) if not state >> i & 1):
            reaching[state | bit] += reaching[state]
    for state in reversed(range(every)):
        leaving[state] = sum(leaving[state | 1 << i] for i in range(n) if not state >> i & 1)
    return reaching, leaving


def interactions(rows: DataFrame, filters: Sequence[str], part: str, losses: Sequence[str] = ()) -> DataFrame:
    """What each step of every order of ``filters`` does to each part of ``rows``.

    ``rows`` has a boolean column for each filter (true: the row fails it; null
    counts as false), the column ``part``, and a boolean column for each kind of
    row in ``losses`` whose removal is to be counted.

    Returns ``part, filter_order, step`` and the counts ``kept`` (after the step),
    ``removed``, ``redundant`` (fails the filter but was removed before),
    ``unique_fails`` (fails no other filter), ``lost_<name>`` for each of
    ``losses``, and ``shapley`` (removed by the filter, summed over all orders).
    """
    if not 0 < len(filters) <= MOST_FILTERS:
        raise ValueError(f"1 to {MOST_FILTERS} filters can be audited, not {len(filters)}")
    spark, n = rows.sparkSession, len(filters)
    reaching, leaving = path_counts(n)
    edges = [(state, i, reaching[state] * leaving[state | 1 << i])
             for state in range(1 << n) for i in range(n) if not state >> i & 1]
    # Both tables are as long as the number of filters alone makes them.
    effects = spark.createDataFrame([
        (failed, state, i, ways,
         not failed & (state | 1 << i), bool(failed >> i & 1 and not failed & state), bool(failed >> i & 1 and failed & state),
         failed == 1 << i)
        for failed in range(1 << n) for state, i, ways in edges
    ], "failed int, state int, filter int, ways long, keeps boolean, removes boolean, misses boolean, alone boolean")
    steps = spark.createDataFrame([
        ("".join(filters[i] for i in order), step + 1, sum(1 << i for i in order[:step]), order[step])
        for order in permutations(range(n)) for step in range(n)
    ], "filter_order string, step int, state int, filter int")

    failed = sum((F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(filters)), F.lit(0))
    counts = rows.groupBy(F.col(part).alias("part"), failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(name)).alias(f"lost_{name}") for name in losses])

    def total(column: str, effect: str) -> Column:
        return F.sum(F.when(F.col(effect), F.col(column)).otherwise(0))

    by_edge = counts.join(F.broadcast(effects), "failed").groupBy("part", "state", "filter").agg(
        total("rows", "keeps").alias("kept"), total("rows", "removes").alias("removed"),
        total("rows", "misses").alias("redundant"), total("rows", "alone").alias("unique_fails"),
        *[total(f"lost_{name}", "removes").alias(f"lost_{name}") for name in losses],
        F.sum(F.when(F.col("removes"), F.col("rows") * F.col("ways")).otherwise(0)).alias("weighted"),
    ).withColumn("shapley", F.sum("weighted").over(Window.partitionBy("part", "filter")))
    return by_edge.join(F.broadcast(steps), ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
        *[f"lost_{name}" for name in losses], "shapley",
    )


def text_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``source``, the failures ``A`` to ``E`` of each document, and its labels ``good`` and ``toxic``.

    A: under 200 words. B: under half of the words are distinct. C: over 2% of
    the characters are capital letters A-Z. D: holds one of ``#$%&*|``. E: a
    document with a smaller id has the same text.

    A null text or source is empty. A document without an id repeats no other
    and has no labels. Rows of one id are not each other's copies. If an id has
    several labels, one of them suffices.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("source"), F.coalesce("text", F.lit("")).alias("text"))
    words = docs.select("*", F.regexp_extract_all("text", F.lit(_WORD), 0).alias("words"))
    # The texts are read once; all that follows moves narrow rows.
    judged = materialize(words.select(
        "doc_id", "source", F.sha2("text", 256).alias("digest"),
        (F.size("words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.char_length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
    ))
    # Joined by text and id, so that the copies of one text do not meet in one task.
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return judged.join(firsts, ["digest", "doc_id"], "left").join(known, "doc_id", "left").select(
        "source", "A", "B", "C", "D", (F.col("doc_id").isNotNull() & F.col("first").isNull()).alias("E"), "good", "toxic")
