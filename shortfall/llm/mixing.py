"""Mix sources to target weights, cut at each source's exact word budget.

Every document gets a hash-random key, so reading a source in key order is a
fixed shuffle of it. Keys are split into equal ranges; the words of each range
are summed where the data lies, and prefix sums over the ranges say in which
range a source's budget runs out. Only that one range per source is then put
in order to find the document at which the cut falls. The outcome is one row
per source (``mix_plan``): how many whole passes to take and the key at which
the last, partial pass stops. Applying it to the documents is a comparison
with that row, so no text is shuffled and a hot source needs no single task.

Sizes, totals and prefix sums cover every document. A null text has no words.
A null source is a source of its own, the last one. Repeated rows count as
separate documents; all copies that lie before the cut are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortfall.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Cuts a text after each word; white space stays with the word that follows it.
AFTER_WORD = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
#: A power of two: a source with 10 billion documents still has only some ten million per range.
RANGE_BITS = 10


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """The source as a join key that is never null and keeps null apart from every text."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def document_key(doc_id: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id.cast("string"))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """``source_key, weight``: the weights in turn, over the sources by code point, null last.

    ``sources`` has one row per source; a mix is configured per source, so the
    list is small enough to be numbered in one task.
    """
    order = Window.orderBy(F.col("source_key") == "", "source_key")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    return sources.select("source_key", F.element_at(F.array(*map(F.lit, weights)), turn).alias("weight"))


def target_words(totals: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``target`` to ``source_key, source_size, weight``.

    Together the targets are ``share`` of all words, split by weight. No target
    exceeds ``most`` times its source; what a full source leaves over goes to
    the others by weight. Sources fill up in the order of limit over weight, so
    one pass in that order finds the level at which the others share the rest.
    """
    everything = Window.partitionBy()
    by_level = Window.orderBy("level", "source_key")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = (
        totals.withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("left_over", F.sum("source_size").over(everything) * F.lit(float(share))
                    - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("reached", F.col("left_over") / F.sum("weight").over(after))
    )
    first_open = F.min(F.when(F.col("reached") <= F.col("level"), F.struct("level", "source_key", "reached"))).over(everything)
    return ranked.withColumn("open", first_open).select(
        "source_key", "source_size",
        F.coalesce(F.least("limit", F.col("weight") * F.col("open.reached")), "limit").alias("target"),
    )


def measure(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id, source_key, key, size`` of every document, written once: texts are read a single time."""
    return materialize(docs.select(
        "doc_id", source_key(F.col("source")).alias("source_key"),
        document_key(F.col("doc_id"), seed).alias("key"), word_count(F.col("text")).alias("size"),
    ))


def mix_plan(measured: DataFrame, share: float = 1.5, most: float = 2.0,
             weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """One row per source: ``source_size, target, passes`` and where the partial pass ends.

    Documents with a key under ``cut_key`` are taken once more; of the one at
    ``cut_key``, the first ``cut_words`` words are.
    """
    section = F.shiftright("key", 64 - RANGE_BITS)
    ranges = materialize(
        measured.groupBy("source_key", section.alias("section")).agg(F.sum("size").alias("words"))
    )
    totals = ranges.groupBy("source_key").agg(F.sum("words").alias("source_size"))
    targets = (
        target_words(totals.join(cycled_weights(totals, weights), "source_key"), share, most)
        .withColumn("budget", F.floor("target"))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.expr("budget div source_size")).otherwise(F.lit(0)).cast("long"))
        .withColumn("rest", F.col("budget") - F.col("passes") * F.col("source_size"))
    )
    in_order = Window.partitionBy("source_key").orderBy("section")
    edges = (
        ranges.withColumn("before", F.sum("words").over(in_order) - F.col("words"))
        .join(targets, "source_key")
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select("source_key", "section", "before", "rest")
    )
    by_key = Window.partitionBy("source_key").orderBy("key")
    cuts = (
        measured.withColumn("section", section)
        .join(materialize(edges), ["source_key", "section"])
        .groupBy("source_key", "key", "before", "rest").agg(F.sum("size").alias("words"))
        .withColumn("start", F.col("before") + F.sum("words").over(by_key) - F.col("words"))
        .where((F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("start") + F.col("words")))
        .select("source_key", F.col("key").alias("cut_key"), (F.col("rest") - F.col("start")).alias("cut_words"))
    )
    return materialize(
        targets.select("source_key", "source_size", "target", "passes").join(cuts, "source_key", "left")
    )


def extra_words(size: Column) -> Column:
    """Words that the partial pass takes of a document joined to its source's plan."""
    return F.when(F.col("key") < F.col("cut_key"), size).when(
        F.col("key") == F.col("cut_key"), F.least(size, F.col("cut_words"))
    ).otherwise(F.lit(0)).cast("long")


def mixture(docs: DataFrame, seed: int = 0, **plan: object) -> DataFrame:
    """The mixed documents with all their columns: one row for each time a document is taken.

    At most one document per source is cut short, after the last word that fits
    its budget. Documents without a word take no part.
    """
    measured = measure(docs, seed)
    chosen = mix_plan(measured, **plan).select("source_key", "passes", "cut_key", "cut_words")
    names = docs.columns
    row = docs.select(F.struct(*[docs[c] for c in names]).alias("doc"))
    joined = (
        row.withColumn("source_key", source_key(F.col("doc.source")))
        .withColumn("key", document_key(F.col("doc.doc_id"), seed))
        .join(chosen, "source_key")
        .where(F.col("doc.text").rlike(WORD))
    )
    at_cut = F.col("key") == F.col("cut_key")
    cut_text = F.array_join(F.slice(F.split("doc.text", AFTER_WORD), F.lit(1), F.greatest("cut_words", F.lit(0)).cast("int")), "")
    whole = F.array_repeat(F.col("doc.text"), (F.col("passes") + F.when(F.col("key") < F.col("cut_key"), 1).otherwise(0)).cast("int"))
    texts = F.when(at_cut & (F.col("cut_words") > 0), F.concat(whole, F.array(cut_text))).otherwise(whole)
    return joined.select("doc", F.explode(texts).alias("taken_text")).select(
        *[F.col("taken_text").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in names]
    )


def mixed_words(docs: DataFrame, seed: int = 0, **plan: object) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every document, in words."""
    measured = measure(docs, seed)
    return measured.join(mix_plan(measured, **plan), "source_key").select(
        "doc_id", "size", "source_size", "target",
        (F.col("passes") * F.col("size") + extra_words(F.col("size"))).alias("taken"),
    )
