"""Find benchmark passages in training documents by winnowed fingerprints.

Any ``span`` consecutive words that a document shares with a benchmark item are
found, at any place. From each run of neighbouring k-word hashes the least one
is kept as a fingerprint. Two texts that share ``span`` words share such a run,
so they keep the same fingerprint of it: no shared span is missed, although
only about a fifth of the hashes is kept. Documents and items are joined on
fingerprints, and each hit is extended word by word on both sides. Fingerprints
of one text with the same words around them are kept once, with all their places,
so a word or line repeated thousands of times in both texts meets only once.

An item of fewer words than a span counts as a whole; it is looked up by the
hash of all its words. Documents carry the words around a fingerprint along,
so extending a hit needs no second look at the texts. A bitmap of fixed size
drops fingerprints that no item has before they leave the task; the join
decides.

A null or empty text has no words. Repeated rows of an item are one item;
rows of documents are told apart by ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortfall.llm.batches import map_batches
from shortfall.llm.bitmaps import bitmap, may_hold
from shortfall.llm.words import ALPHANUMERIC, LOWER, Block, blocks, mix, windows
from shortfall.session import materialize

SPAN = 13
GRAM = 5
_FOUND = "id string, n_words long, prints array<struct<print:bigint,at:array<bigint>,before:array<string>,words:array<string>,after:array<string>>>"


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` values."""
    out = values[: len(values) - size + 1].copy()
    for i in range(1, size):
        pick(out, values[i : len(values) - size + 1 + i], out=out)
    return out


def winnow(grams: np.ndarray, run: int) -> np.ndarray:
    """Positions of the hashes that are least in some ``run`` neighbours; ties are all kept."""
    if len(grams) < run:
        return np.zeros(0, np.int64)
    least = _slide(grams, run, np.minimum)
    padded = np.concatenate([np.zeros(run - 1, np.uint64), least, np.zeros(run - 1, np.uint64)])
    return np.flatnonzero(_slide(padded, run, np.maximum) == grams)


def _text_prints(hashes: np.ndarray, sizes: list[int], span: int, gram: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``words, positions, fingerprints`` of one text: of winnowed grams, then of whole short items."""
    grams = windows(hashes, gram)
    at = winnow(grams, span - gram + 1)
    yield gram, at, grams[at]
    for size in sizes:
        whole = mix(windows(hashes, size) + np.uint64(size))
        yield size, np.arange(len(whole)), whole


def _fingerprints(batches: Iterator[pa.RecordBatch], span: int, gram: int, sizes: list[int] | None, held: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """One row per text; ``sizes`` None means that texts are items, short ones taken whole."""
    schema = pa.schema([("id", pa.string()), ("n_words", pa.int64()), ("prints", pa.list_(pa.struct([
        ("print", pa.int64()), ("at", pa.list_(pa.int64())), ("before", pa.list_(pa.string())),
        ("words", pa.list_(pa.string())), ("after", pa.list_(pa.string()))])))])
    for batch in batches:
        ids = batch.column(0).to_pylist()
        for block in blocks(batch.column(1), ALPHANUMERIC):
            rows = []
            for i, (lo, hi) in enumerate(zip(block.word_bounds[:-1], block.word_bounds[1:])):
                n, prints = int(hi - lo), {}
                hashes = block.hashes[lo:hi]
                whole = sizes if sizes is not None else [n] * (0 < n < span)
                for size, at, found in _text_prints(hashes, whole, span, gram):
                    if held is not None and len(at):
                        known = may_hold(held, found)
                        at, found = at[known], found[known]
                    around = span - min(size, span) if size == gram else 0
                    for p, value in zip(at.tolist(), found.view(np.int64).tolist()):
                        first, end = max(p - around, 0), min(p + size + around, n)
                        near = _words(block, lo, first, end)
                        same = prints.setdefault((size, p - first, *near), {
                            "print": value, "at": [], "before": near[: p - first][::-1],
                            "words": near[p - first : p - first + size], "after": near[p - first + size :],
                        })
                        same["at"].append(p)
                rows.append((ids[block.first + i], n, [*prints.values()]))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _words(block: Block, base: int, first: int, end: int) -> list[str]:
    return [
        LOWER[block.data[s:e]].tobytes().decode("utf-8", "replace")
        for s, e in zip(block.starts[base + first : base + end], block.ends[base + first : base + end])
    ]


def item_fingerprints(items: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """``item_id, n_words, prints`` of benchmark items (``item_id, text``), written once."""
    read = items.select(F.col("item_id").cast("string"), "text").distinct()
    found = read.transform(map_batches, lambda b: _fingerprints(b, span, gram, None, None), _FOUND)
    return materialize(found.withColumnRenamed("id", "item_id"))


def _common(a: Column, b: Column) -> Column:
    """How many words two arrays share from their start."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.when(F.forall(same, lambda s: s), F.size(same)).otherwise(F.array_position(same, F.lit(False)) - 1).cast("long")


def contaminated_spans(docs: DataFrame, items: DataFrame, span: int = SPAN, gram: int = GRAM) -> tuple[DataFrame, DataFrame]:
    """Every document's ``doc_id, n_words``, and the hits ``doc_id, item_id, start, end`` in words.

    A hit is a stretch of a document that equals a stretch of an item and is at
    least ``span`` words long, or is a whole shorter item. Stretches longer
    than a fingerprint's surroundings come as several hits that overlap.
    """
    prepared = item_fingerprints(items, span, gram)
    item_prints = prepared.select("item_id", F.col("n_words").alias("item_words"), F.explode("prints").alias("p")).select(
        "item_id", "item_words", F.col("p.print").alias("print"), F.col("p").alias("item")
    )
    short = prepared.where(F.col("n_words").between(1, span - 1)).select("n_words").distinct()
    sizes = sorted(r.n_words for r in short.collect())  # fewer than span values
    shared = docs.sparkSession.sparkContext.broadcast(bitmap(item_prints.select("print")))
    scanned = materialize(
        docs.select(F.col("doc_id").cast("string").alias("id"), "text")
        .transform(map_batches, lambda b: _fingerprints(b, span, gram, sizes, shared.value), _FOUND)
        .withColumn("doc_id", F.col("id").cast(docs.schema["doc_id"].dataType)).drop("id")
    )
    hits = (
        scanned.select("doc_id", F.explode("prints").alias("doc"))
        .withColumn("print", F.col("doc.print"))
        .join(item_prints, "print")
        .where(F.col("doc.words") == F.col("item.words"))
        .withColumn("back", _common(F.col("doc.before"), F.col("item.before")))
        .withColumn("length", F.size("doc.words") + F.col("back") + _common(F.col("doc.after"), F.col("item.after")))
        .where(F.col("length") >= F.least(F.col("item_words"), F.lit(span)))
        .select("doc_id", "item_id", "back", "length", F.explode("doc.at").alias("at"))
        .select("doc_id", "item_id", (F.col("at") - F.col("back")).alias("start"), (F.col("at") - F.col("back") + F.col("length")).alias("end"))
        .distinct()
    )
    return scanned.select("doc_id", "n_words"), hits


def contamination(docs: DataFrame, items: DataFrame, share: int = 20) -> DataFrame:
    """``doc_id, n_words, n_hit, items, contaminated`` for every document.

    ``n_hit`` counts words inside any hit once. A document is contaminated if
    they are at least one in ``share`` of its words.
    """
    words, hits = contaminated_spans(docs, items)
    hits = materialize(hits)
    earlier = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        hits.select("doc_id", "start", "end").distinct()
        .withColumn("reached", F.coalesce(F.max("end").over(earlier), F.lit(0)))
        .groupBy("doc_id").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "reached"))).alias("n_hit"))
    )
    found = hits.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return words.join(covered.join(found, "doc_id"), "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (F.lit(share) * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, with all their columns, that are not contaminated."""
    dirty = materialize(contamination(docs, items).where("contaminated").select("doc_id"))
    return docs.join(dirty, "doc_id", "left_anti").select(*docs.columns)
