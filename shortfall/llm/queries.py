"""Reports over a folder of corpus tables: each operator applied to its whole table.

Every function takes the session and the folder and returns a DataFrame with one
row per document, page or conversation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.llm import contamination, filter_audit, language, licenses, mixing, near_duplicates, neighbours, pages, quality, secrets, shards
from shortfall.session import checkpoint_dir


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three basic kinds, and all spans as ``kind:start:end``."""
    versions = _read(spark, data_dir, "documents").select(F.col("doc_id").alias("path"), F.col("text").alias("content"))
    found = secrets.findings(versions, f"{checkpoint_dir(spark)}/secret-ledgers/{uuid.uuid4().hex}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    basic = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        F.col("path").alias("doc_id"), count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or contains, with the sentences that show it."""
    return licenses.detect_licenses(_read(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of each document."""
    return mixing.mixed_words(_read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a model that learned from two thirds of them."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = language.train(docs.where(~held_out), language.default_vocabulary())
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each document: words hit, items found, and whether it is contaminated."""
    found = contamination.contamination(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "items",
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    found = pages.extract_articles(_read(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of each document, and whether it passes on its own and by its host."""
    return quality.judge(_read(spark, data_dir, "documents")).select("doc_id", *quality.COUNTS, "base_failed", "kept", "host")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, of which the first is kept."""
    return near_duplicates.group_duplicates(_read(spark, data_dir, "documents"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token sequences of all documents in training order, as binary shards."""
    return shards.training_shards(_read(spark, data_dir, "documents"), shards.default_ranks())


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, step by step in every order."""
    failures = filter_audit.text_failures(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))
    found = filter_audit.interactions(failures, filter_audit.TEXT_FILTERS, "source", ["good", "toxic"])
    return found.withColumnsRenamed({"lost_good": "good_lost", "lost_toxic": "toxic_lost"})


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours, among all vectors, of those whose id is divisible by 20."""
    vectors = _read(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)
