"""Claim totals per customer that follow the uploads.

Each upload is priced once, when all of its lines have landed, and summed by
customer. What it changes is its sums minus those of the upload of the same file
that it replaces. These changes, added up in the order of the uploads, give the
customer's new totals after each upload, and are written to a log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from shortfall.functions.numbers import SCALE, huge_part, ten_thousandths
from shortfall.plans.reconcile import reconcile
from shortfall.session import materialize
from shortfall.sources.tables import REQUIRED_SALES_COLUMNS
from shortfall.streaming.arrivals import SETTLE, follow_uploads, handed_on, write_part
from shortfall.streaming.ingest import read_if_exists

# Money and stock units are kept as whole ten-thousandths, and huge values apart, so that taking them back leaves nothing.
_SUMS = ("lines", "lines_with_adj", "total_qty", "adj_units", "strip_units", "huge_adj", "huge_strips")
TOTALS_SCHEMA = (
    "party_name string, lines long, lines_with_adj long, total_qty double, total_adjustment double, total_strips double")
_VERSION = ("load_id", "pass")
_SUMS_SCHEMA = (
    "party_name string, load_id long, lines long, lines_with_adj long, total_qty double, adj_units decimal(38,0), "
    "strip_units decimal(38,0), huge_adj double, huge_strips double, pass int")


def _summed(detail: DataFrame) -> DataFrame:
    money, strips = F.col("total_adjustment"), F.col("adj_qty_strips")
    return detail.where(F.col("party_name").isNotNull()).groupBy("party_name", "load_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(money > 0).alias("lines_with_adj"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("total_qty"),
        *[F.coalesce(F.sum(ten_thousandths(c)), F.lit(0)).cast("decimal(38,0)").alias(n) for c, n in ((money, "adj_units"), (strips, "strip_units"))],
        *[F.coalesce(F.sum(huge_part(c)), F.lit(0.0)).alias(n) for c, n in ((money, "huge_adj"), (strips, "huge_strips"))],
    )


def _amounts() -> list[Column]:
    return [F.col("lines").cast("long").alias("lines"), F.col("lines_with_adj").cast("long").alias("lines_with_adj"), "total_qty",
            (F.col("adj_units").cast("double") / SCALE + F.col("huge_adj")).alias("total_adjustment"),
            (F.col("strip_units").cast("double") / SCALE + F.col("huge_strips")).alias("total_strips")]


def _current(versions: DataFrame) -> DataFrame:
    """The version of each file that counts: of its newest upload, as handed on last."""
    newest = F.max(F.struct("loaded_at", *_VERSION)).alias("v")
    return versions.groupBy("source_file").agg(newest).select("source_file", "v.*")


def _changes(applied: DataFrame, sums: DataFrame) -> DataFrame:
    """What each applied upload changes for its customers: its own sums minus those of the version it replaced.

    ``sums`` has all versions and grows with every pass, so both are looked up in one pass over it.
    """
    at = ["loaded_at", F.col("load_id").alias("changed_by")]
    versions = applied.select(*at, *_VERSION, F.lit(False).alias("taken_back")).unionByName(
        applied.select(*at, "replaced.*", F.lit(True).alias("taken_back")))
    signed = [F.when(F.col("taken_back"), -F.col(c)).otherwise(F.col(c)).alias(c) for c in _SUMS]
    return versions.join(sums, list(_VERSION)).select("loaded_at", F.col("changed_by").alias("load_id"), "party_name", *signed).groupBy(
        "loaded_at", "load_id", "party_name").agg(*[F.sum(c).alias(c) for c in _SUMS])


def stream_party_claims(
    spark: SparkSession, lines_dir: str, state_dir: str, checkpoint: str, lines_schema: StructType,
    cost_raw: DataFrame, loads: DataFrame,
    settle: dt.timedelta = SETTLE, landed_until: dt.datetime | None = None, files_per_batch: int = 1,
) -> DataFrame:
    """Keep claim totals per customer current as lines land; returns the totals.

    ``loads`` is the log of uploads so far. Lines whose upload is not in it yet
    are kept for a later run. An upload without lines still takes back what its
    file had before. ``totals_by_load`` reads the log of changes.
    """
    parts, log = f"{state_dir}/contributions", f"{state_dir}/totals_by_load"

    def price(due: DataFrame, lines: DataFrame, number: int) -> None:
        run = reconcile(cost_raw, lines, carry=("load_id",))
        write_part(_summed(run.detail_wide), parts, "pass", number)
        known = due.select("source_file", "loaded_at", "load_id", F.lit(number).alias("pass"))
        earlier = handed_on(spark, state_dir)
        before = known.limit(0) if earlier is None else materialize(_current(earlier))
        # A late record of an upload that was replaced long ago changes nothing.
        order = Window.partitionBy("source_file").orderBy("loaded_at", *_VERSION)
        chain = before.unionByName(known).withColumn("replaced", F.lag(F.struct(*_VERSION)).over(order)).join(
            before.select("source_file", F.struct("loaded_at", *_VERSION).alias("old")), "source_file", "left")
        applied = materialize(chain.where(
            (F.col("pass") == number) & (F.col("old").isNull() | (F.struct("loaded_at", *_VERSION) > F.col("old")))))

        sums = spark.read.schema(_SUMS_SCHEMA).parquet(parts)
        changes = materialize(_changes(applied, sums))
        earlier_sums = sums.where(F.col("pass") < number).join(before, list(_VERSION), "left_semi")
        start = earlier_sums.join(changes.select("party_name").distinct(), "party_name", "left_semi").groupBy(
            "party_name").agg(*[F.sum(c).alias(c) for c in _SUMS]).select(
            F.lit(None).cast("timestamp").alias("loaded_at"), F.lit(None).cast("long").alias("load_id"), "party_name", *_SUMS)
        so_far = Window.partitionBy("party_name").orderBy("loaded_at", "load_id").rowsBetween(Window.unboundedPreceding, 0)
        totals = start.unionByName(changes).withColumns({c: F.sum(c).over(so_far) for c in _SUMS}).where("load_id is not null")
        write_part(totals.select("load_id", "loaded_at", "party_name", *_amounts()), log, "pass", number)

    columns = ("line_id", "load_id", "loaded_at", *REQUIRED_SALES_COLUMNS)
    narrow = StructType([f for f in lines_schema if f.name in columns])
    follow_uploads(spark, lines_dir, state_dir, checkpoint, narrow, lambda: loads, price, settle, landed_until, files_per_batch)
    return party_totals(spark, state_dir)


def party_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Claim totals per customer over the current upload of each file."""
    sums = read_if_exists(spark, f"{state_dir}/contributions", _SUMS_SCHEMA)
    done = handed_on(spark, state_dir)
    if sums is None or done is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return (
        sums.join(_current(done), list(_VERSION), "left_semi").groupBy("party_name").agg(*[F.sum(c).alias(c) for c in _SUMS])
        .select("party_name", *_amounts()).orderBy(F.desc("total_adjustment"), F.asc("party_name"))
    )


def totals_by_load(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """``load_id, loaded_at``, and the totals after that upload of each customer whose totals it touched."""
    found = read_if_exists(spark, f"{state_dir}/totals_by_load", f"load_id long, loaded_at timestamp, {TOTALS_SCHEMA}, pass int")
    return None if found is None else found.drop("pass")
