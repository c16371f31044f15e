"""Publish a run's reports as datasets, one folder per report.

The whole run is all-or-nothing: required columns are checked before any
job starts, and a run where nothing matched writes its match reports but
no detail-based summaries. Each dataset is written by Spark's own commit
protocol, so a lost executor retries its task instead of leaving a partial
report behind.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shortfall.operators import reports
from shortfall.plans.reconcile import Reconciliation
from shortfall.session import checkpoint_dir


class EmptyDetailError(RuntimeError):
    """Nothing matched, so there is no detail to export."""


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def run_counts(run: Reconciliation) -> DataFrame:
    """Cost rows read, sales lines read, names corrected and names left unmatched."""
    status = run.resolution.agg(
        F.count_if(F.col("status") == "fuzzy").alias("corrected_names"),
        F.count_if(F.col("status") == "unmatched").alias("unmatched_names"),
    )
    cost_rows = run.cost_raw.agg(F.count(F.lit(1))).scalar()
    sales_rows = run.sales_raw.agg(F.count(F.lit(1))).scalar()
    metrics = status.select(
        cost_rows.alias("cost_rows"), sales_rows.alias("sales_rows"), "corrected_names", "unmatched_names"
    )
    return metrics.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value"))
                for m in ("cost_rows", "sales_rows", "corrected_names", "unmatched_names")
            ])
        ).alias("m")
    ).select("m.*")


class UnequalReadBackError(RuntimeError):
    """A written dataset does not read back as the rows that went into it."""


def _contents(df: DataFrame) -> list:
    """Aggregates that tell whether two tables hold the same rows, in any order."""
    return [
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")), F.lit(0)).alias("values"),
    ]


def _write_checked(df: DataFrame, path: str) -> DataFrame:
    """Write ``df``, read it back and compare rows and values; what went in is measured as it is written."""
    written_rows = Observation()
    _write(df.observe(written_rows, *_contents(df)), path)
    written = df.sparkSession.read.parquet(path)
    if written.agg(*_contents(written)).first().asDict() != written_rows.get:
        raise UnequalReadBackError(f"{path} does not hold the rows written to it")
    return written


def export_reports(run: Reconciliation, out_dir: str) -> DataFrame:
    """Write detail and both summaries, and the match reports when non-empty.

    Refuses (raises ``EmptyDetailError``) when the detail is empty. The lines
    are priced once: the summaries are taken from the written detail. Returns
    ``dataset, rows`` for each dataset after comparing it, as read back, with
    what was written.
    """
    if run.detail.isEmpty():
        raise EmptyDetailError("no sales line matched a cost row; nothing to export")
    detail = _write_checked(run.detail, f"{out_dir}/adjustment_detail")
    datasets = {"party_summary": reports.party_summary(detail), "product_summary": reports.product_summary(detail)}
    if not run.corrections.isEmpty():
        datasets["name_corrections"] = run.corrections
    if not run.unmatched.isEmpty():
        datasets["unmatched_products"] = run.unmatched
    written = {"adjustment_detail": detail}
    for name, df in datasets.items():
        written[name] = _write_checked(df, f"{out_dir}/{name}")
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows") for name, df in written.items()]
    return reduce(DataFrame.unionByName, counts)


def publish_run(run: Reconciliation, out_dir: str, detail: DataFrame | None = None) -> DataFrame:
    """The whole run: detail, summaries, match reports, metrics and counts, then the detail read back.

    ``detail`` may give the run's detail with other identifying columns.
    Corrections and unmatched names are written only when non-empty. When
    nothing matched, the detail is written empty (with its full schema) with
    the match reports, and no summaries follow.
    """
    detail = run.detail if detail is None else detail
    spark = detail.sparkSession
    _write(detail, f"{out_dir}/adjustment_detail")
    written = spark.read.parquet(f"{out_dir}/adjustment_detail")
    if not run.corrections.isEmpty():
        _write(run.corrections, f"{out_dir}/name_corrections")
    if not run.unmatched.isEmpty():
        _write(run.unmatched, f"{out_dir}/unmatched_products")
    if not written.isEmpty():
        _write(reports.party_summary(written), f"{out_dir}/party_summary")
        _write(reports.product_summary(written), f"{out_dir}/product_summary")
        _write(reports.headline_metrics(written), f"{out_dir}/headline_metrics")
        _write(run_counts(run), f"{out_dir}/run_counts")
    return written


def no_match_summary(run: Reconciliation) -> DataFrame:
    """Detail rows, unmatched names and corrections of a run, as one row."""
    return run.resolution.agg(
        F.count_if(F.col("status") == "unmatched").alias("unmatched_names"),
        F.count_if(F.col("status") == "fuzzy").alias("corrections"),
    ).select(
        run.detail.agg(F.count(F.lit(1))).scalar().alias("detail_rows"), "unmatched_names", "corrections"
    )


def fresh_output_dir(spark, kind: str = "reports") -> str:
    """A new folder under the shared checkpoint folder for one run's datasets."""
    return f"{checkpoint_dir(spark)}/{kind}/{uuid.uuid4().hex}"
