"""Structured Streaming over landing folders of sales lines, and the exactly-once raw table.

Sales lines land as Parquet files in a folder, which is read as a stream. Every
micro-batch is handled in
``foreachBatch`` and written to persistent tables keyed so that replaying a
batch (after a crash, Spark re-runs the last uncommitted batch with the same
id) changes nothing. Progress lives in the checkpoint location, so a stopped
job resumes where it left off, without loss or double counting. No row is
dropped for arriving late: there is no watermark, and state lives in the
tables rather than in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shortfall.functions.dates import utc_date
from shortfall.operators.loads import dedupe_lines
from shortfall.streaming.tables import _exists

# Raw tables are partitioned by the day on which lines landed. Copies of a line
# are identical, so they share it: to drop lines already seen, a batch reads only
# the days of its own lines (whose list reaches the driver), not the whole history.
LANDED_ON = "landed_on"


def _landed_on():
    return F.coalesce(utc_date(F.col("loaded_at")), F.lit("1970-01-01").cast("date"))


def _unseen(spark: SparkSession, rows: DataFrame, table_dir: str, batch_id: int) -> DataFrame:
    """``rows`` once each, minus lines already stored by other batches, reading only the batch's days."""
    existing = read_if_exists(spark, table_dir)
    if existing is None:
        return dedupe_lines(rows)
    days = [r[0] for r in rows.select(LANDED_ON).distinct().collect()]
    seen = existing.where(F.col(LANDED_ON).isin(days) & (F.col("batch_id") != F.lit(batch_id)))
    return dedupe_lines(rows.join(seen.select("line_id"), "line_id", "left_anti"))


def by_day(rows: DataFrame) -> DataFrame:
    """Bring the rows of each day together, so that writing them by day gives few files, however many tasks there are."""
    return rows.hint("rebalance", LANDED_ON)


def landed(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def drain(stream: DataFrame, handler, checkpoint: str) -> None:
    """Drain everything available now, then stop (the job is re-run as files land)."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The table at ``path``, or None before it was first written; a table without rows so far needs ``schema``."""
    if not _exists(spark, path):
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


# Exactly-once raw ingest --------------------------------------------------------


def ingest_lines(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, schema: StructType,
    files_per_batch: int = 1,
) -> DataFrame:
    """Append newly landed lines to a raw table, each ``line_id`` once; returns the table.

    A batch keeps only lines whose id is not yet in the table (copies within
    the batch are identical and collapse), and is written to its own
    ``batch_id`` partitions with overwrite, so a replayed batch replaces
    itself instead of appending twice. Only the days on which the batch's lines
    landed are read to find lines already seen.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(LANDED_ON, _landed_on())
        (
            by_day(_unseen(spark, rows, table_dir, batch_id))
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LANDED_ON, "batch_id")
            .parquet(table_dir)
        )

    drain(landed(spark, source_dir, schema, files_per_batch), handle, checkpoint)
    return spark.read.parquet(table_dir).drop("batch_id", LANDED_ON)
