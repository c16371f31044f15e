"""Hands on each upload once, as soon as all of its lines have landed.

Lines land within moments of their upload, but in any number of files. They are
stored by the day on which they landed. An upload is due once lines have landed that
are younger than it by ``settle``. It is then handed on with all of its lines, and a
record of that is kept, so that no later batch and no restart hands it on again. If
new lines of it turn up even later, it is handed on once more with all of them;
repeated deliveries of known lines do not count.

Uploads are handed on in numbered passes, one for each run. A pass is recorded after its results are
written. If a job stops in between, the next pass has the same number and writes
over those results. One job at a time may use a state folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from shortfall.functions.dates import utc_date
from shortfall.session import materialize
from shortfall.streaming.ingest import LANDED_ON, by_day, drain, landed, read_if_exists

#: Lines of an upload land within this time after it.
SETTLE = dt.timedelta(minutes=10)
_RECORD = ("load_id", "source_file", "loaded_at")


def write_part(rows: DataFrame, folder: str, part: str, value: int) -> None:
    """Write ``rows`` as one part of a table, in place of what an interrupted run left there."""
    rows.withColumn(part, F.lit(value)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(part).parquet(folder)


def handed_on(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """``load_id, source_file, loaded_at, pass, last_batch`` of uploads handed on so far; None before the first."""
    return read_if_exists(spark, f"{state_dir}/handed_on")


def follow_uploads(
    spark: SparkSession, lines_dir: str, state_dir: str, checkpoint: str, schema: StructType,
    uploads: Callable[[], DataFrame], handle: Callable[[DataFrame, DataFrame, int], None],
    settle: dt.timedelta = SETTLE, landed_until: dt.datetime | None = None, files_per_batch: int = 1,
) -> None:
    """Read all lines that have landed, then call ``handle`` with the uploads that are due, their lines and the pass.

    ``schema`` has ``line_id``, ``load_id`` and ``loaded_at``; only its columns are
    stored. ``uploads`` gives the log of uploads as known at that moment. All lines
    of uploads up to ``landed_until`` count as landed.
    """
    clock = f"{state_dir}/clock"
    stored_schema = StructType([*schema.fields, StructField(LANDED_ON, DateType()), StructField("batch_id", IntegerType())])

    def store(batch: DataFrame, batch_id: int) -> None:
        # Repeated deliveries are stored too: they can come in another batch anyway, so they are dropped when an upload is handed on.
        rows = batch.select(*schema.names)
        by_day(rows.withColumn(LANDED_ON, utc_date(F.col("loaded_at")))).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(LANDED_ON, "batch_id").parquet(f"{state_dir}/lines")
        write_part(rows.agg(F.max(F.unix_micros("loaded_at")).alias("newest")), clock, "batch_id", batch_id)

    # Files may come in any order within a run, so nothing is judged before all of them are in.
    drain(landed(spark, lines_dir, schema, files_per_batch), store, checkpoint)
    stored = read_if_exists(spark, f"{state_dir}/lines", stored_schema)
    if stored is None:
        stored = spark.createDataFrame([], stored_schema)
        newest = last_batch = None
    else:
        newest, last_batch = spark.read.parquet(clock).agg(F.max("newest"), F.max("batch_id")).first()

    settled = F.lit(False) if newest is None else F.unix_micros("loaded_at") <= newest - settle // dt.timedelta(microseconds=1)
    if landed_until is not None:
        settled = settled | (F.col("loaded_at") <= F.lit(landed_until))
    due, done, number = uploads().where(settled), handed_on(spark, state_dir), 0
    if done is not None:
        number, seen = done.agg(F.max("pass") + 1, F.max("last_batch")).first()
        late = _uploads_with_new_lines(stored, done, -1 if seen is None else seen)
        due = due.join(done, "load_id", "left_anti").unionByName(uploads().join(late, "load_id", "left_semi"))
    due = materialize(due)
    oldest = due.agg(F.min(utc_date(F.col("loaded_at")))).first()[0]
    if oldest is None:
        return
    lines = stored.where(F.col(LANDED_ON) >= F.lit(oldest)).join(due, "load_id", "left_semi")
    handle(due, lines.select(*schema.names).distinct(), number)
    # One row for each upload; a single file is there as a whole or not at all.
    due.select(*_RECORD, F.lit(number).alias("pass"), F.lit(last_batch).cast("int").alias("last_batch")).coalesce(1).write.mode(
        "append").parquet(f"{state_dir}/handed_on")


def _uploads_with_new_lines(stored: DataFrame, done: DataFrame, seen: int) -> DataFrame:
    """Uploads handed on before that got lines in batches after ``seen`` which were not there until then."""
    late = materialize(
        stored.where(F.col("batch_id") > seen).join(done.groupBy("load_id").agg(F.min("loaded_at").alias("at")), "load_id")
        .select("load_id", "line_id", "at").distinct())
    oldest = late.agg(F.min(utc_date(F.col("at")))).first()[0]
    if oldest is None:
        return late.select("load_id")
    known = stored.where((F.col(LANDED_ON) >= F.lit(oldest)) & (F.col("batch_id") <= seen))
    return late.join(known, ["load_id", "line_id"], "left_anti").select("load_id").distinct()
