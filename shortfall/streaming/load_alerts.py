"""Alerts on uploads whose lines differ in number from what was declared."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shortfall.streaming.arrivals import SETTLE, follow_uploads, write_part
from shortfall.streaming.ingest import drain, landed, read_if_exists

_RECORD_SCHEMA = "load_id long, source_file string, declared_rows long, loaded_at timestamp"
ALERT_SCHEMA = "load_id long, source_file string, declared_rows long, arrived_rows long"


def track_load_alerts(
    spark: SparkSession, lines_dir: str, loads_dir: str, state_dir: str, checkpoint: str,
    lines_schema: StructType, loads_schema: StructType,
    settle: dt.timedelta = SETTLE, landed_until: dt.datetime | None = None, files_per_batch: int = 1,
) -> DataFrame:
    """Follow the landing folders of lines and of upload records; returns all alerts so far.

    An upload is judged when its lines have landed (see ``arrivals``), and its
    alert is added to the table in ``state_dir/alerts`` at that moment, once and
    for good. That table can be read as a stream. Repeated deliveries of a line
    count once, and an upload without any lines is judged too.
    """
    records, alerts = f"{state_dir}/loads", f"{state_dir}/alerts"

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_part(batch.select("load_id", "source_file", "declared_rows", "loaded_at").distinct(), records, "batch_id", batch_id)

    def judge(due: DataFrame, lines: DataFrame, number: int) -> None:
        arrived = lines.groupBy("load_id").agg(F.count_distinct("line_id").alias("arrived_rows"))
        wrong = (
            due.join(arrived, "load_id", "left").withColumn("arrived_rows", F.coalesce("arrived_rows", F.lit(0)).cast("long"))
            .where("arrived_rows != declared_rows").select("load_id", "source_file", "declared_rows", "arrived_rows")
        )
        told = read_if_exists(spark, alerts, f"{ALERT_SCHEMA}, pass int")
        if told is not None:
            wrong = wrong.join(told.where(F.col("pass") != number), "load_id", "left_anti")
        write_part(wrong, alerts, "pass", number)

    def known() -> DataFrame:
        return spark.read.schema(_RECORD_SCHEMA).parquet(records).distinct()

    drain(landed(spark, loads_dir, loads_schema, files_per_batch), keep, f"{checkpoint}/loads")
    narrow = StructType([f for f in lines_schema if f.name in ("line_id", "load_id", "loaded_at")])
    follow_uploads(spark, lines_dir, state_dir, f"{checkpoint}/lines", narrow, known, judge, settle, landed_until, files_per_batch)
    found = read_if_exists(spark, alerts, f"{ALERT_SCHEMA}, pass int")
    return spark.createDataFrame([], ALERT_SCHEMA) if found is None else found.drop("pass")
