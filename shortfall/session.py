"""Spark session settings the jobs are tuned for, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the plans rely on: adaptive execution re-plans joins from measured
# sizes (broadcasting only sides under the threshold), coalesces small shuffle
# partitions and splits skewed join partitions. Timestamps are read in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shortfall", **conf: str) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` applied; ``conf`` overrides it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, read from the session.

    Iterative and incremental jobs cut lineage and keep state there. On a
    cluster it must be set (``spark.checkpoint.dir``) to storage every
    executor can reach. Only a single-machine session (``local`` master) with
    no folder set gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before running this job"
            )
        directory = tempfile.mkdtemp(prefix="shortfall-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(directory)
    return sc.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a table in the shared checkpoint folder and read it back.

    Used for small intermediates (distinct names, the name resolution) that
    several branches of a plan read: the large input is scanned once for
    them, the lineage is cut, and a lost executor never forces the upstream
    work to rerun. A single write job replaces ``checkpoint(eager=True)``,
    which computes its input twice (once to count, once to save).
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
