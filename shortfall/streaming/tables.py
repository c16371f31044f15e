"""Persistent tables kept current as sales loads arrive.

Rows of a file-versioned table carry the upload they came from
(``source_file``, ``load_id``, ``load_loaded_at``). Merging a batch of loads
makes each touched file's latest upload the only one stored for it: older
uploads of the file are deleted, and a stale upload arriving late is ignored.

Rows are stored by a hash bucket of ``source_file``. A merge writes the buckets
of files whose current upload changed anew, into a folder of its own, and then
appends to a small list which version of each bucket counts. Nothing stored is
overwritten: a merge that stops half-way changes nothing, and readers always see
a whole table. Applying a batch twice gives the same table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.session import materialize

BUCKET = "file_bucket"
VERSION_COLUMNS = ("source_file", "load_id", "load_loaded_at")


def file_bucket(buckets: int):
    return F.pmod(F.xxhash64("source_file"), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def read_versioned(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The table's current rows, or None before its first merge."""
    if not _exists(spark, f"{table_dir}/versions"):
        return None
    newest = F.max_by("version", "written_at").alias("version")
    buckets = spark.read.parquet(f"{table_dir}/versions").groupBy(BUCKET).agg(newest).collect()
    paths = [f"{table_dir}/rows/version={b.version}/{BUCKET}={b[BUCKET]}" for b in buckets]
    rows = spark.read.option("basePath", f"{table_dir}/rows").parquet(*paths)
    return rows.drop("version").where(F.col("source_file").isNotNull())


def _once(rows: DataFrame) -> DataFrame:
    """Rows delivered twice (or a batch applied again) are identical copies: each is kept once."""
    return rows.repartition("source_file", "load_id").distinct()


def merge_file_versions(
    spark: SparkSession,
    table_dir: str,
    rows: DataFrame,
    versions: DataFrame | None = None,
    buckets: int = 64,
    whole_uploads: bool = False,
) -> None:
    """Merge rows of one or more uploads into the table at ``table_dir``.

    ``rows`` must carry ``source_file, load_id, load_loaded_at``; all rows of
    an upload must be in the same batch. ``versions`` lists the batch's
    uploads with the same three columns, so an upload that delivered no rows
    still supersedes older ones (default: the uploads seen in ``rows``). For
    each file the winner is the upload with the latest ``load_loaded_at``
    (ties to the greater ``load_id``) among the stored one and the batch's.
    With ``whole_uploads`` the batch carries all rows of each file it
    touches, which then replace the stored rows even of the same upload.
    """
    rows = rows.withColumn(BUCKET, file_bucket(buckets))
    stored = read_versioned(spark, table_dir)
    incoming = (versions if versions is not None else rows).select(*VERSION_COLUMNS).distinct()
    if stored is not None:
        touched = incoming.select("source_file").distinct()
        current = stored.join(touched, "source_file", "left_semi").select(*VERSION_COLUMNS).distinct()
        candidates = incoming.unionByName(current)
    else:
        candidates = incoming
    latest = F.max(F.struct("load_loaded_at", "load_id")).alias("w")
    # One row per file, written once: its size is known then, so it is sent to the rows instead of both being shuffled.
    winners = materialize(candidates.groupBy("source_file").agg(latest).select(
        "source_file", F.col("w.load_id").alias("win_load")
    ))
    # Files whose winner is a batch upload get rewritten: stored rows of other
    # uploads go, stored rows of the winning upload stay (an upload may span
    # several batches), and the batch's rows of the winner are added.
    replaced = materialize(winners.join(incoming, (winners.source_file == incoming.source_file)
                                        & (winners.win_load == incoming.load_id), "left_semi"))
    new_rows = rows.join(
        winners.select("source_file", F.col("win_load").alias("load_id")), ["source_file", "load_id"], "left_semi"
    )
    # One placeholder row per rewritten bucket, so a bucket left with no rows
    # still has a version, and one in bucket -1 on every merge, so the table
    # carries its schema even before any upload has rows. Readers skip rows
    # without a source file.
    hit = replaced.select(file_bucket(buckets).alias(BUCKET)).distinct().unionByName(
        spark.range(1).select(F.lit(-1).alias(BUCKET))
    )
    placeholders = hit.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields if f.name != BUCKET], BUCKET
    )
    if stored is not None:
        in_hit = stored.join(hit, BUCKET, "left_semi").where(F.col("source_file").isNotNull())
        untouched = in_hit.join(replaced, "source_file", "left_anti")
        same_upload = in_hit.join(
            replaced.select("source_file", F.col("win_load").alias("load_id")), ["source_file", "load_id"], "left_semi"
        )
        added = new_rows.select(*in_hit.columns)
        contents = untouched.unionByName(_once(added if whole_uploads else same_upload.unionByName(added)))
    else:
        contents = _once(new_rows)
    contents = contents.unionByName(placeholders.select(*contents.columns))
    version = f"v{uuid.uuid4().hex}"
    contents.write.partitionBy(BUCKET).parquet(f"{table_dir}/rows/version={version}")
    # One small file at once: until it is there, the earlier versions count.
    hit.distinct().select(
        BUCKET, F.lit(version).alias("version"), F.lit(time.time_ns()).alias("written_at")
    ).coalesce(1).write.mode("append").parquet(f"{table_dir}/versions")


def with_load_versions(lines: DataFrame, loads: DataFrame) -> DataFrame:
    """Attach each line's upload time (``load_loaded_at``) from the load log."""
    return lines.join(
        loads.select("load_id", F.col("loaded_at").alias("load_loaded_at")), "load_id"
    )


def arrival_windows(loads: DataFrame, batches: int) -> list[tuple[int | None, int | None]]:
    """Upload-time windows ``[lo, hi)`` (microseconds) splitting the load log into about equal batches.

    Only ``batches - 1`` boundary values reach the driver, from an
    approximate quantile sketch of the upload times.
    """
    micros = loads.select(F.unix_micros("loaded_at").alias("t"))
    probs = [i / batches for i in range(1, batches)]
    cuts = sorted(set(micros.approxQuantile("t", probs, 0.001))) if probs else []
    edges = [None, *[int(c) for c in cuts], None]
    return [(edges[i], edges[i + 1]) for i in range(len(edges) - 1)]


def loads_in_window(loads: DataFrame, window: tuple[int | None, int | None]) -> DataFrame:
    lo, hi = window
    t = F.unix_micros("loaded_at")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (t >= F.lit(lo))
    if hi is not None:
        cond = cond & (t < F.lit(hi))
    return loads.where(cond)
