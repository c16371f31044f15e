"""Sales uploads: duplicate deliveries, file revisions and completeness.

Sales lines arrive in loads, one per uploaded workbook. A line may be
delivered more than once (same ``line_id``, identical values), and a file
uploaded again replaces every line of its earlier uploads. The *current*
load of a file is the one with the latest ``loaded_at``, ties going to the
greater ``load_id``.

The load log is small next to the lines (one row per upload), so the joins
against it are planned as broadcast hash joins by adaptive execution once its
measured size is under the broadcast threshold, and as shuffle joins otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LINE_COLUMNS = (
    "line_id", "load_id", "source_file", "source_row", "invoice_no", "invoice_date",
    "party_name", "product_name", "quantity", "free_qty", "selling_price", "batch_no",
    "expiry", "mrp", "loaded_at",
)

# Sheet columns compared when a file is uploaded again.
COMPARED_COLUMNS = ("party_name", "product_name", "quantity", "free_qty", "selling_price")


def dedupe_lines(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep each delivered line once; lines with equal content but other ids stay.

    Copies of a line are identical in every column, so a plain ``distinct``
    over the wanted columns (``line_id`` among them) keeps exactly one row per
    ``line_id``. It runs as a hash aggregate, where keeping "any row per id" would
    need a sort-based one. Few lines are copies, so combining them before the shuffle
    would fill the memory of the scan tasks with whole lines and save next to nothing:
    lines are dealt out by their id first, and each task compares only its share.
    """
    if columns is not None:
        lines = lines.select(*columns)
    return lines.repartition("line_id").distinct()


def current_loads(loads: DataFrame) -> DataFrame:
    """``(source_file, load_id)`` of each file's current load.

    One partial-then-final aggregate over the load log: no sort, and at most
    one row per file leaves each map task.
    """
    latest = F.max(F.struct("loaded_at", "load_id")).alias("latest")
    return loads.groupBy("source_file").agg(latest).select(
        "source_file", F.col("latest.load_id").alias("load_id")
    )


def delivered_lines(lines: DataFrame, loads: DataFrame) -> DataFrame:
    """Lines of current loads with repeated deliveries, for uses that repeats cannot change."""
    return lines.join(current_loads(loads).select("load_id"), "load_id", "left_semi")


def current_lines(
    lines: DataFrame, loads: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Lines of current loads only, each ``line_id`` once.

    Lines of superseded uploads are gone even when the new upload lacks their
    sheet row, and lines whose load is unknown are dropped. The result depends
    only on the tables, not on the order loads arrived. ``columns`` limits the
    output (and the deduplication shuffle) to the columns a job needs.
    """
    return dedupe_lines(delivered_lines(lines, loads), columns)


def load_completeness(lines: DataFrame, loads: DataFrame) -> DataFrame:
    """Per upload: declared rows, rows that arrived, whether complete and current."""
    arrived = lines.groupBy("load_id").agg(
        F.count_distinct("line_id").alias("arrived_rows"),
        F.count(F.lit(1)).alias("delivered_rows"),
    )
    current = current_loads(loads).select("load_id", F.lit(True).alias("is_current"))
    return (
        loads.select("load_id", "source_file", "declared_rows")
        .join(arrived, "load_id", "left")
        .join(current, "load_id", "left")
        .select(
            "load_id",
            "source_file",
            "declared_rows",
            F.coalesce("arrived_rows", F.lit(0)).cast("long").alias("arrived_rows"),
            (F.coalesce("arrived_rows", F.lit(0)) == F.col("declared_rows")).alias("complete"),
            F.coalesce("is_current", F.lit(False)).alias("is_current"),
            (F.coalesce("delivered_rows", F.lit(0)) - F.coalesce("arrived_rows", F.lit(0)))
            .cast("long")
            .alias("duplicate_deliveries"),
        )
    )


def revision_diff(lines: DataFrame, loads: DataFrame) -> DataFrame:
    """For each file uploaded twice or more: what its current upload changed.

    Compares the current upload with the next-latest one, matching lines by
    sheet row: rows added, removed, changed (any compared column differs,
    null equal to null) and unchanged.
    """
    order = Window.partitionBy("source_file").orderBy(F.desc("loaded_at"), F.desc("load_id"))
    ranked = (
        loads.select("source_file", "load_id", "loaded_at")
        .withColumn("version", F.row_number().over(order))
        .where(F.col("version") <= 2)
    )
    revised = ranked.groupBy("source_file").agg(
        F.max(F.when(F.col("version") == 1, F.col("load_id"))).alias("current_load_id"),
        F.max(F.when(F.col("version") == 2, F.col("load_id"))).alias("previous_load_id"),
    ).where(F.col("previous_load_id").isNotNull())

    compared = revised.select(F.explode(F.array("current_load_id", "previous_load_id")).alias("load_id"))
    rows = dedupe_lines(lines.join(compared, "load_id", "left_semi"), ["line_id", "load_id", "source_row", *COMPARED_COLUMNS]).drop("line_id")
    cur = rows.join(
        revised.select("source_file", F.col("current_load_id").alias("load_id"), "current_load_id"),
        "load_id",
    ).drop("load_id")
    prev = rows.join(
        revised.select("source_file", F.col("previous_load_id").alias("load_id")),
        "load_id",
    ).drop("load_id")
    cur = cur.select("source_file", "source_row", *[F.col(c).alias("cur_" + c) for c in COMPARED_COLUMNS],
                     F.lit(True).alias("in_cur"))
    prev = prev.select("source_file", "source_row", *[F.col(c).alias("prev_" + c) for c in COMPARED_COLUMNS],
                       F.lit(True).alias("in_prev"))
    both = cur.join(prev, ["source_file", "source_row"], "full_outer")
    in_both = F.col("in_cur").isNotNull() & F.col("in_prev").isNotNull()
    same = F.lit(True)
    for c in COMPARED_COLUMNS:
        same = same & F.col("cur_" + c).eqNullSafe(F.col("prev_" + c))
    counts = both.groupBy("source_file").agg(
        F.count_if(F.col("in_prev").isNull()).alias("added"),
        F.count_if(F.col("in_cur").isNull()).alias("removed"),
        F.count_if(in_both & ~same).alias("changed"),
        F.count_if(in_both & same).alias("same"),
    )
    return revised.join(counts, "source_file", "left").select(
        "source_file",
        "current_load_id",
        "previous_load_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("added", "removed", "changed", "same")],
    )
