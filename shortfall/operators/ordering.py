"""Dense 1-based positions in sorted order without funnelling a group through one task.

A ``row_number`` window partitioned by a low-cardinality key sends every row
of that key to a single task. Here the rows are range-partitioned and sorted
within partitions instead; each row's position inside its partition comes
from ``monotonically_increasing_id`` (its low 33 bits), and a table of
per-partition counts, one row per partition and group, supplies the offsets.
That table is bounded by the number of partitions, which is what makes it
safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_LOCAL_BITS = 33


def with_positions(df: DataFrame, group_col: str, order_col: str, name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based rank of ``order_col`` within ``group_col`` (values assumed distinct)."""
    ranged = (
        df.repartitionByRange(group_col, order_col)
        .sortWithinPartitions(group_col, order_col)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    counts = ranged.groupBy("_part", group_col).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", group_col, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        ranged.join(F.broadcast(offsets), ["_part", group_col])
        .withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("int"))
        .drop("_mid", "_part", "_local", "_first", "_offset")
    )
