"""A set of whole numbers as a bitmap of fixed size, to drop rows early in tasks.

The bitmap keeps the low bits of each number, so it may let others pass but
never drops one of the set. A join after it decides. Its size does not grow with
the set, so it is safe to send to every task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 25  # 4 MB
#: Bits of one row of Spark's bitmap aggregate.
_BUCKET = 8 * 4096


def bitmap(numbers: DataFrame) -> np.ndarray:
    """The bitmap of a table's only column."""
    bit = F.col(numbers.columns[0]).cast("long").bitwiseAND(F.lit((1 << BITS) - 1))
    rows = (
        numbers.select(F.shiftright(bit, 15).alias("bucket"), bit.bitwiseAND(F.lit(_BUCKET - 1)).alias("bit"))
        .where(F.col("bit").isNotNull())
        .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    )
    out = np.zeros((1 << BITS) // 8, np.uint8)
    for row in rows:
        out[row.bucket * 4096 : (row.bucket + 1) * 4096] = np.frombuffer(bytes(row.bits), np.uint8)
    return out


def may_hold(held: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """For each number, whether the set may have it."""
    bit = numbers.astype(np.uint64) & np.uint64((1 << BITS) - 1)
    return (held[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
