"""Runs a function over Arrow batches of texts, with batches small enough for long texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Spark's default of 10,000 rows suits numbers; as many texts fill hundreds of megabytes in each task.
ROWS_PER_BATCH = 1000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """``rows.mapInArrow``; the session's batch size is lowered to ``ROWS_PER_BATCH`` if it is higher."""
    conf = rows.sparkSession.conf
    if not 0 < int(conf.get(_SETTING)) <= ROWS_PER_BATCH:
        conf.set(_SETTING, str(ROWS_PER_BATCH))
    return rows.mapInArrow(function, schema)
