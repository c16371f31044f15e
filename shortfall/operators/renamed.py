"""Find sales files that were uploaded again under another name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.functions.numbers import exact_sum
from shortfall.operators.loads import current_loads, delivered_lines
from shortfall.session import materialize


def invoices_by_load(lines: DataFrame, loads: DataFrame) -> DataFrame:
    """``load_id, invoice_no`` of the current loads, each pair once, as a written table."""
    return materialize(delivered_lines(lines, loads).select("load_id", "invoice_no").distinct())


def repeated_invoices(invoices: DataFrame) -> DataFrame:
    """The rows of ``invoices_by_load`` whose invoice is in several loads, as a written table."""
    repeated = invoices.groupBy("invoice_no").count().where("count > 1").select("invoice_no")
    return materialize(invoices.join(repeated, "invoice_no", "left_semi").select("load_id", "invoice_no"))


def renamed_uploads(detail: DataFrame, invoices: DataFrame, repeated: DataFrame, loads: DataFrame) -> DataFrame:
    """Pairs of current files that share invoices, and the claims that are raised twice by them.

    ``detail`` is the priced detail of at least the loads in ``repeated``, with ``load_id``
    and ``invoice_no``; ``invoices`` and ``repeated`` come from the functions above. The
    file uploaded first comes first. Only invoices found in several files are paired,
    so the work follows the repeats and not all lines.
    """
    pair = ["load_id", "invoice_no"]
    files = current_loads(loads).join(loads.select("load_id", "loaded_at"), "load_id")
    claims = detail.join(repeated, pair, "left_semi").groupBy(*pair).agg(exact_sum(F.col("total_adjustment")).alias("claim"))
    shared = materialize(
        repeated.join(claims, pair, "left").join(files, "load_id")
        .select("invoice_no", "claim", F.struct("loaded_at", "source_file", "load_id").alias("file")))
    first, second = shared.select("invoice_no", F.col("file").alias("first")), shared.withColumnRenamed("file", "second")
    pairs = first.join(second, "invoice_no").where("first < second").groupBy("first", "second").agg(
        F.count(F.lit(1)).alias("shared_invoices"), exact_sum(F.col("claim")).alias("repeated_adjustment"))
    sizes = invoices.groupBy("load_id").agg(F.count(F.lit(1)).alias("invoices"))

    def size_of(side: str) -> DataFrame:
        return sizes.select(F.col("load_id").alias(f"{side}_load"), F.col("invoices").alias(f"{side}_invoices"))

    return (
        pairs.withColumn("first_load", F.col("first.load_id")).withColumn("second_load", F.col("second.load_id"))
        .join(size_of("first"), "first_load").join(size_of("second"), "second_load")
        .select(F.col("first.source_file").alias("first_file"), F.col("second.source_file").alias("second_file"),
                "shared_invoices", "first_invoices", "second_invoices", "repeated_adjustment")
    )
