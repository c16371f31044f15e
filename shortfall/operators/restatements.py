"""How claims change after uploads that came late or were sent again.

A load is current from its upload until a later load of its file. Each report
prices the lines of all loads that it needs once, and tells the states of the
books apart by these spans. ``detail`` is the priced detail of those loads, carrying
``load_id`` and, where stated, ``invoice_no`` and ``invoice_date``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shortfall.functions.dates import utc_month
from shortfall.functions.numbers import exact_sum
from shortfall.operators.reports import claim_totals
from shortfall.session import materialize

_AMOUNTS = ("total_adjustment", "adj_qty_strips")


def load_spans(loads: DataFrame) -> DataFrame:
    """``load_id, source_file, since, until`` of each load; ``until`` is null for current loads."""
    uploads = Window.partitionBy("source_file").orderBy("loaded_at", "load_id")
    return loads.select(
        "load_id", "source_file", F.col("loaded_at").alias("since"), F.lead("loaded_at").over(uploads).alias("until"))


def closing_months(loads: DataFrame) -> Column:
    """All months with an upload, in order, as an array. There is one entry a month, however many loads."""
    months = loads.select(utc_month(F.col("loaded_at")).alias("month")).distinct().orderBy("month").collect()
    return F.array(*[F.lit(m.month) for m in months]).cast("array<date>")


def loads_at_closings(loads: DataFrame, closings: Column) -> DataFrame:
    """``load_id, closing_month`` for each of the months ``closings`` at whose end a load was current."""
    first, gone = utc_month(F.col("since")), utc_month(F.col("until"))
    current = F.filter(closings, lambda month: (month >= first) & (gone.isNull() | (month < gone)))
    return load_spans(loads).select("load_id", F.explode(current).alias("closing_month"))


def claim_development(detail: DataFrame, spans: DataFrame, closings: Column) -> DataFrame:
    """The claims of each invoice month as known at each month-end, and their change since the one before.

    ``detail`` carries ``invoice_date`` and has the loads of ``spans``, which
    comes from ``loads_at_closings``. Months are listed from the first month-end
    that knows a priced line of them, also if their lines were withdrawn later.
    """
    by_load = detail.groupBy("load_id", utc_month(F.col("invoice_date")).alias("invoice_month")).agg(*claim_totals())
    known = by_load.join(spans, "load_id").groupBy("invoice_month", "closing_month").agg(
        F.sum("lines").alias("lines"), F.sum("lines_with_adj").alias("lines_with_adj"),
        exact_sum(F.col("total_adjustment")).alias("total_adjustment"), exact_sum(F.col("total_strips")).alias("total_strips"))
    # A few rows for each month, which both branches read.
    known = materialize(known)
    firsts = known.groupBy("invoice_month").agg(F.min("closing_month").alias("first"))
    every = firsts.select("invoice_month", F.explode(F.filter(closings, lambda month: month >= F.col("first"))).alias("closing_month"))
    full = every.join(known, ["invoice_month", "closing_month"], "left").na.fill(0)
    before = F.lag("total_adjustment").over(Window.partitionBy("invoice_month").orderBy("closing_month"))
    return full.withColumn("change", F.coalesce(_difference(F.col("total_adjustment"), before), F.lit(0.0)))


def _difference(now: Column, then: Column) -> Column:
    """The difference of two sums with four decimals, free of the error of subtracting doubles."""
    return F.rint((now - then) * 1e4) / 1e4 + 0.0


def newest_two(loads: DataFrame) -> DataFrame:
    """``load_id, source_file, is_current`` of the current and the previous load of files that were sent again."""
    newest_first = Window.partitionBy("source_file").orderBy(F.desc("loaded_at"), F.desc("load_id"))
    return (
        loads.select("load_id", "source_file", F.row_number().over(newest_first).alias("version"),
                     F.count(F.lit(1)).over(Window.partitionBy("source_file")).alias("versions"))
        .where("versions > 1 and version <= 2").select("load_id", "source_file", (F.col("version") == 1).alias("is_current"))
    )


def claim_restatements(detail: DataFrame, loads: DataFrame) -> DataFrame:
    """Invoices whose claim changed when their file was sent again, with both amounts and the difference.

    ``detail`` carries ``invoice_no`` and has the loads of ``newest_two``.
    """
    is_current = F.col("is_current")

    def sums(amount: str, name: str) -> list[Column]:
        c = F.col(amount)
        return [exact_sum(F.when(~is_current, c)).alias(f"previous_{name}"), exact_sum(F.when(is_current, c)).alias(f"current_{name}"),
                exact_sum(F.when(is_current, c).otherwise(-c)).alias(f"{name}_change")]

    return (
        detail.join(newest_two(loads), "load_id").groupBy("source_file", "invoice_no", "party_name")
        .agg(*sums("total_adjustment", "adjustment"), *sums("adj_qty_strips", "strips"))
        .where("adjustment_change != 0 or strips_change != 0")
    )


def last_notes(notes: DataFrame) -> DataFrame:
    """``party_name, month, sent_at`` of the last note sent to each customer for each month."""
    month = F.trunc("month", "month").alias("month")
    return notes.where("party_name is not null").groupBy("party_name", month).agg(F.max("sent_at").alias("sent_at"))


def claims_awaiting_note(detail: DataFrame, loads: DataFrame, notes: DataFrame) -> DataFrame:
    """What changed in a customer's month since the last note for it was sent, by invoice.

    ``detail`` carries ``invoice_no`` and ``invoice_date`` and has all loads.
    """
    # Summed by invoice and load first, so that a large customer's lines do not meet at its notes.
    by_load = (
        detail.where("party_name is not null")
        .groupBy("party_name", utc_month(F.col("invoice_date")).alias("month"), "invoice_no", "load_id")
        .agg(*[exact_sum(F.col(c)).alias(c) for c in _AMOUNTS])
    )
    now = F.col("until").isNull()
    then = (F.col("since") <= F.col("sent_at")) & (now | (F.col("until") > F.col("sent_at")))
    sign = now.cast("int") - then.cast("int")
    changed = (
        by_load.join(load_spans(loads), "load_id").join(last_notes(notes), ["party_name", "month"])
        .groupBy("party_name", "month", "invoice_no").agg(
            exact_sum(sign * F.col("total_adjustment")).alias("adjustment_change"),
            exact_sum(sign * F.col("adj_qty_strips")).alias("strips_change"))
        .where("adjustment_change != 0 or strips_change != 0")
    )
    return changed.groupBy("party_name", "month").agg(
        F.sort_array(F.collect_list(F.struct("invoice_no", "adjustment_change", "strips_change"))).alias("invoices"),
        exact_sum(F.col("adjustment_change")).alias("adjustment_change"), exact_sum(F.col("strips_change")).alias("strips_change"))
