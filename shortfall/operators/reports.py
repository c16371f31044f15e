"""Reports over the priced detail: metrics, summaries, filters and rollups.

All money and stock-unit totals add the rounded detail values as whole
ten-thousandths (``exact_sum``), so they are the same however the data is
partitioned. Every aggregation is a partial-then-final hash aggregate: a hot
customer or product is combined inside each map task before the shuffle, so
no single reducer receives its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shortfall.functions.dates import utc_date, utc_month
from shortfall.functions.numbers import exact_mean, exact_sum, exact_sum_where, round4
from shortfall.functions.pricing import DEFAULT_TAX_RATE, line_adjustment, unit_shortfall, with_tax
from shortfall.operators.ordering import with_positions



def has_claim():
    """Rounded money claim above zero (null for an undefined claim)."""
    return F.col("total_adjustment") > 0


def flag_claims(detail: DataFrame) -> DataFrame:
    """``line_id, cost_row_id, total_adjustment, has_adjustment`` (null claims are not flagged)."""
    return detail.select(
        "line_id",
        "cost_row_id",
        "total_adjustment",
        F.coalesce(has_claim(), F.lit(False)).alias("has_adjustment"),
    )


def claim_totals() -> list:
    """The usual claim aggregates: lines, lines with a claim, money and stock-unit claim."""
    return [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(has_claim()).alias("lines_with_adj"),
        exact_sum(F.col("total_adjustment")).alias("total_adjustment"),
        exact_sum(F.col("adj_qty_strips")).alias("total_strips"),
    ]


def headline_metrics(detail: DataFrame) -> DataFrame:
    return detail.agg(
        exact_sum(F.col("total_adjustment")).alias("total_adjustment"),
        exact_sum(F.col("adj_qty_strips")).alias("total_strips"),
        F.count_if(has_claim()).alias("lines_with_adj"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("party_name").alias("parties"),
        F.count_distinct("product_name").alias("products"),
    )


def party_summary(detail: DataFrame) -> DataFrame:
    """Per customer exactly as typed; lines with no party are left out. Ranked by claim."""
    return (
        detail.where(F.col("party_name").isNotNull())
        .groupBy("party_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(has_claim()).alias("lines_with_adj"),
            F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("total_qty"),
            exact_sum(F.col("total_adjustment")).alias("total_adjustment"),
            exact_sum(F.col("adj_qty_strips")).alias("total_strips"),
        )
        .orderBy(F.desc("total_adjustment"), F.asc("party_name"))
    )


def product_summary(detail: DataFrame) -> DataFrame:
    """Per corrected product; ``parties`` counts lines with a party, not distinct parties."""
    return (
        detail.groupBy("product_name")
        .agg(
            F.count("party_name").alias("parties"),
            F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("total_qty"),
            exact_mean(F.col("ec")).alias("avg_ec"),
            exact_mean(F.col("ec_with_tax")).alias("avg_ec_with_tax"),
            exact_mean(F.col("esp_with_tax")).alias("avg_esp_with_tax"),
            exact_mean(F.col("required_sp")).alias("avg_required_sp"),
            exact_sum(F.col("total_adjustment")).alias("total_adjustment"),
            exact_sum(F.col("adj_qty_strips")).alias("total_strips"),
        )
        .orderBy(F.desc("total_adjustment"), F.asc("product_name"))
    )


def grand_totals(detail: DataFrame) -> DataFrame:
    """Claim totals under the party summary and under the product summary, in one pass.

    Summing the summaries equals summing the detail rows they cover (the sums
    are exact), so both totals come from one aggregate over the detail.
    """
    has_party = F.col("party_name").isNotNull()
    row = detail.agg(
        exact_sum_where(has_party, F.col("total_adjustment")).alias("party_adj"),
        exact_sum_where(has_party, F.col("adj_qty_strips")).alias("party_strips"),
        exact_sum(F.col("total_adjustment")).alias("product_adj"),
        exact_sum(F.col("adj_qty_strips")).alias("product_strips"),
    )
    return row.select(
        F.explode(
            F.array(
                F.struct(F.lit("party").alias("source"), F.col("party_adj").alias("total_adjustment"),
                         F.col("party_strips").alias("total_strips")),
                F.struct(F.lit("product").alias("source"), F.col("product_adj").alias("total_adjustment"),
                         F.col("product_strips").alias("total_strips")),
            )
        ).alias("t")
    ).select("t.*")


def filter_values(detail: DataFrame) -> DataFrame:
    """Sorted distinct parties and products offered as filter choices, with 1-based positions."""
    named = detail.select(F.col("party_name").alias("party"), F.col("product_name").alias("product"))
    # Both columns are taken from the same row, so the detail is computed once.
    values = named.unpivot([], ["party", "product"], "kind", "value").where(F.col("value").isNotNull()).distinct()
    return with_positions(values, "kind", "value").select("kind", "position", "value")


def filter_detail(
    detail: DataFrame,
    parties: Sequence[str] | None = None,
    products: Sequence[str] | DataFrame | None = None,
    claims_only: bool = False,
) -> DataFrame:
    """Detail rows passing every active filter; an empty choice means all."""
    out = detail
    if parties:
        out = out.where(F.col("party_name").isin(list(parties)))
    if isinstance(products, DataFrame):
        out = out.join(products.select(F.col(products.columns[0]).alias("product_name")), "product_name", "left_semi")
    elif products:
        out = out.where(F.col("product_name").isin(list(products)))
    if claims_only:
        out = out.where(has_claim())
    return out.select(*detail.columns)


def most_common_products(detail: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` product names with the most detail rows, ties to the smaller name."""
    return (
        detail.groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), F.asc("product_name"))
        .limit(k)
        .select("product_name")
    )


def filtered_totals(
    detail: DataFrame,
    parties: Sequence[str] | None = None,
    products: Sequence[str] | None = None,
    claims_only: bool = True,
) -> DataFrame:
    """One pass: rows shown, rows overall, and the claims of the rows shown."""
    shown = F.lit(True)
    if parties:
        shown = shown & F.coalesce(F.col("party_name").isin(list(parties)), F.lit(False))
    if products:
        shown = shown & F.coalesce(F.col("product_name").isin(list(products)), F.lit(False))
    if claims_only:
        shown = shown & F.coalesce(has_claim(), F.lit(False))
    return detail.agg(
        F.count_if(shown).alias("rows_shown"),
        F.count(F.lit(1)).alias("rows_total"),
        exact_sum_where(shown, F.col("total_adjustment")).alias("adjustment"),
        exact_sum_where(shown, F.col("adj_qty_strips")).alias("strips"),
    )


def party_product_claims(detail: DataFrame) -> DataFrame:
    return (
        detail.where(F.col("party_name").isNotNull())
        .groupBy("party_name", "product_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(has_claim()).alias("lines_with_adj"),
            F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("total_qty"),
            exact_sum(F.col("total_adjustment")).alias("total_adjustment"),
            exact_sum(F.col("adj_qty_strips")).alias("total_strips"),
        )
    )


def claims_by(detail: DataFrame, *keys) -> DataFrame:
    """Lines, lines with a claim and claim totals per key, null parties included."""
    return detail.groupBy(*keys).agg(*claim_totals())


def monthly_claims(detail: DataFrame) -> DataFrame:
    """Per invoice month (first day, UTC); ``detail`` must carry ``invoice_date``."""
    month = utc_month(F.col("invoice_date")).alias("month")
    return claims_by(detail, month)


def top_by_claim(summary: DataFrame, key: str, columns: Sequence[str], k: int = 10) -> DataFrame:
    """First ``k`` summary rows by claim (descending), then key; ``rank`` is 1-based."""
    order = Window.orderBy(F.desc("total_adjustment"), F.asc(key))
    top = summary.orderBy(F.desc("total_adjustment"), F.asc(key)).limit(k)
    return top.select(F.row_number().over(order).cast("int").alias("rank"), *columns)


def claim_rollup(detail: DataFrame) -> DataFrame:
    """Totals per (party, product), per party and overall in one grouping-sets aggregate."""
    rolled = (
        detail.where(F.col("party_name").isNotNull())
        .rollup("party_name", "product_name")
        .agg(
            F.grouping_id().alias("gid"),
            F.count(F.lit(1)).alias("lines"),
            exact_sum(F.col("total_adjustment")).alias("total_adjustment"),
            exact_sum(F.col("adj_qty_strips")).alias("total_strips"),
        )
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("party_product"))
        .when(F.col("gid") == 1, F.lit("party"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("level"), "party_name", "product_name", "lines",
                         "total_adjustment", "total_strips")


def party_month_pivot(detail: DataFrame, year: int = 2026) -> DataFrame:
    """Customer-by-month grid of claims for one year (``m01``..``m12``), 0 where none.

    Written as conditional exact sums rather than ``pivot`` so the month
    columns are fixed and no extra pass discovers the pivot values.
    """
    day = utc_date(F.col("invoice_date"))
    month = F.month(day)
    in_year = F.year(day) == F.lit(year)
    cols = [
        exact_sum_where(in_year & (month == m), F.col("total_adjustment")).alias(f"m{m:02d}")
        for m in range(1, 13)
    ]
    return detail.where(F.col("party_name").isNotNull()).groupBy("party_name").agg(*cols)


def invoice_claims(detail: DataFrame) -> DataFrame:
    """Per invoice: its party when all rows share one non-null party, and claim totals."""
    single_party = (F.min("party_name") == F.max("party_name")) & (
        F.count("party_name") == F.count(F.lit(1))
    )
    return detail.groupBy("invoice_no").agg(
        F.when(single_party, F.min("party_name")).alias("party_name"),
        *claim_totals(),
    )


def _amount(c: Column) -> Column:
    """Money as text, such as ₹1,234.50 or -₹20.00."""
    return F.concat(F.when(c < 0, "-").otherwise(""), F.lit("₹"), F.format_number(F.abs(c), 2))


def claim_notes(detail: DataFrame) -> DataFrame:
    """One claim note per customer and UTC invoice month, listing its invoices with a claim.

    ``detail`` carries ``invoice_no`` and ``invoice_date``. Returns count with
    their negative amounts; invoices that come to nothing are left out.
    """
    invoices = (
        detail.where(F.col("party_name").isNotNull())
        .groupBy("party_name", utc_month(F.col("invoice_date")).alias("month"), "invoice_no")
        .agg(*claim_totals())
        .where((F.col("total_adjustment") != 0) | (F.col("total_strips") != 0))
    )
    notes = invoices.groupBy("party_name", "month").agg(
        F.sort_array(F.collect_list(F.struct("invoice_no", "total_adjustment", "total_strips"))).alias("invoices"),
        exact_sum(F.col("total_adjustment")).alias("total_adjustment"),
        exact_sum(F.col("total_strips")).alias("total_strips"),
    )

    def line(name: Column, money: Column, strips: Column) -> Column:
        return F.concat(name, F.lit(": "), _amount(money), F.lit(", "), F.format_number(strips, 4), F.lit(" units"))

    listed = F.transform("invoices", lambda i: line(
        F.concat(F.lit("Invoice "), i["invoice_no"]), i["total_adjustment"], i["total_strips"]))
    heading = F.concat(F.lit("Claim note for "), F.col("party_name"), F.lit(", "), F.date_format("month", "MMMM yyyy"))
    total = line(F.lit("Total"), F.col("total_adjustment"), F.col("total_strips"))
    return notes.withColumn("note_text", F.concat_ws("\n", heading, listed, total))


def returns_report(detail: DataFrame) -> DataFrame:
    """Returns (negative quantity) per customer, null parties as one row."""
    return (
        detail.where(F.col("quantity") < 0)
        .groupBy("party_name")
        .agg(
            F.count(F.lit(1)).alias("return_lines"),
            F.sum("quantity").alias("return_qty"),
            exact_sum(F.col("total_adjustment")).alias("total_adjustment"),
        )
    )


def price_drift(detail: DataFrame) -> DataFrame:
    """Per product and invoice month (UTC): average costs and prices, lines and claims.

    Following a product month by month shows whether a shortfall comes from a
    rising effective cost or a falling selling price. ``detail`` must carry
    ``invoice_date``. Averages are unweighted means of the rounded line
    values; sums are exact.
    """
    month = utc_month(F.col("invoice_date")).alias("month")
    return detail.groupBy("product_name", month).agg(
        F.count(F.lit(1)).alias("lines"),
        exact_mean(F.col("ec")).alias("avg_ec"),
        exact_mean(F.col("esp_with_tax")).alias("avg_esp_with_tax"),
        exact_mean(F.col("required_sp")).alias("avg_required_sp"),
        F.count_if(has_claim()).alias("lines_with_adj"),
        exact_sum(F.col("total_adjustment")).alias("total_adjustment"),
    )


def free_goods_claims(detail: DataFrame, tax_rate: float = DEFAULT_TAX_RATE) -> DataFrame:
    """Per customer, the part of the claim that free goods caused, and the part that the selling price caused.

    ``price_adjustment`` is the claim had no free units been given;
    ``free_goods_adjustment`` is the rest. Lines without a defined claim count in
    neither. ``detail`` is the wide one, with ``unrounded_required_sp``.
    """
    shortfall = unit_shortfall(F.col("unrounded_required_sp"), with_tax(F.col("selling_price"), tax_rate))
    claim, by_price = F.col("total_adjustment"), round4(line_adjustment(shortfall, F.col("quantity")))
    defined = claim.isNotNull()
    return detail.where(F.col("party_name").isNotNull()).groupBy("party_name").agg(
        F.coalesce(F.sum(F.when(defined, F.col("free_qty"))), F.lit(0.0)).alias("free_units"),
        exact_sum_where(defined, by_price).alias("price_adjustment"),
        exact_sum_where(defined, claim - by_price).alias("free_goods_adjustment"),
        exact_sum(claim).alias("total_adjustment"),
    )


def doubtful_claims(detail: DataFrame, repeated_names: DataFrame, incomplete_loads: DataFrame) -> DataFrame:
    """Each customer's claims by what makes them doubtful.

    ``doubts`` lists, joined by commas: ``name_corrected``, ``price_unreadable``
    (so the whole required price is claimed), ``cost_repeated`` (the cost list has
    the product several times, and each time counts) and ``load_incomplete``.
    ``detail`` carries ``load_id`` and the flag ``price_unreadable``;
    ``repeated_names`` has ``product_name``, ``incomplete_loads`` has ``load_id``.
    """
    claims = detail.where(F.col("party_name").isNotNull() & has_claim()).groupBy(
        "party_name", "product_name", "load_id", "price_unreadable",
        (F.col("clean_name") != F.col("product_name")).alias("name_corrected"),
    ).agg(*claim_totals())
    marked = claims.join(repeated_names.select("product_name", F.lit(True).alias("cost_repeated")), "product_name", "left").join(
        incomplete_loads.select("load_id", F.lit(True).alias("load_incomplete")), "load_id", "left")
    doubts = [F.when(F.col(c), c) for c in ("name_corrected", "price_unreadable", "cost_repeated", "load_incomplete")]
    return marked.groupBy("party_name", F.concat_ws(",", *doubts).alias("doubts")).agg(
        F.sum("lines").alias("lines"), exact_sum(F.col("total_adjustment")).alias("total_adjustment"),
        exact_sum(F.col("total_strips")).alias("total_strips"))
