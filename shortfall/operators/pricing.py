"""Price every sales line against its cost rows.

Cost terms (deal, effective cost, tax, required price) are computed once per
cost row on the small side, and joined to the resolved sales names before the
lines are touched. The sales lines then take part in exactly one join, on
their cleaned product name, against that per-name price table. When the table
is small, adaptive execution broadcasts it and the lines are priced without a
shuffle; otherwise a sort-merge join runs, with skewed product keys split by
adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.functions.deals import deal_free, deal_paid
from shortfall.functions.numbers import round4
from shortfall.functions.pricing import (
    DEFAULT_MARKUP,
    DEFAULT_TAX_RATE,
    adjustment_strips,
    effective_cost,
    effective_selling_price,
    line_adjustment,
    required_price,
    unit_shortfall,
    with_tax,
)

DETAIL_COLUMNS = (
    "line_id", "cost_row_id", "party_name", "product_name", "quantity", "free_qty",
    "selling_price", "ec", "ec_with_tax", "esp", "esp_with_tax", "required_sp",
    "adj_per_unit", "total_adjustment", "adj_qty_strips",
)
ROUNDED_COLUMNS = (
    "ec", "ec_with_tax", "esp", "esp_with_tax", "required_sp",
    "adj_per_unit", "total_adjustment", "adj_qty_strips",
)

DETAIL_SCHEMA = (
    "line_id bigint, cost_row_id bigint, party_name string, product_name string, "
    "quantity double, free_qty double, selling_price double, ec double, ec_with_tax double, "
    "esp double, esp_with_tax double, required_sp double, adj_per_unit double, "
    "total_adjustment double, adj_qty_strips double"
)


def deal_terms(cost: DataFrame) -> DataFrame:
    """``cost_row_id, purchase_deal, paid_qty, free_qty`` per raw cost row."""
    deal = F.col("purchase_deal")
    return cost.select(
        "cost_row_id",
        deal.alias("purchase_deal"),
        deal_paid(deal).alias("paid_qty"),
        deal_free(deal).alias("free_qty"),
    )


def priced_cost(
    cost: DataFrame, tax_rate: float = DEFAULT_TAX_RATE, markup: float = DEFAULT_MARKUP
) -> DataFrame:
    """Conformed cost rows with unrounded ``ec, ec_with_tax, required_sp``."""
    paid = deal_paid(F.col("purchase_deal"))
    free = deal_free(F.col("purchase_deal"))
    ec = effective_cost(F.col("purchase_price"), paid, free)
    ec_tax = with_tax(ec, tax_rate)
    return cost.select(
        "cost_row_id",
        "product_name",
        "purchase_price",
        ec.alias("ec"),
        ec_tax.alias("ec_with_tax"),
        required_price(ec_tax, markup).alias("required_sp"),
    )


def effective_cost_report(cost: DataFrame, **params) -> DataFrame:
    """Per cost row: rounded effective cost, with tax, and the required price."""
    priced = priced_cost(cost, **params)
    return priced.select(
        "cost_row_id", "product_name", "purchase_price",
        *[round4(F.col(c)).alias(c) for c in ("ec", "ec_with_tax", "required_sp")],
    )


def selling_price_report(sales: DataFrame, tax_rate: float = DEFAULT_TAX_RATE) -> DataFrame:
    """Per line: rounded effective selling price before and after tax."""
    esp = effective_selling_price(F.col("selling_price"), F.col("quantity"), F.col("free_qty"))
    return sales.select(
        "line_id", "quantity", "free_qty", "selling_price",
        round4(esp).alias("esp"),
        round4(with_tax(esp, tax_rate)).alias("esp_with_tax"),
    )


def price_table(resolution: DataFrame, cost: DataFrame, **params) -> DataFrame:
    """Cost rows reachable from each resolved sales name.

    One row per (cleaned sales name, cost row whose name is the name's
    resolution); a cost name listed n times gives n rows. Sized by distinct
    names, not by lines.
    """
    resolved = resolution.where(F.col("status").isin("exact", "fuzzy")).select(
        F.col("sales_name").alias("clean_name"), F.col("cost_name").alias("product_name")
    )
    return resolved.join(priced_cost(cost, **params), "product_name")


def price_lines(
    sales: DataFrame, table: DataFrame, tax_rate: float = DEFAULT_TAX_RATE
) -> DataFrame:
    """The priced detail: one row per line and matching cost row, rounded once at the end.

    ``sales`` is conformed sales (``product_name`` is the cleaned name);
    ``table`` comes from ``price_table``. Lines whose name resolves to nothing
    drop out. Extra columns of both are carried along, as are ``clean_name`` (the
    name before its correction) and ``unrounded_required_sp``.
    """
    joined = sales.withColumnRenamed("product_name", "clean_name").join(table, "clean_name")
    esp = effective_selling_price(F.col("selling_price"), F.col("quantity"), F.col("free_qty"))
    esp_tax = with_tax(esp, tax_rate)
    adj = unit_shortfall(F.col("required_sp"), esp_tax)
    total = line_adjustment(adj, F.col("quantity"))
    strips = adjustment_strips(total, F.col("ec"))
    known = {*DETAIL_COLUMNS, "clean_name", "purchase_price"}
    extra = [c for c in (*sales.columns, *table.columns) if c not in known]
    return joined.select(
        "line_id",
        "cost_row_id",
        "party_name",
        "product_name",
        "quantity",
        "free_qty",
        "selling_price",
        round4(F.col("ec")).alias("ec"),
        round4(F.col("ec_with_tax")).alias("ec_with_tax"),
        round4(esp).alias("esp"),
        round4(esp_tax).alias("esp_with_tax"),
        round4(F.col("required_sp")).alias("required_sp"),
        round4(adj).alias("adj_per_unit"),
        round4(total).alias("total_adjustment"),
        round4(strips).alias("adj_qty_strips"),
        "clean_name",
        F.col("required_sp").alias("unrounded_required_sp"),
        *extra,
    )


def line_shortfall(detail: DataFrame) -> DataFrame:
    return detail.select("line_id", "cost_row_id", "adj_per_unit", "total_adjustment", "adj_qty_strips")
