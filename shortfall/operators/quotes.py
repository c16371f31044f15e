"""Prices to quote, so that repeating a customer's last order causes no claim."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.functions.pricing import DEFAULT_TAX_RATE, truncate_toward_zero


def quote_floor_prices(detail: DataFrame, tax_rate: float = DEFAULT_TAX_RATE) -> DataFrame:
    """Per customer and product, the last order and the lowest untaxed price without a claim.

    ``detail`` is the wide priced detail with ``invoice_date``. Returns and lines
    without a customer are no orders. The free units of the last order count: the
    more of them, the higher the price. If the cost list names a product
    several times, its dearest row decides. The price is null if no usable cost is known.
    """
    orders = detail.where("party_name is not null and quantity > 0 and free_qty >= 0")
    # The last field only differs between the cost rows of one line.
    newest = F.max(F.struct("invoice_date", "line_id", "quantity", "free_qty", "selling_price", "unrounded_required_sp"))
    last = orders.groupBy("party_name", "product_name").agg(newest.alias("last")).select("party_name", "product_name", "last.*")
    q, untaxed = truncate_toward_zero(F.col("quantity")), F.col("unrounded_required_sp") / F.lit(1 + tax_rate)
    price = F.when((F.col("free_qty") == 0) | (q == 0), untaxed).otherwise(untaxed * (q + F.col("free_qty")) / F.nullif(q, F.lit(0.0)))
    return last.select(
        "party_name", "product_name", "line_id", "quantity", "free_qty", F.col("selling_price").alias("last_price"),
        F.when(F.col("unrounded_required_sp") > 0, price).alias("floor_price"))
