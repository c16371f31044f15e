"""Match returns to the sales before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shortfall.functions.numbers import exact_sum
from shortfall.session import materialize


def returns_against_sales(detail: DataFrame) -> DataFrame:
    """Each returned line with the customer's latest sale of the product, and what was taken back beyond its rate.

    ``detail`` is the priced detail with ``invoice_date``. A sale on the day of
    the return counts as before it.

    All returns of one customer, product and day have the same sale. So only one
    sale for each such day is kept, and the search runs over days: a customer with a
    large share of all lines adds no more rows than there are days.
    """
    key = ["party_name", "product_name", "invoice_date"]
    # Two branches read the lines; pricing them once costs less than pricing twice.
    lines = materialize(
        detail.where("quantity != 0").groupBy("line_id", "quantity", *key).agg(exact_sum(F.col("adj_per_unit")).alias("unit_claim")))
    sold = F.col("quantity") > 0
    days = lines.where("party_name is not null").groupBy(*key).agg(
        F.max(F.when(sold, F.struct("line_id", "unit_claim"))).alias("sale"), F.bool_or(~sold).alias("returned"))
    until_then = Window.partitionBy("party_name", "product_name").orderBy("invoice_date")
    sales = days.withColumn("sale", F.last("sale", ignorenulls=True).over(until_then)).where("returned and sale is not null").select(*key, "sale")
    return lines.where(~sold).join(sales, key, "left").select(
        "line_id", "party_name", "product_name", "quantity",
        F.col("sale.line_id").alias("sale_line_id"),
        F.col("unit_claim").alias("return_unit_claim"),
        F.col("sale.unit_claim").alias("sale_unit_claim"),
        ((F.col("unit_claim") - F.col("sale.unit_claim")) * -F.col("quantity")).alias("overcredit"))
