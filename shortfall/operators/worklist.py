"""Work for the cost list's keepers: products that are sold but have no cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.functions.numbers import exact_sum, round4
from shortfall.functions.text import clean_key
from shortfall.operators.conform import conform_sales
from shortfall.operators.loads import current_lines
from shortfall.operators.nearest_names import nearest_names
from shortfall.sources.tables import REQUIRED_SALES_COLUMNS


def missing_costs(lines: DataFrame, loads: DataFrame, resolution: DataFrame, cost: DataFrame) -> DataFrame:
    """Products without a cost, by falling sales value, each with the cost-list name that is most like it.

    Lines without a product name form one row. The nearest name is null for it,
    and where no cost name shares a character with the product.
    """
    missing = resolution.where("status = 'unmatched'").select(F.col("sales_name").alias("missing_name"))
    # Only lines of missing products are moved to find repeated deliveries.
    theirs = lines.join(missing, clean_key(F.col("product_name")).eqNullSafe(F.col("missing_name")), "left_semi")
    sales = conform_sales(current_lines(theirs, loads, ["line_id", *REQUIRED_SALES_COLUMNS]))
    value = round4(F.col("quantity") * F.col("selling_price"))
    sold = sales.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("party_name").alias("parties"), exact_sum(value).alias("sales_value"))
    cost_names = cost.where("product_name is not null").select(F.col("product_name").alias("name")).distinct()
    near = nearest_names(missing.where("missing_name is not null").select(F.col("missing_name").alias("name")), cost_names)
    return (
        sold.join(near.withColumnRenamed("name", "product_name"), "product_name", "left")
        .select("product_name", "lines", "parties", "sales_value", F.col("nearest").alias("nearest_cost_name"), "score")
        .orderBy(F.desc("sales_value"), F.asc("product_name"))
    )
