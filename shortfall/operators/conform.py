"""Conform raw cost and sales rows to their typed schemas.

Raw cells are text exactly as typed. Conforming cleans the product key
(outer white space stripped, upper-cased), keeps the party exactly as typed
and reads numbers leniently (anything that is not a plain number is 0).
Each table supplies only its own columns, so a stray ``quantity`` column in
the cost list can never shadow the sales quantity after the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.functions.numbers import coerce_number
from shortfall.functions.text import clean_key
from shortfall.sources.tables import (
    REQUIRED_COST_COLUMNS,
    REQUIRED_SALES_COLUMNS,
    require_columns,
    stripped_headers,
)


def conform_cost(cost: DataFrame, id_col: str = "cost_row_id") -> DataFrame:
    """``cost_row_id, product_name, purchase_price, purchase_deal`` per cost row.

    A missing deal column means no deals (empty text). Repeated names are kept.
    """
    cost = require_columns(stripped_headers(cost), "cost list", REQUIRED_COST_COLUMNS)
    deal = F.col("purchase_deal") if "purchase_deal" in cost.columns else F.lit("")
    return cost.select(
        F.col(id_col).alias("cost_row_id"),
        clean_key(F.col("product_name")).alias("product_name"),
        coerce_number(F.col("purchase_price")).alias("purchase_price"),
        deal.cast("string").alias("purchase_deal"),
    )


def conform_sales(lines: DataFrame, id_col: str = "line_id", carry: Sequence[str] = ()) -> DataFrame:
    """``line_id, party_name, product_name, quantity, free_qty, selling_price`` per line.

    ``carry`` names further raw columns to pass through unchanged.
    """
    lines = require_columns(stripped_headers(lines), "sales lines", REQUIRED_SALES_COLUMNS)
    return lines.select(
        F.col(id_col).alias("line_id"),
        F.col("party_name").cast("string").alias("party_name"),
        clean_key(F.col("product_name")).alias("product_name"),
        coerce_number(F.col("quantity")).alias("quantity"),
        coerce_number(F.col("free_qty")).alias("free_qty"),
        coerce_number(F.col("selling_price")).alias("selling_price"),
        *carry,
    )
