"""Product-name resolution: exact matches, a similarity join, and the best match per name.

Only distinct cleaned names take part, never sales lines. Sales names equal
to a cost-list name are exact matches and are never scored. The others go
through an exact similarity join against the distinct cost names:

1. comparing small signatures of their characters finds the names that could reach
   the cutoff (``name_index``);
2. these are scored exactly by the gestalt ratio in an Arrow-batched UDF.

No step can lose a pair that reaches the cutoff, since the first only drops
pairs by upper limits on the score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.functions.similarity import DEFAULT_CUTOFF, gestalt_ratio, percent_label
from shortfall.operators.name_index import similar_pairs, spread
from shortfall.operators.nearest_names import FLOORS, nearest_names


def distinct_names(df: DataFrame, col: str = "product_name") -> DataFrame:
    """Distinct non-null names of a column with how many rows carry each: ``name, occurrences``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("name"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def exact_names(sales: DataFrame, cost: DataFrame) -> DataFrame:
    """Sales names equal to a cost name: ``name, cost_rows``."""
    sales_names = sales.where(F.col("product_name").isNotNull()).select(
        F.col("product_name").alias("name")
    ).distinct()
    cost_rows = distinct_names(cost).withColumnRenamed("occurrences", "cost_rows")
    return sales_names.join(cost_rows, "name")


def names_to_resolve(sales: DataFrame, cost: DataFrame) -> DataFrame:
    """Sales names with no exact cost name: ``name, lines``."""
    cost_names = cost.where(F.col("product_name").isNotNull()).select(
        F.col("product_name").alias("name")
    )
    return (
        distinct_names(sales)
        .withColumnRenamed("occurrences", "lines")
        .join(cost_names, "name", "left_anti")
    )


def fuzzy_candidates(
    to_resolve: DataFrame, cost: DataFrame, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Every (sales name, cost name) pair with ``ratio(cost, sales) >= cutoff``.

    ``to_resolve`` has a ``name`` column of unresolved sales names; ``cost``
    is the conformed cost list. Output: ``sales_name, cost_name, score``.
    """
    cost_names = cost.where(F.col("product_name").isNotNull()).select(
        F.col("product_name").alias("name")
    ).distinct()
    pairs = similar_pairs(to_resolve.select("name"), cost_names, cutoff)
    scored = pairs.select(
        F.col("left_name").alias("sales_name"),
        F.col("right_name").alias("cost_name"),
        gestalt_ratio(F.col("right_name"), F.col("left_name")).alias("score"),
    )
    return scored.where(F.col("score") >= F.lit(cutoff))


def best_match(candidates: DataFrame) -> DataFrame:
    """Top candidate per sales name; equal scores go to the greatest cost name."""
    best = F.max(F.struct("score", "cost_name")).alias("best")
    return candidates.groupBy("sales_name").agg(best).select(
        "sales_name", F.col("best.cost_name").alias("cost_name"), F.col("best.score").alias("score")
    )


def name_corrections(best: DataFrame) -> DataFrame:
    """Correction report: the winner rescored with the names swapped, as a whole percent."""
    return best.select(
        F.col("sales_name").alias("sales_file_name"),
        F.col("cost_name").alias("matched_cost_name"),
        percent_label(gestalt_ratio(F.col("sales_name"), F.col("cost_name"))).alias("similarity"),
    )


def name_resolution(sales: DataFrame, cost: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Every distinct cleaned sales name (null once): ``exact``, ``fuzzy`` or ``unmatched``.

    Columns: ``sales_name, cost_name, status, score, similarity``. ``sales``
    and ``cost`` may be any DataFrames with a cleaned ``product_name``;
    passing already-distinct names keeps the similarity join off the lines.
    """
    sales_names = sales.select(F.col("product_name").alias("sales_name")).distinct()
    named = sales_names.where(F.col("sales_name").isNotNull()).select(
        F.col("sales_name").alias("product_name")
    )
    exact = exact_names(named, cost).select(F.col("name").alias("sales_name"), F.lit(True).alias("is_exact"))
    # Only the best match counts, so names are sought from near to far and most pairs above the cutoff are never made.
    floors = [*[f for f in FLOORS if f > cutoff], cutoff]
    best = nearest_names(names_to_resolve(named, cost), distinct_names(cost), floors)
    fuzzy = spread(best).select(
        F.col("name").alias("sales_name"),
        F.col("nearest").alias("fuzzy_name"),
        F.col("score").alias("fuzzy_score"),
        percent_label(gestalt_ratio(F.col("name"), F.col("nearest"))).alias("fuzzy_label"),
    )
    joined = sales_names.join(exact, "sales_name", "left").join(fuzzy, "sales_name", "left")
    is_exact = F.col("is_exact").isNotNull()
    is_fuzzy = ~is_exact & F.col("fuzzy_name").isNotNull()
    return joined.select(
        "sales_name",
        F.when(is_exact, F.col("sales_name")).when(is_fuzzy, F.col("fuzzy_name")).alias("cost_name"),
        F.when(is_exact, F.lit("exact")).when(is_fuzzy, F.lit("fuzzy")).otherwise(F.lit("unmatched")).alias("status"),
        F.when(is_exact, F.lit(1.0)).when(is_fuzzy, F.col("fuzzy_score")).alias("score"),
        F.when(is_exact, F.lit("100%")).when(is_fuzzy, F.col("fuzzy_label")).alias("similarity"),
    )


def corrections_from_resolution(resolution: DataFrame) -> DataFrame:
    """``name_corrections`` rows read off a resolution table, ordered by sales name."""
    return (
        resolution.where(F.col("status") == "fuzzy")
        .select(
            F.col("sales_name").alias("sales_file_name"),
            F.col("cost_name").alias("matched_cost_name"),
            "similarity",
        )
        .orderBy("sales_file_name")
    )


def unmatched_from_resolution(resolution: DataFrame) -> DataFrame:
    """Unresolved sales names, ascending, a null name listed once."""
    return (
        resolution.where(F.col("status") == "unmatched")
        .select(F.col("sales_name").alias("unmatched_products"))
        .orderBy(F.asc_nulls_first("unmatched_products"))
    )


def corrected_sales(sales: DataFrame, resolution: DataFrame) -> DataFrame:
    """Each line's product name replaced by its resolved cost name (whole-value replacement).

    Keeps the sales columns, with ``clean_name`` (before correction) and
    ``status`` added; null names count as unmatched.
    """
    res = resolution.select(
        F.col("sales_name").alias("clean_name"), F.col("cost_name").alias("resolved"), "status"
    )
    return (
        sales.withColumnRenamed("product_name", "clean_name")
        .join(res, "clean_name", "left")
        .withColumn("product_name", F.coalesce(F.col("resolved"), F.col("clean_name")))
        .withColumn("status", F.coalesce(F.col("status"), F.lit("unmatched")))
        .drop("resolved")
    )
