"""Data-quality reports: what was missing, unreadable, duplicated or suspicious.

None of these change pricing: they explain it. Lines routed to quarantine
still flow into the detail with their leniently coerced values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.functions.deals import deal_free, deal_paid, deal_status
from shortfall.functions.numbers import coerce_number, exact_sum, is_plain_number
from shortfall.functions.similarity import DEFAULT_CUTOFF, gestalt_ratio
from shortfall.functions.text import clean_key, digit_runs, is_blank
from shortfall.operators.name_index import similar_pairs

NUMBER_COLUMNS = ("quantity", "free_qty", "selling_price")


def normalized_names(cost_raw: DataFrame, sales_raw: DataFrame) -> DataFrame:
    """Every distinct raw product-name text of both inputs with its cleaned key."""
    raw = cost_raw.select("product_name").unionByName(sales_raw.select("product_name"))
    return (
        raw.where(F.col("product_name").isNotNull())
        .distinct()
        .select(F.col("product_name").alias("raw_name"), clean_key(F.col("product_name")).alias("clean_name"))
    )


def number_readings(cost_raw: DataFrame, sales_raw: DataFrame) -> DataFrame:
    """Every distinct raw number text (null once) with its coerced value and validity.

    The sales lines are read once: their three number columns are unpivoted
    into one column before the distinct.
    """
    sales_texts = sales_raw.select(F.explode(F.array(*[F.col(c) for c in NUMBER_COLUMNS])).alias("raw_value"))
    texts = cost_raw.select(F.col("purchase_price").alias("raw_value")).unionByName(sales_texts)
    return texts.distinct().select(
        "raw_value",
        coerce_number(F.col("raw_value")).alias("value"),
        is_plain_number(F.col("raw_value")).alias("valid"),
    )


def quarantine(sales_raw: DataFrame) -> DataFrame:
    """Lines with missing or unreadable values, with sorted reason codes."""
    codes = [
        F.when(is_blank(F.col("party_name")), F.lit("party_missing")),
        F.when(is_blank(F.col("product_name")), F.lit("product_missing")),
    ]
    for c in NUMBER_COLUMNS:
        codes.append(
            F.when(is_blank(F.col(c)), F.lit(f"{c}_missing")).when(
                ~is_plain_number(F.col(c)), F.lit(f"{c}_invalid")
            )
        )
    reasons = F.array_sort(F.array_compact(F.array(*codes)))
    return (
        sales_raw.select("line_id", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def coercion_report(cost_raw: DataFrame, sales_raw: DataFrame) -> DataFrame:
    """Per numeric column: values examined, missing, invalid, read as zero, negative.

    One aggregate pass over the cost list and one over the sales lines; the
    sales counters of the three columns come out of the same pass.
    """

    def counters(df: DataFrame, cols) -> DataFrame:
        aggs = []
        for c in cols:
            v = coerce_number(F.col(c))
            blank = is_blank(F.col(c))
            aggs += [
                F.count(F.lit(1)).alias(f"{c}__rows"),
                F.count_if(blank).alias(f"{c}__missing"),
                F.count_if(~blank & ~is_plain_number(F.col(c))).alias(f"{c}__invalid"),
                F.count_if(v == 0).alias(f"{c}__zero"),
                F.count_if(v < 0).alias(f"{c}__negative"),
            ]
        row = df.agg(*aggs)
        return row.select(
            F.explode(
                F.array(*[
                    F.struct(
                        F.lit(c).alias("column"),
                        *[F.col(f"{c}__{k}").alias(k) for k in ("rows", "missing", "invalid", "zero", "negative")],
                    )
                    for c in cols
                ])
            ).alias("r")
        ).select("r.*")

    return counters(cost_raw, ["purchase_price"]).unionByName(counters(sales_raw, list(NUMBER_COLUMNS)))


def deal_parse_report(cost_raw: DataFrame) -> DataFrame:
    """Every distinct deal text (null once): rows using it, parsed terms and status."""
    deal = F.col("purchase_deal")
    return (
        cost_raw.groupBy("purchase_deal")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "purchase_deal",
            "rows",
            deal_paid(deal).alias("paid_qty"),
            deal_free(deal).alias("free_qty"),
            deal_status(deal).alias("status"),
        )
    )


def duplicate_cost_names(cost: DataFrame, corrected: DataFrame) -> DataFrame:
    """Cleaned cost names listed more than once, their prices and the lines they multiply."""
    dups = (
        cost.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(
            F.count(F.lit(1)).alias("cost_rows"),
            F.array_sort(F.collect_list("purchase_price")).alias("prices"),
        )
        .where(F.col("cost_rows") >= 2)
    )
    lines = corrected.groupBy("product_name").agg(F.count(F.lit(1)).alias("affected_lines"))
    return dups.join(lines, "product_name", "left").select(
        "product_name",
        "cost_rows",
        "prices",
        F.coalesce("affected_lines", F.lit(0)).alias("affected_lines"),
        (F.coalesce("affected_lines", F.lit(0)) * (F.col("cost_rows") - 1)).alias("extra_detail_rows"),
    )


def strength_mismatches(resolution: DataFrame, detail: DataFrame) -> DataFrame:
    """Automatic fixes whose digit runs differ (e.g. 650 matched to 500), with their lines and claim.

    ``detail`` is the wide priced detail. It holds every line of a corrected name,
    once for each row of the cost list with that name.
    """
    fixes = resolution.where(F.col("status") == "fuzzy").select(
        "sales_name",
        "cost_name",
        digit_runs(F.col("sales_name")).alias("sales_numbers"),
        digit_runs(F.col("cost_name")).alias("cost_numbers"),
    ).where(F.col("sales_numbers") != F.col("cost_numbers"))
    by_cost_row = detail.groupBy(F.col("clean_name").alias("sales_name"), "cost_row_id").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum(F.col("total_adjustment")).alias("claim"))
    claims = by_cost_row.groupBy("sales_name").agg(F.max("lines").alias("lines"), exact_sum(F.col("claim")).alias("total_adjustment"))
    return fixes.join(claims, "sales_name", "left").select(
        "sales_name", "cost_name", "sales_numbers", "cost_numbers",
        F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("total_adjustment", F.lit(0.0)).alias("total_adjustment"))


def party_name_variants(sales_raw: DataFrame) -> DataFrame:
    """Customers typed more than one way (case or padding), with every spelling."""
    parties = sales_raw.where(F.col("party_name").isNotNull()).select(
        clean_key(F.col("party_name")).alias("party_key"), "party_name"
    )
    spellings = parties.groupBy("party_key", "party_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.groupBy("party_key")
        .agg(
            F.array_sort(F.collect_list("party_name")).alias("variants"),
            F.sum("n").alias("lines"),
        )
        .where(F.size("variants") >= 2)
    )


def cost_near_duplicates(cost: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Pairs of different cost names so similar (either direction) that typos could go to either."""
    names = cost.where(F.col("product_name").isNotNull()).select(F.col("product_name").alias("name")).distinct()
    pairs = similar_pairs(names, None, cutoff)
    scored = pairs.select(
        F.col("left_name").alias("name_a"),
        F.col("right_name").alias("name_b"),
        gestalt_ratio(F.col("left_name"), F.col("right_name")).alias("score_ab"),
        gestalt_ratio(F.col("right_name"), F.col("left_name")).alias("score_ba"),
    )
    return scored.where((F.col("score_ab") >= cutoff) | (F.col("score_ba") >= cutoff))


def zero_cost_lines(detail_wide: DataFrame, cost_raw: DataFrame) -> DataFrame:
    """Priced lines with zero effective cost, with the raw purchase price behind them."""
    raw = cost_raw.select("cost_row_id", F.col("purchase_price").alias("raw_purchase_price"))
    return (
        detail_wide.where(F.col("ec") == 0)
        .select("line_id", "cost_row_id", "product_name", "quantity", "total_adjustment")
        .join(raw, "cost_row_id")
        .select("line_id", "cost_row_id", "product_name", "raw_purchase_price", "quantity", "total_adjustment")
    )


def undefined_esp_lines(detail: DataFrame) -> DataFrame:
    """Priced lines whose sold and free units cancel, so the selling price is undefined."""
    return detail.where(F.col("esp").isNull()).select(
        "line_id", "cost_row_id", "party_name", "product_name", "quantity", "free_qty"
    )
