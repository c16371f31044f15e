"""One job per published report, each a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as Parquet
(``cost_entries``, ``invoice_lines``, ``sales_loads``, ``workbook_files``).
Every job reads whole tables and returns a lazy DataFrame; the name
resolution inside a run is computed once and checkpointed (see
``shortfall.plans.reconcile``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shortfall.functions.numbers import is_plain_number
from shortfall.functions.similarity import DEFAULT_CUTOFF
from shortfall.operators import approximate, clusters, cost_trial, quality, quotes, renamed, reports, restatements, returns, worklist
from shortfall.operators.conform import conform_cost, conform_sales
from shortfall.operators.loads import (
    LINE_COLUMNS,
    current_lines,
    dedupe_lines,
    delivered_lines,
    load_completeness,
    revision_diff,
)
from shortfall.operators.matching import (
    best_match,
    corrected_sales,
    distinct_names,
    exact_names,
    fuzzy_candidates,
    name_corrections,
    names_to_resolve,
)
from shortfall.operators.pricing import (
    deal_terms,
    effective_cost_report,
    line_shortfall,
    selling_price_report,
)
from shortfall.plans import publish
from shortfall.plans.reconcile import current_names, reconcile, reconcile_loads, reconcile_tables, resolve
from shortfall.session import materialize
from shortfall.sources import workbooks
from shortfall.streaming import upserts
from shortfall.sources.tables import (
    COST_TABLE,
    LINES_TABLE,
    LOADS_TABLE,
    NOTES_TABLE,
    REQUIRED_SALES_COLUMNS,
    WORKBOOKS_TABLE,
    read_inputs,
    read_table,
)

# Customers chosen by default in the party filter.
DEFAULT_PARTIES = ("MERIDIAN CARE HOSPITALS LTD",)


def _current_raw(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    _, lines, loads = read_inputs(spark, data_dir)
    return current_lines(lines, loads, columns)


def _conformed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Conformed cost list and conformed current sales lines."""
    cost_raw, lines, loads = read_inputs(spark, data_dir)
    sales_raw = current_lines(lines, loads, ["line_id", *REQUIRED_SALES_COLUMNS])
    return conform_cost(cost_raw), conform_sales(sales_raw)


def _sales_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned names of the current sales lines, written once so the lines are scanned once."""
    _, lines, loads = read_inputs(spark, data_dir)
    return materialize(current_names(lines, loads))


# Loads and inputs -----------------------------------------------------------


def dedupe_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_lines(read_table(spark, data_dir, LINES_TABLE)).select(*LINE_COLUMNS)


def current_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current_raw(spark, data_dir).select(*LINE_COLUMNS)


def load_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_completeness(read_table(spark, data_dir, LINES_TABLE), read_table(spark, data_dir, LOADS_TABLE))


def load_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return revision_diff(read_table(spark, data_dir, LINES_TABLE), read_table(spark, data_dir, LOADS_TABLE))


def conformed_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    cost_raw, _, _ = read_inputs(spark, data_dir)
    return conform_cost(cost_raw)


def conformed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conformed(spark, data_dir)[1]


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    cost_raw, lines, loads = read_inputs(spark, data_dir)
    return quality.normalized_names(cost_raw, delivered_lines(lines, loads))


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    cost_raw, lines, loads = read_inputs(spark, data_dir)
    return quality.number_readings(cost_raw, delivered_lines(lines, loads))


def input_preview(spark: SparkSession, data_dir: str, rows: int = 60) -> DataFrame:
    """First raw rows of each input in sheet order, before any cleaning.

    The first sales lines are found by their place in the sheets alone; their
    other columns are read afterwards.
    """
    cost_raw = read_table(spark, data_dir, COST_TABLE)
    _, lines, loads = read_inputs(spark, data_dir)
    place = ["source_file", "source_row", "line_id"]
    first = current_lines(lines, loads, place).orderBy(*place).limit(rows)
    sales_raw = lines.join(F.broadcast(first.select("line_id")), "line_id", "left_semi").select(*place, *REQUIRED_SALES_COLUMNS).distinct()
    null = F.lit(None).cast("string")
    cost = (
        cost_raw.orderBy("source_file", "source_row", "cost_row_id").limit(rows)
        .select(F.lit("cost").alias("input"), F.col("cost_row_id").alias("row_id"), F.col("source_file"),
                F.col("source_row"), null.alias("party_name"), "product_name", null.alias("quantity"),
                null.alias("free_qty"), F.col("purchase_price").alias("price"), "purchase_deal")
    )
    sales = (
        sales_raw.orderBy("source_file", "source_row", "line_id").limit(rows)
        .select(F.lit("sales").alias("input"), F.col("line_id").alias("row_id"), "source_file", "source_row",
                "party_name", "product_name", "quantity", "free_qty",
                F.col("selling_price").alias("price"), null.alias("purchase_deal"))
    )
    order = Window.partitionBy("input").orderBy("source_file", "source_row", "row_id")
    return cost.unionByName(sales).select(
        "input", F.row_number().over(order).cast("int").alias("position"), "row_id", "party_name",
        "product_name", "quantity", "free_qty", "price", "purchase_deal",
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine, each line with its reasons, as a dataset; returns it read back.

    Pricing reads the sales lines themselves, so quarantined lines still count there.
    """
    bad = quality.quarantine(_current_raw(spark, data_dir, ["line_id", *REQUIRED_SALES_COLUMNS]))
    out_dir = out_dir or publish.fresh_output_dir(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    cost_raw, _, _ = read_inputs(spark, data_dir)
    sales = _current_raw(spark, data_dir, ["line_id", "quantity", "free_qty", "selling_price"])
    return quality.coercion_report(cost_raw, sales)


def deal_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.deal_parse_report(read_table(spark, data_dir, COST_TABLE))


def party_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.party_name_variants(_current_raw(spark, data_dir, ["line_id", "party_name"]))


# Cost and line pricing ------------------------------------------------------


def deal_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deal_terms(read_table(spark, data_dir, COST_TABLE))


def effective_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return effective_cost_report(conformed_cost(spark, data_dir))


def effective_selling_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return selling_price_report(conformed_sales(spark, data_dir))


# Name matching --------------------------------------------------------------


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    cost, sales = _conformed(spark, data_dir)
    return (
        distinct_names(cost).select(F.lit("cost").alias("side"), "name", "occurrences")
        .unionByName(distinct_names(sales).select(F.lit("sales").alias("side"), "name", "occurrences"))
    )


def exact_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cost_raw, _, _ = read_inputs(spark, data_dir)
    return exact_names(_sales_names(spark, data_dir), conform_cost(cost_raw))


def names_to_resolve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cost, sales = _conformed(spark, data_dir)
    return names_to_resolve(sales, cost)


def fuzzy_candidates_job(spark: SparkSession, data_dir: str, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    cost, sales = _conformed(spark, data_dir)
    names = _sales_names(spark, data_dir)
    return fuzzy_candidates(names_to_resolve(names, cost), cost, cutoff)


def fuzzy_best_match(spark: SparkSession, data_dir: str, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    return best_match(fuzzy_candidates_job(spark, data_dir, cutoff))


def name_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_corrections(fuzzy_best_match(spark, data_dir)).orderBy("sales_file_name")


def name_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_tables(spark, data_dir).resolution


def unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_tables(spark, data_dir).unmatched


def corrected_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = reconcile_tables(spark, data_dir)
    return corrected_sales(run.sales, run.resolution).select("line_id", "clean_name", "product_name", "status")


def sales_with_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_tables(spark, data_dir).detail_wide.join(
        conformed_cost(spark, data_dir).select("cost_row_id", "purchase_price"), "cost_row_id"
    ).select("line_id", "cost_row_id", "product_name", "purchase_price")


def cost_near_duplicates(spark: SparkSession, data_dir: str, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    return quality.cost_near_duplicates(conformed_cost(spark, data_dir), cutoff)


def missing_cost_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold products missing from the cost list, by sales value, each with its nearest cost-list name."""
    cost_raw, lines, loads = read_inputs(spark, data_dir)
    cost = conform_cost(cost_raw)
    resolution = resolve(current_names(lines, loads), cost)
    return worklist.missing_costs(lines, loads, resolution, cost)


def strength_mismatch_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    run = reconcile_tables(spark, data_dir)
    return quality.strength_mismatches(run.resolution, run.detail_wide)


def duplicate_cost_names(spark: SparkSession, data_dir: str) -> DataFrame:
    run = reconcile_tables(spark, data_dir)
    return quality.duplicate_cost_names(run.cost, corrected_sales(run.sales, run.resolution))


# Detail and reports ---------------------------------------------------------


def adjustment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_tables(spark, data_dir).detail


def line_shortfall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_shortfall(adjustment_detail(spark, data_dir))


def flagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flag_claims(adjustment_detail(spark, data_dir))


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.headline_metrics(adjustment_detail(spark, data_dir))


def party_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.party_summary(adjustment_detail(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_summary(adjustment_detail(spark, data_dir))


def grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.grand_totals(adjustment_detail(spark, data_dir))


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the cost list and current sales, names corrected and names left unmatched."""
    return publish.run_counts(reconcile_tables(spark, data_dir))


def filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_values(adjustment_detail(spark, data_dir))


def filter_by_party(spark: SparkSession, data_dir: str, parties: Sequence[str] = DEFAULT_PARTIES) -> DataFrame:
    return reports.filter_detail(adjustment_detail(spark, data_dir), parties=parties)


def filter_by_product(spark: SparkSession, data_dir: str, products: Sequence[str] | None = None) -> DataFrame:
    """Detail of chosen products; by default the three with the most detail rows."""
    detail = adjustment_detail(spark, data_dir)
    chosen = reports.most_common_products(detail, 3) if products is None else products
    return reports.filter_detail(detail, products=chosen)


def filter_adjusted_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_detail(adjustment_detail(spark, data_dir), claims_only=True)


def filtered_totals(
    spark: SparkSession,
    data_dir: str,
    parties: Sequence[str] = DEFAULT_PARTIES,
    products: Sequence[str] = (),
    claims_only: bool = True,
) -> DataFrame:
    return reports.filtered_totals(adjustment_detail(spark, data_dir), parties, products, claims_only)


def returns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.returns_report(adjustment_detail(spark, data_dir))


def zero_cost_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    run = reconcile_tables(spark, data_dir)
    return quality.zero_cost_lines(run.detail_wide, run.cost_raw)


def undefined_esp_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.undefined_esp_lines(adjustment_detail(spark, data_dir))


def party_product_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.party_product_claims(adjustment_detail(spark, data_dir))


def monthly_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = reconcile_tables(spark, data_dir, carry=("invoice_date",)).detail_wide
    return reports.monthly_claims(wide)


def price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = reconcile_tables(spark, data_dir, carry=("invoice_date",)).detail_wide
    return reports.price_drift(wide)


def top_parties_by_claim(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    summary = reports.party_summary(adjustment_detail(spark, data_dir))
    return reports.top_by_claim(summary, "party_name",
                                ["party_name", "total_adjustment", "total_strips", "lines_with_adj"], k)


def top_products_by_claim(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    summary = reports.product_summary(adjustment_detail(spark, data_dir))
    return reports.top_by_claim(summary, "product_name",
                                ["product_name", "total_adjustment", "total_strips", "parties"], k)


def claim_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.claim_rollup(adjustment_detail(spark, data_dir))


def party_month_pivot(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    wide = reconcile_tables(spark, data_dir, carry=("invoice_date",)).detail_wide
    return reports.party_month_pivot(wide, year)


def invoice_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = reconcile_tables(spark, data_dir, carry=("invoice_no",)).detail_wide
    return reports.invoice_claims(wide)


def claim_notes_by_party(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the claim notes, one per customer and month, as a dataset; returns them read back."""
    wide = reconcile_tables(spark, data_dir, carry=("invoice_no", "invoice_date")).detail_wide
    out_dir = out_dir or publish.fresh_output_dir(spark, "claim_notes")
    reports.claim_notes(wide).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def free_goods_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.free_goods_claims(reconcile_tables(spark, data_dir).detail_wide)


def doubtful_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each customer's claim rests on guessed names, unreadable prices, repeated costs or incomplete loads."""
    cost_raw, lines, loads = read_inputs(spark, data_dir)
    sales = current_lines(lines, loads, ["line_id", *REQUIRED_SALES_COLUMNS, "load_id"]).withColumn(
        "price_unreadable", ~is_plain_number(F.col("selling_price")))
    run = reconcile(cost_raw, sales, names=current_names(lines, loads), carry=("load_id", "price_unreadable"))
    repeated = run.cost.groupBy("product_name").count().where("count > 1")
    return reports.doubtful_claims(run.detail_wide, repeated, load_completeness(lines, loads).where("not complete"))


# Late and repeated uploads ------------------------------------------------------


def claim_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """The claims of each invoice month as known at each month-end."""
    cost_raw, lines, loads = read_inputs(spark, data_dir)
    closings = restatements.closing_months(loads)
    spans = materialize(restatements.loads_at_closings(loads, closings))
    run = reconcile_loads(cost_raw, lines, spans, carry=("invoice_date",))
    return restatements.claim_development(run.detail_wide, spans, closings)


def claim_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose claim changed when their file was sent again."""
    cost_raw, lines, loads = read_inputs(spark, data_dir)
    run = reconcile_loads(cost_raw, lines, restatements.newest_two(loads), carry=("invoice_no",))
    return restatements.claim_restatements(run.detail_wide, loads)


def claims_awaiting_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims that changed after the customer's note for the month was sent."""
    cost_raw, lines, loads = read_inputs(spark, data_dir)
    run = reconcile_loads(cost_raw, lines, loads, carry=("invoice_no", "invoice_date"))
    return restatements.claims_awaiting_note(run.detail_wide, loads, read_table(spark, data_dir, NOTES_TABLE))


def renamed_uploads(cost_raw: DataFrame, lines: DataFrame, loads: DataFrame) -> DataFrame:
    """Sales files that came in again under another name, with the claims they repeat.

    Only the lines of loads that share an invoice with another one are priced.
    """
    invoices = renamed.invoices_by_load(lines, loads)
    repeated = renamed.repeated_invoices(invoices)
    # One row per load, written once: its size is known then, so it is sent to the lines instead of these being shuffled.
    sharing = materialize(repeated.select("load_id").distinct())
    run = reconcile_loads(cost_raw, lines, sharing, carry=("invoice_no",))
    return renamed.renamed_uploads(run.detail_wide, invoices, repeated, loads)


def returns_against_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns with the sale before them, to find claims taken back at another rate."""
    return returns.returns_against_sales(reconcile_tables(spark, data_dir, carry=("invoice_date",)).detail_wide)


def quote_floor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest price to quote to each customer for each product."""
    return quotes.quote_floor_prices(reconcile_tables(spark, data_dir, carry=("invoice_date",)).detail_wide)


def claims_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = reconcile_tables(spark, data_dir, carry=("load_id",)).detail_wide
    branches = read_table(spark, data_dir, LOADS_TABLE).select("load_id", "branch_code")
    return reports.claims_by(wide.join(branches, "load_id"), "branch_code")


# Whole runs -----------------------------------------------------------------


def margin_claim_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, clean, resolve, price and publish every report; returns the published detail."""
    run = reconcile_tables(spark, data_dir)
    return publish.publish_run(run, publish.fresh_output_dir(spark))


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports and count each dataset as read back."""
    run = reconcile_tables(spark, data_dir)
    return publish.export_reports(run, publish.fresh_output_dir(spark))


# Approximate reports ----------------------------------------------------------


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = conform_sales(_current_raw(spark, data_dir, ["line_id", *REQUIRED_SALES_COLUMNS, "invoice_date"]),
                          carry=("invoice_date",))
    return approximate.approx_distinct_by_month(sales)


def approx_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.claim_quantiles(adjustment_detail(spark, data_dir))


def sampled_claim_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.sampled_claim_total(adjustment_detail(spark, data_dir))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.heavy_hitters(conformed_sales(spark, data_dir))


def lsh_fuzzy_candidates(spark: SparkSession, data_dir: str, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    cost, sales = _conformed(spark, data_dir)
    names = _sales_names(spark, data_dir)
    return approximate.lsh_candidates(names_to_resolve(names, cost), cost, cutoff)


def name_variant_clusters(spark: SparkSession, data_dir: str, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Families of spellings linked by similarity, across both sides of the match."""
    cost, sales = _conformed(spark, data_dir)
    names = _sales_names(spark, data_dir)
    candidates = materialize(fuzzy_candidates(names_to_resolve(names, cost), cost, cutoff))
    cost_names = distinct_names(cost).select("name")
    sales_names = names.where(F.col("product_name").isNotNull()).select(F.col("product_name").alias("name"))
    return clusters.name_clusters(cost_names, sales_names, candidates)


# Uploaded workbooks -----------------------------------------------------------

# Sheet headers read into the cost list and the sales lines.
COST_HEADERS = {"Product Name": "product_name", "Purchase Price": "purchase_price", "Purchase Deal": "purchase_deal"}
SALES_HEADERS = {
    "Party Name": "party_name", "Product Name": "product_name", "Quantity": "quantity",
    "Free Qty": "free_qty", "Selling Price": "selling_price",
}
# A sheet's last row is 1,048,576, which takes 21 bits.
_ROW_BITS = 21


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.workbook_cells(read_table(spark, data_dir, WORKBOOKS_TABLE))


def workbook_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.workbook_headers(read_table(spark, data_dir, WORKBOOKS_TABLE))


def workbook_claim_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reconcile uploaded workbooks and publish every report; returns the published detail.

    Workbooks that cannot be read or lack required columns take no part; they
    are published as ``rejected_workbooks``, with the columns they lack.
    """
    files = read_table(spark, data_dir, WORKBOOKS_TABLE)
    out_dir = out_dir or publish.fresh_output_dir(spark, "workbook_reports")
    rejected = workbooks.workbook_headers(files).where(~F.col("passes"))
    rejected.select("file_id", "file_name", "kind", "readable", "missing_columns").write.mode("errorifexists").parquet(
        f"{out_dir}/rejected_workbooks")
    # Decoding is costly and several reports read the rows, so they are written once.
    row_key = (F.col("file_id") * F.lit(1 << _ROW_BITS) + F.col("source_row"))
    cost = materialize(workbooks.workbook_rows(files, "cost", COST_HEADERS, {"purchase_deal": ""})
                       .withColumn("cost_row_id", row_key))
    sales = materialize(workbooks.workbook_rows(files, "sales", SALES_HEADERS).withColumn("line_id", row_key))
    run = reconcile(cost, sales)
    mask = F.lit((1 << _ROW_BITS) - 1)
    detail = run.detail.select(
        F.shiftright("line_id", _ROW_BITS).alias("sales_file_id"),
        F.col("line_id").bitwiseAND(mask).cast("int").alias("sales_row"),
        F.shiftright("cost_row_id", _ROW_BITS).alias("cost_file_id"),
        F.col("cost_row_id").bitwiseAND(mask).cast("int").alias("cost_row"),
        *[c for c in run.detail.columns if c not in ("line_id", "cost_row_id")],
    )
    return publish.publish_run(run, out_dir, detail)


def cost_list_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the newest usable cost workbook would change, for each product name, if it became the cost list.

    Without a usable workbook there are no rows. Nothing is published.
    """
    files = read_table(spark, data_dir, WORKBOOKS_TABLE)
    passing = workbooks.workbook_headers(files.where("kind = 'cost'")).where("passes").select("file_id")
    newest = files.join(passing, "file_id", "left_semi").agg(F.max(F.struct("uploaded_at", "file_id"))["file_id"].alias("file_id")).first()
    rows = workbooks.workbook_rows(files.where(F.col("file_id") == newest.file_id), "cost", COST_HEADERS, {"purchase_deal": ""})
    run = reconcile_tables(spark, data_dir)
    trial = conform_cost(materialize(rows.withColumnRenamed("source_row", "cost_row_id")))
    resolution = resolve(run.resolution.select(F.col("sales_name").alias("product_name")), trial)
    compared = cost_trial.compare_cost_lists(run.sales, (run.resolution, run.cost), (resolution, trial))
    return compared if newest.file_id is not None else compared.limit(0)


# Persistent tables ------------------------------------------------------------


def sales_file_upsert(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Keep a persistent current-sales table as uploads arrive; returns its final state."""
    _, lines, loads = read_inputs(spark, data_dir)
    table = publish.fresh_output_dir(spark, "sales_tables")
    return upserts.replay_sales_loads(spark, table, lines, loads, batches).select(*LINE_COLUMNS)


def claim_table_merge(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Keep a persistent claims table as uploads arrive; returns its final state."""
    cost_raw, lines, loads = read_inputs(spark, data_dir)
    table = publish.fresh_output_dir(spark, "claim_tables")
    return upserts.replay_claims(spark, table, cost_raw, lines, loads, batches)


def name_map_upsert(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Keep a persistent name map as uploads arrive; returns its final state."""
    cost_raw, lines, loads = read_inputs(spark, data_dir)
    names_table = publish.fresh_output_dir(spark, "sales_names")
    map_root = publish.fresh_output_dir(spark, "name_maps")
    return upserts.replay_name_map(spark, names_table, map_root, lines, loads, cost_raw, batches)
