"""Published datasets, filters and match reports of a small run whose values were worked out by hand."""

from __future__ import annotations

import pytest

from shortfall.operators import reports
from shortfall.operators.matching import corrected_sales
from shortfall.plans import publish
from shortfall.plans.reconcile import reconcile
from tests.test_golden import COST, COST_SCHEMA, SALES, SALES_SCHEMA

#: Made-up sales names: two misspelt ones and two that are like no product.
MORE_SALES = [(10, "East", "Omga Cap", "1", "0", "10"), (11, "East", "Aspirin 75", "1", "0", "10")]


@pytest.fixture(scope="module")
def run(spark):
    return reconcile(spark.createDataFrame(COST, COST_SCHEMA), spark.createDataFrame(SALES + MORE_SALES, SALES_SCHEMA))


def lines(df) -> set[int]:
    return {r.line_id for r in df.collect()}


def test_match_reports_are_in_name_order(run):
    assert [r.sales_file_name for r in run.corrections.collect()] == ["ALPA 500", "OMGA CAP"]
    assert [r.unmatched_products for r in run.unmatched.collect()] == ["ASPIRIN 75", "ZINC TAB"]


def test_filters(run):
    assert lines(reports.filter_detail(run.detail, parties=["South"])) == {3, 4, 5}
    assert lines(reports.filter_detail(run.detail, products=["ALPHA 500"])) == {1, 2, 3}
    assert lines(reports.filter_detail(run.detail, parties=["South"], products=["BETA SYRUP"], claims_only=True)) == {4}
    assert lines(reports.filter_detail(run.detail, parties=["Nobody"])) == set()
    common = reports.most_common_products(run.detail, 1)
    assert lines(reports.filter_detail(run.detail, products=common)) == {1, 2, 3}


def test_only_lines_with_a_claim_are_flagged(run):
    flagged = {r.line_id for r in reports.flag_claims(run.detail).collect() if r.has_adjustment}
    assert {1, 2, 4, 7} <= flagged and not flagged & {3, 5, 6, 8}


def test_corrected_lines_keep_the_typed_name(run):
    got = {r.line_id: (r.clean_name, r.product_name, r.status) for r in corrected_sales(run.sales, run.resolution).collect()}
    assert got[1] == ("ALPHA 500", "ALPHA 500", "exact")
    assert got[2] == ("ALPA 500", "ALPHA 500", "fuzzy")
    assert got[9] == ("ZINC TAB", "ZINC TAB", "unmatched")


def test_run_counts(run):
    got = {r.metric: r.value for r in publish.run_counts(run).collect()}
    assert got == {"cost_rows": 5, "sales_rows": 11, "corrected_names": 2, "unmatched_names": 2}


def test_exported_reports_hold_the_results(spark, run, tmp_path):
    counts = {r.dataset: r.rows for r in publish.export_reports(run, f"{tmp_path}/out").collect()}
    assert counts == {
        "adjustment_detail": 9, "party_summary": 4, "product_summary": 5, "name_corrections": 2, "unmatched_products": 2,
    }
    for name, want in (("adjustment_detail", run.detail), ("party_summary", reports.party_summary(run.detail))):
        assert sorted(map(str, spark.read.parquet(f"{tmp_path}/out/{name}").collect())) == sorted(map(str, want.collect()))


def test_nothing_is_exported_if_nothing_matched(spark, tmp_path):
    sales = spark.createDataFrame(MORE_SALES[1:], SALES_SCHEMA)
    with pytest.raises(publish.EmptyDetailError):
        publish.export_reports(reconcile(spark.createDataFrame(COST, COST_SCHEMA), sales), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
