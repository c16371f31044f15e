"""The hand-worked golden case: nine sales lines against five cost rows.

Expected values were worked out by hand from the pricing formulas.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shortfall.operators import reports
from shortfall.plans.reconcile import reconcile

COST = [
    (1, "Alpha 500", "120", "10+2"),
    (2, "beta syrup ", "50", None),
    (3, "GAMMA GEL", "tbd", "5+1"),
    (4, "Delta Drops", "80", "10 + 2"),
    (5, "Omega Cap", "30", "0+5"),
]
SALES = [
    (1, "North", "alpha 500", "10", "0", "100"),
    (2, "North", "ALPA 500", "10", "2", "120"),
    (3, "South", " Alpha 500 ", "5", None, "130"),
    (4, "South", "Beta Syrup", "2.5", "1", "60"),
    (5, "South", "Beta Syrup", "-4", "0", "50"),
    (6, "north", "Gamma Gel", "3", "0", "10"),
    (7, None, "Delta Drops", "2", "0", "free"),
    (8, "North", "Delta Drops", "0", "5", "70"),
    (9, "South", "Zinc Tab", "1", "0", "10"),
]
COST_SCHEMA = "cost_row_id bigint, product_name string, purchase_price string, purchase_deal string"
SALES_SCHEMA = (
    "line_id bigint, party_name string, product_name string, quantity string, free_qty string, "
    "selling_price string"
)
# line -> ec, ec_with_tax, esp, esp_with_tax, required_sp, adj_per_unit, total_adjustment, strips
EXPECTED = {
    1: (100, 105, 100, 105, 115.5, 10.5, 105, 1.05),
    2: (100, 105, 100, 105, 115.5, 10.5, 105, 1.05),
    3: (100, 105, 130, 136.5, 115.5, 0, 0, 0),
    4: (50, 52.5, 40, 42, 57.75, 15.75, 39.375, 0.7875),
    5: (50, 52.5, 50, 52.5, 57.75, 5.25, -21, 0),
    6: (0, 0, 10, 10.5, 0, 0, 0, 0),
    7: (80, 84, 0, 0, 92.4, 92.4, 184.8, 2.31),
    8: (80, 84, 70, 73.5, 92.4, 18.9, 0, 0),
}


@pytest.fixture(scope="module")
def run(spark):
    cost = spark.createDataFrame(COST, COST_SCHEMA)
    sales = spark.createDataFrame(SALES, SALES_SCHEMA)
    return reconcile(cost, sales)


def test_detail(run):
    rows = {r["line_id"]: r for r in run.detail.collect()}
    assert set(rows) == set(EXPECTED)
    cols = ["ec", "ec_with_tax", "esp", "esp_with_tax", "required_sp", "adj_per_unit",
            "total_adjustment", "adj_qty_strips"]
    for line, want in EXPECTED.items():
        got = tuple(rows[line][c] for c in cols)
        assert got == pytest.approx(want, abs=1e-9), line
    assert rows[2]["product_name"] == "ALPHA 500"


def test_party_summary(run):
    got = [tuple(r) for r in reports.party_summary(run.detail).collect()]
    assert got == [
        ("North", 3, 2, 20.0, 210.0, 2.1),
        ("South", 3, 1, 3.5, 18.375, 0.7875),
        ("north", 1, 0, 3.0, 0.0, 0.0),
    ]


def test_product_summary(run):
    got = {r["product_name"]: tuple(r)[1:] for r in reports.product_summary(run.detail).collect()}
    assert got["ALPHA 500"] == pytest.approx((3, 25, 100, 105, 115.5, 115.5, 210, 2.1))
    assert got["DELTA DROPS"] == pytest.approx((1, 2, 80, 84, 36.75, 92.4, 184.8, 2.31))
    assert got["BETA SYRUP"] == pytest.approx((2, -1.5, 50, 52.5, 47.25, 57.75, 18.375, 0.7875))
    assert got["GAMMA GEL"] == pytest.approx((1, 3, 0, 0, 10.5, 0, 0, 0))
    order = [r["product_name"] for r in reports.product_summary(run.detail).collect()]
    assert order == ["ALPHA 500", "DELTA DROPS", "BETA SYRUP", "GAMMA GEL"]


def test_metrics_and_totals(run):
    m = reports.headline_metrics(run.detail).first()
    assert (m.total_adjustment, m.total_strips, m.lines_with_adj, m.lines, m.parties, m.products) == (
        413.175, 5.1975, 4, 8, 3, 4
    )
    totals = {r.source: (r.total_adjustment, r.total_strips) for r in reports.grand_totals(run.detail).collect()}
    assert totals == {"product": (413.175, 5.1975), "party": (228.375, 2.8875)}


def test_match_reports(run):
    assert [tuple(r) for r in run.corrections.collect()] == [("ALPA 500", "ALPHA 500", "94%")]
    assert [r[0] for r in run.unmatched.collect()] == ["ZINC TAB"]


def test_filtered_totals(run):
    row = reports.filtered_totals(run.detail, parties=["South"], claims_only=True).first()
    assert tuple(row) == (1, 8, 39.375, 0.7875)


def test_duplicate_cost_row_fans_out(spark):
    cost = spark.createDataFrame(COST + [(6, "Alpha 500", "120", "10+2")], COST_SCHEMA)
    sales = spark.createDataFrame(SALES, SALES_SCHEMA)
    detail = reconcile(cost, sales).detail
    assert detail.count() == 11
    assert reports.headline_metrics(detail).first().total_adjustment == 623.175


def test_missing_required_column_stops_before_work(spark):
    from shortfall.sources.tables import MissingColumnsError

    cost = spark.createDataFrame(COST, COST_SCHEMA).drop("purchase_price")
    sales = spark.createDataFrame(SALES, SALES_SCHEMA).withColumnRenamed("quantity", "QUANTITY")
    with pytest.raises(MissingColumnsError, match="purchase_price"):
        reconcile(cost, sales)
    cost_ok = spark.createDataFrame(COST, COST_SCHEMA)
    with pytest.raises(MissingColumnsError, match="quantity"):
        reconcile(cost_ok, sales)


def test_no_deal_column_means_no_deal(spark):
    cost = spark.createDataFrame(COST, COST_SCHEMA).drop("purchase_deal")
    sales = spark.createDataFrame(SALES, SALES_SCHEMA)
    detail = reconcile(cost, sales).detail
    row = detail.where(F.col("line_id") == 1).first()
    assert row.ec == 120.0


# Made-up names covering the matching rules, each against its own cost list.
NAME_CASES = [
    ("PARACETMOL 500", ["PARACETAMOL 500"], "PARACETAMOL 500", "97%"),  # typo
    ("PARACETAMOL 650", ["PARACETAMOL 500"], "PARACETAMOL 500", "93%"),  # other strength accepted
    ("ABC", ["ABCDE"], "ABCDE", "75%"),  # inclusive cutoff
    ("ABCD", ["ABCX", "ABCY"], "ABCY", "75%"),  # tie goes to the greatest name
    ("ADCDDC", ["ACDC"], "ACDC", "60%"),  # chosen at 0.80, shown with arguments swapped
    ("ABCDEFG", ["ABCDEXY"], None, None),  # 0.714 is under the cutoff
    ("SYRUP COUGH", ["COUGH SYRUP"], None, None),  # passes both bounds, scores 0.455
]


@pytest.mark.parametrize("sales_name,cost_names,match,shown", NAME_CASES)
def test_name_cases(spark, sales_name, cost_names, match, shown):
    cost = spark.createDataFrame([(i, n, "10", None) for i, n in enumerate(cost_names)], COST_SCHEMA)
    sales = spark.createDataFrame([(1, "P", sales_name, "1", "0", "1")], SALES_SCHEMA)
    res = reconcile(cost, sales).resolution.first()
    assert (res.cost_name, res.similarity) == (match, shown)
    assert res.status == ("fuzzy" if match else "unmatched")
