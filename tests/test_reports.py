"""Report semantics on the golden case: positions, rollups, pivots, invoices, quality checks."""

from __future__ import annotations

import datetime as dt

import pytest

from shortfall.operators import quality, reports
from shortfall.operators.clusters import connected_components
from shortfall.plans.reconcile import reconcile
from tests.test_golden import COST, COST_SCHEMA, SALES

INVOICES = {1: "I1", 2: "I1", 3: "I2", 4: "I2", 5: "I3", 6: "I4", 7: "I5", 8: "I5", 9: "I6"}
MONTHS = {1: 1, 2: 1, 3: 2, 4: 2, 5: 3, 6: 12, 7: 1, 8: 1, 9: 5}


@pytest.fixture(scope="module")
def wide(spark):
    rows = [(*r, INVOICES[r[0]], dt.datetime(2026 if r[0] != 6 else 2025, MONTHS[r[0]], 3)) for r in SALES]
    sales = spark.createDataFrame(
        rows,
        "line_id bigint, party_name string, product_name string, quantity string, free_qty string, "
        "selling_price string, invoice_no string, invoice_date timestamp",
    )
    cost = spark.createDataFrame(COST, COST_SCHEMA)
    return reconcile(cost, sales, carry=("invoice_no", "invoice_date")).detail_wide


def test_filter_values_positions(wide):
    got = [(r.kind, r.position, r.value) for r in reports.filter_values(wide).orderBy("kind", "position").collect()]
    assert got == [
        ("party", 1, "North"), ("party", 2, "South"), ("party", 3, "north"),
        ("product", 1, "ALPHA 500"), ("product", 2, "BETA SYRUP"), ("product", 3, "DELTA DROPS"),
        ("product", 4, "GAMMA GEL"),
    ]


def test_filter_values_of_odd_rows(spark):
    """A value can be a party and a product; nulls are left out, empty texts are not."""
    rows = [("A", "A"), ("A", "A"), (None, "B"), ("", None), (None, None)]
    detail = spark.createDataFrame(rows, "party_name string, product_name string")
    got = [tuple(r) for r in reports.filter_values(detail).orderBy("kind", "position").collect()]
    assert got == [("party", 1, ""), ("party", 2, "A"), ("product", 1, "A"), ("product", 2, "B")]
    assert reports.filter_values(detail.limit(0)).isEmpty()


def test_rollup_laws(wide):
    rows = reports.claim_rollup(wide).collect()
    by_level = {}
    for r in rows:
        by_level.setdefault(r.level, []).append(r)
    assert len(by_level["all"]) == 1
    assert by_level["all"][0].total_adjustment == 228.375
    for party in by_level["party"]:
        parts = [r for r in by_level["party_product"] if r.party_name == party.party_name]
        assert party.lines == sum(p.lines for p in parts)
        assert party.total_adjustment == pytest.approx(sum(p.total_adjustment for p in parts))


def test_party_month_pivot(wide):
    got = {r.party_name: r for r in reports.party_month_pivot(wide).collect()}
    assert got["North"].m01 == 210.0 and got["North"].m02 == 0.0
    assert got["South"].m02 == 39.375 and got["South"].m03 == -21.0
    assert got["north"].m12 == 0.0  # its only line is dated outside the year
    assert None not in got


def test_invoice_party(wide):
    got = {r.invoice_no: (r.party_name, r.lines, r.total_adjustment) for r in reports.invoice_claims(wide).collect()}
    assert got["I1"] == ("North", 2, 210.0)
    assert got["I5"] == (None, 2, 184.8)  # one line lacks a party


def test_monthly_claims(wide):
    got = {r.month.month: (r.lines, r.total_adjustment) for r in reports.monthly_claims(wide).collect()}
    assert got[1] == (4, 394.8)


def test_top_by_claim(wide):
    top = reports.top_by_claim(reports.party_summary(wide), "party_name", ["party_name", "total_adjustment"], 2)
    assert [tuple(r) for r in top.collect()] == [(1, "North", 210.0), (2, "South", 18.375)]


def test_returns_and_undefined(wide):
    got = [tuple(r) for r in reports.returns_report(wide).collect()]
    assert got == [("South", 1, -4.0, -21.0)]
    assert quality.undefined_esp_lines(wide).count() == 0


def test_quarantine_reasons(spark):
    # made-up raw lines with missing and unreadable values
    raw = spark.createDataFrame(
        [(1, " ", "A", "1", "0", "5"), (2, "P", None, "?", "", "₹5"), (3, "P", "A", "2", "0", "5")],
        "line_id bigint, party_name string, product_name string, quantity string, free_qty string, "
        "selling_price string",
    )
    got = {r.line_id: r.reasons for r in quality.quarantine(raw).collect()}
    assert got == {1: ["party_missing"],
                   2: ["free_qty_missing", "product_missing", "quantity_invalid", "selling_price_invalid"]}


def test_connected_components(spark):
    nodes = spark.createDataFrame([(n,) for n in "ABCDEFG"], "name string")
    edges = spark.createDataFrame([("B", "C"), ("D", "C"), ("A", "D"), ("F", "G")], "src string, dst string")
    got = {r.name: r.cluster_id for r in connected_components(nodes, edges).collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "D": "A", "E": "E", "F": "F", "G": "F"}


def test_price_drift(wide):
    got = {(r.product_name, r.month.month): r for r in reports.price_drift(wide).collect()}
    alpha_jan = got[("ALPHA 500", 1)]
    assert (alpha_jan.lines, alpha_jan.avg_ec, alpha_jan.avg_esp_with_tax, alpha_jan.total_adjustment) == (
        2, 100.0, 105.0, 210.0)
    assert got[("BETA SYRUP", 3)].total_adjustment == -21.0
    assert sum(r.lines for r in got.values()) == 8


def test_claim_notes_list_invoices_and_add_up(spark):
    rows = [
        ("P", "I1", dt.datetime(2026, 1, 5), 10.5, 1.0), ("P", "I1", dt.datetime(2026, 1, 5), 0.25, 0.0),
        ("P", "I2", dt.datetime(2026, 1, 9), -1200.0, 0.0), ("P", "I3", dt.datetime(2026, 2, 1), 0.0, 0.0),
        (None, "I4", dt.datetime(2026, 1, 5), 7.0, 1.0), ("p", "I5", dt.datetime(2026, 2, 1), 1.0, None),
    ]
    detail = spark.createDataFrame(rows, "party_name string, invoice_no string, invoice_date timestamp, total_adjustment double, adj_qty_strips double")
    notes = {(r.party_name, r.month.month): r for r in reports.claim_notes(detail).collect()}
    assert set(notes) == {("P", 1), ("p", 2)}
    note = notes["P", 1]
    assert [tuple(i) for i in note.invoices] == [("I1", 10.75, 1.0), ("I2", -1200.0, 0.0)]
    assert (note.total_adjustment, note.total_strips) == (-1189.25, 1.0)
    assert "Invoice I2: -₹1,200.00, 0.0000 units" in note.note_text and "Claim note for P, January 2026" in note.note_text
