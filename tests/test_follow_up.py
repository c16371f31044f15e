"""Quotes, returns, renamed files and trial cost lists, against the single-process model."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pandas as pd
import pytest

from shortfall.plans import jobs
from tests import model
from tests.books import Books, load, tenths


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def books(request, data_root):
    return Books(os.path.join(data_root, request.param))


def test_quote_floor_prices(spark, books):
    cost = {c.cost_row_id: c for c in books.cost.itertuples()}
    orders = defaultdict(list)
    for row in books.detail:
        if row["party_name"] is not None and row["quantity"] > 0 and row["free_qty"] >= 0:
            orders[row["party_name"], row["product_name"]].append(row)
    found = {(r.party_name, r.product_name): r for r in jobs.quote_floor_prices(spark, books.path).collect()}
    assert found.keys() == orders.keys()
    for key, rows in orders.items():
        last = max(rows, key=lambda r: (r["invoice_date"], r["line_id"]))
        required = []
        for row in rows:
            paid, free = model.deal(cost[row["cost_row_id"]].purchase_deal)
            required.append(model.number(cost[row["cost_row_id"]].purchase_price) * paid / (paid + free) * 1.05 * 1.10)
        r = found[key]
        assert (r.line_id, r.quantity, r.free_qty, r.last_price) == tuple(last[c] for c in ("line_id", "quantity", "free_qty", "selling_price"))
        if max(required) <= 0:
            assert r.floor_price is None
            continue
        # At this price the taxed effective selling price just meets the required one.
        q = math.trunc(r.quantity)
        effective = r.floor_price * q / (q + r.free_qty) if q and r.free_qty else r.floor_price
        assert effective * 1.05 == pytest.approx(max(required))


def test_returns_against_sales(spark, books):
    claim = defaultdict(int)
    for row in books.detail:
        claim[row["line_id"]] += tenths(row["adj_per_unit"])
    lines = {row["line_id"]: row for row in books.detail}.values()
    sales = defaultdict(list)
    for row in lines:
        if row["quantity"] > 0 and row["party_name"] is not None:
            sales[row["party_name"], row["product_name"]].append((row["invoice_date"], row["line_id"]))
    want = {}
    for row in lines:
        if row["quantity"] < 0:
            before = [s for s in sales[row["party_name"], row["product_name"]] if s[0] <= row["invoice_date"]]
            sale = max(before)[1] if before else None
            want[row["line_id"]] = (sale, claim[row["line_id"]], claim[sale] if before else None)
    rows = jobs.returns_against_sales(spark, books.path).collect()
    assert len(rows) == len(want) and any(r.sale_line_id for r in rows)
    assert {r.line_id: (r.sale_line_id, tenths(r.return_unit_claim), None if r.sale_unit_claim is None else tenths(r.sale_unit_claim))
            for r in rows} == want
    for r in rows:
        assert r.overcredit == (None if r.sale_line_id is None else (r.return_unit_claim - r.sale_unit_claim) * -r.quantity)


def test_renamed_uploads(spark):
    """All names and amounts are made up: file b repeats a's invoices 1 and 2, c has its own, and an old upload of d is gone."""
    cost = spark.createDataFrame([(1, "ASPIRIN", "100", "")], "cost_row_id long, product_name string, purchase_price string, purchase_deal string")
    loads = spark.createDataFrame(
        [(1, "b", 5), (2, "a", 4), (3, "c", 3), (4, "d", 1), (5, "d", 2)], "load_id long, source_file string, loaded_at long")
    lines = [(1, "1"), (1, "2"), (1, "2"), (1, "7"), (2, "1"), (2, "2"), (3, "3"), (4, "3"), (5, "9")]
    lines = spark.createDataFrame(
        [(i, load, invoice, "P", "aspirin", "2", "0", "100") for i, (load, invoice) in enumerate(lines)],
        "line_id long, load_id long, invoice_no string, party_name string, product_name string, quantity string, free_qty string, selling_price string")
    rows = [tuple(r) for r in jobs.renamed_uploads(cost, lines, loads).collect()]
    assert rows == [("a", "b", 2, 2, 3, 63.0)]


def test_only_files_that_share_invoices_are_priced(spark, monkeypatch):
    """All names and amounts are made up: a and b share invoice 1, all four lack some numbers, and line 1 came twice."""
    cost = spark.createDataFrame([(1, "ASPIRIN", "100", "")], "cost_row_id long, product_name string, purchase_price string, purchase_deal string")
    loads = spark.createDataFrame([(i, file, i) for i, file in enumerate("abcd")], "load_id long, source_file string, loaded_at long")
    lines = spark.createDataFrame(
        [(i, load, invoice, "P", "aspirin", "2", "0", "100") for i, load, invoice in
         [(1, 0, "1"), (1, 0, "1"), (2, 0, None), (3, 1, "1"), (4, 1, None), (5, 2, "2"), (6, 2, None), (7, 3, None)]],
        "line_id long, load_id long, invoice_no string, party_name string, product_name string, quantity string, free_qty string, selling_price string")
    priced, reconcile_loads = [], jobs.reconcile_loads
    monkeypatch.setattr(jobs, "reconcile_loads", lambda *args, **more: priced.append(reconcile_loads(*args, **more)) or priced[-1])
    assert [tuple(r) for r in jobs.renamed_uploads(cost, lines, loads).collect()] == [("a", "b", 1, 2, 2, 21.0)]
    assert {r.load_id for r in priced[0].detail_wide.collect()} == {0, 1}
    assert jobs.renamed_uploads(cost, lines.where("load_id > 0"), loads).isEmpty()
