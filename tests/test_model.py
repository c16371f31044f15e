"""The Spark run against the single-process model, on the sample tables and the odd tables."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from shortfall.operators import reports
from shortfall.plans.reconcile import reconcile_tables
from tests import model


def _load(path, name):
    return pd.read_parquet(os.path.join(path, f"{name}.parquet")).astype(object).where(lambda d: d.notna(), None)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def both(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    cost = _load(path, "cost_entries")
    lines = _load(path, "invoice_lines")
    loads = pd.read_parquet(os.path.join(path, "sales_loads.parquet"))
    sales = model.current_lines(lines, loads)
    want, res = model.detail(cost, sales)
    run = reconcile_tables(spark, path)
    return run, want, res


def _same(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
        return (a is None or a != a) and (b is None or b != b)
    return a == b


def test_resolution_matches_model(both):
    run, _, res = both
    got = {r.sales_name: (r.cost_name, r.status, r.score, r.similarity) for r in run.resolution.collect()}
    assert set(got) == set(res)
    for name, want in res.items():
        g = got[name]
        assert g[:2] == want[:2], name
        assert _same(g[2], want[2]) and g[3] == want[3], name


def test_detail_matches_model(both):
    run, want, _ = both
    got = run.detail.toPandas()
    assert len(got) == len(want)
    key = ["line_id", "cost_row_id"]
    g = got.sort_values(key).reset_index(drop=True).astype(object)
    w = want.sort_values(key).reset_index(drop=True).astype(object)
    assert list(g.columns) == list(w.columns)
    for col in g.columns:
        for i, (a, b) in enumerate(zip(g[col], w[col])):
            assert _same(a, b), (col, i, a, b)


def test_summaries_match_model(both):
    run, want, _ = both
    got = {r.party_name: tuple(r)[1:] for r in reports.party_summary(run.detail).collect()}
    w = want[want["party_name"].notna()]
    assert set(got) == set(w["party_name"])
    for party, grp in w.groupby("party_name"):
        lines, with_adj, qty, adj, strips = got[party]
        assert lines == len(grp)
        assert with_adj == int((grp["total_adjustment"].fillna(0) > 0).sum())
        assert qty == pytest.approx(grp["quantity"].sum())
        adj_exact = sum(round(x * 1e4) for x in grp["total_adjustment"] if x is not None and x == x) / 1e4
        assert adj == adj_exact
        assert strips == sum(round(x * 1e4) for x in grp["adj_qty_strips"]) / 1e4
