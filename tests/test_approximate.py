"""Approximate reports meet their stated error bounds on the sf0.01 tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from shortfall.plans import jobs


def test_quantiles_are_group_values_near_the_rank(spark, sf_small):
    got = {r.party_name: r for r in jobs.approx_claim_quantiles(spark, sf_small).collect()}
    detail = jobs.adjustment_detail(spark, sf_small).where(
        F.col("party_name").isNotNull() & (F.col("total_adjustment") > 0)
    )
    groups = detail.groupBy("party_name").agg(F.sort_array(F.collect_list("total_adjustment")).alias("v")).collect()
    assert {g.party_name for g in groups} == set(got)
    for g in groups:
        n = len(g.v)
        row = got[g.party_name]
        assert row.lines == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(g.v) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_heavy_hitters_bounds(spark, sf_small):
    got = {r.product_name: r.est_lines for r in jobs.heavy_hitter_products(spark, sf_small).collect()}
    counts = jobs.conformed_sales(spark, sf_small).where(F.col("product_name").isNotNull()).groupBy(
        "product_name").count().collect()
    n = sum(r["count"] for r in counts)
    for r in counts:
        if r["count"] >= 0.01 * n:
            assert r.product_name in got
            assert abs(got[r.product_name] - r["count"]) <= 0.001 * n
        if r["count"] < 0.009 * n:
            assert r.product_name not in got


def test_sample_is_about_one_percent(spark, sf_small):
    row = jobs.sampled_claim_total(spark, sf_small).first()
    rows = jobs.adjustment_detail(spark, sf_small).count()
    assert row.sample_rows == pytest.approx(0.01 * rows, abs=6 * math.sqrt(0.01 * rows))
