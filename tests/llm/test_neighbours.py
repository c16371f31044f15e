"""Nearest vectors against a comparison with all of them."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shortfall.llm import neighbours
from shortfall.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, leaf int, low long"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, 2) for i, v in rows], SCHEMA)


def true_neighbours(rows, query, k):
    mine = [v for i, v in rows if i == query][0]
    scores = [(-float(np.dot(np.array(mine, float), np.array(v, float))), i) for i, v in rows if i != query]
    return [(i, -score) for score, i in sorted(scores)[:k]]


@pytest.mark.parametrize("block", [300, neighbours.BLOCK])
def test_most_true_neighbours_are_found(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    vectors = (centres[rng.integers(0, 30, 4000)] + 0.6 * rng.normal(size=(4000, 16))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    given = table(spark, rows)
    found = {}
    for r in nearest(given, given.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    assert set(found) == set(range(0, 4000, 20))
    hits = 0
    for query, near in found.items():
        want = dict(true_neighbours(rows, query, 10))
        hits += len(want.keys() & dict(near).keys())
        assert near == sorted(near, key=lambda n: (-n[1], n[0])) and len(near) == 10
        for i, score in near:
            assert score == pytest.approx(float(vectors[query].astype(float) @ vectors[i].astype(float)), abs=1e-12)
    assert hits / (10 * len(found)) >= 0.9


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(0, 40)] + [(100 + i, [0.0, 1.0]) for i in range(3)] + [(200, [1.0, 2.0])]
    odd = [(300, None), (320, [0.0, 0.0]), (340, [1.0, None]), (360, [math.nan, 1.0]), (380, [math.inf, 1.0]), (400, [1.0]), (None, [9.0, 9.0])]
    given = table(spark, rows + odd + rows[:5])
    found = {}
    for r in nearest(given, given.where("vec_id % 20 = 0 or vec_id is null"), k=4, recall=1.0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == {q: true_neighbours(rows, q, 4) for q in (0, 20, 100, 200)}
    few = nearest(given, given.where("vec_id = 200"), k=1000, recall=1.0)
    assert few.count() == len(rows) - 1


def test_no_vectors(spark):
    given = table(spark, [(0, None), (20, None)])
    assert nearest(given, given).count() == 0
    assert nearest(given.limit(0), given).count() == 0
