"""The similarity join finds exactly the pairs a brute-force scan over every pair finds."""

from __future__ import annotations

import random
from difflib import SequenceMatcher

import pytest
from pyspark.sql import functions as F

from shortfall.functions.similarity import char_tokens
from shortfall.operators import name_index
from shortfall.operators.matching import fuzzy_candidates
from shortfall.operators.name_index import similar_pairs
from shortfall.operators.quality import cost_near_duplicates

ALPHABET = "ABCDEFGHIJ 0123-"


def _variants(rng: random.Random, count: int) -> list[str]:
    """Made-up product-like names with typo variants, repeated letters and long tails."""
    bases = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 14))) for _ in range(count // 3)]
    out = set(bases)
    for b in bases:
        for _ in range(2):
            s = list(b)
            op = rng.randint(0, 3)
            i = rng.randrange(len(s))
            if op == 0:
                s[i] = rng.choice(ALPHABET)
            elif op == 1:
                s.insert(i, rng.choice(ALPHABET))
            elif op == 2 and len(s) > 1:
                del s[i]
            else:
                s = s[i:] + s[:i]
            out.add("".join(s))
    out.add("A" * 30)
    out.add("A" * 29 + "B")
    out.add("X" * 205 + "AB")
    out.add("X" * 201 + "ABC")
    for n in (55, 63, 64, 65, 80):  # around the length beyond which names are indexed otherwise
        out.add("".join(rng.choice("ABC") for _ in range(n)))
        out.add("AB C" * (n // 4) + "X")
    return sorted(n for n in out if n)


def _names_df(spark, names, col="name"):
    return spark.createDataFrame([(n,) for n in names], f"{col} string")


@pytest.mark.parametrize("seed, cutoff, broadcast", [(1, 0.75, True), (2, 0.75, False), (3, 0.4, True)])
def test_fuzzy_candidates_equal_brute_force(spark, monkeypatch, seed, cutoff, broadcast):
    if not broadcast:
        monkeypatch.setattr(name_index, "BROADCAST_KEYS", 0)
    rng = random.Random(seed)
    pool = _variants(rng, 120)
    rng.shuffle(pool)
    cost_names, sales_names = pool[: len(pool) // 2], pool[len(pool) // 2:]
    cost = _names_df(spark, cost_names, "product_name")
    got = {(r.sales_name, r.cost_name): r.score
           for r in fuzzy_candidates(_names_df(spark, sales_names), cost, cutoff).collect()}
    want = {}
    for s in sales_names:
        for c in cost_names:
            score = SequenceMatcher(None, c, s).ratio()
            if score >= cutoff:
                want[(s, c)] = score
    assert got == want


def test_self_join_equals_brute_force(spark):
    rng = random.Random(7)
    names = _variants(rng, 90)
    got = {(r.name_a, r.name_b): (r.score_ab, r.score_ba)
           for r in cost_near_duplicates(_names_df(spark, names, "product_name")).collect()}
    want = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            x, y = (a, b) if a < b else (b, a)
            ab, ba = SequenceMatcher(None, x, y).ratio(), SequenceMatcher(None, y, x).ratio()
            if ab >= 0.75 or ba >= 0.75:
                want[(x, y)] = (ab, ba)
    assert got == want


def test_similar_pairs_never_loses_a_pair(spark):
    rng = random.Random(11)
    left, right = _variants(rng, 60), _variants(rng, 60)
    got = {(r.left_name, r.right_name) for r in similar_pairs(_names_df(spark, left), _names_df(spark, right)).collect()}
    for a in left:
        for b in right:
            if SequenceMatcher(None, b, a).ratio() >= 0.75:
                assert (a, b) in got


def test_names_with_the_same_characters_in_another_order_are_not_scored(spark):
    rng = random.Random(13)
    letters = list("ABCDEFGHIJKLMNOPQRST")
    made_up = ["".join(rng.sample(letters, len(letters))) for _ in range(60)]
    near = {(n, n[:7] + "X" + n[8:]) for n in made_up}
    got = {(r.left_name, r.right_name) for r in similar_pairs(
        _names_df(spark, made_up), _names_df(spark, [n for _, n in near])).collect()}
    assert near <= got
    assert len(got) < 2 * len(near)  # of 3,600 pairs that share nearly all characters


def test_long_names_with_the_same_characters_in_another_order_are_not_scored(spark):
    rng = random.Random(17)
    letters = list("ABCDEFGHIJKLMNOPQRST" * 7)
    made_up = ["".join(rng.sample(letters, len(letters))) for _ in range(30)]
    near = {(n, n[:70] + "X" + n[71:]) for n in made_up}
    got = {(r.left_name, r.right_name) for r in similar_pairs(
        _names_df(spark, made_up), _names_df(spark, [n for _, n in near])).collect()}
    assert got == near  # of 900 pairs that share nearly all characters


def test_empty_and_single_character_names(spark):
    cost = _names_df(spark, ["A", "AB", ""], "product_name")
    got = fuzzy_candidates(_names_df(spark, ["B", "A ", "ABX"]), cost).select("sales_name", "cost_name")
    want = {(s, c) for s in ["B", "A ", "ABX"] for c in ["A", "AB", ""]
            if SequenceMatcher(None, c, s).ratio() >= 0.75}
    assert {tuple(r) for r in got.collect()} == want


def test_no_python_stage_before_the_bounds(spark):
    cost = _names_df(spark, ["ALPHA 500", "BETA"], "product_name")
    plan = fuzzy_candidates(_names_df(spark, ["ALPA 500"]), cost)._jdf.queryExecution().executedPlan().toString()
    head, _, tail = plan.partition("ArrowEvalPython")
    assert "array_intersect" in tail and "array_intersect" not in head


def test_characters_of_a_name_are_sorted_once(spark, capsys):
    tokens = spark.createDataFrame([("ABA",)], "name string").select(char_tokens(F.col("name")).alias("t"))
    a, b = ord("A") << 20, ord("B") << 20
    assert sorted(tokens.first().t) == [a + 1, a + 2, b + 1]
    tokens.explain()
    assert capsys.readouterr().out.count("array_sort(") == 1
