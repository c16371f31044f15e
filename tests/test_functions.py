"""Column functions: cleaning, coercion, deals, rounding, pricing and similarity."""

from __future__ import annotations

import random
from difflib import SequenceMatcher

import pytest
from pyspark.sql import functions as F

from shortfall.functions.deals import deal_free, deal_paid, deal_status
from shortfall.functions.numbers import coerce_number, is_plain_number, round4
from shortfall.functions.pricing import effective_selling_price, truncate_toward_zero
from shortfall.functions.similarity import gestalt_ratio, match_starts, percent_label, ratio
from shortfall.functions.text import WHITESPACE, clean_key, digit_runs, is_blank


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_whitespace_set_is_pythons():
    expected = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())
    assert WHITESPACE == expected


def test_clean_key(spark):
    values = [" alpha 500 ", " Beta ", "\tgamma  gel\n", "\x1cx\x1f", "straße", None, "   "]
    assert one_col(spark, values, clean_key) == [
        "ALPHA 500", "BETA", "GAMMA  GEL", "X", "STRASSE", None, ""
    ]


def test_clean_key_matches_python_strip_upper(spark):
    values = [" ab　", " mixed Case\u0085", "µg tab", "x y"]
    got = one_col(spark, values, clean_key)
    assert got == [v.strip().upper() for v in values]


def test_is_blank(spark):
    assert one_col(spark, [None, "", " \t", "x", " x "], is_blank) == [True, True, True, False, False]


@pytest.mark.parametrize(
    "text,value,valid",
    [
        (" 12 ", 12.0, True), ("1e3", 1000.0, True), ("+5", 5.0, True), (".5", 0.5, True),
        ("5.", 5.0, True), ("-2.5", -2.5, True), ("1E-2", 0.01, True),
        (None, 0.0, False), ("", 0.0, False), ("abc", 0.0, False), ("1,200", 0.0, False),
        ("₹5", 0.0, False), ("NaN", 0.0, False), ("inf", 0.0, False), ("10d", 0.0, False),
        ("0x1p3", 0.0, False), ("1_000", 0.0, False), ("1e999", 0.0, False), ("12.5.1", 0.0, False),
        ("3 strips", 0.0, False), ("１２", 0.0, False),
    ],
)
def test_coerce_number(spark, text, value, valid):
    assert one_col(spark, [text], coerce_number) == [value]
    assert one_col(spark, [text], is_plain_number) == [valid]


@pytest.mark.parametrize(
    "deal,paid,free,status",
    [
        ("10+2", 10, 2, "deal"), (" 10+2 ", 10, 2, "deal"), ("010+02", 10, 2, "deal"), ("9+0", 9, 0, "deal"),
        (None, 1, 0, "none"), ("", 1, 0, "none"), ("  ", 1, 0, "none"), ("10 + 2", 1, 0, "ignored"),
        ("0+5", 1, 0, "ignored"), ("10", 1, 0, "ignored"), ("10+2.5", 1, 0, "ignored"),
        ("-1+2", 1, 0, "ignored"), ("10+2+1", 1, 0, "ignored"), ("net", 1, 0, "ignored"),
        ("１０+２", 1, 0, "ignored"), ("99999999999999999999+1", 1, 0, "ignored"),
    ],
)
def test_deal_terms(spark, deal, paid, free, status):
    assert one_col(spark, [deal], deal_paid) == [paid]
    assert one_col(spark, [deal], deal_free) == [free]
    assert one_col(spark, [deal], deal_status) == [status]


def test_round4_is_half_to_even_like_numpy(spark):
    import numpy as np

    values = [0.00005, 0.00015, 1.23455, -0.00004, 2.675, 39.375, 1e-9, -1e-9, 12345.678949999]
    got = one_col(spark, values, round4, "double")
    want = [float(np.round(v, 4)) + 0.0 for v in values]
    assert got == want
    assert all(str(g) != "-0.0" for g in got)


def test_truncate_toward_zero(spark):
    got = one_col(spark, [2.5, -2.5, 0.5, -0.5, 7.0, 1e300], truncate_toward_zero, "double")
    assert got == [2.0, -2.0, 0.0, 0.0, 7.0, 1e300]


def test_effective_selling_price_cases(spark):
    df = spark.createDataFrame(
        [(60.0, 0.5, 1.0), (60.0, -2.0, 2.0), (120.0, 10.0, 2.0), (50.0, 0.0, 5.0), (50.0, 3.0, 0.0)],
        "p double, q double, f double",
    )
    got = [r[0] for r in df.select(effective_selling_price(F.col("p"), F.col("q"), F.col("f"))).collect()]
    assert got == [60.0, None, 100.0, 50.0, 50.0]


def test_digit_runs(spark):
    assert one_col(spark, ["PARACETAMOL 650", "A1B22C333", "NONE", "0500 MG"], digit_runs) == [
        "650", "1 22 333", "", "0500"
    ]


@pytest.mark.parametrize(
    "a,b",
    [
        ("PARACETAMOL 500", "PARACETMOL 500"), ("ACDC", "ADCDDC"), ("ABCDE", "ABC"), ("", "X"),
        ("COUGH SYRUP", "SYRUP COUGH"), ("A" * 250, "A" * 240 + "B" * 10),
        ("X" * 3 + "Y" * 300, "Y" * 210 + "X"),
    ],
)
def test_gestalt_ratio_equals_difflib(spark, a, b):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    got = df.select(gestalt_ratio(F.col("a"), F.col("b"))).first()[0]
    assert got == SequenceMatcher(None, a, b).ratio()


def test_ratio_equals_difflib_and_stops_early_only_below_the_least_score():
    # Made-up texts over few and many letters, some of 200 characters and more.
    rnd = random.Random(5)
    for _ in range(3000):
        letters = "AB CDEFGHIJKLMNOPQRSTUVWXYZμ"[:rnd.choice((1, 2, 3, 5, 27))]
        a, b = ("".join(rnd.choices(letters, k=rnd.choice((0, 1, 5, 20, 60, 199, 200, 230)))) for _ in range(2))
        a += b[rnd.randint(0, len(b)):]
        expected, starts = SequenceMatcher(None, a, b).ratio(), match_starts(b)
        assert ratio(a, b, starts) == expected
        assert ratio(a, b, starts, 0.6) == expected if expected >= 0.6 else ratio(a, b, starts, 0.6) < 0.6


def test_percent_label(spark):
    assert one_col(spark, [0.745, 0.6, 0.9412, 0.005, 1.0], percent_label, "double") == [
        f"{x:.0%}" for x in [0.745, 0.6, 0.9412, 0.005, 1.0]
    ]
