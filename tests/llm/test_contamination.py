"""Benchmark hits against a search for every window."""

from __future__ import annotations

import re

import pytest

from shortfall.llm.contamination import clean_documents, contamination, item_fingerprints
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    text, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(13, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(text) - size + 1):
            if tuple(text[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(name))
    return len(text), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(text)


@pytest.fixture(scope="module")
def items():
    long = [(i, prose(1000 + i, 14 + 7 * i)) for i in range(8)]
    return long + [(20, "short item of five words"), (21, "Lonely"), (22, None), (23, ""), (24, long[3][1]), (25, "x y " * 9),
                   (26, prose(5, 12)), (27, prose(6, 13))]


def test_every_window_is_found(spark, make_docs, odd_rows, items):
    part = {i: (t or "").split(" ") for i, t in items}
    rows = odd_rows + [
        (30, prose(3, 40) + " " + " ".join(part[3][2:15]).upper() + ", " + prose(4, 40), "a"),
        (31, prose(3, 40) + " " + " ".join(part[3][2:14]) + " " + prose(4, 40), "a"),
        (32, " ".join(part[7]) + " " + " ".join(part[7][5:40]), "a"), (33, "a SHORT item\nof five-words lonely", "a"),
        (34, "y x " * 40, "a"), (35, prose(5, 12), "a"), (36, prose(6, 13), "a"), (37, prose(9, 700) + " " + items[5][1], "a"),
        (38, " ".join(part[2][:13] + part[4][:13] + part[2][3:16]), "a"),
    ]
    docs, bench = make_docs(rows), spark.createDataFrame(items + items[:2], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(docs, bench).collect()}
    want = {i: brute(t, items) for i, t, _ in rows}
    assert found == want
    kept = clean_documents(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if not w[3]}


def test_no_items(spark, make_docs, odd_rows):
    found = contamination(make_docs(odd_rows), spark.createDataFrame([], "item_id long, text string"))
    assert found.where("n_hit = 0 and not contaminated").count() == len(odd_rows)


def test_words_repeated_in_both_texts_meet_once(spark, make_docs):
    docs = make_docs([(1, "a b " + "word " * 16_000 + "c", "x"), (2, "one two " * 3_000, "x"), (3, "word " * 12, "x")])
    bench = spark.createDataFrame([(1, "word " * 1_000), (2, "z " + "two one " * 500)], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs, bench).collect()}
    assert found == {1: (16_003, 16_000, ["1"]), 2: (6_000, 6_000, ["2"]), 3: (12, 0, [])}
    prints = [len(r.prints) for r in item_fingerprints(bench).collect()]
    assert len(prints) == 2 and max(prints) < 50
