"""Filter interactions against running all orders, one after the other. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations
from math import factorial

import pytest

from shortfall.llm.filter_audit import TEXT_FILTERS, interactions, path_counts, text_failures
from tests.llm.conftest import prose


def failures(i, text, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    holds = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and first < i,
    }
    return {name for name, fails in holds.items() if fails}


def test_every_order_equals_a_run_of_its_filters(spark, make_docs, odd_rows):
    chooser = random.Random(5)
    rows = odd_rows + [(None, "one", "a"), (None, "one", "a"), (7, "one", "c")]
    for i in range(100, 260):
        text = prose(chooser.randrange(90), chooser.choice([20, 190, 260, 900]))
        text = text.upper() if chooser.random() < 0.3 else text
        rows.append((i, text + chooser.choice(["", "", " #", "|"]), chooser.choice(["a", "b", "", None])))
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 260, 3)}
    table = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()] + [(4, None, 1)], "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in interactions(
        text_failures(make_docs(rows), table), TEXT_FILTERS, "source", ["good", "toxic"]).collect()}

    firsts = {}
    for i, text, _ in rows:
        if i is not None:
            firsts[text or ""] = min(i, firsts.get(text or "", i))
    want, shapley = {}, {}
    for part in {source or "" for _, _, source in rows}:
        docs = [(i, failures(i, text or "", firsts.get(text or ""))) for i, text, source in rows if (source or "") == part]
        for order in permutations(TEXT_FILTERS):
            left = docs
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                good = sum(labels.get(i, (0, 0))[0] for i, _ in removed)
                toxic = sum(labels.get(i, (0, i == 4))[1] for i, _ in removed)
                fails = sum(name in d[1] for d in docs)
                want[part, "".join(order), step] = (
                    len(left), len(removed), fails - len(removed), sum(d[1] == {name} for d in docs), good, int(toxic))
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
    assert found == {(p, o, s): (*v, shapley[p, o[s - 1]]) for (p, o, s), v in want.items()}


def test_paths_count_all_orders():
    reaching, leaving = path_counts(4)
    for state in range(16):
        assert (reaching[state], leaving[state]) == (factorial(state.bit_count()), factorial(4 - state.bit_count()))


def test_no_rows_and_too_many_filters(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert interactions(text_failures(make_docs([]), labels), TEXT_FILTERS, "source").count() == 0
    with pytest.raises(ValueError):
        interactions(make_docs([]), list("ABCDEFG"), "source")
