"""Mixes against targets worked out source by source."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from tests.llm.conftest import prose

from shortfall.llm import mixing


def filled(sizes, weights, share=1.5, most=2.0):
    """Targets by handing out the budget again until no source is above its limit."""
    full, budget = set(), share * sum(sizes.values())
    while True:
        rest = budget - sum(most * sizes[s] for s in full)
        open_ = {s: weights[s] for s in sizes if s not in full}
        target = {s: rest * w / sum(open_.values()) for s, w in open_.items()}
        above = {s for s in open_ if target[s] > most * sizes[s]}
        if not above:
            return target | {s: most * sizes[s] for s in full}
        full |= above


@pytest.fixture(scope="module")
def rows(odd_rows):
    return odd_rows + [(100 + i, prose(i, 5 + i % 90), "abc"[i % 3] if i % 7 else "hot") for i in range(400)]


def test_targets_are_met(make_docs, rows):
    found = mixing.mixed_words(make_docs(rows)).collect()
    assert len(found) == len(rows)
    sizes, source = Counter(), {}
    for i, text, s in rows:
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        source[i] = s
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = filled(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)})
    taken = defaultdict(int)
    for row in found:
        assert row.source_size == sizes[source[row.doc_id]]
        assert row.target == pytest.approx(want[source[row.doc_id]])
        assert 0 <= row.taken <= 2 * row.size
        taken[source[row.doc_id]] += row.taken
    assert all(taken[s] == pytest.approx(want[s], abs=1.01) for s in sizes)
    assert sorted(found) == sorted(mixing.mixed_words(make_docs(rows[::-1])).collect())


def test_the_mixture_holds_the_words_that_the_plan_takes(make_docs, rows):
    docs = make_docs(rows)
    planned = {r.doc_id: r.taken for r in mixing.mixed_words(docs).collect()}
    mixed, words = mixing.mixture(docs), Counter()
    assert mixed.columns == docs.columns
    texts = {i: t for i, t, _ in rows}
    for row in mixed.collect():
        words[row.doc_id] += len(row.text.split())
        assert texts[row.doc_id].startswith(row.text)
    assert {i: n for i, n in planned.items() if n} == dict(words)


def test_no_documents(make_docs):
    assert mixing.mixed_words(make_docs([])).count() == 0
    assert mixing.mixture(make_docs([(1, None, "a")])).count() == 0
