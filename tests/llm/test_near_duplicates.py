"""Groups of near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

from shortfall.llm import near_duplicates
from shortfall.llm.near_duplicates import distinct_documents, group_duplicates, sketch
from tests.llm.conftest import edited, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def components(sets):
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: root(i) for i in sets}


def test_groups_match_a_comparison_of_all_pairs(make_docs, odd_rows):
    base, other = prose(50, 300), prose(51, 120)
    rows = odd_rows + [(100 + i, edited(base, i, 0.005 * (i % 9)), "a") for i in range(90)]
    rows += [(300 + i, other if i % 2 else other.upper(), "b") for i in range(40)]
    rows += [(400 + i, edited(other, i, 0.02), "b") for i in range(12)]
    rows += [(500 + i, prose(52, 60) + " " + prose(600 + i, 60), "c") for i in range(60)]
    rows += [(700, "a b c", "d"), (701, "A  b\nc", "d"), (702, "a b c d e f g", "d"), (703, "a b c d e f g h", "d")]
    sets = {i: shingles(t) for i, t, _ in rows}
    docs = make_docs(rows)
    found = {r.doc_id: r for r in group_duplicates(docs).collect()}
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    want = components(sets)
    assert {i: r.component_id for i, r in found.items()} == want
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, c in want.items() if i == c}


def test_sketches_estimate_similarity():
    values = np.random.default_rng(3).integers(0, 2**63, 1200, dtype=np.uint64)
    for size in (1, 4, 60, 1000):
        a, b = values[:size], np.concatenate([values[: size * 3 // 4], values[1000 : 1000 + size - size * 3 // 4]])
        both = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        one, two = sketch([a, b], 2000)
        assert abs((one == two).mean() - both) < 0.08
        assert (one != np.uint64(2**64 - 1)).all()


def test_many_rows_in_one_task_keep_their_ids(make_docs):
    rows = [(i, f"text {i % 1500}", None) for i in range(3000)]
    found = group_duplicates(make_docs(rows).coalesce(1)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 1500 for i in range(3000)}


def test_no_documents(make_docs):
    assert group_duplicates(make_docs([])).count() == 0
    assert group_duplicates(make_docs([(1, None, "a"), (2, "", "a")])).where("kept").count() == 2


def test_one_row_stays_of_repeated_rows_and_copies_without_id(make_docs):
    one, two, three = prose(70, 200), prose(71, 200), prose(72, 200)
    rows = [(1, one, "a")] * 3 + [(None, one, "a"), (None, edited(one, 1, 0.01), "b")]
    rows += [(None, two, "a"), (None, two, "b"), (None, edited(two, 2, 0.01), "a")]
    rows += [(5, three, "a"), (5, prose(73, 200), "a"), (6, three, "b"), (7, "", "a"), (7, "", "a"), (8, "", "a")]
    docs = make_docs(rows)
    kept = distinct_documents(docs).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 1, 5, 5, 7, 8]
    assert len({r.text for r in kept}) == 5
    found = group_duplicates(docs).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == 6
    assert [r.component_id for r in found].count(1) == 5


@pytest.mark.parametrize("chunk", [40, near_duplicates.CHUNK])
def test_form_letters_find_their_partner(make_docs, monkeypatch, chunk):
    """Made-up letters on one base text, in pairs with the same three of 14 clauses; other letters are not similar enough."""
    monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
    base, clauses = prose(80, 165), [prose(81 + i, 45) for i in range(14)]
    rows = []
    for number, chosen in enumerate(combinations(clauses, 3)):
        for half in range(2):
            rows.append((2 * number + half, " ".join([base, *chosen, prose(1000 + 2 * number + half, 38)]), "a"))
    found = {r.doc_id: r.component_id for r in group_duplicates(make_docs(rows)).collect()}
    assert found == {i: i - i % 2 for i in range(len(rows))}
