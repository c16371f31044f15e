"""Quality counts against plain Python, and host verdicts."""

from __future__ import annotations

import re
from collections import Counter

from shortfall.llm.quality import COUNTS, judge
from tests.llm.conftest import prose


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(hit)


def test_counts_and_verdicts(make_docs, odd_rows):
    rows = odd_rows + [
        (20, "a b c a b c", "x"), (21, "é#\né#\n\n \n \nx|y", "x"), (22, "same " * 80, "x"), (23, prose(1, 60) + "\n" + prose(1, 60), "x"),
    ] + [(100 + i, "junk", "bad.example") for i in range(60)] + [(200, prose(7, 100), "bad.example"), (201, prose(8, 100), "good.example")]
    found = {r.doc_id: r for r in judge(make_docs(rows)).collect()}
    for i, text, _ in rows:
        counts = brute(text)
        assert tuple(found[i][c] for c in COUNTS) == counts
        assert found[i].base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    assert not found[200].base_failed and not found[200].kept
    assert found[201].kept and found[5].kept and not found[1].kept
    assert judge(make_docs([])).count() == 0
