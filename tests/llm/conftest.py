"""Small document tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = [f"w{i}" for i in range(400)] + ["naïve", "Straße", "ÉTÉ", "don't", "x-y", "42"]


def prose(seed: int, n: int) -> str:
    chooser = random.Random(seed)
    return " ".join(chooser.choice(WORDS) for _ in range(n))


def edited(text: str, seed: int, share: float) -> str:
    """The text with about ``share`` of its words replaced."""
    chooser = random.Random(seed)
    return " ".join(f"new{chooser.randrange(10**6)}" if chooser.random() < share else w for w in text.split(" "))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds documents with extra columns whose names also occur inside the operators."""

    def make(rows):
        return spark.createDataFrame(
            [(i, text, source, "a", 1, 2, "b") for i, text, source in rows],
            "doc_id long, text string, source string, key string, size int, node int, bucket string",
        )

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank and very long texts, null sources, and a repeated text."""
    return [
        (1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, prose(1, 30_000), "b"), (5, prose(2, 200), None),
        (6, prose(2, 200), "c"), (7, "one", "c"), (8, "é", ""),
    ]
