"""The forward algorithm against every segmentation, and accuracy on held-out documents."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shortfall.llm import language

PIECES = ["▁", "▁t", "▁th", "the", "he", "e", "t", "h", "▁the", "an", "a", "n"]


@pytest.fixture(scope="module")
def model():
    keys = np.sort(language._piece_keys(PIECES))
    chances = np.random.default_rng(1).random((len(keys) + 1, 2))
    return language.Model(["x", "y"], keys, chances)


def chance(word, model, column):
    if not word:
        return 1.0
    total = 0.0
    for size in range(1, min(language.MAX_PIECE, len(word)) + 1):
        if word[:size] in PIECES:
            at = int(np.searchsorted(model.keys, language._piece_keys([word[:size]])[0]))
        elif size == 1:
            at = len(model.keys)
        else:
            continue
        total += model.chances[at, column] * chance(word[size:], model, column)
    return total


def test_scores_sum_over_all_segmentations(model):
    words = ["▁the", "▁then", "▁z", "▁anthethan", "▁a"]
    want = [[math.log(chance(w, model, c)) for c in range(2)] for w in words]
    assert np.allclose(language.word_scores(words, model), want)


def test_expected_pieces_cover_every_letter(model):
    words = ["▁the", "▁than", "▁anthem"]
    counts = language.expected_pieces(words, np.array([1.0, 2.0, 3.0]), np.array([0, 1, 0]), model)
    sizes = {language._piece_keys([p])[0]: len(p) for p in PIECES}
    letters = np.array([*(sizes[k] for k in model.keys), 1]) @ counts
    assert np.allclose(letters, [4 + 3 * 7, 2 * 5])


def test_held_out_documents_are_told(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    held_out = F.pmod(F.col("doc_id"), F.lit(3)) == 0
    trained = language.train(docs.where(~held_out), language.default_vocabulary())
    found = language.identify(docs.where(held_out).select("lang", "text"), trained)
    assert found.where(F.col("lang") == F.col("lang_pred")).count() >= 0.98 * found.count()
    assert found.where(~F.col("score").between(0, 1)).count() == 0


def test_odd_texts(make_docs, odd_rows, model):
    docs = make_docs(odd_rows + [(20, "12 345 !?", "a"), (23, "½ ² ① 3", "a"), (21, "the" * 5000, "a"), (22, "的 是", "a")])
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert {i for i, lang in found.items() if lang == language.UNDETERMINED} == {1, 2, 3, 20, 23}
    assert language.identified_documents(docs, model, 0.0).columns == docs.columns
    untaught = language.train(docs.select("text", F.lit(None).cast("string").alias("lang")), PIECES)
    assert {r.lang_pred for r in language.identify(docs, untaught).collect()} == {language.UNDETERMINED}
