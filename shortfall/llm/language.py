"""Language identification by unigram pieces, summed over all segmentations.

A fixed public vocabulary of word pieces gives each language a distribution
over pieces. A word's likelihood is the sum over every way to cut it into
pieces (the forward algorithm), so the score does not hang on one segmentation;
a text's is the product over its words. The language with the highest
likelihood wins.

The distributions are learned by expectation maximisation on a bounded sample
of labelled texts (``sample_per_language``). Every text is then scored whole.
Only the text is an input: a null text, or one without a letter, is ``und``
with score 0.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shortfall.llm.batches import map_batches

UNDETERMINED = "und"
WORD_START = "▁"
MAX_PIECE = 6
#: Longer runs of letters are scored in parts of this length, which keeps likelihoods in range.
MAX_WORD = 40
_LETTERS = re.compile(r"[^\W\d_]+")
#: Turns every ASCII byte that is not a letter into a space.
_SPLIT = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: A letter that the vocabulary lacks.
_UNKNOWN_LETTER = 1e-7
#: Share of a text's words that may be quotations from any language; one odd word then can't decide.
QUOTED = 0.1
#: Words kept with their scores by a task before it starts afresh.
_CACHED = 200_000
_TEXT_CHARS = 1 << 18


class Model(NamedTuple):
    languages: list[str]
    keys: np.ndarray  # hashes of the pieces, sorted
    chances: np.ndarray  # one row per piece and a last one for all others, one column per language


def vocabulary(model_file: str) -> list[str]:
    """The pieces of a sentencepiece model that are made of letters, in lower case."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = {pieces.id_to_piece(i).lower() for i in range(pieces.get_piece_size())}
    return sorted(t for t in texts if len(t) <= MAX_PIECE and _LETTERS.fullmatch(t.removeprefix(WORD_START)))


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, joined, and where each word starts."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    return codes, np.cumsum(lengths) - lengths


def _piece_keys(pieces: list[str]) -> np.ndarray:
    codes, starts = _codes(pieces)
    keys = np.zeros(len(pieces), np.uint64)
    lengths = np.diff(np.append(starts, len(codes)))
    for i in range(int(lengths.max(initial=0))):
        longer = lengths > i
        keys[longer] = (keys[longer] + codes[starts[longer] + i]) * _STEP
    return keys


class _Lattice:
    """All pieces of many words: ``ids[k][i]`` is the piece of k + 1 letters that starts at letter i."""

    def __init__(self, words: list[str], keys: np.ndarray) -> None:
        self.order = np.argsort([-len(w) for w in words], kind="stable")
        words = [words[i] for i in self.order]
        codes, self.starts = _codes(words)
        self.lengths = np.diff(np.append(self.starts, len(codes)))
        self.ids = []
        key = np.zeros(len(codes), np.uint64)
        for size in range(1, MAX_PIECE + 1):
            n = max(len(codes) - size + 1, 0)
            key = (key[:n] + codes[size - 1 :]) * _STEP
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            self.ids.append(np.where(keys[at] == key, at, len(keys)))

    def chance(self, chances: np.ndarray, size: int, at: np.ndarray, words: slice, columns: np.ndarray | None) -> np.ndarray:
        ids = self.ids[size - 1][at]
        if columns is None:
            found = chances[ids]
        else:
            found = chances[ids, columns[words]][:, None]
        return found if size == 1 else np.where((ids < len(chances) - 1)[:, None], found, 0.0)

    def forward(self, chances: np.ndarray, columns: np.ndarray | None = None) -> list[np.ndarray]:
        """Summed chance of each word's first j letters, for every j; words are in falling length."""
        sums = [np.ones((len(self.lengths), chances.shape[1] if columns is None else 1))]
        for j in range(1, int(self.lengths.max(initial=0)) + 1):
            n = int(np.searchsorted(-self.lengths, -j, "right"))
            total = np.zeros((n, sums[0].shape[1]))
            for size in range(1, min(j, MAX_PIECE) + 1):
                total += sums[j - size][:n] * self.chance(chances, size, self.starts[:n] + j - size, slice(0, n), columns)
            sums.append(total)
        return sums


def _whole(sums: list[np.ndarray], lengths: np.ndarray) -> np.ndarray:
    out = np.empty_like(sums[0])
    for j, total in enumerate(sums):
        last = slice(int(np.searchsorted(-lengths, -j, "left")), int(np.searchsorted(-lengths, -j, "right")))
        out[last] = total[last]
    return out


def word_scores(words: list[str], model: Model) -> np.ndarray:
    """Log-likelihood of each word in each language, summed over all segmentations."""
    lattice = _Lattice(words, model.keys)
    out = np.empty((len(words), len(model.languages)))
    out[lattice.order] = np.log(np.maximum(_whole(lattice.forward(model.chances), lattice.lengths), 1e-300))
    return out


def expected_pieces(words: list[str], counts: np.ndarray, columns: np.ndarray, model: Model) -> np.ndarray:
    """How often each piece is expected to occur in words of known language (``columns``)."""
    lattice = _Lattice(words, model.keys)
    counts, columns, lengths = counts[lattice.order], columns[lattice.order], lattice.lengths
    ahead = lattice.forward(model.chances, columns)
    share = counts / np.maximum(_whole(ahead, lengths)[:, 0], 1e-300)
    out = np.zeros_like(model.chances)
    longest = int(lengths.max(initial=0))
    behind = {}
    for i in range(longest, -1, -1):  # behind[i]: summed chance of all that follows letter i
        n = int(np.searchsorted(-lengths, -i, "right"))
        behind[i] = (lengths[:n] == i).astype(float)
        for size in range(1, MAX_PIECE + 1):
            m = int(np.searchsorted(-lengths, -(i + size), "right"))
            if not m:
                break
            at = lattice.starts[:m] + i
            part = lattice.chance(model.chances, size, at, slice(0, m), columns)[:, 0] * behind[i + size][:m]
            behind[i][:m] += part
            np.add.at(out, (lattice.ids[size - 1][at], columns[:m]), part * ahead[i][:m, 0] * share[:m])
    return out


def _words(chunk: str) -> list[str]:
    """Letter runs of a lower-case text, marked at their start, in parts of bounded length."""
    out = []
    runs = _LETTERS.findall(chunk)
    if not "".join(runs).isalpha():  # numerals such as ½ are neither digits nor letters
        runs = "".join(c if c.isalpha() else " " for c in " ".join(runs)).split()
    for run in runs:
        run = WORD_START + run
        out += [run[i : i + MAX_WORD] for i in range(0, len(run), MAX_WORD)]
    return out


def train(labelled: DataFrame, pieces: list[str], sample_per_language: int = 400, rounds: int = 2) -> Model:
    """Learn from ``text, lang`` rows, about ``sample_per_language`` of each language.

    The sample is chosen by a hash of the text, so reruns agree. Counting and
    each round of expectation run as Spark jobs; the driver gets one number per
    piece and language.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    keys = np.sort(_piece_keys(pieces))
    chances = np.full((len(keys) + 1, max(len(languages), 1)), 1.0 / max(len(keys), 1))
    chances[-1] = _UNKNOWN_LETTER
    model = Model(languages, keys, chances)
    if not languages:
        return model
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample_per_language / sizes[lang]))])
    chance = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    spark = labelled.sparkSession
    words = (
        labelled.where(chance < share[F.col("lang")])
        .select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
        .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    ).persist()
    column = {lang: i for i, lang in enumerate(languages)}
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(shared.value.chances)
            for batch in batches:
                rows = [(w, n, column[lang]) for lang, chunk, n in zip(*(c.to_pylist() for c in batch.columns)) for w in _words(chunk)]
                if rows:
                    found, counts, columns = zip(*rows)
                    total += expected_pieces(list(found), np.array(counts, float), np.array(columns), shared.value)
            piece, lang = np.nonzero(total)
            yield pa.record_batch({"piece": piece, "lang": lang, "n": total[piece, lang]})

        expected = words.transform(map_batches, expect, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n"))
        counts = np.zeros_like(chances)
        for row in expected.toLocalIterator():
            counts[row.piece, row.lang] = row.n
        chances = (counts + 0.05) / (counts + 0.05).sum(0)
        chances[-1] = _UNKNOWN_LETTER
        model = Model(languages, keys, chances)
    words.unpersist()
    return model


class _Chunks(dict):
    """Numbers the chunks it is asked for, in the order in which they come up."""

    def __missing__(self, chunk: bytes) -> int:
        self[chunk] = number = len(self)
        return number


class _Scorer:
    """Scores texts, keeping the scores of words that it has met."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.chunks = _Chunks()
        self.scores = np.zeros((0, len(model.languages) + 1))

    def _learn(self, chunks: list[str]) -> None:
        parts = [_words(c) for c in chunks]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        scores = np.zeros((len(chunks), self.scores.shape[1]))  # the last column counts words
        if sizes.any():
            each = word_scores([w for p in parts for w in p], self.model)
            any_language = np.logaddexp.reduce(each, 1, keepdims=True) - np.log(each.shape[1])
            each = np.logaddexp(each + np.log(1 - QUOTED), any_language + np.log(QUOTED))
            full = np.flatnonzero(sizes)
            scores[full, :-1] = np.add.reduceat(each, (np.cumsum(sizes) - sizes)[full])
            scores[:, -1] = sizes
        self.scores = np.concatenate([self.scores, scores])

    def __call__(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        if len(self.chunks) > _CACHED:
            self.chunks, self.scores = _Chunks(), self.scores[:0]
        number, rows = self.chunks.__getitem__, []
        for text in texts:
            parts = (text or "").lower().encode("utf-8", "replace").translate(_SPLIT).split()
            rows.append(np.fromiter(map(number, parts), np.int64, len(parts)))
        if len(self.chunks) > len(self.scores):
            self._learn([c.decode() for c in islice(self.chunks, len(self.scores), None)])
        for at in rows:
            total = self.scores[at].sum(0)
            if not total[-1] or not self.model.languages:
                yield UNDETERMINED, 0.0
                continue
            best = int(total[:-1].argmax())
            yield self.model.languages[best], float(1 / np.exp(total[:-1] - total[best]).sum())


def _slices(texts: pa.Array) -> Iterator[list[str | None]]:
    """Consecutive texts, a bounded number of characters at a time or a single longer text."""
    part, size = [], 0
    for value in texts:
        part.append(value.as_py())
        size += len(part[-1] or "")
        if size > _TEXT_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (the winner's share of the likelihood) to every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")
    extra = pa.schema([("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            found = [x for part in _slices(batch.column(at)) for x in scorer(part)]
            columns = [pa.array([f[i] for f in found], extra.field(i).type) for i in range(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *extra.names])

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.transform(map_batches, predict, schema)


def default_vocabulary(folder: str | None = None) -> list[str]:
    """Pieces of ``piece_bpe_32k.model`` in ``folder``, or in the folder named by TOKENIZER_DIR."""
    return vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def identified_documents(docs: DataFrame, model: Model, least_score: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose language the model can tell."""
    found = identify(docs, model)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score)).select(*docs.columns)
