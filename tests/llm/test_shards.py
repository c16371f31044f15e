"""Shards read back into the texts they came from."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
import tiktoken

from shortfall.llm import shards


@pytest.fixture(scope="module")
def ranks():
    return shards.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_permutations_reach_every_slot_once():
    for count in (1, 2, 3, 17, 1000, 4097):
        assert sorted(shards.permute(np.arange(count), count, 5)) == list(range(count))
    assert list(shards.permute(np.arange(100), 100, 1)) != list(shards.permute(np.arange(100), 100, 2))


def test_texts_come_back(make_docs, odd_rows, ranks):
    docs = make_docs(odd_rows)
    made = shards.training_shards(docs, ranks, length=32, shard_sequences=50).cache()
    decoder = tiktoken.Encoding("ranks", pat_str=shards.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = shards.read_slots(made, 0, 32, 50).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    assert {len(r.tokens) for r in rows} == {64}
    tokens = defaultdict(dict)
    for row in rows:
        tokens[row.doc_id][row.piece] = np.frombuffer(row.tokens, "<u2")[: row.n_tokens].tolist()
    texts = {i: sum((parts[k] for k in sorted(parts)), []) for i, parts in tokens.items()}
    assert all(t.pop() == len(ranks) for t in texts.values())
    assert {i: decoder.decode(t) for i, t in texts.items()} == {i: t for i, t, _ in odd_rows if t is not None}
    assert sorted(r.slot for r in shards.read_slots(made, 77, 32, 50).collect()) == list(range(77, len(rows)))
    assert shards.training_shards(make_docs([]), ranks).count() == 0
