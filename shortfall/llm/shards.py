"""Write token sequences in training order, as shards of fixed stride.

Texts are encoded, closed by an end token and cut into sequences of one length.
Sequences are numbered without gaps by their place in the written table. A
keyed Feistel permutation maps the numbers onto themselves in a random-looking
order, so each sequence has its global slot without a sort on random keys;
numbers that fall outside the range walk on along their cycle until they fall
inside. Slots are then range-partitioned, and each run of ``shard_sequences``
becomes one shard: a binary value in which every sequence takes the same number
of bytes. A reader finds slot s in shard s // shard_sequences, at byte
s % shard_sequences * stride, and can resume anywhere.

A null text has no tokens and no sequence; an empty one has the end token.
Repeated rows are encoded each time. The last sequence of a text is filled up
with the end token; ``n_tokens`` tells how many tokens count.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortfall.llm.batches import map_batches
from shortfall.llm.words import mix
from shortfall.session import materialize

#: How the rank files' vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE_TOKENS = 512
SHARD_SEQUENCES = 1024
_BATCH_BYTES = 1 << 22

SHARD_SCHEMA = "shard long, first_slot long, doc_ids array<long>, pieces array<int>, n_tokens array<int>, tokens binary"


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoder(ranks: dict[bytes, int]) -> Callable[[str], bytes]:
    """A function from a text to its token ids, as little-endian 16-bit numbers."""
    import tiktoken

    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: np.array(encoding.encode_ordinary(text), "<u2").tobytes()


def encode_sequences(docs: DataFrame, ranks: dict[bytes, int], length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, n_tokens, tokens``: each text's sequences of ``length`` tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        end = np.array([len(shared.value)], "<u2").tobytes()
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("n_tokens", pa.int32()), ("tokens", pa.binary())])
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(tokens), 2 * length)):
                    part = tokens[at : at + 2 * length]
                    rows.append((doc_id, piece, len(part) // 2, part + end * (length - len(part) // 2)))
                held += len(tokens)
                if held > _BATCH_BYTES:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.where(F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), "text").transform(
        map_batches,
        cut, "doc_id long, piece int, n_tokens int, tokens binary"
    )


def permute(numbers: np.ndarray, count: int, key: int, rounds: int = 4) -> np.ndarray:
    """A keyed permutation of 0 .. count - 1, applied to ``numbers``."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(key % 2**63) * np.uint64(rounds + 1))
    out = numbers.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & low
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & low)
        out[walking] = left << half | right
        walking = out >= np.uint64(count)
    return out.astype(np.int64)


def slot_column(number: Column, count: int, key: int) -> Column:
    @F.arrow_udf("long")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(zero_copy_only=False), count, key))

    return slot(number)


def numbered(written: DataFrame) -> tuple[DataFrame, int]:
    """Rows of a written table with ``number``, from 0 without gaps, and how many there are.

    A row's number is its place in its file plus the rows of the files before,
    so it stays the same whenever a lost task reads the file again.
    """
    rows = written.withColumn("file", F.col("_metadata.file_path")).withColumn("row", F.col("_metadata.row_index"))
    files = rows.groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = materialize(files.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))))
    count = files.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("n")).first().n
    return rows.join(files, "file").withColumn("number", F.col("before") + F.col("row")).drop("file", "row", "rows", "before"), count


def _pack(shard_sequences: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in the order of their slots; a shard's rows never lie in two partitions."""
        held: list[pa.RecordBatch] = []

        def shard(rows: pa.Table) -> pa.RecordBatch:
            slot = rows["slot"][0].as_py()
            lists = [pa.array([rows[c].to_pylist()], pa.list_(t)) for c, t in (("doc_id", pa.int64()), ("piece", pa.int32()), ("n_tokens", pa.int32()))]
            tokens = b"".join(rows["tokens"].to_pylist())
            return pa.RecordBatch.from_arrays(
                [pa.array([slot // shard_sequences]), pa.array([slot]), *lists, pa.array([tokens], pa.binary())],
                names=["shard", "first_slot", "doc_ids", "pieces", "n_tokens", "tokens"],
            )

        for batch in batches:
            while batch.num_rows:
                shards = batch.column("slot").to_numpy() // shard_sequences
                if held and held[0].column("slot")[0].as_py() // shard_sequences != shards[0]:
                    yield shard(pa.Table.from_batches(held))
                    held = []
                n = int(np.searchsorted(shards, shards[0], "right"))
                held.append(batch.slice(0, n))
                batch = batch.slice(n)
        if held:
            yield shard(pa.Table.from_batches(held))

    return pack


def training_shards(docs: DataFrame, ranks: dict[bytes, int], key: int = 1, length: int = SEQUENCE_TOKENS,
                    shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Shards of all sequences of ``docs`` in training order.

    ``tokens`` holds the sequences' ids as little-endian 16-bit numbers;
    ``doc_ids``, ``pieces`` and ``n_tokens`` say for each sequence where it is
    from and how many of its tokens count.
    """
    rows, count = numbered(materialize(encode_sequences(docs, ranks, length)))
    placed = rows.withColumn("slot", slot_column(F.col("number"), count, key)).drop("number")
    return (
        placed.withColumn("shard", F.expr(f"slot div {int(shard_sequences)}"))
        .repartitionByRange("shard").sortWithinPartitions("slot").drop("shard")
        .transform(map_batches, _pack(shard_sequences), SHARD_SCHEMA)
    )


def read_slots(shards: DataFrame, first: int, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """``slot, doc_id, piece, n_tokens, tokens`` from slot ``first`` on, to resume training there."""
    each = F.posexplode(F.arrays_zip("doc_ids", "pieces", "n_tokens")).alias("at", "row")
    return (
        shards.where(F.col("shard") >= first // shard_sequences)
        .select("first_slot", "tokens", each)
        .select(
            (F.col("first_slot") + F.col("at")).alias("slot"), F.col("row.doc_ids").alias("doc_id"),
            F.col("row.pieces").alias("piece"), F.col("row.n_tokens").alias("n_tokens"),
            F.substring("tokens", F.col("at") * (2 * length) + 1, F.lit(2 * length)).alias("tokens"),
        )
        .where(F.col("slot") >= first)
    )


def default_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The ranks of ``byte_bpe_50k.tiktoken`` in ``folder``, or in the folder named by TOKENIZER_DIR."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
