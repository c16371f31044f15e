"""Group near-duplicate documents: those whose sets of word shingles overlap by 75% or more.

Each set of shingles gets a sketch by fast similarity sketching: rounds of
hashed placement put the shingles into the sketch's places, and each place
keeps its least value of the first round that reached it. Later rounds go on
until every place is filled, at the latest when a round puts all shingles into
one chosen place. Two sets agree in a place with the chance of their
similarity, and large sets need little more than one round.

Places are taken together in bands. Documents that agree in a band share a
bucket: with ``BANDS`` bands of ``ROWS`` places, two sets with a similarity of
0.75 share one with a chance of 0.999998. Documents with equal sets count as
one from then on, so exact copies cost nothing more.

No bucket emits all its pairs. Members are first compared on their full sets
with the bucket's hub, the member that shares most buckets, which ties a group
of copies to its original. Pairs that stay apart are compared directly in small
buckets. In large ones, two texts that are not both close to the hub can only be
close to each other if they share an edit (a shingle that the hub lacks) or one is
shorter than the hub. Such texts form groups of their own. A large group is dealt
out in chunks, and each pair of chunks is compared by bitmaps of the sets, which show
at least how much two sets differ. Only pairs that these leave open are emitted and
compared in full, so no link is lost.

Rows are told apart by a key made of ``doc_id`` and text, so a null or reused
``doc_id`` hides no copy. Documents without words are linked with nothing.
Repeated rows are copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.llm.batches import map_batches
from shortfall.llm.bitmaps import bitmap, may_hold
from shortfall.llm.words import SPACED, blocks, mix, windows
from shortfall.operators.components import connected
from shortfall.session import materialize

SHINGLE = 5
SIMILAR_PERCENT = 75
BANDS, ROWS = 48, 5
#: Buckets up to this size have their remaining pairs compared directly.
SMALL_BUCKET = 16
#: Bits of a set's bitmap, and how many texts of a large group meet the same number of others in a task.
BITS, CHUNK = 2048, 1024

_EMPTY = np.uint64(2**64 - 1)
_ROUND = 0x9E3779B97F4A7C15


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, hashed and sorted; a shorter text is one shingle."""
    for block in blocks(texts, SPACED):
        for lo, hi in zip(block.word_bounds[:-1], block.word_bounds[1:]):
            yield np.unique(windows(block.hashes[lo:hi], min(SHINGLE, max(int(hi - lo), 1))))


def sketch(sets: list[np.ndarray], places: int) -> np.ndarray:
    """Fast similarity sketches of sets that are not empty, one row per set."""
    out = np.full(len(sets) * places, _EMPTY)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * places):
        hashed = mix(values + np.uint64((turn + 1) * _ROUND % 2**64))
        if turn < places:
            place = ((hashed >> np.uint64(40)) * np.uint64(places) >> np.uint64(24)).astype(np.int64)
        else:
            place = turn - places
        # The round stands in the high bits, so a value never gives way to one of a later round.
        np.minimum.at(out, owner * places + place, hashed & np.uint64(2**40 - 1) | np.uint64(turn << 40))
        if turn % 4 == 0:
            unfilled = (out.reshape(len(sets), places) == _EMPTY).any(1)
            if not unfilled.any():
                break
            going = unfilled[owner]
            values, owner = values[going], owner[going]
    return out.reshape(len(sets), places)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One hash per band of each sketch; bands do not share hashes."""
    rows = sketches.reshape(len(sketches), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(ROWS):
        keys = mix(keys * np.uint64(31) + rows[:, :, i])
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, key, n_shingles``, two hashes of the whole set, and its band keys."""
    for batch in batches:
        row = 0
        sets = shingle_sets(batch.column(2))
        while part := list(islice(sets, 1000)):
            full = [i for i, s in enumerate(part) if len(s)]
            keys = np.zeros((len(part), BANDS), np.int64)
            if full:
                keys[full] = band_keys(sketch([part[i] for i in full], BANDS * ROWS))
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(row, len(part)), "key": batch.column(1).slice(row, len(part)),
                "n_shingles": np.array([len(s) for s in part], np.int64),
                "sum": np.array([s.sum(dtype=np.uint64) for s in part], np.uint64).view(np.int64),
                "mixed": np.array([np.bitwise_xor.reduce(mix(s)) for s in part], np.uint64).view(np.int64),
                "bands": lists,
            })
            row += len(part)


def _row_key() -> Column:
    """Equal for rows with the same ``doc_id`` and text only."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _once(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """One row for each ``_row_key``; only those of the keys in ``repeated`` are moved."""
    if repeated.isEmpty():
        return rows
    several = rows.join(repeated, "_row_key", "left_semi").dropDuplicates(["_row_key"])
    return rows.join(repeated, "_row_key", "left_anti").unionByName(several)


def _sets_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, shingles`` of the texts in ``nodes``, and perhaps a few others."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap(nodes))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(shared.value, batch.column(0).to_numpy(zero_copy_only=False))))
            if batch.num_rows:
                sets = [s.view(np.int64) for s in shingle_sets(batch.column(1))]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.record_batch({"node": batch.column(0), "shingles": pa.ListArray.from_arrays(ends, np.concatenate(sets))})

    return materialize(texts.select("_row_key", "text").transform(map_batches, read, "node long, shingles array<long>"))


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds to pairs ``hub, node, large`` how many shingles they have and share, and a large bucket's edits.

    A text with many edits must share more than the surplus over a quarter of
    its shingles with a similar one. The first quarter, in the order of the
    hashes, then has a shared edit too, so no more are listed.
    """
    quarter = F.floor(F.size("of_node") * (100 - SIMILAR_PERCENT) / 100).cast("int") + 1
    edits = F.when(F.col("large"), F.slice(F.array_except("of_node", "of_hub"), F.lit(1), quarter))
    compared = pairs.join(sets.toDF("node", "of_node"), "node").join(sets.toDF("hub", "of_hub"), "hub")
    return materialize(compared.select(
        "hub", "node", F.size("of_hub").alias("in_hub"), F.size("of_node").alias("in_node"),
        F.size(F.array_intersect("of_node", "of_hub")).alias("both"), edits.alias("edits"),
    ))


def _links(compared: DataFrame) -> DataFrame:
    either = F.col("in_hub") + F.col("in_node") - F.col("both")
    return compared.where(100 * F.col("both") >= SIMILAR_PERCENT * either).select(F.col("hub").alias("a"), F.col("node").alias("b"))


def _with_hubs(members: DataFrame, order: str) -> DataFrame:
    """Each bucket's member that is greatest in ``order``, paired with those of other groups."""
    hubs = members.groupBy("bucket").agg(F.max(F.struct(order, "node", "label")).alias("first"))
    return (
        members.join(hubs, "bucket").where(F.col("label") != F.col("first.label"))
        .groupBy(F.col("first.node").alias("hub"), "node").agg(F.max(F.col("size") > SMALL_BUCKET).alias("large"))
    )


def _all_pairs(members: DataFrame) -> DataFrame:
    """All pairs of different groups in small buckets."""
    few = members.where(F.col("size") <= SMALL_BUCKET)
    other = few.select("bucket", F.col("node").alias("hub"), F.col("label").alias("other"))
    return few.join(other, "bucket").where((F.col("node") < F.col("hub")) & (F.col("label") != F.col("other"))).select("hub", "node")


def _near_shorter_texts(compared: DataFrame, labels: DataFrame) -> DataFrame:
    """``bucket, node, label`` of texts around one hub that could be similar without a shared edit.

    What such texts share, the hub has too. So one of them is apart from the hub,
    and the other is short enough for what that one shares with the hub.
    """
    around = compared.where("large").select("hub", "node", "in_node", "both").join(labels, "node", "left").join(
        labels.toDF("hub", "hub_label"), "hub", "left")
    room = F.floor(F.col("both") * (100 + SIMILAR_PERCENT) / SIMILAR_PERCENT) - F.col("in_node")  # for the other text's shingles
    apart = F.coalesce("label", "node") != F.coalesce("hub_label", "hub")
    known = around.select("hub", "node", "in_node", F.coalesce("label", "node").alias("label"), F.when(apart, room).alias("room"))
    widest = known.groupBy("hub").agg(F.max("room").alias("widest"), F.min("in_node").alias("shortest"))
    return known.join(widest, "hub").where(
        (F.col("in_node") <= F.col("widest")) | (F.col("room") >= F.col("shortest"))
    ).select(F.xxhash64("hub", F.lit("around")).alias("bucket"), "node", "label")


def _bitmaps(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, in_node, bits``: the size of each set and which of ``BITS`` classes of shingles it has."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            bits = np.zeros((len(sizes), BITS), bool)
            shingles = batch.column(1).flatten().to_numpy().view(np.uint64)
            bits[np.repeat(np.arange(len(sizes)), sizes), (shingles % np.uint64(BITS)).astype(np.int64)] = True
            yield pa.record_batch({
                "node": batch.column(0), "in_node": sizes.astype(np.int64),
                "bits": pa.array([row.tobytes() for row in np.packbits(bits, axis=1)], pa.binary())})

    return sets.join(nodes, "node", "left_semi").select("node", "shingles").transform(
        map_batches, mark, "node long, in_node long, bits binary")


def _open_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of different groups in each block of two chunks whose bitmaps do not rule them out."""

    def compare(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.Table.from_batches(parts).combine_chunks()
        side, node, label, size = (block.column(c).to_numpy() for c in ("side", "node", "label", "in_node"))
        packed = np.frombuffer(b"".join(block.column("bits").to_pylist()), np.uint8).reshape(len(node), -1)
        bits = np.unpackbits(packed, axis=1).astype(np.float32)
        first = np.flatnonzero(side == side[0])
        second = np.flatnonzero(side != side[0]) if block.column("one")[0].as_py() != block.column("two")[0].as_py() else first
        held = bits.sum(1)
        apart = held[first, None] + held[second] - 2 * bits[first] @ bits[second].T
        total = size[first, None] + size[second]
        # Similar sets differ in at most this share of their joint size.
        near = (100 + SIMILAR_PERCENT) * apart <= (100 - SIMILAR_PERCENT) * total
        a, b = np.nonzero(near & (label[first, None] != label[second]))
        a, b = node[first[a]], node[second[b]]
        return pa.record_batch({"hub": np.maximum(a, b), "node": np.minimum(a, b)})

    key, held = None, []
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(keys)]):
            if hi > lo:
                if held and tuple(keys[lo]) != key:
                    yield compare(held)
                    held = []
                key = tuple(keys[lo])
                held.append(batch.slice(lo, hi - lo))
    if held:
        yield compare(held)


def _compared_by_bitmaps(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``hub, node`` of the groups ``bucket, node, label`` that could be similar and have different labels."""
    same = F.bit_xor(F.xxhash64("node")).alias("same"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("too")
    groups = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("label").alias("least"), F.max("label").alias("most"), *same)
    # All shingles of a passage have the same texts, so one of them is enough.
    groups = groups.where("least != most").groupBy("size", "same", "too").agg(F.min("bucket").alias("bucket"))
    wanted = materialize(members.join(groups.select("bucket", "size"), "bucket"))
    chunks = F.ceil(F.col("size") / CHUNK).cast("int")
    dealt = wanted.join(_bitmaps(sets, wanted.select("node").distinct()), "node").withColumn("side", F.pmod(F.xxhash64("node"), chunks).cast("long"))
    blocks = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1))).select(
        "bucket", F.least("side", "other").alias("one"), F.greatest("side", "other").alias("two"), "side", "node", "label", "in_node", "bits")
    return blocks.repartition("bucket", "one", "two").sortWithinPartitions("bucket", "one", "two", "side").transform(
        map_batches, _open_pairs, "hub long, node long")


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """``bucket, node, size, shared`` for buckets with two members or more."""
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    found = materialize(entries.join(sizes, "bucket"))
    return materialize(found.join(found.groupBy("node").agg(F.sum("size").alias("shared")), "node"))


def similarity_links(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, label`` of the nodes that are linked with others; the label is the group's least node."""
    buckets = _shared_buckets(nodes)
    sets = _sets_of(texts, buckets.select("node").distinct())
    compared = _compare(_with_hubs(buckets.withColumn("label", F.col("node")), "shared"), sets)
    labels = connected(_links(compared))
    compared = compared.withColumn("large", F.col("edits").isNotNull())

    # A text has much the same edits against each of its hubs (at most one per band), so each is listed once.
    edits = compared.where("large").groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("edits"))).alias("edits"))
    edits = materialize(edits.select(F.explode("edits").alias("bucket"), "node"))
    shared = edits.join(edits.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1), "bucket")
    members = materialize(
        buckets.where(F.col("size") <= SMALL_BUCKET).select("bucket", "node", "size").union(shared.select("bucket", "node", "size"))
        .join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    )
    large = members.where(F.col("size") > SMALL_BUCKET).select("bucket", "node", "label").union(_near_shorter_texts(compared, labels))
    pairs = _all_pairs(members).union(_compared_by_bitmaps(large, sets))
    more = _links(_compare(pairs.distinct().withColumn("large", F.lit(False)), sets))
    return connected(_links(compared).union(more))


def _grouped(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every row with its group, ``first`` being the row that stays; and the row keys that occur repeatedly."""
    keyed = docs.select(F.col("doc_id").cast("long"), _row_key().alias("_row_key"), "text")
    signed = materialize(keyed.transform(
        map_batches,
        _sign, "doc_id long, key long, n_shingles long, sum long, mixed long, bands array<long>"
    ).withColumn("row", F.monotonically_increasing_id()).withColumn("wordless", F.when(F.col("n_shingles") == 0, F.col("key")).otherwise(0)))
    repeated = materialize(signed.groupBy(F.col("key").alias("_row_key")).count().where("count > 1").select("_row_key"))
    same_set = ["n_shingles", "sum", "mixed", "wordless"]
    nodes = materialize(signed.groupBy(*same_set).agg(
        F.min("key").alias("node"), F.first("bands").alias("bands"),
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "row")).alias("first"),
    ))
    labels = similarity_links(_once(keyed, repeated), nodes.where("n_shingles > 0").select("node", "bands"))
    groups = materialize(nodes.drop("bands").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    firsts = groups.groupBy("label").agg(F.min("first").alias("first"))
    groups = materialize(groups.drop("first").join(firsts, "label").select(*same_set, "first"))
    return signed.drop("bands").join(groups, same_set), repeated


def group_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the least ``doc_id`` of the group. One row of the group
    is kept, and it has that ``doc_id``.
    """
    rows, _ = _grouped(docs)
    return rows.select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns."""
    rows, repeated = _grouped(docs)
    dropped = materialize(rows.where(F.col("key") != F.col("first.key")).select(F.col("key").alias("_row_key")).distinct())
    left = docs.withColumn("_row_key", _row_key()).join(dropped, "_row_key", "left_anti")
    return _once(left, repeated).select(*docs.columns)
