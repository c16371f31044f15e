"""Nearest vectors by inner product, through a hierarchical k-means tree.

The tree is grown from a bounded sample of about ``SAMPLE`` vectors: each node's
vectors are split into ``BRANCHES`` clusters until at most ``LEAF`` are left. Then
every vector of the table goes down to its leaf.

A query visits leaves best bin first: a priority queue holds the nodes seen so
far by the inner product with their centre, and the best one is opened, or
searched if it is a leaf. How many leaves are visited is not a fixed number. For
about ``CALIBRATION`` of the queries, the true neighbours among all vectors are
found by comparison with each, and visits widen until the wanted recall is
reached on them.

Leaves are packed into blocks of about ``BLOCK`` vectors, and one that is larger is
dealt out over several blocks. A query is sent once to each block where it
visits leaves, compared with those in double precision, and takes the best from there.

Equal vectors count as one while searching. Each keeps its ``k + 1`` smallest
ids, since no result can hold more of them, so many copies cost no more than one.

Vectors that are null, zero, have null or infinite parts or parts that are not
numbers, or another length than most, take no part, nor do rows without an id.
Repeated rows count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shortfall.llm.batches import map_batches
from shortfall.session import materialize

SAMPLE, BRANCHES, LEAF = 32_768, 8, 32
CALIBRATION = 256
BLOCK = 16_384
#: Queries compared with a block at once.
_SLICE = 128

_KEY = ["high", "low"]
_SEARCHED = "block long, query boolean, leaf long, high long, low long, numbers array<long>, vector array<double>"


class Tree(NamedTuple):
    centres: np.ndarray
    children: list[list[int]]
    leaf: list[int]  # number of each node's leaf, or -1; near leaves have near numbers
    leaves: int


def _clusters(rows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The cluster of each row, after a few rounds of k-means."""
    centres = rows[rng.choice(len(rows), BRANCHES, replace=False)]
    for _ in range(10):
        cluster = _nearest(rows, centres)
        for i in np.unique(cluster):
            centres[i] = rows[cluster == i].mean(0)
    return _nearest(rows, centres)


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows @ centres.T - (centres**2).sum(1) / 2).argmax(1)


def grow(sample: np.ndarray) -> Tree:
    """The tree over a sample of vectors."""
    rng = np.random.default_rng(7)
    centres, children, leaf, leaves = [], [], [], 0

    def add(rows: np.ndarray) -> int:
        nonlocal leaves
        node = len(centres)
        centres.append(rows.mean(0) if len(rows) else np.zeros(rows.shape[1]))
        children.append([])
        leaf.append(-1)
        parts = []
        if len(rows) > max(LEAF, BRANCHES):
            cluster = _clusters(rows, rng)
            parts = [rows[cluster == i] for i in np.unique(cluster)]
        if len(parts) > 1:
            children[node] = [add(part) for part in parts]
        else:
            leaf[node] = leaves
            leaves += 1
        return node

    add(sample)
    return Tree(np.array(centres), children, leaf, leaves)


def descend(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector: at every node it takes the child with the nearest centre."""
    out = np.zeros(len(vectors), np.int64)
    open_nodes = [(0, np.arange(len(vectors)))]
    while open_nodes:
        node, rows = open_nodes.pop()
        if tree.leaf[node] >= 0:
            out[rows] = tree.leaf[node]
        elif len(rows):
            children = tree.children[node]
            chosen = _nearest(vectors[rows], tree.centres[children])
            open_nodes += [(child, rows[chosen == i]) for i, child in enumerate(children)]
    return out


def visited(tree: Tree, queries: np.ndarray, leaves: int) -> list[list[int]]:
    """The first ``leaves`` leaves that each query visits, best bin first."""
    out = []
    for worth in (-(queries @ tree.centres.T)).tolist():
        seen, found = [(worth[0], 0)], []
        while seen and len(found) < leaves:
            _, node = heappop(seen)
            if tree.leaf[node] >= 0:
                found.append(tree.leaf[node])
            for child in tree.children[node]:
                heappush(seen, (worth[child], child))
        out.append(found)
    return out


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(float)


def _usable(table: DataFrame, length: int) -> DataFrame:
    """``vec_id, vector`` and a 128-bit key of the vector."""
    def number(x: Column) -> Column:
        return F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))

    vector = F.col("vector")
    rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    return rows.where(
        F.col("vec_id").isNotNull() & (F.size(vector) == length) & F.forall(vector, number) & F.exists(vector, lambda x: x != 0)
    ).select("*", F.xxhash64(vector).alias("high"), F.xxhash64(F.reverse(vector)).alias("low"))


def _some(rows: DataFrame, count: int, wanted: int) -> list:
    """About ``wanted`` rows, the same in each run, chosen by their key."""
    share = min(1.0, wanted / max(count, 1))
    return rows.where(F.pmod("low", F.lit(1 << 30)) < int(share * (1 << 30))).orderBy(*_KEY).collect()


def _best(scores: np.ndarray, ids: pa.ListArray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``row, score, id`` of the ``k`` best ids in each row of ``scores``, which has a column for each list of ids."""
    if scores.shape[1] > k:
        bound = np.partition(scores, -k, axis=1)[:, -k]
        row, column = np.nonzero((scores >= bound[:, None]) & (scores > -np.inf))
    else:
        row, column = np.nonzero(scores > -np.inf)
    score = scores[row, column]
    starts, counts = ids.offsets.to_numpy()[column], ids.value_lengths().to_numpy()[column]
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    row, score = np.repeat(row, counts), np.repeat(score, counts)
    name = ids.values.to_numpy()[np.repeat(starts, counts) + within]
    order = np.lexsort((name, -score, row))
    row, score, name = row[order], score[order], name[order]
    first = np.searchsorted(row, row)
    top = np.arange(len(row)) - first < k
    return row[top], score[top], name[top]


def _visits(members: DataFrame, probes: list, tree: Tree, k: int, recall: float) -> int:
    """How many leaves must be visited to find the share ``recall`` of the probes' true neighbours."""
    spark = members.sparkSession
    if not probes:
        return 1
    vectors = np.array([p.vector for p in probes])
    shared = spark.sparkContext.broadcast((vectors, np.array([p.low for p in probes])))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_vectors, own = shared.value
        for batch in batches:
            leaves, low = (batch.column(i).to_numpy() for i in (0, 1))
            scores = probe_vectors @ _matrix(batch.column(2)).T
            scores[own[:, None] == low] = -np.inf
            columns = pa.ListArray.from_arrays(np.arange(len(leaves) + 1, dtype=np.int32), np.arange(len(leaves)))
            row, score, column = _best(scores, columns, k)
            yield pa.record_batch({"probe": row, "score": score, "leaf": leaves[column]})

    best = Window.partitionBy("probe").orderBy(F.desc("score"), "leaf")
    found = (
        map_batches(members.select("leaf", "low", "vector"), compare, "probe long, score double, leaf long")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("probe", "leaf").collect()
    )
    order = [{leaf: i for i, leaf in enumerate(path, 1)} for path in visited(tree, vectors, tree.leaves)]
    needed = sorted(order[f.probe][f.leaf] for f in found)
    return needed[min(int(np.ceil(recall * len(needed))), len(needed)) - 1] if needed else 1


def _blocks(sizes: dict[int, int], leaves: int) -> tuple[np.ndarray, np.ndarray]:
    """For each leaf, its first block and over how many blocks it is dealt."""
    first, count = np.zeros(leaves, np.int64), np.ones(leaves, np.int64)
    block = held = 0
    for leaf in range(leaves):
        size = sizes.get(leaf, 0)
        if held and held + size > BLOCK:
            block, held = block + 1, 0
        first[leaf], count[leaf] = block, max(1, -(-size // BLOCK))
        block, held = block + count[leaf] - 1, held + size if count[leaf] == 1 else BLOCK
    return first, count


def _search(k: int):
    """Compares the queries of each block with the leaves that they visit there."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []
        for batch in batches:
            block, query = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(query.astype(int)) != 0)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(block)]):
                if hi == lo:
                    continue
                part = batch.slice(lo, hi - lo)
                if block[lo] != at:
                    at, held = block[lo], []
                if not query[lo]:
                    held.append(part)
                    continue
                if isinstance(held, list):
                    if not held:
                        continue
                    table = pa.Table.from_batches(held).combine_chunks()
                    ids = table.column(5).chunk(0)
                    held = table.column(2).to_numpy(), ids, _matrix(table.column(6).chunk(0))
                for start in range(0, len(part), _SLICE):
                    yield _compare(part.slice(start, _SLICE), *held, k)

    return search


def _compare(queries: pa.RecordBatch, leaves: np.ndarray, ids: pa.ListArray, members: np.ndarray, k: int) -> pa.RecordBatch:
    vectors, visits = _matrix(queries.column(6)), queries.column(5)
    owner = np.repeat(np.arange(len(vectors)), visits.value_lengths().to_numpy())
    leaf = visits.flatten().to_numpy()
    order = np.argsort(leaf, kind="stable")
    owner, leaf = owner[order], leaf[order]
    scores = np.full((len(vectors), len(members)), -np.inf)
    for this in np.unique(leaf):
        rows = owner[np.searchsorted(leaf, this) : np.searchsorted(leaf, this, "right")]
        lo, hi = np.searchsorted(leaves, this), np.searchsorted(leaves, this, "right")
        scores[rows, lo:hi] = vectors[rows] @ members[lo:hi].T
    row, score, name = _best(scores, ids, k)
    return pa.record_batch({
        "high": queries.column(3).to_numpy()[row], "low": queries.column(4).to_numpy()[row], "score": score, "vec_id": name})


def nearest(table: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors of ``table`` with the largest inner product with each query.

    Both have ``vec_id, embedding``. Rows with the query's own id are not its
    neighbours. Equal scores are ranked by the smaller id. About the share
    ``recall`` of the true neighbours is found; scores are exact.
    """
    spark = table.sparkSession
    lengths = table.groupBy(F.size("embedding").alias("length")).count().where("length > 0")
    length = lengths.orderBy(F.desc("count"), "length").first()
    length = length.length if length else 0

    # A rank limit is applied before rows are moved, so a vector with many copies sends few of them.
    smallest = F.dense_rank().over(Window.partitionBy(*_KEY).orderBy("vec_id")) <= k + 1
    distinct = materialize(
        _usable(table, length).withColumn("first", smallest).where("first").groupBy(*_KEY)
        .agg(F.sort_array(F.collect_set("vec_id")).alias("ids"), F.first("vector").alias("vector")))
    asked = _usable(queries, length)
    names = materialize(asked.select(F.col("vec_id").alias("query_id"), *_KEY).distinct())
    asked = materialize(asked.groupBy(*_KEY).agg(F.first("vector").alias("vector")))

    sample = _some(distinct.select(*_KEY, "vector"), distinct.count(), SAMPLE)
    tree = grow(np.array([r.vector for r in sample]).reshape(len(sample), length or 1))
    shared_tree = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(descend(shared_tree.value, _matrix(batch.column(3)))))

    members = materialize(map_batches(
        distinct.select(*_KEY, "ids", "vector"), place, "high long, low long, ids array<long>, vector array<double>, leaf long"))
    visits = _visits(members, _some(asked, asked.count(), CALIBRATION), tree, k, recall)
    sizes = {r.leaf: r["count"] for r in members.groupBy("leaf").count().collect()}
    first, count = _blocks(sizes, tree.leaves)
    blocks = spark.createDataFrame(list(zip(range(tree.leaves), first.tolist(), count.tolist())), "leaf long, first long, count long")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for each block, with the leaves that it visits there."""
        for batch in batches:
            for start in range(0, len(batch), _SLICE):
                part = batch.slice(start, _SLICE)
                row, block, leaves = [], [], []
                for i, path in enumerate(visited(shared_tree.value, _matrix(part.column(2)), visits)):
                    there: dict[int, list[int]] = {}
                    for leaf in path:
                        for j in range(first[leaf], first[leaf] + count[leaf]):
                            there.setdefault(j, []).append(leaf)
                    row += [i] * len(there)
                    block += there.keys()
                    leaves += there.values()
                sent = part.take(pa.array(row, pa.int64()))
                yield pa.record_batch([
                    pa.array(block, pa.int64()), pa.array([True] * len(row), pa.bool_()), pa.array([-1] * len(row), pa.int64()),
                    sent.column(0), sent.column(1), pa.array(leaves, pa.list_(pa.int64())), sent.column(2),
                ], names=["block", "query", "leaf", *_KEY, "numbers", "vector"])

    block = F.col("first") + F.pmod(F.col("low"), F.col("count"))
    placed = members.join(F.broadcast(blocks), "leaf").select(
        block.alias("block"), F.lit(False).alias("query"), "leaf", *_KEY, F.col("ids").alias("numbers"), "vector")
    # Walking the tree takes long for so few bytes, so the queries are spread over all cores.
    spread = asked.select(*_KEY, "vector").repartition(2 * spark.sparkContext.defaultParallelism)
    found = (
        placed.union(map_batches(spread, send, _SEARCHED))
        .repartition("block").sortWithinPartitions("block", "query", "leaf")
        .transform(map_batches, _search(k + 1), "high long, low long, score double, vec_id long")
    )
    best = Window.partitionBy(*_KEY).orderBy(F.desc("score"), "vec_id")
    ranked = (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1)
        .groupBy(*_KEY).agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found"))
    )
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return names.join(ranked, _KEY).select("query_id", F.posexplode(others).alias("rank", "near")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "near.vec_id", "near.score")
