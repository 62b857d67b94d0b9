"""Nearest vectors by a forest of random-projection trees and exact reranking.

Each tree halves space again and again along random directions, until a leaf
holds about a dozen rows, however large the table is. A query descends all trees
through one shared priority queue, which always opens the branch whose dividing
planes the query is least far beyond. All rows in the opened leaves are compared
exactly. How many leaves to open is measured: a hundred rows are first compared
with the whole table, and the search opens as many leaves as find their neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
SAMPLE_ROWS_PER_NODE = 20
LEAF_ROWS = 12
PROBES = 100
QUERY_BLOCK = 4_000
ROW_BLOCK = 50_000


def _medians(groups: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The lower median of the values of each group from 0 to ``n`` - 1; 0 for groups without values."""
    order = np.lexsort([values, groups])
    begins, ends = (np.searchsorted(groups[order], np.arange(n), side) for side in ("left", "right"))
    return np.where(ends > begins, values[order][np.clip((begins + ends - 1) // 2, 0, len(values) - 1)], 0.0)


class ProjectionForest:
    """Trees of equal depth over a table of ``rows`` rows; all nodes of a level share the tree's direction for that level.

    A node is split at the median of its sampled rows. Nodes with too few of them take the median of
    their last ancestor that has enough, so the model's size does not depend on the table's.
    """

    def __init__(self, sample: np.ndarray, rows: int, trees: int, seed: int):
        self.depth = max(0, int(np.log2(max(1, rows) / LEAF_ROWS)))
        self.sampled = min(self.depth, max(0, int(np.log2(max(1, len(sample)) / SAMPLE_ROWS_PER_NODE))))
        self.trees = trees if self.depth else 1
        ways = np.random.default_rng(seed).normal(size=(self.depth, self.trees, sample.shape[1]))
        self.ways = ways / np.linalg.norm(ways, axis=2, keepdims=True)
        self.cuts = np.zeros((self.depth, self.trees, 2 ** self.sampled))
        path = np.zeros((len(sample), self.trees), np.int64)
        for level in range(self.depth):
            along = sample @ self.ways[level].T
            for tree in range(self.trees):
                self.cuts[level, tree] = _medians(self._node(path[:, tree], level), along[:, tree], 2 ** self.sampled)
            path = self._step(path, along, level)

    def _node(self, path, level: int):
        """The place in ``cuts`` of the node that a path of ``level`` turns leads to."""
        return path >> max(0, level - self.sampled)

    def _step(self, path: np.ndarray, along: np.ndarray, level: int) -> np.ndarray:
        return 2 * path + (along > self.cuts[level, np.arange(self.trees), self._node(path, level)])

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The number of each row's leaf in each tree; no two trees share a number."""
        path = np.zeros((len(rows), self.trees), np.int64)
        for level in range(self.depth):
            path = self._step(path, rows @ self.ways[level].T, level)
        return path + (np.arange(self.trees) << self.depth)

    def search(self, vector: np.ndarray, visits: int) -> list[int]:
        """The leaves to open for one query, best first: ``visits`` of them, or all."""
        along, queue, found = (self.ways @ vector).tolist(), [(0.0, tree, 0, 0) for tree in range(self.trees)], []
        while queue and len(found) < visits:
            beyond, tree, path, level = heapq.heappop(queue)
            while level < self.depth:
                side = along[level][tree] - self.cuts.item(level, tree, self._node(path, level))
                path, level = 2 * path + (side > 0), level + 1
                heapq.heappush(queue, (beyond + side * side, tree, path ^ 1, level))
            found.append((tree << self.depth) + path)
        return found

    def visits_for(self, vectors: list, neighbours: list, recall: float) -> int:
        """How many leaves a search must open to find this share of the pairs; ``neighbours`` are given by their leaves."""
        visits = self.trees
        while neighbours:
            places = []
            for vector, leaves in zip(vectors, neighbours):
                place = {leaf: n for n, leaf in enumerate(self.search(vector, visits), 1)}
                places += [min(place.get(leaf, np.inf) for leaf in own) for own in leaves]
            needed = np.sort(places)[int(np.ceil(recall * len(places))) - 1]
            if np.isfinite(needed):
                return int(needed)
            visits *= 2
        return visits


def _closest(rows: np.ndarray, ids: np.ndarray, at: np.ndarray, query_id: int, vector: np.ndarray, k: int) -> tuple:
    """Which ``k`` of the rows ``at`` are nearest to the query, and their distances."""
    at = at[ids[at] != query_id]
    scores = np.sqrt(((rows[at] - vector) ** 2).sum(axis=1))
    if len(at) > k:
        close = scores <= np.partition(scores, k - 1)[k - 1]
        at, scores = at[close], scores[close]
    best = np.lexsort([ids[at], scores])[:k]
    return at[best], scores[best]


def _in_opened_leaves(forest: ProjectionForest, rows: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function from opened leaves to the rows in them."""
    leaves = forest.leaves(rows).ravel()
    order = np.argsort(leaves, kind="stable")
    leaves, owners = leaves[order], order // forest.trees

    def members(opened: np.ndarray) -> np.ndarray:
        begins, ends = np.searchsorted(leaves, opened, "left"), np.searchsorted(leaves, opened, "right")
        sizes = ends - begins
        seen = np.zeros(len(rows), bool)
        seen[owners[np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)]] = True
        return np.flatnonzero(seen)
    return members


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("embedding").flatten().to_numpy().reshape(batch.num_rows, -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors and ids of a task in blocks of about ``ROW_BLOCK`` rows, each id once a block."""
    def joined(held: list) -> tuple[np.ndarray, np.ndarray]:
        rows, ids = map(np.concatenate, zip(*held))
        ids, first = np.unique(ids, return_index=True)
        return rows[first], ids

    held, size = [], 0
    for batch in batches:
        held.append((_matrix(batch), batch.column("vec_id").to_numpy()))
        size += batch.num_rows
        if size >= ROW_BLOCK:
            yield joined(held)
            held, size = [], 0
    if size:
        yield joined(held)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query, each neighbour once."""
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    others = [F.first(c).alias(c) for c in found.columns if c not in ("query_id", "vec_id", "score")]
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"), *others)
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, trees: int = 64, recall: float = 0.97,
                    seed: int = 42) -> DataFrame:
    """The ``k`` nearest other rows of each query row by Euclidean distance, as far as the forest finds them.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. The trees are fitted on the
    ``SAMPLE_ROWS`` rows with the smallest id hashes; every row is indexed. The first ``PROBES`` of them are
    compared with all rows, and each query opens as many leaves as find the share ``recall`` of
    their neighbours. Tables of a few rows are a single leaf and the search is exact. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties by smaller id.

    Rows without an id, and vectors that are NULL, zero, of another length than
    most, or hold NULL or non-finite components take no part; without any others the result is empty. Rows
    that repeat an id count once. Queries are read in blocks of ``QUERY_BLOCK``, each against all rows.
    """
    spark = vectors.sparkSession
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & whole
                            & F.exists("embedding", lambda x: x != 0))
              .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("asks")))
    usual = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == usual["n"])
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vec_id", "embedding").collect()
    forest = ProjectionForest(np.array([r["embedding"] for r in sample]), usual["count"], trees, seed)
    shared = spark.sparkContext.broadcast(forest)
    probes = {r["vec_id"]: np.array(r["embedding"]) for r in sample[:PROBES]}

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids in _blocks(batches):
            for probe, vector in probes.items():
                at, scores = _closest(rows, ids, np.arange(len(ids)), probe, vector, k)
                leaves = pa.array(list(shared.value.leaves(rows[at])), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), probe)), pa.array(ids[at]), pa.array(scores), leaves],
                                                 ["query_id", "vec_id", "score", "leaves"])

    plain = usable.select("vec_id", "embedding")
    known = _ranked(plain.mapInArrow(compare_all, f"{result}, leaves array<long>"), k)
    known = known.groupBy("query_id").agg(F.collect_list("leaves").alias("leaves")).collect()
    visits = forest.visits_for([probes[r["query_id"]] for r in known], [r["leaves"] for r in known], recall)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened = [shared.value.search(vector, visits) for vector in _matrix(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("embedding"), pa.array(opened, pa.list_(pa.int64()))],
                                             ["vec_id", "embedding", "opened"])

    def searched(block: list) -> DataFrame:
        queries = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, ids in _blocks(batches):
                members = _in_opened_leaves(shared.value, rows)
                out = []
                for query_id, vector, opened in queries.value:
                    at, scores = _closest(rows, ids, members(opened), query_id, vector, k)
                    out.append((np.full(len(at), query_id), ids[at], scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

        return plain.mapInArrow(search, result)

    found, block = spark.createDataFrame([], result), []
    asked = usable.where("asks").dropDuplicates(["vec_id"]).select("vec_id", "embedding").mapInArrow(
        route, "vec_id long, embedding array<double>, opened array<long>")
    for row in asked.toLocalIterator():
        block.append((row["vec_id"], np.array(row["embedding"]), np.array(row["opened"])))
        if len(block) == QUERY_BLOCK:
            found, block = found.unionByName(searched(block)), []
    if block:
        found = found.unionByName(searched(block))
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
