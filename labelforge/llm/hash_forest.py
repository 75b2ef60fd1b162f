"""Nearest neighbours by a forest of hash prefixes.

Each tree holds the vectors' long hash strings in sorted order. A query goes down every tree to its
longest matching prefix, then all trees go up together, one bit at a time, until enough candidates
share a prefix with it. Candidates are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelforge.llm.components import key_runs
from labelforge.llm.vectors import matrix, usable_vectors

TREES, BITS = 48, 20
BLOCK = 8192  # vectors in one forest
QUERIES = 4096  # queries that search it at once


class HashForest:
    """Sorted hash strings of one block of vectors. Larger inner products mean more equal bits.

    Vectors get one more component that brings them all to length ``longest``; queries get 0 there,
    so that angles order candidates as inner products do.
    """

    def __init__(self, vectors: np.ndarray, longest: float):
        self.planes = np.random.default_rng(3).normal(size=(vectors.shape[1] + 1, TREES * BITS)).astype(np.float32)
        rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        strings = self._strings(vectors, rest)
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, 0)

    def _strings(self, vectors: np.ndarray, rest: np.ndarray) -> np.ndarray:
        bits = np.column_stack([vectors, rest]).astype(np.float32) @ self.planes > 0
        return bits.reshape(len(vectors), TREES, BITS) @ (1 << np.arange(BITS)[::-1])

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query, the vectors under the deepest common prefix length that gives ``least`` matches."""
        strings = self._strings(queries, np.zeros(len(queries)))
        first, last = np.zeros((2, BITS + 1, TREES, len(queries)), np.int32)
        for free in range(BITS + 1):
            prefix = strings >> free << free
            for tree in range(TREES):
                first[free, tree] = np.searchsorted(self.strings[:, tree], prefix[:, tree])
                last[free, tree] = np.searchsorted(self.strings[:, tree], prefix[:, tree] + (1 << free))
        enough = (last - first).sum(axis=1) >= min(least, TREES * len(self.strings))
        for query, free in enumerate(enough.argmax(axis=0)):
            found = np.zeros(len(self.strings), bool)
            for tree in range(TREES):
                found[self.order[first[free, tree, query]:last[free, tree, query], tree]] = True
            yield np.flatnonzero(found)


def nearest(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest inner products with ``query`` in double precision, ties to smaller ids."""
    rough = vectors @ query
    if len(rough) > k:
        near = np.flatnonzero(rough >= np.partition(rough, -k)[-k] - 1e-9 * np.abs(rough).max())
        vectors, ids = vectors[near], ids[near]
    exact = (vectors * query).sum(axis=1)  # the same sum for equal vectors, wherever they stand
    best = np.lexsort((ids, -exact))[:k]
    return ids[best], exact[best]


def search(rows: DataFrame, queries: DataFrame, k: int = 20, share: float = 1.0, vec_id: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """Find for each query the ``k`` rows with the largest inner products, itself left out.

    Rows are cut into blocks of about ``BLOCK`` vectors, each with a forest of its own, and every query
    searches every block. There, the trees go up until their matches add up to ``share`` times the block's
    size; one vector may match in several trees. Unrelated directions need the large default for a
    recall of over 0.95 at any size; clustered vectors are found with far less. Rows that repeat an id are one
    vector, the smallest of theirs. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    Vectors that are null, zero or not finite take no part. All vectors must have the same length.
    """
    data, asked = usable_vectors(rows, vec_id, vector), usable_vectors(queries, vec_id, vector)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size, longest = data.agg(F.count(F.lit(1)), F.sqrt(F.max(squares))).first()
    blocks, groups = -(-size // BLOCK) or 1, -(-asked.count() // QUERIES) or 1

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    cells = data.select("vec_id", "vector", F.lit(False).alias("query"), part(blocks).alias("block"),
                        every(groups).alias("group")).union(
        asked.select("vec_id", "vector", F.lit(True), every(blocks).alias("block"), part(groups).alias("group")))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in key_runs(batches, "cell"):
            cell, query = run["cell"].to_numpy(), run["query"].to_numpy()
            ids, values = run["vec_id"].to_numpy(), matrix(run["vector"])
            for c in np.unique(cell):
                mine, asking = (cell == c) & ~query, np.flatnonzero((cell == c) & query)
                if not mine.any() or not len(asking):
                    continue
                own, own_ids = values[mine], ids[mine]
                found, least = [], int(share * len(own)) + TREES * (k + 1)  # so over k different vectors, if there are any
                for q, near in zip(asking, HashForest(own, longest).candidates(values[asking], least)):
                    near = near[own_ids[near] != ids[q]]
                    best, scores = nearest(own[near], own_ids[near], values[q], k)
                    found.append((np.full(len(best), ids[q]), best, scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                 names=["query_id", "vec_id", "score"])

    cells = cells.select((F.col("block") * groups + F.col("group")).alias("cell"), "vec_id", "vector", "query")
    found = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        searched, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
