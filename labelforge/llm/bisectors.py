"""Clustering of whole-number vectors around k centroids, by tournaments over bisectors.

Between two centroids lies a plane of equal distance. Its normal and threshold are whole numbers, so
the sign of one product tells exactly which of the two is nearer. A vector meets the centroids in
turn: k - 1 signs eliminate all but the nearest, and only that one's distance is computed. On a plane
(sign zero) the smaller number stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelforge.llm.vectors import matrix
from labelforge.session import materialize

# Up to this size of components, all products and sums over 64 of them fit 64 bits.
SMALL = 2**27
ROWS = 8192


def exact(numbers: np.ndarray) -> np.ndarray:
    """The numbers in a type in which they can be multiplied and summed without overflow."""
    return numbers if -SMALL <= numbers.min(initial=0) and numbers.max(initial=0) <= SMALL else numbers.astype(object)


def whole_vectors(rows: DataFrame, vec_id: str, vector: str, dims: int, scale: int) -> DataFrame:
    """(vec_id, vector) of the rows with exactly ``dims`` components, none of them null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return rows.where((F.size(vector) == dims) & finite).select(
        F.col(vec_id).cast("long").alias("vec_id"), scaled.alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors of the k ids with the smallest hashes, in order of hash; fewer where there are fewer ids."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    ids = vectors.where("vec_id IS NOT NULL").select("vec_id").distinct()
    chosen = ids.select("vec_id", order.alias("order")).orderBy("order").limit(k)
    starts = vectors.join(F.broadcast(chosen), "vec_id").groupBy("order").agg(F.min("vector").alias("vector"))
    return np.array([r["vector"] for r in starts.orderBy("order").collect()], dtype=np.int64)


def as_long(n) -> int | None:
    return int(n) if n is not None and n < 2**63 else None


class Tournament:
    """Normals and thresholds of all centroid pairs."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = c = exact(centroids)
        self.normals = 2 * (c[None, :, :] - c[:, None, :])
        squares = (c * c).sum(axis=1)
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid and the squared distance to it."""
        vectors = exact(vectors)
        winner = np.zeros(len(vectors), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            side = (self.normals[winner, rival] * vectors).sum(axis=1) - self.thresholds[winner, rival]
            winner[(side > 0).astype(bool)] = rival
        apart = vectors - self.centroids[winner]
        return winner, (apart * apart).sum(axis=1)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part, matrix(part.column("vector"))


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One round: assign every vector, then move each centroid to the floor of its vectors' mean."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(shared.value)
        k, dims = shared.value.shape
        sums, counts = np.zeros((k, dims), dtype=object), np.zeros(k, dtype=np.int64)
        for _, rows in _parts(batches):
            winner, _ = tournament.nearest(rows)
            counts += np.bincount(winner, minlength=k)
            for c in np.unique(winner):
                sums[c] += exact(rows[winner == c]).sum(axis=0)
        for c in np.flatnonzero(counts):
            yield pa.RecordBatch.from_pydict({"cluster": [int(c)] * dims, "axis": list(range(dims)),
                                              "n": [int(counts[c])] * dims, "total": [str(s) for s in sums[c]]})

    partial = vectors.select("vector").mapInArrow(totals, "cluster long, axis long, n long, total string")
    # One row per centroid and component comes back, whatever the number of vectors.
    moved = centroids.copy()
    for r in partial.groupBy("cluster", "axis").agg(
            F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        moved[r["cluster"], r["axis"]] = int(r["total"]) // r["n"]
    return moved


def cluster_vectors(rows: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1,
                    vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Assign vectors to ``k`` centroids after ``rounds`` rounds of moving them.

    Components x become floor(scale * x). Returns per vector ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over its cluster and over all vectors) and
    ``centroid_sha256``, the digest of its centroid's components. Vectors of another length, null ones and those
    with null or non-finite components are left out. Every row counts as a vector of its own: a row loaded twice
    weighs twice and comes back twice. Where an id that starts a centroid has several vectors, its smallest does. An empty table gives an empty result. Distances above 64 bits become null.
    """
    spark = rows.sparkSession
    vectors = whole_vectors(rows, vec_id, vector, dims, scale)
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return vectors.limit(0).selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia",
                                           "0L AS inertia", "'' AS centroid_sha256")
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    shared = spark.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(shared.value)
        for part, values in _parts(batches):
            winner, distance = tournament.nearest(values)
            fits = list(map(as_long, distance)) if distance.dtype == object else distance
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(winner.astype(np.int32)),
                                              pa.array(fits, pa.int64())], names=["vec_id", "cluster", "distance"])

    assigned = materialize(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    total = sum(int(i or 0) for i in inertia.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(c, as_long(i), as_long(total), digests[c]) for c, i in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(  # one row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
