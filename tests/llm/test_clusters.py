"""Clustering by bisectors equals a plain search for the nearest centroid, on exact numbers."""

from __future__ import annotations

import hashlib
import math
import random

from labelforge.llm.bisectors import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, k, rounds, dims):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    by_hash = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    starts = {i: v for i, v in reversed(by_hash)}
    centroids = [starts[i] for i in sorted(starts, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())][:k]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, own in groups.items():
            centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = {n: sum(d for _, d, m in found if m == n) for _, _, n in found}
    return sorted((i, n, d, inertia[n], sum(inertia.values()),
                   hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for i, d, n in found)


def odd_vectors():
    rnd = random.Random(5)
    rows = [(i, [rnd.choice([-2.0, -0.5, 0.0, 0.25, 1.0]) for _ in range(4)], "x") for i in range(200)]
    rows += [(7, rows[7][1], "x"), (8, [9.0] * 4, "x"), (300, [0.0] * 4, None), (301, None, None), (302, [1.0], None),
             (303, [1.0, None, 0.0, 0.0], None), (304, [math.nan] * 4, None), (305, [math.inf] * 4, None)]
    return rows


def test_clusters_equal_a_plain_search(spark):
    rows = odd_vectors()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in cluster_vectors(df, k=6, rounds=3, dims=4).collect())
    assert got == plain(rows, 6, 3, 4)


def test_huge_components_stay_exact(spark):
    rows = [(i, [2.0**40, -(2.0**35) * i, 0.0, 1.0], None) for i in range(12)]
    rows += [(20 + i, [float(i), 1.0, 2.0, 3.0], None) for i in range(12)]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), k=3, rounds=2, dims=4).collect()
    exact = {i: (n, d if d < 2**63 else None) for i, n, d, *_ in plain(rows, 3, 2, 4)}
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got} == exact


def test_empty_table(spark):
    got = cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert got.count() == 0
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
