"""Near-duplicate vectors by randomly rotated binary codes.

A vector is rotated at random and kept as the signs of its components and one correction factor.
From these, the inner product with another vector is estimated without bias and with a bound on the
error; only pairs that may reach the limit are computed exactly. Vectors within half the limit's
angle of a common centre are all linked to each other, so such a ball is handled as one item and
its pairs are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelforge.llm.components import connected_components, key_runs, spread_join
from labelforge.llm.vectors import matrix, usable_vectors
from labelforge.session import materialize

ROTATIONS = 8  # at least; the first gives the codes, all give bits for tables
BITS = 2048  # at least, since tables that share many bits miss the same pairs
SURENESS = 4.0  # standard errors that an estimate may be off
PART = 1024  # members of a ball compared with as many others at once


@lru_cache(4)
def rotations(size: int) -> np.ndarray:
    """Random orthogonal matrices, side by side."""
    rng = np.random.default_rng(9)
    return np.concatenate([np.linalg.qr(rng.normal(size=(size, size)))[0]
                           for _ in range(max(ROTATIONS, ceil(BITS / size)))], axis=1)


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All sign bits, the first rotation's components, and the correction factor of each unit vector."""
    turned = units @ rotations(units.shape[1])
    own = turned[:, :units.shape[1]]
    return turned > 0, own, np.abs(own).sum(axis=1) / np.sqrt(units.shape[1])


def estimate(signs: np.ndarray, factor: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased inner products of coded vectors with ``other`` ones, and how far each may be off."""
    size = signs.shape[1]
    product = np.einsum("ij,ij->i", signs * 2.0 - 1, other) / np.sqrt(size)
    return product / factor, SURENESS * np.sqrt((1 - factor ** 2).clip(0) / factor ** 2 / max(size - 1, 1))


def bit_keys(bits: np.ndarray, tables: int, width: int, seed: int) -> np.ndarray:
    """Each row's key in every table: ``width`` of its bits, chosen at random per table."""
    rng = np.random.default_rng(seed)
    chosen = np.stack([rng.choice(bits.shape[1], min(width, bits.shape[1]), replace=False) for _ in range(tables)])
    keys = np.zeros((len(bits), tables), np.int64)
    for column in chosen.T:
        keys = keys << 1 | bits[:, column]
    return keys << 12 | np.arange(tables)


def pairs_in_runs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs with equal keys in a sorted array, one distance at a time."""
    left, step = np.arange(len(keys) - 1), 1
    while len(left):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        yield left, left + step
        step += 1


def balls(units: DataFrame, width: int, reach: float) -> DataFrame:
    """Assign each vector to a centre at an angle of ``reach`` or less, or to itself.

    Vectors whose first ``width`` bits agree try the one with the smallest id as their centre. Returns
    ``vec_id``, ``ball`` (the centre's id), ``angle`` and ``unit``.
    """
    @F.pandas_udf("long")
    def place(unit: pd.Series) -> pd.Series:
        rows = np.stack(unit)
        return pd.Series(bit_keys(encode(rows)[0], 1, width, 1)[:, 0])

    @F.pandas_udf("double")
    def angle(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(np.arccos(np.einsum("ij,ij->i", np.stack(a), np.stack(b)).clip(-1, 1)))

    placed = materialize(units.withColumn("place", place("unit")), "places")
    first = placed.groupBy("place").agg(F.min("vec_id").alias("ball"), F.max("vec_id").alias("last")).where(
        F.col("ball") < F.col("last"))
    centres = placed.select(F.col("vec_id").alias("ball"), F.col("unit").alias("centre")).join(first, "ball")
    tried = spread_join(placed, centres.select("place", "ball", "centre"), ["place"], F.col("vec_id"), "left")
    tried = tried.withColumn("angle", angle("unit", F.coalesce("centre", "unit")))
    inside = F.col("ball").isNotNull() & ((F.col("angle") <= reach) | (F.col("vec_id") == F.col("ball")))
    return materialize(tried.select("vec_id", F.when(inside, F.col("ball")).otherwise(F.col("vec_id")).alias("ball"),
                                    F.when(inside & (F.col("vec_id") != F.col("ball")), F.col("angle"))
                                    .otherwise(0.0).alias("angle"), "unit"), "balls")


def near_balls(members: DataFrame, centres: DataFrame, tables: int, width: int, limit: float) -> DataFrame:
    """Pairs of balls that share a table key and whose estimated angle leaves room for a link: (a, b).

    A ball has the keys of all its members: two members can be close while their centres are not.
    """
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                keys = bit_keys(encode(matrix(rows.column("unit")))[0], tables, width, 2)
                found = pa.table({"ball": rows.column("ball").take(pa.array(np.repeat(np.arange(len(keys)), tables))),
                                  "key": keys.ravel()})
                yield from found.group_by(["ball", "key"]).aggregate([]).to_batches()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                bits, own, factor = encode(matrix(rows.column("unit")))
                size = own.shape[1]
                code = pa.array([x.tobytes() for x in np.packbits(bits[:, :size], axis=1)], pa.binary())
                turned = pa.array([x.tobytes() for x in own.astype(np.float16)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("ball"), rows.column("radius"), code, turned, pa.array(factor)],
                    names=["ball", "radius", "code", "turned", "factor"])

    def estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in key_runs(batches, "key"):
            ball, radius, factor = (run[c].to_numpy() for c in ("ball", "radius", "factor"))
            turned = np.frombuffer(b"".join(run["turned"].to_pylist()), np.float16).reshape(len(ball), -1)
            code = np.frombuffer(b"".join(run["code"].to_pylist()), np.uint8).reshape(len(ball), -1)
            for left, right in pairs_in_runs(run["key"].to_numpy()):
                for i, j in zip(*(np.array_split(x, len(x) // 50_000 + 1) for x in (left, right))):
                    signs = np.unpackbits(code[i], axis=1, count=turned.shape[1])
                    about, off = estimate(signs, factor[i], turned[j].astype(np.float32))
                    near = about + off >= np.cos(np.minimum(acos(limit) + radius[i] + radius[j], pi)) - 0.01
                    if near.any():
                        a, b = ball[i[near]], ball[j[near]]
                        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))],
                                                         names=["a", "b"])

    codes = centres.mapInArrow(coded, "ball long, radius double, code binary, turned binary, factor double")
    keys = members.select("ball", "unit").mapInArrow(keyed, "ball long, key long").distinct()
    rows = spread_join(keys, codes, ["ball"], F.col("key"))
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(estimated, "a long, b long").distinct()


def links_between(pairs: DataFrame, members: DataFrame, sizes: DataFrame, limit: float) -> DataFrame:
    """Exact links across pairs of balls that are linked in part: (vec_id, n, a, b).

    Both balls' members are cut into parts, and each two parts are compared in one step.
    """
    both = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("ball"))
    parts = sizes.select("ball", F.ceil(F.col("size") / PART).cast("int").alias("parts"))
    other = parts.select(F.col("ball").alias("other"), F.col("parts").alias("others"))
    both = both.join(parts, "ball").withColumn("other", F.when(F.col("ball") == F.col("a"), F.col("b")).otherwise(F.col("a")))
    placed = spread_join(members.select("vec_id", "ball", "unit").join(
        parts.select("ball"), "ball", "left_semi"), both.join(other, "other").groupBy("ball").agg(
        F.collect_list(F.struct("a", "b", "parts", "others")).alias("with")), ["ball"], F.col("vec_id"))
    rows = placed.select("vec_id", "ball", "unit", F.explode("with").alias("w")).select(
        "vec_id", "unit", "w.a", "w.b", (F.col("ball") == F.col("w.a")).alias("left"),
        F.pmod(F.xxhash64("vec_id"), F.col("w.parts")).alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("w.others") - 1)).alias("with"))
    rows = rows.withColumn("cell", F.xxhash64("a", "b", F.when(F.col("left"), F.col("part")).otherwise(F.col("with")),
                                              F.when(F.col("left"), F.col("with")).otherwise(F.col("part"))))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in key_runs(batches, "cell"):
            cells, left, units = run["cell"].to_numpy(), run["left"].to_numpy(), matrix(run["unit"])
            for c in np.unique(cells):
                one, two = np.flatnonzero((cells == c) & left), np.flatnonzero((cells == c) & ~left)
                linked = units[one] @ units[two].T >= limit
                at = np.concatenate([one, two])
                n = np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])
                rows = run.take(pa.array(at[n > 0])).select(["vec_id", "a", "b"])
                yield from rows.append_column("n", pa.array(n[n > 0], pa.int64())).to_batches()

    return rows.select("cell", "vec_id", "unit", "a", "b", "left").repartition("cell").sortWithinPartitions(
        "cell").mapInArrow(compared, "vec_id long, a long, b long, n long")


def near_duplicate_vectors(rows: DataFrame, limit: float = 0.9, vec_id: str = "vec_id",
                           vector: str = "embedding", recall: float = 0.98) -> DataFrame:
    """Link vectors whose cosine, in double precision, is ``limit`` or more, and group what links join.

    Rows that repeat an id are one vector, the smallest of theirs. All vectors must have one length. Returns one row
    per input row: ``vec_id``, ``n_links`` (vectors linked directly), ``component_id``
    (the smallest id that links reach, its own included) and ``kept`` (true for that one row). Vectors
    that are null, zero or not finite link with nothing. Candidates come from tables of random sign
    bits, as many as find a pair just at the limit with probability ``recall``; closer pairs are found
    more surely, and no pair below the limit is linked.
    """
    ids = rows.select(F.col(vec_id).cast("long").alias("vec_id"))

    @F.pandas_udf("array<double>")
    def unit(values: pd.Series) -> pd.Series:
        return pd.Series([x / np.sqrt((x * x).sum()) for x in values])

    usable = usable_vectors(rows, vec_id, vector)
    count = max(usable.count(), 2)
    width = max(4, ceil(log2(count)) - 2)
    same = (1 - acos(limit) / pi) ** width
    tables = ceil(log(1 - recall) / log(1 - same))
    angle = acos(limit)
    members = balls(usable.select("vec_id", unit("vector").alias("unit")), ceil(log2(count)) + 6, angle / 2 - 1e-6)
    sizes = members.groupBy("ball").agg(F.count(F.lit(1)).alias("size"), F.max("angle").alias("radius"))
    centres = materialize(members.where(F.col("vec_id") == F.col("ball")).select("ball", "unit").join(sizes, "ball"),
                          "centres")

    def side(name: str) -> DataFrame:
        return centres.select(F.col("ball").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("unit", "size", "radius")))

    cosine = F.aggregate(F.zip_with("a_unit", "b_unit", lambda x, y: x * y), F.lit(0.0), lambda t, x: t + x)
    spread = F.col("a_radius") + F.col("b_radius")
    apart = F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cosine)))
    pairs = materialize(near_balls(members, centres, tables, width, limit).join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", "a_size", "b_size", F.when(spread == 0, cosine >= limit).when(apart + spread <= angle - 1e-6, True)
        .when(apart - spread > angle + 1e-6, False).alias("linked")), "pairs")
    whole, partly = pairs.where("linked"), pairs.where(F.col("linked").isNull())
    across = materialize(links_between(partly.select("a", "b"), members, centres, limit), "links")

    joined = connected_components(whole.select("a", "b").union(across.select("a", "b")))
    more = whole.select(F.col("a").alias("ball"), F.col("b_size").alias("n")).union(whole.select("b", "a_size")).groupBy(
        "ball").agg(F.sum("n").alias("more"))
    of_ball = centres.select("ball", "size").join(more, "ball", "left").join(
        joined, F.col("ball") == F.col("node"), "left").select(
        "ball", (F.col("size") - 1 + F.coalesce("more", F.lit(0))).alias("links"),
        F.coalesce("component", "ball").alias("component"))
    single = across.groupBy("vec_id").agg(F.sum("n").alias("single"))
    found = spread_join(members.select("vec_id", "ball"), of_ball, ["ball"], F.col("vec_id")).join(single, "vec_id", "left")
    return ids.join(found, "vec_id", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("single", F.lit(0))).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"))
