"""Near-duplicate texts by MinHash with tensored banding.

Two small collections of hash keys are made per text, and every pair of a left and a right key is
one table's key: 64 tables cost 16 short keys instead of 64. Lower limits take more keys. Texts that share a table key fall into
one clump, and within clumps every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelforge.llm.components import connected_components, key_runs, spread_join
from labelforge.llm.tables import ChunkTable, slices, small_batches, tidy
from labelforge.session import materialize

KEY_HASHES = 3  # min-hashes in each key
SIDE_MISS = 0.0005  # how often two texts just at the limit may share no key on one side
BLOCK = 256  # texts compared with as many others at once


def _odd_numbers(count: int) -> np.ndarray:
    return np.random.default_rng(5).integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_odd = _odd_numbers(112)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes() -> ChunkTable:
    return ChunkTable(lambda new: map(xxhash.xxh3_64_intdigest, new))


def shingle_sets(texts: list[str], width: int, table: ChunkTable) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles of ``width`` words.

    Words stand between ASCII white space, with A-Z in lower case. A text with fewer words is one
    shingle; one without words has none.
    """
    words = [t.encode().lower().split() for t in texts]
    of = table.covering(words).__getitem__
    sets = []
    for own in words:
        n = len(own)
        hashes = np.fromiter(map(of, own), np.uint64, n)
        if n < width:
            hashes = np.append(hashes, np.full(width - n, n, np.uint64)) if n else hashes
        count = max(len(hashes) - width + 1, 0)
        mixed = np.zeros(count, np.uint64)
        for i in range(width if count else 0):
            mixed += hashes[i:i + count] * _odd[-1 - i]
        mixed = np.sort(_mixed(mixed))
        sets.append(mixed[np.append(True, mixed[1:] != mixed[:-1])] if count else mixed)
    return sets


def keys_a_side(least_percent: int) -> int:
    """Keys needed on either side; their pairs make the square of that many tables."""
    return ceil(log(SIDE_MISS) / log(1 - min(least_percent / 100, 0.99) ** KEY_HASHES))


def side_keys(sets: list[np.ndarray], a_side: int) -> np.ndarray:
    """Left and right keys of non-empty sets, each from a few min-hashes of its own."""
    odd = _odd_numbers(2 * a_side * KEY_HASHES)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    joined = np.concatenate(sets)
    keys = np.zeros((len(sets), 2 * a_side), np.uint64)
    for i in range(len(odd)):
        keys[:, i // KEY_HASHES] = _mixed(keys[:, i // KEY_HASHES] + np.minimum.reduceat(joined * odd[i], starts))
    return keys.view(np.int64)


def signatures(docs: DataFrame, width: int, a_side: int) -> DataFrame:
    """Each document's set size, the digest of its set, and its left and right keys."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_hashes()
        for rows, texts in slices(batches, "text", 2_000_000):
            sets = shingle_sets(texts, width, table)
            filled = [s for s in sets if len(s)]
            keys = iter(side_keys(filled, a_side) if filled else ())
            own = [next(keys) if len(s) else np.zeros(0, np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([k[:a_side] for k in own], pa.list_(pa.int64())),
                 pa.array([k[a_side:] for k in own], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "left", "right"])

    return docs.mapInArrow(tidy(sign), "doc_id long, n_shingles long, digest binary, left array<long>, right array<long>")


def clumps(texts: DataFrame) -> DataFrame:
    """Groups of different texts that are tied by shared table keys: (node, component)."""
    tables = F.flatten(F.transform("left", lambda a, i: F.transform("right", lambda b, j: F.xxhash64(a, b, i, j))))
    keys = texts.select("text_id", F.explode(tables).alias("key"))
    shared = (keys.groupBy("key").agg(F.min("text_id").alias("first"), F.max("text_id").alias("last"))
              .where(F.col("first") < F.col("last")).select("key", "first"))
    return connected_components(keys.join(shared, "key").select("text_id", "first").distinct())


def compared_blocks(texts: DataFrame, tied: DataFrame, least_percent: int) -> DataFrame:
    """The blocks in which each tied text is compared: (text_id, digest, blocks).

    A clump of up to ``BLOCK`` texts is one block. Larger ones are cut by set size, since similar sets
    are similar in size, and at random; every two parts that may hold a link make a block.
    """
    level = F.floor(F.log("n_shingles") / F.log(F.lit(100 / least_percent))).cast("int")
    members = texts.select("text_id", "digest", "n_shingles").join(tied, F.col("text_id") == F.col("node")).select(
        "text_id", "digest", "component", level.alias("level"))
    counts = members.groupBy("component", "level").agg(F.count(F.lit(1)).alias("n"))
    parts = counts.groupBy("component").agg(  # one entry per level of size: some dozens
        F.sum("n").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("level", F.ceil(F.col("n") / BLOCK).cast("int")))).alias("parts"))

    def others(step: int) -> Column:
        """Parts one level away that a text meets; none past the clump's levels."""
        n = F.coalesce(F.element_at("parts", F.col("level") + step), F.lit(0))
        return F.filter(F.sequence(F.lit(0), F.greatest(n, F.lit(1)) - 1), lambda j: j < n)

    part = F.pmod(F.xxhash64("text_id"), F.element_at("parts", F.col("level"))).cast("int")
    blocks = F.concat(
        F.transform(others(0), lambda j: F.xxhash64("component", "level", F.least(j, "part"), F.greatest(j, "part"), F.lit(0))),
        F.transform(others(1), lambda j: F.xxhash64("component", "level", "part", j, F.lit(1))),
        F.transform(others(-1), lambda j: F.xxhash64("component", F.col("level") - 1, j, "part", F.lit(1))))
    placed = spread_join(members, parts, ["component"], F.col("text_id")).withColumn("part", part)
    return placed.select("text_id", "digest", F.when(F.col("total") <= BLOCK, F.array(F.xxhash64("component")))
                         .otherwise(blocks).alias("blocks"))


def linked_within(sets: list[np.ndarray], ids: np.ndarray, least_percent: int) -> list[tuple[int, int]]:
    """Links that join all sets connected by ``least_percent`` similarity or more: fewer than there are sets."""
    sizes = np.array(list(map(len, sets)))
    shingles, at = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(at, minlength=len(shingles)) > 1
    owner, column = np.repeat(np.arange(len(sets)), sizes)[shared[at]], (np.cumsum(shared) - 1)[at[shared[at]]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(shared.sum()), 4096):  # a strip of shingles at a time
        a, b = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held @ held.T
    linked = 100 * common >= least_percent * (sizes[:, None] + sizes - common)
    links, open_ = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        front = [root] if open_[root] else []
        open_[root] = False
        while front:
            found = np.flatnonzero(linked[front.pop()] & open_)
            open_[found] = False
            front += found.tolist()
            links += [(int(ids[root]), int(ids[x])) for x in found]
    return links


@small_batches
def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                    least_percent: int = 85) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by ``least_percent`` or more.

    Overlap is the size of the intersection over that of the union. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links reach, its own included)
    and ``kept`` (true for that one document). Documents without words link with nothing and are
    kept. Rows without an id are kept and have no component. Where an id has several texts, one takes part
    and the others link only with texts whose shingles are the same. A pair just at the limit shares a table
    key with a probability of 0.999, closer pairs with more.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = materialize(signatures(rows, width, keys_a_side(least_percent)), "signatures")
    one_each = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min(F.struct("digest", "n_shingles", "left", "right")).alias("text")).select("doc_id", "text.*")
    texts = materialize(one_each.groupBy("digest").agg(
        F.min("doc_id").alias("text_id"), F.first("n_shingles").alias("n_shingles"), F.first("left").alias("left"),
        F.first("right").alias("right")), "texts")
    blocks = compared_blocks(texts, clumps(texts), least_percent)

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_hashes()
        for rows, texts in slices(batches, "text", 2_000_000):
            sets = [s.tobytes() for s in shingle_sets(texts, width, table)]
            # An id may have other texts besides the one compared.
            right = [xxhash.xxh3_128_digest(s) == d for s, d in zip(sets, rows.column("digest").to_pylist())]
            yield pa.RecordBatch.from_arrays([rows.column("text_id"), rows.column("blocks"), pa.array(sets, pa.binary())],
                                             names=["text_id", "blocks", "shingles"]).filter(pa.array(right, pa.bool_()))

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in key_runs(batches, "block"):
            keys, ids = run["block"].to_numpy(), run["text_id"].to_numpy()
            ends = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            links = []
            for a, b in zip(ends, ends[1:]):
                sets = [np.frombuffer(s, np.uint64) for s in run["shingles"].slice(a, b - a).to_pylist()]
                links += linked_within(sets, ids[a:b], least_percent)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*links) if links else ([], []))],
                                             names=["a", "b"])

    # Rows loaded several times are compared once.
    compared = rows.join(blocks, F.col("doc_id") == F.col("text_id")).groupBy("text_id", F.xxhash64("text")).agg(
        *(F.first(c).alias(c) for c in ("digest", "blocks", "text")))
    sets = (compared.select("text_id", "digest", "blocks", "text")
            .mapInArrow(tidy(shingled), "text_id long, blocks array<long>, shingles binary")
            .select("text_id", F.explode("blocks").alias("block"), "shingles"))
    links = sets.repartition("block").sortWithinPartitions("block").mapInArrow(tidy(confirmed), "a long, b long")
    grouped = texts.select("digest", "text_id").join(
        connected_components(links), F.col("text_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "text_id").alias("component"))
    return spread_join(signed, grouped, ["digest"], F.col("doc_id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))
