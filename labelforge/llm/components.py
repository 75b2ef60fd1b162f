"""Connected components of very large link tables, and helpers for keys that hold many rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelforge.session import materialize

SALTS = 16


def spread_join(rows: DataFrame, by_key: DataFrame, keys: list[str], spread: Column, how: str = "inner") -> DataFrame:
    """Join ``rows`` with a table of one row per key, splitting each key's rows over several tasks.

    ``spread`` tells a key's rows apart. The one row per key is copied for each part, so that a key
    with a third of all rows doesn't meet in one task.
    """
    parts = by_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    return salted.join(parts, [*keys, "_salt"], how).drop("_salt")


def _with_least(links: DataFrame) -> DataFrame:
    """Links (node, near) with the smallest id among each node and its neighbours."""
    least = links.groupBy("node").agg(F.min("near").alias("least"))
    return spread_join(links, least.withColumn("least", F.least("node", "least")), ["node"], F.col("near"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (two long columns), named by its smallest node.

    Returns ``node`` and ``component``. In each round, nodes first hand their larger neighbours to
    their smallest one, then do the same with their smaller neighbours; chains halve each time, and
    in the end every node points at its component's smallest. Each round is written to the shared
    checkpoint folder, so a lost executor costs one round at most. Nulls and self-links are left out.
    """
    a, b = links.columns
    tied = materialize(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct(), "links")
    state = None
    while True:
        both = tied.union(tied.select(F.col("near").alias("node"), F.col("node").alias("near")))
        down = _with_least(both).where(F.col("near") > F.col("node")).select(
            F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        ends = F.explode(F.array("node", "near"))
        tied = materialize(_with_least(down).select(ends.alias("node"), F.col("least").alias("near"))
                           .where(F.col("node") != F.col("near")).distinct(), "links")
        now = tied.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == state:
            roots = tied.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
            return tied.select("node", F.col("near").alias("component")).union(roots)
        state = now


def key_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that each hold all neighbouring rows of some keys, from batches sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int((keys != keys[-1]).nonzero()[0].max(initial=-1)) + 1  # where the batch's last key begins
        if held and (last or held[-1].column(key)[-1].as_py() != keys[-1]):
            if held[-1].column(key)[-1].as_py() != keys[0]:
                yield pa.Table.from_batches(held)
                held = []
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
