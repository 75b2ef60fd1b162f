"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, so a question holding a third of all
ratings would make one task do a third of the work. ``salted_join`` first counts rows per key
(a map-side combined aggregate, cheap even for the hot key), then splits only the hot keys into
``ceil(rows / rows_per_task)`` salt buckets. The list of hot keys has at most
``total_rows / rows_per_task`` entries, a size bound that makes broadcasting it safe. The other
side's rows for a hot key are copied once per bucket, which is cheap because that side holds few
rows per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = 2_000_000
_SALT = "_salt"
_BUCKETS = "_salt_buckets"


def hot_keys(df: DataFrame, keys: list[str], rows_per_task: int = DEFAULT_ROWS_PER_TASK,
             key_counts: DataFrame | None = None) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows, with the number of buckets each needs.

    ``key_counts`` (keys plus ``_rows``) may be passed when the caller has already counted rows per key.
    """
    counts = key_counts if key_counts is not None else df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return (counts.where(F.col("_rows") > rows_per_task)
            .select(*keys, F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int").alias(_BUCKETS)))


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                rows_per_task: int = DEFAULT_ROWS_PER_TASK, small_keys: list[str] | None = None,
                key_counts: DataFrame | None = None) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``keys`` with hot keys of ``big`` spread over several tasks.

    ``small`` must hold few rows per key. ``how`` is ``inner``, ``left_semi`` or ``left`` (big kept).
    ``small_keys`` names the key columns on the small side when they differ; they are renamed.
    ``key_counts`` (keys plus ``_rows``, rows of ``big`` per key) saves a pass when already known.
    """
    if small_keys:
        for mine, theirs in zip(keys, small_keys):
            if mine != theirs:
                small = small.withColumnRenamed(theirs, mine)
    hot = F.broadcast(hot_keys(big, keys, rows_per_task, key_counts))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    big_salted = (big.join(hot, keys, "left")
                  .withColumn(_SALT, F.when(F.col(_BUCKETS).isNull(), F.lit(0))
                              .otherwise(F.pmod(row_hash, F.col(_BUCKETS))).cast("int"))
                  .drop(_BUCKETS))
    small_salted = (small.join(hot, keys, "left")
                    .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_BUCKETS), F.lit(1)) - 1)))
                    .drop(_BUCKETS))
    return big_salted.join(small_salted, keys + [_SALT], how).drop(_SALT)
