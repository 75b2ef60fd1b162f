"""Seeded, repeatable sampling with exact sizes: train/validation/test splits and rebalancing.

``randomSplit`` and ``sample`` give approximate sizes that change with partitioning. Here every row
gets a seeded hash of its key; rows are ranked by (hash, key) with ``ordered.running_totals`` and
cut at exact counts. The outcome depends only on the seed and the keys.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelforge import settings
from labelforge.operators.ordered import DEFAULT_BUCKETS, running_totals
from labelforge.operators.skew import DEFAULT_ROWS_PER_TASK, salted_join


def seeded_hash(seed: int, *cols) -> Column:
    """A 64-bit hash of the columns, seeded; equal inputs always give equal values."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def ceil_fraction(n: Column, fraction: float) -> Column:
    """ceil(fraction * n) in exact integer arithmetic (no floating-point rounding at multiples)."""
    f = Fraction(str(fraction)).limit_denominator(10**9)
    return F.floor((n * F.lit(f.numerator) + F.lit(f.denominator - 1)) / F.lit(f.denominator)).cast("bigint")


def ranked(df: DataFrame, key: str = "id", seed: int = settings.SEED, n_buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Adds ``rank`` (1..n in seeded hash order, ties by key) and ``total_one`` (n)."""
    out = running_totals(df, seeded_hash(seed, key), {"one": F.lit(1)}, tie_break=[F.col(key)], n_buckets=n_buckets)
    return out.withColumnRenamed("cum_one", "rank")


def split(df: DataFrame, key: str = "id", test: float = settings.TEST_FRACTION,
          validation: float = settings.VALIDATION_FRACTION, seed: int = settings.SEED,
          n_buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Adds ``split``: exactly ceil(test n) rows ``test``, ceil(validation m) of the remaining m
    ``validation``, the rest ``train``. Unstratified."""
    r = ranked(df, key, seed, n_buckets)
    n = F.col("total_one")
    n_test = ceil_fraction(n, test)
    n_val = ceil_fraction(n - n_test, validation)
    label = (F.when(F.col("rank") <= n_test, F.lit("test"))
             .when(F.col("rank") <= n_test + n_val, F.lit("validation"))
             .otherwise(F.lit("train")))
    return r.withColumn("split", label).drop("rank", "total_one")


def upsample_positives(spark: SparkSession, train: DataFrame, key: str = "id", target: str = "target",
                       seed: int = settings.SEED, n_buckets: int | None = DEFAULT_BUCKETS,
                       rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Every negative once (``draw`` 0) plus exactly as many positives as negatives, drawn with
    replacement (``draw`` 1..k). With no positives, only the negatives.

    Positives are numbered 1..p in seeded hash order; draw d takes positive 1 + hash(seed, d) mod p.
    The draws come from ``spark.range``, so they are generated in parallel; they are joined to the
    numbered positives with hot positives salted, since a few positives may receive most draws.
    """
    counts = train.agg(F.count_if(F.col(target) == 0).alias("k"), F.count_if(F.col(target) == 1).alias("p")).first()
    k, p = int(counts["k"]), int(counts["p"])
    negatives = train.where(F.col(target) == 0).withColumn("draw", F.lit(0).cast("bigint"))
    if k == 0 or p == 0:
        return negatives
    positives = ranked(train.where(F.col(target) == 1), key, seed, n_buckets).withColumnRenamed(
        "rank", "_pick").drop("total_one")
    draws = spark.range(1, k + 1).select(
        F.col("id").alias("draw"),
        (F.pmod(seeded_hash(seed, F.col("id")), F.lit(p)) + 1).alias("_pick"))
    drawn = salted_join(draws, positives, ["_pick"], "inner", rows_per_task).drop("_pick")
    return negatives.unionByName(drawn.select(*negatives.columns))
