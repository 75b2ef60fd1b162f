"""Shifts in text lengths between dataset versions, seen from small stored summaries.

A summary is a row count and a mergeable quantile sketch (KLL) of the lengths. Its size is set by the
sketch's parameter and not by the rows, so versions can be compared without reading them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelforge.functions.text import word_count

SKETCH_SIZE = 4000  # ranks are right within about 0.2 %
STEPS = 300


def length_summaries(snapshots: DataFrame, text: str = "decoded_body") -> DataFrame:
    """One row per dataset and build: ``rows`` and ``lengths``, the sketch of word counts (null text as 0)."""
    words = F.coalesce(word_count(text), F.lit(0)).cast("bigint")
    return snapshots.groupBy("dataset", "build_number").agg(
        F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_bigint(words, F.lit(SKETCH_SIZE)).alias("lengths"))


def _largest_gap(old: Column, new: Column) -> Column:
    """The largest difference between two sketches' shares of lengths up to any length.

    Each version stands for itself as ``STEPS`` lengths, each the middle of an equal part of its rows, so a share is
    off by half a part at most.
    """
    middles = F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)])

    def compared(quantiles: Column) -> Column:
        def share(of: str, length: Column) -> Column:
            return F.size(F.filter(quantiles[of], lambda q: q <= length)) / STEPS

        lengths = F.array_distinct(F.concat(quantiles["old"], quantiles["new"]))
        return F.array_max(F.transform(lengths, lambda w: F.abs(share("old", w) - share("new", w))))

    # Worked out once per pair of versions, as the only element of an array.
    pair = F.struct(F.kll_sketch_get_quantile_bigint(old, middles).alias("old"),
                    F.kll_sketch_get_quantile_bigint(new, middles).alias("new"))
    return F.when(old.isNotNull() & new.isNotNull(), F.transform(F.array(pair), compared)[0])


def length_drift(summaries: DataFrame, old: str, new: str) -> DataFrame:
    """Compare two builds by their summaries, per dataset and for all together (``dataset`` null).

    Returns row counts (0 when absent), medians and ``gap``, which are null without rows.
    """
    both = summaries.where(F.col("build_number").isin(old, new))
    whole = both.groupBy("build_number").agg(F.sum("rows").alias("rows"), F.kll_merge_agg_bigint("lengths").alias("lengths"))
    every = both.unionByName(whole.withColumn("dataset", F.lit(None).cast("string")))

    def of(build: str, column: str) -> Column:
        return F.first(F.when(F.col("build_number") == build, F.col(column)), ignorenulls=True)

    pairs = every.groupBy("dataset").agg(of(old, "rows").alias("old_rows"), of(new, "rows").alias("new_rows"),
                                         of(old, "lengths").alias("old"), of(new, "lengths").alias("new"))
    medians = [F.kll_sketch_get_quantile_bigint(c, F.lit(0.5)).alias(f"{c}_median") for c in ("old", "new")]
    return pairs.select("dataset", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("old_rows", "new_rows")],
                        *medians, _largest_gap(F.col("old"), F.col("new")).alias("gap"))
