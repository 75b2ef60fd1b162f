"""How far operating thresholds could move by chance: a Poisson bootstrap over counts per score.

Drawing rows with replacement gives each row a Poisson(1) number of copies, so a score's positives and
negatives are drawn as one Poisson number each. Score ranges are drawn in parallel, twice with equal seeds:
first for their totals, then, knowing what lies above them, for the thresholds they hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelforge import settings
from labelforge.operators.evaluation import score_counts
from labelforge.operators.ordered import running_totals
from labelforge.session import default_parallelism, materialize

ROWS = 1024  # scores drawn at once


def _draws(scores: pd.DataFrame, draws: int, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Scores from the highest down, with their positives and negatives: as counted, then in each draw."""
    scores = scores.sort_values("score", ascending=False)
    rng = np.random.default_rng([seed, int(scores["range"].iloc[0])])
    for start in range(0, len(scores), ROWS):
        part = scores.iloc[start:start + ROWS]
        counted = [part[c].to_numpy()[:, None] for c in ("tp", "fp")]
        tp, fp = (np.hstack([n, rng.poisson(n, (len(part), draws))]) for n in counted)
        yield part["score"].to_numpy(), tp, fp


def threshold_ranges(spark: SparkSession, scored: DataFrame, targets=settings.PRECISION_TARGETS, draws: int = 2000,
                     low: float = 0.05, high: float = 0.95, seed: int = settings.SEED) -> DataFrame:
    """Per precision target: ``target``, its ``threshold`` over rows (score, target), and ``lower`` and ``upper``.

    A threshold is the smallest score, not below the lowest positive one, from which on more than the target's share of
    rows is positive. ``lower`` and ``upper`` are its ``low`` and ``high`` points when as many rows are drawn with
    replacement. Null stands for no such score, which counts as higher than all.
    """
    n_ranges = default_parallelism(spark)
    ranked = running_totals(score_counts(scored), F.col("score"), {"one": F.lit(1)}, descending=True)
    number = F.floor((F.col("cum_one") - 1) * n_ranges / F.col("total_one")).cast("int")
    counts = materialize(ranked.select("score", "tp", "fp", number.alias("range")), "score-ranges")

    def totals(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tp, fp = (sum(x) for x in zip(*((t.sum(axis=0), f.sum(axis=0)) for _, t, f in _draws(rows, draws, seed))))
        return pd.DataFrame({"range": [key[0]], "tp": [tp], "fp": [fp]})

    sums = {r["range"]: (np.array(r["tp"]), np.array(r["fp"])) for r in counts.groupBy("range").applyInPandas(
        totals, "range int, tp array<long>, fp array<long>").collect()}  # n_ranges rows of 2 x draws numbers
    above, so_far = {}, (np.zeros(draws + 1, dtype=np.int64),) * 2
    for r in sorted(sums):
        above[r] = so_far
        so_far = so_far[0] + sums[r][0], so_far[1] + sums[r][1]
    shared = spark.sparkContext.broadcast((above, so_far[0]))

    def smallest(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        higher, positives = shared.value
        tp_above, fp_above = higher[key[0]]
        found = np.full((len(targets), draws + 1), np.nan)
        for score, tp, fp in _draws(rows, draws, seed):
            tps, fps = tp_above + tp.cumsum(axis=0), fp_above + fp.cumsum(axis=0)
            allowed = (tp + fp > 0) & (tps - tp < positives)
            for i, target in enumerate(targets):
                right = allowed & (tps > target * (tps + fps))
                last = len(score) - 1 - right[::-1].argmax(axis=0)
                found[i] = np.where(right.any(axis=0), score[last], found[i])
            tp_above, fp_above = tps[-1], fps[-1]
        i, draw = np.nonzero(~np.isnan(found))
        return pd.DataFrame({"target": np.asarray(targets, dtype=float)[i], "draw": draw, "threshold": found[i, draw]})

    found = counts.groupBy("range").applyInPandas(smallest, "target double, draw int, threshold double").groupBy(
        "target", "draw").agg(F.min("threshold").alias("threshold"))
    is_draw = F.col("draw") > 0
    points = F.sort_array(F.collect_list(F.when(is_draw, F.col("threshold"))))  # one per draw at most
    summary = found.groupBy("target").agg(F.min(F.when(~is_draw, F.col("threshold"))).alias("threshold"),
                                          points.alias("points"))
    wanted = spark.createDataFrame([(float(t),) for t in targets], "target double")
    lower, upper = (F.get("points", F.lit(int(np.ceil(share * draws)) - 1)) for share in (low, high))
    return wanted.join(summary, "target", "left").select("target", "threshold", lower.alias("lower"), upper.alias("upper"))
