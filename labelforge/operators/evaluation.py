"""Evaluation of scored examples ``(id, target, score)``: precision-recall curve, best F1,
operating thresholds, score histogram, confusion matrix, ROC AUC and log loss.

Curves are built from counts per distinct score (a map-side combined aggregate) and running
totals in score order (``ordered.running_totals``), never from a sort of all rows in one task.
Bounded-cost variants (``pr_curve_grid``, ``roc_auc_binned``) aggregate into a fixed number of
bins in one pass.

Conventions: the curve predicts positive for ``score >= threshold``; decisions predict positive for
``score > threshold`` (``inclusive=True`` switches them to ``>=``).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labelforge import settings
from labelforge.operators.ordered import DEFAULT_BUCKETS, running_totals

EPSILON = 1e-7


def score_counts(scored: DataFrame, score: str = "score", target: str = "target") -> DataFrame:
    """Positives and negatives per distinct score."""
    return (scored.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("score"))
            .agg(F.count_if(F.col(target) == 1).alias("tp"), F.count_if(F.col(target) == 0).alias("fp")))


def f1_expr(precision="precision", recall="recall"):
    p, r = F.col(precision), F.col(recall)
    return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def pr_curve(scored: DataFrame, score: str = "score", target: str = "target",
             n_buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Precision, recall and F1 at each distinct score, from the highest down to the lowest
    positive score, where recall first reaches 1. Empty when there are no positives."""
    counts = score_counts(scored, score, target)
    cum = running_totals(counts, F.col("score"), {"tp": F.col("tp"), "fp": F.col("fp")}, descending=True,
                         n_buckets=n_buckets)
    # Positives above this score are fewer than all positives: the row is at or above the lowest positive.
    curve = cum.where(F.col("cum_tp") - F.col("tp") < F.col("total_tp"))
    return curve.select(
        F.col("score").alias("threshold"),
        (F.col("cum_tp") / (F.col("cum_tp") + F.col("cum_fp"))).alias("precision"),
        (F.col("cum_tp") / F.col("total_tp")).alias("recall"),
    ).withColumn("f1", f1_expr())


def best_f1(curve: DataFrame) -> DataFrame:
    """The largest F1 and the lowest threshold reaching it, with its precision and recall."""
    return (curve.orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1)
            .select(F.col("f1").alias("best_f1"), "threshold", "precision", "recall"))


def thresholds_for_precision(spark: SparkSession, curve: DataFrame, targets=settings.PRECISION_TARGETS) -> DataFrame:
    """For each target, the smallest curve threshold with precision strictly above it (null if none).

    All points are searched, since precision need not rise with the threshold. One aggregate pass.
    """
    targets = [float(t) for t in targets]
    mins = curve.agg(*[F.min(F.when(F.col("precision") > F.lit(t), F.col("threshold"))).alias(f"t{i}")
                       for i, t in enumerate(targets)])
    pairs = F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"t{i}").alias("threshold"))
                      for i, t in enumerate(targets)])
    return mins.select(F.inline(pairs))


def score_histogram(spark: SparkSession, scored: DataFrame, bins: int = 20, score: str = "score",
                    target: str = "target") -> DataFrame:
    """Rows per (target, bin) over ``bins`` equal bins of [0, 1]; 1.0 falls in the last bin; empty bins kept."""
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = (scored.where(F.col(score).isNotNull())
              .groupBy(F.col(target).cast("int").alias("target"), b.alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    grid = spark.createDataFrame([(t, i) for t in (0, 1) for i in range(bins)], "target int, bin int")
    return (F.broadcast(grid).join(counts, ["target", "bin"], "left")
            .select("target", "bin", (F.col("bin") / F.lit(float(bins))).alias("lower"),
                    ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def with_decision(scored: DataFrame, threshold: float = settings.DECISION_THRESHOLD, inclusive: bool = False,
                  score: str = "score") -> DataFrame:
    """Adds ``predicted``: 1 when the score is above the threshold (or equal, if inclusive); null stays null."""
    s = F.col(score)
    above = (s >= F.lit(threshold)) if inclusive else (s > F.lit(threshold))
    return scored.withColumn("predicted", above.cast("int"))


def confusion(scored: DataFrame, threshold: float = settings.DECISION_THRESHOLD, inclusive: bool = False,
              target: str = "target") -> DataFrame:
    """TN, FP, FN and TP at the threshold, all four always present."""
    d = with_decision(scored, threshold, inclusive)
    t, p = F.col(target), F.col("predicted")
    return d.agg(F.count_if((t == 0) & (p == 0)).alias("tn"), F.count_if((t == 0) & (p == 1)).alias("fp"),
                 F.count_if((t == 1) & (p == 0)).alias("fn"), F.count_if((t == 1) & (p == 1)).alias("tp"))


def with_scores(examples: DataFrame, scores: DataFrame, key: str = "id") -> DataFrame:
    """Examples with their scores attached by key (never by position)."""
    return examples.join(scores.select(key, "score"), key)


def misclassified(examples: DataFrame, scores: DataFrame, threshold: float = settings.DECISION_THRESHOLD,
                  key: str = "id", text: str = "question_text") -> DataFrame:
    """False negatives and false positives with their text; scores are attached by key, never by position."""
    d = with_decision(with_scores(examples, scores, key), threshold)
    kind = (F.when((F.col("target") == 1) & (F.col("predicted") == 0), F.lit("false_negative"))
            .when((F.col("target") == 0) & (F.col("predicted") == 1), F.lit("false_positive")))
    return d.select(key, kind.alias("kind"), "score", text).where(F.col("kind").isNotNull())


def log_loss(scored: DataFrame, score: str = "score", target: str = "target", eps: float = EPSILON) -> DataFrame:
    """Rows and mean binary cross-entropy of clipped scores."""
    p = F.least(F.greatest(F.col(score).cast("double"), F.lit(eps)), F.lit(1 - eps))
    t = F.col(target).cast("double")
    loss = -(t * F.log(p) + (1 - t) * F.log(1 - p))
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"))


def roc_auc(scored: DataFrame, score: str = "score", target: str = "target",
            n_buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Exact ROC AUC: share of (positive, negative) pairs ranked correctly, ties counting half."""
    counts = score_counts(scored, score, target)
    cum = running_totals(counts, F.col("score"), {"fp": F.col("fp")}, descending=False, n_buckets=n_buckets,
                         inclusive=False)
    return cum.agg(
        F.coalesce(F.sum("tp"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("fp"), F.lit(0)).cast("bigint").alias("negatives"),
        F.sum(F.col("tp").cast("double") * F.col("cum_fp") + 0.5 * F.col("tp").cast("double") * F.col("fp"))
        .alias("wins"),
    ).select("positives", "negatives", _auc_expr())


def _auc_expr():
    return F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                  F.coalesce(F.col("wins"), F.lit(0.0)) / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc")


def _grid_counts(scored: DataFrame, splits: list[float], score: str, target: str) -> DataFrame:
    bucketed = Bucketizer(splits=splits, inputCol="_s", outputCol="_b", handleInvalid="skip").transform(
        scored.where(F.col(score).isNotNull()).select(F.col(score).cast("double").alias("_s"),
                                                      F.col(target).alias("_t")))
    return bucketed.groupBy(F.col("_b").cast("int").alias("bin")).agg(
        F.count_if(F.col("_t") == 1).alias("tp"), F.count_if(F.col("_t") == 0).alias("fp"))


def pr_curve_grid(spark: SparkSession, scored: DataFrame, steps: int = 100, score: str = "score",
                  target: str = "target") -> DataFrame:
    """Precision and recall at thresholds k / steps, k = 0..steps, from one pass into steps + 2 bins.

    Bin i holds scores in [splits[i], splits[i + 1]); a score is counted at threshold k / steps exactly
    when it is >= that threshold, so the grid values are exact.
    """
    grid = [k / steps for k in range(steps + 1)]
    splits = [float("-inf")] + grid + [float("inf")]
    counts = _grid_counts(scored, splits, score, target)
    thresholds = spark.createDataFrame([(k + 1, t) for k, t in enumerate(grid)], "first_bin int, threshold double")
    above = Window.orderBy(F.col("first_bin").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bin = F.broadcast(thresholds).join(counts, F.col("bin") == F.col("first_bin"), "left").select(
        "first_bin", "threshold", F.coalesce(F.col("tp"), F.lit(0)).alias("tp"),
        F.coalesce(F.col("fp"), F.lit(0)).alias("fp"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cum = per_bin.select("threshold", F.sum("tp").over(above).alias("ctp"), F.sum("fp").over(above).alias("cfp"),
                         F.sum("tp").over(everything).alias("total_tp"))
    return cum.select(
        "threshold",
        F.when(F.col("ctp") + F.col("cfp") > 0, F.col("ctp") / (F.col("ctp") + F.col("cfp"))).alias("precision"),
        F.when(F.col("total_tp") > 0, F.col("ctp") / F.col("total_tp")).alias("recall"))


def roc_auc_binned(scored: DataFrame, bins: int = 1000, score: str = "score", target: str = "target") -> DataFrame:
    """ROC AUC from counts over equal-width score bins of [0, 1], ties inside a bin counting half.

    One pass and ``bins`` groups; the error is at most the share of pairs falling in the same bin.
    """
    splits = [float("-inf")] + [i / bins for i in range(1, bins)] + [float("inf")]
    counts = _grid_counts(scored, splits, score, target)
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    wins = counts.select("tp", "fp", (F.col("tp").cast("double") * F.coalesce(F.sum("fp").over(below), F.lit(0))
                                      + 0.5 * F.col("tp").cast("double") * F.col("fp")).alias("w"))
    return wins.agg(F.coalesce(F.sum("tp"), F.lit(0)).cast("bigint").alias("positives"),
                    F.coalesce(F.sum("fp"), F.lit(0)).cast("bigint").alias("negatives"),
                    F.sum("w").alias("wins")).select("positives", "negatives", _auc_expr())
