"""Out-of-fold scores: every example is scored by a classifier that never saw it.

A test split holds a tenth of the positives, too few to choose operating thresholds from. Here all
examples serve: they are dealt into folds, and each fold is scored by a classifier fitted on the others,
vocabulary and class weights included. Settings are fixed beforehand, so no fold's rows choose them.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelforge import settings
from labelforge.functions.text import tokens
from labelforge.operators import evaluation as ev
from labelforge.operators import features as fe
from labelforge.operators import model as mdl
from labelforge.operators import sampling as smp
from labelforge.session import materialize
from labelforge.sources.reports import write_thresholds

PARALLEL_FITS = 4


def with_folds(examples: DataFrame, folds: int = settings.FOLDS, seed: int = settings.SEED) -> DataFrame:
    """Add ``fold``, 1 to ``folds``: dealt in seeded hash order of the ids, so sizes differ by one at most."""
    return smp.ranked(examples, "id", seed).withColumn(
        "fold", ((F.col("rank") - 1) % folds + 1).cast("int")).drop("rank", "total_one")


def fold_token_counts(examples: DataFrame, folds: int) -> DataFrame:
    """How often each token stands in each fold: ``token`` and the array ``n``, from one pass over the texts."""
    words = examples.select("fold", F.explode(tokens("question_text", settings.MISSING_TEXT)).alias("token"))
    return words.groupBy("token").agg(F.array(*[F.count_if(F.col("fold") == f) for f in range(1, folds + 1)]).alias("n"))


def vocabulary_without(counts: DataFrame, fold: int, max_features: int) -> list[str]:
    """The most frequent tokens of all folds but one, at most ``max_features - 1``."""
    others = F.aggregate("n", F.lit(0).cast("bigint"), lambda total, n: total + n) - F.col("n")[fold - 1]
    top = counts.select("token", others.alias("freq")).where("freq > 0").orderBy(F.col("freq").desc(), "token")
    return [r["token"] for r in top.limit(max_features - 1).collect()]


def out_of_fold_scores(spark: SparkSession, examples: DataFrame, folds: int = settings.FOLDS, seed: int = settings.SEED,
                       max_features: int = settings.MAX_FEATURES, max_iter: int = 60) -> DataFrame:
    """Score examples (id, question_text, target): returns ``id``, ``fold``, ``target`` and ``score``.

    Ids must be unique. Positives weigh as much as negatives in each fit, as if they had been drawn until both are
    equal in number. A fold without rows is left out, and one whose other folds hold a single class gets that class.
    """
    # Sorted, so that sums over the rows don't depend on the order in which they came.
    dealt = materialize(with_folds(examples.select("id", "question_text", "target"), folds, seed).repartitionByRange("id")
                        .sortWithinPartitions("id"), "folds")
    counts = materialize(fold_token_counts(dealt, folds), "fold-tokens")
    sizes = {(r["fold"], r["target"]): r["n"] for r in dealt.groupBy("fold", "target").agg(
        F.count(F.lit(1)).alias("n")).collect()}

    def score_fold(fold: int) -> DataFrame:
        negatives, positives = (sum(n for (f, t), n in sizes.items() if f != fold and t == target) for target in (0, 1))
        own = dealt.where(F.col("fold") == fold)
        if not negatives or not positives:
            return own.select("id", "fold", "target", F.lit(float(positives > 0)).alias("score"))
        words = vocabulary_without(counts, fold, max_features)
        encoder = fe.token_count_model(words, "_tokens", "features")

        def encoded(rows: DataFrame) -> DataFrame:
            return encoder.transform(rows.withColumn("_tokens", tokens("question_text", settings.MISSING_TEXT))).select(
                "id", "fold", "target", "features")

        weight = F.when(F.col("target") == 1, negatives / positives).otherwise(1.0)
        model = mdl.fit_logistic(encoded(dealt.where(F.col("fold") != fold)).withColumn("_weight", weight),
                                 max_iter=max_iter, weight="_weight")
        return mdl.score(model, encoded(own), keep=("id", "fold", "target"))

    present = sorted({fold for fold, _ in sizes})
    with ThreadPool(PARALLEL_FITS) as pool:  # a small fit leaves most of a cluster idle
        parts = pool.map(inheritable_thread_target(spark)(score_fold), present)
    scored = spark.createDataFrame([], "id bigint, fold int, target int, score double")
    for part in parts:
        scored = scored.unionByName(part)
    return scored


def cross_validate(spark: SparkSession, examples: DataFrame, out: str, folds: int = settings.FOLDS,
                   seed: int = settings.SEED, targets=settings.PRECISION_TARGETS) -> DataFrame:
    """Write the scores of all examples and their precision thresholds under ``out``, a new folder; returns the scores."""
    out_of_fold_scores(spark, examples, folds, seed).write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    write_thresholds(ev.thresholds_for_precision(spark, ev.pr_curve(scores), targets), f"{out}/thresholds")
    return scores


def suspect_labels(spark: SparkSession, examples: DataFrame, seed: int = settings.SEED) -> DataFrame:
    """How likely each example's target is wrong, by a classifier that wasn't fitted on it: id, target, suspicion."""
    wrong = F.when(F.col("target") == 1, 1 - F.col("score")).otherwise(F.col("score"))
    return materialize(out_of_fold_scores(spark, examples, seed=seed), "scores").select(
        "id", "target", wrong.alias("suspicion"))
