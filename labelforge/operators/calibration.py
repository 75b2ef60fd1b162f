"""Scores turned into probabilities that hold true, by isotonic regression on settled questions."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_scores(scores: DataFrame) -> DataFrame:
    """The distinct rows with a finite score: ``question_id``, ``build_number``, ``score``."""
    finite = F.col("score").isNotNull() & ~F.isnan("score") & (F.abs("score") < F.lit(float("inf")))
    return scores.where(finite).select("question_id", "build_number", "score").distinct()


def with_target(scores: DataFrame, positive_ids: DataFrame) -> DataFrame:
    """Add ``target``: 1 for questions that ``positive_ids`` (question_id) lists, else 0."""
    listed = positive_ids.select("question_id", F.lit(1).alias("target")).distinct()
    return scores.join(listed, "question_id", "left").fillna(0, ["target"])


def calibrate(rows: DataFrame, settled: Column) -> DataFrame:
    """Add ``probability`` to rows with ``build_number``, ``score`` and ``target``, each build on its own.

    The non-decreasing function of the score that fits the ``settled`` rows' targets best (least squares, by pooling
    adjacent violators); straight lines join neighbouring settled scores and the ends continue level. Null for builds
    without settled rows. Equal scores are counted together before the fit, which runs once per model version.
    """
    counts = rows.where(settled).groupBy("build_number", "score").agg(
        F.avg("target").alias("rate"), F.count(F.lit(1)).cast("double").alias("n")).persist()
    fitted = [r["build_number"] for r in counts.select("build_number").distinct().orderBy("build_number").collect()]
    out = rows.where(~F.col("build_number").isin(fitted)).withColumn("probability", F.lit(None).cast("double"))
    for build in fitted:
        regression = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="n", predictionCol="probability")
        model = regression.fit(counts.where(F.col("build_number") == build))
        out = out.unionByName(model.transform(rows.where(F.col("build_number") == build)))
    counts.unpersist()
    return out
