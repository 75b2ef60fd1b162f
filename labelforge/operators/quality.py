"""Data-quality reports on the warehouse inputs of the dataset jobs.

* ``reason_spellings`` - deletion reasons that differ only in case or surrounding spaces. Reasons
  are compared byte for byte when datasets are built, so each spelling becomes its own dataset.
* ``moderation_conflicts`` - questions with an exact ``Approved`` decision and another decision
  for the same question; approved negatives whose moderation was contradicted.
* ``answers_before_question`` - answers dated before the question they answer (clock skew, late
  loads), which distort any answer-timing rule.
* ``tag_label_rates`` - the positive share of training questions per allowed tag; a tag that almost
  only carries one class can leak the label into a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labelforge import settings
from labelforge.operators.skew import DEFAULT_ROWS_PER_TASK, salted_join


def normalized_name(c) -> F.Column:
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def reason_spellings(reasons: DataFrame) -> DataFrame:
    """Per spelling of a reason that shares its normalized name with another spelling: rows and questions."""
    per_spelling = (reasons.where(F.col("reason").isNotNull()).groupBy("reason")
                    .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("question_id").alias("questions")))
    same = Window.partitionBy("normalized")
    return (per_spelling.withColumn("normalized", normalized_name("reason"))
            .withColumn("spellings", F.count(F.lit(1)).over(same))
            .where(F.col("spellings") > 1)
            .select("normalized", F.col("reason").alias("spelling"), "rows", "questions",
                    F.col("spellings").cast("int").alias("spellings")))


def moderation_conflicts(premoderation: DataFrame, status: str = settings.APPROVED_STATUS) -> DataFrame:
    """Questions with an exact ``status`` row and at least one non-null row that normalizes to another status."""
    approved = F.col("resolve_status") == F.lit(status)
    other = F.col("resolve_status").isNotNull() & (normalized_name("resolve_status") != F.lit(status.lower()))
    per_question = premoderation.groupBy("question_id").agg(
        F.count_if(approved).alias("approved_rows"), F.count_if(other).alias("other_rows"),
        F.sort_array(F.collect_set(F.when(other, F.col("resolve_status")))).alias("other_statuses"))
    return per_question.where((F.col("approved_rows") > 0) & (F.col("other_rows") > 0))


def answers_before_question(answers: DataFrame, questions: DataFrame,
                            rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Answers created before their question, with the lag in seconds.

    A few questions hold a large share of all answers, so the answer side is salted on hot question ids.
    Question copies are identical, so each question contributes one creation time.
    """
    question_times = (questions.where(F.col("created_at").isNotNull())
                      .groupBy(F.col("id").alias("question_id"))
                      .agg(F.min("created_at").alias("question_created_at")))
    dated = answers.where(F.col("created_at").isNotNull() & F.col("question_id").isNotNull()).select(
        F.col("id").alias("answer_id"), "question_id", F.col("created_at").alias("answer_created_at"))
    joined = salted_join(dated, question_times, ["question_id"], "inner", rows_per_task)
    lag = (F.unix_micros("question_created_at") - F.unix_micros("answer_created_at")) / F.lit(1_000_000.0)
    return (joined.where(F.col("answer_created_at") < F.col("question_created_at"))
            .select("answer_id", "question_id", "answer_created_at", "question_created_at",
                    lag.alias("lag_seconds")))


def tag_label_rates(examples: DataFrame, tag_names: DataFrame) -> DataFrame:
    """Per allowed tag: training questions carrying it, how many are positive, and the share.

    Tags are reduced to distinct (question, tag) pairs first, so repeated bridge rows count once and
    a heavily used tag arrives at its group pre-aggregated.
    """
    pairs = tag_names.select(F.col("question_id").alias("id"), "normalized_tag").distinct()
    joined = pairs.join(examples.select("id", "target"), "id")
    return (joined.groupBy("normalized_tag")
            .agg(F.count(F.lit(1)).alias("questions"), F.sum("target").cast("bigint").alias("positives"))
            .withColumn("positive_rate", F.col("positives") / F.col("questions")))
