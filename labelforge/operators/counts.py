"""Row counts behind the export logs and gates, and the reason rows that point at missing questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def question_copies(questions: DataFrame) -> DataFrame:
    """Rows per question id (loaded copies)."""
    return questions.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))


def reason_row_counts(reasons: DataFrame, questions: DataFrame) -> DataFrame:
    """Per reason (null is its own group): rows, distinct questions, distinct questions found in
    ``questions``, and the rows a positive build for that reason would give (0 for null)."""
    # Only questions named by some reason row are counted, so the grouping shuffles just those rows.
    named = reasons.select(F.col("question_id").alias("id")).distinct()
    copies = question_copies(questions.join(named, "id", "left_semi")).withColumnRenamed("id", "question_id")
    joined = reasons.select("question_id", "reason").join(copies, "question_id", "left")
    return joined.groupBy("reason").agg(
        F.count(F.lit(1)).alias("reason_rows"),
        F.countDistinct("question_id").alias("distinct_questions"),
        F.countDistinct(F.when(F.col("copies").isNotNull(), F.col("question_id"))).alias("found_questions"),
        F.when(F.col("reason").isNull(), F.lit(0)).otherwise(F.coalesce(F.sum("copies"), F.lit(0)))
        .cast("bigint").alias("joined_rows"),
    )


def reason_orphans(reasons: DataFrame, questions: DataFrame) -> DataFrame:
    """Reason rows whose question id matches no question, grouped by (question_id, reason)."""
    known = questions.select(F.col("id").alias("question_id"))
    return (reasons.select("question_id", "reason").join(known, "question_id", "left_anti")
            .groupBy("question_id", "reason").agg(F.count(F.lit(1)).alias("rows")))


def reason_questions_approx(reasons: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct questions per non-null reason (HyperLogLog++, bounded memory)."""
    return (reasons.where(F.col("reason").isNotNull()).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("reason_rows"),
                 F.approx_count_distinct("question_id", relative_error).alias("approx_questions")))


def row_counts(df: DataFrame, by=()) -> DataFrame:
    """Row counts, overall or per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))
