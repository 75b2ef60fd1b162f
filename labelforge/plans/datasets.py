"""Labelled dataset builds: positives per deletion reason, negatives from moderation and answers,
and the training table that joins both classes.

Every build first reduces its inputs to sets of question ids, which are narrow and cheap to
shuffle, and touches the wide question rows (titles and bodies) once, at the end. Text is
cleaned after the selective joins, so only the kept rows pay for it.

Duplicate questions: rows of ``questions`` that share an id are identical copies, so deduplicating
dataset rows by question id gives the same rows as deduplicating the whole tuple, while hashing
only the id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelforge import settings
from labelforge.functions.text import clean_text, label
from labelforge.operators import selection as sel

DATASET_COLUMNS = ["question_id", "label", "decoded_title", "decoded_body"]


def labelled_rows(questions: DataFrame, label_col, carry=()) -> DataFrame:
    """Questions as dataset rows: id, label, cleaned title and cleaned body (plus carried columns)."""
    return questions.select(
        F.col("id").alias("question_id"),
        label_col.alias("label"),
        clean_text("title").alias("decoded_title"),
        clean_text("body").alias("decoded_body"),
        *carry,
    )


def positive_dataset(questions: DataFrame, reasons: DataFrame, reason: str = settings.CONTACT_REQUEST) -> DataFrame:
    """Questions deleted for one reason. Each reason row times each matching question row gives a row."""
    joined = sel.fetch_by_ids(questions.select("id", "title", "body"), sel.ids_for_reason(reasons, reason))
    return labelled_rows(joined, label(reason))


def positive_datasets_all(questions: DataFrame, reasons: DataFrame) -> DataFrame:
    """Positives for every non-null reason in one scan of the questions, labelled with their reason."""
    rows = (reasons.where(F.col("reason").isNotNull())
            .select(F.col("question_id").alias("id"), "reason")
            .join(questions.select("id", "title", "body"), "id"))
    return labelled_rows(rows, label(F.col("reason")))


def approved_negatives(questions: DataFrame, premoderation: DataFrame,
                       status: str = settings.APPROVED_STATUS) -> DataFrame:
    """Live questions with an exact ``Approved`` moderation row; rows on both sides multiply."""
    joined = sel.fetch_by_ids(sel.live(questions).select("id", "title", "body"), sel.approved_ids(premoderation, status))
    return labelled_rows(joined, label(settings.NEGATIVE_LABEL))


def answered_question_ids(answers: DataFrame, ratings: DataFrame, question_tags: DataFrame, tags: DataFrame,
                          minimum: float = settings.MIN_RATING, stop_ids=settings.STOP_TAG_IDS) -> DataFrame:
    """Distinct ids with a good rating of a live answer and at least one allowed tag.

    The recency and liveness of the question itself are checked where the question rows are read.
    """
    rated = sel.rated_question_ids(answers, ratings, minimum)
    tagged = sel.tagged_question_ids(question_tags, tags, stop_ids)
    return rated.join(tagged, "question_id", "left_semi")


def answered_negatives(questions: DataFrame, answers: DataFrame, ratings: DataFrame, question_tags: DataFrame,
                       tags: DataFrame, cutoff: datetime = settings.RECENT_CUTOFF,
                       minimum: float = settings.MIN_RATING, stop_ids=settings.STOP_TAG_IDS) -> DataFrame:
    """Live recent questions with a good rating of a live answer and an allowed tag, once each."""
    ids = answered_question_ids(answers, ratings, question_tags, tags, minimum, stop_ids).withColumnRenamed(
        "question_id", "id")
    rows = sel.created_since(sel.live(questions), cutoff).select("id", "title", "body")
    joined = rows.join(ids, "id", "left_semi").dropDuplicates(["id"])
    return labelled_rows(joined, label(settings.NEGATIVE_LABEL))


def merge_datasets(*datasets: DataFrame) -> DataFrame:
    """Distinct rows of several labelled datasets, matched by column name."""
    first, *rest = [d.select(*DATASET_COLUMNS) for d in datasets]
    for d in rest:
        first = first.unionByName(d)
    return first.distinct()


def negative_candidates(premoderation: DataFrame, answers: DataFrame, ratings: DataFrame, question_tags: DataFrame,
                        tags: DataFrame, status: str = settings.APPROVED_STATUS, minimum: float = settings.MIN_RATING,
                        stop_ids=settings.STOP_TAG_IDS) -> DataFrame:
    """One row per question id that may be a negative: ``approved`` and/or ``answered`` flags."""
    approved = sel.approved_ids(premoderation, status).select(
        "question_id", F.lit(True).alias("approved"), F.lit(False).alias("answered"))
    answered = answered_question_ids(answers, ratings, question_tags, tags, minimum, stop_ids).select(
        "question_id", F.lit(False).alias("approved"), F.lit(True).alias("answered"))
    return (approved.unionByName(answered).groupBy("question_id")
            .agg(F.max("approved").alias("approved"), F.max("answered").alias("answered")))


def may_be_negative(cutoff: datetime = settings.RECENT_CUTOFF):
    """Condition on a question row joined to its candidate flags: approved, or answered and recent."""
    return (F.coalesce(F.col("approved"), F.lit(False))
            | (F.coalesce(F.col("answered"), F.lit(False)) & (F.col("created_at") >= F.lit(cutoff))))


def is_negative(cutoff: datetime = settings.RECENT_CUTOFF):
    """Condition on a question row joined to its candidate flags: live, and approved or answered and recent."""
    return (F.col("is_deleted") == 0) & may_be_negative(cutoff)


def negative_dataset(questions: DataFrame, premoderation: DataFrame, answers: DataFrame, ratings: DataFrame,
                     question_tags: DataFrame, tags: DataFrame, cutoff: datetime = settings.RECENT_CUTOFF,
                     status: str = settings.APPROVED_STATUS, minimum: float = settings.MIN_RATING,
                     stop_ids=settings.STOP_TAG_IDS) -> DataFrame:
    """Distinct union of approved and answered negatives, in one pass over the question rows."""
    candidates = negative_candidates(premoderation, answers, ratings, question_tags, tags, status, minimum,
                                     stop_ids).withColumnRenamed("question_id", "id")
    rows = (questions.select("id", "title", "body", "created_at", "is_deleted")
            .join(candidates, "id")
            .where(is_negative(cutoff))
            .dropDuplicates(["id"]))
    return labelled_rows(rows, label(settings.NEGATIVE_LABEL))


def training_table(questions: DataFrame, reasons: DataFrame, premoderation: DataFrame, answers: DataFrame,
                   ratings: DataFrame, question_tags: DataFrame, tags: DataFrame,
                   reason: str = settings.CONTACT_REQUEST, cutoff: datetime = settings.RECENT_CUTOFF,
                   status: str = settings.APPROVED_STATUS, minimum: float = settings.MIN_RATING,
                   stop_ids=settings.STOP_TAG_IDS) -> DataFrame:
    """One (id, question_text, target) row per question in the positives or the negative dataset.

    question_text is the cleaned title, one space and the cleaned body; a positive wins a conflict.
    """
    positives = sel.ids_for_reason(reasons, reason).select(
        "question_id", F.lit(True).alias("positive"), F.lit(False).alias("approved"), F.lit(False).alias("answered"))
    negatives = negative_candidates(premoderation, answers, ratings, question_tags, tags, status, minimum,
                                    stop_ids).select("question_id", F.lit(False).alias("positive"), "approved",
                                                     "answered")
    flags = (positives.unionByName(negatives).groupBy("question_id")
             .agg(F.max("positive").alias("positive"), F.max("approved").alias("approved"),
                  F.max("answered").alias("answered"))
             .withColumnRenamed("question_id", "id"))
    rows = (questions.select("id", "title", "body", "created_at", "is_deleted")
            .join(flags, "id")
            .where(F.col("positive") | is_negative(cutoff))
            .dropDuplicates(["id"]))
    return rows.select(
        "id",
        F.concat(clean_text("title"), F.lit(" "), clean_text("body")).alias("question_text"),
        F.col("positive").cast("int").alias("target"),
    )


def labelled_questions(questions: DataFrame, reasons: DataFrame, premoderation: DataFrame, answers: DataFrame,
                       ratings: DataFrame, question_tags: DataFrame, tags: DataFrame,
                       cutoff: datetime = settings.RECENT_CUTOFF, status: str = settings.APPROVED_STATUS,
                       minimum: float = settings.MIN_RATING, stop_ids=settings.STOP_TAG_IDS) -> DataFrame:
    """One (id, question_text, labels) row per question that any dataset holds.

    ``labels`` lists the question's deletion reasons as labels, each once and sorted, or only the legit label for a
    negative without reasons.
    """
    named = reasons.where(F.col("reason").isNotNull()).groupBy("question_id").agg(
        F.sort_array(F.collect_set(label(F.col("reason")))).alias("labels"))
    candidates = negative_candidates(premoderation, answers, ratings, question_tags, tags, status, minimum, stop_ids)
    flags = named.join(candidates, "question_id", "full_outer").withColumnRenamed("question_id", "id")
    rows = (questions.select("id", "title", "body", "created_at", "is_deleted")
            .join(flags, "id")
            .where(F.col("labels").isNotNull() | is_negative(cutoff))
            .dropDuplicates(["id"]))
    return rows.select(
        "id", F.concat(clean_text("title"), F.lit(" "), clean_text("body")).alias("question_text"),
        F.coalesce("labels", F.array(label(settings.NEGATIVE_LABEL))).alias("labels"))


def label_conflicts(questions: DataFrame, reasons: DataFrame, premoderation: DataFrame, answers: DataFrame,
                    ratings: DataFrame, question_tags: DataFrame, tags: DataFrame,
                    reason: str = settings.CONTACT_REQUEST, cutoff: datetime = settings.RECENT_CUTOFF,
                    status: str = settings.APPROVED_STATUS, minimum: float = settings.MIN_RATING,
                    stop_ids=settings.STOP_TAG_IDS) -> DataFrame:
    """Questions listed both as positives and as negatives, with each side's row count.

    Counted on ids alone: positive rows are reason rows times question copies; negative rows are
    approved rows times live copies, plus one when the question is an answered negative.
    """
    pos = sel.ids_for_reason(reasons, reason).groupBy("question_id").agg(F.count(F.lit(1)).alias("reason_rows"))
    # Only positive ids can conflict, so only their question rows are grouped.
    positive_questions = questions.join(pos.select(F.col("question_id").alias("id")), "id", "left_semi")
    copies = positive_questions.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("is_deleted") == 0).alias("live_copies"),
        F.max(F.when((F.col("is_deleted") == 0) & (F.col("created_at") >= F.lit(cutoff)), 1).otherwise(0))
        .alias("live_recent"))
    appr = sel.approved_ids(premoderation, status).groupBy("question_id").agg(
        F.count(F.lit(1)).alias("approved_rows"))
    answered = answered_question_ids(answers, ratings, question_tags, tags, minimum, stop_ids).withColumn(
        "answered", F.lit(1))
    joined = (pos.join(copies.withColumnRenamed("id", "question_id"), "question_id")
              .join(appr, "question_id", "left")
              .join(answered, "question_id", "left"))
    positive_rows = F.col("reason_rows") * F.col("copies")
    negative_rows = (F.coalesce(F.col("approved_rows"), F.lit(0)) * F.col("live_copies")
                     + F.when(F.col("answered").isNotNull() & (F.col("live_recent") == 1), 1).otherwise(0))
    return (joined.select("question_id", positive_rows.cast("bigint").alias("positive_rows"),
                          negative_rows.cast("bigint").alias("negative_rows"))
            .where((F.col("positive_rows") > 0) & (F.col("negative_rows") > 0)))
