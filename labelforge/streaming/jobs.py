"""Incremental dataset and scoring jobs.

* ``positive_stream`` - deletion reasons arrive as a stream and are joined to the static
  questions; the positive rows are appended exactly once.
* ``answered_negatives_stream`` - ratings arrive as a stream; a question joins the answered
  negatives the first time one of its ratings qualifies.
* ``score_stream`` - questions arrive as a stream and each live question is scored once with a
  saved bundle.

Each job's final output equals its batch counterpart however the input is split into
micro-batches, and a restart from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelforge import settings
from labelforge.functions.text import label
from labelforge.operators import selection as sel
from labelforge.plans import datasets as ds
from labelforge.plans import training as tr
from labelforge.session import materialize
from labelforge.sources.bundle import VECTOR_FEATURES, load_bundle
from labelforge.streaming.keyed import append_stream, merge_new_keys, read_merged

DATASET_SCHEMA = "question_id bigint, label string, decoded_title string, decoded_body string"
SCORE_SCHEMA = "id bigint, score double"


def positive_stream(reasons_stream: DataFrame, questions: DataFrame, out: str, checkpoint: str,
                    reason: str = settings.CONTACT_REQUEST, available_now: bool = True):
    """Append the positive rows of each arriving reason row (a stream-static inner join)."""
    rows = ds.positive_dataset(questions, reasons_stream, reason)
    return append_stream(rows, out, checkpoint, available_now)


def answered_negatives_stream(ratings_stream: DataFrame, questions: DataFrame, answers: DataFrame,
                              question_tags: DataFrame, tags: DataFrame, out: str, checkpoint: str,
                              cutoff: datetime = settings.RECENT_CUTOFF, minimum: float = settings.MIN_RATING,
                              stop_ids=settings.STOP_TAG_IDS, available_now: bool = True):
    """Merge questions into the answered negatives as their first qualifying rating arrives."""
    live_answers = sel.live(answers).select(F.col("id").alias("answer_id"))
    good = (sel.rated_at_least(ratings_stream, minimum).select("answer_id", "question_id")
            .join(live_answers, "answer_id").select("question_id"))
    # Every micro-batch looks up tagged questions, so their ids are computed once per run.
    tagged = materialize(sel.tagged_question_ids(question_tags, tags, stop_ids), "tagged-questions")
    recent = sel.created_since(sel.live(questions), cutoff).select("id", "title", "body")

    def to_rows(batch: DataFrame) -> DataFrame:
        # Question ids rise with creation time, so the batch's id range (two numbers) lets the scan of
        # the static questions skip Parquet row groups instead of reading the whole table per batch.
        low, high = batch.agg(F.min("question_id"), F.max("question_id")).first()
        if low is None:
            return ds.labelled_rows(recent.limit(0), label(settings.NEGATIVE_LABEL))
        ids = batch.join(tagged, "question_id", "left_semi").withColumnRenamed("question_id", "id")
        in_range = recent.where(F.col("id").between(int(low), int(high)))
        rows = in_range.join(ids, "id", "left_semi").dropDuplicates(["id"])
        return ds.labelled_rows(rows, label(settings.NEGATIVE_LABEL))

    return merge_new_keys(good, "question_id", to_rows, out, checkpoint, available_now)


def score_stream(spark: SparkSession, questions_stream: DataFrame, bundle_path: str, out: str, checkpoint: str,
                 available_now: bool = True):
    """Score each live question once, the first time it arrives, with a saved bundle.

    Texts are scored as they arrive and only (id, score) rows are compared with earlier ones. Bundles
    with word vectors regroup rows, so they score each micro-batch's new questions instead.
    """
    bundle = load_bundle(spark, bundle_path)
    texts = tr.texts(sel.live(questions_stream))

    def to_scores(rows: DataFrame) -> DataFrame:
        return tr.score_with_bundle(bundle, rows, keep=())

    if bundle.settings.features in VECTOR_FEATURES:
        return merge_new_keys(texts, "id", to_scores, out, checkpoint, available_now)
    return merge_new_keys(to_scores(texts), "id", lambda batch: batch, out, checkpoint, available_now)


def read_dataset(spark: SparkSession, out: str) -> DataFrame:
    return read_merged(spark, out, DATASET_SCHEMA)


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    return read_merged(spark, out, SCORE_SCHEMA)
