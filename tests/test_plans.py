"""Plan properties: no Python evaluation, filters reach the Parquet scans, and the id-set plans equal
the literal join-rank-distinct plans they replace."""

from __future__ import annotations

import contextlib
import io
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labelforge import queries as q
from labelforge.functions.text import clean_text
from labelforge.plans import datasets as ds
from labelforge.sources import warehouse as wh


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("query", [q.positive_dataset, q.negative_dataset, q.training_table, q.answered_negatives,
                                   q.top_answers, q.cleaned_questions, q.encode_sequences, q.embedding_pool,
                                   q.size_gate])
def test_no_python_evaluation(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert node not in text, node


def test_filters_reach_the_scans(spark, sf001):
    text = plan_text(q.negative_dataset(spark, sf001))
    assert "EqualTo(resolve_status,Approved)" in text
    assert "GreaterThanOrEqual(value,0.7)" in text
    assert "EqualTo(is_deleted,0)" in text
    text = plan_text(q.live_recent_questions(spark, sf001))
    assert "GreaterThanOrEqual(created_at,2019-01-01" in text
    assert "ReadSchema: struct<id:bigint,created_at:timestamp,is_deleted:int>" in text


def test_answered_negatives_equal_the_literal_plan(spark, sf001):
    t = {n: wh.read_table(spark, sf001, n) for n in ("questions", "answers", "answer_ratings", "question_tags", "tags")}
    questions = t["questions"].where((F.col("is_deleted") == 0) & (F.col("created_at") >= F.lit("2019-01-01 00:00:00").cast("timestamp")))
    answers = t["answers"].where(F.col("is_deleted") == 0).select(F.col("id").alias("answer_id"))
    rated = t["answer_ratings"].join(answers, "answer_id").where(F.col("value") >= 0.7)
    joined = questions.join(rated, questions["id"] == rated["question_id"])
    stop = t["tags"].where(F.col("id").isin(100, 107, 114)).select("normalized_tag").collect()
    names = (t["question_tags"].join(t["tags"].withColumnRenamed("id", "tag_id"), "tag_id")
             .where(F.col("normalized_tag").isNotNull() & ~F.col("normalized_tag").isin([r[0] for r in stop])))
    lists = names.groupBy(F.col("question_id").alias("qid")).agg(F.collect_list("normalized_tag").alias("tags"))
    ranked = joined.join(lists, joined["id"] == lists["qid"]).withColumn(
        "rank", F.rank().over(Window.partitionBy("id").orderBy(F.col("value").desc()))).where("rank <= 3")
    literal = ranked.select(F.col("id").alias("question_id"), F.lit("__label__legit").alias("label"),
                            clean_text("title").alias("decoded_title"), clean_text("body").alias("decoded_body")).distinct()
    got = Counter(map(tuple, q.answered_negatives(spark, sf001).collect()))
    assert got == Counter(map(tuple, literal.collect()))


def test_negative_dataset_equals_distinct_union(spark, sf001):
    t = {n: wh.read_table(spark, sf001, n) for n in ("questions", "premoderation", "answers", "answer_ratings",
                                                     "question_tags", "tags")}
    union = ds.merge_datasets(ds.approved_negatives(t["questions"], t["premoderation"]),
                              ds.answered_negatives(t["questions"], t["answers"], t["answer_ratings"],
                                                    t["question_tags"], t["tags"]))
    assert Counter(map(tuple, union.collect())) == Counter(map(tuple, q.negative_dataset(spark, sf001).collect()))
