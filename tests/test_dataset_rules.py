"""Hand-worked dataset rules on a small made-up warehouse: one question per rule, plus odd rows."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from labelforge.operators import selection as sel
from labelforge.plans import datasets as ds

JUNE = datetime(2019, 6, 1, tzinfo=timezone.utc)
MIDNIGHT = datetime(2019, 1, 1, 0, 0, 0, tzinfo=timezone.utc)
JUST_BEFORE = datetime(2018, 12, 31, 23, 59, 59, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def tables(spark):
    q = [(i, f"t{i}", f"Title {i}", f"Body {i}", JUNE, 0) for i in range(1, 12)]
    q[0] = (1, "t1", "Title 1", "Body 1", JUNE, 1)          # deleted
    q[5] = (6, "t6", "Title 6", "Body 6", JUST_BEFORE, 0)   # before the cut-off
    q[6] = (7, "t7", "Title 7", "Body 7", MIDNIGHT, 0)      # exactly at the cut-off
    q[10] = (11, "t11", "Title 11", "Body 11", JUNE, 1)     # deleted and approved
    questions = spark.createDataFrame(
        q, "id bigint, stripped_title string, title string, body string, created_at timestamp, is_deleted int")
    reasons = spark.createDataFrame([(1, "contact-request"), (1, "contact-request"), (99, "contact-request")],
                                    "question_id bigint, reason string")
    premoderation = spark.createDataFrame([(2, "Approved"), (6, "Approved"), (11, "Approved"), (3, "approved")],
                                          "question_id bigint, resolve_status string")
    # One live answer per question (id 100 + question id); question 8's only answer is deleted.
    answers = spark.createDataFrame([(100 + i, i, "a", 1 if i == 8 else 0) for i in range(1, 12)] +
                                    [(200 + k, 10, "a", 0) for k in range(5)],
                                    "id bigint, question_id bigint, body string, is_deleted int")
    ratings = [(i, 100 + i, 0.8, None) for i in range(1, 12) if i not in (2, 3)]
    ratings += [(2, 102, 0.7000000000000001, 1), (3, 103, 0.69, 1)]
    ratings += [(10, 200 + k, v, 1) for k, v in enumerate([1.0, 0.9, 0.8, 0.8, 0.7])]
    ratings = spark.createDataFrame(ratings, "question_id bigint, answer_id bigint, value double, user_id bigint")
    tags = spark.createDataFrame([(1, "allowed"), (2, "stopped"), (3, None)], "id bigint, normalized_tag string")
    bridge = [(1, i) for i in range(1, 12) if i not in (4, 9)] + [(2, 4), (2, 5), (3, 9)]
    question_tags = spark.createDataFrame(bridge, "tag_id bigint, question_id bigint")
    return questions, reasons, premoderation, answers, ratings, question_tags, tags


def test_positives_keep_multiplicity(tables):
    questions, reasons = tables[0], tables[1]
    got = sorted(r["question_id"] for r in ds.positive_dataset(questions, reasons).collect())
    assert got == [1, 1]


def test_negative_dataset_rules(tables):
    questions, reasons, premoderation, answers, ratings, question_tags, tags = tables
    neg = ds.negative_dataset(questions, premoderation, answers, ratings, question_tags, tags, stop_ids=(2,))
    rows = neg.collect()
    assert sorted(r["question_id"] for r in rows) == [2, 5, 6, 7, 10]
    assert {r["label"] for r in rows} == {"__label__legit"}
    approved = sorted(r["question_id"] for r in ds.approved_negatives(questions, premoderation).collect())
    assert approved == [2, 6]
    answered = ds.answered_negatives(questions, answers, ratings, question_tags, tags, stop_ids=(2,))
    assert sorted(r["question_id"] for r in answered.collect()) == [2, 5, 7, 10]


def test_top_answers_keep_ties(tables):
    questions, _, _, answers, ratings, _, _ = tables
    pairs = sel.questions_with_good_answers(questions, answers, ratings)
    top = [r for r in sel.top_ranked(pairs).collect() if r["question_id"] == 10]
    assert sorted(r["rank"] for r in top) == [1, 2, 3, 3, 3]  # 0.8 twice from the extra answers plus answer 110


def test_training_table_positive_wins(tables, spark):
    questions, reasons, premoderation, answers, ratings, question_tags, tags = tables
    # Question 2 is also listed as a positive: it must appear once, as a positive.
    reasons2 = reasons.unionByName(spark.createDataFrame([(2, "contact-request")], "question_id bigint, reason string"))
    t = {r["id"]: r for r in ds.training_table(questions, reasons2, premoderation, answers, ratings, question_tags,
                                               tags, stop_ids=(2,)).collect()}
    assert sorted(t) == [1, 2, 5, 6, 7, 10]
    assert t[2]["target"] == 1 and t[1]["target"] == 1 and t[5]["target"] == 0
    assert t[7]["question_text"] == "title 7 body 7"
