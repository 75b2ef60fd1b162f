"""The negative dataset follows deletions and restorations, however they arrive. All questions are made up."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from labelforge.plans import datasets as ds
from labelforge.streaming.sources import read_table_stream
from labelforge.streaming.withdrawals import negatives_stream, read_negatives

CHANGE = "change_id long, question_id long, is_deleted int, changed_at timestamp"


@pytest.fixture(scope="module")
def tables(spark):
    t = datetime(2020, 1, 1, tzinfo=timezone.utc)
    flags = {1: 0, 2: 0, 3: 1, 4: None, 5: 0, 6: 0}
    questions = spark.createDataFrame([(i, f"Title {i}", "body", t, f) for i, f in [*flags.items(), (2, 0)]],
                                      "id long, title string, body string, created_at timestamp, is_deleted int")
    premoderation = spark.createDataFrame([(i, "Approved") for i in (1, 2, 3, 4, 6, 6)], "question_id long, resolve_status string")
    answers = spark.createDataFrame([], "id long, question_id long, body string, is_deleted int")
    ratings = spark.createDataFrame([], "question_id long, answer_id long, value double")
    question_tags = spark.createDataFrame([], "tag_id long, question_id long")
    return questions, premoderation, answers, ratings, question_tags, spark.createDataFrame([], "id long, normalized_tag string")


def run(spark, tables, root, files_at_once=None):
    query = negatives_stream(read_table_stream(spark, root, "question_changes", files_at_once), *tables, f"{root}/out",
                             f"{root}/checkpoint")
    query.awaitTermination()
    return sorted(r["question_id"] for r in read_negatives(spark, f"{root}/out").collect())


def add(spark, root, *changes):
    rows = [(c, q, f, None) for c, q, f in changes]
    spark.createDataFrame(rows, CHANGE).coalesce(1).write.mode("append").parquet(f"{root}/question_changes.parquet")


def test_without_changes_it_is_the_negative_dataset(spark, tables, tmp_path):
    root = str(tmp_path)
    add(spark, root)
    assert run(spark, tables, root) == [1, 2, 6]
    batch = ds.negative_dataset(*tables).collect()
    assert sorted(map(tuple, batch)) == sorted(tuple(r)[:4] for r in read_negatives(spark, f"{root}/out").collect())


def test_late_repeated_and_split_changes(spark, tables, tmp_path):
    root = str(tmp_path)
    add(spark, root, (10, 1, 1), (12, 3, 0))  # 1 goes, 3 comes back
    add(spark, root, (9, 1, 0), (13, 2, 1), (13, 2, 1), (14, 99, 0), (15, 5, 0))  # a late one for 1; 5 was never approved
    assert run(spark, tables, root, files_at_once=1) == [3, 6]
    add(spark, root, (20, 2, 0), (21, 3, None), (22, 4, 0))
    assert run(spark, tables, root) == [2, 4, 6]
    assert run(spark, tables, root) == [2, 4, 6]


def test_a_repeated_batch_replaces_its_own_rows(spark, tables, tmp_path):
    root = str(tmp_path)
    add(spark, root, (10, 1, 1))
    assert run(spark, tables, root) == [2, 6]
    # A stop after writing but before Spark noted the batch as done: it runs again.
    (tmp_path / "checkpoint" / "commits" / "0").unlink()
    (tmp_path / "checkpoint" / "commits" / ".0.crc").unlink(missing_ok=True)
    add(spark, root, (11, 2, 1))
    assert run(spark, tables, root) == [6]
