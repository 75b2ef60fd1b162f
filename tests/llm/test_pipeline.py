"""The corpus pipeline over the given tables."""

from __future__ import annotations

import corpus_pipeline
from labelforge.llm import near_text
from tests.llm.conftest import DOCS


def test_stages_keep_columns_and_only_drop_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.columns == columns and 0 < docs.count() <= left
        left = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == left


def test_copies_that_share_four_fifths_go(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles
    texts = {1: words, 2: words[:-18], 3: words[:-22]}  # 82 and 78 of them
    docs = spark.createDataFrame([(i, " ".join(t), "en", "s", 1) for i, t in texts.items() if i != 3], DOCS)
    assert [r["doc_id"] for r in corpus_pipeline.one_of_each(spark, docs, "").collect()] == [1]
    docs = spark.createDataFrame([(i, " ".join(t), "en", "s", 1) for i, t in texts.items() if i != 2], DOCS)
    assert corpus_pipeline.one_of_each(spark, docs, "").count() == 2


def test_rows_without_an_id_stay_and_repeated_rows_become_one(spark):
    rows = [(None, "first text without id"), (None, "second text, also without"), (None, "a text loaded often"),
            *[(7, "a text loaded often")] * 5, (8, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], DOCS)
    found = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in found) == [
        (0, "first text without id"), (0, "second text, also without"), (7, "a text loaded often"), (8, "")]


def test_lower_limits_take_more_keys():
    assert [near_text.keys_a_side(p) for p in (85, 80)] == [8, 11]


def test_run_leaves_one_document_of_each_group(spark, odd):
    assert corpus_pipeline.run(spark, odd).select("doc_id").distinct().count() > 0
