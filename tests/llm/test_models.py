"""Language and quality models: held-out accuracy on the given tables, and odd rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labelforge.llm import language, quality, queries
from tests.conftest import data_dir


@settings(max_examples=200, deadline=None)
@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=60))
def test_phrases_are_the_longest_that_the_sample_holds(sample, text):
    want, rest = 0, text
    while rest:
        n = max((k for k in range(1, len(rest) + 1) if rest[:k] in sample), default=1)
        want, rest = want + 1, rest[n:]
    classes = language.character_classes(sample)
    model = language.LanguageModel(["x"], [classes], [language.parsing_table(sample, classes)])
    assert language.phrase_counts([text], model)[0, 0] == want


def test_held_out_languages_are_recognised(spark, sf001):
    found = queries.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    right = found.where("held_out and text is not null").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right >= 0.97


def test_texts_without_letters_have_no_language(odd_docs, odd_texts, no_docs):
    labelled = odd_docs.withColumn("lang", F.lit("xx"))
    model = language.fit_languages(labelled)
    found = {r["doc_id"]: r["language"] for r in language.predict_language(odd_docs, model).collect()}
    for i, t in enumerate(odd_texts):
        assert found[i]["lang_pred"] == ("xx" if any(map(str.isalpha, t or "")) else "und")
        assert 0 <= found[i]["score"] <= 1
    none = language.fit_languages(no_docs)
    assert {r["language"]["lang_pred"] for r in language.predict_language(odd_docs, none).collect()} == {"und"}


def test_held_out_quality_is_recognised(spark):
    root = f"{data_dir()}/sf0.1"
    found = queries.document_quality(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    table = {(r["quality"], r["predicted"]): r["count"] for r in found.groupBy("quality", "predicted").count().collect()}
    assert table[1, 1] >= 0.98 * (table[1, 1] + table.get((1, 0), 0))
    assert table[0, 0] >= 0.9 * (table[0, 0] + table.get((0, 1), 0))


def test_odd_texts_have_a_quality_score(spark, odd_docs, odd_texts, no_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)] + [(11, None)], "doc_id long, quality int")
    for model in (quality.fit_quality(odd_docs, labels), quality.fit_quality(no_docs, labels)):
        found = quality.score_quality(odd_docs, model).collect()
        assert len(found) == len(odd_texts) and all(0 <= r["quality_score"] <= 1 for r in found)
