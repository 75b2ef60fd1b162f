"""CSV exchange, schema checks and scoring bundles."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from labelforge.sources import bundle as bd
from labelforge.sources import training_csv as csv
from labelforge.sources import warehouse as wh


def test_csv_roundtrip_keeps_exact_text(spark, tmp_path):
    rows = [(1, "  leading and trailing  ", 1), (2, "", 0), (3, None, 0), (4, 'quote " and, comma', 1),
            (5, "grüße ｆｕｌｌ 漢字", 0), (6, "id,question_text,target", 0)]
    df = spark.createDataFrame(rows, csv.EXAMPLE_SCHEMA)
    path = str(tmp_path / "csv")
    csv.write_examples_csv(df, path, files=2)
    back = sorted(map(tuple, csv.read_examples_csv(spark, path).collect()), key=lambda r: r[0])
    assert back == rows
    header = next(p for p in (tmp_path / "csv").iterdir() if p.name.endswith(".csv")).read_text().splitlines()[0]
    assert header == "id,question_text,target"


def test_csv_read_fails_on_malformed_rows(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part.csv").write_text("id,question_text,target\n1,ok,1\nnot-a-number,x,0\n")
    with pytest.raises(Exception):
        csv.read_examples_csv(spark, str(path)).collect()


def test_schema_check_names_every_failing_column(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([(1, "x")], "question_id int, reason string").write.parquet(f"{root}/deletion_reasons.parquet")
    spark.createDataFrame([(1,)], "id bigint").write.parquet(f"{root}/questions.parquet")
    with pytest.raises(wh.SchemaMismatch) as err:
        wh.check_schema(spark, root, ["questions", "deletion_reasons"])
    message = str(err.value)
    assert "deletion_reasons.question_id" in message and "questions.body" in message and "questions.title" in message
    report = wh.schema_report(spark, wh.table_schemas(spark, root, ["questions", "deletion_reasons"]),
                              {k: wh.REQUIRED_COLUMNS[k] for k in ("questions", "deletion_reasons")})
    assert report.where("ok").count() == 2 and report.count() == 8


def _bundle(spark):
    train = spark.createDataFrame([(Vectors.dense([0.0, 1.0]), 0.0), (Vectors.dense([1.0, 0.0]), 1.0)] * 5,
                                  ["features", "_label"])
    model = LogisticRegression(labelCol="_label", maxIter=5).fit(train)
    vocab = spark.createDataFrame([("a", 1, 3), ("b", 2, 1)], "token string, token_id int, freq bigint")
    return bd.Bundle(model, vocab, bd.EncodingSettings(features="token_counts", model="logistic"))


def test_bundle_roundtrip_and_refusal(spark, tmp_path):
    path = str(tmp_path / "bundle")
    bd.save_bundle(_bundle(spark), path)
    loaded = bd.load_bundle(spark, path)
    assert loaded.settings.maxlen == 50 and loaded.settings.padding == "pre" and loaded.settings.missing_text == "_na_"
    assert sorted(map(tuple, loaded.vocabulary.collect())) == [("a", 1, 3), ("b", 2, 1)]
    # A bundle whose settings record lacks maxlen must be refused.
    spark.createDataFrame([('{"features": "token_counts", "model": "logistic"}',)], "value string") \
        .coalesce(1).write.mode("overwrite").text(f"{path}/settings")
    with pytest.raises(bd.IncompleteBundle):
        bd.load_bundle(spark, path)
    with pytest.raises(bd.IncompleteBundle):
        bd.load_bundle(spark, str(tmp_path / "missing"))
