"""Hand-worked cases for the operators, on small rows built here (including odd ones)."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from labelforge.functions import text
from labelforge.operators import evaluation as ev
from labelforge.operators import features as fe
from labelforge.operators import ordered, sampling, selection
from labelforge.operators.skew import salted_join


def test_clean_text_rules(spark):
    rows = [("<b>Grüße</b>,  WELT!",), (None,), ("see https://x.example/a?b=1 now",), ("  \n\t ",),
            ("ＦＵＬＬ width",), ("a<br/>b",), ("HTTPS://Upper.case stays",), ("x http://nbsp.example y",)]
    df = spark.createDataFrame(rows, "t string").select(text.clean_text("t").alias("c"))
    got = [r["c"] for r in df.collect()]
    assert got == ["grüße welt", "", "see now", "", "ｆｕｌｌ width", "a b", "https upper case stays", "x y"]


def test_clean_text_is_idempotent(spark):
    rows = [("<p>Hallo, wie geht's?</p> http://a.b/c ÄÖÜ 123 — ok",), ("  mixed\tCASE <i>x</i>",)]
    df = spark.createDataFrame(rows, "t string")
    once = df.select(text.clean_text("t").alias("c"))
    twice = once.select(text.clean_text("c").alias("c2"), "c")
    for r in twice.collect():
        assert r["c"] == r["c2"]
        assert "<" not in r["c"] and "  " not in r["c"]


def test_word_count(spark):
    rows = [(" a  b ",), ("",), (None,), ("<p>",), ("x y　z",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(text.word_count("t")).collect()]
    assert got == [2, 0, None, 1, 3]


def test_slug(spark):
    rows = [("Low Quality (spam)",), ("contact-request",), (" contact-request",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(text.slug("t")).collect()]
    assert got == ["LowQualityspam", "contactrequest", "contactrequest"]


SCORED = [(1, 0.95, 1), (2, 0.9, 1), (3, 0.9, 0), (4, 0.6, 1), (5, 0.3, 0), (6, 0.1, 0)]


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame(SCORED, "id long, score double, target int")


def test_pr_curve_hand_worked(spark, scored):
    curve = {r["threshold"]: r for r in ev.pr_curve(scored, n_buckets=3).collect()}
    assert sorted(curve) == [0.6, 0.9, 0.95]
    assert curve[0.95]["precision"] == 1 and math.isclose(curve[0.95]["recall"], 1 / 3)
    assert math.isclose(curve[0.9]["precision"], 2 / 3) and math.isclose(curve[0.9]["f1"], 2 / 3)
    assert math.isclose(curve[0.6]["precision"], 3 / 4) and curve[0.6]["recall"] == 1
    best = ev.best_f1(ev.pr_curve(scored)).first()
    assert math.isclose(best["best_f1"], 6 / 7) and best["threshold"] == 0.6


def test_precision_thresholds_hand_worked(spark, scored):
    got = {r["target"]: r["threshold"] for r in
           ev.thresholds_for_precision(spark, ev.pr_curve(scored), (0.7, 0.75, 1.0)).collect()}
    assert got == {0.7: 0.6, 0.75: 0.95, 1.0: None}


def test_confusion_and_auc_hand_worked(spark, scored):
    c = ev.confusion(scored, 0.9).first().asDict()
    assert c == {"tn": 3, "fp": 0, "fn": 2, "tp": 1}
    auc = ev.roc_auc(scored, n_buckets=2).first()
    assert (auc["positives"], auc["negatives"]) == (3, 3) and math.isclose(auc["auc"], 5 / 6)
    assert math.isclose(ev.roc_auc_binned(scored, bins=200).first()["auc"], 5 / 6)


def test_curve_empty_without_positives(spark):
    df = spark.createDataFrame([(1, 0.5, 0), (2, 0.2, 0)], "id long, score double, target int")
    assert ev.pr_curve(df).count() == 0
    assert ev.best_f1(ev.pr_curve(df)).count() == 0
    assert ev.roc_auc(df).first()["auc"] is None


def test_histogram_puts_one_in_last_bin(spark):
    df = spark.createDataFrame([(1, 1.0, 1), (2, 0.0, 0), (3, 0.5, 1)], "id long, score double, target int")
    rows = {(r["target"], r["bin"]): r["n"] for r in ev.score_histogram(spark, df).collect()}
    assert len(rows) == 40 and rows[(1, 19)] == 1 and rows[(0, 0)] == 1 and rows[(1, 10)] == 1
    assert sum(rows.values()) == 3


def test_decision_is_strict_and_null_stays_null(spark):
    df = spark.createDataFrame([(1, 0.9, 1), (2, 0.91, 0), (3, None, 0)], "id long, score double, target int")
    got = {r["id"]: r["predicted"] for r in ev.with_decision(df, 0.9).collect()}
    assert got == {1: 0, 2: 1, 3: None}
    got = {r["id"]: r["predicted"] for r in ev.with_decision(df, 0.9, inclusive=True).collect()}
    assert got[1] == 1


def test_running_totals_exact_for_any_bucketing(spark):
    rows = [(i, float(i % 7), 1) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, k double, one int").repartition(5)
    for buckets in (1, 3, 50):
        out = ordered.running_totals(df, F.col("k"), {"one": F.col("one")}, tie_break=[F.col("id")],
                                     n_buckets=buckets)
        ranks = sorted((r["k"], r["id"], r["cum_one"]) for r in out.collect())
        assert [c for _, _, c in ranks] == list(range(1, 201))
        assert {r["total_one"] for r in out.collect()} == {200}


@pytest.mark.parametrize("n,sizes", [(399, (40, 36, 323)), (10, (1, 1, 8)), (1, (1, 0, 0)), (30, (3, 3, 24))])
def test_split_sizes_exact(spark, n, sizes):
    df = spark.createDataFrame([(i * 3 + 1,) for i in range(n)], "id long")
    got = Counter(r["split"] for r in sampling.split(df, "id", n_buckets=4).collect())
    assert (got["test"], got["validation"], got["train"]) == sizes


def test_split_ignores_partitioning_and_order(spark):
    df = spark.createDataFrame([(i,) for i in range(500)], "id long")
    a = {r["id"]: r["split"] for r in sampling.split(df.repartition(7), "id").collect()}
    b = {r["id"]: r["split"] for r in sampling.split(df.orderBy(F.desc("id")).coalesce(1), "id", n_buckets=9).collect()}
    assert a == b


def test_upsample_hand_worked(spark):
    rows = [(i, f"t{i}", 1 if i < 2 else 0) for i in range(9)]
    df = spark.createDataFrame(rows, "id long, question_text string, target int")
    out = sampling.upsample_positives(spark, df).collect()
    pos = [r for r in out if r["target"] == 1]
    neg = [r for r in out if r["target"] == 0]
    assert len(pos) == 7 and len(neg) == 7
    assert sorted(r["draw"] for r in pos) == list(range(1, 8))
    assert {r["id"] for r in pos} <= {0, 1}
    assert all(r["draw"] == 0 for r in neg)
    again = sampling.upsample_positives(spark, df.repartition(3)).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, again))


def test_upsample_without_positives(spark):
    df = spark.createDataFrame([(1, "a", 0), (2, "b", 0)], "id long, question_text string, target int")
    assert sampling.upsample_positives(spark, df).count() == 2


def test_encode_and_pad_hand_worked(spark):
    vocab = spark.createDataFrame([("how", 1, 3), ("are", 2, 2), ("you", 3, 1)], "token string, token_id int, freq long")
    rows = [(1, "How are you, Sam?", 1), (2, "you zzz how are you how", 0), (3, None, 0), (4, "", 0)]
    df = spark.createDataFrame(rows, "id long, question_text string, target int")
    got = {r["id"]: r["seq"] for r in fe.encode(df, vocab, maxlen=4).collect()}
    assert got == {1: [0, 1, 2, 3], 2: [3, 1, 2, 3], 3: [0, 0, 0, 0], 4: [0, 0, 0, 0]}


def test_vocabulary_order_and_cap(spark):
    rows = [(1, "b a a c"), (2, "c b a_x"), (3, None)]
    df = spark.createDataFrame(rows, "id long, question_text string")
    got = [(r["token"], r["token_id"], r["freq"]) for r in fe.fit_vocabulary(df, max_features=4).orderBy("token_id").collect()]
    assert got == [("a", 1, 3), ("b", 2, 2), ("c", 3, 2)]


def test_pool_means_usable_vectors(spark):
    vocab = spark.createDataFrame([("x", 1, 2), ("y", 2, 1), ("z", 3, 1)], "token string, token_id int, freq long")
    vectors = spark.createDataFrame([("x", [1.0, 2.0]), ("y", [3.0, 4.0]), ("z", [1.0])],
                                    "token string, vector array<float>")
    matrix = fe.embedding_matrix(spark, vocab, vectors, dim=2)
    enc = spark.createDataFrame([(1, 1, [0, 1, 2, 1]), (2, 0, [0, 0, 3, 0])], "id long, target int, seq array<int>")
    got = {r["id"]: (r["n_used"], r["features"]) for r in fe.pool(enc, matrix, dim=2).collect()}
    assert got[1][0] == 3 and got[1][1] == pytest.approx([5 / 3, 8 / 3])
    assert got[2] == (0, [0.0, 0.0])
    m = {r["token_id"]: (r["found"], r["vector"]) for r in matrix.collect()}
    assert m[0] == (False, [0.0, 0.0]) and m[3] == (False, [0.0, 0.0]) and m[1] == (True, [1.0, 2.0])


def test_pool_keeps_sums_instead_of_vectors(spark):
    vocab = spark.createDataFrame([("x", 1, 2)], "token string, token_id int, freq long")
    matrix = fe.embedding_matrix(spark, vocab, spark.createDataFrame([("x", [1.0, 2.0])], "token string, vector array<float>"), dim=2)
    enc = spark.createDataFrame([(i, 0, [0, 1]) for i in range(300)], "id long, target int, seq array<int>")
    pooled = fe.pool(enc, matrix, dim=2)
    assert {tuple(r["features"]) for r in pooled.collect()} == {(1.0, 2.0)} and pooled.count() == 300
    # Object aggregates sort and spill their input, a vector for each position, once a task has many examples.
    plan = pooled._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_salted_join_matches_plain_join(spark):
    # One hot key with most of the rows, spread over several salt buckets.
    big = spark.createDataFrame([(1 if i % 4 else i, i) for i in range(400)], "k long, v long")
    small = spark.createDataFrame([(1, "one"), (1, "uno"), (8, "eight"), (999, "none")], "k long, name string")
    want = Counter(map(tuple, big.join(small, "k").select("k", "v", "name").collect()))
    got = Counter(map(tuple, salted_join(big, small, ["k"], rows_per_task=25).select("k", "v", "name").collect()))
    assert got == want
    semi = salted_join(big, small, ["k"], "left_semi", rows_per_task=25).count()
    assert semi == big.join(small.select("k").distinct(), "k", "left_semi").count()


def test_top_ranked_ties(spark):
    rows = [(10, a, v) for a, v in enumerate([1.0, 0.9, 0.8, 0.8, 0.7])] + [(11, 9, 0.5), (11, 9, 0.5)]
    df = spark.createDataFrame(rows, "question_id long, answer_id long, value double")
    got = sorted((r["question_id"], r["value"], r["rank"]) for r in selection.top_ranked(df, k=3, rows_per_task=2).collect())
    assert got == [(10, 0.8, 3), (10, 0.8, 3), (10, 0.9, 2), (10, 1.0, 1), (11, 0.5, 1), (11, 0.5, 1)]


def test_rating_threshold_is_double(spark):
    ratings = spark.createDataFrame([(1, 1, 0.7000000000000001), (1, 2, 0.69), (1, 3, None), (1, 4, 0.7)],
                                    "question_id long, answer_id long, value double")
    got = sorted(r["answer_id"] for r in selection.rated_at_least(ratings).collect())
    assert got == [1, 4]


def test_exact_auc_matches_mllib_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = [(i, float((i * 37) % 11) / 10, 1 if (i % 3 == 0 or i % 7 == 0) else 0) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, score double, target int")
    ours = ev.roc_auc(df, n_buckets=5).first()["auc"]
    mllib = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(
        df.withColumn("label", F.col("target").cast("double")))
    assert ours == pytest.approx(mllib, abs=1e-12)


def test_feature_tables_load_checks(spark, tmp_path):
    from labelforge.sources import feature_tables as ft

    path = str(tmp_path / "vectors")
    spark.createDataFrame([("a", [1.0, 2.0]), ("b", [1.0]), ("c", None)], "token string, vector array<float>") \
        .write.parquet(path)
    kept = ft.load_vectors(spark, path, dim=2, quarantine=str(tmp_path / "bad"))
    assert [r["token"] for r in kept.collect()] == ["a"]
    bad = {r["token"]: (r["dim"], r["problem"]) for r in spark.read.parquet(str(tmp_path / "bad")).collect()}
    assert bad == {"b": (1, "wrong_dimension"), "c": (None, "missing")}
