"""Out-of-fold scores, several labels per question, releases, calibration, threshold ranges and length drift.

All examples are made up for the tests: filler words, with a marker word where the label asks for one.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelforge.operators import bootstrap, calibration, drift
from labelforge.operators.evaluation import roc_auc
from labelforge.plans import cross_validation as cv
from labelforge.plans import labels as lb
from labelforge.plans import release as rel
from labelforge.plans import training as tr
from labelforge.session import materialize
from labelforge.sources.bundle import EncodingSettings, load_bundle
from labelforge.sources.reports import read_thresholds

EXAMPLE = "id long, question_text string, target int"


def filler(rnd, words=12):
    return " ".join(f"w{rnd.randint(0, 40)}" for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(2)
    found = [(i * 3, filler(rnd) + (" mail" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(200)]
    return found + [(900, None, 0), (901, "", 0), (902, found[7][1], 0)]


def scores_of(df):
    return {r["id"]: (r["fold"], r["score"]) for r in df.collect()}


def test_out_of_fold_scores(spark, rows, tmp_path):
    out = str(tmp_path / "cv")
    df = spark.createDataFrame(rows, EXAMPLE)
    scored = cv.cross_validate(spark, df, out, folds=4)
    first = scores_of(scored)
    sizes = [r["count"] for r in scored.groupBy("fold").count().collect()]
    assert len(first) == len(rows) and len(sizes) == 4 and max(sizes) - min(sizes) <= 1
    assert roc_auc(scored).first()["auc"] > 0.95
    assert read_thresholds(spark, f"{out}/thresholds").count() == 4

    changed = [(i, "mail mail new", 1 - t) if i == rows[0][0] else (i, x, t) for i, x, t in rows]
    second = scores_of(cv.out_of_fold_scores(spark, spark.createDataFrame(changed[::-1], EXAMPLE).repartition(5), folds=4))
    fold = first[rows[0][0]][0]
    same_fold = [i for i, (f, _) in first.items() if f == fold and i != rows[0][0]]
    assert all(second[i][0] == fold and abs(second[i][1] - first[i][1]) < 1e-9 for i in same_fold)
    assert any(abs(second[i][1] - s) > 1e-6 for i, (f, s) in first.items() if f != fold)


def test_folds_of_a_single_class_and_of_no_rows(spark):
    one_class = spark.createDataFrame([(i, "a", 1) for i in range(3)], EXAMPLE)
    assert {s for _, s in scores_of(cv.out_of_fold_scores(spark, one_class)).values()} == {1.0}
    assert cv.out_of_fold_scores(spark, one_class.limit(0)).count() == 0


def test_word_order_decides(spark):
    """Both classes hold the same words; only their order differs."""
    rnd = random.Random(5)
    examples = [(i, f"{filler(rnd, 4)} {'call me' if i % 2 else 'me call'} {filler(rnd, 4)}", i % 2) for i in range(600)]
    result = tr.train(spark, spark.createDataFrame(examples, EXAMPLE),
                      EncodingSettings(features="ordered_pairs", model="logistic", max_features=100), max_rounds=4)
    assert roc_auc(result.scores).first()["auc"] > 0.95
    backwards = tr.score_with_bundle(result.bundle, result.splits.test, backwards=True)
    assert roc_auc(backwards).first()["auc"] < 0.05
    same = spark.createDataFrame([(1, "w1 call w1"), (2, "w1"), (3, ""), (4, None)], "id long, question_text string")
    ahead, back = ({r["id"]: r["score"] for r in tr.score_with_bundle(result.bundle, same, keep=(), backwards=b).collect()}
                   for b in (False, True))
    assert ahead == back


def test_one_model_for_several_labels(spark):
    rnd = random.Random(6)
    examples = []
    for i in range(500):
        labels = [n for n, every in (("ad", 3), ("spam", 4)) if i % every == 0]
        examples.append((i, " ".join([filler(rnd), *labels]), labels or ["legit"]))
    df = spark.createDataFrame(examples, "id long, question_text string, labels array<string>")
    found = materialize(lb.train_label_classifier(df), "labels")
    assert found.count() == 50 * 3 and found.select("id", "label").distinct().count() == 150
    true = {(r["id"], r["label"]) for r in found.where("is_true").collect()}
    assert true == {(i, n) for i, _, labels in examples for n in labels if i in {r["id"] for r in found.collect()}}
    for name in ("ad", "spam", "legit"):
        one = found.where(F.col("label") == name).withColumn("target", F.col("is_true").cast("int"))
        assert roc_auc(one).first()["auc"] > 0.9
    only = lb.train_label_classifier(df.where("array_contains(labels, 'legit')"))
    assert {(r["label"], r["is_true"], r["score"]) for r in only.collect()} == {("legit", True, 1.0)}
    assert lb.train_label_classifier(df.limit(0)).count() == 0


def test_release_keeps_the_better_classifier(spark, tmp_path):
    rnd = random.Random(9)
    target = str(tmp_path / "models")
    rows = []
    for i in range(300):
        positive = i % 4 == 0
        label = "__label__contact-request" if positive else "__label__legit"
        good = filler(rnd) + (" mail" if positive else "")
        rows += [(i, label, None, filler(rnd), "1"), (i, label, good, None, "2"), (i, label, good, None, "2")]
    rows += [(0, "__label__legit", "zz", None, "2"), (999, "__label__Contact-Request", "mail", None, "2")]
    snapshots = spark.createDataFrame(rows, "question_id long, label string, decoded_title string, decoded_body string, "
                                            "build_number string")
    assert rel.released_bundle(spark, target) is None
    compared = rel.release_classifier(spark, snapshots, "1", "2", target)
    assert compared.count() == 30 and roc_auc(compared, "new_score").first()["auc"] > 0.9
    first = rel.released_bundle(spark, target)
    assert load_bundle(spark, first).settings.features == "token_counts"
    rel.release_classifier(spark, snapshots.withColumn("build_number", F.when(
        F.col("build_number") == "1", "4").when(F.col("build_number") == "2", "3")), "3", "4", target)
    assert rel.released_bundle(spark, target) == first
    outcomes = spark.read.parquet(f"{target}/releases").orderBy("released_at").collect()
    assert [r["outcome"] for r in outcomes] == ["released", "kept"]


def test_calibration_is_the_best_rising_fit(spark):
    rnd = random.Random(1)
    rows = [(i, "a", rnd.randint(0, 20) / 20, None) for i in range(300)] + [(i, "b", 0.5, None) for i in range(3)]
    rows += [(1, "a", None, None), (2, "a", float("nan"), None), rows[5]]
    df = calibration.finite_scores(spark.createDataFrame(rows, "question_id long, build_number string, score double, x int"))
    positives = spark.createDataFrame([(i,) for i in range(300) if rnd.random() < i % 7 / 7] * 2, "question_id long")
    scored = materialize(calibration.with_target(df, positives), "scored")
    got = calibration.calibrate(scored, (F.col("question_id") % 2 == 0) & (F.col("build_number") == "a")).collect()
    assert len(got) == 303 and all(r["probability"] is None for r in got if r["build_number"] == "b")
    settled = [r for r in got if r["build_number"] == "a" and r["question_id"] % 2 == 0]
    xs = sorted({r["score"] for r in settled})
    groups = [[r["target"] for r in settled if r["score"] == x] for x in xs]
    # The best rising fit at each score: the largest of the smallest means of runs that begin at or before it.
    fit = [max(min(np.mean(sum(groups[a:b + 1], [])) for b in range(i, len(xs))) for a in range(i + 1)) for i in range(len(xs))]
    assert all(abs(r["probability"] - np.interp(r["score"], xs, fit)) < 1e-12 for r in got if r["build_number"] == "a")


def threshold(score, target, precision):
    allowed = [s for s in set(score) if s >= min(score[target == 1], default=np.inf)
               and (target[score >= s] == 1).mean() > precision]
    return min(allowed, default=np.inf)


def test_threshold_ranges_agree_with_plain_draws(spark):
    rng = np.random.default_rng(3)
    target = (rng.random(400) < 0.3).astype(int)
    score = np.round(np.clip(rng.normal(0.35 + 0.3 * target, 0.15), 0, 1), 2)
    df = spark.createDataFrame([(float(s), int(t)) for s, t in zip(score, target)], "score double, target int")
    got = {r["target"]: r for r in bootstrap.threshold_ranges(spark, df, (0.6, 0.8, 1.0), draws=1000).collect()}
    assert got[1.0]["threshold"] is None and got[1.0]["lower"] is None
    for precision in (0.6, 0.8):
        draws = []
        for _ in range(600):
            i = rng.integers(0, 400, 400)
            draws.append(threshold(score[i], target[i], precision))
        draws, row = np.array(draws), got[precision]
        assert row["threshold"] == threshold(score, target, precision)
        for point, share in (("lower", 0.05), ("upper", 0.95)):
            value = np.inf if row[point] is None else row[point]
            assert (draws < value).mean() <= share + 0.035 and (draws <= value).mean() >= share - 0.035
    assert [r["threshold"] for r in bootstrap.threshold_ranges(spark, df.limit(0), (0.5,)).collect()] == [None]


def test_drift_from_stored_summaries(spark):
    rnd = random.Random(4)
    lengths = {("d", "1"): [rnd.randint(0, 60) for _ in range(3000)], ("d", "2"): [rnd.randint(10, 80) for _ in range(2000)],
               ("e", "2"): [5], ("d", "3"): [1000]}
    rows = [(d, b, " ".join(["w"] * n) or None) for (d, b), ns in lengths.items() for n in ns]
    summaries = materialize(drift.length_summaries(spark.createDataFrame(
        rows, "dataset string, build_number string, decoded_body string").repartition(6)), "summaries")
    got = {r["dataset"]: r for r in drift.length_drift(summaries, "1", "2").collect()}
    old, new = (np.array(lengths["d", b]) for b in "12")
    exact = max(abs((old <= w).mean() - (new <= w).mean()) for w in range(90))
    assert (got["d"]["old_rows"], got["d"]["new_rows"], got[None]["new_rows"]) == (3000, 2000, 2001)
    assert abs(got["d"]["gap"] - exact) < 0.02
    assert (old < got["d"]["old_median"]).mean() <= 0.51 and (old <= got["d"]["old_median"]).mean() >= 0.49
    assert tuple(got["e"])[1:] == (0, 1, None, 5, None)
    assert all(r["gap"] <= 0.02 for r in drift.length_drift(summaries, "1", "1").collect())
