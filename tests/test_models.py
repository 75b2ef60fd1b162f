"""Classifiers learn a planted signal, early stopping obeys its laws, and bundles reproduce scores.

The examples are made up for the test: random filler words, with a marker word in most positives.
"""

from __future__ import annotations

import random

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labelforge.operators import features as fe
from labelforge.operators.evaluation import roc_auc
from labelforge.operators.model import score
from labelforge.plans import training as tr
from labelforge.sources.bundle import EncodingSettings, load_bundle

WORDS = [f"w{i}" for i in range(60)]


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        target = 1 if i % 4 == 0 else 0
        words = rng.choices(WORDS, k=rng.randint(3, 30))
        if target and rng.random() < 0.9:
            words.insert(rng.randint(0, len(words)), "kontaktmarker")
        rows.append((i + 1, " ".join(words), target))
    return spark.createDataFrame(rows, "id long, question_text string, target int")


@pytest.fixture(scope="module")
def vectors(spark):
    rng = random.Random(3)
    rows = [(w, [rng.gauss(0, 1) for _ in range(8)]) for w in WORDS]
    rows.append(("kontaktmarker", [10.0] * 8))  # far from the filler vectors, so the mean still shows it
    return spark.createDataFrame(rows, "token string, vector array<float>")


@pytest.mark.parametrize("features,model", [("token_counts", "logistic"), ("id_counts", "logistic"),
                                            ("id_counts", "mlp"), ("pooled_vectors", "logistic"),
                                            ("id_counts_and_vectors", "mlp")])
def test_learns_planted_signal(spark, examples, vectors, features, model):
    encoding = EncodingSettings(features=features, model=model, vector_dim=8, max_features=100)
    result = tr.train(spark, examples, encoding, vectors, max_rounds=6)
    scores = result.scores.collect()
    assert len(scores) == 60 and all(0.0 <= r["score"] <= 1.0 for r in scores)
    assert roc_auc(result.scores).first()["auc"] >= 0.85
    rounds = result.rounds
    assert [r.round for r in rounds] == list(range(1, len(rounds) + 1))
    assert sum(r.kept for r in rounds) == 1
    best = min(r.val_loss for r in rounds)
    assert next(r for r in rounds if r.kept).val_loss == best
    for i, r in enumerate(rounds[:-1]):
        assert r.val_loss <= min([float("inf")] + [x.val_loss for x in rounds[:i]]) - 1e-4


def test_refit_is_repeatable(spark, examples):
    encoding = EncodingSettings(features="token_counts", model="logistic", max_features=100)
    a = {r["id"]: r["score"] for r in tr.train(spark, examples, encoding, max_rounds=3).scores.collect()}
    b = {r["id"]: r["score"] for r in tr.train(spark, examples.repartition(5), encoding, max_rounds=3).scores.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_train_and_evaluate_writes_outputs_and_bundle(spark, examples, tmp_path):
    out = str(tmp_path / "run")
    scores = tr.train_and_evaluate(spark, examples, out,
                                   encoding=EncodingSettings(features="id_counts", model="logistic", max_features=100))
    assert scores.count() == 60
    for part in ("pr_curve", "best_f1", "confusion"):
        assert spark.read.parquet(f"{out}/{part}").count() >= 1
    assert spark.read.json(f"{out}/thresholds").count() == 4
    bundle = load_bundle(spark, f"{out}/bundle")
    texts = examples.where(F.col("id") <= 50).select("id", "question_text")
    again = {r["id"]: r["score"] for r in tr.score_with_bundle(bundle, texts, keep=()).collect()}
    twice = {r["id"]: r["score"] for r in tr.score_with_bundle(bundle, texts.repartition(3), keep=()).collect()}
    assert again == twice
    same_text = spark.createDataFrame([(1001, "w1 kontaktmarker w2"), (1002, "w1 kontaktmarker w2")],
                                      "id long, question_text string")
    pair = [r["score"] for r in tr.score_with_bundle(bundle, same_text, keep=()).collect()]
    assert pair[0] == pair[1]


def test_batch_score_moves_scores_instead_of_texts(spark, examples, tmp_path):
    out = str(tmp_path / "run")
    tr.train_and_evaluate(spark, examples, out,
                          encoding=EncodingSettings(features="id_counts", model="logistic", max_features=100))
    questions = spark.createDataFrame(
        [(1, "w1", "kontaktmarker", 0), (1, "w1", "kontaktmarker", 0), (2, None, None, 0), (3, "w1", "w2", 1)],
        "id long, title string, body string, is_deleted int")
    scored = tr.batch_score(spark, questions, f"{out}/bundle")
    scores = {r["id"]: r["score"] for r in scored.collect()}
    assert scored.count() == 2 and scores.keys() == {1, 2} and scores[1] > scores[2]
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "question_text" not in plan.split("Exchange")[0]


def test_perceptron_learns_from_wide_sparse_rows(spark):
    """As dense vectors, these made-up rows would take 4.8 GB; equal rows stored otherwise give equal scores."""
    width = 200_000
    rng = random.Random(5)
    rows = [(i, i % 2, Vectors.sparse(width, {i % 2: 1.0, rng.randrange(2, width): 1.0})) for i in range(3000)]
    schema = StructType().add("id", "long").add("target", "integer").add("features", VectorUDT())
    train = spark.createDataFrame(rows, schema)
    encoding = EncodingSettings(features="id_counts", model="mlp")
    few = train.where("id < 20")
    found = []
    for stored in (train, train.orderBy(F.desc("id")).repartition(3)):
        model, _ = tr.fit_model(stored, few, encoding, width, max_rounds=2, hidden=(2,))
        found.append({r["id"]: r["score"] for r in score(model, few, keep=("id",)).collect()})
    assert found[0] == found[1]
    assert min(v for k, v in found[0].items() if k % 2) > max(v for k, v in found[0].items() if not k % 2)


def test_pooled_features_sort_no_vectors(spark, examples, vectors):
    encoding = EncodingSettings(features="pooled_vectors", model="logistic", vector_dim=8)
    vocabulary = fe.fit_vocabulary(examples)
    rows = tr.featurize(examples, encoding, vocabulary, fe.embedding_matrix(spark, vocabulary, vectors, 8))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    # Object aggregates may sort and spill what they read: token ids are small, a vector for each position is not.
    objects = [line for line in plan.splitlines() if "ObjectHashAggregate" in line]
    assert objects and all("collect_list" in line for line in objects)
