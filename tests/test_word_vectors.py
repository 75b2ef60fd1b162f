"""Word vectors: neighbour counts against a plain count, and likeness of words with the same company."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from labelforge import queries
from labelforge.operators import word_vectors as wv
from labelforge.sources.feature_tables import load_vectors


def test_neighbour_counts_equal_a_plain_count(spark):
    rnd = random.Random(2)
    texts = [[rnd.choice("abcde") for _ in range(n)] for n in (0, 1, 2, 3, 9, 40)]
    landmarks = {"a": 0, "c": 1, "unseen": 2}
    want = Counter((t[i], landmarks[t[j]]) for t in texts for i in range(len(t)) for j in range(len(t))
                   if i != j and abs(i - j) <= 3 and t[j] in landmarks)
    found = wv.neighbour_counts(spark.createDataFrame([(t,) for t in texts], "words array<string>"),
                                spark.createDataFrame(list(landmarks.items()), "token string, landmark int"), 3)
    assert {(r["token"], r["landmark"]): r["n"] for r in found.collect()} == dict(want)


def test_words_in_the_same_company_are_alike(spark):
    rnd = random.Random(5)
    topics = [[f"{t}{i}" for i in range(12)] for t in "xy"]
    rows = [(" ".join(rnd.choice(topics[n % 2]) for _ in range(12)),) for n in range(200)]
    rows += [(None,), ("",), ("  ",), ("rare rare",)] + [("alone",)] * 5  # texts made up for the test
    found = {r["token"]: r for r in wv.learn_vectors(spark.createDataFrame(rows, "text string"), dim=30).collect()}
    assert set(found) == {*topics[0], *topics[1], "alone"}
    counts = Counter(w for (t,) in rows for w in (t or "").split())
    assert all(r["freq"] == counts[t] for t, r in found.items())
    vectors = {t: np.array(r["vector"]) for t, r in found.items()}
    assert all(len(v) == 30 and np.linalg.norm(v) == pytest.approx(1, abs=1e-5) for v in vectors.values())
    x, y = (np.stack([vectors[w] for w in t]) for t in topics)
    assert (x @ x.T).mean() > (x @ y.T).mean() + 0.3


def test_no_texts_give_no_vectors(spark):
    assert wv.learn_vectors(spark.createDataFrame([], "text string")).count() == 0


def test_vectors_can_stand_in_for_the_pretrained_table(spark, odd):
    learned = queries.train_word_vectors(spark, odd)
    path = learned.inputFiles()[0].rsplit("/", 1)[0]
    usable = load_vectors(spark, path)
    assert usable.count() == learned.count() == learned.select("token").distinct().count() > 0
