"""Rows that repeat an id, once or with another text, and columns named like the operators' own. All rows are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from labelforge.llm import binary_codes, hash_forest, language, line_windows, near_text, quality
from labelforge.llm.tables import ChunkTable
from tests.llm.conftest import DOCS, prose


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], DOCS)


def test_no_text_is_lost_for_its_id(spark):
    shared, own = "One was. Two came. Three went.", "Own first. Own second. Own third."
    docs = docs_of(spark, [(1, shared), (7, own), (7, shared), (7, own), (8, own)])
    found = sorted((r["doc_id"], r["text"], r["removed_lines"]) for r in line_windows.drop_repeated_lines(docs).collect())
    assert [(i, n) for i, _, n in found] == [(1, 0), (7, 3), (7, 0), (7, 0), (8, 3)]
    assert all(t == own for i, t, n in found if i == 7 and not n)


def test_passages_equal_brute_force(spark):
    """Texts of few different sentences, so that windows overlap, repeat within texts and across them."""
    rnd = random.Random(12)
    texts = {i: [f"S {rnd.randint(0, 5)}." for _ in range(rnd.randint(0, 9))] for i in range(60)}
    seen, expected = set(), {}
    for i, parts in texts.items():
        gone = set()
        for at in range(len(parts) - 2):
            window = tuple(parts[at:at + 3])
            if window in seen:
                gone |= {at, at + 1, at + 2}
            seen.add(window)
        expected[i] = ([p for at, p in enumerate(parts) if at not in gone], len(gone))
    docs = docs_of(spark, [(i, "\n".join(parts)) for i, parts in texts.items()]).repartition(4)
    found = {r["doc_id"]: ((r["text"].split("\n") if r["text"] else []), r["removed_lines"])
             for r in line_windows.drop_repeated_lines(docs).collect()}
    assert found == expected


def test_near_duplicates_of_repeated_rows(spark):
    rnd = random.Random(3)
    words = prose(rnd, 60).split()
    near = [*words[:-1], "else"]
    rows = [(5, " ".join(words))] * 40 + [(6, " ".join(near))] * 3 + [(9, prose(rnd, 30)), (9, " ".join(words))]
    found = near_text.near_duplicates(docs_of(spark, rows)).select("doc_id", "component_id").collect()
    assert len(found) == len(rows)
    assert {r["component_id"] for r in found if r["doc_id"] in (5, 6)} == {5}


def test_vectors_loaded_twice(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(60, 16)))]
    rows += [(60, (np.array(rows[0][1]) * 1.01).tolist())]
    schema = "vec_id long, embedding array<double>"
    once, twice = (spark.createDataFrame(r, schema) for r in (rows, [*rows, *rows[:5], *rows[:5]]))
    links = [sorted(tuple(r) for r in binary_codes.near_duplicate_vectors(d).distinct().collect()) for d in (once, twice)]
    assert links[0] == links[1] and (0, 1, 0, True) in links[0]
    assert binary_codes.near_duplicate_vectors(twice).count() == 71
    nearest = [sorted(map(tuple, hash_forest.search(d, d.where("vec_id < 5"), k=7).collect())) for d in (once, twice)]
    assert nearest[0] == nearest[1] and len(nearest[0]) == 35


def test_stages_keep_columns_with_names_of_their_own(spark, sf0001):
    names = ["language", "score", "removed", "key", "content", "first", "last"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({n: F.lit(n) for n in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.select(*names).distinct().collect() == [tuple(names)]


def test_one_of_each_keeps_other_texts_of_an_id(spark):
    rnd = random.Random(1)
    copied, unique = prose(rnd, 40), prose(rnd, 40)
    docs = docs_of(spark, [(1, copied), (7, copied + " more"), (7, unique)])
    found = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert len(found) == 2 and unique in {r["text"] for r in found}


def test_languages_in_three_scripts(spark):
    """Invented words over letters of each script; the last one has thousands of them."""
    rnd = random.Random(7)
    letters = {"aa": "abcdefghijklm", "bb": "абвгдежзиклмн", "cc": [chr(0x4E00 + i) for i in range(3000)]}
    words = {n: [["".join(rnd.choice(of) for _ in range(rnd.randint(1, 3))) for _ in range(300)]][0] for n, of in letters.items()}
    rows = [(i, " ".join(rnd.choices(words[n], k=80)), n) for i, n in enumerate(list(words) * 30)]
    asked = [(i, t) for i, t, _ in rows[60:]] + [(1000, "½ ² 12"), (1001, None), (1002, "")]
    model = language.fit_languages(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"))
    found = language.predict_language(spark.createDataFrame(asked, "doc_id long, text string"), model)
    got = {r["doc_id"]: r["language"]["lang_pred"] for r in found.collect()}
    assert got == {i: n for i, _, n in rows[60:]} | {1000: "und", 1001: "und", 1002: "und"}


def test_pairs_cost_linear_time_and_equal_their_sum():
    rng = np.random.default_rng(4)
    model = quality.QualityModel(0.3, rng.normal(size=9), rng.normal(size=(9, 4)), np.zeros((0, 0)))
    text, feature, value = np.repeat([0, 1, 2], [4, 1, 6]), np.array([0, 2, 5, 8, 3, 0, 1, 2, 3, 4, 7]), rng.normal(size=11)
    found = quality.raw_scores(model, text, feature, value, 3)[0]
    for t in range(3):
        f, x = feature[text == t], value[text == t]
        pairs = sum(model.factors[f[i]] @ model.factors[f[j]] * x[i] * x[j] for i in range(len(f)) for j in range(i))
        assert found[t] == pytest.approx(0.3 + model.weights[f] @ x + pairs)


def test_chunk_tables_stay_small_in_any_script():
    table = ChunkTable(lambda new: map(len, new), {"often": 5}, limit=20_000)
    for start in range(0, 3000, 100):
        chunks = [*map(str, range(start, start + 100)), "x" * 5000 + str(start), "often"]
        assert {c: table.covering([chunks])[c] for c in chunks} == {c: len(c) for c in chunks}
        assert len(table.values) < 300 and sum(len(c) > 64 for c in table.values) == 1
