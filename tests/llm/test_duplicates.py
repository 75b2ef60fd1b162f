"""Line windows, near-duplicate texts and near-duplicate vectors against brute force on made-up rows."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from labelforge.llm import binary_codes, components, hash_forest, line_windows, near_text
from tests.llm.conftest import DOCS, prose


def groups(nodes, links) -> dict:
    """The smallest node that each node reaches."""
    least = {n: n for n in nodes}
    while any(least[a] != least[b] for a, b in links):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_later_passages_go_and_the_first_stays(spark):
    a, b, c, d = "line a", "line b", "line c", "line d"
    texts = {1: [a, b, c, "own 1"], 2: ["own 2", a, "", b + " ", c], 3: [a, b, "own 3"], 4: [d, d, d, d], 5: [a, b], 6: None}
    docs = spark.createDataFrame([(i, None if t is None else "\n".join(t), "en", "s", 1) for i, t in texts.items()], DOCS)
    docs = docs.withColumnsRenamed({"source": "place", "lang": "lines"})  # names the operator uses itself
    found = {r["doc_id"]: r for r in line_windows.drop_repeated_lines(docs).collect()}
    assert found[1]["text"] == "\n".join(texts[1])
    assert (found[2]["text"], found[2]["removed_lines"]) == ("own 2\n", 3)
    assert found[3]["text"] == "\n".join(texts[3])
    assert (found[4]["text"], found[4]["removed_lines"]) == (d, 3)
    assert found[5]["text"] == "line a\nline b" and found[6]["text"] is None
    assert found[1]["place"] == "s" and found[1]["lines"] == "en"


def test_passages_within_lines_go(spark):
    passage = "One was here. Two, by J. R. Roe, came later! Did three?"
    texts = [f"Own start. {passage} Own end.", f"Other start. {passage} Other end.\nLast line", f"{passage}\nThird",
             "一つ目。二つ目！三つ目？四", "零。一つ目。二つ目！三つ目？", "By J. R. R. Roe", "For J. R. R. Poe"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_windows.drop_repeated_lines(docs).collect()}
    assert found == {0: (texts[0], 0), 1: ("Other start. Other end.\nLast line", 3), 2: ("Third", 3), 3: (texts[3], 0),
                     4: ("零。", 3), 5: (texts[5], 0), 6: (texts[6], 0)}


def test_near_duplicates_equal_brute_force(spark, odd_texts):
    rnd = random.Random(8)
    texts = dict(enumerate(odd_texts))
    for group in range(12):
        words = prose(rnd, 60).split()
        for copy in range(8):
            own = list(words)
            for _ in range(rnd.randint(0, 3)):
                own[rnd.randrange(60)] = prose(rnd, 1)
            texts[100 * (group + 1) + copy] = " ".join(own).upper() if copy == 3 else "\n".join(own)

    def shingles(text):
        words = [w for w in (text or "").encode().lower().split()]
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(i, j) for i, j in combinations(sets, 2)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    want = groups(sets, links)
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()] + [(None, "no id", None, None, None)], DOCS)
    found = near_text.near_duplicates(docs).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        if r["doc_id"] is None:
            assert r["kept"] and r["component_id"] is None
        else:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), want[r["doc_id"]])
            assert r["kept"] == (r["doc_id"] == r["component_id"])


def test_large_clumps_are_compared_in_blocks(spark, monkeypatch):
    rnd = random.Random(3)
    words = prose(rnd, 100).split()
    rows = [(i, " ".join(words[:60 + i % 41] + [f"w{i}"]), None, None, None) for i in range(90)]
    docs = spark.createDataFrame(rows, DOCS)
    whole = {r["doc_id"]: r["component_id"] for r in near_text.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_text, "BLOCK", 7)
    assert {r["doc_id"]: r["component_id"] for r in near_text.near_duplicates(docs).collect()} == whole
    assert len(set(whole.values())) < 90


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (None, 3)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(50)}}


def vectors() -> dict[int, list]:
    """Clusters at many distances around the limit, exact copies, and vectors that can't be compared."""
    rng = np.random.default_rng(6)
    rows = {}
    for group in range(20):
        centre = rng.normal(size=32)
        for copy in range(12):
            spread = (0, 0.03, 0.2, 0.3)[copy % 4]
            rows[group * 20 + copy] = (centre + spread * rng.normal(size=32)).tolist()
    return rows | {900: None, 901: [0.0] * 32, 902: [float("nan")] * 32, 903: [None] * 32, 904: [float("inf")] * 32}


def test_near_duplicate_vectors_equal_brute_force(spark):
    rows = vectors()
    known = [i for i in rows if i < 900]
    units = np.array([rows[i] for i in known])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    want = groups(rows, [(known[i], known[j]) for i, j in np.argwhere(linked) if i < j])
    table = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in binary_codes.near_duplicate_vectors(table, recall=0.999999).collect()}
    assert {i: found[i]["component_id"] for i in rows} == want
    assert [found[i]["n_links"] for i in known] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in rows if i >= 900)


def test_links_between_the_edges_of_neighbouring_groups_are_found(spark):
    rng = np.random.default_rng(12)
    size, groups_, bits = 64, 300, 17  # 1200 vectors try centres that agree in 17 bits

    def place(x):
        return binary_codes.bit_keys(binary_codes.encode(x[None])[0], 1, bits, 1)[0, 0]

    rows, pairs = [], 0
    while pairs < groups_:  # centre, member, member, centre along an arc: only the members are near each other
        a, b = np.linalg.qr(rng.normal(size=(size, 2)))[0].T
        arc = [np.cos(t) * a + np.sin(t) * b for t in np.radians([0, 12, 37, 49])]
        if place(arc[0]) == place(arc[1]) and place(arc[2]) == place(arc[3]):
            rows += [(4 * pairs + i, arc[j].tolist()) for i, j in enumerate((0, 3, 1, 2))]
            pairs += 1
    found = binary_codes.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found.where("vec_id % 4 = 3 and component_id = vec_id - 3").count() >= 0.97 * groups_


def test_search_finds_nearly_all_of_the_nearest(spark):
    rng = np.random.default_rng(2)
    rows = {i: (rng.normal(size=16) * rng.uniform(0.5, 2)).tolist() for i in range(600)} | {600: None, 620: [0.0] * 16}
    rows[601] = rows[0]
    table = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    found = hash_forest.search(table, table.where("vec_id % 20 = 0"), k=10).collect()
    known = {i: np.array(v) for i, v in rows.items() if v and any(v)}
    hits = 0
    for q in range(0, 600, 20):
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(abs(r["score"] - known[q] @ known[r["vec_id"]]) < 1e-12 for r in own)
        want = sorted((i for i in known if i != q), key=lambda i: (-(known[q] @ known[i]), i))[:10]
        hits += len(set(want) & {r["vec_id"] for r in own})
    assert hits >= 0.9 * 300 and {r["query_id"] for r in found} == set(range(0, 600, 20))
    assert hash_forest.search(table, table, k=1000).where("query_id = 1").count() == len(known) - 1


def test_empty_tables_give_empty_results(spark, no_docs):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_text.near_duplicates(no_docs).count() == line_windows.drop_repeated_lines(no_docs).count() == 0
    assert binary_codes.near_duplicate_vectors(none).count() == hash_forest.search(none, none).count() == 0
