"""Laws of the text cleaning on random Unicode text: never null, idempotent, no markup left,
single spaces only, no leading or trailing space; word counts are never negative."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from labelforge.functions.text import clean_text, word_count

PIECES = st.one_of(st.text(max_size=30), st.sampled_from(["<b>", "</p>", "<a href='x'>", "http://x.y/z?q=1",
                                                          "https://ä.example", " ", "\t", "\n", " ", "<", ">"]))
TEXTS = st.lists(st.lists(PIECES, max_size=8).map("".join), min_size=1, max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_clean_text_laws(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)] + [(len(texts), None)]
    df = spark.createDataFrame(rows, "i int, t string")
    once = df.select("i", clean_text("t").alias("c"), word_count("t").alias("n"))
    twice = once.select("i", "c", clean_text("c").alias("cc"), "n")
    for r in twice.collect():
        assert r["c"] is not None and r["c"] == r["cc"]
        assert "<" not in r["c"] and "  " not in r["c"] and r["c"] == r["c"].strip(" ")
        assert r["n"] is None or r["n"] >= 0
