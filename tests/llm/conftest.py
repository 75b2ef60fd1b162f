"""Fixtures of the corpus tests: small made-up documents with odd rows among them, and tokenizer files."""

from __future__ import annotations

import os
import random

import pytest

from labelforge.llm.tables import read_model

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rnd: random.Random, words: int, letters: str = "abcdefgh") -> str:
    """Invented words."""
    return " ".join("".join(rnd.choice(letters) for _ in range(rnd.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up edge cases: null, empty, blank, very long, other scripts, special strings, repeated rows."""
    rnd = random.Random(4)
    long = prose(rnd, 30_000)
    return [None, "", "   ", "\n\n", "a", " a  b ", "Tab\there", "x\x1cy z", "▁ marker ▁▁", "<|endoftext|> and </s> <s>",
            "漢字 かな 🙂 é É ß", "ends in space ", "don't WE'LL 123 4.5", long, long, "same text", "same text",
            "　wide spaces here\x85"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    return spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(odd_texts)], DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def model():
    return lambda name: read_model(os.environ["TOKENIZER_DIR"], name)
