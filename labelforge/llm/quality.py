"""Text quality scores from a factorisation machine.

A text is described by its hashed words, by statistics of its structure in bins, and by its recorded
length. Every pair of these features interacts through short factors, and all pairs together cost
linear time: their sum is half the difference between the squared sum and the sum of squares.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelforge.llm.tables import ChunkTable, hand_back_memory, text_cuts

WORDS = 1 << 14  # buckets of hashed words
BINS = 16  # per statistic
STATISTICS = ("words", "letters per word", "capitals", "signs", "digits", "repeats of the word before",
              "distinct words", "lines per word", "recorded length")
FEATURES = WORDS + BINS * len(STATISTICS)


class QualityModel(NamedTuple):
    bias: float
    weights: np.ndarray  # one per feature
    factors: np.ndarray  # one short row per feature
    edges: np.ndarray  # inner bin edges, one row per statistic


# By character: letter, digit or other sign, and capital.
_kinds = np.array([[c.isupper(), c.isalpha(), c.isdigit(), not c.isalpha() and not c.isdigit()]
                   for c in map(chr, range(0x32000))])  # no letters beyond


def _word_values(words: list[str]) -> list[int]:
    """Each word's bucket and its capitals, letters, digits and other signs (255 at most each) in one number."""
    if not words:
        return []
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    starts = np.cumsum([0, *map(len, words[:-1])])
    counts = np.minimum(np.add.reduceat(_kinds[np.minimum(codes, len(_kinds) - 1)], starts, axis=0, dtype=np.int64), 255)
    buckets = np.array([zlib.crc32(w.encode()) for w in map(str.lower, words)], dtype=np.int64) % WORDS
    return (buckets + (counts << np.arange(16, 48, 8)).sum(axis=1)).tolist()


def describe(texts: list[str], recorded: np.ndarray, table: ChunkTable) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, word bucket) pairs, sorted, as two arrays; each text's word count; its statistics."""
    words = list(map(str.split, texts))
    of = table.covering(words).__getitem__
    sizes = np.array(list(map(len, words)), dtype=np.int64)
    values = np.fromiter(map(of, chain.from_iterable(words)), dtype=np.int64, count=int(sizes.sum()))
    text = np.repeat(np.arange(len(texts)), sizes)
    pairs = np.unique(text * WORDS + (values & (WORDS - 1)))

    def total(x: np.ndarray) -> np.ndarray:
        return np.bincount(text, weights=x, minlength=len(texts))

    capitals, letters, digits, signs = (total(values >> shift & 255) for shift in (16, 24, 32, 40))
    again = np.zeros(len(values))
    again[1:] = (values[1:] == values[:-1]) & (text[1:] == text[:-1])
    n = np.maximum(sizes, 1)
    distinct = np.bincount(pairs // WORDS, minlength=len(texts))
    chars = np.maximum(letters + digits + signs, 1)
    lines = np.array([t.count("\n") for t in texts])
    statistics = np.stack([np.log1p(sizes), letters / n, capitals / np.maximum(letters, 1), signs / chars,
                           digits / chars, total(again) / n, distinct / np.sqrt(n), lines / n, np.log1p(recorded)])
    return pairs // WORDS, pairs % WORDS, distinct, statistics


def features(texts: list[str], recorded: np.ndarray, edges: np.ndarray | None, table: ChunkTable,
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows (text, feature, value), sorted by text, and the statistics they come from.

    Words share a total square of 1; each statistic switches on the feature of its bin.
    """
    text, bucket, distinct, statistics = describe(texts, recorded, table)
    value = 1 / np.sqrt(distinct[text])
    if edges is not None:
        bins = np.stack([np.searchsorted(e, s) + WORDS + BINS * i for i, (e, s) in enumerate(zip(edges, statistics))])
        text = np.concatenate([text, np.tile(np.arange(len(texts)), len(bins))])
        bucket = np.concatenate([bucket, bins.ravel()])
        value = np.concatenate([value, np.ones(bins.size)])
        order = np.argsort(text, kind="stable")
        text, bucket, value = text[order], bucket[order], value[order]
    return text, bucket, value, statistics


def sample_features(texts: list[str], recorded: np.ndarray, edges: np.ndarray | None = None) -> list[np.ndarray]:
    """``features`` of many texts, described a part at a time to save memory."""
    parts, table = [], ChunkTable(_word_values)
    for cut in text_cuts(texts, 1_000_000):
        text, *rest = features(texts[cut], recorded[cut], edges, table)
        parts.append((text + cut.start, *rest))
    return [np.concatenate(column, axis=-1) for column in zip(*parts)]


def raw_scores(model: QualityModel, text: np.ndarray, feature: np.ndarray, value: np.ndarray, n: int,
               ) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each of ``n`` texts (each with a feature or more), and its sums of factors."""
    starts = np.searchsorted(text, np.arange(n))
    weighted = model.factors[feature] * value[:, None]
    sums = np.add.reduceat(weighted, starts, axis=0)
    squares = np.add.reduceat((weighted ** 2).sum(axis=1), starts)
    linear = np.add.reduceat(model.weights[feature] * value, starts)
    return model.bias + linear + ((sums ** 2).sum(axis=1) - squares) / 2, sums


def fit_machine(texts: list[str], recorded: np.ndarray, labels: np.ndarray, rank: int = 6, rounds: int = 8,
                rate: float = 0.1, decay: float = 1e-4, batch: int = 128, seed: int = 11) -> QualityModel:
    """Fit by stochastic gradient steps, each feature with its own falling rate."""
    rng = np.random.default_rng(seed)
    statistics = sample_features(texts, recorded)[3]
    edges = np.quantile(statistics, np.arange(1, BINS) / BINS, axis=1).T
    text, feature, value, _ = sample_features(texts, recorded, edges)
    ends = np.searchsorted(text, np.arange(len(texts) + 1))
    share = np.clip(labels.mean(), 0.01, 0.99)
    bias, weights, factors = np.log(share / (1 - share)), np.zeros(FEATURES), rng.normal(0, 0.02, (FEATURES, rank))
    seen_weights, seen_factors = np.full(FEATURES, 1e-2), np.full((FEATURES, rank), 1e-2)
    for _ in range(rounds):
        order = rng.permutation(len(texts))
        for rows in np.array_split(order, -(-len(order) // batch)):
            sizes = ends[rows + 1] - ends[rows]
            at = np.repeat(ends[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            own, f, x = np.repeat(np.arange(len(rows)), sizes), feature[at], value[at]
            odds, sums = raw_scores(QualityModel(bias, weights, factors, edges), own, f, x, len(rows))
            error = (1 / (1 + np.exp(-odds)) - labels[rows])[own] * x
            used, slot = np.unique(f, return_inverse=True)
            g = np.bincount(slot, weights=error) / len(rows) + decay * weights[used]
            each = error[:, None] * (sums[own] - factors[f] * x[:, None])
            h = np.stack([np.bincount(slot, weights=c) for c in each.T], axis=1) / len(rows) + decay * factors[used]
            seen_weights[used] += g ** 2
            seen_factors[used] += h ** 2
            weights[used] -= rate * g / np.sqrt(seen_weights[used])
            factors[used] -= rate * h / np.sqrt(seen_factors[used])
    return QualityModel(float(bias), weights, factors, edges)


def _recorded(length: str | None) -> Column:
    """The recorded length, or -1 below any real one where it is missing."""
    return F.coalesce(F.greatest(F.col(length).cast("double"), F.lit(0.0)), F.lit(0.0)) if length else F.lit(0.0)


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                length: str | None = "n_chars", label: str = "quality", sample: int = 3_000) -> QualityModel:
    """Fit on about ``sample`` labelled documents, drawn by a hash of their id.

    ``labels`` holds ``doc_id`` and ``label`` (1 good, 0 bad; nulls are left out). The sample bounds
    what reaches the driver. Without any labelled document, every text later scores one half.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
             .select(F.col(doc_id).alias("labelled"), F.col(label).cast("int").alias("label")))
    share = min(1.0, sample / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("labelled", F.lit(5)), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = (docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                        _recorded(length).alias("length"))
            .join(F.broadcast(drawn), F.col("id") == F.col("labelled"))  # about ``sample`` rows
            .select("id", "text", "length", "label").toPandas().sort_values(["id", "text"]))
    if rows.empty:
        return QualityModel(0.0, np.zeros(FEATURES), np.zeros((FEATURES, 1)), np.zeros((len(STATISTICS), BINS - 1)))
    return fit_machine(rows["text"].tolist(), rows["length"].to_numpy(), rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", length: str | None = "n_chars",
                  into: str = "quality_score") -> DataFrame:
    """Add each whole text's score between 0 (bad) and 1 (good) to ``docs``, as column ``into``.

    Null texts score as empty ones, and a missing recorded length counts as 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of features

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        table = ChunkTable(_word_values)
        for batch, lengths in batches:
            texts, recorded = [t or "" for t in batch], lengths.to_numpy()
            odds = [np.zeros(0)]
            for cut in text_cuts(texts, 500_000):
                text, feature, value, _ = features(texts[cut], recorded[cut], shared.value.edges, table)
                odds.append(raw_scores(shared.value, text, feature, value, len(texts[cut]))[0])
            yield pd.Series(1 / (1 + np.exp(-np.concatenate(odds))))
        del table
        hand_back_memory()

    return docs.withColumn(into, score(F.col(text), _recorded(length)))
