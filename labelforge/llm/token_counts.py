"""Token counts of texts by a two-tier lookup on the map side.

A compact table of the most frequent pre-token groups and their token counts is sent to every
worker; what it lacks is encoded once per task and kept there. No pre-token is ever shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelforge.llm.tables import WHITE, ChunkTable, slices, tidy

# White space and the text after it: byte-level BPE patterns never join text with white space that follows it.
_groups = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


def frequent_groups(docs: DataFrame, text: str, size: int, sample_docs: int) -> list[str]:
    """The ``size`` most frequent pre-token groups in about ``sample_docs`` documents.

    The sample only decides which lookups are fast, never a count.
    """
    rows = docs.count()
    sample = docs.select(F.col(text).alias("text")).sample(min(1.0, sample_docs / max(rows, 1)), seed=7)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches, "text"):
            found = Counter(chain.from_iterable(map(_groups.findall, texts)))
            yield pa.RecordBatch.from_pydict({"piece": list(found), "n": list(found.values())},
                                             schema=pa.schema([("piece", pa.string()), ("n", pa.int64())]))

    top = (sample.mapInArrow(counted, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "piece").limit(size))
    return [r["piece"] for r in top.collect()]


def token_counts(docs: DataFrame, tokenizer: bytes, doc_id: str = "doc_id", text: str = "text",
                 frequent: int = 20_000, sample_docs: int = 2_000) -> DataFrame:
    """Count each whole text's tokens under a byte-level BPE ``tokenizer`` (the content of its JSON file).

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``. Null and empty
    texts have 0 of both. No begin or end tokens are added; a special token's string inside a text
    counts as that token, as the tokenizer's default is.
    """
    from tokenizers import Tokenizer

    top = frequent_groups(docs, text, frequent, sample_docs)
    encoded = Tokenizer.from_str(tokenizer.decode()).encode_batch_fast(top, add_special_tokens=False)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, dict(zip(top, map(len, encoded)))))

    def make() -> ChunkTable:
        model, lengths = shared.value
        own = Tokenizer.from_str(model.decode())
        return ChunkTable(lambda new: map(len, own.encode_batch_fast(new, add_special_tokens=False)), lengths)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = make()
        for rows, texts in slices(batches, "text"):
            groups = list(map(_groups.findall, texts))
            of = table.covering(groups).__getitem__
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array([sum(map(of, g)) for g in groups], pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(tidy(count), "doc_id long, n_bytes long, n_tokens long")
