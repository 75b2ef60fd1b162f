"""Removal of passages that repeat across a corpus, found by windows of three sentences.

Lines are cut into sentences, since a line can be a whole paragraph. Every run of three consecutive
sentences is hashed, and the first place of each window in the corpus stays. Later places are removed
by merging the sentences that their windows cover. Only hashes and positions are compared globally.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from labelforge.llm.tables import slices, tidy

WINDOW = 3
# A full stop after a single letter or digit is an initial or a number; wide stops need no space after them.
_sentence_end = re.compile(r"""[.!?…。！？](?:(?<=[。！？])(?![。！？])[”’»」』）]*\s*|(?<!\b\w\.)["'”’»)\]]*\s+)""")


def sentences(line: str) -> list[str]:
    """Cut a line after each sentence; the parts joined are the line. A line without a stop is one sentence."""
    ends = [0, *(m.end() for m in _sentence_end.finditer(line)), len(line)]
    return [line[a:b] for a, b in zip(ends, ends[1:]) if a < b]


def text_tag(text: str) -> Column:
    """30 bits of the text's hash, above 32 bits for places in it."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 34), 32)


def line_windows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per window of three sentences: document, the first one's place in it, 128-bit hash.

    The upper half of a place tells the texts of one id apart.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            docs, places, hashes = [], [], []
            for doc, tag, body in zip(rows.column("doc").to_pylist(), rows.column("tag").to_pylist(), texts):
                parts = [x for line in body.split("\n") for x in map(str.strip, sentences(line)) if x]
                for i in range(len(parts) - WINDOW + 1):
                    docs.append(doc)
                    places.append(tag + i)
                    hashes.append(xxhash.xxh3_128_digest("\n".join(parts[i:i + WINDOW])))
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(places, pa.int64()),
                                              pa.array(hashes, pa.binary())], names=["doc", "place", "window"])

    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc"),
                                                        text_tag(text).alias("tag"), F.col(text).alias("text"))
    return rows.mapInArrow(tidy(windows), "doc long, place long, window binary")


def repeated_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per document and text tag, the places (among its sentences) that later occurrences of a window cover."""
    windows = line_windows(docs, doc_id, text)
    at = F.struct("doc", "place")
    first = (windows.groupBy("window").agg(F.min(at).alias("first"), F.max(at).alias("last"))
             .where(F.col("first") < F.col("last")).select("window", "first"))
    covered = F.explode(F.sequence(F.col("place"), F.col("place") + (WINDOW - 1)))
    later = windows.join(first, "window").where(at > F.col("first")).select("doc", covered.alias("line"))
    line = F.col("line").bitwiseAND(F.lit(2**32 - 1)).cast("int")
    return later.groupBy("doc", (F.col("line") - line).alias("tag")).agg(F.collect_set(line).alias("lines"))


@F.pandas_udf(StringType())
def without_lines(text: pd.Series, lines: pd.Series) -> pd.Series:
    """Texts without the sentences at the given places; null where no places are given."""
    def kept(body: str, gone: set[int]) -> Iterator[str]:
        place = -1
        for line in body.split("\n"):
            left, cut = [], False
            for part in sentences(line):
                place += bool(part.strip())
                if part.strip() and place in gone:
                    cut = True
                else:
                    left.append(part)
            if not cut:
                yield line
            elif rest := "".join(left).rstrip():
                yield rest

    return pd.Series([None if gone is None else "\n".join(kept(body, set(gone))) for body, gone in zip(text, lines)],
                     dtype=object)


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        removed: str = "removed_lines") -> DataFrame:
    """Remove every passage of three or more sentences that already stands earlier in the corpus.

    Documents are ordered by ``doc_id``. Returns all rows and columns of ``docs`` with ``text``
    rewritten and the number of removed sentences in ``removed`` (a column of that name is replaced).
    A line end also ends a sentence, so lines without stops count as one each. Sentences are compared
    without surrounding white space; blank lines belong to no window and stay, and a line that loses
    all its sentences goes. Texts with fewer than three sentences, null texts and rows without an id
    stay as they are. Rows that repeat an id and text count as one document; different texts of one id are
    documents of their own. Each removed sentence still
    stands at an earlier place. Of a passage that begins or ends within a sentence, that part stays.
    A text can become empty.
    """
    found = repeated_lines(docs, doc_id, text)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       F.col(doc_id).cast("long").alias("key"), text_tag(text).alias("own"), F.col(text).alias("body"))
    joined = rows.join(found, (F.col("key") == F.col("doc")) & (F.col("own") == F.col("tag")), "left")
    hit = F.col("lines").isNotNull()
    # only texts that change are sent to Python
    joined = joined.withColumn("changed", without_lines(F.when(hit, F.col("body")), F.col("lines")))
    return joined.select(*(F.when(hit, F.col("changed")).otherwise(F.col("body")).alias(c) if c == text
                           else F.col(f"row.`{c}`") for c in docs.columns if c != removed),
                         F.when(hit, F.size("lines")).otherwise(0).alias(removed))
