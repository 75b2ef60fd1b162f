"""SentencePiece encoding and decoding of whole texts.

Pieces of the model never cross the marker that stands for a space, so a text is cut before its
markers, each distinct marked word is segmented once, and the ids are joined back by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelforge.llm.tables import piece_chunks, piece_table, slices, tidy


def encode_pieces(docs: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text",
                  decoded: bool = False) -> DataFrame:
    """Encode each whole text with a SentencePiece BPE ``model`` (the content of its file), end id last.

    Returns one row per input row: ``doc_id``, ``ids`` (array of int) and, with ``decoded``, the text
    that the model makes of those ids again. Null and empty texts hold the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        table = piece_table(shared.value, "<i4")
        end = np.array([processor.eos_id()], dtype="<i4").tobytes()
        for rows, texts in slices(batches, "text", 1_000_000):
            chunks = list(map(piece_chunks, texts))
            of = table.covering(chunks).__getitem__
            packed = [b"".join(map(of, c)) + end for c in chunks]
            ids = np.frombuffer(b"".join(packed), dtype="<i4")
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
            columns = [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))]
            if decoded:
                columns.append(pa.array([processor.decode(np.frombuffer(p, dtype="<i4").tolist()) for p in packed],
                                        pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"][:len(columns)])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(tidy(encode), "doc_id long, ids array<int>" + (", decoded string" if decoded else ""))
