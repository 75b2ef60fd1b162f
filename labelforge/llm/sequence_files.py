"""Packed training sequences as binary id matrices.

Every task cuts, packs and writes the documents it reads, so nothing is shuffled. Documents are
placed by best fit, longest first: a segment tree over remaining capacities finds the fullest
sequence that still has room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelforge.llm.tables import piece_chunks, piece_table, slices, tidy

SEQUENCES = ("sequence_id long, doc_ids array<long>, doc_starts array<int>, cu_seqlens array<int>, "
             "input_ids binary, position_ids binary")


class CapacityTree:
    """Open sequences by remaining capacity, with a search for the smallest capacity that suffices."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, capacity: int, sequence: int) -> None:
        if capacity:
            self.open[capacity].append(sequence)
            self._count(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the fullest open sequence with room for ``length``, and its capacity."""
        node = length + self.leaves
        while not self.counts[node]:  # climb until something lies to the right, then go down its left edge
            while node & 1:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return self.open[capacity].pop(), capacity


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Place items of at most ``capacity`` into few sequences; returns the items' indexes by sequence."""
    tree, sequences = CapacityTree(capacity), []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = tree.take(lengths[item])
        if found is None:
            sequences.append([])
            found = len(sequences) - 1, capacity
        sequences[found[0]].append(item)
        tree.put(found[1] - lengths[item], found[0])
    return sequences


def packed_sequences(docs: DataFrame, model: bytes, length: int = 2048, doc_id: str = "doc_id", text: str = "text",
                     tokens_at_once: int = 4_000_000) -> DataFrame:
    """Encode whole texts and pack them into id rows of ``length``, each document ending with the end id.

    Documents longer than ``length`` are cut without loss; only their last piece may be shorter.
    Each row holds one sequence: ``input_ids`` and ``position_ids`` are little-endian 16-bit matrices
    rows (padded with end ids and zeros), positions restart at 0 with each segment, ``cu_seqlens`` are
    the cumulative segment lengths (the last one is the number of real tokens), ``doc_ids`` and
    ``doc_starts`` say which document each segment comes from and where in it the segment begins.
    Null and empty texts hold the end id alone. A task packs ``tokens_at_once`` tokens together, which
    bounds its memory; one sequence of each such group may stay part-filled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(pieces: list[tuple[int, int, np.ndarray]], first: int, end: int) -> pa.RecordBatch:
        sequences = best_fit_decreasing([len(p[2]) for p in pieces], length)
        out: dict[str, list] = {name.split()[0]: [] for name in SEQUENCES.split(", ")}
        steps = np.arange(length, dtype="<u2")
        for i, members in enumerate(sequences):
            ids, positions = np.full(length, end, dtype="<u2"), np.zeros(length, dtype="<u2")
            ends = [0]
            for m in members:
                at, n = ends[-1], len(pieces[m][2])
                ids[at:at + n], positions[at:at + n] = pieces[m][2], steps[:n]
                ends.append(at + n)
            for name, value in zip(out, (first + i, [pieces[m][0] for m in members], [pieces[m][1] for m in members],
                                         ends, ids.tobytes(), positions.tobytes())):
                out[name].append(value)
        return pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("sequence_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int32())),
            ("cu_seqlens", pa.list_(pa.int32())), ("input_ids", pa.binary()), ("position_ids", pa.binary())]))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        table = piece_table(shared.value, "<u2")
        end = sentencepiece.SentencePieceProcessor(model_proto=shared.value).eos_id()
        closing = np.array([end], dtype="<u2").tobytes()
        first, held, pieces = TaskContext.get().partitionId() << 33, 0, []
        for batch, texts in slices(batches, "text"):
            chunks = list(map(piece_chunks, texts))
            of = table.covering(chunks).__getitem__
            for doc, c in zip(batch.column("doc_id").to_pylist(), chunks):
                ids = np.frombuffer(b"".join(map(of, c)) + closing, dtype="<u2")
                pieces += [(doc, at, ids[at:at + length]) for at in range(0, len(ids), length)]
                held += len(ids)
                if held >= tokens_at_once:
                    done = rows(pieces, first, end)
                    yield done
                    first, held, pieces = first + done.num_rows, 0, []
        if pieces:
            yield rows(pieces, first, end)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        tidy(pack), SEQUENCES)


def write_sequences(docs: DataFrame, path: str, model: bytes, length: int = 2048, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Write the packed sequences of ``docs`` as Parquet files into the new folder ``path``, and return them as read back.

    Every task writes its own files. A folder that exists is left alone and raises an error.
    """
    packed_sequences(docs, model, length, doc_id, text).write.parquet(path)
    return docs.sparkSession.read.parquet(path)
