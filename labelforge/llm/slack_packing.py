"""Packing of documents into as few fixed-length sequences as possible, by minimum bin slack.

How many pieces there are of each length is all that packing needs: at most one count per length,
whatever the size of the corpus. On these counts, a subset-sum search over bitsets finds the fullest
combination for a sequence, which is used as often as the counts allow and then removed. Pieces are
numbered within their length and look up their place in the resulting plan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelforge.llm.tables import slices, small_batches, tidy, word_chunks, word_table
from labelforge.session import materialize


def fullest(counts: list[int], capacity: int, longest: int) -> dict[int, int]:
    """The fullest feasible combination that holds one piece of ``longest``, longer pieces preferred.

    Bit ``t`` of a set says that total ``t`` can be reached. Walking the sets back gives the pieces.
    """
    room = capacity - longest
    reach, steps = [1], []
    mask, goal = (1 << (room + 1)) - 1, 1 << room
    for length in range(min(longest, room), 0, -1):
        for _ in range(min(counts[length] - (length == longest), room // length)):
            wider = (reach[-1] | reach[-1] << length) & mask
            if wider == reach[-1]:
                break
            reach.append(wider)
            steps.append(length)
        if reach[-1] & goal:
            break
    total = reach[-1].bit_length() - 1
    chosen = {longest: 1}
    for i in range(len(steps), 0, -1):
        if not reach[i - 1] >> total & 1:
            chosen[steps[i - 1]] = chosen.get(steps[i - 1], 0) + 1
            total -= steps[i - 1]
    return chosen


def slack_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: (length, first number, last number, first sequence, offset in it).

    Pieces of a length with numbers first to last go to consecutive sequences, at the same offset.
    """
    left = [counts.get(n, 0) for n in range(capacity + 1)]
    used, plan, sequence = [0] * (capacity + 1), [], 0
    for longest in range(capacity, 0, -1):
        while left[longest]:
            chosen = fullest(left, capacity, longest)
            times = min(left[length] // n for length, n in chosen.items())
            offset = 0
            for length, n in chosen.items():
                for _ in range(n):
                    plan.append((length, used[length], used[length] + times - 1, sequence, offset))
                    used[length] += times
                    offset += length
                left[length] -= n * times
            sequence += times
    return plan


def cut_documents(docs: DataFrame, tokenizer: bytes, capacity: int, end_id: int, doc_id: str, text: str) -> DataFrame:
    """Pieces of at most ``capacity`` tokens, with their ids and a number among the task's pieces of that length."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["doc_id", "piece", "start", "length", "ids", "task", "nth"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(shared.value)
        closing = np.array([end_id], dtype="<u4").tobytes()
        task, seen, width = TaskContext.get().partitionId(), [0] * (capacity + 1), 4 * capacity
        for batch, texts in slices(batches, "text"):
            chunks = list(map(word_chunks, texts))
            of = table.covering(chunks).__getitem__
            out: list[tuple] = []
            for doc, c in zip(batch.column("doc_id").to_pylist(), chunks):
                ids = b"".join(map(of, c)) + closing
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    n = len(part) // 4
                    out.append((doc, piece, at // 4, n, part, task, seen[n]))
                    seen[n] += 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        tidy(cut), "doc_id long, piece int, start long, length long, ids binary, task int, nth long")


@small_batches
def pack_documents(docs: DataFrame, tokenizer: bytes, capacity: int = 2048, end_id: int = 0,
                   doc_id: str = "doc_id", text: str = "text", of_ids: Column | None = None) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens, as few as found.

    A document is its token ids and ``end_id``; only longer ones are cut, and only the last piece may
    be shorter. Null and empty texts hold ``end_id`` alone. Returns one row per piece: ``doc_id``,
    ``piece``, ``start`` (the document's ids before it), ``length``, ``ids`` (little-endian 32-bit),
    ``sequence_id`` and ``offset``, its gapless place in that sequence. A caller that needs less than
    all ids gives an expression over ``ids`` as ``of_ids``, whose value then stands in their place.
    """
    spark = docs.sparkSession
    cut = cut_documents(docs, tokenizer, capacity, end_id, doc_id, text)
    pieces = materialize(cut if of_ids is None else cut.withColumn("ids", of_ids), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(slack_plan(counts, capacity) or [(0, 0, -1, 0, 0)],
                                 "length long, first long, last long, sequence long, offset long")
    numbered = pieces.join(bases, ["length", "task"]).withColumn("number", F.col("base") + F.col("nth"))
    places = F.broadcast(plan.withColumnRenamed("length", "planned"))  # a few rows per possible length
    here = (F.col("length") == F.col("planned")) & F.col("number").between(F.col("first"), F.col("last"))
    return numbered.join(places, here).select(
        "doc_id", "piece", "start", "length", "ids",
        (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset")
