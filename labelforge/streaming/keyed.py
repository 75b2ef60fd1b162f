"""Exactly-once outputs for streaming jobs.

``append_stream`` writes a stateless stream to a Parquet file sink, whose commit log makes each
micro-batch land exactly once across restarts.

``merge_new_keys`` keeps a keyed output table without duplicates: a stateful ``dropDuplicates`` on
the key (its state is checkpointed with each micro-batch) lets every key through once, and each
micro-batch's rows are written by ``foreachBatch`` to a folder named by the batch id, replacing that
folder. A batch replayed after a stop recomputes the same keys from the same committed state and
replaces its own folder, so nothing is lost or repeated. The per-batch transform runs with batch
semantics, so it may aggregate, join and score freely.

The deduplication state holds one entry per key ever emitted; for very large key spaces run the
session with the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

BATCH_COLUMN = "batch_id"


def append_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Start appending ``stream`` to a Parquet table at ``out``; returns the StreamingQuery."""
    writer = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def merge_new_keys(stream: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame], out: str,
                   checkpoint: str, available_now: bool = True):
    """Start merging rows with new keys into the table at ``out``; returns the StreamingQuery.

    ``transform`` turns one micro-batch of first-seen keys into output rows.
    """
    first_seen = stream.dropDuplicates([key])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # ``transform`` may read the batch several times; without the cache each read would run the stream's plan.
        batch.persist()
        # Only this batch's own folder is replaced: a replay of the batch rewrites its earlier attempt.
        transform(batch).write.mode("overwrite").parquet(f"{out}/{BATCH_COLUMN}={batch_id}")
        batch.unpersist()

    writer = first_seen.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_merged(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The merged table without its batch folders' column."""
    columns = [c.strip().split()[0] for c in schema.split(",")]
    return spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(out).select(*columns)
