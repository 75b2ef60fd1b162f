"""The negative dataset kept right while questions are deleted and restored.

Changes arrive as a stream. Spark's state holds the newest change of each question, so late, repeated and
reordered ones make no difference. The table is kept in buckets by question: a micro-batch writes the
buckets it touches anew, under its own number, and then notes which ones these are. Readers take each
bucket's newest noted version, so withdrawn questions are gone from it, and a batch that is run again after
a stop replaces what it wrote before.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelforge import settings
from labelforge.functions.text import label
from labelforge.plans import datasets as ds
from labelforge.session import materialize
from labelforge.sources import fs

BUCKETS = 64
ROWS = "question_id bigint, label string, decoded_title string, decoded_body string, batch int, bucket int"


def read_negatives(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The dataset as of the newest batch (or the newest one ``before`` a batch), with its ``bucket``."""
    noted = spark.read.schema("bucket int, batch int").parquet(f"{out}/written")
    if before is not None:
        noted = noted.where(F.col("batch") < before)
    newest = noted.groupBy("bucket").agg(F.max("batch").alias("batch"))  # one row per bucket
    rows = spark.read.schema(ROWS).parquet(f"{out}/rows")
    return rows.join(F.broadcast(newest), ["bucket", "batch"], "left_semi").select(*ds.DATASET_COLUMNS, "bucket")


def _write(rows: DataFrame, buckets: list[int], out: str, batch: int) -> None:
    rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{out}/rows/batch={batch}")
    rows.sparkSession.createDataFrame([(b,) for b in buckets], "bucket int").coalesce(1).write.mode("overwrite").parquet(
        f"{out}/written/batch={batch}")


def negatives_stream(changes: DataFrame, questions: DataFrame, premoderation: DataFrame, answers: DataFrame,
                     ratings: DataFrame, question_tags: DataFrame, tags: DataFrame, out: str, checkpoint: str,
                     cutoff: datetime = settings.RECENT_CUTOFF, available_now: bool = True):
    """Keep the negative dataset under ``out`` while ``changes`` (change_id, question_id, is_deleted) arrive.

    A question's flag is that of its change with the highest ``change_id``, or its own without changes; 0 is live.
    Starts from the dataset without changes. Returns the StreamingQuery.
    """
    spark = questions.sparkSession
    candidates = ds.negative_candidates(premoderation, answers, ratings, question_tags, tags).withColumnRenamed(
        "question_id", "id")
    possible = questions.join(candidates, "id").where(ds.may_be_negative(cutoff)).dropDuplicates(["id"])
    bucket = F.pmod(F.xxhash64("question_id"), F.lit(BUCKETS)).cast("int")
    rows = materialize(ds.labelled_rows(possible, label(settings.NEGATIVE_LABEL), ["is_deleted"]).withColumn(
        "bucket", bucket), "possible-negatives")
    if not fs.exists(spark, f"{out}/written/batch=-1/_SUCCESS"):
        _write(rows.where("is_deleted = 0").drop("is_deleted"), list(range(BUCKETS)), out, -1)

    newest = changes.groupBy("question_id").agg(F.max(F.struct("change_id", "is_deleted")).alias("newest")).select(
        "question_id", F.col("newest.is_deleted").alias("now_deleted"))

    def merge(changed: DataFrame, batch: int) -> None:
        affected = rows.join(changed, "question_id").persist()
        touched = [r["bucket"] for r in affected.select("bucket").distinct().collect()]
        if touched:
            others = read_negatives(spark, out, batch).where(F.col("bucket").isin(touched)).join(
                affected.select("question_id"), "question_id", "left_anti")
            live = affected.where("now_deleted = 0").drop("is_deleted", "now_deleted")
            _write(others.unionByName(live), touched, out, batch)
        affected.unpersist()

    writer = newest.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
