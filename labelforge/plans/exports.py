"""The daily export jobs: gated, versioned snapshots of the positive and negative datasets.

The positive job builds every selected reason's dataset in one scan of the questions, stages all
of them as one partitioned write, and then gates and publishes each partition on its own. The
negative job bounds itself by its own count, so its gate only guards against shrinking below the
last accepted count.

Each run leaves a marker in the target folder until it finishes. A rerun that finds the marker of
a stopped run of the same job and build resumes it: every publish first resolves its interrupted
step, and datasets the stopped run had already published are not published twice, so snapshots
and ledger end as one clean run leaves them. The stopped run's marker is kept and marked resumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelforge import settings
from labelforge.functions.text import label
from labelforge.operators import catalog as cat
from labelforge.plans import datasets as ds
from labelforge.sources import fs
from labelforge.sources import snapshots as snap
from labelforge.sources import warehouse as wh

POSITIVE_TABLES = ("questions", "deletion_reasons")
NEGATIVE_TABLES = ("questions", "premoderation", "answers", "answer_ratings", "question_tags", "tags")
DATASET_SCHEMA = "question_id bigint, label string, decoded_title string, decoded_body string"


class SlugClash(ValueError):
    """Raised when two selected datasets would publish to the same path."""


def _relative(target: str, path: str) -> str:
    return path[len(target.rstrip("/")) + 1:]


def _start_run(spark: SparkSession, target: str, job: str, build: str) -> tuple[str, list[str]]:
    """Mark an export run as started. Returns this run's marker and the markers of earlier runs of
    the same job and build that stopped before finishing (and were not resumed since)."""
    base = f"{target.rstrip('/')}/.{job}-export-{build}"
    stopped = [m for m in fs.glob(spark, f"{base}.running-*")
               if not fs.exists(spark, m.replace(".running-", ".resumed-"))]
    marker = f"{base}.running-{uuid.uuid4().hex[:12]}"
    fs.write_text(spark, marker, build)
    return marker, stopped


def _finish_run(spark: SparkSession, marker: str, stopped: list[str]) -> None:
    """Record that the stopped runs were resumed, and remove this run's own marker."""
    for m in stopped:
        fs.write_text(spark, m.replace(".running-", ".resumed-"), "resumed")
    fs.remove_own(spark, marker)


def positive_export(spark: SparkSession, root: str, target: str, ledger_path: str,
                    allow: str = f"{settings.CONTENT}.{settings.CONTACT_REQUEST}", build: str = settings.BUILD,
                    prefix: str = settings.POSITIVE_PREFIX, content: str = settings.CONTENT,
                    service: str = settings.SERVICE) -> DataFrame:
    """Publish one snapshot per selected deletion reason; one result row per selected reason.

    The staged rows are balanced over tasks by size, so that a small dataset has one file and the
    number of writers grows with a large one.
    """
    wh.check_schema(spark, root, POSITIVE_TABLES)
    questions, reasons = (wh.read_table(spark, root, t) for t in POSITIVE_TABLES)
    catalog = cat.dataset_catalog(reasons, content, build, prefix)
    # One row per selected reason (bounded by the allow-list): the job publishes each separately.
    selected = cat.selected_datasets(spark, catalog, allow, content).select("dataset", "slug").collect()
    slugs = [r["slug"] for r in selected]
    clashes = sorted({s for s in slugs if slugs.count(s) > 1})
    if clashes:
        raise SlugClash(f"selected datasets share the paths of slugs {clashes}")
    if not selected:
        return snap.results_frame(spark, []).drop("published_rows")
    marker, stopped = _start_run(spark, target, "positive", build)

    index = spark.createDataFrame([(i, r["dataset"]) for i, r in enumerate(selected)], "_part int, reason string")
    chosen = reasons.join(F.broadcast(index), "reason")
    # Reason rows per selected reason, including ids missing from the questions: each dataset's bound.
    expected = {r["reason"]: int(r["n"]) for r in chosen.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = (chosen.select(F.col("question_id").alias("id"), "reason", "_part")
            .join(questions.select("id", "title", "body"), "id"))
    staged = ds.labelled_rows(rows, label(F.col("reason")), carry=("_part",))
    staged = staged.hint("rebalance", F.col("_part"))
    staging = f"{target.rstrip('/')}/.staging-{uuid.uuid4().hex[:12]}"
    staged.write.partitionBy("_part").parquet(staging)

    results = []
    for i, r in enumerate(selected):
        stage = f"{staging}/_part={i}"
        if not fs.exists(spark, stage):
            spark.createDataFrame([], DATASET_SCHEMA).write.parquet(stage)
        path = snap.snapshot_path(target, prefix, r["slug"], build)
        results.append(snap.publish_staged(spark, stage, path, r["dataset"], expected.get(r["dataset"], 0),
                                           ledger_path, content, service, build, resuming=bool(stopped)))
    fs.remove_own(spark, staging)
    _finish_run(spark, marker, stopped)
    for res in results:
        res.path = _relative(target, res.path)
    return snap.results_frame(spark, results).drop("published_rows")


def negative_export(spark: SparkSession, root: str, target: str, ledger_path: str, build: str = settings.BUILD,
                    name: str = settings.NEGATIVE_NAME, prefix: str = settings.NEGATIVE_PREFIX,
                    content: str = settings.CONTENT, service: str = settings.SERVICE) -> DataFrame:
    """Publish the negative dataset, bounded by its own count; one result row."""
    wh.check_schema(spark, root, NEGATIVE_TABLES)
    rows = ds.negative_dataset(*(wh.read_table(spark, root, t) for t in NEGATIVE_TABLES))
    path = snap.snapshot_path(target, prefix, name, build)
    marker, stopped = _start_run(spark, target, "negative", build)
    result = snap.publish(spark, rows, path, name, None, ledger_path, content, service, build,
                          resuming=bool(stopped))
    _finish_run(spark, marker, stopped)
    result.path = _relative(target, result.path)
    return snap.results_frame(spark, [result]).drop("published_rows")
