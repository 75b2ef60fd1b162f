"""Versioned Parquet snapshots and the guarded publish.

A snapshot lives at ``<target>/<prefix><slug>-ds/<build>``. Publishing:

1. stage the rows under ``<target>/.publishing``, away from the published versions, and recount them
   from the staged files;
2. apply the size gate: ``previous <= written <= expected``, where previous is the ledger's latest
   accepted count (0 without history);
3. on failure remove the stage and keep the old version; on success write an intent record naming the stage, the backup name and the ledger row, move the old
   version aside, move the stage in, append the ledger row, then remove the old version and the
   intent. The previous version is removed only once the new one is in place and recorded.

If a run stops part-way, the next publish of the same path first resolves the stopped run from its
intent: if the ledger row is present the publish had completed; otherwise it is undone (the old
version is moved back, a half-published new version is moved aside). Nothing the stopped run made
is deleted; its intent is marked as resolved. Either way snapshots and ledger end as one clean run
leaves them. Rows count as published already only if their fingerprint says so, never by their number.
Readers should locate versions through the ledger, which is written last.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelforge import settings
from labelforge.sources import fs
from labelforge.sources import ledger as lg

PUBLISHED, TOO_LARGE, SHRUNK = "published", "too_large", "shrunk"


def write_snapshot(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write rows as a Parquet directory, replacing what was there. ``files`` forces a file count."""
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").parquet(path)


def snapshot_path(target: str, prefix: str, slug: str, build: str) -> str:
    return f"{target.rstrip('/')}/{prefix}{slug}-ds/{build}"


def gate(written: int, expected: int, previous: int, allow_shrink: bool = False) -> str:
    """``too_large`` when written > expected, else ``shrunk`` when written < previous, else ``published``."""
    if written > expected:
        return TOO_LARGE
    if written < previous and not allow_shrink:
        return SHRUNK
    return PUBLISHED


def gate_columns(written="written", expected="expected", previous="previous"):
    """The size gate as columns: ``passed`` and ``outcome``."""
    w, e, p = F.col(written), F.col(expected), F.col(previous)
    outcome = F.when(w > e, F.lit(TOO_LARGE)).when(w < p, F.lit(SHRUNK)).otherwise(F.lit(PUBLISHED))
    return (p <= w) & (w <= e), outcome


def previous_count(spark: SparkSession, ledger_path: str, dataset: str, content: str = settings.CONTENT,
                   service: str = settings.SERVICE) -> int:
    if not fs.exists(spark, ledger_path):
        return 0
    latest = lg.latest_counts(lg.read_ledger(spark, ledger_path)).where(
        (F.col("dataset") == dataset) & (F.col("content") == content) & (F.col("service") == service)).first()
    return int(latest["count"]) if latest else 0


def latest_two(spark: SparkSession, ledger_path: str, dataset: str, content: str, service: str) -> list:
    """The two newest ledger rows of a dataset key (newest first), by the ledger's own ordering."""
    if not fs.exists(spark, ledger_path):
        return []
    rows = (lg.read_ledger(spark, ledger_path)
            .where((F.col("dataset") == dataset) & (F.col("content") == content) & (F.col("service") == service)
                   & F.col("created_at").isNotNull())
            .orderBy(F.col("created_at").desc(), lg.build_rank().desc(), F.col("count").desc()).limit(2))
    return rows.collect()


def count_at(spark: SparkSession, path: str) -> int | None:
    return spark.read.parquet(path).count() if fs.exists(spark, path) else None


@dataclass
class PublishResult:
    dataset: str
    content: str
    path: str
    written: int
    expected: int
    previous: int
    outcome: str
    published_rows: int | None


def aside(path: str, kind: str, run: str) -> str:
    """Where a publish of ``path`` keeps its own files: a hidden folder that no reader of versions lists."""
    folder, dataset, version = path.rsplit("/", 2)
    return f"{folder}/.publishing/{dataset}/{version}.{kind}-{run}"


def fingerprint(spark: SparkSession, path: str) -> str:
    """The row count and an order-free sum of row hashes: equal for equal rows, whatever their order."""
    rows = spark.read.parquet(path)
    hashes = F.xxhash64(*(F.struct(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for c in sorted(rows.columns)))
    n, total = rows.agg(F.count(F.lit(1)), F.sum(hashes.cast("decimal(38,0)"))).first()
    return f"{n}:{total}"


def recover(spark: SparkSession, path: str, ledger_path: str) -> dict | None:
    """Resolve publishes of ``path`` that stopped part-way.

    Returns None when nothing was interrupted, else the newest interrupted publish's intent record
    with ``state`` set to ``finished`` (its ledger row was written) or ``undone``.
    """
    newest = None
    for marker in fs.glob(spark, aside(path, "intent", "*")):
        run = marker.rsplit(".intent-", 1)[1]
        if fs.exists(spark, aside(path, "resolved", run)):
            continue
        intent = json.loads(fs.read_text(spark, marker))
        row = lg.entries(spark, [(intent["dataset"], intent["content"], intent["count"])], intent["build"],
                         intent["service"], datetime.fromisoformat(intent["created_at"]))
        if lg.contains(spark, ledger_path, row):
            state = "finished"
        else:
            state = "undone"
            if fs.exists(spark, intent["stage"]):
                # The new version never moved in; put the old one back if it was moved aside.
                if not fs.exists(spark, path) and fs.exists(spark, intent["backup"]):
                    fs.rename(spark, intent["backup"], path)
            else:
                # The new version is in place without its ledger row: move it aside, restore the old one.
                if fs.exists(spark, path):
                    fs.rename(spark, path, aside(path, "rolled-back", run))
                if fs.exists(spark, intent["backup"]):
                    fs.rename(spark, intent["backup"], path)
        fs.write_text(spark, aside(path, "resolved", run), state)
        if newest is None or intent["created_at"] > newest["created_at"]:
            newest = {**intent, "state": state}
    return newest


def publish_staged(spark: SparkSession, stage: str, path: str, dataset: str, expected: int, ledger_path: str,
                   content: str = settings.CONTENT, service: str = settings.SERVICE, build: str = settings.BUILD,
                   allow_shrink: bool = False, expected_is_written: bool = False,
                   resuming: bool = False) -> PublishResult:
    """Gate a staged Parquet directory and, when it passes, make it the published version at ``path``.

    ``stage`` must be a folder this run wrote; it is consumed (moved in or removed). ``resuming``
    marks a rerun after an interrupted job: a dataset that run already published (the newest ledger row
    is of this build, and ``path`` holds the same rows) is not published a second time.
    """
    interrupted = recover(spark, path, ledger_path)
    written = spark.read.parquet(stage).count()
    if expected_is_written:
        expected = written
    staged_print = fingerprint(spark, stage)
    same = (dataset, content, service, build, staged_print)
    if interrupted and interrupted["state"] == "finished" and same == tuple(
            interrupted.get(k) for k in ("dataset", "content", "service", "build", "fingerprint")):
        # The interrupted run had already published these rows; finishing it is this run's publish.
        fs.remove_own(spark, stage)
        return PublishResult(dataset, content, path, written, expected, interrupted["previous"], PUBLISHED,
                             count_at(spark, path))
    if resuming:
        newest = latest_two(spark, ledger_path, dataset, content, service)
        if newest and newest[0]["build_number"] == build and newest[0]["count"] == written \
                and fs.exists(spark, path) and fingerprint(spark, path) == staged_print:
            fs.remove_own(spark, stage)
            earlier = int(newest[1]["count"]) if len(newest) > 1 else 0
            return PublishResult(dataset, content, path, written, expected, earlier, PUBLISHED, written)
    previous = previous_count(spark, ledger_path, dataset, content, service)
    outcome = gate(written, expected, previous, allow_shrink)
    if outcome != PUBLISHED:
        fs.remove_own(spark, stage)
        return PublishResult(dataset, content, path, written, expected, previous, outcome, count_at(spark, path))
    run = uuid.uuid4().hex[:12]
    backup = aside(path, "backup", run)
    created_at = lg.append_time(spark, ledger_path)
    intent = {"stage": stage, "backup": backup, "dataset": dataset, "content": content, "count": written,
              "service": service, "build": build, "created_at": created_at.isoformat(), "previous": previous,
              "fingerprint": staged_print}
    fs.write_text(spark, aside(path, "intent", run), json.dumps(intent))
    if fs.exists(spark, path):
        fs.rename(spark, path, backup)
    fs.rename(spark, stage, path)
    lg.append_ledger(spark, lg.entries(spark, [(dataset, content, written)], build, service, created_at), ledger_path)
    fs.remove_own(spark, backup)
    fs.remove_own(spark, aside(path, "intent", run))
    return PublishResult(dataset, content, path, written, expected, previous, outcome, count_at(spark, path))


def stage_path(path: str) -> str:
    return aside(path, "staging", uuid.uuid4().hex[:12])


def publish(spark: SparkSession, df: DataFrame, path: str, dataset: str, expected: int | None, ledger_path: str,
            content: str = settings.CONTENT, service: str = settings.SERVICE, build: str = settings.BUILD,
            files: int | None = None, allow_shrink: bool = False, resuming: bool = False) -> PublishResult:
    """Stage ``df``, recount it, and replace the version at ``path`` only when the size gate passes.

    ``expected=None`` bounds the dataset by its own count.
    """
    stage = stage_path(path)
    write_snapshot(df, stage, files)
    return publish_staged(spark, stage, path, dataset, expected or 0, ledger_path, content, service, build,
                          allow_shrink, expected_is_written=expected is None, resuming=resuming)


def results_frame(spark: SparkSession, results: list[PublishResult]) -> DataFrame:
    schema = ("dataset string, content string, path string, written bigint, expected bigint, previous bigint, "
              "outcome string, published_rows bigint")
    return spark.createDataFrame([(r.dataset, r.content, r.path, r.written, r.expected, r.previous, r.outcome,
                                   r.published_rows) for r in results], schema)
