"""The export ledger: an append-only table of accepted snapshot row counts.

Columns: dataset, content, count, service, is_validated, build_number, created_at. Builds are
``1.<n>`` (ordered by n) or ``1-SNAPSHOT`` (below every numbered build). The ledger is stored as a
Parquet table and only ever appended to.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labelforge import settings
from labelforge.sources import fs

LEDGER_SCHEMA = ("dataset string, content string, count bigint, service string, is_validated boolean, "
                 "build_number string, created_at timestamp")
LEDGER_COLUMNS = ["dataset", "content", "count", "service", "is_validated", "build_number", "created_at"]
KEY = ["dataset", "content", "service"]


def build_rank(build: str | Column = "build_number") -> Column:
    """Orderable build number: n for ``1.<n>``, -1 for ``1-SNAPSHOT``, null otherwise."""
    b = F.col(build) if isinstance(build, str) else build
    numbered = F.regexp_extract(b, r"^1\.(\d+)$", 1)
    return (F.when(b == F.lit("1-SNAPSHOT"), F.lit(-1).cast("bigint"))
            .when(numbered != "", numbered.cast("bigint")))


def latest_counts(ledger: DataFrame) -> DataFrame:
    """Newest row per (dataset, content, service): greatest created_at, then highest build, then count.

    An aggregate of the maximum ordered struct, so it is combined map-side like any other max.
    """
    best = F.max(F.struct(F.col("created_at"), build_rank().alias("rank"), F.col("count"), F.col("build_number")))
    return (ledger.where(F.col("created_at").isNotNull()).groupBy(*KEY).agg(best.alias("_b"))
            .select(*KEY, F.col("_b.count").alias("count"), F.col("_b.build_number").alias("build_number"),
                    F.col("_b.created_at").alias("created_at")))


def shrinks(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose count is below the previous row's count of the same dataset key."""
    order = Window.partitionBy(*KEY).orderBy(F.col("created_at"), build_rank(), F.col("count"))
    return (ledger.where(F.col("created_at").isNotNull())
            .withColumn("prev_count", F.lag("count").over(order))
            .where(F.col("count") < F.col("prev_count"))
            .select(*KEY, "build_number", "created_at", "count", "prev_count"))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def entries(spark: SparkSession, rows: list[tuple[str, str, int]], build: str = settings.BUILD,
            service: str = settings.SERVICE, created_at: datetime | None = None) -> DataFrame:
    """Ledger rows for accepted snapshots: (dataset, content, count) each, validated, for one build."""
    created_at = created_at or datetime.now(timezone.utc)
    data = [(d, c, int(n), service, True, build, created_at) for d, c, n in rows]
    return spark.createDataFrame(data, LEDGER_SCHEMA)


def append_time(spark: SparkSession, path: str) -> datetime:
    """Insert time for new rows: now, or the newest time already in the ledger if that is later,
    so a new row never sorts before history."""
    now = datetime.now(timezone.utc)
    if not fs.exists(spark, path):
        return now
    newest = read_ledger(spark, path).agg(F.max("created_at").alias("m")).first()["m"]
    if newest is None:
        return now
    newest = newest.astimezone(timezone.utc)  # collected timestamps are naive local times
    return max(now, newest)


def append_ledger(spark: SparkSession, new_rows: DataFrame, path: str) -> None:
    """Append rows to the ledger table; existing rows are never rewritten."""
    new_rows.select(*LEDGER_COLUMNS).coalesce(1).write.mode("append").parquet(path)


def contains(spark: SparkSession, path: str, rows: DataFrame) -> bool:
    """Whether every given row is already in the ledger, verbatim."""
    if not fs.exists(spark, path):
        return False
    missing = rows.select(*LEDGER_COLUMNS).join(read_ledger(spark, path), LEDGER_COLUMNS, "left_anti")
    return missing.limit(1).count() == 0


def append_counts(spark: SparkSession, counts: DataFrame, path: str, build: str = settings.BUILD,
                  service: str = settings.SERVICE) -> None:
    """Append one validated row per (dataset, content, count) row of ``counts``, stamped with one insert time."""
    created_at = append_time(spark, path)
    rows = counts.select("dataset", "content", F.col("count").cast("bigint").alias("count"),
                         F.lit(service).alias("service"), F.lit(True).alias("is_validated"),
                         F.lit(build).alias("build_number"), F.lit(created_at).alias("created_at"))
    append_ledger(spark, rows, path)
