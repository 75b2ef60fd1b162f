"""Report files: operating thresholds as JSON records, one per precision target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

THRESHOLD_SCHEMA = "target double, threshold double"


def write_thresholds(thresholds: DataFrame, path: str) -> None:
    """Write one JSON record per target (plain fractions; a missing threshold is written as null).

    The report goes to a new path; an existing report is not replaced."""
    (thresholds.select("target", "threshold").coalesce(1).write
     .option("ignoreNullFields", "false").json(path))


def read_thresholds(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(THRESHOLD_SCHEMA).option("mode", "FAILFAST").json(path)
