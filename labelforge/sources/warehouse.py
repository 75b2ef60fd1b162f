"""Warehouse tables: one Parquet dataset per table under a root folder.

Reading is lazy: Catalyst prunes the columns each job uses and pushes its filters into the scan.
``check_schema`` validates the columns the jobs read before any export starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns the dataset jobs read, with the Spark type each must have (simpleString form).
REQUIRED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "questions": [("id", "bigint"), ("stripped_title", "string"), ("title", "string"), ("body", "string"),
                  ("created_at", "timestamp"), ("is_deleted", "int")],
    "deletion_reasons": [("question_id", "bigint"), ("reason", "string")],
    "premoderation": [("question_id", "bigint"), ("resolve_status", "string")],
    "answers": [("id", "bigint"), ("question_id", "bigint"), ("body", "string"), ("is_deleted", "int")],
    "answer_ratings": [("question_id", "bigint"), ("answer_id", "bigint"), ("value", "double")],
    "tags": [("id", "bigint"), ("normalized_tag", "string")],
    "question_tags": [("tag_id", "bigint"), ("question_id", "bigint")],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table by name."""
    return spark.read.parquet(table_path(root, name))


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose tables to ``spark.sql`` under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, root: str, query: str) -> DataFrame:
    """Answer any SQL query over the seven warehouse tables, each available under its name."""
    register_views(spark, {name: read_table(spark, root, name) for name in REQUIRED_COLUMNS})
    return spark.sql(query)


def schema_report(spark: SparkSession, schemas: dict[str, T.StructType],
                  required: dict[str, list[tuple[str, str]]] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column: expected type, found type (null when missing) and ok."""
    rows = []
    for table, columns in required.items():
        found = {f.name: f.dataType.simpleString() for f in schemas[table].fields} if table in schemas else {}
        for column, expected in columns:
            got = found.get(column)
            rows.append((table, column, expected, got, got == expected))
    schema = "table_name string, column_name string, expected_type string, found_type string, ok boolean"
    return spark.createDataFrame(rows, schema)


def table_schemas(spark: SparkSession, root: str, names) -> dict[str, T.StructType]:
    """Schemas from the Parquet footers; no data is read."""
    return {name: read_table(spark, root, name).schema for name in names}


class SchemaMismatch(ValueError):
    """Raised when warehouse tables lack a required column or carry the wrong type."""


def check_schema(spark: SparkSession, root: str, tables=None,
                 required: dict[str, list[tuple[str, str]]] = REQUIRED_COLUMNS) -> None:
    """Stop with an error naming every failing column of the given tables."""
    wanted = {t: required[t] for t in (tables or required)}
    schemas = table_schemas(spark, root, wanted)
    failures = []
    for table, columns in wanted.items():
        found = {f.name: f.dataType.simpleString() for f in schemas[table].fields}
        for column, expected in columns:
            if found.get(column) != expected:
                failures.append(f"{table}.{column}: expected {expected}, found {found.get(column)}")
    if failures:
        raise SchemaMismatch("warehouse schema check failed: " + "; ".join(failures))


def require_columns(df: DataFrame, columns) -> None:
    """Fail early when a DataFrame lacks columns an operator needs."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).where(F.col(column).isNotNull()).distinct()
