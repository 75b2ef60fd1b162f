"""Fitted vocabularies and pretrained vector tables as Parquet tables, checked on load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelforge import settings
from labelforge.operators.features import valid_vectors, vector_problems
from labelforge.sources.warehouse import require_columns

VOCABULARY_SCHEMA = "token string, token_id int, freq bigint"


def load_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """A fitted vocabulary (token, token_id, freq) with its declared schema."""
    return spark.read.schema(VOCABULARY_SCHEMA).parquet(path)


def save_vocabulary(vocabulary: DataFrame, path: str) -> None:
    vocabulary.select("token", "token_id", "freq").write.parquet(path)


def load_vectors(spark: SparkSession, path: str, dim: int = settings.VECTOR_DIM,
                 quarantine: str | None = None) -> DataFrame:
    """Pretrained vectors (token, vector) keeping only rows with a non-null vector of ``dim`` values.

    Rows that fail are written to ``quarantine`` (token, dim, problem) when a path is given.
    """
    vectors = spark.read.parquet(path)
    require_columns(vectors, ["token", "vector"])
    if quarantine:
        vector_problems(vectors, dim).write.parquet(quarantine)
    return valid_vectors(vectors, dim).select("token", F.col("vector").cast("array<float>").alias("vector"))
