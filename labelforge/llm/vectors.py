"""Checks and packing that the vector operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors that aren't null, empty or zero and hold only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(vec_id, vector as doubles), one row per id with a usable vector; of several the smallest counts."""
    return rows.where(F.col(vec_id).isNotNull() & usable(vector)).groupBy(F.col(vec_id).cast("long").alias("vec_id")).agg(
        F.min(F.col(vector).cast("array<double>")).alias("vector"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
