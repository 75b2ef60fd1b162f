"""Warehouse tables read as streams of files.

A table stored as a folder is streamed as a folder; a table stored as one Parquet file is streamed
from its parent folder with a file-name filter, since a file stream source watches a folder.
New files that appear are picked up as new micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelforge.sources import fs
from labelforge.sources.warehouse import read_table, table_path


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over a warehouse table, with the table's schema declared up front."""
    schema = read_table(spark, root, name).schema
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
