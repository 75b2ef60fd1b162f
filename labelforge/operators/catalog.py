"""The dataset catalog: one candidate positive dataset per distinct deletion reason, and the
allow-list that selects which of them a job exports.

Reasons are compared byte for byte, so two spellings of a reason are two datasets. The catalog is
small (one row per distinct reason); the distinct itself is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labelforge import settings
from labelforge.functions.text import slug


def dataset_catalog(reasons: DataFrame, content: str = settings.CONTENT, build: str = settings.BUILD,
                    prefix: str = settings.POSITIVE_PREFIX) -> DataFrame:
    """One row per distinct non-null reason: content, dataset, slug, path and slug_clash."""
    names = reasons.where(F.col("reason").isNotNull()).select(F.col("reason").alias("dataset")).distinct()
    same_slug = Window.partitionBy("slug")
    return (names.select(F.lit(content).alias("content"), "dataset", slug("dataset").alias("slug"))
            .withColumn("path", F.concat(F.lit(prefix), F.col("slug"), F.lit(f"-ds/{build}")))
            .withColumn("slug_clash", F.count(F.lit(1)).over(same_slug) > 1))


def parse_allow_list(allow: str) -> list[str]:
    """Comma-separated ``content.name`` entries, trimmed and lower-cased; empty and repeated ones dropped."""
    seen: list[str] = []
    for entry in allow.split(","):
        entry = entry.strip().lower()
        if entry and entry not in seen:
            seen.append(entry)
    return seen


def select_datasets(spark: SparkSession, catalog: DataFrame, allow: str, content: str = settings.CONTENT) -> DataFrame:
    """Each allow-list entry with every catalog dataset it selects; an entry matching nothing keeps a null.

    An entry matches when ``<content>.`` plus the lower-cased dataset name equals it.
    """
    entries = spark.createDataFrame([(e,) for e in parse_allow_list(allow)], "entry string")
    keyed = catalog.select("dataset", F.concat(F.lit(content + "."), F.lower("dataset")).alias("entry"))
    return F.broadcast(entries).join(keyed, "entry", "left").select("entry", "dataset")


def selected_datasets(spark: SparkSession, catalog: DataFrame, allow: str, content: str = settings.CONTENT) -> DataFrame:
    """Catalog rows selected by the allow-list."""
    entries = spark.createDataFrame([(e,) for e in parse_allow_list(allow)], "entry string")
    keyed = catalog.withColumn("_entry", F.concat(F.lit(content + "."), F.lower("dataset")))
    return keyed.join(F.broadcast(entries), keyed["_entry"] == entries["entry"], "left_semi").drop("_entry")
