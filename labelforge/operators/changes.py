"""What changed between two published versions of the datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW = ("dataset", "question_id", "label", "decoded_title", "decoded_body")


def dataset_diff(snapshots: DataFrame, old: str, new: str) -> DataFrame:
    """Rows that one build holds more often than the other: the row, ``change`` and ``copies``.

    Nulls equal each other and differ from empty texts. Copies are counted in one pass, up for the
    new build and down for the old one, so only the differences are left after a single shuffle.
    """
    build = F.col("build_number")
    surplus = F.sum((build == new).cast("long") - (build == old).cast("long"))
    return (snapshots.where(build.isin(old, new)).groupBy(*ROW).agg(surplus.alias("surplus")).where(F.col("surplus") != 0)
            .select(*ROW, F.when(F.col("surplus") > 0, "added").otherwise("removed").alias("change"),
                    F.abs("surplus").alias("copies")))
