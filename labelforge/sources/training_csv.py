"""The training table as a headed CSV file set, as a training step outside Spark receives it.

Texts keep their exact characters: leading and trailing spaces are not trimmed on either side, an
empty text is written as a quoted empty field (and read back as ``''``), and a missing text as an
empty unquoted field (read back as null). Reading uses a declared schema and fails on malformed
rows. Files are written in parallel; cleaned training texts hold no line breaks, so each file is
read as splittable single-line records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXAMPLE_SCHEMA = "id bigint, question_text string, target int"
# Null marker for reading: a control character that cleaned text never holds. With it, a quoted empty
# field reads as '' and an unquoted empty field (how nulls are written) as null.
NULL_MARKER = "\u0001"
_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_examples_csv(df: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists") -> None:
    """Write (id, question_text, target) with a header line ``id,question_text,target``.

    ``mode`` is Spark's save mode; by default an existing file set is not replaced.
    """
    out = df.select("id", "question_text", "target")
    out = out.repartition(files) if files else out
    out.write.mode(mode).options(**_OPTIONS).option("quoteAll", "false").csv(path)


def read_examples_csv(spark: SparkSession, path: str, schema: str = EXAMPLE_SCHEMA,
                      multi_line: bool = False) -> DataFrame:
    """Read the files back with a declared schema; a malformed row fails the read."""
    return (spark.read.schema(schema).options(**_OPTIONS).option("mode", "FAILFAST")
            .option("nullValue", NULL_MARKER).option("multiLine", str(multi_line).lower()).csv(path))
