"""Cleaning and packing of a document corpus, stage by stage.

Each stage takes the documents that the one before it kept. All but the last return the columns of
``documents``; the last returns the places of all remaining documents in training sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelforge.llm import language, line_windows, near_text, quality, slack_packing
from labelforge.llm.queries import QUALITY_LIMIT, SEQUENCE, WORD_TOKENIZER, tokenizer
from labelforge.llm.tables import BATCH_SIZE, TEXTS_AT_ONCE
from labelforge.session import materialize
from labelforge.sources.warehouse import read_table


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_small_batches(stage: Callable) -> Callable:
    """Texts can be long, so this application's session hands Python few at once. The setting stays for its later jobs."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(BATCH_SIZE, TEXTS_AT_ONCE)
        return stage(spark, docs, sf_dir)

    return run_stage


@with_small_batches
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters. A text in a language that no label teaches counts as the nearest one and stays."""
    into = unused(docs, "language")
    found = language.predict_language(docs, language.fit_languages(docs), into=into)
    return found.where(F.col(f"{into}.lang_pred") != language.UNKNOWN).select(*docs.columns)


@with_small_batches
def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality labels' model doesn't score as bad."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    into = unused(docs, "score")
    return quality.score_quality(docs, model, into=into).where(F.col(into) >= QUALITY_LIMIT).select(*docs.columns)


@with_small_batches
def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that stand earlier in the corpus, and documents of which nothing is left."""
    removed = unused(docs, "removed")
    found = line_windows.drop_repeated_lines(docs, removed=removed).where((F.col(removed) == 0) | (F.trim("text") != ""))
    changed = F.when(F.col(removed) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", changed).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % or more of its shingles.

    Rows that repeat an id and text are reduced to one; different texts of one id are documents of their own. Rows
    without an id, and all but one text of an id, take part under a number made from their text, larger than usual
    ids, so that a copy under its own id is kept rather than another.
    """
    key, content, first = (unused(docs, name) for name in ("key", "content", "first"))
    docs_by_text = docs.withColumn(content, F.xxhash64("text"))
    several = materialize(docs_by_text.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min(content).alias(first), F.max(content).alias("last")).where(F.col(first) < F.col("last")).drop("last"),
        "ids-with-several-texts")
    stand_in = F.xxhash64("doc_id", content).bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    own_id = F.coalesce(F.col(content) == F.col(first), F.lit(True)) & F.col("doc_id").isNotNull()
    keyed = docs_by_text.join(several, "doc_id", "left").withColumn(
        key, F.when(own_id, F.col("doc_id").cast("long")).otherwise(stand_in))
    kept = near_text.near_duplicates(keyed, key, least_percent=80).where("kept").select(F.col("doc_id").alias(key))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def full_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return slack_packing.pack_documents(docs, tokenizer(WORD_TOKENIZER), SEQUENCE)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("line dedup", new_lines),
    ("near-duplicates", one_of_each),
    ("packing", full_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared checkpoint folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
