"""Corpus and embedding jobs over a folder of tables, one ``(spark, root)`` function per job.

``root`` holds one Parquet table each of ``documents``, ``labels``, ``embeddings``, ``conversations`` and
``pages``. Tokenizer files are read from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelforge.llm import binary_codes, bisectors, hash_forest, language, line_windows, link_trust, near_text
from labelforge.llm import pieces, prefix_trie, quality, sequence_files, slack_packing
from labelforge.llm import token_counts as counts
from labelforge.llm.tables import read_model
from labelforge.session import work_dir
from labelforge.sources.warehouse import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE = 2048
TOKEN_LIMIT = 1024
QUALITY_LIMIT = 0.3


def tokenizer(name: str) -> bytes:
    return read_model(os.environ["TOKENIZER_DIR"], name)


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages of three or more sentences that stand earlier in the corpus."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_windows.drop_repeated_lines(docs)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their five-word shingles."""
    return near_text.near_duplicates(read_table(spark, root, "documents"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    found = pieces.encode_pieces(read_table(spark, root, "documents"), tokenizer(PIECE_MODEL), decoded=True)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled documents."""
    docs = read_table(spark, root, "documents")
    held_out = language.id_remainder("doc_id", 3) == 1
    model = language.fit_languages(docs.where(~held_out))
    return language.predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "language.*")


def packed_id_matrices(spark: SparkSession, root: str) -> DataFrame:
    """All documents as files of packed rows of 2048 piece ids, in a new folder of the shared work directory."""
    return sequence_files.write_sequences(read_table(spark, root, "documents"), work_dir(spark, "id-matrices"),
                                          tokenizer(PIECE_MODEL), SEQUENCE)


def fullest_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents in as few sequences of 2048 tokens as possible."""
    packed = slack_packing.pack_documents(read_table(spark, root, "documents"), tokenizer(WORD_TOKENIZER), SEQUENCE,
                                          of_ids=F.crc32("ids"))
    return packed.withColumnRenamed("ids", "ids_crc32")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    rows = read_table(spark, root, "embeddings")
    return hash_forest.search(rows, rows.where(F.col("vec_id") % 20 == 0))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds 1024 tokens."""
    found = counts.token_counts(read_table(spark, root, "documents"), tokenizer(BYTE_TOKENIZER))
    return found.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Vectors with a cosine of 0.9 or more to others, and the groups they form."""
    return binary_codes.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learned from four fifths of the labelled documents."""
    docs, labels = (read_table(spark, root, t) for t in ("documents", "labels"))
    held_out = language.id_remainder("doc_id", 5) == 0
    model = quality.fit_quality(docs, labels.where(~held_out))
    score = F.col("quality_score")
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), score.alias("score"),
                                                     (score >= QUALITY_LIMIT).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """All vectors in 16 clusters, after three rounds."""
    return bisectors.cluster_vectors(read_table(spark, root, "embeddings"))


def branched(turns: DataFrame, family: int = 5, most: int = 8) -> DataFrame:
    """Let conversations branch off the first of their family, ``family`` neighbouring ids.

    Each takes over up to ``most`` of that one's first turns, in place of as many of its own; how many follows from
    the id. Takes and returns encoded turns. A conversation left without turns keeps one row without hashes.
    """
    def taken(c: Column) -> Column:
        return F.crc32(c.cast("string")) % (most + 1)

    conv = F.col("conv_id")
    everyone = turns.withColumn("first", conv - conv % family).withColumn(
        "members", F.collect_set("conv_id").over(Window.partitionBy("first")))  # at most ``family`` ids
    order = Window.partitionBy("first", "conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    ranked = everyone.withColumn("turn", F.row_number().over(order).cast("long"))
    kept = (conv == F.col("first")) | (F.col("turn") > taken(conv))
    own = F.when(kept, F.struct("conv_id", "turn", "a", "b", "size")).when(F.col("turn") == 1, F.struct(
        "conv_id", "turn", *(F.lit(None).cast("long").alias(c) for c in ("a", "b", "size"))))
    takers = F.filter("members", lambda c: (conv == F.col("first")) & (c != conv) & (F.col("turn") <= taken(c)))
    copies = F.transform(takers, lambda c: F.struct(c.alias("conv_id"), "turn", "a", "b", "size"))
    return ranked.select(F.inline(F.array_compact(F.concat(F.array(own), copies))))


def conversation_openings(spark: SparkSession, root: str) -> DataFrame:
    """Every opening that conversations share, once they branch off each other."""
    return prefix_trie.prefix_trie(branched(prefix_trie.encode_turns(read_table(spark, root, "conversations"))))


PAGE_RULES = """SELECT * FROM VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, verdict)"""


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page allowed or blocked, by rules first and by its host's links otherwise."""
    return link_trust.judge_pages(read_table(spark, root, "pages"), spark.sql(PAGE_RULES))
