"""Text features: vocabulary, id sequences, pretrained vectors and pooled embeddings, token counts.

Sizes that make broadcasting safe: a vocabulary holds at most ``max_features - 1`` tokens, and the
embedding matrix one vector per vocabulary token, so both are bounded by the parameter and not by
the data. Token lookups are broadcast hash joins; sequences are regrouped per example key.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labelforge import settings
from labelforge.functions.text import tokens


def fit_vocabulary(df: DataFrame, text: str = "question_text", max_features: int = settings.MAX_FEATURES,
                   missing: str = settings.MISSING_TEXT) -> DataFrame:
    """Token ids from 1 by falling total frequency (ties by token, code-point order), ids below max_features.

    Token counts are combined map-side; the top-k keeps at most ``max_features - 1`` rows per task.
    """
    freq = (df.select(F.explode(tokens(text, missing)).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("freq")))
    top = freq.orderBy(F.col("freq").desc(), F.col("token").asc()).limit(max_features - 1)
    order = Window.orderBy(F.col("freq").desc(), F.col("token").asc())
    return top.select("token", F.row_number().over(order).cast("int").alias("token_id"), "freq")


def truncate(items: Column, maxlen: int, truncating: str) -> Column:
    """The first ``maxlen`` items (``post``: the end is cut off) or the last ones (``pre``)."""
    if truncating == "post":
        return F.slice(items, 1, maxlen)
    return F.reverse(F.slice(F.reverse(items), 1, maxlen))


def pad(ids, maxlen: int = settings.MAXLEN, padding: str = settings.PADDING,
        truncating: str = settings.TRUNCATING):
    """Fixed-length id array: truncate to ``maxlen``, then fill with zeros in front (``pre``) or behind (``post``)."""
    kept = truncate(F.col(ids) if isinstance(ids, str) else ids, maxlen, truncating)
    zeros = F.array_repeat(F.lit(0), F.greatest(F.lit(maxlen) - F.size(kept), F.lit(0)))
    return F.concat(zeros, kept) if padding == "pre" else F.concat(kept, zeros)


def known_tokens(text: str, vocabulary_tokens: list[str], maxlen: int = settings.MAXLEN,
                 truncating: str = settings.TRUNCATING, missing: str = settings.MISSING_TEXT) -> Column:
    """At most ``maxlen`` tokens of a text that the vocabulary holds, in order, found within the row."""
    # Written as SQL, since thousands of literals take long to build one by one.
    listed = ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in vocabulary_tokens)
    known = F.expr(f"t -> t IN ({listed or 'NULL'})")
    return truncate(F.call_function("filter", tokens(text, missing), known), maxlen, truncating)


def encode(df: DataFrame, vocabulary: DataFrame, key: str = "id", text: str = "question_text",
           carry=("target",), maxlen: int = settings.MAXLEN, padding: str = settings.PADDING,
           truncating: str = settings.TRUNCATING, missing: str = settings.MISSING_TEXT,
           vocabulary_tokens: list[str] | None = None) -> DataFrame:
    """One row per input row: key, carried columns and ``seq``, the padded ids of its known tokens in order.

    ``key`` must be unique per row. Each text is first cut to its at most ``maxlen`` known tokens, so
    long texts send no more rows than short ones to the lookup, a broadcast join to the (bounded)
    vocabulary, and to the regrouping by key.
    """
    carry = [c for c in carry if c in df.columns]
    kept = known_tokens(text, vocabulary_tokens or ordered_tokens(vocabulary), maxlen, truncating, missing)
    exploded = df.select(key, *carry, F.posexplode_outer(kept).alias("pos", "token"))
    looked_up = exploded.join(F.broadcast(vocabulary.select("token", "token_id")), "token", "left")
    pairs = F.collect_list(F.when(F.col("token_id").isNotNull(), F.struct("pos", "token_id")))
    grouped = looked_up.groupBy(key, *carry).agg(F.sort_array(pairs).alias("_pairs"))
    ids = F.transform(F.col("_pairs"), lambda p: p["token_id"])
    return grouped.select(key, *carry, pad(ids, maxlen, padding, truncating).alias("seq"))


def valid_vectors(vectors: DataFrame, dim: int = settings.VECTOR_DIM) -> DataFrame:
    """Vector rows usable for lookups: non-null with exactly ``dim`` values."""
    return vectors.where(F.col("vector").isNotNull() & (F.size("vector") == dim))


def vector_problems(vectors: DataFrame, dim: int = settings.VECTOR_DIM) -> DataFrame:
    """Tokens whose vector is missing or of the wrong dimension: token, dim, problem."""
    bad = vectors.where(F.col("vector").isNull() | (F.size("vector") != dim))
    return bad.select(
        "token",
        F.when(F.col("vector").isNull(), F.lit(None)).otherwise(F.size("vector")).cast("int").alias("dim"),
        F.when(F.col("vector").isNull(), F.lit("missing")).otherwise(F.lit("wrong_dimension")).alias("problem"))


def embedding_matrix(spark: SparkSession, vocabulary: DataFrame, vectors: DataFrame,
                     dim: int = settings.VECTOR_DIM) -> DataFrame:
    """One row per vocabulary token plus id 0 (padding): token_id, token, found, vector (zeros if not found)."""
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    usable = valid_vectors(vectors, dim).select("token", F.col("vector").alias("_v"))
    rows = vocabulary.select("token_id", "token").join(usable, "token", "left").select(
        "token_id", "token", F.col("_v").isNotNull().alias("found"),
        F.coalesce(F.col("_v"), zeros).cast("array<float>").alias("vector"))
    padding = spark.range(1).select(F.lit(0).cast("int").alias("token_id"), F.lit(None).cast("string").alias("token"),
                                    F.lit(False).alias("found"), zeros.cast("array<float>").alias("vector"))
    return rows.unionByName(padding)


def pool(encoded: DataFrame, matrix: DataFrame, key: str = "id", carry=("target",),
         dim: int = settings.VECTOR_DIM) -> DataFrame:
    """Mean pretrained vector of each sequence's non-padding positions with a usable vector.

    ``matrix`` is ``embedding_matrix``'s output (bounded by the vocabulary size, so broadcast). Each
    component has a plain sum of its own: Spark keeps one row of such sums per example, while an
    aggregate over whole vectors would sort and spill the vector of every position. Positions without
    a vector are dropped before; one of padding stands in each example, so that none is lost. Adds
    ``n_used`` and ``features`` (``dim`` doubles; zeros when nothing contributes).
    """
    carry = [c for c in carry if c in encoded.columns]
    usable = matrix.where("found OR token_id = 0").select("token_id", F.when(F.col("found"), F.col("vector")).alias("_v"))
    positions = encoded.select(key, *carry, F.explode(F.concat(F.array(F.lit(0)), "seq")).alias("token_id"))
    sums = [F.expr(f"sum(CAST(get(_v, {i}) AS DOUBLE)) AS _sum{i}") for i in range(dim)]
    summed = positions.join(F.broadcast(usable), "token_id").groupBy(key, *carry).agg(
        F.count("_v").cast("int").alias("n_used"), *sums)
    means = ", ".join(f"coalesce(_sum{i}, 0D) / greatest(n_used, 1)" for i in range(dim))
    return summed.select(key, *carry, "n_used", F.expr(f"array({means})").alias("features"))


def ordered_terms(words: str) -> Column:
    """An array column's words and all pairs of neighbours in their order, which a reversed text doesn't share."""
    before = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(before, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(words, pairs)


def token_count_model(vocabulary_tokens: list[str], input_col: str = "tokens",
                      output_col: str = "features") -> CountVectorizerModel:
    """A transformer counting vocabulary tokens; index i counts the token with id i + 1."""
    return CountVectorizerModel.from_vocabulary(vocabulary_tokens, inputCol=input_col, outputCol=output_col)


def ordered_tokens(vocabulary: DataFrame) -> list[str]:
    """Vocabulary tokens in id order (at most max_features - 1 strings)."""
    return [r["token"] for r in vocabulary.orderBy("token_id").select("token").collect()]
