"""Word vectors learned from a corpus: words are alike if the same words stand near them.

The most frequent words serve as landmarks. How much more often than by chance each word stands near each landmark
(positive pointwise mutual information) describes the word. The landmarks' own descriptions form a small symmetric
matrix, whose strongest directions turn every description into a short vector. Only that matrix, whose size is a
parameter, leaves the cluster; all words are counted and projected by joins and aggregates.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelforge import settings
from labelforge.functions.text import clean_text
from labelforge.session import materialize


def question_and_answer_texts(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """One cleaned ``text`` per question (title and body) and per answer, deleted ones included."""
    asked = questions.dropDuplicates(["id"]).select(
        F.concat_ws(" ", clean_text("title"), clean_text("body")).alias("text"))
    return asked.unionByName(answers.select(clean_text("body").alias("text")))


def neighbour_counts(words: DataFrame, landmarks: DataFrame, window: int) -> DataFrame:
    """How often each ``token`` has each landmark at most ``window`` places away: token, landmark, n."""
    apart = words.select("words", F.explode(F.sequence(F.lit(1), F.lit(window))).alias("apart")).where(
        F.size("words") > F.col("apart"))
    later = F.slice("words", F.col("apart") + 1, F.size("words"))
    earlier = F.slice("words", F.lit(1), F.size("words") - F.col("apart"))
    both = apart.select(F.explode(F.arrays_zip(earlier.alias("a"), later.alias("b"))).alias("pair")).select(
        F.explode(F.array(F.struct(F.col("pair.a").alias("token"), F.col("pair.b").alias("near")),
                          F.struct(F.col("pair.b").alias("token"), F.col("pair.a").alias("near")))).alias("pair"))
    known = landmarks.select(F.col("token").alias("near"), "landmark")
    return both.select("pair.*").join(F.broadcast(known), "near").groupBy("token", "landmark").agg(
        F.count(F.lit(1)).alias("n"))


def directions(matrix: np.ndarray, dim: int) -> np.ndarray:
    """A row of ``dim`` weights per landmark: the strongest eigenvectors of the symmetric ``matrix``, scaled."""
    values, vectors = np.linalg.eigh(matrix)
    strongest = [i for i in np.argsort(-np.abs(values), kind="stable")[:dim] if abs(values[i]) > 1e-9]
    out = np.zeros((len(matrix), dim))
    out[:, :len(strongest)] = vectors[:, strongest] / np.sqrt(np.abs(values[strongest]))
    return out


def learn_vectors(texts: DataFrame, dim: int = settings.VECTOR_DIM, least: int = 5, n_landmarks: int = 1000,
                  window: int = 5, text: str = "text") -> DataFrame:
    """A vector of length 1 for every token that occurs at least ``least`` times: token, freq, vector.

    Tokens are the pieces of ``text`` between spaces; null texts hold none. A token that no landmark stands near
    more often than by chance gets ``dim`` equal components.
    """
    spark = texts.sparkSession
    pieces = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), " "), lambda t: t != "")
    words = materialize(texts.select(pieces.alias("words")), "words")
    counted = words.select(F.explode("words").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("freq"))
    vocabulary = materialize(counted.where(F.col("freq") >= least), "word-counts")
    names = [r["token"] for r in vocabulary.orderBy(F.desc("freq"), "token").limit(n_landmarks).collect()]
    landmarks = spark.createDataFrame(list(zip(names, range(len(names)))), "token string, landmark int")
    near = materialize(neighbour_counts(words, landmarks, window).join(vocabulary.select("token"), "token", "left_semi"),
                       "neighbour-counts")

    per_landmark = near.groupBy("landmark").agg(F.sum("n").alias("n_landmark"))  # at most ``n_landmarks`` rows
    total = near.agg(F.sum("n")).first()[0] or 0
    per_token = near.groupBy("token").agg(F.sum("n").alias("n_token"))
    more_often = F.log(F.col("n") * F.lit(float(total)) / F.col("n_token") / F.col("n_landmark"))
    described = near.join(per_token, "token").join(F.broadcast(per_landmark), "landmark").select(
        "token", "landmark", more_often.alias("weight")).where(F.col("weight") > 0)

    own = described.join(F.broadcast(landmarks.withColumnRenamed("landmark", "row")), "token").select(
        "row", "landmark", "weight").toArrow()
    matrix = np.zeros((len(names), len(names)))
    matrix[own["row"].to_numpy(), own["landmark"].to_numpy()] = own["weight"].to_numpy()
    weights = directions((matrix + matrix.T) / 2, dim)
    projection = spark.createDataFrame([(i, w.tolist()) for i, w in enumerate(weights)],
                                       "landmark int, w array<double>").select("landmark", array_to_vector("w").alias("w"))

    summed = described.join(F.broadcast(projection), "landmark").groupBy("token").agg(
        vector_to_array(Summarizer.sum(F.col("w"), F.col("weight"))).alias("sum"))
    length = F.sqrt(F.aggregate("sum", F.lit(0.0), lambda a, x: a + x * x))
    scaled = F.when(F.col("length") > 1e-9, F.transform("sum", lambda x: x / F.col("length")))
    even = F.array_repeat(F.lit(dim ** -0.5), dim)
    return vocabulary.join(summed.withColumn("length", length), "token", "left").select(
        "token", "freq", F.coalesce(scaled, even).cast("array<float>").alias("vector"))
