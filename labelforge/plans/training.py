"""Training, evaluation and scoring plans.

Order of work, chosen to avoid leakage: split first (exact seeded sizes), fit the vocabulary on the
training split only, build features per unique example, then upsample the training positives by
drawing copies of their feature rows. Validation rows only monitor the loss; test rows are scored
once by the fitted model and once by the reloaded bundle.

The examples, their split, the vocabulary and the balanced training rows are reused by several
steps, so each is written once as Parquet under the shared checkpoint directory and read back
(``session.materialize``) instead of recomputing its lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelforge import settings
from labelforge.functions.text import clean_text, tokens
from labelforge.operators import evaluation as ev
from labelforge.operators import features as fe
from labelforge.operators import model as mdl
from labelforge.operators import sampling as smp
from labelforge.operators.perceptron import sparse_rows
from labelforge.operators.selection import live
from labelforge.session import materialize
from labelforge.sources.bundle import VECTOR_FEATURES, Bundle, EncodingSettings, load_bundle, save_bundle
from labelforge.sources.reports import write_thresholds


@dataclass
class Splits:
    train: DataFrame
    validation: DataFrame
    test: DataFrame
    vocabulary: DataFrame


def prepare(spark: SparkSession, examples: DataFrame, seed: int = settings.SEED,
            max_features: int = settings.MAX_FEATURES) -> Splits:
    """Split the examples and fit the vocabulary on the training split."""
    examples = materialize(examples.select("id", "question_text", "target"), "examples")
    assigned = materialize(smp.split(examples, "id", seed=seed), "split")
    part = {name: assigned.where(F.col("split") == name).drop("split") for name in ("train", "validation", "test")}
    vocabulary = materialize(fe.fit_vocabulary(part["train"], "question_text", max_features), "vocabulary")
    return Splits(part["train"], part["validation"], part["test"], vocabulary)


def featurize(df: DataFrame, encoding: EncodingSettings, vocabulary: DataFrame, matrix: DataFrame | None = None,
              vocabulary_tokens: list[str] | None = None, carry=("target",), backwards: bool = False) -> DataFrame:
    """Rows (id, carried columns, features) for the encoding's feature kind.

    Counts are made within each row, without a shuffle. Word vectors are regrouped by id, which
    must then be unique. ``backwards`` reads sequences of ordered pairs from their end.
    """
    carry = [c for c in carry if c in df.columns]
    toks = vocabulary_tokens or fe.ordered_tokens(vocabulary)
    if encoding.features == "pooled_vectors":
        return pooled(df, encoding, vocabulary, matrix, toks, carry)
    if encoding.features == "ordered_pairs":
        words = fe.known_tokens("question_text", toks, encoding.maxlen, encoding.truncating, encoding.missing_text)
        sequences = df.select("id", *carry, (F.reverse(words) if backwards else words).alias("_words"))
        terms = sequences.select("id", *carry, fe.ordered_terms("_words").alias("_terms"))
        return HashingTF(numFeatures=settings.PAIR_BUCKETS, inputCol="_terms", outputCol="features").transform(
            terms).drop("_terms")
    if encoding.features == "token_counts":
        counted = tokens("question_text", encoding.missing_text)
    elif encoding.features in ("id_counts", "id_counts_and_vectors"):
        counted = fe.known_tokens("question_text", toks, encoding.maxlen, encoding.truncating, encoding.missing_text)
    else:
        raise ValueError(f"unknown feature kind {encoding.features!r}")
    counts = fe.token_count_model(toks, "_tokens", "features").transform(
        df.select("id", *carry, counted.alias("_tokens"))).drop("_tokens")
    if encoding.features != "id_counts_and_vectors":
        return counts
    both = counts.withColumnRenamed("features", "_counts").join(
        pooled(df, encoding, vocabulary, matrix, toks, ()).withColumnRenamed("features", "_vector"), "id")
    return VectorAssembler(inputCols=["_counts", "_vector"], outputCol="features").transform(both).drop(
        "_counts", "_vector")


def pooled(df: DataFrame, encoding: EncodingSettings, vocabulary: DataFrame, matrix: DataFrame,
           vocabulary_tokens: list[str], carry) -> DataFrame:
    """Rows (id, carried columns, features) with the mean word vector of each encoded text."""
    encoded = fe.encode(df, vocabulary, "id", "question_text", carry, encoding.maxlen, encoding.padding,
                        encoding.truncating, encoding.missing_text, vocabulary_tokens)
    return fe.pool(encoded, matrix, "id", carry, encoding.vector_dim).select(
        "id", *carry, array_to_vector("features").alias("features"))


def effort_schedule(round_number: int, base: int = 5) -> int:
    """Optimiser iterations of a round, or its passes over the rows: doubles every round."""
    return base * 2 ** (round_number - 1)


def fit_model(train: DataFrame, validation: DataFrame, encoding: EncodingSettings, input_dim: int,
              max_rounds: int = 20, hidden=(16,), seed: int = settings.SEED):
    """Fit in rounds of rising effort, stopping by validation loss; returns (model, rounds)."""
    sparse = sparse_rows(train, "features", "target", seed).persist() if encoding.model == "mlp" else None

    def fit_round(r: int):
        if sparse is not None:
            return mdl.fit_mlp(sparse, input_dim, hidden, effort_schedule(r, base=1), seed)
        iters = effort_schedule(r)
        if encoding.features == "pooled_vectors":
            return mdl.fit_logistic(train, max_iter=iters, reg=0.003, standardization=True)
        return mdl.fit_logistic(train, max_iter=iters, reg=0.01, standardization=False)

    rounds, model = mdl.early_stopping(fit_round, validation, max_rounds=max_rounds)
    if sparse is not None:
        sparse.unpersist()
    return model, rounds


@dataclass
class TrainingResult:
    scores: DataFrame  # test rows: id, target, score
    bundle: Bundle
    rounds: list
    splits: Splits


def train(spark: SparkSession, examples: DataFrame, encoding: EncodingSettings, vectors: DataFrame | None = None,
          seed: int = settings.SEED, hidden=(16,), max_rounds: int = 20) -> TrainingResult:
    """Split, fit the vocabulary, featurize, upsample the training positives, fit and score the test split."""
    splits = prepare(spark, examples, seed, encoding.max_features)
    matrix = None
    if encoding.features in VECTOR_FEATURES:
        matrix = materialize(fe.embedding_matrix(spark, splits.vocabulary, vectors, encoding.vector_dim), "matrix")
    toks = fe.ordered_tokens(splits.vocabulary)
    # Upsampling reads its rows for counts, ranks and draws, so their features are written first.
    train_rows = materialize(featurize(splits.train, encoding, splits.vocabulary, matrix, toks), "train-features")
    balanced = materialize(smp.upsample_positives(spark, train_rows, "id", "target", seed), "balanced")
    # Validation rows are scored after every early-stopping round, so their features are written once.
    validation = materialize(featurize(splits.validation, encoding, splits.vocabulary, matrix, toks), "validation")
    test = featurize(splits.test, encoding, splits.vocabulary, matrix, toks)
    input_dim = ((encoding.features != "pooled_vectors") * len(toks)
                 + (encoding.features in VECTOR_FEATURES) * encoding.vector_dim)
    model, rounds = fit_model(balanced, validation, encoding, input_dim, max_rounds, hidden, seed)
    scores = mdl.score(model, test)
    return TrainingResult(scores, Bundle(model, splits.vocabulary, encoding, matrix), rounds, splits)


def score_with_bundle(bundle: Bundle, texts: DataFrame, keep=("target",), backwards: bool = False) -> DataFrame:
    """Scores (id, kept columns, score) of ``texts`` (id, question_text) with a bundle."""
    rows = featurize(texts, bundle.settings, bundle.vocabulary, bundle.matrix, carry=keep, backwards=backwards)
    return mdl.score(bundle.model, rows, keep=("id", *[k for k in keep if k in rows.columns]))


def texts(questions: DataFrame) -> DataFrame:
    """Question ids and texts: cleaned title, a space, cleaned body."""
    return questions.select("id", F.concat(clean_text("title"), F.lit(" "), clean_text("body")).alias("question_text"))


def batch_score(spark: SparkSession, questions: DataFrame, bundle_path: str) -> DataFrame:
    """Score every distinct live question with a saved bundle.

    Copies of a question are removed after scoring, as small rows (of copies that differ, the lowest
    score stays). Only bundles with word vectors need unique ids, and thus whole texts, shuffled first.
    """
    bundle = load_bundle(spark, bundle_path)
    rows = texts(live(questions))
    if bundle.settings.features in VECTOR_FEATURES:
        rows = rows.dropDuplicates(["id"])
    return score_with_bundle(bundle, rows, keep=()).groupBy("id").agg(F.min("score").alias("score"))


def write_evaluation(spark: SparkSession, scores: DataFrame, out: str,
                     targets=settings.PRECISION_TARGETS, threshold: float = settings.DECISION_THRESHOLD) -> None:
    """Write the precision-recall curve, best F1, precision thresholds and confusion matrix."""
    ev.pr_curve(scores).write.parquet(f"{out}/pr_curve")
    curve = spark.read.parquet(f"{out}/pr_curve")
    ev.best_f1(curve).write.parquet(f"{out}/best_f1")
    write_thresholds(ev.thresholds_for_precision(spark, curve, targets), f"{out}/thresholds")
    ev.confusion(scores, threshold).write.parquet(f"{out}/confusion")


def train_and_evaluate(spark: SparkSession, examples: DataFrame, out: str, vectors: DataFrame | None = None,
                       encoding: EncodingSettings | None = None, seed: int = settings.SEED) -> DataFrame:
    """The full training job: fit, score the test split, write evaluation tables and a bundle.

    ``out`` must be a new folder: nothing already there is replaced.

    The bundle is reloaded and its scores of the test rows must equal the job's; a mismatch fails
    the job. Returns the test scores (id, target, score) as written under ``out/scores``.
    """
    encoding = encoding or EncodingSettings(features="id_counts", model="logistic")
    result = train(spark, examples, encoding, vectors, seed)
    result.scores.write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    write_evaluation(spark, scores, out)
    save_bundle(result.bundle, f"{out}/bundle")
    reloaded = load_bundle(spark, f"{out}/bundle")
    again = score_with_bundle(reloaded, result.splits.test, keep=()).withColumnRenamed("score", "again")
    mismatches = scores.join(again, "id", "full_outer").where(
        ~F.col("score").eqNullSafe(F.col("again"))).limit(1).count()
    if mismatches:
        raise RuntimeError("reloaded bundle does not reproduce the job's scores")
    return spark.read.parquet(f"{out}/scores")
