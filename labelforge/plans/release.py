"""Release of a new classifier, only if it is no worse than the one trained on the version before."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelforge import settings
from labelforge.functions.text import label
from labelforge.operators import features as fe
from labelforge.operators import model as mdl
from labelforge.operators import sampling as smp
from labelforge.operators.evaluation import roc_auc
from labelforge.plans.training import featurize, score_with_bundle
from labelforge.session import materialize
from labelforge.sources import fs
from labelforge.sources.bundle import Bundle, EncodingSettings, save_bundle

RECORD = ("released_at timestamp, old_build string, new_build string, old_auc double, new_auc double, "
          "outcome string, bundle string")
RELEASED, KEPT = "released", "kept"


def version_examples(snapshots: DataFrame, build: str, reason: str = settings.CONTACT_REQUEST) -> DataFrame:
    """One (id, question_text, target) row per question that a version labels with the reason or as legit.

    The reason wins a conflict; of several texts the first in code-point order counts.
    """
    wanted = label(reason)
    text = F.concat(F.coalesce("decoded_title", F.lit("")), F.lit(" "), F.coalesce("decoded_body", F.lit("")))
    rows = snapshots.where((F.col("build_number") == build) & F.col("label").isin(
        settings.LABEL_PREFIX + reason, settings.LABEL_PREFIX + settings.NEGATIVE_LABEL))
    return rows.groupBy(F.col("question_id").alias("id")).agg(
        F.min(text).alias("question_text"), F.max((F.col("label") == wanted).cast("int")).alias("target"))


def fit_bundle(examples: DataFrame, max_iter: int = 60) -> Bundle:
    """A bundle fitted with fixed settings on all given examples, both classes weighing alike."""
    encoding = EncodingSettings(features="token_counts", model="logistic")
    vocabulary = materialize(fe.fit_vocabulary(examples, "question_text", encoding.max_features), "vocabulary")
    sizes = examples.agg(F.count_if(F.col("target") == 0).alias("n"), F.count_if(F.col("target") == 1).alias("p")).first()
    weight = F.when(F.col("target") == 1, F.lit(sizes["n"] / max(sizes["p"], 1))).otherwise(1.0)
    rows = featurize(examples, encoding, vocabulary).withColumn("weight", weight)
    return Bundle(mdl.fit_logistic(rows, max_iter=max_iter, weight="weight"), vocabulary, encoding)


def released_bundle(spark: SparkSession, target: str) -> str | None:
    """Where the released bundle lies, or None before the first release."""
    if not fs.exists(spark, f"{target}/releases"):
        return None
    newest = spark.read.schema(RECORD).parquet(f"{target}/releases").where(F.col("outcome") == RELEASED)
    row = newest.orderBy(F.col("released_at").desc()).first()
    return row["bundle"] if row else None


def release_classifier(spark: SparkSession, snapshots: DataFrame, old: str, new: str, target: str,
                       seed: int = settings.SEED) -> DataFrame:
    """Fit one classifier per version, compare both on held-out questions, and release the new one if it is no worse.

    A tenth of the new version's questions is held out from both fits. The new bundle is saved under ``target``, and a
    record with both ROC AUCs and the outcome is appended to its ``releases``. Only that record makes a bundle the
    released one, so a job that stops half-way changes nothing for those who score. Returns the held-out questions'
    ``question_id``, ``target``, ``old_score`` and ``new_score``.
    """
    examples = {build: materialize(version_examples(snapshots, build), "version") for build in {old, new}}
    ranked = smp.ranked(examples[new], "id", seed)
    held_out = materialize(ranked.where(F.col("rank") <= smp.ceil_fraction(F.col("total_one"), settings.TEST_FRACTION))
                           .drop("rank", "total_one"), "held-out")
    bundles = {b: fit_bundle(e.join(held_out.select("id"), "id", "left_anti")) for b, e in examples.items()}
    scores = [score_with_bundle(bundles[b], held_out).withColumnRenamed("score", name)
              for b, name in ((old, "old_score"), (new, "new_score"))]
    compared = materialize(scores[0].join(scores[1].drop("target"), "id"), "compared")
    aucs = [roc_auc(compared, name).first()["auc"] for name in ("old_score", "new_score")]
    no_worse = aucs[1] is not None and (aucs[0] is None or aucs[1] >= aucs[0])
    now = datetime.now(timezone.utc)
    path = f"{target}/bundles/{new}-{now:%Y%m%dT%H%M%S%f}"
    if no_worse:
        save_bundle(bundles[new], path)
    record = (now, old, new, *aucs, RELEASED if no_worse else KEPT, path if no_worse else None)
    spark.createDataFrame([record], RECORD).coalesce(1).write.mode("append").parquet(f"{target}/releases")
    return compared.select(F.col("id").alias("question_id"), "target", "old_score", "new_score")
