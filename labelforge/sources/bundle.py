"""Scoring bundles: a fitted model, its vocabulary and every encoding setting, saved together.

Layout under the bundle path: ``model/`` (MLlib writer), ``vocabulary/`` (Parquet: token,
token_id, freq) and ``settings/`` (one JSON record). Loading refuses a bundle whose settings are
incomplete, so a scoring job never guesses a sequence length or a missing-text value.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegressionModel, MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession

from labelforge import settings

MODEL_CLASSES = {"logistic": LogisticRegressionModel, "mlp": MultilayerPerceptronClassificationModel}
VECTOR_FEATURES = ("pooled_vectors", "id_counts_and_vectors")  # kinds that need the embedding matrix


@dataclass(frozen=True)
class EncodingSettings:
    # "id_counts" (counts of the encoded ids), "token_counts", "ordered_pairs" or one of VECTOR_FEATURES
    features: str
    model: str  # a key of MODEL_CLASSES
    maxlen: int = settings.MAXLEN
    padding: str = settings.PADDING
    truncating: str = settings.TRUNCATING
    missing_text: str = settings.MISSING_TEXT
    max_features: int = settings.MAX_FEATURES
    threshold: float = settings.DECISION_THRESHOLD
    vector_dim: int = settings.VECTOR_DIM


REQUIRED_SETTINGS = tuple(EncodingSettings.__dataclass_fields__)


class IncompleteBundle(ValueError):
    """Raised when a bundle lacks its model, vocabulary or any encoding setting."""


@dataclass
class Bundle:
    model: object
    vocabulary: DataFrame
    settings: EncodingSettings
    matrix: DataFrame | None = None  # embedding matrix, for pooled-vector features


def save_bundle(bundle: Bundle, path: str) -> None:
    spark = bundle.vocabulary.sparkSession
    # A bundle is written once to a new path; an existing bundle is never replaced.
    bundle.model.write().save(f"{path}/model")
    bundle.vocabulary.select("token", "token_id", "freq").write.parquet(f"{path}/vocabulary")
    if bundle.matrix is not None:
        bundle.matrix.write.parquet(f"{path}/matrix")
    record = json.dumps(asdict(bundle.settings), sort_keys=True)
    spark.createDataFrame([(record,)], "settings string").coalesce(1).write.text(f"{path}/settings")


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    try:
        lines = [r["value"] for r in spark.read.text(f"{path}/settings").collect()]
    except Exception as e:  # missing folder
        raise IncompleteBundle(f"bundle at {path} has no settings record") from e
    if len(lines) != 1:
        raise IncompleteBundle(f"bundle at {path} must hold exactly one settings record, found {len(lines)}")
    record = json.loads(lines[0])
    missing = [k for k in REQUIRED_SETTINGS if record.get(k) is None]
    if missing:
        raise IncompleteBundle(f"bundle at {path} lacks settings {missing}")
    encoding = EncodingSettings(**{k: record[k] for k in REQUIRED_SETTINGS})
    if encoding.model not in MODEL_CLASSES:
        raise IncompleteBundle(f"bundle at {path} names an unknown model kind {encoding.model!r}")
    model = MODEL_CLASSES[encoding.model].load(f"{path}/model")
    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    matrix = spark.read.parquet(f"{path}/matrix") if encoding.features in VECTOR_FEATURES else None
    return Bundle(model, vocabulary, encoding, matrix)
