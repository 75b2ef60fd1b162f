"""Probabilistic binary classifiers with MLlib, validation-loss monitoring and scoring.

Fitting is distributed (gradients or weights are aggregated across executors); the driver only runs the
optimiser's loop and the early-stopping loop over a handful of rounds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelforge import settings
from labelforge.operators import perceptron
from labelforge.operators.evaluation import log_loss


def fit_logistic(train: DataFrame, features: str = "features", target: str = "target", max_iter: int = 100,
                 reg: float = 0.01, elastic_net: float = 0.0, standardization: bool = False,
                 weight: str | None = None):
    """Logistic regression minimising cross-entropy plus a small L2 penalty.

    For sparse counts leave ``standardization`` off: scaling rare tokens up lets them carry large
    weights for a small penalty, which overfits the upsampled positives. Dense features (pooled
    vectors) fit better standardised. ``weight`` names a column that says how often each row counts.
    """
    lr = LogisticRegression(featuresCol=features, labelCol="_label", maxIter=max_iter, regParam=reg,
                            elasticNetParam=elastic_net, standardization=standardization, family="binomial")
    lr = lr.setWeightCol(weight) if weight else lr
    return lr.fit(train.withColumn("_label", F.col(target).cast("double")))


def fit_mlp(rows: DataFrame, input_dim: int, hidden=(32,), passes: int = 10, seed: int = settings.SEED,
            step_size: float = 0.05):
    """A multilayer perceptron with the given hidden layers and a two-way softmax output.

    ``rows`` are ``perceptron.sparse_rows``. MLlib's classifier takes over the fitted weights as they are,
    by a fit without iterations, so that the model scores, saves and loads like any other.
    """
    layers = [input_dim, *hidden, 2]
    weights = perceptron.fit_weights(rows, layers, passes, seed, step_size)
    start = Vectors.dense(np.concatenate([w.ravel() for w in weights]).astype(float))
    blank = rows.sparkSession.createDataFrame([(Vectors.sparse(input_dim, []), 0.0)], ["features", "label"])
    model = MultilayerPerceptronClassifier(layers=layers, maxIter=0, seed=seed, initialWeights=start).fit(blank)
    model.clear(model.initialWeights)  # else they would be saved twice
    return model


def score(model, df: DataFrame, keep=("id", "target")) -> DataFrame:
    """Rows with ``score``, the predicted probability of target 1."""
    keep = [c for c in keep if c in df.columns]
    out = model.transform(df)
    return out.select(*keep, vector_to_array("probability")[1].alias("score"))


@dataclass
class Round:
    round: int
    val_loss: float
    kept: bool = False


def early_stopping(fit_round: Callable[[int], object], validation: DataFrame, max_rounds: int = 20,
                   min_delta: float = 1e-4, patience: int = 1, target: str = "target"):
    """Fit rounds 1, 2, ... of rising effort and stop once validation loss stops improving.

    A round improves when its loss is at least ``min_delta`` below the best earlier loss. Training
    stops after ``patience`` rounds without improvement, or after ``max_rounds``. Returns the
    rounds (exactly one marked ``kept``: the lowest loss, earliest on ties) and the kept model.
    """
    rounds: list[Round] = []
    models: dict[int, object] = {}
    best = None
    waited = 0
    for r in range(1, max_rounds + 1):
        model = fit_round(r)
        loss = log_loss(score(model, validation, keep=(target,)), target=target).first()["log_loss"]
        loss = float(loss) if loss is not None else float("inf")
        rounds.append(Round(r, loss))
        models[r] = model
        if best is None or loss <= best - min_delta:
            best = loss if best is None else min(best, loss)
            waited = 0
        else:
            best = min(best, loss)
            waited += 1
            if waited >= patience:
                break
    kept = min(rounds, key=lambda x: (x.val_loss, x.round))
    kept.kept = True
    for r in list(models):
        if r != kept.round:
            models.pop(r)
    return rounds, models[kept.round]
