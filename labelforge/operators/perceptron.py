"""Fits a multilayer perceptron on sparse rows, such as counts over a large vocabulary.

MLlib's own trainer turns every row into ``input_dim`` doubles and keeps all of them: 80 kB for each
example over 10,000 tokens. Here the rows stay sparse. In every pass over them each task goes down the
gradient of the cross-entropy on its own part, in small batches, from the weights that all share; the
weights that the tasks reach are then averaged. The driver holds the weights only, whose number the
vocabulary bounds.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelforge.operators.sampling import seeded_hash

BATCH_ROWS = 128
ROWS_PER_TASK = 8192
MOST_TASKS = 64  # bounds the weights that the driver averages after a pass
TOLERANCE = 1e-4  # passes end once the mean cross-entropy falls by less


def sparse_rows(train: DataFrame, features: str, target: str, seed: int) -> DataFrame:
    """Labels, filled columns and their values, dealt out and ordered by a seeded hash of the other columns.

    So the same rows are always learned from in the same order, however they were stored.
    """
    vector = F.unwrap_udt(features)
    every = F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    tasks = max(1, min(MOST_TASKS, train.count() // ROWS_PER_TASK))
    return train.select(
        seeded_hash(seed, *sorted(c for c in train.columns if c != features)).alias("_order"),
        F.col(target).cast("int").alias("label"), F.coalesce(vector["indices"], every).alias("columns"),
        vector["values"].cast("array<float>").alias("values"),
    ).repartition(tasks, "_order").sortWithinPartitions("_order").drop("_order")


def initial_weights(layers: list[int], seed: int) -> list[np.ndarray]:
    """For each layer after the input, a weight matrix (inputs by outputs) and the outputs' biases."""
    rng = np.random.default_rng(seed)
    out = []
    for n, m in zip(layers, layers[1:]):
        bound = (6 / (n + m)) ** 0.5
        out += [rng.uniform(-bound, bound, (n, m)).astype(np.float32), np.zeros(m, np.float32)]
    return out


def gradients(x: np.ndarray, labels: np.ndarray, weights: list[np.ndarray]) -> tuple[float, list[np.ndarray]]:
    """The rows' cross-entropy and its mean's gradients, for sigmoid hidden layers and a softmax output."""
    reached = [x]
    for k in range(0, len(weights) - 2, 2):
        reached.append(0.5 + 0.5 * np.tanh((reached[-1] @ weights[k] + weights[k + 1]) / 2))
    logits = reached[-1] @ weights[-2] + weights[-1]
    error = np.exp(logits - logits.max(axis=1, keepdims=True))
    error /= error.sum(axis=1, keepdims=True)
    right = np.arange(len(labels)), labels
    loss = -float(np.log(np.maximum(error[right], 1e-12)).sum())
    error[right] -= 1
    error /= len(labels)
    out: list[np.ndarray] = []
    for k in range(len(weights) - 2, -1, -2):
        below = reached[k // 2]
        out = [below.T @ error, error.sum(axis=0), *out]
        if k:
            error = (error @ weights[k].T) * below * (1 - below)
    return loss, out


def stacked(batch: pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Small groups of rows: their labels, the columns that any of them fills, and a dense matrix of those."""
    labels, columns = batch.column("label").to_numpy(), batch.column("columns")
    starts = columns.offsets.to_numpy()
    starts = starts - starts[0]  # a list's flattened items begin with those of its first row
    filled, values = columns.flatten().to_numpy(), batch.column("values").flatten().to_numpy()
    for first in range(0, len(labels), BATCH_ROWS):
        ends = starts[first:first + BATCH_ROWS + 1]
        here = filled[ends[0]:ends[-1]]
        seen = np.zeros(width, bool)
        seen[here] = True
        used = np.flatnonzero(seen)
        x = np.zeros((len(ends) - 1, len(used)), np.float32)
        x[np.repeat(np.arange(len(x)), np.diff(ends)), (np.cumsum(seen) - 1)[here]] = values[ends[0]:ends[-1]]
        yield labels[first:first + BATCH_ROWS], used, x


def descend(batches: Iterable[pa.RecordBatch], weights: list[np.ndarray], squares: list[np.ndarray], passes: int,
            step: float) -> Iterator[pa.RecordBatch]:
    """One task's passes: its loss and rows, the columns it met, and the weights and squared gradients it reached."""
    weights, squares = [w.copy() for w in weights], [s.copy() for s in squares]
    met = np.zeros(len(weights[0]), bool)
    batches = [*batches] if passes > 1 else batches
    before = np.inf
    for _ in range(passes):
        loss, rows = 0.0, 0
        for labels, used, x in (group for batch in batches for group in stacked(batch, len(met))):
            lost, found = gradients(x, labels, [weights[0][used], *weights[1:]])
            loss, rows = loss + lost, rows + len(labels)
            for k, g in enumerate(found):
                at = used if k == 0 else slice(None)
                squares[k][at] += g * g
                weights[k][at] -= step * g / (np.sqrt(squares[k][at]) + 1e-8)
            met[used] = True
        if not rows or before - loss / rows < TOLERANCE:
            break
        before = loss / rows
    if rows:
        used = np.flatnonzero(met)
        reached = loss, rows, used, [weights[0][used], *weights[1:]], [squares[0][used], *squares[1:]]
        yield pa.RecordBatch.from_pydict({"reached": [pickle.dumps(reached)]})


def fit_weights(rows: DataFrame, layers: list[int], passes: int, seed: int, step: float) -> list[np.ndarray]:
    """The weights after at most so many passes over ``sparse_rows``' output; steps shrink as gradients add up.

    An input column's weights are averaged over the tasks that met it, so that rare tokens learn as
    fast in many tasks as in one. Rows that fit in one task go through all passes there.
    """
    context = rows.sparkSession.sparkContext
    weights = initial_weights(layers, seed)
    squares = [np.zeros_like(w) for w in weights]
    at_once = passes if rows.rdd.getNumPartitions() == 1 else 1
    before = np.inf
    for _ in range(passes // at_once):
        shared = context.broadcast((weights, squares))
        found = rows.mapInArrow(lambda batches: descend(batches, *shared.value, at_once, step), "reached binary").collect()
        shared.destroy()
        if not found:
            break
        parts = [pickle.loads(row["reached"]) for row in found]
        times = np.zeros((layers[0], 1), np.float32)
        sums = [[np.zeros_like(w) for w in weights] for _ in range(2)]
        for _, _, used, *reached in parts:
            times[used] += 1
            for total, own in zip(sums, reached):
                total[0][used] += own[0]
                for k in range(1, len(total)):
                    total[k] += own[k] / len(parts)
        for old, total in zip((weights, squares), sums):
            total[0] = np.where(times > 0, total[0] / np.maximum(times, 1), old[0])
        weights, squares = sums
        loss = sum(part[0] for part in parts) / sum(part[1] for part in parts)
        if before - loss < TOLERANCE:
            break
        before = loss
    return weights
