"""Dense networks on Spark: batch scoring, distributed gradient descent and MLlib heads.

Scoring runs in Arrow batches with ``mapInPandas``; the weights are model-sized and travel
with the task closure. Training is full-batch gradient descent: each step is one Spark job
in which every partition sums its gradients, executors add up those sums, and the driver
receives one array the size of the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from tessera.functions.vectors import to_ml_vector
from tessera.operators.sums import PART_SCHEMA, sliced, summed
from tessera.session import materialize

# Rows that one task trains on; they are held in memory.
ROWS_PER_TASK = 10_000
# Rows that are turned into a matrix together.
SLICE_ROWS = 1_000


@dataclass
class DenseWeights:
    """One hidden tanh layer and a softmax output: ``softmax(tanh(x W1 + b1) W2 + b2)``."""

    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = np.tanh(x @ self.w1 + self.b1)
        z = h @ self.w2 + self.b2
        z = z - z.max(axis=1, keepdims=True)
        e = np.exp(z)
        return h, e / e.sum(axis=1, keepdims=True)

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in (self.w1, self.b1, self.w2, self.b2)])

    def like(self, flat: np.ndarray) -> DenseWeights:
        """The values of ``flat`` in the shapes of these weights."""
        shapes = [part.shape for part in (self.w1, self.b1, self.w2, self.b2)]
        ends = np.cumsum([int(np.prod(shape)) for shape in shapes])
        return DenseWeights(*(part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), shapes)))


def dense_score(df: DataFrame, features: str, weights: DenseWeights, keep: list[str]) -> DataFrame:
    """Class probabilities and the first arg-max for every row, computed in Arrow batches."""
    out_schema = StructType(
        [df.schema[k] for k in keep]
        + [StructField("probs", ArrayType(DoubleType())), StructField("predicted", IntegerType())]
    )

    def score(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf[features].to_numpy()).astype(np.float64)
            _, p = weights.forward(x)
            out = pdf[keep].copy()
            out["probs"] = list(p)
            out["predicted"] = p.argmax(axis=1).astype(np.int32)
            yield out

    return df.select(*keep, features).mapInPandas(score, out_schema)


def init_weights(n_in: int, hidden: int, n_out: int, seed: int = 0, scale: float = 0.3) -> DenseWeights:
    """Weights from N(0, scale^2) with a fixed seed; biases at 0."""
    rng = np.random.default_rng(seed)
    return DenseWeights(
        rng.normal(0, scale, (n_in, hidden)), np.zeros(hidden), rng.normal(0, scale, (hidden, n_out)), np.zeros(n_out)
    )


def training_rows(df: DataFrame, features: str, label: str, split: str) -> DataFrame:
    """``x``, ``y`` and ``held`` (not a 'train' row), cached in parts of at most about ``ROWS_PER_TASK`` rows.

    They are written first, as every epoch would otherwise plan anew how the rows came about. ``x`` holds the features as the
    bytes of 64-bit floats, which reach Python as they are, where arrays are converted number by number in every epoch.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                x = part.column("x").flatten().to_numpy().astype(np.float64, copy=False).reshape(part.num_rows, -1)
                yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in x], pa.binary()), part.column("y"), part.column("held")], names=["x", "y", "held"])

    rows = df.select(F.col(features).alias("x"), F.col(label).cast("int").alias("y"), (~F.col(split).eqNullSafe("train")).alias("held"))
    rows = materialize(rows.mapInArrow(pack, "x binary, y int, held boolean"), df.sparkSession, "training-rows")
    return rows.repartition(max(1, -(-rows.count() // ROWS_PER_TASK))).persist()


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of the batches: the features as a matrix, the labels, and which rows are held out."""
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(first, SLICE_ROWS)
            x = np.frombuffer(b"".join(part.column("x").to_pylist())).reshape(part.num_rows, -1)
            yield x, part.column("y").to_numpy().astype(np.int64), part.column("held").to_numpy(zero_copy_only=False)


def _scores(probs: np.ndarray, y: np.ndarray, eps: float) -> np.ndarray:
    """Number of rows, summed loss and number of right rows."""
    return np.array([len(y), -np.log(probs[np.arange(len(y)), y] + eps).sum(), (probs.argmax(axis=1) == y).sum()])


def _gradient_pass(data: DataFrame, weights: DenseWeights, eps: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One job: gradient sums over the training rows, and the scores of training and of held-out rows."""
    size = len(weights.flat())

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 6)
        for x, y, held in _arrays(batches):
            h, p = weights.forward(x)
            total[size : size + 3] += _scores(p[~held], y[~held], eps)
            total[size + 3 :] += _scores(p[held], y[held], eps)
            x, h, d2 = x[~held], h[~held], p[~held]
            d2[np.arange(len(d2)), y[~held]] -= 1.0
            dh = (d2 @ weights.w2.T) * (1 - h**2)
            total[:size] += DenseWeights(x.T @ dh, dh.sum(axis=0), h.T @ d2, d2.sum(axis=0)).flat()
        yield sliced(TaskContext.get().partitionId(), np.arange(len(total)), total)

    total = summed(data.mapInArrow(step, PART_SCHEMA), size + 6)
    return total[:size], total[size : size + 3], total[size + 3 :]


def dense_train(spark: SparkSession, df: DataFrame, features: str, label: str, split: str, n_out: int, hidden: int = 16,
                epochs: int = 50, eta: float = 0.1, l2: float = 0.0, seed: int = 0, eps: float = 1e-8
                ) -> tuple[DataFrame, DenseWeights]:
    """Full-batch gradient descent on the mean cross-entropy (+ ``l2`` times the squared weights).

    ``split`` holds 'train' or 'test'; only train rows shape the weights, test rows are
    scored. Returns the per-epoch history (train and validation loss and accuracy at each
    epoch's end) and the final weights. The input is cached for the epochs and released.
    """
    data = training_rows(df, features, label, split)
    try:
        first = data.first()
        if first is None:
            raise ValueError("no rows to train on")
        w = init_weights(len(first.x) // 8, hidden, n_out, seed)
        history = []
        for epoch in range(epochs + 1):
            grad, (n, loss, right), (held, held_loss, held_right) = _gradient_pass(data, w, eps)
            if epoch:
                shares = (held_loss / held, held_right / held) if held else (None, None)
                history.append((epoch, *(float(v) if v is not None else None for v in (loss / max(n, 1), right / max(n, 1), *shares))))
            if epoch < epochs and n:
                g = w.like(grad / n)
                w = DenseWeights(w.w1 - eta * (g.w1 + 2 * l2 * w.w1), w.b1 - eta * g.b1, w.w2 - eta * (g.w2 + 2 * l2 * w.w2), w.b2 - eta * g.b2)
    finally:
        data.unpersist()
    table = spark.createDataFrame(history, "epoch int, loss double, accuracy double, val_loss double, val_accuracy double")
    return table, w


def mlp_classifier(train: DataFrame, features: str, label: str, n_classes: int, hidden: tuple[int, ...] = (50,),
                   max_iter: int = 200, seed: int = 0, step_size: float = 0.03, solver: str = "l-bfgs"):
    """MLlib multilayer perceptron (sigmoid hidden units, softmax output) on ``array<double>`` features."""
    data = train.select(to_ml_vector(F.col(features)).alias("__v"), F.col(label).cast("double").alias("__y"))
    n_in = len(train.select(features).first()[0])
    model = MultilayerPerceptronClassifier(
        featuresCol="__v", labelCol="__y", layers=[n_in, *hidden, n_classes], maxIter=max_iter, seed=seed,
        stepSize=step_size, solver=solver,
    ).fit(data)
    return model


def mlp_predict(model, df: DataFrame, features: str) -> DataFrame:
    """Predicted class index and the probability of that class for each row."""
    scored = model.transform(df.withColumn("__v", to_ml_vector(F.col(features))))
    probs = vector_to_array(F.col("probability"))
    return (
        scored.withColumn("pred_index", F.col("prediction").cast("int"))
        .withColumn("probability", F.element_at(probs, F.col("pred_index") + 1))
        .drop("__v", "rawPrediction", "prediction")
    )


def _relu_forward(layers: list[tuple[np.ndarray, np.ndarray]], x: np.ndarray, drop: float = 0.0,
                  rng: np.random.Generator | None = None):
    """ReLU hidden layers with inverted dropout, softmax output; returns activations, masks and probabilities."""
    acts, masks = [x], []
    h = x
    for w, b in layers[:-1]:
        h = np.maximum(h @ w + b, 0.0)
        if drop > 0 and rng is not None:
            m = (rng.random(h.shape) >= drop) / (1.0 - drop)
            h = h * m
            masks.append(m)
        else:
            masks.append(None)
        acts.append(h)
    w, b = layers[-1]
    z = h @ w + b
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return acts, masks, e / e.sum(axis=1, keepdims=True)


def _flatten(layers) -> np.ndarray:
    return np.concatenate([np.concatenate([w.ravel(), b]) for w, b in layers])


def _unflatten(flat: np.ndarray, shapes: list[tuple[int, int]]):
    out, at = [], 0
    for n_in, n_out in shapes:
        w = flat[at: at + n_in * n_out].reshape(n_in, n_out)
        at += n_in * n_out
        b = flat[at: at + n_out]
        at += n_out
        out.append((w, b))
    return out


def _sgd_pass(layers, x: np.ndarray, y: np.ndarray, learning_rate: float, dropout: float, batch_size: int, rng: np.random.Generator):
    """The layers after one pass of shuffled mini-batches."""
    order = rng.permutation(len(y))
    for start in range(0, len(y), batch_size):
        idx = order[start : start + batch_size]
        acts, masks, d = _relu_forward(layers, x[idx], dropout, rng)
        d[np.arange(len(idx)), y[idx]] -= 1.0
        d /= len(idx)
        changed = []
        for i in range(len(layers) - 1, -1, -1):
            w, b = layers[i]
            changed.append((w - learning_rate * (acts[i].T @ d), b - learning_rate * d.sum(axis=0)))
            if i:
                d = (d @ w.T) * (acts[i] > 0)
                if masks[i - 1] is not None:
                    d = d * masks[i - 1]
        layers = changed[::-1]
    return layers


def averaged_sgd_train(df: DataFrame, features: str, label: str, split: str, n_out: int, hidden: tuple[int, ...],
                       learning_rate: float, dropout: float, batch_size: int, epochs: int = 20, patience: int = 3,
                       seed: int = 0, eps: float = 1e-8) -> list[tuple[int, float, float]]:
    """:func:`averaged_sgd_epochs` over the rows of ``df``, of which those with ``split`` 'train' shape the weights."""
    data = training_rows(df, features, label, split)
    try:
        return averaged_sgd_epochs(data, n_out, hidden, learning_rate, dropout, batch_size, epochs, patience, seed, eps)
    finally:
        data.unpersist()


def averaged_sgd_epochs(data: DataFrame, n_out: int, hidden: tuple[int, ...], learning_rate: float, dropout: float,
                        batch_size: int, epochs: int = 20, patience: int = 3, seed: int = 0, eps: float = 1e-8) -> list[tuple[int, float, float]]:
    """Train a ReLU network by mini-batch SGD inside each partition of :func:`training_rows`, averaging weights after every epoch.

    Each epoch is one Spark job: every partition runs one pass of shuffled mini-batches of
    ``batch_size`` over its own 'train' rows (with dropout), starting from the shared weights.
    Executors sum the weights, each times its partition's row count, so the driver receives one
    array however many partitions there are. The same job scores the other rows with the incoming
    weights, so validation figures for epoch e come from job e + 1. Training stops after
    ``patience`` epochs without a lower validation loss. Returns (epoch, val_loss, val_accuracy)
    for each epoch trained; nothing without rows.
    """
    first = data.first()
    if first is None:
        return []
    sizes = [len(first.x) // 8, *hidden, n_out]
    shapes = list(zip(sizes[:-1], sizes[1:]))
    rng = np.random.default_rng(seed)
    layers = [(rng.normal(0, np.sqrt(2.0 / a), (a, b)), np.zeros(b)) for a, b in shapes]
    history, best_loss, waited = [], None, 0
    for epoch in range(epochs + 1):
        current = _flatten(layers)
        train_now = epoch < epochs

        def step(batches, current=current, epoch=epoch, train_now=train_now):
            parts = list(_arrays(batches))
            if not parts:
                return
            x, y, held = (np.concatenate(part) for part in zip(*parts))
            ls = _unflatten(current.copy(), shapes)
            number = TaskContext.get().partitionId()
            scores = _scores(_relu_forward(ls, x[held])[2], y[held], eps)
            x, y = x[~held], y[~held]
            if train_now:
                ls = _sgd_pass(ls, x, y, learning_rate, dropout, batch_size, np.random.default_rng([seed, epoch, number]))
            total = np.concatenate([_flatten(ls) * len(y), [len(y)], scores])
            yield sliced(number, np.arange(len(total)), total)

        total = summed(data.mapInArrow(step, PART_SCHEMA), len(current) + 4)
        n, held, loss, right = total[-4:]
        if epoch > 0 and held:
            history.append((epoch, float(loss / held), float(right / held)))
            if best_loss is None or loss / held < best_loss:
                best_loss, waited = loss / held, 0
            else:
                waited += 1
                if waited >= patience:
                    break
        if train_now and n:
            layers = _unflatten(total[:-4] / n, shapes)
    return history
