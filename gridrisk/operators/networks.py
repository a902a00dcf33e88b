"""Dense networks trained side by side on rows that stay where they are.

In every epoch each task starts from the shared weights and takes its own rows in small batches
(Adam, binary cross-entropy); Spark then averages the weights by rows seen. One pass serves all
networks. Weights and Adam's running means are all there is to a network's state, so training
can stop, be saved and go on later as if it had never stopped.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.operators.score_counts import chance_of, counted_auc, score_counts

BATCH = 64
#: Output and slope (from input x and output y) of every activation.
ACTIVATIONS: dict[str, tuple[Callable, Callable]] = {
    "linear": (lambda x: x, lambda x, y: np.ones_like(x)),
    "relu": (lambda x: np.maximum(x, 0), lambda x, y: (x > 0).astype(float)),
    "sigmoid": (chance_of, lambda x, y: y * (1 - y)),
    "swish": (lambda x: x * chance_of(x), lambda x, y: y + chance_of(x) * (1 - y)),
    "tanh": (np.tanh, lambda x, y: 1 - y * y),
}


class Network(NamedTuple):
    """Hidden layers, the share of the last one dropped in training, and the learning rate."""

    units: tuple[int, ...]
    activations: tuple[str, ...]
    dropout: float = 0.0
    rate: float = 1e-3
    seed: int = 0


class Fitted(NamedTuple):
    """A network after some epochs. ``state``: steps taken, weights, Adam's two running means."""

    network: Network
    inputs: int
    epochs: int
    state: np.ndarray

    @property
    def finite(self) -> bool:
        return bool(np.isfinite(self.state).all())


def new(network: Network, inputs: int) -> Fitted:
    rng, widths, weights = np.random.default_rng(network.seed), [inputs, *network.units, 1], []
    for a, b in zip(widths, widths[1:]):
        weights += [rng.uniform(-1, 1, a * b) * np.sqrt(6 / (a + b)), np.zeros(b)]
    flat = np.concatenate(weights)
    return Fitted(network, inputs, 0, np.concatenate([[0.0], flat, np.zeros(2 * len(flat))]))


def _layers(network: Network, inputs: int, flat: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of the weights and offsets of every layer."""
    out, at, widths = [], 0, [inputs, *network.units, 1]
    for a, b in zip(widths, widths[1:]):
        out.append((flat[at:at + a * b].reshape(a, b), flat[at + a * b:at + a * b + b]))
        at += a * b + b
    return out


def margins(fitted: Fitted, x: np.ndarray) -> np.ndarray:
    """Log-odds of class 1."""
    n = len(fitted.state) // 3
    *hidden, (w, b) = _layers(fitted.network, fitted.inputs, fitted.state[1:n + 1])
    for (v, c), kind in zip(hidden, fitted.network.activations):
        x = ACTIVATIONS[kind][0](x @ v + c)
    return (x @ w + b)[:, 0]


def gradient(network: Network, weights: np.ndarray, x: np.ndarray, y: np.ndarray, keep: np.ndarray | float = 1.0) -> np.ndarray:
    """Gradient of the mean cross-entropy; ``keep`` scales the last hidden layer (dropout)."""
    layers = _layers(network, x.shape[1], weights)
    seen, sums = [x], []
    for (w, b), kind in zip(layers, network.activations):
        sums.append(seen[-1] @ w + b)
        seen.append(ACTIVATIONS[kind][0](sums[-1]))
    plain, seen[-1] = seen[-1], seen[-1] * keep
    w, b = layers[-1]
    error = (chance_of(seen[-1] @ w + b) - y[:, None]) / len(y)
    parts = [error.sum(0), (seen[-1].T @ error).ravel()]
    outputs = [*seen[1:-1], plain]
    error = error @ w.T * keep
    for i in reversed(range(len(sums))):
        error = error * ACTIVATIONS[network.activations[i]][1](sums[i], outputs[i])
        parts += [error.sum(0), (seen[i].T @ error).ravel()]
        error = error @ layers[i][0].T
    return np.concatenate(parts[::-1])


def _learn(network: Network, state: np.ndarray, x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> None:
    """Adam steps over all rows, in place."""
    weights, mean, square = np.split(state[1:], 3)
    order = rng.permutation(len(y))
    for i in range(0, len(y), BATCH):
        rows = order[i:i + BATCH]
        keep = (rng.random((len(rows), network.units[-1])) >= network.dropout) / (1 - network.dropout) if network.dropout else 1.0
        slope = gradient(network, weights, x[rows], y[rows], keep)
        state[0] += 1
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope * slope - square)
        weights -= network.rate * (mean / (1 - 0.9 ** state[0])) / (np.sqrt(square / (1 - 0.999 ** state[0])) + 1e-8)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(found: DataFrame, mean: bool) -> dict[int, np.ndarray]:
    """Add up (or average by ``seen``) one array per network over all tasks. The driver receives
    one array per network, however many rows there are."""
    values = array_to_vector("found")
    total = Summarizer.mean(values, F.col("seen")) if mean else Summarizer.sum(values)
    table = found.groupBy("number").agg(vector_to_array(total).alias("total")).toArrow()
    return {n: np.array(v.values) for n, v in zip(table["number"].to_pylist(), table["total"])}


RESULT = "number int, seen double, found array<double>"


def _result(number: int, seen: int, found: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([float(seen)]), pa.array([found.astype(float)], pa.list_(pa.float64()))],
                                      ["number", "seen", "found"])


def one_epoch(rows: DataFrame, fitted: list[Fitted], features: str | list[str] = "features_array", label: str = "fire",
              held_folds: list[int | None] | None = None) -> list[Fitted]:
    """Every network after one more look at all rows. Store ``rows`` first: each epoch reads
    them, and a task that runs again must see the same ones.

    ``features`` can name a column for each network. With ``held_folds``, each network leaves out the
    rows of one ``fold`` (None: sees all)."""
    sent = rows.sparkSession.sparkContext.broadcast(fitted)  # their size follows from the settings
    of = [features] * len(fitted) if isinstance(features, str) else features
    columns = sorted(set(of))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), [0] * len(of)
        states = [f.state.copy() for f in sent.value]
        for i, batch in enumerate(batches):
            if batch.num_rows:
                labels, folds = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
                for n, (f, state) in enumerate(zip(sent.value, states)):
                    x, y = _matrix(batch.column(2 + columns.index(of[n]))), labels
                    if held_folds and held_folds[n] is not None:
                        x, y = x[folds != held_folds[n]], y[folds != held_folds[n]]
                    seen[n] += len(y)
                    with np.errstate(all="ignore"):  # too high a rate ends in weights that aren't finite
                        _learn(f.network, state, x, y, np.random.default_rng((f.network.seed, f.epochs, part, i)))
        yield from (_result(n, seen[n], state) for n, state in enumerate(states) if seen[n])

    wanted = rows.select(F.col(label).cast("double"), F.col("fold") if held_folds else F.lit(0), *columns)
    found = _summed(wanted.mapInArrow(run, RESULT), mean=True)
    sent.unpersist()
    return [f._replace(epochs=f.epochs + 1, state=found.get(i, f.state)) for i, f in enumerate(fitted)]


def train(rows: DataFrame, inputs: int, chosen: list[Network], epochs: int, features: str | list[str] = "features_array",
          held_folds: list[int | None] | None = None) -> list[Fitted]:
    fitted = [new(n, inputs) for n in chosen]
    for _ in range(epochs):
        fitted = one_epoch(rows, fitted, features, held_folds=held_folds)
    return fitted


def aucs(rows: DataFrame, fitted: list[Fitted], features: str = "features_array", label: str = "fire") -> list[float | None]:
    """ROC AUC of every network in one pass; None without both classes."""
    sent = rows.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                x, y = _matrix(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False)
                for n, f in enumerate(sent.value):
                    counts[n] = counts.get(n, 0) + score_counts(margins(f, x), y)
        yield from (_result(n, 1, c) for n, c in counts.items())

    found = _summed(rows.select(features, F.col(label).cast("int")).mapInArrow(run, RESULT), mean=False)
    sent.unpersist()
    return [counted_auc(found[i]) if i in found else None for i in range(len(fitted))]


def probability(fitted: Fitted, features: str = "features_array") -> Column:
    """Chance of class 1."""

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(chance_of(margins(fitted, np.stack(column.to_numpy()))) if len(column) else [], dtype=float)

    return score(features)


class NetworkModel(Model, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted network as the last stage of a pipeline: adds ``probability`` and ``prediction``."""

    network = Param(Params._dummy(), "network", "layers and settings as JSON", TypeConverters.toString)
    inputs = Param(Params._dummy(), "inputs", "number of inputs", TypeConverters.toInt)
    epochs = Param(Params._dummy(), "epochs", "epochs trained", TypeConverters.toInt)
    state = Param(Params._dummy(), "state", "steps, weights and running means", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCol=None, network=None, inputs=None, epochs=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @classmethod
    def of(cls, fitted: Fitted, features: str = "features_array") -> NetworkModel:
        return cls(inputCol=features, network=json.dumps(fitted.network), inputs=fitted.inputs, epochs=fitted.epochs, state=fitted.state.tolist())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        network, inputs, epochs, state = (self.getOrDefault(p) for p in (self.network, self.inputs, self.epochs, self.state))
        scored = dataset.withColumn("_chance", probability(Fitted(_network(network), inputs, epochs, np.array(state)), self.getInputCol()))
        return scored.withColumns({"probability": array_to_vector(F.array(1 - F.col("_chance"), F.col("_chance"))),
                                   "prediction": (F.col("_chance") > 0.5).cast("double")}).drop("_chance")


def _network(saved: str) -> Network:
    units, activations, *rest = json.loads(saved)
    return Network(tuple(units), tuple(activations), *rest)


def save(spark: SparkSession, fitted: dict[str, Fitted], path: str) -> None:
    rows = [(name, json.dumps(f.network), f.inputs, f.epochs, f.state.tolist()) for name, f in fitted.items()]
    table = spark.createDataFrame(rows, "name string, network string, inputs int, epochs int, state array<double>")
    table.coalesce(1).write.mode("overwrite").parquet(path)


def load(spark: SparkSession, path: str) -> dict[str, Fitted]:
    """Saved networks by name, ready to score or to train on."""
    out = {}
    for r in spark.read.parquet(path).collect():
        out[r["name"]] = Fitted(_network(r["network"]), r["inputs"], r["epochs"], np.array(r["state"]))
    return out


class Trial(NamedTuple):
    """A searched setting: its bracket, the network so far and the held-out AUC per epoch."""

    bracket: int
    fitted: Fitted
    aucs: list[float]
    failed: bool = False


def brackets(most_epochs: int, factor: int) -> list[list[tuple[int, int]]]:
    """Per bracket, how many trials train until which epoch: (trials, epochs) of each rung."""
    most = 0
    while factor ** (most + 1) <= most_epochs:
        most += 1
    out = []
    for s in range(most, -1, -1):
        trials = -(-(most + 1) * factor ** s // (s + 1))
        out.append([(max(1, trials // factor ** i), -(-most_epochs // factor ** (s - i))) for i in range(s + 1)])
    return out


def hyperband(rows: DataFrame, held: DataFrame, inputs: int, drawn: Callable[[int], Network], most_epochs: int = 10,
              factor: int = 3) -> list[Trial]:
    """Search settings under a budget of epochs. All running trials of all brackets share each
    pass; after a rung only the best of its bracket go on, from the weights they have.

    ``drawn`` gives the setting of trial i. Without both classes in ``held`` every AUC is 0.5.
    """
    plan = brackets(most_epochs, factor)
    trials: list[Trial] = []
    for b, rungs in enumerate(plan):
        trials += [Trial(b, new(drawn(len(trials) + i), inputs), []) for i in range(rungs[0][0])]
    running = list(range(len(trials)))
    for epoch in range(1, most_epochs + 1):
        fitted = one_epoch(rows, [trials[i].fitted for i in running])
        for i, f in zip(running, fitted):
            trials[i] = trials[i]._replace(fitted=f, failed=not f.finite)
        running = [i for i in running if not trials[i].failed]
        for i, auc in zip(running, aucs(held, [trials[i].fitted for i in running]) if running else ()):
            trials[i].aucs.append(0.5 if auc is None else auc)
        for b, rungs in enumerate(plan):
            for (_, until), (kept, _) in zip(rungs, rungs[1:]):
                if until == epoch:
                    ranked = sorted((i for i in running if trials[i].bracket == b), key=lambda i: (-trials[i].aucs[-1], i))
                    running = [i for i in running if i not in ranked[kept:]]
        if not running:
            break
    return trials
