"""Support vector machines with a radial kernel, fitted side by side.

The kernel is approximated by random Fourier features, which each task computes from the inputs as
it needs them, so that only inputs are stored. Newton's method in the primal (Chapelle, 2007) takes
few passes over the rows. All machines share them. The hinge loss has a kink that the method can't
take; it is rounded off, widely at first and in the end by KNEES[-1].
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.operators.learners import fourier_features
from gridrisk.operators.networks import RESULT, _matrix, _result, _summed

#: Half the width of the rounded part of the loss, from the first steps to the last.
KNEES = (2.0, 1.0, 0.5, 0.25, 0.1)
#: Steps end when the next one would lower the loss by less than this share.
TOLERANCE = 3e-3
MOST_PASSES = 100


class Machine(NamedTuple):
    """The column of a machine's inputs, the fold that it doesn't see (None: it sees all rows),
    and its settings. Classes have balanced weights."""

    features: str
    held_fold: int | None
    c: float
    gamma: float
    n_features: int = 300
    seed: int = 42


class KernelMachine(Model, HasInputCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted machine: adds ``prediction``, 0 or 1, from array<double> inputs."""

    gamma = Param(Params._dummy(), "gamma", "kernel width", TypeConverters.toFloat)
    weights = Param(Params._dummy(), "weights", "weight of each Fourier feature, and the offset", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCol=None, gamma=0.1, weights=None, seed=42):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        *weights, offset = self.getOrDefault(self.weights)
        gamma, seed = self.getOrDefault(self.gamma), self.getSeed()

        @F.pandas_udf("double")
        def label(x: pd.Series) -> pd.Series:
            if x.empty:
                return pd.Series([], dtype=float)
            return pd.Series((fourier_features(np.vstack(x.to_numpy()), len(weights), gamma, seed) @ weights + offset > 0).astype(float))

        return dataset.withColumn("prediction", label(self.getInputCol()))


class _Search:
    """Newton steps of one machine: the best weights so far and the ones to look at next."""

    def __init__(self, machine: Machine, counts: dict[tuple[int, int], int]):
        seen = [sum(n for (fold, label), n in counts.items() if label == c and fold != machine.held_fold) for c in (0, 1)]
        self.class_weight = np.array([sum(seen) / (2.0 * max(n, 1)) for n in seen])
        self.ridge = np.append(np.full(machine.n_features, 1 / machine.c), 1e-6)
        self.next = self.best = np.zeros(machine.n_features + 1)
        self.knee, self.least, self.done = 0, np.inf, False
        self.step, self.fall = np.zeros(machine.n_features + 1), 0.0

    def look(self, found: np.ndarray) -> None:
        """Take the loss, its slope and curvature at ``next``, and choose where to look then."""
        n = len(self.next)
        loss = found[0] + self.ridge @ self.next ** 2 / 2
        if not loss <= self.least:
            # The lowest point of the parabola through both losses and the first slope.
            rise = (loss - self.least) / (2 * self.fall) if np.isfinite(loss) else np.inf
            shorter = np.clip(0.5 / (1 + rise), 0.1, 0.5)
            self.step, self.fall = self.step * shorter, self.fall * shorter
            self.next = self.best + self.step
        else:
            self.best, self.least = self.next, loss
            slope, curvature = found[1:n + 1] + self.ridge * self.next, found[n + 1:].reshape(n, n) + np.diag(self.ridge)
            self.step = -np.linalg.solve(curvature, slope)
            self.fall = -slope @ self.step / 2
            self.next = self.best + self.step
        if self.fall <= TOLERANCE * self.least:
            self.knee, self.least, self.next = self.knee + 1, np.inf, self.best
            self.done = self.knee == len(KNEES)


def _sums(phi: np.ndarray, label: np.ndarray, weight: np.ndarray, at: np.ndarray, knee: float) -> np.ndarray:
    """Loss at the weights ``at``, its slope and its curvature, summed over rows."""
    side = 2.0 * label - 1
    miss = 1 - side * (phi @ at)
    bent = np.abs(miss) < knee
    loss = np.where(bent, (miss + knee) ** 2 / (4 * knee), np.maximum(miss, 0))
    slope = -(weight * side * np.clip((miss + knee) / (2 * knee), 0, 1)) @ phi
    near = phi[bent] * np.sqrt(weight[bent] / (2 * knee))[:, None]
    return np.concatenate([[weight @ loss], slope, (near.T @ near).ravel()])


def fit(rows: DataFrame, machines: list[Machine], label: str = "fire", fold: str = "fold") -> list[KernelMachine]:
    """Fit all machines in the same passes. Store ``rows`` first: every pass reads them."""
    counts = {(r[fold], r[label]): r["count"] for r in rows.groupBy(fold, label).count().collect()}  # a row per fold and class
    searches = [_Search(m, counts) for m in machines]
    columns = sorted({m.features for m in machines})
    wanted = rows.select(fold, label, *columns)
    for _ in range(MOST_PASSES if counts else 0):
        todo = {i: (machines[i], s.class_weight, s.next, KNEES[s.knee]) for i, s in enumerate(searches) if not s.done}
        if not todo:
            break
        sent = rows.sparkSession.sparkContext.broadcast(todo)  # its size follows from the settings

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                if not batch.num_rows:
                    continue
                folds, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                made: dict[tuple, np.ndarray] = {}
                for i, (m, class_weight, at, knee) in sent.value.items():
                    kernel = m.features, m.n_features, m.gamma, m.seed
                    if kernel not in made:
                        x = fourier_features(_matrix(batch.column(2 + columns.index(m.features))), *kernel[1:])
                        made = {kernel: np.column_stack([x, np.ones(len(x))])}
                    weight = class_weight[labels] * (folds != m.held_fold)
                    on = weight > 0
                    sums[i] = sums.get(i, 0) + _sums(made[kernel][on], labels[on], weight[on], at, knee)
            yield from (_result(i, 1, s) for i, s in sums.items())

        for i, found in _summed(wanted.mapInArrow(run, RESULT), mean=False).items():
            searches[i].look(found)
        sent.unpersist()
    return [KernelMachine(inputCol=m.features, gamma=m.gamma, weights=s.best.tolist(), seed=m.seed) for m, s in zip(machines, searches)]
