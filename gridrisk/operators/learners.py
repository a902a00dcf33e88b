"""Learners Spark ML lacks, built from Spark ML pieces.

``FourierFeatures`` approximates a radial-basis kernel with random Fourier features
(Rahimi and Recht, 2007) so a linear SVM on them acts as a kernel SVM. The map is a
vectorized pandas UDF (one matrix product per Arrow batch); the random matrix is
rebuilt from the seed, so the stage saves as parameters only.

``fit_adaboost`` is discrete AdaBoost (SAMME; Zhu et al., 2009) with weighted Spark ML
decision stumps. Each fitted stump is turned into a column expression, so the row
weights of round m are ``w0 * exp(sum of alpha_k * miss_k)`` over the stumps so far: a
projection over the training rows, not a chain of plans.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gridrisk.sources.store import ensure_checkpoint_dir


def _fourier_weights(d: int, n: int, gamma: float, seed: int):
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(d, n))
    b = rng.uniform(0.0, 2.0 * math.pi, size=n)
    return w, b


def fourier_features(x: np.ndarray, n: int, gamma: float, seed: int) -> np.ndarray:
    """The ``n`` features of every row of ``x``, as ``FourierFeatures`` gives them."""
    w, b = _fourier_weights(x.shape[1], n, gamma, seed)
    return math.sqrt(2.0 / n) * np.cos(x @ w + b)


class FourierFeatures(Transformer, HasInputCol, HasOutputCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """``sqrt(2 / n) cos(x W + b)`` with ``W ~ N(0, 2 gamma)``, ``b ~ U(0, 2 pi)``:
    inner products approximate ``exp(-gamma |x - y|^2)``. Input array<double>."""

    gamma = Param(Params._dummy(), "gamma", "kernel width", TypeConverters.toFloat)
    numFeatures = Param(Params._dummy(), "numFeatures", "number of random features", TypeConverters.toInt)
    inputSize = Param(Params._dummy(), "inputSize", "length of the input arrays", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, gamma=0.1, numFeatures=300, inputSize=None, seed=42):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        n = self.getOrDefault(self.numFeatures)
        w, b = _fourier_weights(self.getOrDefault(self.inputSize), n, self.getOrDefault(self.gamma),
                                self.getOrDefault(self.seed))
        scale = math.sqrt(2.0 / n)

        @pandas_udf("array<double>")
        def fourier(x: pd.Series) -> pd.Series:
            if len(x) == 0:
                return pd.Series([], dtype=object)
            z = scale * np.cos(np.vstack(x.to_numpy()) @ w + b)
            return pd.Series(list(z))

        return dataset.withColumn(self.getOutputCol(), fourier(F.col(self.getInputCol())))


_NODE = re.compile(r"^\s*(If|Else|Predict)\s*(?:\(feature (\d+) (<=|>|in|not in) ([^)]*)\))?:?\s*(.*)$")


def tree_expression(debug_string: str, features: Column) -> Column:
    """Column computing a fitted Spark ML tree's prediction from a vector-as-array
    column, read from the model's ``toDebugString`` (continuous splits)."""
    lines = [l for l in debug_string.splitlines()[1:] if l.strip()]
    pos = 0

    def parse() -> Column:
        nonlocal pos
        m = _NODE.match(lines[pos])
        kind = m.group(1)
        if kind == "Predict":
            pos += 1
            return F.lit(float(m.group(5)))
        feat, op, thr = int(m.group(2)), m.group(3), m.group(4)
        if op not in ("<=",):
            raise ValueError("only continuous splits are supported")
        pos += 1
        left = parse()
        pos += 1  # the Else line
        right = parse()
        return F.when(features[feat] <= float(thr), left).otherwise(right)

    return parse()


def fit_adaboost(train: DataFrame, features_col: str = "features", array_col: str = "features_array",
                 label: str = "fire", rounds: int = 50, seed: int = 42) -> tuple[list[str], list[float]]:
    """SAMME with depth-1 trees on two classes, starting from balanced class weights
    ``n / (2 n_c)``. Returns the stumps (as debug strings) and their vote weights."""
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    w0 = F.when(F.col(label) == 1, n / (2.0 * counts.get(1, 1))).otherwise(n / (2.0 * counts.get(0, 1)))
    ensure_checkpoint_dir(train.sparkSession)
    base = train.select(features_col, array_col, label, w0.alias("_w0")).checkpoint()  # read in every round
    stumps: list[str] = []
    alphas: list[float] = []
    boost = F.lit(0.0)
    for m in range(rounds):
        data = base.withColumn("_w", F.col("_w0") * F.exp(boost))
        tree = DecisionTreeClassifier(featuresCol=features_col, labelCol=label, weightCol="_w", maxDepth=1,
                                      seed=seed + m).fit(data)
        s = tree.toDebugString
        pred = tree_expression(s, F.col(array_col))
        miss = (pred != F.col(label).cast("double")).cast("double")
        row = data.agg(F.sum(F.col("_w") * miss).alias("e"), F.sum("_w").alias("t")).first()
        err = (row["e"] or 0.0) / row["t"]
        if err <= 0.0:
            stumps.append(s)
            alphas.append(1.0)
            break
        if err >= 0.5:
            break
        alpha = math.log((1.0 - err) / err)
        stumps.append(s)
        alphas.append(alpha)
        boost = boost + F.lit(alpha) * miss
    return stumps, alphas


def adaboost_score(stumps: list[str], alphas: list[float], array_col: str = "features_array") -> Column:
    """Weighted-vote share of class 1 among the stumps."""
    votes = [F.lit(a) * tree_expression(s, F.col(array_col)) for s, a in zip(stumps, alphas)]
    total = sum(alphas) if alphas else 1.0
    expr = votes[0]
    for v in votes[1:]:
        expr = expr + v
    return expr / total
