"""Kernel SVMs fitted side by side."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from gridrisk.operators import kernel_svm, networks
from gridrisk.sources.store import ensure_checkpoint_dir


@pytest.fixture(scope="module")
def ring(spark):
    """Made-up points: class 1 lies inside a ring of class 0. In fold 9 the labels are swapped."""
    ensure_checkpoint_dir(spark)
    x = np.random.default_rng(5).uniform(-2, 2, (900, 2))
    inside = (x ** 2).sum(1) < 1.5
    return spark.createDataFrame([(p.tolist(), int(y != (i >= 600)), 9 if i >= 600 else i % 3) for i, (p, y) in enumerate(zip(x, inside))],
                                 "x array<double>, fire int, fold int").repartition(3).checkpoint()


def share_right(model, rows):
    return model.transform(rows).agg(F.avg((F.col("prediction") == F.col("fire")).cast("int"))).first()[0]


def test_machines_side_by_side_leave_out_their_fold(ring):
    one, other = kernel_svm.fit(ring, [kernel_svm.Machine("x", 9, 10.0, 1.0), kernel_svm.Machine("x", None, 10.0, 1.0)])
    assert share_right(one, ring.where("fold < 9")) > 0.97
    assert share_right(other, ring.where("fold < 9")) < share_right(one, ring.where("fold < 9"))
    [alone] = kernel_svm.fit(ring.where("fold < 9"), [kernel_svm.Machine("x", None, 10.0, 1.0)])
    assert np.allclose(alone.getOrDefault("weights"), one.getOrDefault("weights"), atol=1e-6)


def test_loss_is_no_higher_than_after_many_passes_of_a_linear_svm(ring):
    from pyspark.ml.classification import LinearSVC

    from gridrisk.operators.features import ArrayToVector
    from gridrisk.operators.learners import FourierFeatures, fourier_features
    rows = ring.where("fold < 9")
    found = rows.select("x", "fire").toPandas()
    phi, side = fourier_features(np.vstack(found["x"]), 300, 1.0, 42), 2 * found["fire"].to_numpy() - 1
    weight = len(side) / 2 / np.where(side > 0, (side > 0).sum(), (side < 0).sum())
    loss = lambda w, b: weight @ np.maximum(0, 1 - side * (phi @ w + b)) + w @ w / 2 / 10
    features = FourierFeatures(inputCol="x", outputCol="rff", gamma=1.0, numFeatures=300, inputSize=2, seed=42).transform(rows)
    share = rows.agg(F.avg("fire")).first()[0]
    weighted = ArrayToVector(inputCol="rff", outputCol="v").transform(features).withColumn("w", F.when(F.col("fire") == 1, 0.5 / share).otherwise(0.5 / (1 - share)))
    linear = LinearSVC(featuresCol="v", labelCol="fire", weightCol="w", regParam=1 / (10 * len(side)), standardization=False, maxIter=200, tol=1e-3).fit(weighted)
    [machine] = kernel_svm.fit(rows, [kernel_svm.Machine("x", None, 10.0, 1.0)])
    *w, b = machine.getOrDefault("weights")
    assert loss(np.array(w), b) <= 1.02 * loss(linear.coefficients.toArray(), linear.intercept)


def test_saved_machine_and_network_predict_the_same(ring, tmp_path):
    [machine] = kernel_svm.fit(ring, [kernel_svm.Machine("x", 9, 10.0, 1.0)])
    [fitted] = networks.train(ring, 2, [networks.Network((8, 4), ("relu", "relu"), rate=0.01)], 3, "x", [9])
    [alone] = networks.train(ring.where("fold < 9"), 2, [fitted.network], 3, "x")
    assert np.allclose(fitted.state, alone.state)
    for name, model, column in (("svm", machine, "prediction"), ("ann", networks.NetworkModel.of(fitted, "x"), "probability")):
        PipelineModel([model]).write().save(f"{tmp_path}/{name}")
        again = PipelineModel.load(f"{tmp_path}/{name}")
        assert again.transform(ring).select(column).collect() == model.transform(ring).select(column).collect()


def test_svm_stack_deals_out_scores_and_not_kernel_features(spark, sf_dir, monkeypatch):
    from gridrisk.plans import tuning
    dealt = []
    monkeypatch.setattr(tuning, "spread_for_fitting", lambda rows: dealt.append(rows.columns) or rows)
    tuning.svm_stack_labels(spark, sf_dir)
    assert dealt and not any("rff_vector" in columns for columns in dealt)
