"""Learners on planted signals (generated rows, no real data)."""

import random

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.sql import functions as F

from gridrisk.operators import evaluate as ev
from gridrisk.operators.features import ArrayToVector, CategoryIndicator, FunctionStage, Standardizer
from gridrisk.operators.learners import FourierFeatures, adaboost_score, fit_adaboost


def _auc(df):
    return ev.roc_auc(df.withColumn("g", F.lit(1)).withColumnRenamed("fire", "label"), ["g"]).first()["auc"]


def _ring(spark, n=600, seed=5):
    # Made-up points: class 1 inside a ring, class 0 outside, so no linear rule separates them.
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        x, y = rnd.uniform(-2, 2), rnd.uniform(-2, 2)
        rows.append(([x, y], 1 if x * x + y * y < 1.2 else 0))
    return spark.createDataFrame(rows, "features_array array<double>, fire int")


def test_fourier_svm_solves_a_nonlinear_class(spark):
    df = _ring(spark)
    pipe = Pipeline(stages=[FourierFeatures(inputCol="features_array", outputCol="z", gamma=1.0, numFeatures=200,
                                            inputSize=2, seed=1),
                            ArrayToVector(inputCol="z", outputCol="zv"),
                            LinearSVC(featuresCol="zv", labelCol="fire", regParam=0.001, maxIter=100)])
    model = pipe.fit(df)
    pred = model.transform(df)
    acc = pred.select(F.avg((F.col("prediction") == F.col("fire")).cast("double"))).first()[0]
    assert acc > 0.85


def test_adaboost_stumps_learn_a_threshold(spark):
    rnd = random.Random(2)
    rows = [([v, rnd.random()], 1 if v > 0.7 else 0) for v in (rnd.random() for _ in range(400))]
    df = spark.createDataFrame(rows, "features_array array<double>, fire int")
    df = ArrayToVector(inputCol="features_array", outputCol="features").transform(df)
    stumps, alphas = fit_adaboost(df, rounds=5)
    scored = df.withColumn("score", adaboost_score(stumps, alphas))
    assert _auc(scored) > 0.95


def test_preparation_round_trip_and_unseen_category(spark, tmp_path):
    df = spark.createDataFrame([(1.0, 3.0), (3.0, 3.7), (5.0, 18.2)], "a double, t double")
    pipe = Pipeline(stages=[Standardizer(inputCols=["a"], outputCol="s"), CategoryIndicator(inputCol="t", outputCol="o")])
    model = pipe.fit(df)
    path = str(tmp_path / "prep")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = [(r["s"], r["o"]) for r in model.transform(df).collect()]
    b = [(r["s"], r["o"]) for r in again.transform(df).collect()]
    assert a == b
    assert a[0][1] == [1, 0] and a[2][1] == [0, 1]
    assert abs(sum(x[0][0] for x in a)) < 1e-9
    bad = spark.createDataFrame([(2.0, 7.0)], "a double, t double")
    try:
        again.transform(bad).collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def _stack_rows(spark, n=800, seed=9):
    # Made-up base-model scores; the label is a planted rule on two of them. Some rows
    # repeat exact scores and some sit on the extremes 0 and 1.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a, r, s = rnd.random(), rnd.random(), rnd.random()
        if i % 50 == 0:
            a, r, s = 1.0, 1.0, 0.0
        if i % 77 == 0:
            a, r, s = 0.0, 0.0, 1.0
        rows.append((i, a, r, s, 1 if a + r > 1.2 else 0, i % 5))
    return spark.createDataFrame(rows, "id int, ann_Prediction double, rf_Prediction double, "
                                       "svm_Prediction double, fire int, fold int")


def test_tree_stack_out_of_fold_recovers_planted_rule(spark):
    from gridrisk.plans.tuning import STACK_INPUTS, out_of_fold, tree_stack_pipeline

    rows = _stack_rows(spark)
    scored = out_of_fold(rows, lambda _f: tree_stack_pipeline(STACK_INPUTS), 5)
    got = scored.select("id", "fire", "score").collect()
    assert sorted(r["id"] for r in got) == list(range(800))
    assert _auc(scored) > 0.95


def test_svm_stack_out_of_fold_recovers_planted_rule(spark):
    from gridrisk.plans.tuning import STACK_INPUTS, svm_stack_features, svm_stack_learner

    rows = _stack_rows(spark).withColumn("_w", F.lit(1.0))
    rows = svm_stack_features(STACK_INPUTS, gamma=2.0).fit(rows).transform(rows).cache()
    hits = total = 0
    for f in range(5):
        model = svm_stack_learner(c=10.0, n=640).fit(rows.where(F.col("fold") != f))
        pred = model.transform(rows.where(F.col("fold") == f)).collect()
        hits += sum(int(r["prediction"]) == r["fire"] for r in pred)
        total += len(pred)
    assert total == 800
    assert hits / total > 0.9


def test_stack_jobs_cover_every_fully_scored_cell_day(spark, sf_dir):
    from gridrisk.plans.evaluation import base_score_matrix
    from gridrisk.plans.tuning import STACK_INPUTS, svm_stack_labels, tree_stack_scores

    want = sorted(tuple(r) for r in base_score_matrix(spark, sf_dir, ["ann", "rf", "svm"])
                  .dropna(subset=STACK_INPUTS).select("date", "latitude", "longitude", "label").collect())
    tree = tree_stack_scores(spark, sf_dir)
    assert sorted(tuple(r) for r in tree.select("date", "latitude", "longitude", "fire").collect()) == want
    assert tree.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    svm = svm_stack_labels(spark, sf_dir)
    assert sorted(tuple(r) for r in svm.select("date", "latitude", "longitude", "fire").collect()) == want
    assert {r[0] for r in svm.select("prediction").distinct().collect()} <= {0, 1}


def warmer(df):
    return df.withColumn("a", F.col("a") + 1)


def test_a_callers_function_is_a_pipeline_stage(spark, tmp_path):
    df = spark.createDataFrame([(1.0,), (4.0,)], "a double")
    pipe = Pipeline(stages=[FunctionStage.of(warmer), Standardizer(inputCols=["a"], outputCol="s")])
    pipe.fit(df).write().save(f"{tmp_path}/pipe")
    assert [tuple(r) for r in PipelineModel.load(f"{tmp_path}/pipe").transform(df).collect()] == [(2.0, [-1.0]), (5.0, [1.0])]
    with pytest.raises(ValueError):
        FunctionStage.of(lambda x: x)
