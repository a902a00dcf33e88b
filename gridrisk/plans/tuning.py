"""Whole-model jobs: the forest from split to evaluation tables, out-of-fold stacking,
cross-validated searches and a budgeted network search."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.operators import boosting, forest, kernel_svm, networks
from gridrisk.operators import evaluate as ev
from gridrisk.operators.features import BOOSTING_SCALED, FOREST_FEATURES, LEAF, NETWORK_SCALED, SLOPE, VEG_TYPE, \
    WIDE, ArrayAssembler, ArrayToVector, CategoryIndicator
from gridrisk.operators.learners import FourierFeatures
from gridrisk.operators.models import (
    TREE_SETTINGS,
    fit_or_load,
    model_location,
    spread_for_fitting,
    positive_probability,
    score_store_location,
    store_scores,
)
from gridrisk.operators.ranking import hash_bucket, seeded_hash
from gridrisk.plans.evaluation import base_score_matrix
from gridrisk.plans.modelling import _before_holdout, _holdout, _prepared, forest_pipeline, random_forest_scores, \
    training_rows
from gridrisk.plans.panel import history_features
from gridrisk.plans.splits import fold_column
from gridrisk.sources.store import ensure_checkpoint_dir, stored_table
from gridrisk.sources.tables import model_scores

DAY_KEY = ["date", "latitude", "longitude"]
SEED = 42


def train_evaluate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest scores of the holdout thresholded at 0.5, with outcome classes; the
    confusion matrix, binary metrics and per-cell errors are stored beside them."""
    scores = random_forest_scores(spark, data_dir)
    pred = scores.withColumn("model", F.lit("rf")).withColumnRenamed("fire", "label")
    pred = pred.withColumn("prediction", ev.predict(F.col("score"), F.lit(0.5))).withColumn(
        "outcome", ev.outcome(F.col("label"), F.col("prediction")))
    for table, build in {
        "forest_confusion_matrix": lambda: ev.confusion_matrix(pred, ["model"]),
        "forest_binary_metrics": lambda: ev.binary_metrics(pred, ["model"]),
        "forest_errors_by_cell": lambda: ev.errors_by_cell(pred, ["model"], ["latitude", "longitude"]),
    }.items():
        stored_table(spark, table, data_dir, None, build)
    return pred.select(*DAY_KEY, F.col("label").alias("fire"), "score", "prediction", "outcome")


def hash_fold(k: int = 5, seed: int = SEED, keys=("latitude", "longitude", "date")) -> F.Column:
    """Fold 0..k-1 from a seeded hash of the key (independent of partitioning)."""
    return (hash_bucket(seeded_hash(seed, list(keys))) % k).cast("int")


def out_of_fold(rows: DataFrame, pipeline_for_fold, k: int = 5, parallelism: int = 4) -> DataFrame:
    """Score each fold with a model fitted on the other folds; the fits run concurrently.

    The rows are dealt over the cores once and checkpointed; folds come from a hash, so
    each fold's training part is a filter that keeps the partitions balanced."""
    ensure_checkpoint_dir(rows.sparkSession)
    rows = spread_for_fitting(rows).checkpoint()

    def one(f: int) -> DataFrame:
        model = pipeline_for_fold(f).fit(rows.where(F.col("fold") != f))
        return model.transform(rows.where(F.col("fold") == f)).withColumn("score", positive_probability())

    with ThreadPoolExecutor(parallelism) as pool:
        parts = list(pool.map(one, range(k)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stacked_ensemble_scores(spark: SparkSession, data_dir: str, c: float = 10.0, k: int = 5) -> DataFrame:
    """L1 logistic meta-learner (C = 10) on the stored ann, rf and svm scores, fitted out
    of fold so that no cell-day is scored by a model that saw it."""
    m = base_score_matrix(spark, data_dir, ["ann", "rf", "svm"]).dropna(
        subset=["ann_Prediction", "rf_Prediction", "svm_Prediction"])
    ensure_checkpoint_dir(spark)
    rows = m.withColumn("fold", hash_fold(k)).withColumnRenamed("label", "fire").checkpoint()
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}

    def pipe(f: int) -> Pipeline:
        n = sum(size for fold, size in sizes.items() if fold != f)  # the rows this fit sees
        return Pipeline(stages=[
            VectorAssembler(inputCols=["ann_Prediction", "rf_Prediction", "svm_Prediction"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="fire", regParam=1.0 / (c * max(n, 1)),
                               elasticNetParam=1.0, standardization=False, maxIter=200)])

    scored = out_of_fold(rows, pipe, k)
    stored = store_scores(scored.select(*DAY_KEY, "fire", "score"), "logreg_stack_oof",
                          score_store_location(spark, data_dir))
    return stored.select("latitude", "longitude", "date", "label", "score")


STACK_INPUTS = ["ann_Prediction", "rf_Prediction", "svm_Prediction"]


def _stack_rows(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    """Cell-days with all three stored base scores, their label as ``fire`` and a fold."""
    m = base_score_matrix(spark, data_dir, ["ann", "rf", "svm"]).dropna(subset=STACK_INPUTS)
    ensure_checkpoint_dir(spark)
    return m.withColumn("fold", hash_fold(k)).withColumnRenamed("label", "fire").checkpoint()


def tree_stack_pipeline(inputs: list[str], impurity: str = "entropy", depth: int = 10,
                        seed: int = 61) -> Pipeline:
    """Decision-tree meta-learner on base-model scores."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        DecisionTreeClassifier(featuresCol="features", labelCol="fire", impurity=impurity, maxDepth=depth,
                               seed=seed, **TREE_SETTINGS)])


def tree_stack_scores(spark: SparkSession, data_dir: str, impurity: str = "entropy", depth: int = 10,
                      k: int = 5) -> DataFrame:
    """Decision-tree meta-learner (entropy, depth 10) on the stored ann, rf and svm
    scores, fitted out of fold; its leaf class share is the score of each cell-day."""
    rows = _stack_rows(spark, data_dir, k)
    scored = out_of_fold(rows, lambda _f: tree_stack_pipeline(STACK_INPUTS, impurity, depth), k)
    stored = store_scores(scored.select(*DAY_KEY, "fire", "score"), "tree_stack_oof",
                          score_store_location(spark, data_dir))
    return stored.select(*DAY_KEY, F.col("label").alias("fire"), "score")


def svm_stack_features(inputs: list[str], gamma: float, n_features: int = 300, seed: int = SEED) -> Pipeline:
    """Random Fourier features (radial kernel of width ``gamma``) of the base scores as
    ``rff_vector``. Nothing is fitted: the map follows from the seed."""
    return Pipeline(stages=[
        ArrayAssembler(inputCols=inputs, outputCol="features_array"),
        FourierFeatures(inputCol="features_array", outputCol="rff", gamma=gamma, numFeatures=n_features,
                        inputSize=len(inputs), seed=seed),
        ArrayToVector(inputCol="rff", outputCol="rff_vector")])


def svm_stack_learner(c: float, n: int, tol: float = 1e-3) -> LinearSVC:
    """Linear SVM on the Fourier features (``C`` as ``regParam = 1 / (C n)``), weighted by
    the ``_w`` column. It stops at the relative tolerance 1e-3 usual for kernel SVM
    solvers; every optimizer step is a pass over the rows."""
    return LinearSVC(featuresCol="rff_vector", labelCol="fire", weightCol="_w", regParam=1.0 / (c * max(n, 1)),
                     standardization=False, maxIter=200, tol=tol)


def svm_stack_labels(spark: SparkSession, data_dir: str, c: float = 0.1, k: int = 5) -> DataFrame:
    """Kernel SVM meta-learner (C = 0.1, balanced class weights, kernel width 'scale':
    1 / (inputs x variance of all input values)) on the stored ann, rf and svm scores,
    fitted out of fold; hard labels.

    Only the three scores of each row are stored. The machines of all folds share each pass
    over them and compute the kernel features as they go."""
    rows = spread_for_fitting(_stack_rows(spark, data_dir, k).withColumn("inputs", F.array(*STACK_INPUTS))).checkpoint()
    var = rows.select(F.explode("inputs").alias("v")).agg(F.var_pop("v")).first()[0] or 0.0
    gamma = 1.0 / (len(STACK_INPUTS) * var) if var > 0 else 1.0
    machines = kernel_svm.fit(rows, [kernel_svm.Machine("inputs", f, c, gamma, seed=SEED) for f in range(k)])
    parts = [machine.transform(rows.where(F.col("fold") == f)) for f, machine in enumerate(machines)]
    return reduce(DataFrame.unionByName, parts).select(*DAY_KEY, "fire", F.col("prediction").cast("int").alias("prediction"))


def stacked_with_features(spark: SparkSession, data_dir: str, trees: int = 500, depth: int = 30,
                          k: int = 5) -> DataFrame:
    """Forest on panel features plus the stored ann and rf scores of the holdout, out of fold."""
    h = _holdout(history_features(spark, data_dir))
    s = model_scores(spark, data_dir).where(F.col("model").isin("ann", "rf")).groupBy(*DAY_KEY).agg(
        F.max(F.when(F.col("model") == "ann", F.col("score"))).alias("ann_score"),
        F.max(F.when(F.col("model") == "rf", F.col("score"))).alias("rf_score"))
    ensure_checkpoint_dir(spark)
    rows = h.join(s.dropna(), on=DAY_KEY, how="inner").withColumn("fold", hash_fold(k)).checkpoint()
    # One encoder for all folds: a code found in one fold only must be known to the others.
    rows = CategoryIndicator(inputCol=VEG_TYPE, outputCol="one_hot").fit(rows).transform(rows)
    inputs = [*WIDE, "fire_count_past_10Days", "one_hot", LEAF, SLOPE, "ann_score", "rf_score"]

    def pipe(f: int) -> Pipeline:
        return Pipeline(stages=[
            ArrayAssembler(inputCols=inputs, outputCol="features_array"),
            forest.Forest(inputCol="features_array", labelCol="fire", numTrees=trees, maxDepth=depth, seed=SEED + f)])

    scored = out_of_fold(rows, pipe, k)
    stored = store_scores(scored.select(*DAY_KEY, "fire", "score"), "rf_stack_oof",
                          score_store_location(spark, data_dir))
    return stored.select(*DAY_KEY, F.col("label").alias("fire"), "score")


def grid_search_cv(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Random-forest grid (trees 200, 400, 800 x depth 5, 10, 20 x leaf 1, 2) by mean macro
    F1 over five stratified folds at threshold 0.5; the best is refitted and saved.

    The largest forest is grown once per leaf size and fold. Its first trees, cut at a lower
    depth, are the smaller forests."""
    ensure_checkpoint_dir(spark)
    rows = ArrayAssembler(inputCols=FOREST_FEATURES, outputCol="features_array").transform(
        spread_for_fitting(fold_column(training_rows(spark, data_dir), k, SEED))).checkpoint()
    grid = [(t, d, l) for t in (200, 400, 800) for d in (5, 10, 20) for l in (1, 2)]
    edges = forest.bin_edges(rows, len(FOREST_FEATURES))
    blocks = forest.pack(rows, edges, "features_array", "fire", "fold")
    found = {g: [] for g in grid}
    for leaf in (1, 2):
        sizes = [(t, d) for t, d, l in grid if l == leaf]
        for f in range(k):
            trees = forest.Trees.of(forest.grow(blocks, edges, [forest.Rule(800, 20, leaf, f, SEED)]))
            scores = F.posexplode(forest.chances(trees, "features_array", sizes)).alias("size", "score")
            pred = rows.where(F.col("fold") == f).select("fire", scores).withColumn("prediction", (F.col("score") > 0.5).cast("int"))
            for r in ev.macro_f1(pred, ["size"], "fire").collect():  # one row per forest size
                found[*sizes[r["size"]], leaf].append(r["macro_f1"])
    means = {g: sum(v) / k for g, v in found.items()}
    best = max(grid, key=lambda g: (means[g], -grid.index(g)))
    fit_or_load(forest_pipeline(*best), rows.drop("features_array"),
                model_location(spark, f"forest_grid_best_{best[0]}_{best[1]}_{best[2]}", data_dir))
    out = [(t, d, l, float(means[(t, d, l)]), (t, d, l) == best) for (t, d, l) in grid]
    return spark.createDataFrame(out, "trees int, depth int, min_leaf int, mean_macro_f1 double, best boolean")


def boosting_cv_early_stop(spark: SparkSession, data_dir: str, k: int = 5, patience: int = 10,
                           max_rounds: int = 400) -> DataFrame:
    """Boosted-tree settings (depth 3, 5, 7 x rate 0.05, 0.1) cross-validated on the
    pre-2019 panel: rounds are added until the mean held-out fold AUC has not improved
    for ``patience`` rounds. All settings and folds grow side by side from stored margins.
    The best setting is fitted again on all rows with its best round count and saved."""
    h = _before_holdout(history_features(spark, data_dir))
    prep, names = _prepared(spark, data_dir, "boosting", BOOSTING_SCALED, train=h)
    ensure_checkpoint_dir(spark)
    rows = spread_for_fitting(fold_column(prep.transform(h), k, SEED).select("fire", "fold", "features_array"))
    rows = rows.checkpoint()
    edges = boosting.bin_edges(rows, len(names))
    settings = [(d, r) for d in (3, 5, 7) for r in (0.05, 0.1)]
    curves = boosting.rounds_by_cross_validation(boosting.start(rows, edges, len(settings) * k), settings, k, patience,
                                                 max_rounds)
    results = {s: (curve.index(max(curve)) + 1, max(curve)) for s, curve in curves.items()}
    d, r = best = max(settings, key=lambda s: (results[s][1], -s[0], -s[1]))
    path = model_location(spark, f"boosting_cv_best_{d}_{r}_{results[best][0]}", data_dir)
    boosting.fit(rows, edges, d, r, results[best][0]).coalesce(1).write.mode("overwrite").parquet(path)
    out = [(*s, *results[s], s == best) for s in settings]
    return spark.createDataFrame(out, "depth int, learning_rate double, best_rounds int, mean_auc double, "
                                      "best boolean")


def budgeted_search(spark: SparkSession, data_dir: str, most_epochs: int = 10, factor: int = 3,
                    seed: int = SEED) -> DataFrame:
    """Hyperband (Li et al., 2018) over dense-network settings: layer widths, activations,
    dropout and learning rate. Brackets weigh many short trials against few long ones. Trials of
    all brackets train in the same passes and go on from their weights when they are promoted.

    Trials are scored by ROC AUC on a held-out fold of the training rows; every trial is
    recorded like a tuning trial table (study, trial_id, hyperparameters, observations per
    epoch, score, best_step, status, message). A trial whose weights are no longer finite
    numbers has failed."""
    ensure_checkpoint_dir(spark)
    train = training_rows(spark, data_dir)
    prep, names = _prepared(spark, data_dir, "network", NETWORK_SCALED, train=train)
    d = len(names)
    rows = fold_column(prep.transform(train), 5, seed).select("features_array", "fire", "fold").checkpoint()
    fit_rows, held = (spread_for_fitting(rows.where(c)).checkpoint() for c in (F.col("fold") != 0, F.col("fold") == 0))
    rng = random.Random(seed)

    def drawn(i: int) -> networks.Network:
        return networks.Network(
            units=tuple(rng.randrange(d, 4 * d + 1, 4) for _ in range(2)),
            activations=tuple(rng.choice(sorted(networks.ACTIVATIONS)) for _ in range(2)),
            dropout=rng.choice([0.0, rng.uniform(0.2, 0.5)]), rate=10 ** rng.uniform(-4, -2), seed=seed + i)

    out = []
    for i, t in enumerate(networks.hyperband(fit_rows, held, d, drawn, most_epochs, factor)):
        n = t.fitted.network
        best = max(t.aucs, default=None)
        settings = [(f"units_{j + 1}", str(u)) for j, u in enumerate(n.units)]
        settings += [(f"activation_{j + 1}", a) for j, a in enumerate(n.activations)]
        settings += [("dropout", repr(n.dropout)), ("learning_rate", repr(n.rate)), ("tuner/bracket", str(t.bracket)),
                     ("tuner/epochs", str(len(t.aucs)))]
        done = not t.failed and best is not None
        out.append(("dense_budgeted_search", f"trial_{i:04d}", settings, "val_auc", t.aucs, best if done else None,
                    t.aucs.index(best) if done else None, "FAILED" if t.failed else "COMPLETED",
                    "weights are not finite" if t.failed else None))
    schema = ("study string, trial_id string, hyperparameters array<struct<name:string,value:string>>, "
              "objective string, observations array<double>, score double, best_step int, status string, "
              "message string")
    return spark.createDataFrame(out, schema)
