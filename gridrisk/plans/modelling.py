"""Feature and model jobs: preparation, classifiers trained on Spark ML, holdout scores.

Training rows are the sampled panel before 2019 (the boosted trees use the full panel
before 2019 with class weights); every model scores the full, unsampled 2019
holdout. Fitted preparations and models are saved under the workspace and reused by
later jobs over the same input; holdout scores go to the score store, partitioned by
model.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.operators import boosting, networks
from gridrisk.operators.features import (
    BOOSTING_SCALED,
    FOREST_FEATURES,
    LEAF,
    NETWORK_SCALED,
    SVM_SCALED,
    VEG_TYPE,
    WIDE,
    ArrayAssembler,
    ArrayToVector,
    CategoryIndicator,
    Standardizer,
    anova_f,
    feature_names,
    preparation,
)
from gridrisk.operators.forest import Forest
from gridrisk.operators.learners import FourierFeatures, adaboost_score, fit_adaboost
from gridrisk.operators.models import (
    fit_or_load,
    model_location,
    positive_probability,
    score_store_location,
    spread_for_fitting,
    store_scores,
)
from gridrisk.plans.panel import COUNT_COLUMNS, HOLDOUT_START, LAG_COLUMNS, history_features, training_sample
from gridrisk.sources.store import ensure_checkpoint_dir
from gridrisk.sources.tables import PANEL_MEASURES

DAY_KEY = ["date", "latitude", "longitude"]
SCORE_COLUMNS = [*DAY_KEY, "fire", "score"]
SEED = 42
# Least share of the undecided weight a leaf of a boosted tree holds: with the few, heavily
# weighted fire rows, smaller leaves memorise single fires.
LEAF_WEIGHT = 0.02


def _before_holdout(df: DataFrame) -> DataFrame:
    return df.where(F.col("date") < F.lit(HOLDOUT_START).cast("date"))


def _holdout(df: DataFrame) -> DataFrame:
    return df.where(F.col("date") >= F.lit(HOLDOUT_START).cast("date"))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled panel rows before the holdout."""
    return _before_holdout(training_sample(spark, data_dir))


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full panel rows of the holdout period."""
    return _holdout(history_features(spark, data_dir))


def one_hot_vegetation_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-vegetation type as indicators over the categories of the training rows.

    The fitted category list is saved; a panel row with an unseen code stops the job."""
    path = model_location(spark, "vegetation_one_hot", data_dir)
    model = fit_or_load(Pipeline(stages=[CategoryIndicator(inputCol=VEG_TYPE, outputCol="one_hot")]),
                        training_rows(spark, data_dir), path)
    h = history_features(spark, data_dir)
    return model.transform(h).select(*DAY_KEY, F.col(VEG_TYPE).cast("int").alias("type_code"), "one_hot")


def _prepared(spark: SparkSession, data_dir: str, name: str, scaled: list[str], one_hot: bool = True,
              passthrough=(LEAF, "slope_of_sub_gridscale_orography"), train: DataFrame | None = None):
    """Fitted feature preparation (saved) and its feature names."""
    train = training_rows(spark, data_dir) if train is None else train
    pipe = preparation(scaled, VEG_TYPE if one_hot else None, passthrough)
    model = fit_or_load(pipe, train, model_location(spark, f"{name}_preparation", data_dir))
    cats = []
    if one_hot:
        cats = model.stages[2].getCategories()
    return model, feature_names(scaled, cats, VEG_TYPE if one_hot else None, passthrough)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense-network feature array of every panel row: standardized wide features,
    3- and 30-day counts and day of year; one-hot vegetation type; leaf area and slope."""
    prep, _ = _prepared(spark, data_dir, "network", NETWORK_SCALED)
    h = history_features(spark, data_dir)
    return prep.transform(h).select(*DAY_KEY, "fire", F.col("features_array").alias("features"))


ANOVA_CANDIDATES = PANEL_MEASURES + ["latitude", "longitude"] + COUNT_COLUMNS + LAG_COLUMNS


def anova_top_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Candidate features ranked by one-way ANOVA F between the fire classes; top k selected."""
    f = anova_f(training_rows(spark, data_dir), ANOVA_CANDIDATES)
    from pyspark.sql import Window
    rank = F.row_number().over(Window.orderBy(F.col("f_stat").desc_nulls_last(), F.col("feature")))
    # One row per candidate feature: the window runs over a table of bounded size.
    return f.select("feature", "f_stat", rank.cast("int").alias("rank")).withColumn("selected", F.col("rank") <= k)


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained variance share of each principal component of the standardized wide
    features of the training rows, and the fewest components reaching 90%.

    The covariance matrix (d x d sums) is one aggregation; only its eigenvalues are
    computed on the driver."""
    train = training_rows(spark, data_dir)
    scaler = Standardizer(inputCols=WIDE, outputCol="z").fit(train)
    z = scaler.transform(train).select("z")
    d = len(WIDE)
    sums = [F.sum(F.col("z")[i]).alias(f"s{i}") for i in range(d)]
    prods = [F.sum(F.col("z")[i] * F.col("z")[j]).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
    row = z.agg(F.count(F.lit(1)).alias("n"), *sums, *prods).first()
    n = row["n"]
    mean = np.array([row[f"s{i}"] for i in range(d)]) / n
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = (row[f"p{i}_{j}"] - n * mean[i] * mean[j]) / (n - 1)
    eig = np.sort(np.clip(np.linalg.eigvalsh(cov), 0.0, None))[::-1]
    ratio = eig / eig.sum()
    cum = np.cumsum(ratio)
    first = int(np.argmax(cum >= 0.9 - 1e-12)) + 1
    rows = [(k + 1, float(ratio[k]), float(cum[k]), k + 1 == first) for k in range(d)]
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double, needed_for_90 boolean")


def _score_and_store(spark: SparkSession, data_dir: str, model_name: str, scored: DataFrame) -> DataFrame:
    stored = store_scores(scored.select(*SCORE_COLUMNS), model_name, score_store_location(spark, data_dir))
    return stored.select(*DAY_KEY, F.col("label").alias("fire"), "score")


def forest_pipeline(trees: int = 800, depth: int = 10, min_leaf: int = 2) -> Pipeline:
    return Pipeline(stages=[
        ArrayAssembler(inputCols=FOREST_FEATURES, outputCol="features_array"),
        Forest(inputCol="features_array", labelCol="fire", numTrees=trees, maxDepth=depth, minLeaf=min_leaf, seed=SEED),
    ])


def forest_model(spark: SparkSession, data_dir: str, trees: int = 800, depth: int = 10, min_leaf: int = 2):
    return fit_or_load(forest_pipeline(trees, depth, min_leaf), training_rows(spark, data_dir),
                       model_location(spark, f"forest_{trees}_{depth}_{min_leaf}", data_dir))


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest of 800 trees (depth 10, gini, sqrt features, 2 rows per leaf) trained on
    the sampled panel; fire probability of every holdout cell-day."""
    model = forest_model(spark, data_dir)
    scored = model.transform(holdout_rows(spark, data_dir)).withColumn("score", positive_probability())
    return _score_and_store(spark, data_dir, "rf", scored)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each forest feature, largest first."""
    model = forest_model(spark, data_dir)
    imp = model.stages[-1].importances(len(FOREST_FEATURES))
    rows = [(name, float(v)) for name, v in zip(FOREST_FEATURES, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    from pyspark.sql import Window
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature")))
    return df.withColumn("rank", rank.cast("int"))


def gradient_boosting_scores(spark: SparkSession, data_dir: str, rounds: int = 400, depth: int = 5,
                             rate: float = 0.1) -> DataFrame:
    """Boosted trees (logistic loss) on the full pre-2019 panel with positives weighted by
    negatives / positives; fire probability of every holdout cell-day.

    Every round is fitted on all rows; leaves of at least LEAF_WEIGHT of the weight that is still
    undecided keep the trees from memorising the few, heavily weighted fire rows."""
    h = history_features(spark, data_dir)
    train = _before_holdout(h)
    prep, names = _prepared(spark, data_dir, "boosting", BOOSTING_SCALED, train=train)
    path = model_location(spark, f"boosting_{rounds}_{depth}_{rate}_{LEAF_WEIGHT}", data_dir)
    if not _exists(spark, path):
        counts = {r["fire"]: r["n"] for r in train.groupBy("fire").agg(F.count(F.lit(1)).alias("n")).collect()}
        pos_weight = counts.get(0, 0) / counts.get(1, 1) if counts.get(1) else 1.0
        ensure_checkpoint_dir(spark)
        rows = spread_for_fitting(prep.transform(train).select("fire", "features_array")).checkpoint()
        fitted = boosting.fit(rows, boosting.bin_edges(rows, len(names)), depth, rate, rounds, pos_weight, LEAF_WEIGHT)
        fitted.coalesce(1).write.mode("overwrite").parquet(path)
    scored = prep.transform(_holdout(h)).withColumn("score", boosting.probability(spark.read.parquet(path)))
    return _score_and_store(spark, data_dir, "xgb", scored)


def rbf_svm_labels(spark: SparkSession, data_dir: str, c: float = 10.0, gamma: float = 0.1,
                   n_features: int = 300) -> DataFrame:
    """Kernel SVM (radial kernel approximated by random Fourier features, C = 10,
    gamma = 0.1) on the sampled panel with balanced class weights; hard labels."""
    train = training_rows(spark, data_dir)
    prep, names = _prepared(spark, data_dir, "svm", SVM_SCALED, one_hot=False, passthrough=(LEAF,), train=train)
    counts = {r["fire"]: r["n"] for r in train.groupBy("fire").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    w = F.when(F.col("fire") == 1, n / (2.0 * counts.get(1, 1))).otherwise(n / (2.0 * counts.get(0, 1)))
    stages = [
        FourierFeatures(inputCol="features_array", outputCol="rff", gamma=gamma, numFeatures=n_features,
                        inputSize=len(names), seed=SEED),
        ArrayToVector(inputCol="rff", outputCol="rff_vector"),
        LinearSVC(featuresCol="rff_vector", labelCol="fire", weightCol="_w", regParam=1.0 / (c * n),
                  standardization=False, maxIter=200),
    ]
    model = fit_or_load(Pipeline(stages=stages), prep.transform(train.withColumn("_w", w)),
                        model_location(spark, f"svm_{c}_{gamma}_{n_features}", data_dir))
    scored = model.transform(prep.transform(holdout_rows(spark, data_dir))).withColumn(
        "score", F.col("prediction").cast("double"))
    return _score_and_store(spark, data_dir, "svm", scored)


def adaboost_labels(spark: SparkSession, data_dir: str, rounds: int = 50) -> DataFrame:
    """Fifty rounds of boosted decision stumps from balanced class weights on the sampled
    panel; weighted-vote probability of fire and the hard label per holdout cell-day."""
    train = training_rows(spark, data_dir)
    prep, _ = _prepared(spark, data_dir, "adaboost", BOOSTING_SCALED, train=train)
    path = model_location(spark, f"adaboost_{rounds}", data_dir)
    saved = spark.read.parquet(path) if _exists(spark, path) else None
    if saved is None:
        stumps, alphas = fit_adaboost(prep.transform(train), rounds=rounds, seed=SEED)
        saved = spark.createDataFrame(list(enumerate(zip(stumps, alphas))),
                                      "round int, s struct<stump:string, alpha:double>").select(
            "round", "s.stump", "s.alpha")
        saved.coalesce(1).write.mode("overwrite").parquet(path)
        saved = spark.read.parquet(path)
    fitted = sorted(saved.collect(), key=lambda r: r["round"])
    score = adaboost_score([r["stump"] for r in fitted], [r["alpha"] for r in fitted])
    scored = prep.transform(holdout_rows(spark, data_dir)).withColumn("score", score)
    stored = _score_and_store(spark, data_dir, "adaboost", scored)
    return stored.withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def _exists(spark: SparkSession, path: str) -> bool:
    from gridrisk.sources.store import is_complete
    return is_complete(spark, path)


#: Hidden units as multiples of the inputs, and the activation.
NETWORK_VARIANTS = {"ann": (2, 1, "relu"), "lstm": (3, 1, "tanh"), "transformer": (4, 2, "swish")}


def network_variant(name: str, inputs: int, dropout: float = 0.3, rate: float = 3e-4, seed: int = SEED) -> networks.Network:
    a, b, kind = NETWORK_VARIANTS[name]
    return networks.Network((a * inputs, b * inputs), (kind, kind), dropout, rate, seed)


def neural_network_scores(spark: SparkSession, data_dir: str, variants: tuple[str, ...] = ("ann", "lstm",
                                                                                             "transformer"),
                          epochs: int = 10, dropout: float = 0.3, rate: float = 3e-4) -> DataFrame:
    """Dense networks with two hidden layers (between d and 4d units) on the sampled panel,
    trained side by side; fire probability of every holdout cell-day.

    The project's one-step recurrent and attention models see a single row, so they
    are this network under their own names with other layer widths and activations."""
    train = training_rows(spark, data_dir)
    prep, names = _prepared(spark, data_dir, "network", NETWORK_SCALED, train=train)
    d = len(names)
    path = model_location(spark, f"networks_{'_'.join(variants)}_{epochs}_{dropout}_{rate}", data_dir)
    if not _exists(spark, path):
        ensure_checkpoint_dir(spark)
        rows = spread_for_fitting(prep.transform(train).select("features_array", "fire")).checkpoint()
        chosen = [network_variant(v, d, dropout, rate, SEED + i) for i, v in enumerate(variants)]
        networks.save(spark, dict(zip(variants, networks.train(rows, d, chosen, epochs))), path)
    holdout = prep.transform(holdout_rows(spark, data_dir))
    out = None
    for name, fitted in networks.load(spark, path).items():
        scored = holdout.withColumn("score", networks.probability(fitted))
        part = _score_and_store(spark, data_dir, name, scored).withColumn("model", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out
