"""The deployable ensemble: training and saving base models with their stack, scoring new
days with what was saved, and judging yearly retraining and meta-learners."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.operators import evaluate as ev
from gridrisk.operators import kernel_svm, networks, trees
from gridrisk.operators.features import LEAF, NETWORK_SCALED, SVM_SCALED, VEG_TYPE, CategoryIndicator, \
    CategoryIndicatorModel, preparation
from gridrisk.operators.models import (
    TREE_SETTINGS,
    fit_or_load,
    model_location,
    positive_probability,
    score_store_location,
    spread_for_fitting,
    store_scores,
)
from gridrisk.plans.modelling import SEED, forest_model, forest_pipeline, holdout_rows, \
    network_variant, training_rows
from gridrisk.plans.panel import history_features, training_sample
from gridrisk.plans.splits import fold_column
from gridrisk.plans.tuning import STACK_INPUTS, svm_stack_features, svm_stack_learner
from gridrisk.sources.store import ensure_checkpoint_dir, path_exists, stored_table
from gridrisk.sources.tables import nan_to_null, read_table

DAY_KEY = ["date", "latitude", "longitude"]
BASE = ["ann", "rf", "svm"]
#: A stacked score strictly above this predicts a fire.
ALERT = 0.9
WEIGHT = "_w"


def class_counts(rows: DataFrame, label: str = "fire") -> dict[int, int]:
    return {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}


def balanced_weight(counts: dict[int, int], label: str = "fire") -> F.Column:
    """Class weight n / (2 n_c)."""
    n = sum(counts.values())
    return F.when(F.col(label) == 1, n / (2.0 * counts.get(1, 1))).otherwise(n / (2.0 * counts.get(0, 1)))


def _prepared_by_fold(rows: DataFrame, held_folds: list[int | None], pipeline) -> tuple[list[PipelineModel], list[str], DataFrame]:
    """A feature preparation for each fold held out (None: fitted on all rows), the columns they
    add, and the stored rows with fire, fold and these columns. ``pipeline`` takes a column's name."""
    names = [f"inputs_{i}" for i in range(len(held_folds))]
    preps = [pipeline(name).fit(rows if f is None else rows.where(F.col("fold") != f)) for name, f in zip(names, held_folds)]
    ready = reduce(lambda df, i: preps[i].transform(df).select(*df.columns, names[i]), range(len(names)), rows)
    return preps, names, ready.select("fire", "fold", *names).checkpoint()


def network_models(rows: DataFrame, held_folds: list[int | None], categories: CategoryIndicatorModel, epochs: int = 10) -> list[PipelineModel]:
    """Feature preparation and dense network for each fold held out; ``categories`` is the fitted
    vegetation encoder."""
    pipeline = lambda name: Pipeline(stages=[categories if isinstance(s, CategoryIndicator) else s
                                             for s in preparation(NETWORK_SCALED, output=name).getStages()])
    preps, names, ready = _prepared_by_fold(rows, held_folds, pipeline)
    width = len(NETWORK_SCALED) + len(categories.getCategories()) + 2
    fitted = networks.train(ready, width, [network_variant("ann", width)] * len(names), epochs, names, held_folds)
    return [PipelineModel([*prep.stages, networks.NetworkModel.of(f, name)]) for prep, f, name in zip(preps, fitted, names)]


def kernel_models(rows: DataFrame, held_folds: list[int | None], c: float = 10.0, gamma: float = 0.1) -> list[PipelineModel]:
    """Feature preparation and kernel SVM for each fold held out."""
    preps, names, ready = _prepared_by_fold(rows, held_folds, lambda name: preparation(SVM_SCALED, None, (LEAF,), name))
    machines = kernel_svm.fit(ready, [kernel_svm.Machine(name, f, c, gamma, seed=SEED) for name, f in zip(names, held_folds)])
    return [PipelineModel([*prep.stages, machine]) for prep, machine in zip(preps, machines)]


def with_base_score(rows: DataFrame, model: PipelineModel, name: str) -> DataFrame:
    """Add ``{name}_Prediction``: the fire probability, or the hard label of the SVM."""
    score = F.col("prediction") if name == "svm" else positive_probability()
    return model.transform(rows).select(*rows.columns, score.alias(f"{name}_Prediction"))


def _location(spark: SparkSession, data_dir: str, name: str) -> str:
    return model_location(spark, f"fire_stack_{name}", data_dir)


def train_fire_stack(spark: SparkSession, data_dir: str, k: int = 5, c: float = 10.0) -> DataFrame:
    """Train network, forest and kernel SVM on the sampled panel, stack them with an L1
    logistic meta-learner and save all four for ``score_new_days``.

    The meta-learner learns from out-of-fold base scores, which are stored as a table; the
    saved base models see all training rows. Vegetation categories are listed once over all
    training rows, so a code found in one fold only is known to the others.
    """
    def build() -> DataFrame:
        ensure_checkpoint_dir(spark)
        rows = spread_for_fitting(fold_column(training_rows(spark, data_dir), k, SEED)).checkpoint()
        categories = CategoryIndicator(inputCol=VEG_TYPE, outputCol="one_hot").fit(rows)

        folds = [None, *range(k)]  # None: fitted on all rows, to be saved
        with ThreadPoolExecutor(k + len(BASE)) as pool:
            side_by_side = {"ann": pool.submit(network_models, rows, folds, categories), "svm": pool.submit(kernel_models, rows, folds)}
            forests = [pool.submit(forest_model, spark, data_dir),  # saved by its own job
                       *(pool.submit(forest_pipeline().fit, rows.where(F.col("fold") != f)) for f in range(k))]
            models = {name: fits.result() for name, fits in side_by_side.items()} | {"rf": [fit.result() for fit in forests]}
        for name in ("ann", "svm"):
            models[name][0].write().overwrite().save(_location(spark, data_dir, name))

        def held_out(f: int) -> DataFrame:
            return reduce(lambda df, name: with_base_score(df, models[name][f + 1], name), BASE, rows.where(F.col("fold") == f))

        return reduce(DataFrame.unionByName, map(held_out, range(k))).select(*DAY_KEY, "fire", "fold", *STACK_INPUTS)

    base = stored_table(spark, "fire_stack_base_scores", data_dir, None, build)
    meta = Pipeline(stages=[
        VectorAssembler(inputCols=STACK_INPUTS, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="fire", regParam=1.0 / (c * max(base.count(), 1)),
                           elasticNetParam=1.0, standardization=False, maxIter=200)])
    model = fit_or_load(meta, base, _location(spark, data_dir, "meta"))
    return model.transform(base).select(*base.columns, positive_probability().alias("score"))


def score_days(rows: DataFrame, base: dict[str, PipelineModel], meta: PipelineModel) -> DataFrame:
    """Score cell-days with fitted base models and their stack; labels are not read."""
    scored = reduce(lambda df, name: with_base_score(df, base[name], name), BASE, rows.drop("fire"))
    return meta.transform(scored).select(*DAY_KEY, *STACK_INPUTS, positive_probability().alias("score")).withColumn(
        "prediction", ev.predict(F.col("score"), F.lit(ALERT)))


def score_new_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily risk table: every panel cell-day from the holdout start on, scored by the saved
    ensemble and written to the score store. Trains only if no ensemble was saved."""
    if not path_exists(spark, f"{_location(spark, data_dir, 'meta')}/metadata"):
        train_fire_stack(spark, data_dir)
    load = lambda name: PipelineModel.load(_location(spark, data_dir, name))
    models = {"ann": load("ann"), "rf": forest_model(spark, data_dir), "svm": load("svm")}
    scored = score_days(holdout_rows(spark, data_dir), models, load("meta"))
    store_scores(scored.withColumn("fire", F.lit(None).cast("int")), "fire_stack", score_store_location(spark, data_dir))
    return scored


def season_backtest(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """For every season but the first, a forest trained on the sampled rows of earlier
    years only, evaluated on all cell-days of the season (threshold 0.5).

    A season whose training rows lack a class has no model: its metrics are null.
    """
    history, sample = (df.withColumn("year", F.year("date")) for df in (history_features(spark, data_dir),
                                                                       training_sample(spark, data_dir)))
    counts = lambda df: {r["year"]: (r["n"], r["n1"]) for r in df.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("fire") == 1).alias("n1")).collect()}
    sizes, sampled = counts(history), counts(sample)

    def one(year: int) -> tuple:
        n, n1 = (sum(v[i] for y, v in sampled.items() if y < year) for i in (0, 1))
        row = (year, n, n1, *sizes[year])
        if not 0 < n1 < n:
            return *row, None, None, None
        model = fit_or_load(forest_pipeline(), sample.where(F.col("year") < year),
                            model_location(spark, f"forest_before_{year}", data_dir))
        scored = model.transform(history.where(F.col("year") == year)).select(
            "year", F.col("fire").alias("label"), positive_probability().alias("score")).checkpoint()
        auc = ev.roc_auc(scored, ["year"]).first()["auc"]
        met = ev.binary_metrics(scored.withColumn("prediction", ev.predict(F.col("score"), F.lit(0.5))), ["year"]).first()
        return *row, auc, met["precision"], met["recall"]

    ensure_checkpoint_dir(spark)
    with ThreadPoolExecutor(parallelism) as pool:
        rows = list(pool.map(one, sorted(sizes)[1:]))
    return spark.createDataFrame(rows, "year int, train_rows long, train_positives long, rows long, positives long, "
                                       "auc double, precision double, recall double")


def stack_rows(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Sampled cell-days with all three stored base scores, as fire, STACK_INPUTS and fold."""
    rows = nan_to_null(read_table(spark, data_dir, "train_predictions"), STACK_INPUTS)
    once = rows.groupBy(*DAY_KEY).agg(F.max("label").alias("fire"), *(F.max(c).alias(c) for c in STACK_INPUTS))
    return fold_column(once.dropna(subset=STACK_INPUTS), k, SEED)


def stack_cv_macro_f1(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Mean macro F1 of each stacking meta-learner over the same class-balanced folds."""
    ensure_checkpoint_dir(spark)
    rows = stack_rows(spark, data_dir, k).checkpoint()
    counts = class_counts(rows)
    n = sum(counts.values())
    spread = rows.select(F.explode(F.array(*STACK_INPUTS)).alias("v")).agg(F.var_pop("v")).first()[0]
    gamma = 1.0 / (len(STACK_INPUTS) * spread) if spread else 1.0
    seen = n - n // k
    vector = VectorAssembler(inputCols=STACK_INPUTS, outputCol="features")
    learners = {
        "logistic": Pipeline(stages=[vector, LogisticRegression(
            featuresCol="features", labelCol="fire", regParam=1.0 / (10.0 * max(seen, 1)), elasticNetParam=1.0,
            standardization=False, maxIter=200)]),
        "svm": Pipeline(stages=[*svm_stack_features(STACK_INPUTS, gamma).getStages(), svm_stack_learner(0.1, seen)]),
        "forest": Pipeline(stages=[vector, RandomForestClassifier(
            featuresCol="features", labelCol="fire", numTrees=200, maxDepth=10, seed=SEED, **TREE_SETTINGS)]),
    }
    weighted = rows.withColumn(WEIGHT, balanced_weight(counts))
    hits = []
    for name, pipeline in learners.items():
        labelled = weighted if name == "svm" else rows
        hits.append(_predicted(labelled, pipeline, k).select(F.lit(name).alias("meta_learner"), "fold", "fire", F.col("prediction").cast("int").alias("prediction")))
    grown = trees.grow(rows, STACK_INPUTS, "fire", [trees.Rule("entropy", 4, held_fold=f) for f in range(k)])
    tree = trees.held_out_macro_f1(grown, [(10, 10)]).select(F.lit("tree").alias("meta_learner"), F.col("tree").alias("fold"), "macro_f1")
    folds = ev.macro_f1(reduce(DataFrame.unionByName, hits), ["meta_learner", "fold"], "fire").select(*tree.columns).union(tree)
    return folds.groupBy("meta_learner").agg(F.avg("macro_f1").alias("mean_macro_f1")).select(
        "meta_learner", F.lit(n).cast("long").alias("rows"), F.lit(counts.get(1, 0)).cast("long").alias("positives"), "mean_macro_f1")


def tree_stack_grid_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Mean macro F1 of every setting of the decision-tree meta-learner over class-balanced
    folds; the best setting, the first among equals, is fitted on all rows and saved.

    Trees are grown once per class weighting, criterion, leaf size and fold. All depth limits
    and sizes to split are read off them.
    """
    ensure_checkpoint_dir(spark)
    rows = stack_rows(spark, data_dir, k).checkpoint()
    grown = list(product(("none", "balanced"), ("gini", "entropy"), (1, 2, 4)))
    limits = list(product((None, 10, 20, 30, 50), (2, 5, 10)))
    rule = lambda setting, fold: trees.Rule(setting[1], setting[2], setting[0] == "balanced", fold)
    nodes = trees.grow(rows, STACK_INPUTS, "fire", [rule(setting, f) for setting in grown for f in range(k)])
    means = {}
    for r in trees.held_out_macro_f1(nodes, limits).collect():  # one row per setting and fold
        means.setdefault((*grown[r["tree"] // k], r["max_depth"], r["min_split"]), []).append(r["macro_f1"])
    grid = [(w, c, depth, leaf, split) for w, c, depth, leaf, split in product(("none", "balanced"), ("gini", "entropy"), (None, 10, 20, 30, 50), (1, 2, 4), (2, 5, 10))]
    scores = [sum(sorted(means.get((w, c, leaf, depth, split), [0.0]))) / k for w, c, depth, leaf, split in grid]
    best = scores.index(max(scores))
    w, c, depth, leaf, split = grid[best]
    final = trees.cut_to(trees.grow(rows, STACK_INPUTS, "fire", [rule((w, c, leaf), None)]), depth, split)
    final.write.mode("overwrite").parquet(_location(spark, data_dir, "tree"))
    return spark.createDataFrame([(*setting, score, i == best) for i, (setting, score) in enumerate(zip(grid, scores, strict=True))],
                                 "class_weight string, criterion string, max_depth int, min_samples_leaf int, min_samples_split int, mean_macro_f1 double, best boolean")


def _predicted(rows: DataFrame, pipeline: Pipeline, k: int) -> DataFrame:
    """Each fold labelled by the pipeline fitted on the others."""
    rows = spread_for_fitting(rows).checkpoint()

    def one(f: int) -> DataFrame:
        return pipeline.fit(rows.where(F.col("fold") != f)).transform(rows.where(F.col("fold") == f)).select("fold", "fire", "prediction")

    with ThreadPoolExecutor(k) as pool:
        return reduce(DataFrame.unionByName, pool.map(one, range(k)))
