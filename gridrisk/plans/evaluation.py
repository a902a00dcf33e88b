"""Evaluation jobs over the stored model scores (one row per model and cell-day)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.operators import evaluate as ev
from gridrisk.operators.profile import medians
from gridrisk.plans.panel import HISTORY_COLUMNS, history_features
from gridrisk.sources.store import ensure_checkpoint_dir, stored_table
from gridrisk.sources.tables import model_scores

KEY = ["latitude", "longitude", "date"]
CELL = ["latitude", "longitude"]
BASE_MODELS = ["ann", "rf", "svm", "xgb"]
ALL_MODELS = ["ann", "lstm", "rf", "svm", "xgb", "logreg_stack", "rf_stack", "transformer"]


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.with_predictions(model_scores(spark, data_dir))


def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored score as a 0/1 prediction at its model's threshold, with the outcome class."""
    return _predictions(spark, data_dir).select(
        "model", "latitude", "longitude", "date", "label", "prediction", "outcome")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of each model's rows per (label, prediction), zero cells kept."""
    return ev.confusion_matrix(_predictions(spark, data_dir), ["model"])


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the fire class per model."""
    return ev.binary_metrics(_predictions(spark, data_dir), ["model"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per model, with macro and weighted means."""
    return ev.classification_report(_predictions(spark, data_dir), ["model"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thinned ROC curve per model."""
    return ev.roc_curve(model_scores(spark, data_dir), ["model"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per model with class counts."""
    return ev.roc_auc(model_scores(spark, data_dir), ["model"])


def pr_curve_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points and trapezoid area per model."""
    return ev.pr_curve(model_scores(spark, data_dir), ["model"])


def operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's operating threshold located on its thinned ROC curve."""
    scores = model_scores(spark, data_dir)
    curve = ev.roc_curve(scores, ["model"])
    targets = scores.select("model").distinct().withColumn("target", ev.threshold_for("model"))
    return ev.operating_points(curve, targets, ["model"])


def target_rate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold at which each model catches 80, 90 or 95 % of the fires, or raises a false
    alarm on 40 % of the quiet cell-days."""
    curve = ev.roc_curve(model_scores(spark, data_dir), ["model"])
    return ev.points_at_rates(curve, {"tpr": (0.8, 0.9, 0.95), "fpr": (0.4,)}, ["model"])


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives, AUC and thresholded metrics of every stored model in one table."""
    scores = model_scores(spark, data_dir)
    auc = ev.roc_auc(scores, ["model"])
    met = ev.binary_metrics(ev.with_predictions(scores), ["model"]).drop("rows")
    return (auc.join(met, on="model", how="inner")
            .select("model",
                    (F.col("positives") + F.col("negatives")).alias("rows"),
                    "positives",
                    ev.threshold_for("model").alias("threshold"),
                    "auc", "accuracy", "precision", "recall", "f1"))


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy, accuracy at 0.5 and smoothed metrics on rounded scores per model."""
    return ev.probability_metrics(model_scores(spark, data_dir), ["model"])


def errors_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """False positives, false negatives and errors per model and scored cell."""
    return ev.errors_by_cell(_predictions(spark, data_dir), ["model"], CELL)


def daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells per model, day and outcome class, for daily prediction maps."""
    return ev.daily_outcomes(_predictions(spark, data_dir), ["model"])


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts per model and cell, plus a total row per model."""
    return ev.evaluation_report(_predictions(spark, data_dir), ["model"], CELL).select(
        "model", "latitude", "longitude", "tp", "fp", "fn", "tn", "rows", "error_rate")


def majority_vote(spark: SparkSession, data_dir: str, models: list[str] = BASE_MODELS,
                  threshold: float = 0.5) -> DataFrame:
    """Majority vote of the base models' thresholded scores on cell-days scored by all.

    A tie gives 0. One aggregation keyed by cell-day; no join between models.
    """
    s = model_scores(spark, data_dir).where(F.col("model").isin(models))
    agg = s.groupBy(*KEY).agg(
        F.count_distinct("model").alias("_models"),
        F.first("label").alias("label"),
        F.sum((F.col("score") > threshold).cast("int")).alias("votes"),
    )
    return agg.where(F.col("_models") == len(models)).select(
        *KEY, "label", F.col("votes").cast("int").alias("votes"),
        (2 * F.col("votes") > len(models)).cast("int").alias("prediction"))


def base_score_matrix(spark: SparkSession, data_dir: str, models: list[str] = ALL_MODELS) -> DataFrame:
    """One row per scored cell-day with a ``{model}_Prediction`` column per model.

    A single keyed aggregation with one conditional column per model (no join).
    """
    s = model_scores(spark, data_dir)
    cols = [F.max(F.when(F.col("model") == m, F.col("score"))).alias(f"{m}_Prediction") for m in models]
    return s.groupBy(*KEY).agg(F.max("label").alias("label"), *cols)


def stored_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and calendar month of the scored days: rows, positives, negatives, the
    positive rate, the mean score and the exact ROC AUC (ties counting half; null when a
    class is empty), to see whether stored scores lose ranking power or calibration as
    the season goes on.

    Rows without a model or a date cannot be placed and are left out. Every statistic is
    a keyed aggregation over (model, month); the per-score running counts behind the AUC
    are cut into score buckets, so no month of a model is ranked in one task.
    """
    s = (model_scores(spark, data_dir).where(F.col("model").isNotNull() & F.col("date").isNotNull())
         .withColumn("month", F.trunc("date", "month")))
    g = ["model", "month"]
    stats = s.groupBy(*g).agg(F.count(F.lit(1)).alias("scored_rows"), F.avg("score").alias("mean_score"))
    auc = ev.roc_auc(s, g)
    return stats.join(auc, on=g, how="inner").select(
        *g, F.col("scored_rows").cast("long").alias("scored_rows"), "positives", "negatives",
        (F.col("positives") / F.col("scored_rows")).alias("positive_rate"), "mean_score", "auc")


def outcome_weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean and median of every panel measure per model and outcome class, to see in
    what weather a model misses fires or raises false alarms.

    The scored cell-days joined to their panel features are stored as a table. Days without
    a panel row count in ``rows`` but not in ``n``.
    """
    labels = ["fire", "type_of_high_vegetation", "type_of_low_vegetation"]

    def build() -> DataFrame:
        return _predictions(spark, data_dir).join(history_features(spark, data_dir).drop("fire"), KEY, "left")

    joined = stored_table(spark, "outcomes_with_features", data_dir, None, build)
    ensure_checkpoint_dir(spark)
    group = ["model", "outcome"]
    measures = [c for c in HISTORY_COLUMNS if c not in KEY + labels]
    rows = joined.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"))
    return medians(joined, group, measures).join(rows, group).select(*group, "measure", "rows", "n", "mean", "median")
