"""Evaluation of scored rows: thresholds, outcome classes, metrics and curves.

All functions take a long score table (one row per scored item) with a label column,
a score column and optional group columns such as ``model``, and return tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrisk.operators.ranking import ranges, running_sums

# Operating thresholds of the stored models: a score strictly above gives 1.
MODEL_THRESHOLDS = {
    "ann": 0.5,
    "lstm": 0.9,
    "rf": 0.5,
    "svm": 0.5,
    "xgb": 0.5,
    "logreg_stack": 0.9,
    "rf_stack": 0.8,
    "transformer": 0.5,
}
DEFAULT_THRESHOLD = 0.5


def threshold_for(model_col: str = "model", thresholds: Mapping[str, float] = MODEL_THRESHOLDS,
                  default: float = DEFAULT_THRESHOLD) -> Column:
    """Per-row operating threshold looked up from the model name."""
    m = F.create_map(*[x for k, v in thresholds.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(F.try_element_at(m, F.col(model_col)), F.lit(float(default)))


def predict(score: Column, threshold: Column) -> Column:
    """1 when the score is strictly above the threshold, else 0."""
    return (score > threshold).cast("int")


def outcome(label: Column, prediction: Column) -> Column:
    """'TP', 'FP', 'FN', else 'TN'."""
    return (F.when((label == 1) & (prediction == 1), "TP")
            .when((label == 0) & (prediction == 1), "FP")
            .when((label == 1) & (prediction == 0), "FN")
            .otherwise("TN"))


def with_predictions(scores: DataFrame, model_col: str = "model", label: str = "label",
                     score: str = "score", thresholds: Mapping[str, float] = MODEL_THRESHOLDS) -> DataFrame:
    """Add threshold, prediction and outcome columns."""
    thr = threshold_for(model_col, thresholds)
    return (scores.withColumn("threshold", thr)
            .withColumn("prediction", predict(F.col(score), F.col("threshold")))
            .withColumn("outcome", outcome(F.col(label), F.col("prediction"))))


def _safe_div(a: Column, b: Column) -> Column:
    """a / b, 0 when b is 0."""
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def outcome_counts(pred: DataFrame, group: Sequence[str], label: str = "label") -> DataFrame:
    """tp, fp, fn, tn and rows per group from a table with ``prediction``."""
    y, p = F.col(label), F.col("prediction")
    return pred.groupBy(*group).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("rows"),
    )


def confusion_matrix(pred: DataFrame, group: Sequence[str], label: str = "label") -> DataFrame:
    """One row per group and (label, prediction) pair, zero cells kept; percent of all rows."""
    c = outcome_counts(pred, group, label)
    cells = F.array(
        F.struct(F.lit(0).alias("label"), F.lit(0).alias("prediction"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("label"), F.lit(1).alias("prediction"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(0).alias("prediction"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(1).alias("prediction"), F.col("tp").alias("n")),
    )
    return (c.select(*group, "rows", F.inline(cells))
            .select(*group, "label", "prediction", F.col("n").cast("long").alias("n"),
                    (F.lit(100.0) * F.col("n") / F.col("rows")).alias("percent")))


def binary_metrics(pred: DataFrame, group: Sequence[str], label: str = "label") -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1; zero denominators give 0."""
    c = outcome_counts(pred, group, label)
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    precision = _safe_div(tp, tp + fp)
    recall = _safe_div(tp, tp + fn)
    return c.select(
        *group,
        F.col("rows").cast("long").alias("rows"),
        _safe_div(tp + tn, F.col("rows").cast("double")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _safe_div(2 * precision * recall, precision + recall).alias("f1"),
    )


def classification_report(pred: DataFrame, group: Sequence[str], label: str = "label") -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and support-weighted means."""
    c = outcome_counts(pred, group, label)
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    f1 = _safe_div(2 * p1 * r1, p1 + r1)
    f0 = _safe_div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    n = F.col("rows").cast("double")
    rows = F.array(
        F.struct(F.lit("0").alias("class_name"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1"),
                 s0.alias("support")),
        F.struct(F.lit("1").alias("class_name"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1"),
                 s1.alias("support")),
        F.struct(F.lit("macro avg").alias("class_name"), ((p0 + p1) / 2).alias("precision"),
                 ((r0 + r1) / 2).alias("recall"), ((f0 + f1) / 2).alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("class_name"), _safe_div(p0 * s0 + p1 * s1, n).alias("precision"),
                 _safe_div(r0 * s0 + r1 * s1, n).alias("recall"), _safe_div(f0 * s0 + f1 * s1, n).alias("f1"),
                 n.alias("support")),
    )
    return (c.select(*group, F.inline(rows))
            .withColumn("support", F.col("support").cast("long")))


def macro_f1(pred: DataFrame, group: Sequence[str], label: str = "label") -> DataFrame:
    """Mean of the two classes' F1 per group."""
    rep = classification_report(pred, group, label)
    return rep.where(F.col("class_name") == "macro avg").select(*group, F.col("f1").alias("macro_f1"))


def score_points(scores: DataFrame, group: Sequence[str], label: str = "label",
                 score: str = "score") -> DataFrame:
    """One row per group and distinct score, in descending score order, with the counts
    of positives and negatives at that score, their running totals over scores >= it
    (tp, fp) and the point's position ``idx`` (1 = highest score)."""
    g = list(group)
    per_score = scores.where(F.col(score).isNotNull()).groupBy(*g, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )
    order = [F.col("threshold").desc()]
    cum = running_sums(ranges(per_score.withColumn("one", F.lit(1)), [*g, *order]), order, F.col("range"), ["pos", "neg", "one"], g).drop("range")
    return (cum.withColumnRenamed("pos_cum", "tp").withColumnRenamed("neg_cum", "fp")
            .withColumn("idx", F.col("one_cum").cast("long")).drop("one", "one_cum"))


def class_totals(scores: DataFrame, group: Sequence[str], label: str = "label") -> DataFrame:
    return scores.groupBy(*group).agg(
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    )


def _neighbours(points: DataFrame, group: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Attach each point's previous and next point values by an equi-join on position."""
    g = list(group)
    prev = points.select(*g, (F.col("idx") + 1).alias("idx"), *[F.col(c).alias(f"prev_{c}") for c in cols])
    nxt = points.select(*g, (F.col("idx") - 1).alias("idx"), *[F.col(c).alias(f"next_{c}") for c in cols])
    return points.join(prev, on=[*g, "idx"], how="left").join(nxt, on=[*g, "idx"], how="left")


def roc_curve(scores: DataFrame, group: Sequence[str], label: str = "label", score: str = "score",
              thin: bool = True) -> DataFrame:
    """ROC points per group: at each distinct score t, tp and fp count rows with score >= t.

    With ``thin`` the inner points whose tp and fp second differences are both zero are
    dropped (collinear points). A first point at threshold +Infinity with tp = fp = 0 is
    added. fpr and tpr are null when the class is empty.
    """
    g = list(group)
    pts = score_points(scores, g, label, score)
    if thin:
        nb = _neighbours(pts, g, ["tp", "fp"])
        keep = (F.col("prev_tp").isNull() | F.col("next_tp").isNull()
                | ((F.col("next_fp") - 2 * F.col("fp") + F.col("prev_fp")) != 0)
                | ((F.col("next_tp") - 2 * F.col("tp") + F.col("prev_tp")) != 0))
        pts = nb.where(keep)
    tot = class_totals(scores, g, label)
    start = tot.select(*g, F.lit(float("inf")).alias("threshold"), F.lit(0).cast("long").alias("tp"),
                       F.lit(0).cast("long").alias("fp"))
    curve = pts.select(*g, "threshold", "tp", "fp").unionByName(start)
    return curve.join(tot, on=g, how="inner").select(
        *g, "threshold",
        F.try_divide(F.col("fp"), F.col("negatives").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp"), F.col("positives").cast("double")).alias("tpr"),
    )


def roc_auc(scores: DataFrame, group: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve, tied scores counting half; null when a class is empty.

    Each distinct score contributes neg * (positives ranked strictly above + pos / 2).
    """
    g = list(group)
    pts = score_points(scores, g, label, score)
    part = pts.groupBy(*g).agg(
        F.sum(F.col("neg").cast("double") * ((F.col("tp") - F.col("pos")) + F.col("pos") / 2.0)).alias("_area"))
    tot = class_totals(scores, g, label)
    return tot.join(part, on=g, how="left").select(
        *g,
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        F.try_divide(F.col("_area"), F.col("positives").cast("double") * F.col("negatives")).alias("auc"),
    )


def pr_curve(scores: DataFrame, group: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """Precision-recall points per distinct score plus the anchor (recall 0, precision 1),
    and the trapezoid area of precision over recall (points in descending threshold order).

    Returns rows of kind 'point' (threshold, precision, recall) and 'auc' (value).
    """
    g = list(group)
    pts = score_points(scores, g, label, score)
    tot = class_totals(scores, g, label)
    pts = pts.join(tot.select(*g, "positives"), on=g, how="inner").select(
        *g, "idx", "threshold",
        (F.col("tp") / (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp"), F.col("positives").cast("double")).alias("recall"),
    )
    anchor = tot.select(*g, F.lit(0).cast("long").alias("idx"), F.lit(None).cast("double").alias("threshold"),
                        F.lit(1.0).alias("precision"),
                        F.when(F.col("positives") > 0, F.lit(0.0)).alias("recall"))
    allp = pts.unionByName(anchor)
    prev = allp.select(*g, (F.col("idx") + 1).alias("idx"), F.col("precision").alias("p0"),
                       F.col("recall").alias("r0"))
    area = (allp.join(prev, on=[*g, "idx"], how="inner")
            .groupBy(*g).agg(F.sum((F.col("recall") - F.col("r0")) * (F.col("precision") + F.col("p0")) / 2)
                             .alias("value")))
    area = tot.select(*g).join(area, on=g, how="left")
    point_rows = allp.select(*g, F.lit("point").alias("kind"), "threshold", "precision", "recall",
                             F.lit(None).cast("double").alias("value"))
    auc_rows = area.select(*g, F.lit("auc").alias("kind"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(None).cast("double").alias("precision"), F.lit(None).cast("double").alias("recall"),
                           "value")
    return point_rows.unionByName(auc_rows)


def operating_points(curve: DataFrame, targets: DataFrame, group: Sequence[str]) -> DataFrame:
    """Point of a ROC curve nearest each group's target threshold; the higher threshold
    wins a tie. ``targets`` holds the group columns and ``target``."""
    g = list(group)
    j = curve.join(targets, on=g, how="inner")
    gap = F.abs(F.col("threshold") - F.col("target"))
    best = F.min_by(F.struct("threshold", "fpr", "tpr"), F.struct(gap, -F.col("threshold")))
    return j.groupBy(*g, "target").agg(best.alias("p")).select(*g, "target", "p.threshold", "p.fpr", "p.tpr")


def points_at_rates(curve: DataFrame, targets: Mapping[str, Sequence[float]], group: Sequence[str]) -> DataFrame:
    """Point of each group's ROC curve nearest to each wanted rate.

    ``targets`` maps 'tpr' or 'fpr' to the wanted values. Distances within 1e-12 are equal;
    of equally near points the highest threshold wins. Where the rate is undefined, because
    the group lacks that class, the row stays with a null point.
    """
    key = [*group, "rate", "target"]
    wanted = F.array(*[F.struct(F.lit(r).alias("rate"), F.lit(float(t)).alias("target")) for r, ts in targets.items() for t in ts])
    each = curve.select("*", F.inline(wanted))
    each = each.withColumn("gap", F.abs(F.when(F.col("rate") == "tpr", F.col("tpr")).otherwise(F.col("fpr")) - F.col("target")))
    least = each.groupBy(*key).agg(F.min("gap").alias("least"))
    near = F.when(F.col("gap") <= F.col("least") + 1e-12, F.col("threshold"))
    best = each.join(least, on=key).groupBy(*key).agg(F.max_by(F.struct("threshold", "tpr", "fpr"), near).alias("p"))
    return best.select(*key, "p.threshold", "p.tpr", "p.fpr")


def probability_metrics(scores: DataFrame, group: Sequence[str], label: str = "label", score: str = "score",
                        eps: float = 1e-7) -> DataFrame:
    """Clipped cross-entropy, accuracy at 0.5, and precision, recall and F1 on rounded
    (half to even) clipped scores with a smoothing epsilon."""
    y = F.col(label).cast("double")
    s = F.col(score)
    p = F.least(F.greatest(s, F.lit(eps)), F.lit(1 - eps))

    def r(x: Column) -> Column:
        return F.bround(F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)), 0)

    agg = scores.groupBy(*group).agg(
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.avg(((s > 0.5).cast("int") == F.col(label)).cast("double")).alias("accuracy"),
        F.sum(r(y * s)).alias("_tp"),
        F.sum(r(s)).alias("_pp"),
        F.sum(r(y)).alias("_ap"),
    )
    precision = F.col("_tp") / (F.col("_pp") + eps)
    recall = F.col("_tp") / (F.col("_ap") + eps)
    return agg.select(*group, "log_loss", "accuracy", precision.alias("precision"), recall.alias("recall")).withColumn(
        "f1", 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + eps))


def errors_by_cell(pred: DataFrame, group: Sequence[str], cell: Sequence[str], label: str = "label") -> DataFrame:
    """False positives, false negatives and their sum per cell; error-free cells give 0."""
    y, p = F.col(label), F.col("prediction")
    return pred.groupBy(*group, *cell).agg(
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
    ).withColumn("errors", F.col("fp") + F.col("fn"))


def evaluation_report(pred: DataFrame, group: Sequence[str], cell: Sequence[str], label: str = "label") -> DataFrame:
    """Outcome counts per group and cell, plus a total row per group with null cell."""
    y, p = F.col(label), F.col("prediction")
    sets = [[*group, *cell], [*group]]
    rep = pred.groupingSets(sets, *group, *cell).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("rows"),
    )
    return rep.withColumn("error_rate", F.try_divide((F.col("fp") + F.col("fn")).cast("double"), F.col("rows")))


def daily_outcomes(pred: DataFrame, group: Sequence[str], date: str = "date",
                   lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Cells of each outcome class per group and day, sorted north to south, then west to east."""
    agg = pred.groupBy(*group, date, "outcome").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct((-F.col(lat)).alias("k"), F.col(lon).alias("k2"),
                                             F.col(lat).alias(lat), F.col(lon).alias(lon)))).alias("_c"),
    )
    return agg.select(*group, date, "outcome", "n",
                      F.transform("_c", lambda s: F.struct(s[lat].alias(lat), s[lon].alias(lon))).alias("cells"))
