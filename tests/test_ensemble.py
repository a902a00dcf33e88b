"""Saved ensembles, panel exchange as CSV and outcome profiles."""

import math
import random
from statistics import median

import numpy as np
from pyspark.sql import functions as F

from gridrisk.operators.profile import medians
from gridrisk.plans.ensemble import score_new_days, season_backtest, stack_cv_macro_f1, train_fire_stack
from gridrisk.plans.evaluation import outcome_weather_profile
from gridrisk.plans.panel import history_features, panel_csv_exchange
from gridrisk.sources.store import ensure_checkpoint_dir


def test_medians_equal_sorting(spark):
    ensure_checkpoint_dir(spark)
    rnd = random.Random(4)
    # Made-up groups: many ties, an even and an odd size, one row, nulls, only nulls, a null key.
    groups = {"ties": [float(rnd.randint(0, 3)) for _ in range(5000)], "even": [rnd.random() for _ in range(4000)],
              "odd": [rnd.gauss(0, 9) for _ in range(4001)], "one": [7.0], "some": [None, 1.0, 4.0], "none": [None], None: [2.0, 3.0]}
    df = spark.createDataFrame([(g, v, 1.0) for g, vs in groups.items() for v in vs], "g string, a double, b double")
    got = {(r["g"], r["measure"]): r for r in medians(df, ["g"], ["a", "b"]).collect()}
    assert len(got) == 2 * len(groups)
    for g, values in groups.items():
        values = [v for v in values if v is not None]
        row = got[g, "a"]
        assert row["n"] == len(values)
        assert row["median"] == (median(values) if values else None)
        assert got[g, "b"]["median"] == 1.0


def test_outcome_profile_covers_all_scores(spark, small_dir):
    rows = outcome_weather_profile(spark, small_dir).where("measure = 'FWI'").groupBy("model").agg(F.sum("rows").alias("n")).collect()
    stored = spark.read.parquet(f"{small_dir}/model_scores.parquet").groupBy("model").count().collect()
    assert {r["model"]: r["n"] for r in rows} == {r["model"]: r["count"] for r in stored}


def test_panel_survives_csv(spark, small_dir):
    want = history_features(spark, small_dir)
    want = want.withColumns({c: F.col(c).cast("int") for c in ("type_of_high_vegetation", "type_of_low_vegetation")})
    got = panel_csv_exchange(spark, small_dir)
    assert got.dtypes == want.dtypes
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()


def test_perfect_base_scores_give_perfect_stacks(spark, tmp_path):
    # Made-up scores that all equal the label; one row is repeated and one lacks a score.
    rows = [(f"2015-05-{1 + i % 28:02d}", 50.0 + i, 240.0, i % 2, float(i % 2), float(i % 2), float(i % 2), None) for i in range(240)]
    rows += [rows[0], ("2015-06-01", 50.0, 240.0, 1, float("nan"), 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "day string, latitude double, longitude double, label int, ann_Prediction double, "
                                     "rf_Prediction double, svm_Prediction double, xgb_Prediction double")
    df.select(F.to_date("day").alias("date"), "*").drop("day").write.parquet(f"{tmp_path}/train_predictions.parquet")
    got = {r["meta_learner"]: r for r in stack_cv_macro_f1(spark, str(tmp_path)).collect()}
    assert set(got) == {"logistic", "tree", "svm", "forest"}
    assert all((r["rows"], r["positives"], r["mean_macro_f1"]) == (240, 120, 1.0) for r in got.values())


def test_backtest_trains_on_earlier_seasons_only(spark, small_dir):
    years = {r["year"]: r["count"] for r in history_features(spark, small_dir).groupBy(F.year("date").alias("year")).count().collect()}
    got = sorted(season_backtest(spark, small_dir).collect(), key=lambda r: r["year"])
    assert {r["year"]: r["rows"] for r in got} == {y: n for y, n in years.items() if y > min(years)}
    assert all(a["train_rows"] < b["train_rows"] for a, b in zip(got, got[1:]))
    assert all(r["auc"] is None or 0 <= r["auc"] <= 1 for r in got)


def test_new_days_are_scored_by_the_saved_stack(spark, small_dir):
    trained = train_fire_stack(spark, small_dir).collect()
    new = score_new_days(spark, small_dir).collect()
    assert len(new) == history_features(spark, small_dir).where("date >= '2019-01-01'").count()
    sizes = {}
    for r in trained:
        sizes.setdefault(r["fire"], {}).setdefault(r["fold"], []).append(r)
    assert all(max(map(len, s.values())) - min(map(len, s.values())) <= 1 for s in sizes.values() if len(s) == 5)
    # The log-odds are one linear function of the base scores, in training and afterwards.
    odds = lambda r: math.log(r["score"] / (1 - r["score"]))
    inputs = lambda r: [1.0, r["ann_Prediction"], r["rf_Prediction"], r["svm_Prediction"]]
    weights = np.linalg.lstsq(np.array([inputs(r) for r in trained]), np.array([odds(r) for r in trained]), rcond=None)[0]
    assert max(abs(odds(r) - np.dot(inputs(r), weights)) for r in [*trained, *new] if 0 < r["score"] < 1) < 1e-3
    assert all(r["prediction"] == int(r["score"] > 0.9) for r in new)
    again = score_new_days(spark, small_dir).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, new))
