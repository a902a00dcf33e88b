"""Small hand-built inputs with known answers."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridrisk.functions.calendar import date_from_day_number
from gridrisk.functions.geo import haversine_km, wrap_360
from gridrisk.functions.text import clean_fuel_type, strip_ws, truncate_code
from gridrisk.operators import evaluate as ev
from gridrisk.operators import profile
from gridrisk.operators.grid import snap_to_grid
from gridrisk.operators.neighbours import exclude_near
from gridrisk.operators.panel import add_history
from gridrisk.operators.sampling import case_control_sample, draw_negatives
from gridrisk.plans.ingest import INDEX_FILE_PATTERN


def one(df, col):
    return df.first()[col]


def test_haversine_known_distances(spark):
    df = spark.createDataFrame([(55.0, 245.0, 55.25, 245.0), (55.0, 245.0, 55.0, 245.25)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(27.798732, abs=1e-6)
    assert got[1] == pytest.approx(15.944689, abs=1e-6)


def test_longitude_wrap_and_day_numbers(spark):
    df = spark.createDataFrame([(-115.0, 2000, 60), (10.0, 2001, 60)], "lon double, y int, n int")
    rows = df.select(wrap_360("lon").alias("w"), date_from_day_number(F.col("y"), F.col("n")).alias("d")).collect()
    assert rows[0]["w"] == 245.0
    assert rows[0]["d"] == dt.date(2000, 2, 29)
    assert rows[1]["d"] == dt.date(2001, 3, 1)


def test_codes_text_and_file_names(spark):
    df = spark.createDataFrame([(2.7, " Surface\t", "\t", "processed_24hr_max_temperature_2001.nc"),
                                (-2.7, None, " SP1 ", "BUI_2019.nc")], "c double, t string, f string, n string")
    rows = df.select(truncate_code("c").alias("c"), strip_ws("t").alias("t"), clean_fuel_type("f").alias("f"),
                     F.regexp_extract("n", INDEX_FILE_PATTERN, 1).alias("v"),
                     F.regexp_extract("n", INDEX_FILE_PATTERN, 2).alias("y")).collect()
    assert (rows[0]["c"], rows[0]["t"], rows[0]["f"], rows[0]["v"], rows[0]["y"]) == (
        2, "Surface", "Other", "24hr_max_temperature", "2001")
    assert (rows[1]["c"], rows[1]["t"], rows[1]["f"], rows[1]["v"]) == (-2, None, "SP1", "BUI")


def test_snap_prefers_great_circle_over_rounding(spark):
    df = spark.createDataFrame([(55.12497, 245.12), (None, 245.0)], "lat double, lon double")
    rows = snap_to_grid(df, "lat", "lon", "c").collect()
    c = rows[0]["c"]
    assert (c["latitude"], c["longitude"]) == (55.25, 245.0)
    assert c["distance_km"] == pytest.approx(15.852870, abs=1e-6)
    assert rows[1]["c"] is None


def test_radius_exclusion_keeps_cells_at_or_beyond_radius(spark):
    cells = [(55.0 + 0.25 * i, 245.0 + 0.25 * j) for i in range(-2, 3) for j in range(-2, 3)]
    rows = spark.createDataFrame([(dt.date(2015, 6, 1), a, b) for a, b in cells], "date date, latitude double, longitude double")
    pos = spark.createDataFrame([(dt.date(2015, 6, 1), 55.0, 245.0)], "date date, latitude double, longitude double")
    kept = {(r.latitude, r.longitude) for r in exclude_near(rows, pos, ["date"], 30.0).collect()}
    for gone in [(55.0, 245.0), (55.25, 245.0), (54.75, 245.0), (55.0, 245.25), (55.0, 244.75)]:
        assert gone not in kept
    assert (55.0, 245.5) in kept and (55.25, 245.25) in kept
    top = spark.createDataFrame([(dt.date(2015, 6, 1), 60.0, 245.0)], "date date, latitude double, longitude double")
    rows_top = spark.createDataFrame([(dt.date(2015, 6, 1), 60.0, 245.5)], "date date, latitude double, longitude double")
    assert exclude_near(rows_top, top, ["date"], 30.0).count() == 0


def test_trailing_counts_are_zero_until_n_rows(spark):
    labels = [1, 0, 1, 1, 0, 0]
    df = spark.createDataFrame([(dt.date(2015, 5, 1 + i), 55.0, 245.0, y, 1.0, 2.0) for i, y in enumerate(labels)],
                               "date date, latitude double, longitude double, fire int, "
                               "`24hr_max_temperature` double, global_noon_LST_2m_temperature double")
    out = add_history(df, counts=(3,)).orderBy("date").collect()
    assert [r["fire_count_past_3Days"] for r in out] == [0, 0, 0, 2, 2, 2]
    assert out[0]["24hr_max_temperature_1dayLag"] is None and out[1]["24hr_max_temperature_1dayLag"] == 1.0


def test_negative_quotas(spark):
    d1, d2 = dt.date(2015, 6, 1), dt.date(2015, 6, 2)
    panel = [(d1, 50.0 + i, 245.0, 1) for i in range(2)] + [(d1, 55.0 + i, 245.0, 0) for i in range(4)]
    panel += [(d2, 49.0 + 0.5 * i, 245.0, 0) for i in range(20)]
    p = spark.createDataFrame(panel, "date date, latitude double, longitude double, fire int")
    cand = p.where("fire = 0")
    drawn = draw_negatives(p, cand, seed=7)
    counts = {r["date"]: r["count"] for r in drawn.groupBy("date").count().collect()}
    assert counts == {d1: 4, d2: 15}


def test_iqr_outliers_and_histogram(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 1.0, 2.0, 3.0, 4.0, 100.0, None]], "v double")
    r = profile.iqr_outliers(df, ["v"], 1.5).first()
    assert (r["q1"], r["q3"]) == (1.25, 3.75)
    assert (r["lower_fence"], r["upper_fence"]) == (-2.5, 7.5)
    assert r["std"] == pytest.approx(36.545254, abs=1e-6)
    assert r["outliers"] == 1
    h = spark.createDataFrame([(float(x),) for x in [1, 2, 29, 30, 31]], "x double")
    bins = profile.equal_width_bins(h, "x", 29, F.lit(0.0), F.lit(30.0)).groupBy("bin").count().collect()
    assert {b["bin"]: b["count"] for b in bins} == {0: 1, 1: 1, 28: 2}


def _scores(spark):
    labels = [1, 1, 0, 1, 0, 0, 0]
    scores = [.9, .8, .8, .5, .3, .2, .1]
    return spark.createDataFrame([("m", y, s) for y, s in zip(labels, scores)], "model string, label int, score double")


def test_curves_on_tied_scores(spark):
    s = _scores(spark)
    thr = sorted((r["threshold"] for r in ev.roc_curve(s, ["model"]).collect()), reverse=True)
    assert thr == [math.inf, .9, .8, .5, .1]
    assert ev.roc_auc(s, ["model"]).first()["auc"] == pytest.approx(0.875)
    pr = ev.pr_curve(s, ["model"]).where("kind = 'auc'").first()["value"]
    assert pr == pytest.approx(0.847222, abs=1e-6)


def test_threshold_is_strict_and_zero_denominators(spark):
    df = spark.createDataFrame([("m", 0, 0.5), ("m", 1, 0.2)], "model string, label int, score double")
    pred = df.withColumn("prediction", ev.predict(F.col("score"), F.lit(0.5)))
    assert [r["prediction"] for r in pred.collect()] == [0, 0]
    m = ev.binary_metrics(pred, ["model"]).first()
    assert (m["precision"], m["recall"], m["f1"]) == (0.0, 0.0, 0.0)


def test_controls_are_drawn_without_moving_whole_rows(spark, capsys):
    days = [(dt.date(2018, 7, 1 + i % 3), 34.0 + i, -120.0, int(i == 0), float(i)) for i in range(6)]
    panel = spark.createDataFrame(days, "date date, latitude double, longitude double, fire int, measure double")
    case_control_sample(panel).explain()
    ranking = capsys.readouterr().out.split("Window [", 1)[1].split("LeftAnti")[0]
    assert "Exchange" in ranking and "measure" not in ranking
    assert {r["measure"] for r in case_control_sample(panel).collect()} == {float(i) for i in range(6)}
