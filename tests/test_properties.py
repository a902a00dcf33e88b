"""Properties of the distributed operators on generated rows."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridrisk.operators.neighbours import nearest_distance, nearest_k
from gridrisk.operators.profile import exact_quantiles
from gridrisk.operators.ranking import global_rank, hash_rank, date_bucket


def _rows(spark, n=400, seed=3):
    rnd = random.Random(seed)
    data = [(dt.date(2015, 4, 1) + dt.timedelta(days=rnd.randint(0, 60)), 49 + 0.25 * rnd.randint(0, 44),
             240 + 0.25 * rnd.randint(0, 40), 1 if rnd.random() < 0.1 else 0) for _ in range(n)]
    return spark.createDataFrame(data, "date date, latitude double, longitude double, fire int").dropDuplicates(
        ["date", "latitude", "longitude"])


def test_hash_rank_ignores_partitioning(spark):
    df = _rows(spark)
    keys = ["date", "latitude", "longitude"]
    a = {tuple(r[:3]): r["rank"] for r in hash_rank(df.repartition(1), 42, keys, ["fire"]).collect()}
    b = {tuple(r[:3]): r["rank"] for r in hash_rank(df.repartition(7, "latitude"), 42, keys, ["fire"]).collect()}
    assert a == b
    per_class = {}
    for r in hash_rank(df, 42, keys, ["fire"]).collect():
        per_class.setdefault(r["fire"], []).append(r["rank"])
    for ranks in per_class.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
    c = {tuple(r[:3]): r["rank"] for r in hash_rank(df, 43, keys, ["fire"]).collect()}
    assert c != a


def test_date_rank_matches_sorting(spark):
    df = _rows(spark)
    got = [tuple(r[:3]) for r in global_rank(df, ["date", "latitude", "longitude"], date_bucket("date"))
           .orderBy("rank").collect()]
    assert got == sorted(got)


def _hav(a, b, c, d, r=6371.0):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    x = min(max(x, 0.0), 1.0)
    return 2 * r * math.atan2(math.sqrt(x), math.sqrt(1 - x))


def test_nearest_k_matches_brute_force(spark):
    rnd = random.Random(5)
    days = [dt.date(2017, 6, d) for d in (1, 2, 3, 4)]
    pts = [(days[0], 49 + 0.25 * rnd.randrange(45), 240 + 0.25 * rnd.randrange(41)) for _ in range(60)]
    pts += [(days[1], rnd.uniform(-70, 80), rnd.uniform(0, 360)) for _ in range(25)]
    # Exact ties: four cells around a centre at equal east-west distances.
    pts += [(days[2], 55.0, 245.0), (days[2], 55.0, 245.25), (days[2], 55.0, 244.75), (days[2], 55.0, 245.5),
            (days[2], 55.0, 244.5)]
    pts += [(days[3], 50.0, 241.0)]  # a lone point has no neighbour
    pts += pts[:5]  # repeated rows
    rows = pts + [(days[0], None, 242.0), (None, 50.0, 242.0)]
    df = spark.createDataFrame(rows, "date date, latitude double, longitude double")
    k = 4
    got = {}
    for r in nearest_k(df, df, ["date"], k, start_km=30.0).collect():
        got.setdefault((r["date"], r["latitude"], r["longitude"]), []).append(
            (r["rank"], r["neighbour_latitude"], r["neighbour_longitude"], r["distance_km"]))
    distinct = sorted(set(pts), key=repr)
    want = {}
    for d, la, lo in distinct:
        others = sorted((_hav(la, lo, a, b), a, b) for dd, a, b in distinct if dd == d and (a, b) != (la, lo))
        if others:
            want[(d, la, lo)] = [(i + 1, a, b, x) for i, (x, a, b) in enumerate(others[:k])]
    assert set(got) == set(want)
    for q, nb in want.items():
        g = sorted(got[q])
        assert [x[:3] for x in g] == [x[:3] for x in nb], q
        assert all(abs(a[3] - b[3]) < 1e-6 for a, b in zip(g, nb))


def test_nearest_distance_matches_brute_force(spark):
    rnd = random.Random(11)
    days = [dt.date(2016, 5, d) for d in (1, 2, 3)]
    targets = [(days[0], rnd.uniform(49, 60), rnd.uniform(240, 250)) for _ in range(3)]
    targets += [(days[1], rnd.uniform(-60, 80), rnd.uniform(0, 360)) for _ in range(5)]
    queries = [(d, rnd.uniform(40, 70), rnd.uniform(200, 290)) for d in days for _ in range(40)]
    q = spark.createDataFrame(queries, "date date, latitude double, longitude double")
    t = spark.createDataFrame(targets, "date date, latitude double, longitude double")
    got = {tuple(r[:3]): r["nearest_km"] for r in nearest_distance(q, t, ["date"], ["date", "latitude", "longitude"])
           .collect()}
    for d, la, lo in queries:
        cands = [_hav(la, lo, a, b) for dd, a, b in targets if dd == d]
        want = min(cands) if cands else None
        v = got[(d, la, lo)]
        if want is None:
            assert v is None
        else:
            assert abs(v - want) < 1e-6


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    rnd = random.Random(3)
    rows = []
    for _ in range(400):
        rows.append(("mixed", rnd.choice([0.0, 0.0, 0.0, rnd.gauss(5, 2), rnd.gauss(-3, 1), rnd.uniform(0, 1e-9)])))
    rows += [("mixed", 1e12), ("mixed", -1e9), ("mixed", None)]
    rows += [("geometric", 2.0 ** -k) for k in range(300)]
    rows += [("constant", 7.5)] * 50 + [("single", 3.25), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    want = {}
    for name in {r[0] for r in rows}:
        xs = [x for gg, x in rows if gg == name and x is not None]
        if xs:
            want[name] = list(np.percentile(np.array(xs), [100 * p for p in probs]))
    # Tiny settings force several narrowing rounds; the coarse sketch forces failed checks.
    for grid, accuracy, small in [(8, 1000, 20), (40, 10, 10), (1000, 100_000, 10_000)]:
        got = {r["g"]: r["_q"] for r in exact_quantiles(df, ["g"], "x", probs, grid, accuracy, small).collect()}
        assert set(got) == set(want)
        for name, qs in want.items():
            for a, b in zip(got[name], qs):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (name, grid, got[name], qs)
    ungrouped = exact_quantiles(df.where(F.col("g") == "mixed"), [], "x", probs, 8, 1000, 20).collect()
    assert len(ungrouped) == 1
    assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(ungrouped[0]["_q"], want["mixed"]))


def test_same_day_pairs_salted_per_day_matches_brute_force(spark):
    from gridrisk.functions.geo import EARTH_RADIUS_MEAN_KM
    from gridrisk.plans.fires import same_day_pairs

    rnd = random.Random(11)
    rows = []
    # One busy day holding most reports, a few quiet days, repeated reports, a report
    # without coordinates and two reports at the same point (distance 0).
    for i in range(120):
        day = dt.datetime(2016, 5, 1, 13) if i < 90 else dt.datetime(2016, 5, 2 + i % 4, 9)
        rows.append((f"F{i}", day, 49 + rnd.random() * 10, -120 + rnd.random() * 10))
    rows += [rows[0], rows[5], ("N1", dt.datetime(2016, 5, 1, 8), None, -118.0),
             ("Z1", dt.datetime(2016, 5, 3, 8), 50.0, -118.0), ("Z2", dt.datetime(2016, 5, 3, 9), 50.0, -118.0)]
    df = spark.createDataFrame(rows, "fire_number string, date timestamp, latitude double, longitude double")

    kept = {r[0]: r for r in rows if r[2] is not None}
    want = {}
    for a in kept.values():
        for b in kept.values():
            if a[0] != b[0] and a[1].date() == b[1].date():
                p1, p2 = math.radians(a[2]), math.radians(b[2])
                h = (math.sin((p2 - p1) / 2) ** 2
                     + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2)
                d = 2 * EARTH_RADIUS_MEAN_KM * math.asin(math.sqrt(h))
                if d > 0:
                    want[(a[0], b[0])] = d
    for block in (4, 4096):
        got = {(r["fire_a"], r["fire_b"]): r["distance_km"] for r in same_day_pairs(df, block_rows=block).collect()}
        assert got.keys() == want.keys()
        assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_spread_for_fitting_keeps_rows_and_sizes_partitions(spark):
    from gridrisk.operators.models import spread_for_fitting

    rows = [(i % 97, float(i)) for i in range(5000)] + [(1, 1.0)] * 7
    df = spark.createDataFrame(rows, "k int, v double").coalesce(1)
    cores = spark.sparkContext.defaultParallelism
    for floor, want in ((2000, min(cores, 3)), (100_000, 1), (1, cores)):
        out = spread_for_fitting(df, min_rows_per_task=floor)
        assert out.rdd.getNumPartitions() == want
        assert sorted(tuple(r) for r in out.collect()) == sorted(rows)
    empty = spread_for_fitting(df.limit(0))
    assert empty.rdd.getNumPartitions() == 1 and empty.count() == 0


def test_column_profile_matches_numpy(spark):
    from gridrisk.operators.profile import column_profile

    r = np.random.default_rng(2)
    n = 3000
    x = {"crowded": r.random(n) ** 9, "few": r.integers(0, 3, n).astype(float), "same": np.full(n, 2.0), "sparse": np.where(r.random(n) < 0.9, np.nan, r.random(n))}
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in zip(*x.values())]
    df = spark.createDataFrame([(*row, None) for row in rows], "crowded double, few double, same double, sparse double, none double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    for margin, small in ((0.01, 100), (0.2, 10), (0.001, 20_000)):
        found = column_profile(df, df.columns, probs, {"high": F.max}, margin, small)
        assert found["none"] == ({"high": None}, None)
        for c, values in x.items():
            assert found[c][0]["high"] == np.nanmax(values)
            assert np.allclose(found[c][1], np.nanquantile(values, probs), rtol=1e-12)


def test_crowded_scores_spread_over_ranges(spark):
    from gridrisk.operators.evaluate import roc_auc
    from gridrisk.operators.ranking import ranges

    r = np.random.default_rng(6)
    rows = [("rare", int(s > 2e-6 * r.random()), float(s)) for s in r.random(4000) * 1e-6] + [("other", 1, 0.9), ("other", 0, 0.1)]
    df = spark.createDataFrame(rows, "model string, label int, score double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [x["count"] for x in ranges(df, ["model", F.col("score").desc()]).groupBy("range").count().collect()]
        found = {x["model"]: x["auc"] for x in roc_auc(df, ["model"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 2 and max(sizes) < len(rows) / 2
    up, down = ([s for m, label, s in rows if m == "rare" and label == k] for k in (1, 0))
    wins = (np.subtract.outer(up, down) > 0).mean()
    assert found == {"rare": pytest.approx(wins), "other": 1.0}
