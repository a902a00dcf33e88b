"""Distance searches between located rows without comparing all pairs.

``exclude_near`` removes rows within a radius of a same-day target on a regular grid
by enumerating each target's bounded neighbourhood of cells and anti-joining on
exact cell keys. ``nearest_distance`` finds each query's nearest target of the same
partition with a multi-scale cube search on the unit sphere: at each scale the
targets are copied to the 27 cubes around their own, unresolved queries look in
their cube, and a query is done once its nearest hit is closer than the cube side
(nothing outside can be closer). Unresolved queries move to a cube twice the size;
each round's remainder is checkpointed. ``nearest_k`` widens the same search until a
query has k hits within the cube side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.functions.geo import EARTH_RADIUS_KM, haversine_km
from gridrisk.operators.grid import CORE_BOX, GridSpec, unit_vector, with_cells_within
from gridrisk.sources.store import ensure_checkpoint_dir

LAT, LON = "latitude", "longitude"


def exclude_near(rows: DataFrame, targets: DataFrame, part: Sequence[str], radius_km: float,
                 grid: GridSpec = CORE_BOX, earth_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Rows whose cell centre is not strictly within ``radius_km`` of a target cell of
    the same partition (a cell at exactly the radius stays)."""
    p = list(part)
    near = with_cells_within(targets.select(*p, LAT, LON), F.col(LAT), F.col(LON), radius_km, "_near", grid,
                             inclusive=False, earth_km=earth_km)
    blocked = near.select(*p, F.explode("_near").alias("_c")).select(
        *p, F.col("_c.latitude").alias(LAT), F.col("_c.longitude").alias(LON)).distinct()
    return rows.join(blocked, on=[*p, LAT, LON], how="left_anti")


def _chord(km: float, earth_km: float) -> float:
    return 2.0 * math.sin(km / (2.0 * earth_km))


def _arc(chord: float, earth_km: float) -> float:
    return 2.0 * earth_km * math.asin(min(chord / 2.0, 1.0))


def nearest_distance(queries: DataFrame, targets: DataFrame, part: Sequence[str], key: Sequence[str],
                     start_km: float = 60.0, earth_km: float = EARTH_RADIUS_KM,
                     name: str = "nearest_km") -> DataFrame:
    """``queries`` with ``name``: haversine distance to the nearest target of the same
    partition; null when the partition has no target. ``key`` identifies a query."""
    spark = queries.sparkSession
    ensure_checkpoint_dir(spark)
    p, k = list(part), list(key)
    xyz = ["_x", "_y", "_z"]
    t = targets.select(*p, F.col(LAT).alias("_tlat"), F.col(LON).alias("_tlon")).distinct()
    t = t.withColumns(dict(zip(xyz, unit_vector("_tlat", "_tlon"))))
    q = queries.select(*k, *[c for c in p if c not in k], LAT, LON).withColumns(
        dict(zip(xyz, unit_vector(LAT, LON))))
    has_target = t.select(*p).distinct()
    todo = q.join(has_target, on=p, how="left_semi")
    offsets = F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c))
                        for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    found = []
    side = _chord(start_km, earth_km)
    while True:
        last = side >= 2.0
        reach = _arc(side, earth_km)
        tb = t.select(*p, "_tlat", "_tlon", *[F.floor(F.col(c) / side).alias(f"_b{c}") for c in xyz])
        tb = tb.withColumn("_o", F.explode(offsets)).select(
            *p, "_tlat", "_tlon", *[(F.col(f"_b{c}") + F.col("_o")[i]).alias(f"_b{c}") for i, c in enumerate(xyz)])
        qb = todo.select(*k, *[c for c in p if c not in k], LAT, LON,
                         *[F.floor(F.col(c) / side).alias(f"_b{c}") for c in xyz])
        pairs = qb.join(tb, on=[*p, *[f"_b{c}" for c in xyz]], how="inner")
        best = pairs.groupBy(*k).agg(F.min(haversine_km(LAT, LON, "_tlat", "_tlon", earth_km)).alias(name))
        done = best if last else best.where(F.col(name) <= reach)
        done = done.checkpoint()
        found.append(done)
        if last:
            break
        todo = todo.join(done.select(*k), on=k, how="left_anti").checkpoint()
        if todo.isEmpty():
            break
        side *= 2.0
    answers = found[0]
    for d in found[1:]:
        answers = answers.unionByName(d)
    return queries.join(answers, on=k, how="left")


def nearest_k(queries: DataFrame, targets: DataFrame, part: Sequence[str], k: int, start_km: float = 60.0,
              earth_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """The ``k`` nearest targets of each query point within its partition.

    One row per query point (partition, latitude, longitude) and neighbour: ``rank``
    (1 = nearest; equal distances ordered by the neighbour's latitude, then longitude),
    ``neighbour_latitude``, ``neighbour_longitude`` and ``distance_km`` (haversine). A
    target at the query's own point is not its neighbour; a query gets fewer than k rows
    when its partition has fewer other targets, none when it has none.

    Cube search as in ``nearest_distance``: a query is settled at the first scale where
    its k-th hit lies within the cube side, since nothing outside the 27 cubes around it
    can be that close; the others move on to cubes twice the size. Ranking is a window
    per query over the targets of its cubes only.
    """
    spark = queries.sparkSession
    ensure_checkpoint_dir(spark)
    p = list(part)
    key = [*p, LAT, LON]
    xyz = ["_x", "_y", "_z"]
    located = F.col(LAT).isNotNull() & F.col(LON).isNotNull()
    t = targets.where(located).select(*p, F.col(LAT).alias("_tlat"), F.col(LON).alias("_tlon")).distinct()
    t = t.withColumns(dict(zip(xyz, unit_vector("_tlat", "_tlon"))))
    todo = queries.where(located).select(*key).distinct().join(t.select(*p).distinct(), on=p, how="left_semi")
    todo = todo.withColumns(dict(zip(xyz, unit_vector(LAT, LON))))
    offsets = F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c))
                        for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    by_distance = Window.partitionBy(*key).orderBy("distance_km", "_tlat", "_tlon")
    found = []
    side = _chord(start_km, earth_km)
    while True:
        last = side >= 2.0
        reach = _arc(side, earth_km)
        tb = t.select(*p, "_tlat", "_tlon", *[F.floor(F.col(c) / side).alias(f"_b{c}") for c in xyz])
        tb = tb.withColumn("_o", F.explode(offsets)).select(
            *p, "_tlat", "_tlon", *[(F.col(f"_b{c}") + F.col("_o")[i]).alias(f"_b{c}") for i, c in enumerate(xyz)])
        qb = todo.select(*key, *[F.floor(F.col(c) / side).alias(f"_b{c}") for c in xyz])
        pairs = (qb.join(tb, on=[*p, *[f"_b{c}" for c in xyz]], how="inner")
                 .where((F.col("_tlat") != F.col(LAT)) | (F.col("_tlon") != F.col(LON)))
                 .withColumn("distance_km", haversine_km(LAT, LON, "_tlat", "_tlon", earth_km)))
        ranked = pairs.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k)
        if last:
            done = ranked
        else:
            settled = ranked.where((F.col("rank") == k) & (F.col("distance_km") <= reach)).select(*key)
            done = ranked.join(settled, on=key, how="left_semi")
        done = done.select(*key, F.col("rank").cast("int").alias("rank"), F.col("_tlat").alias("neighbour_latitude"),
                           F.col("_tlon").alias("neighbour_longitude"), "distance_km").checkpoint()
        found.append(done)
        if last:
            break
        todo = todo.join(done.where(F.col("rank") == 1).select(*key), on=key, how="left_anti").checkpoint()
        if todo.isEmpty():
            break
        side *= 2.0
    answers = found[0]
    for d in found[1:]:
        answers = answers.unionByName(d)
    return answers
