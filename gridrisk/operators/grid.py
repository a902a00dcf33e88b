"""Regular latitude-longitude grids: cells, nearest-cell snapping and radius searches.

No operation here compares a point with every cell. Snapping is a column expression:
the nearest grid column is the nearest longitude, and along that column the distance
is unimodal around a computable latitude, so only a few candidate cells are measured.
Radius searches enumerate the bounded block of grid indices around each point (a
generator, not a join) and keep cells within the exact haversine distance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.functions.geo import EARTH_RADIUS_KM, haversine_km


@dataclass(frozen=True)
class GridSpec:
    """A full regular grid: rows ``lat_min + i * step``, columns ``lon_min + j * step``,
    both edges inclusive. Longitudes in [0, 360)."""

    lat_min: float = 49.0
    lat_max: float = 60.0
    lon_min: float = 240.0
    lon_max: float = 250.0
    step: float = 0.25

    @property
    def n_lat(self) -> int:
        return int(round((self.lat_max - self.lat_min) / self.step)) + 1

    @property
    def n_lon(self) -> int:
        return int(round((self.lon_max - self.lon_min) / self.step)) + 1

    @property
    def lon_centre(self) -> float:
        return (self.lon_min + self.lon_max) / 2.0


# The core box of the wildfire panel: latitude 49..60, longitude 240..250, 0.25 degree.
CORE_BOX = GridSpec()


def grid_cells(spark: SparkSession, grid: GridSpec = CORE_BOX) -> DataFrame:
    """All cells of the grid, latitude-major from the north, with ``cell_id``."""
    n = grid.n_lat * grid.n_lon
    r = spark.range(n)
    i = F.floor(F.col("id") / grid.n_lon)
    j = F.col("id") % grid.n_lon
    return r.select(
        F.col("id").alias("cell_id"),
        (F.lit(grid.lat_max) - i * grid.step).cast("double").alias("latitude"),
        (F.lit(grid.lon_min) + j * grid.step).cast("double").alias("longitude"),
    )


def in_box(lat, lon, grid: GridSpec = CORE_BOX, pad: float = 0.0) -> Column:
    """Latitude and longitude (0..360) inside the grid's box, edges inclusive."""
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    return la.between(grid.lat_min - pad, grid.lat_max + pad) & lo.between(grid.lon_min - pad, grid.lon_max + pad)


def _clamp(x: Column, lo: int, hi: int) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def _folded(lat: Column, lon: Column, grid: GridSpec) -> tuple[Column, Column]:
    """The same point on the sphere with latitude in [-90, 90] and longitude unwrapped
    to within 180 degrees of the grid's central longitude.

    Dirty records can carry latitudes beyond +-90 (swapped coordinates); the haversine
    formula treats them as points past the pole, so they are folded back first.
    """
    phi = F.pmod(lat + 180.0, F.lit(360.0)) - 180.0
    over = phi > 90.0
    under = phi < -90.0
    phi_f = F.when(over, 180.0 - phi).when(under, -180.0 - phi).otherwise(phi)
    lam = F.when(over | under, lon + 180.0).otherwise(lon)
    c = grid.lon_centre
    lam_u = F.lit(c) + (F.pmod(lam - c + 180.0, F.lit(360.0)) - 180.0)
    return phi_f, lam_u


def _with_folded(df: DataFrame, lat: Column, lon: Column, grid: GridSpec) -> DataFrame:
    d = df.withColumns({"_g_lat": lat, "_g_lon": lon})
    phi_f, lam_u = _folded(F.col("_g_lat"), F.col("_g_lon"), grid)
    return d.withColumns({"_g_phi": phi_f, "_g_lam": lam_u})


def snap_to_grid(df: DataFrame, lat, lon, name: str = "cell", grid: GridSpec = CORE_BOX,
                 radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Add ``name``: struct (latitude, longitude, distance_km) of the nearest grid cell.

    Ties go to the northmost, then the westmost cell. Null latitude or longitude gives
    null. The nearest column is the nearest longitude (west on a tie). Along a column
    the distance falls and rises around ``atan2(sin phi, cos phi cos dlambda)``; the two
    rows around it and the two end rows are measured and the closest is kept. The
    steps are separate projections so each intermediate is computed once per row.
    """
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    d = _with_folded(df, la, lo, grid)
    j = _clamp(F.ceil((F.col("_g_lam") - grid.lon_min) / grid.step - 0.5), 0, grid.n_lon - 1)
    d = d.withColumn("_g_lonc", (F.lit(grid.lon_min) + j * grid.step).cast("double"))
    dl = F.radians(F.col("_g_lam") - F.col("_g_lonc"))
    phi_star = F.degrees(F.atan2(F.sin(F.radians("_g_phi")), F.cos(F.radians("_g_phi")) * F.cos(dl)))
    d = d.withColumn("_g_ilo", _clamp(F.floor((phi_star - grid.lat_min) / grid.step), 0, grid.n_lat - 1))
    rows = [F.col("_g_ilo"), _clamp(F.col("_g_ilo") + 1, 0, grid.n_lat - 1), F.lit(0), F.lit(grid.n_lat - 1)]
    d = d.withColumns({f"_g_r{k}": (F.lit(grid.lat_min) + i * grid.step).cast("double") for k, i in enumerate(rows)})
    cands = []
    for k in range(len(rows)):
        cl = F.col(f"_g_r{k}")
        dist = haversine_km(F.col("_g_lat"), F.col("_g_lon"), cl, F.col("_g_lonc"), radius_km)
        cands.append(F.struct(dist.alias("d"), (-cl).alias("k"), cl.alias("latitude"),
                              F.col("_g_lonc").alias("longitude")))
    d = d.withColumn("_g_best", F.least(*cands))
    cell = F.when(F.col("_g_lat").isNull() | F.col("_g_lon").isNull(), F.lit(None)).otherwise(
        F.struct(F.col("_g_best.latitude").alias("latitude"), F.col("_g_best.longitude").alias("longitude"),
                 F.col("_g_best.d").alias("distance_km")))
    d = d.withColumn(name, cell)
    return d.drop(*[c for c in d.columns if c.startswith("_g_")])


def with_cells_within(df: DataFrame, lat, lon, radius_km: float, name: str = "near",
                      grid: GridSpec = CORE_BOX, inclusive: bool = True,
                      earth_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Add ``name``: array of structs (latitude, longitude, distance_km) of the grid
    cells within ``radius_km`` of a point (``<=`` when inclusive, else ``<``).

    Only the block of grid indices that can hold such cells is enumerated: the
    latitude band of the radius and the longitude half-width
    ``asin(sin(r / R) / cos(phi))`` (all columns near a pole), widened by one index on
    each side; the exact distance then decides.
    """
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    d = _with_folded(df, la, lo, grid)
    ang = radius_km / earth_km
    dlat = math.degrees(ang)
    phi_f, lam_u = F.col("_g_phi"), F.col("_g_lam")
    cosp = F.cos(F.radians(phi_f))
    near_pole = (cosp <= math.sin(ang)) | (F.abs(phi_f) + dlat >= 90.0)
    d = d.withColumn("_g_dlon", F.when(near_pole, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.lit(math.sin(ang)) / cosp))))
    dlon = F.col("_g_dlon")
    i0 = _clamp(F.floor((phi_f - dlat - grid.lat_min) / grid.step) - 1, 0, grid.n_lat - 1)
    i1 = _clamp(F.ceil((phi_f + dlat - grid.lat_min) / grid.step) + 1, 0, grid.n_lat - 1)
    j0 = _clamp(F.floor((lam_u - dlon - grid.lon_min) / grid.step) - 1, 0, grid.n_lon - 1)
    j1 = _clamp(F.ceil((lam_u + dlon - grid.lon_min) / grid.step) + 1, 0, grid.n_lon - 1)
    # An empty block when the point's band misses the grid entirely.
    lat_hit = (phi_f + dlat >= grid.lat_min - grid.step) & (phi_f - dlat <= grid.lat_max + grid.step)
    lon_hit = (dlon >= 180.0) | ((lam_u + dlon >= grid.lon_min - grid.step)
                                 & (lam_u - dlon <= grid.lon_max + grid.step))
    hit = F.col("_g_lat").isNotNull() & F.col("_g_lon").isNotNull() & lat_hit & lon_hit
    d = d.withColumns({
        "_g_rows": F.when(hit, F.sequence(i0, i1)).otherwise(F.array().cast("array<bigint>")),
        "_g_cols": F.sequence(j0, j1),
    })
    block = F.flatten(F.transform("_g_rows", lambda i: F.transform("_g_cols", lambda j: F.struct(
        (F.lit(grid.lat_min) + i * grid.step).cast("double").alias("latitude"),
        (F.lit(grid.lon_min) + j * grid.step).cast("double").alias("longitude")))))
    d = d.withColumn("_g_block", block)
    with_d = F.transform("_g_block", lambda c: F.struct(
        c["latitude"].alias("latitude"), c["longitude"].alias("longitude"),
        haversine_km(F.col("_g_lat"), F.col("_g_lon"), c["latitude"], c["longitude"], earth_km)
        .alias("distance_km")))
    keep = (lambda c: c["distance_km"] <= radius_km) if inclusive else (lambda c: c["distance_km"] < radius_km)
    d = d.withColumn(name, F.filter(with_d, keep))
    return d.drop(*[c for c in d.columns if c.startswith("_g_")])


def unit_vector(lat, lon) -> list[Column]:
    """x, y, z of the point on the unit sphere."""
    la = F.radians(F.col(lat) if isinstance(lat, str) else lat)
    lo = F.radians(F.col(lon) if isinstance(lon, str) else lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]
