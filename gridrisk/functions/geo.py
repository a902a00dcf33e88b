"""Great-circle distances and longitude conventions as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Mean earth radius used by the pair-distance analysis of fire reports.
EARTH_RADIUS_MEAN_KM = 6371.0088


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``2 R atan2(sqrt(a), sqrt(1 - a))`` with
    ``a = sin^2(dphi / 2) + cos(phi1) cos(phi2) sin^2(dlambda / 2)``, clamped to [0, 1].
    Null in, null out.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def wrap_360(lon) -> Column:
    """Longitude to [0, 360): ``pmod(lon, 360)``."""
    return F.pmod(_col(lon), F.lit(360.0))


def add_360_if_negative(lon) -> Column:
    """Longitude into [0, 360) for inputs in [-180, 180]: add 360 when negative."""
    c = _col(lon)
    return F.when(c < 0, c + 360.0).otherwise(c)


def wrap_180(lon) -> Column:
    """Longitude to [-180, 180): ``pmod(lon + 180, 360) - 180``."""
    return F.pmod(_col(lon) + 180.0, F.lit(360.0)) - 180.0
