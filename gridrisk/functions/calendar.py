"""Calendar columns derived from dates and day numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_from_day_number(year, day_number) -> Column:
    """Date of a 1-based day number within a year (1 January is day 1; leap years count)."""
    y = F.col(year) if isinstance(year, str) else year
    n = F.col(day_number) if isinstance(day_number, str) else day_number
    return F.date_add(F.make_date(y, F.lit(1), F.lit(1)), n - 1)


def calendar_columns(date_col: str = "date") -> dict[str, Column]:
    """Day of year (1-366), month, year, English month abbreviation and yyyymmdd text."""
    d = F.col(date_col)
    return {
        "day_of_the_year": F.dayofyear(d),
        "month": F.month(d),
        "year": F.year(d),
        "month_name": F.date_format(d, "MMM"),
        "yyyymmdd": F.date_format(d, "yyyyMMdd"),
    }


def season_position_key(date_col: str = "date") -> Column:
    """Integer that orders dates by month, then year: all Aprils by year, then all Mays."""
    d = F.col(date_col)
    return F.month(d) * 10000 + F.year(d)
