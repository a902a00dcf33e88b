"""Text cleaning, category decoding and code truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fuel type codes and their legend descriptions, as the project's fire analysis
# defines them (12 entries, 'Other' for a blank code).
FUEL_TYPE_DESCRIPTIONS = {
    "C1": "Spruce-Lichen Woodland",
    "C2": "Boreal Spruce",
    "C3": "Mature Jack or Lodgepole Pine",
    "C4": "Immature Jack or Lodgepole Pine",
    "S1": "Jack or Lodgepole Pine slash",
    "S2": "White Spruce-Balsam slash",
    "M1": "Boreal Mixedwood-Leafless",
    "M2": "Boreal Mixedwood-Green",
    "D1": "Leafless Aspen",
    "O1a": "Matted Grass",
    "O1b": "Standing Grass",
    "Other": "Other",
}

MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines); null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def clean_fuel_type(c) -> Column:
    """Stripped fuel type; empty after stripping becomes 'Other'; null stays null."""
    s = strip_ws(c)
    return F.when(s == "", F.lit("Other")).otherwise(s)


def truncate_code(c) -> Column:
    """Float category code to int, truncated toward zero (2.7 -> 2, -2.7 -> -2)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("int")


def last_nonblank_line(c) -> Column:
    """Last line of a text that is not blank, trimmed of white space; null when none."""
    col = F.col(c) if isinstance(c, str) else c
    lines = F.filter(F.split(col, r"\r?\n"), lambda l: F.trim(F.regexp_replace(l, r"\s", " ")) != "")
    return strip_ws(F.element_at(lines, -1))
