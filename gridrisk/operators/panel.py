"""Cell-day panels: joining daily grids with located events, and history features.

History features use one window per cell ordered by date, so they cost one shuffle
by cell and one sort; every partition holds one cell's series (bounded by the days).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL = ["latitude", "longitude"]
DAY_KEY = ["date", "latitude", "longitude"]
TRAILING_COUNTS = (3, 7, 10, 30)
LAGGED = ("24hr_max_temperature", "global_noon_LST_2m_temperature")
LAGS = (1, 2)


def events_per_cell_day(snapped: DataFrame, event_id: str = "fire_number", marker: str = "fire_type") -> DataFrame:
    """Snapped events per (date, cell): number of distinct events and the label, 1 when
    any of them has a non-null marker column."""
    return (snapped.where(F.col("cell_latitude").isNotNull())
            .groupBy(F.col("day").alias("date"), F.col("cell_latitude").alias("latitude"),
                     F.col("cell_longitude").alias("longitude"))
            .agg(F.count_distinct(event_id).alias("event_count"),
                 F.max(F.col(marker).isNotNull().cast("int")).alias("fire")))


def build_panel(daily_grid: DataFrame, events: DataFrame, active: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Daily grid restricted to active cells (semi join), fully outer-joined with the
    per-cell-day events: one row per cell-day present in either, fire and event_count
    0 where there is no event."""
    grid = daily_grid.join(active.select(*CELL), on=CELL, how="left_semi")
    joined = grid.join(events, on=DAY_KEY, how="full")
    return joined.select(*DAY_KEY, F.coalesce(F.col("fire"), F.lit(0)).cast("int").alias("fire"),
                         F.coalesce(F.col("event_count"), F.lit(0)).cast("long").alias("event_count"),
                         *measures)


def history_columns(label: str = "fire", counts: Sequence[int] = TRAILING_COUNTS,
                    lagged: Sequence[str] = LAGGED, lags: Sequence[int] = LAGS,
                    cell: Sequence[str] = CELL, order: str = "date") -> dict:
    """Trailing label counts over the n previous rows (0 until n earlier rows exist) and
    lagged values k rows back (null at the start of a series), per cell in date order."""
    w = Window.partitionBy(*cell).orderBy(order)
    rn = F.row_number().over(w)
    cols = {}
    for n in counts:
        trailing = F.sum(F.col(label)).over(w.rowsBetween(-n, -1))
        cols[f"{label}_count_past_{n}Days"] = F.when(rn > n, trailing).otherwise(F.lit(0)).cast("long")
    for m in lagged:
        for k in lags:
            cols[f"{m}_{k}dayLag"] = F.lag(F.col(m), k).over(w)
    return cols


def add_history(panel: DataFrame, **kw) -> DataFrame:
    return panel.withColumns(history_columns(**kw))


def add_lead(panel: DataFrame, k: int = 1, label: str = "fire", cell: Sequence[str] = CELL,
             order: str = "date") -> DataFrame:
    """Label k rows later in the same cell, null when there is none."""
    w = Window.partitionBy(*cell).orderBy(order)
    return panel.withColumn(f"{label}_{k}dayShift", F.lead(F.col(label), k).over(w))
