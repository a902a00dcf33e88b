"""A stored panel that grows as new seasons, late readings and new fire reports arrive.

Deliveries are merged into stored daily tables. Only panel rows that they can touch are built
again: the years with new or changed rows, and all years of cells that had no report or no
reading before. History features follow for the changed rows and those after them whose
look-back reaches a changed row. Years without a changed row are not written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridrisk.operators.panel import CELL, DAY_KEY, TRAILING_COUNTS, add_history, build_panel, events_per_cell_day
from gridrisk.plans.fires import active_cells_of, distinct_reports, snapped_reports
from gridrisk.plans.ingest import daily_index, daily_readings, merge_daily
from gridrisk.plans.panel import COUNT_COLUMNS, HISTORY_COLUMNS, PANEL_COLUMNS
from gridrisk.sources.store import ensure_checkpoint_dir
from gridrisk.sources.tables import INDEX_VARIABLES, PANEL_MEASURES, WEATHER_MEASURES
from gridrisk.sources.year_tables import YearTables, years_of

LOOK_BACK = max(TRAILING_COUNTS)
_TYPES = {"date": "date", "fire": "int", **{c: "bigint" for c in COUNT_COLUMNS}}
HISTORY_SCHEMA = ", ".join(f"`{c}` {_TYPES.get(c, 'double')}" for c in HISTORY_COLUMNS)


def _agreed(new: Column, old: Column) -> Column:
    """The value that either side has; two different ones stop the job."""
    return F.when(new != old, F.raise_error(F.concat(F.lit("a stored index value was delivered again as "), new.cast("string"))).cast("double")).otherwise(F.coalesce(new, old))


def _changes(store: YearTables, table: str, new: DataFrame, merge: Callable[[Column, Column], Column]) -> DataFrame:
    """Rows of ``new`` that are not stored or change what is, merged with the stored row."""
    values = [c for c in new.columns if c not in DAY_KEY]
    old = store.read(table, new.schema, years_of(new)).select(*DAY_KEY, F.struct(*values).alias("_old"))
    merged = new.join(old, DAY_KEY, "left").select(*DAY_KEY, *(merge(F.col(c), F.col("_old")[c]).alias(c) for c in values), "_old")
    return merged.where(F.col("_old").isNull() | ~F.struct(*values).eqNullSafe(F.col("_old"))).drop("_old").checkpoint()


def _touched_history(panel: DataFrame, changed: DataFrame) -> DataFrame:
    """History features of the changed panel rows and of the LOOK_BACK rows after each.

    Of every cell with changes, only the years are read that hold the LOOK_BACK rows before its
    first change.
    """
    first = changed.groupBy(*CELL).agg(F.min("date").alias("_first"))
    earlier = panel.select(*DAY_KEY).join(first, CELL).where("date < _first").groupBy(*CELL, F.year("date").alias("_year")).count()
    backwards = Window.partitionBy(*CELL).orderBy(F.desc("_year"))
    enough = earlier.withColumn("_rows", F.sum("count").over(backwards)).where(F.col("_rows") >= LOOK_BACK).groupBy(*CELL).agg(F.max("_year").alias("_from"))
    reach = first.join(enough, CELL, "left").select(*CELL, F.coalesce("_from", F.lit(0)).alias("_from")).checkpoint()
    since = reach.agg(F.min("_from")).first()[0] or 0
    rows = panel.where(F.year("date") >= since).join(reach, CELL).where(F.year("date") >= F.col("_from"))
    marked = rows.join(changed.select(*DAY_KEY, F.lit(1).alias("_changed")), DAY_KEY, "left")
    near = Window.partitionBy(*CELL).orderBy("date").rowsBetween(-LOOK_BACK, 0)
    return add_history(marked.withColumn("_near", F.max("_changed").over(near))).where("_near = 1").select(*HISTORY_COLUMNS).checkpoint()


def extend_panel(spark: SparkSession, folder: str, readings: DataFrame, index_rows: DataFrame, reports: DataFrame) -> DataFrame:
    """Add deliveries to the panel stored in ``folder`` and return its modelling rows.

    ``readings`` has hourly weather, ``index_rows`` index values with variable and date, and
    ``reports`` fire reports, as :mod:`gridrisk.plans.ingest` and :mod:`gridrisk.plans.fires` read
    them; each may be empty. The result equals a panel built from all deliveries at once, in
    whatever order they came. Rows delivered before change nothing. An index value that
    contradicts the stored one stops the job and leaves the stored panel as it was.
    """
    ensure_checkpoint_dir(spark)
    store = YearTables(spark, folder)
    everything = lambda table, rows: store.read(table, rows.schema)

    weather = daily_readings(readings).checkpoint()
    old_cells = everything("readings", weather).select(*CELL).distinct()
    weather = _changes(store, "readings", weather, F.greatest)
    index = _changes(store, "index", daily_index(index_rows).where("date is not null").checkpoint(), _agreed)
    # A report's key is its number; its day only says in which year it is kept.
    dated = distinct_reports(reports).withColumnRenamed("date", "reported").withColumn("date", F.to_date("reported"))
    known = everything("reports", dated)
    fresh = dated.join(known.select("fire_number"), "fire_number", "left_anti").select(*dated.columns).checkpoint()
    snapped = lambda rows: snapped_reports(rows.drop("date").withColumnRenamed("reported", "date"))
    old_active = active_cells_of(snapped(known)).select(*CELL)
    new_events = snapped(fresh).where("cell_latitude is not null").select(F.col("day").alias("date"))

    years = sorted({*years_of(weather), *years_of(index), *years_of(new_events)})
    store.put("readings", weather, weather, DAY_KEY)
    store.put("index", index, index, DAY_KEY)
    store.put("reports", fresh, fresh, ["fire_number"])
    if years:
        daily, located = everything("readings", weather), snapped(everything("reports", dated)).checkpoint()
        active = active_cells_of(located).select(*CELL)
        new_cells = active.join(old_active, CELL, "left_anti").union(weather.select(*CELL).distinct().join(old_cells, CELL, "left_anti")).distinct().checkpoint()

        def in_reach(rows: DataFrame) -> DataFrame:
            new = new_cells.withColumn("_new", F.lit(True))
            return rows.join(new, CELL, "left").where(F.year("date").isin(years) | F.col("_new")).drop("_new")

        # Every cell has a row on every day with any reading, as in the daily grid.
        calendar = lambda rows: rows.select(F.collect_set("date")).scalar()
        cells = daily.select(*CELL).distinct().join(active, CELL, "left_semi").join(new_cells.withColumn("_new", F.lit(True)), CELL, "left")
        of_cell = F.when(F.col("_new"), calendar(daily)).otherwise(calendar(daily.where(F.year("date").isin(years))))
        days = cells.select(*CELL, F.explode(of_cell).alias("date"))
        grid = merge_daily(days.join(daily, DAY_KEY, "left").select(*DAY_KEY, *WEATHER_MEASURES), in_reach(everything("index", index)).select(*DAY_KEY, *INDEX_VARIABLES))
        rows = build_panel(grid, in_reach(events_per_cell_day(located)), active, PANEL_MEASURES).select(*PANEL_COLUMNS).checkpoint()
        changed = _changes(store, "panel", rows, lambda new, old: new)
        store.put("panel", changed, changed, DAY_KEY)

        touched = _touched_history(everything("panel", changed), changed)
        new_rows = _changes(store, "history", touched.dropna(how="any"), lambda new, old: new)
        incomplete = touched.where(F.greatest(*(F.col(c).isNull() for c in HISTORY_COLUMNS))).select(*DAY_KEY)
        gone = store.read("history", HISTORY_SCHEMA, years_of(incomplete)).join(incomplete, DAY_KEY, "left_semi")
        store.put("history", new_rows, new_rows.select(*DAY_KEY).union(gone.select(*DAY_KEY)), DAY_KEY)
    store.switch()
    return store.read("history", HISTORY_SCHEMA)
