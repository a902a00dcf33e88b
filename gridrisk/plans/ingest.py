"""Ingest jobs: hourly surface readings and fire-weather index files to daily grids.

The daily tables are written partitioned by year under the shared workspace (or a
given folder) and read back, so later jobs start from stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.functions.calendar import date_from_day_number
from gridrisk.functions.text import truncate_code
from gridrisk.operators import profile
from gridrisk.operators.grid import CORE_BOX, GridSpec, in_box
from gridrisk.sources.store import stored_table
from gridrisk.sources.tables import (
    INDEX_VARIABLES,
    WEATHER_MEASURES,
    index_long,
    weather_hourly,
)

CELL = ["latitude", "longitude"]
DAY_KEY = ["date", "latitude", "longitude"]
# Variable and year of an index file: '[processed_]{variable}_{year}.nc'.
INDEX_FILE_PATTERN = r"^(?:processed_)?(.+)_([0-9]{4})\.nc$"


def daily_readings(readings: DataFrame, grid: GridSpec = CORE_BOX) -> DataFrame:
    """Daily maximum of each measure per box cell over all levels and hours, for the
    cell-days that have readings.

    A single aggregation with map-side partial maxima, so a cell delivered many times
    over (at every level, by every feed) is collapsed before the shuffle.
    """
    box = readings.where(in_box("latitude", "longitude", grid))
    return box.groupBy(F.to_date("time").alias("date"), *CELL).agg(*[F.max(m).alias(m) for m in WEATHER_MEASURES])


def daily_max(readings: DataFrame, grid: GridSpec = CORE_BOX) -> DataFrame:
    """:func:`daily_readings` on every box cell and every day with a box reading; a
    cell-day without readings holds nulls."""
    return fill_calendar(daily_readings(readings, grid), WEATHER_MEASURES)


def fill_calendar(daily: DataFrame, measures: list[str]) -> DataFrame:
    """Every cell of ``daily`` on every day of ``daily``, its values where present.

    The calendar (days with any row) is a bounded list, passed as a scalar subquery
    and exploded per distinct cell; the values are then joined onto that grid by
    cell-day. ``daily`` is read three times, so it should be a stored table."""
    calendar = daily.select(F.array_sort(F.collect_set("date"))).scalar()
    full = daily.select(*CELL).distinct().select(*CELL, F.explode(calendar).alias("date"))
    return full.join(daily, on=DAY_KEY, how="left").select(*DAY_KEY, *measures)


def ingest_weather_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly readings cropped to the core box and reduced to daily maxima per cell.

    Written partitioned by year; a rerun skips years already written.
    """
    def readings() -> DataFrame:
        return daily_readings(weather_hourly(spark, data_dir)).withColumn("year", F.year("date"))

    def build() -> DataFrame:
        # The calendar, the cell list and the fill all read the daily maxima; storing them
        # first means the hourly readings are scanned once.
        sparse = stored_table(spark, "weather_daily_readings", data_dir, out_dir, readings, "year", incremental=True)
        return fill_calendar(sparse.select(*DAY_KEY, *WEATHER_MEASURES), WEATHER_MEASURES).withColumn(
            "year", F.year("date"))

    t = stored_table(spark, "weather_daily", data_dir, out_dir, build, "year", incremental=True)
    return t.select(*DAY_KEY, *WEATHER_MEASURES)


def max_over_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hour and cell with each measure's maximum over pressure levels."""
    w = weather_hourly(spark, data_dir)
    return w.groupBy("time", *CELL).agg(*[F.max(m).alias(m) for m in WEATHER_MEASURES])


def parsed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long index rows with variable, year and date parsed from the file name."""
    return with_file_parts(index_long(spark, data_dir)).withColumn("date", date_from_day_number(F.col("year"), F.col("day_number")))


def with_file_parts(files: DataFrame) -> DataFrame:
    """Add the variable and the year that ``file_name`` names."""
    return files.withColumns({
        "variable": F.regexp_extract("file_name", INDEX_FILE_PATTERN, 1),
        "year": F.regexp_extract("file_name", INDEX_FILE_PATTERN, 2).cast("int"),
    })


def daily_index(index_rows: DataFrame, grid: GridSpec = CORE_BOX,
                variables: list[str] = INDEX_VARIABLES) -> DataFrame:
    """Wide daily table: one row per (date, cell) of the box, a column per variable.

    Identical repeats collapse; two different values for one key and variable stop
    the job. One aggregation computes both the value and the conflict check.
    """
    rows = index_rows.where(in_box("latitude", "longitude", grid) & F.col("variable").isin(variables))
    aggs = []
    for v in variables:
        val = F.when(F.col("variable") == v, F.col("value"))
        aggs += [F.max(val).alias(f"_hi_{v}"), F.min(val).alias(f"_lo_{v}")]
    wide = rows.groupBy(*DAY_KEY).agg(*aggs)
    checked = {
        v: F.when(F.col(f"_hi_{v}") != F.col(f"_lo_{v}"),
                  F.raise_error(F.concat(F.lit(f"conflicting values of {v} on "), F.col("date").cast("string"),
                                         F.lit(" at "), F.col("latitude").cast("string"), F.lit(", "),
                                         F.col("longitude").cast("string")))
                  .cast("double")).otherwise(F.col(f"_hi_{v}"))
        for v in variables
    }
    return wide.select(*DAY_KEY, *[checked[v].alias(v) for v in variables])


def ingest_index_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both index file dialects as one wide daily table per box cell, partitioned by year."""
    def build() -> DataFrame:
        return daily_index(parsed_index(spark, data_dir)).withColumn("year", F.year("date"))

    t = stored_table(spark, "index_daily", data_dir, out_dir, build, "year", incremental=True)
    return t.select(*DAY_KEY, *INDEX_VARIABLES)


def index_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source file behind the index tables with its variable, year, dialect and counts.

    Names are parsed once per file, after counting: text among the aggregates would make
    Spark sort all rows instead of counting them in hash tables."""
    counted = index_long(spark, data_dir).groupBy("file_name", "dialect").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_nan"),
        F.count_distinct("day_number").alias("n_days"),
        F.count_distinct("latitude", "longitude").alias("n_cells"),
    )
    return with_file_parts(counted).select("file_name", "dialect", "variable", "year", "n_rows", "n_nan", "n_days", "n_cells")


def merge_daily(weather_daily: DataFrame, index_daily: DataFrame) -> DataFrame:
    """Full outer alignment of the two daily tables on (date, latitude, longitude)."""
    return weather_daily.join(index_daily, on=DAY_KEY, how="full").select(*DAY_KEY, *WEATHER_MEASURES,
                                                                            *INDEX_VARIABLES)


def merge_weather_and_indices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One daily grid of the seven surface measures and ten index variables per box cell."""
    return merge_daily(ingest_weather_daily(spark, data_dir, out_dir), ingest_index_daily(spark, data_dir, out_dir))


def vegetation_codes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Integer vegetation type codes (truncated toward zero) per cell and day."""
    d = ingest_weather_daily(spark, data_dir, out_dir)
    return d.select(*DAY_KEY, truncate_code("type_of_high_vegetation").alias("high_type"),
                    truncate_code("type_of_low_vegetation").alias("low_type"))


def approx_weather_quantiles(spark: SparkSession, data_dir: str,
                             percents: tuple[int, ...] = (1, 5, 25, 50, 75, 95, 99)) -> DataFrame:
    """Approximate percentiles of every hourly measure over the whole hourly table."""
    return profile.approx_quantiles(weather_hourly(spark, data_dir), WEATHER_MEASURES, percents)
