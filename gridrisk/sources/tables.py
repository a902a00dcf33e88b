"""Readers of the raw input tables.

Every reader takes the folder that holds ``{table}.parquet`` and returns a DataFrame
with NaN turned into null for its measure columns: Spark orders NaN above every
number, so ``max`` would otherwise return it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WEATHER_MEASURES = [
    "high_vegetation_cover",
    "low_vegetation_cover",
    "leaf_area_index_high_vegetation",
    "leaf_area_index_low_vegetation",
    "slope_of_sub_gridscale_orography",
    "type_of_high_vegetation",
    "type_of_low_vegetation",
]

# Fire-weather index variables, inputs first, in output column order.
INDEX_INPUT_VARIABLES = [
    "24hr_accumulated_precipitation",
    "24hr_max_temperature",
    "global_noon_LST_2m_temperature",
    "global_noon_LST_relative_humidity",
    "global_noon_LST_wind_speed",
]
INDEX_OUTPUT_VARIABLES = ["BUI", "DC", "DMC", "FFMC", "FWI"]
INDEX_VARIABLES = INDEX_INPUT_VARIABLES + INDEX_OUTPUT_VARIABLES

PANEL_MEASURES = WEATHER_MEASURES + INDEX_VARIABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def nan_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NaN by null in the given double columns."""
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in columns})


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly surface readings per (time, level, latitude, longitude), NaN as null."""
    return nan_to_null(read_table(spark, data_dir, "weather_hourly"), WEATHER_MEASURES)


def index_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both fire-weather index tables in one long form.

    Columns: file_name, dialect ('inputs' or 'outputs'), day_number, latitude,
    longitude, value (NaN as null). The two tables name their columns differently;
    ``crs`` is a grid-mapping leftover and is dropped.
    """
    inputs = read_table(spark, data_dir, "index_inputs").select(
        "file_name",
        F.lit("inputs").alias("dialect"),
        F.col("z").alias("day_number"),
        "latitude",
        "longitude",
        "value",
    )
    outputs = read_table(spark, data_dir, "index_outputs").select(
        "file_name",
        F.lit("outputs").alias("dialect"),
        F.col("Time").alias("day_number"),
        F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"),
        "value",
    )
    return nan_to_null(inputs.unionByName(outputs), ["value"])


def fire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fire reports as stored (repeats included)."""
    return read_table(spark, data_dir, "fire_records")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored classifier scores: model, latitude, longitude, date, label, score."""
    return read_table(spark, data_dir, "model_scores")


def tuning_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hyperparameter search trials, one row per (study, trial_id)."""
    return read_table(spark, data_dir, "tuning_trials")


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a panel exported as CSV with header lines, from one file or a folder of them.

    Columns without a name (row numbers) are dropped, ``latitude_ERA5`` and
    ``longitude_ERA5`` get their plain names back, ``date`` becomes a date, vegetation types
    become integers truncated toward zero, ``fire`` an integer, fire counts longs and all
    else doubles. Empty fields are null.
    """
    text = spark.read.csv(path, header=True, inferSchema=False)
    named = text.select(*[F.col(f"`{c}`").alias(c.removesuffix("_ERA5")) for c in text.columns if not re.fullmatch(r"_c\d+", c)])

    def typed(c: str) -> F.Column:
        if c == "date":
            return F.to_date(F.substring(c, 1, 10))
        if c in ("type_of_high_vegetation", "type_of_low_vegetation"):
            return F.col(c).cast("double").cast("int")
        return F.col(c).cast("int" if c == "fire" else "long" if c.startswith("fire_count_") else "double")

    return named.select(*[typed(c).alias(c) for c in named.columns])
