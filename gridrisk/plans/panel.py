"""Panel jobs: the labelled cell-day panel, its history features, the distance-aware
training sample and descriptive tables of both."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.functions.calendar import calendar_columns
from gridrisk.operators import profile
from gridrisk.operators.neighbours import nearest_distance, nearest_k
from gridrisk.operators.panel import LAGGED, LAGS, TRAILING_COUNTS, add_history, add_lead, build_panel, \
    events_per_cell_day
from gridrisk.operators.sampling import case_control_sample, negative_candidate_rows
from gridrisk.plans.fires import active_cells_of, snapped_reports
from gridrisk.plans.ingest import merge_weather_and_indices
from gridrisk.sources.store import is_complete, stored_table, table_location
from gridrisk.sources.tables import PANEL_MEASURES, fire_records, read_panel_csv

DAY_KEY = ["date", "latitude", "longitude"]
COUNT_COLUMNS = [f"fire_count_past_{n}Days" for n in TRAILING_COUNTS]
LAG_COLUMNS = [f"{m}_{k}dayLag" for m in LAGGED for k in LAGS]
HISTORY_COLUMNS = [*DAY_KEY, "fire", *PANEL_MEASURES, *COUNT_COLUMNS, *LAG_COLUMNS]
PANEL_COLUMNS = [*DAY_KEY, "fire", "event_count", *PANEL_MEASURES]
HOLDOUT_START = "2019-01-01"


def _by_year(build):
    return lambda: build().withColumn("year", F.year("date"))


def build_cell_day_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per active cell and day: the daily grid fully joined with the snapped
    fire reports, labelled ``fire``, with ``event_count``. Stored partitioned by year."""
    def build() -> DataFrame:
        grid = merge_weather_and_indices(spark, data_dir, out_dir)
        snapped = snapped_reports(fire_records(spark, data_dir))
        active = active_cells_of(snapped)
        return build_panel(grid, events_per_cell_day(snapped), active, PANEL_MEASURES)

    return stored_table(spark, "panel", data_dir, out_dir, _by_year(build), "year").select(*PANEL_COLUMNS)


def history_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full modelling panel: trailing fire counts and temperature lags per cell over
    all panel rows, then complete rows only. Stored partitioned by year."""
    def build() -> DataFrame:
        panel = build_cell_day_panel(spark, data_dir, out_dir)
        return add_history(panel).drop("event_count").dropna(how="any").select(*HISTORY_COLUMNS)

    return stored_table(spark, "panel_history", data_dir, out_dir, _by_year(build), "year").select(
        *HISTORY_COLUMNS)


def panel_csv_exchange(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full panel handed over as CSV files, in the naming other tools expect (a nameless
    row-number column, ERA5 coordinates), and loaded back with repaired names and types."""
    path = table_location(spark, "panel_csv", data_dir, out_dir)
    if not is_complete(spark, path):
        named = history_features(spark, data_dir, out_dir).withColumnsRenamed(
            {"latitude": "latitude_ERA5", "longitude": "longitude_ERA5"})
        named.select(F.monotonically_increasing_id().alias(""), "*").write.mode("overwrite").csv(path, header=True)
    return read_panel_csv(spark, path).select(*HISTORY_COLUMNS)


def next_day_label(spark: SparkSession, data_dir: str, k: int = 1, out_dir: str | None = None) -> DataFrame:
    """Each panel cell-day with the label of its cell k rows later."""
    panel = build_cell_day_panel(spark, data_dir, out_dir)
    return add_lead(panel, k).select(*DAY_KEY, "fire", f"fire_{k}dayShift")


def calendar_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Day of year, month, year, month abbreviation and yyyymmdd of each panel row."""
    h = history_features(spark, data_dir, out_dir)
    return h.select(*DAY_KEY, *[c.alias(n) for n, c in calendar_columns("date").items()])


def negative_candidates(spark: SparkSession, data_dir: str, radius_km: float = 30.0,
                        out_dir: str | None = None) -> DataFrame:
    """Panel cells without fire at least ``radius_km`` from every burning cell of the day,
    with the distance to the day's nearest burning cell (null on a quiet day)."""
    h = history_features(spark, data_dir, out_dir)
    cand = negative_candidate_rows(h, radius_km).select(*DAY_KEY)
    positives = h.where(F.col("fire") == 1).select(*DAY_KEY)
    return nearest_distance(cand, positives, ["date"], DAY_KEY, start_km=2 * radius_km,
                            name="nearest_fire_km").select(*DAY_KEY, "nearest_fire_km")


def training_sample(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Every fire cell-day plus, per day, a seeded draw of about three distant controls
    per fire (15 on a day without fire). Stored as the sampled panel."""
    def build() -> DataFrame:
        return case_control_sample(history_features(spark, data_dir, out_dir), 30.0, seed)

    return stored_table(spark, f"panel_sample_seed{seed}", data_dir, out_dir, build).select(*HISTORY_COLUMNS)


def class_balance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Positive and negative cell-days and percent positive per year and in total, for
    the full and the sampled panel."""
    full = history_features(spark, data_dir, out_dir).select(F.lit("full").alias("panel"), "date", "fire")
    sampled = training_sample(spark, data_dir, out_dir=out_dir).select(F.lit("sampled").alias("panel"), "date",
                                                                         "fire")
    both = full.unionByName(sampled).withColumn("year", F.year("date"))
    agg = both.groupingSets([["panel", "year"], ["panel"]], "panel", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("fire") == 1).alias("positives"),
        F.count_if(F.col("fire") == 0).alias("negatives"))
    return agg.select("panel", "year", "rows", "positives", "negatives",
                      (F.lit(100.0) * F.col("positives") / F.col("rows")).alias("percent_positive"))


def describe_panel_columns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max of each numeric panel column."""
    h = history_features(spark, data_dir, out_dir)
    cols = [c for c in HISTORY_COLUMNS if c not in DAY_KEY]
    return profile.describe(h, cols)


def panel_iqr_outliers(spark: SparkSession, data_dir: str, k: float = 1.5, out_dir: str | None = None) -> DataFrame:
    """Interquartile fences and the number of values beyond them per panel measure."""
    h = history_features(spark, data_dir, out_dir)
    return profile.iqr_outliers(h, PANEL_MEASURES, k)


def panel_gaps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest completeness per active cell and year.

    The season of a year is the set of days the panel covers in it (any cell). Per cell:
    ``grid_days`` the days with at least one measure from the daily grid, ``missing_days``
    the season days without any (no grid row, or a fire report alone), ``complete_days``
    the days with every measure, and ``missing_{measure}`` the grid days lacking that
    measure.

    One keyed aggregation over the panel (one row per cell-day, so conditional counts
    are day counts) and one per year; the per-year table has one row per year and is
    broadcast to the cells.
    """
    p = (build_cell_day_panel(spark, data_dir, out_dir).where(F.col("date").isNotNull())
         .withColumn("year", F.year("date")))
    present = [F.col(m).isNotNull() for m in PANEL_MEASURES]
    any_grid = reduce(lambda a, b: a | b, present)
    all_grid = reduce(lambda a, b: a & b, present)
    season = p.select("year", "date").distinct().groupBy("year").agg(F.count(F.lit(1)).alias("season_days"))
    cells = p.groupBy("latitude", "longitude", "year").agg(
        F.count_if(any_grid).alias("grid_days"),
        F.count_if(all_grid).alias("complete_days"),
        *[F.count_if(any_grid & F.col(m).isNull()).alias(f"missing_{m}") for m in PANEL_MEASURES])
    return cells.join(F.broadcast(season), on="year", how="inner").select(
        "latitude", "longitude", "year", F.col("season_days").cast("long").alias("season_days"),
        F.col("grid_days").cast("long").alias("grid_days"),
        (F.col("season_days") - F.col("grid_days")).cast("long").alias("missing_days"),
        F.col("complete_days").cast("long").alias("complete_days"),
        *[F.col(f"missing_{m}").cast("long").alias(f"missing_{m}") for m in PANEL_MEASURES])


def nearest_fire_cells(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """For every fire cell-day of the panel, the ``k`` nearest other fire cells of the same
    day with their great-circle distances (rank 1 = nearest), to study how fires cluster
    and spread without forming all pairs of a day's fires."""
    fire_days = build_cell_day_panel(spark, data_dir, out_dir).where(F.col("fire") == 1).select(*DAY_KEY)
    return nearest_k(fire_days, fire_days, ["date"], k).select(
        *DAY_KEY, "rank", "neighbour_latitude", "neighbour_longitude", "distance_km")
