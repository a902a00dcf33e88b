"""Jobs over the fire reports: cleaning, snapping to the grid, and descriptive analysis.

Reports that share a ``fire_number`` are copies of one report; every count here
counts reports once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.functions.geo import EARTH_RADIUS_KM, EARTH_RADIUS_MEAN_KM, add_360_if_negative, haversine_km, wrap_360
from gridrisk.functions.text import FUEL_TYPE_DESCRIPTIONS, MONTH_ABBREVIATIONS, clean_fuel_type, strip_ws
from gridrisk.operators import profile
from gridrisk.operators.grid import CORE_BOX, GridSpec, snap_to_grid, with_cells_within
from gridrisk.sources.store import ensure_checkpoint_dir, stored_table
from gridrisk.sources.tables import fire_records

FIRE_COLUMNS = ["fire_number", "date", "latitude", "longitude", "general_cause", "fire_type", "fuel_type", "year"]
SEASON_YEARS = (2012, 2019)
SEASON_MONTHS = (4, 10)  # 1 April to 31 October


def distinct_reports(fires: DataFrame) -> DataFrame:
    """One row per fire_number (copies of a report are identical)."""
    return fires.dropDuplicates(["fire_number"])


def with_clean_categories(fires: DataFrame) -> DataFrame:
    """fire_type and fuel_type stripped of surrounding white space; a blank fuel type
    becomes 'Other'; null stays null."""
    return fires.withColumns({"fire_type": strip_ws("fire_type"), "fuel_type": clean_fuel_type("fuel_type")})


def validate_reports(fires: DataFrame, grid: GridSpec = CORE_BOX, pad: float = 0.125,
                     years: tuple[int, int] = SEASON_YEARS, months: tuple[int, int] = SEASON_MONTHS) -> DataFrame:
    """Exact copies collapse; categories are cleaned; each row gets ``valid`` and the
    first failing check as ``reason``: missing_coordinates, outside_box, outside_season."""
    f = with_clean_categories(fires.distinct()).withColumn("day", F.to_date("date"))
    lon360 = wrap_360("longitude")
    box = (F.col("latitude").between(grid.lat_min - pad, grid.lat_max + pad)
           & lon360.between(grid.lon_min - pad, grid.lon_max + pad))
    season = (F.year("day").between(*years) & F.month("day").between(*months))
    reason = (F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("missing_coordinates"))
              .when(~box, F.lit("outside_box"))
              .when(~season, F.lit("outside_season")))
    return f.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).select(
        "fire_number", "date", "day", "latitude", "longitude", "general_cause", "fire_type", "fuel_type", "year",
        "valid", "reason")


def clean_fire_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and normalise the fire reports.

    Writes the valid rows as the clean fire table and the others, with their reason,
    as the quarantine table; returns both together.
    """
    def checked() -> DataFrame:
        return validate_reports(fire_records(spark, data_dir))

    clean = stored_table(spark, "fires_clean", data_dir, out_dir, lambda: checked().where("valid"))
    quarantine = stored_table(spark, "fires_quarantine", data_dir, out_dir, lambda: checked().where("NOT valid"))
    return clean.unionByName(quarantine)


def snapped_reports(fires: DataFrame, grid: GridSpec = CORE_BOX, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Distinct reports with their nearest grid cell and its distance (null cell for
    null coordinates). Longitudes in -180..180 are moved to 0..360 first."""
    f = snap_to_grid(distinct_reports(fires), F.col("latitude"), add_360_if_negative("longitude"), "_c", grid,
                     radius_km)
    return f.select(
        "fire_number", F.to_date("date").alias("day"),
        F.col("_c.latitude").alias("cell_latitude"), F.col("_c.longitude").alias("cell_longitude"),
        F.col("_c.distance_km").alias("distance_km"), "fire_type", "latitude", "longitude", "general_cause", "year")


def snap_fire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct fire report with its nearest box cell by great-circle distance."""
    return snapped_reports(fire_records(spark, data_dir)).select(
        "fire_number", "day", "cell_latitude", "cell_longitude", "distance_km", "fire_type")


def active_cells_of(snapped: DataFrame) -> DataFrame:
    """Cells with at least one snapped report: count of reports, first and last day."""
    return snapped.where(F.col("cell_latitude").isNotNull()).groupBy(
        F.col("cell_latitude").alias("latitude"), F.col("cell_longitude").alias("longitude")).agg(
        F.count_distinct("fire_number").alias("n_fires"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"))


def active_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells that had a fire report at any time (all dates count)."""
    return active_cells_of(snapped_reports(fire_records(spark, data_dir)))


def fires_near_cells(spark: SparkSession, data_dir: str, radius_km: float = 30.0) -> DataFrame:
    """For each report, the box cells whose centre lies within the radius of its origin.

    Each report enumerates only the bounded block of cells its radius can reach.
    """
    f = distinct_reports(fire_records(spark, data_dir)).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    f = with_cells_within(f, F.col("latitude"), add_360_if_negative("longitude"), radius_km, "near", CORE_BOX,
                          inclusive=True)
    return f.select("fire_number", F.explode("near").alias("c")).select(
        "fire_number", F.col("c.latitude").alias("latitude"), F.col("c.longitude").alias("longitude"),
        F.col("c.distance_km").alias("distance_km"))


def fire_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and non-null counts per column, overall and per general cause."""
    f = fire_records(spark, data_dir)
    return profile.null_profile(f, FIRE_COLUMNS, F.coalesce(F.col("general_cause"), F.lit("(null)")))


def fuel_by_fire_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned fuel type by fire type, every occurring pair with its count (zeros kept)."""
    f = with_clean_categories(distinct_reports(fire_records(spark, data_dir)))
    return profile.crosstab_full(f, "fuel_type", "fire_type")


def fire_type_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per year and cleaned fire type, zeros kept."""
    f = with_clean_categories(distinct_reports(fire_records(spark, data_dir)))
    return profile.crosstab_full(f, "year", "fire_type").select("year", "fire_type", "n")


def fires_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per fire year."""
    f = distinct_reports(fire_records(spark, data_dir))
    return f.where(F.col("year").isNotNull()).groupBy("year").agg(F.count(F.lit(1)).alias("n"))


def daily_counts(fires: DataFrame) -> DataFrame:
    return distinct_reports(fires).groupBy(F.to_date("date").alias("day")).agg(F.count(F.lit(1)).alias("n"))


def fires_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per calendar day of their start."""
    return daily_counts(fire_records(spark, data_dir))


def monthly_fire_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per calendar month over all years; months without reports are absent."""
    f = distinct_reports(fire_records(spark, data_dir))
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return (f.groupBy(F.month("date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
            .select("month", F.element_at(names, F.col("month")).alias("month_name"), "n"))


def cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reports per general cause, largest first."""
    f = distinct_reports(fire_records(spark, data_dir))
    return profile.category_shares(f, "general_cause")


def yearly_cause_share(spark: SparkSession, data_dir: str, cause: str = "Lightning") -> DataFrame:
    """Percent of each year's reports with the given cause (null causes count in the total)."""
    f = distinct_reports(fire_records(spark, data_dir)).where(F.col("year").isNotNull())
    return f.groupBy("year").agg(
        F.count(F.lit(1)).alias("fires"),
        F.count_if(F.col("general_cause") == cause).alias("matching"),
    ).withColumn("percent", F.lit(100.0) * F.col("matching") / F.col("fires"))


def daily_fire_count_histogram(spark: SparkSession, data_dir: str, n_bins: int = 29,
                               upper: int = 30) -> DataFrame:
    """Histogram of reports per day: ``n_bins`` equal bins on [0, upper], last bin closed.

    Counts are integers, so the bin is ``(n_bins * x) div upper`` exactly.
    """
    per_day = daily_counts(fire_records(spark, data_dir))
    b = (F.when(F.col("n") == upper, F.lit(n_bins - 1))
         .otherwise(F.floor(F.col("n") * n_bins / upper))).cast("int")
    counted = per_day.where(F.col("n") <= upper).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("days"))
    bins = profile.bins_frame(spark, n_bins)
    return bins.join(counted, "bin", "left").select(
        "bin", (F.col("bin") * F.lit(upper / n_bins)).alias("lower"),
        ((F.col("bin") + 1) * F.lit(upper / n_bins)).alias("upper"),
        F.coalesce(F.col("days"), F.lit(0)).cast("long").alias("days"))


def same_day_pairs(fires: DataFrame, block_rows: int = 4096,
                   radius_km: float = EARTH_RADIUS_MEAN_KM) -> DataFrame:
    """Ordered pairs of different reports of the same day with their distance; zero
    distances dropped.

    The pair count of a day grows with the square of its reports, so one busy day can
    dominate. A day of ``n`` reports is cut into ``ceil(n / block_rows)`` blocks on both
    sides, and each pair of blocks is a join key of its own. A quiet day is not copied at
    all; a busy day's pairs come from many tasks, none with more than about the square of
    ``block_rows``.
    """
    f = (distinct_reports(fires).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
         .select("fire_number", F.to_date("date").alias("day"), "latitude", "longitude"))
    # One row per day; the join back is a broadcast when the runtime size allows
    # (adaptive execution measures it), else a skew-split shuffle join.
    per_day = f.groupBy("day").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(block_rows))).cast("int").alias("_blocks"))
    f = f.join(per_day, on="day")
    block = F.pmod(F.xxhash64("fire_number"), F.col("_blocks")).cast("int")
    blocks = F.sequence(F.lit(0), F.col("_blocks") - 1)
    a = f.select(F.col("fire_number").alias("fire_a"), "day", F.col("latitude").alias("lat_a"),
                 F.col("longitude").alias("lon_a"),
                 block.alias("block_a"), F.explode(blocks).alias("block_b"))
    b = f.select(F.col("fire_number").alias("fire_b"), "day", F.col("latitude").alias("lat_b"),
                 F.col("longitude").alias("lon_b"),
                 block.alias("block_b"), F.explode(blocks).alias("block_a"))
    pairs = a.join(b, on=["day", "block_a", "block_b"], how="inner").where(F.col("fire_a") != F.col("fire_b"))
    d = haversine_km("lat_a", "lon_a", "lat_b", "lon_b", radius_km)
    return pairs.select("day", "fire_a", "fire_b", d.alias("distance_km")).where(F.col("distance_km") > 0)


def same_day_fire_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between every pair of reports that started on the same day (both orders)."""
    return same_day_pairs(fire_records(spark, data_dir))


def fire_distance_summary(spark: SparkSession, data_dir: str, n_bins: int = 50) -> DataFrame:
    """Summary statistics and an equal-width histogram of same-day report distances."""
    d = same_day_pairs(fire_records(spark, data_dir)).select("distance_km")
    ensure_checkpoint_dir(spark)
    d = d.checkpoint()
    stats = d.agg(
        F.count(F.lit(1)).cast("double").alias("count"), F.avg("distance_km").alias("mean"),
        F.stddev_samp("distance_km").alias("std"), F.min("distance_km").alias("min"),
        F.max("distance_km").alias("max")).withColumn("_k", F.lit(1))
    # Both sides are one-row summaries, matched on a constant key.
    quartiles = profile.exact_quantiles(d, [], "distance_km", [0.25, 0.5, 0.75]).withColumn("_k", F.lit(1))
    stats = stats.join(quartiles, on="_k", how="left")
    names = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]
    exprs = [F.col("count"), F.col("mean"), F.col("std"), F.col("min"), F.col("_q")[0], F.col("_q")[1],
             F.col("_q")[2], F.col("max")]
    stat_rows = stats.select(F.inline(F.array(*[F.struct(F.lit(n).alias("name"), e.alias("value"))
                                                 for n, e in zip(names, exprs)]))).select(
        F.lit("stat").alias("kind"), "name", F.lit(None).cast("int").alias("bin"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"), "value")
    # Range of the histogram as scalar subqueries; equal extremes widen to +-0.5 as numpy does.
    lo = stats.select(F.when(F.col("min") == F.col("max"), F.col("min") - 0.5).otherwise(F.col("min"))).scalar()
    hi = stats.select(F.when(F.col("min") == F.col("max"), F.col("max") + 0.5).otherwise(F.col("max"))).scalar()
    binned = profile.equal_width_bins(d, "distance_km", n_bins, lo, hi)
    counted = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    width = (hi - lo) / n_bins
    bin_rows = (profile.bins_frame(spark, n_bins).join(counted, "bin", "left")
                .select(F.lit("bin").alias("kind"), F.lit("count").alias("name"), "bin",
                        (lo + F.col("bin") * width).alias("lower"),
                        F.when(F.col("bin") == n_bins - 1, hi).otherwise(lo + (F.col("bin") + 1) * width).alias("upper"),
                        F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("value")))
    return stat_rows.unionByName(bin_rows)


def fuel_type_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned fuel type code of the reports with its legend description (null
    for a code without one) and its number of reports."""
    f = with_clean_categories(distinct_reports(fire_records(spark, data_dir)))
    m = F.create_map(*[x for k, v in FUEL_TYPE_DESCRIPTIONS.items() for x in (F.lit(k), F.lit(v))])
    return (f.where(F.col("fuel_type").isNotNull()).groupBy("fuel_type").agg(F.count(F.lit(1)).alias("n"))
            .select("fuel_type", F.try_element_at(m, F.col("fuel_type")).alias("description"), "n"))
