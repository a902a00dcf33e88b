"""Streaming jobs: daily maxima of arriving hourly readings, and fire counts per cell-day.

Both read appended Parquet files of a folder as a stream and keep their result in a
table under the workspace; a checkpoint folder records progress, so a restart
resumes where it stopped. The weather job keeps no streaming state: each micro-batch
is reduced to per cell-day maxima and merged into the stored table by taking the
maximum again, which makes a replayed batch harmless and accepts late rows for any
day. The fire job deduplicates reports by number across the whole stream (state per
report number) and keeps complete counts per cell-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.operators.grid import CORE_BOX, in_box, snap_to_grid
from gridrisk.functions.geo import add_360_if_negative
from gridrisk.plans.ingest import fill_calendar
from gridrisk.sources.store import checkpoint_dir, ensure_checkpoint_dir, is_complete, \
    is_folder, mark_complete, path_exists, path_key
from gridrisk.sources.tables import WEATHER_MEASURES, nan_to_null, table_path

# Files a micro-batch takes at most; each batch rewrites the years it touches.
FILES_PER_BATCH = 200

DAY_KEY = ["date", "latitude", "longitude"]


def _stream_paths(spark: SparkSession, name: str, data_dir: str, out_dir: str | None) -> tuple[str, str]:
    """Result table and progress folder of a stream. They belong to the input's path and not
    to its present files, so that a restart reads only what was added since."""
    base = (f"{out_dir.rstrip('/')}/streams/{name}" if out_dir
            else f"{checkpoint_dir(spark)}/gridrisk/streams/{name}/{path_key(data_dir)}")
    return f"{base}/table", f"{base}/checkpoint"


def _source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The table's files as a stream of appended rows: the files of its folder, or, when the
    table is a single file, all files of ``data_dir`` that begin with its name."""
    path = table_path(data_dir, table)
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    if is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{table}*.parquet").parquet(data_dir)


def merge_daily_max(batch: DataFrame, table: str) -> None:
    """Merge a micro-batch into the daily table: per cell-day maximum of the stored and
    the new values, rewriting only the years the batch touches."""
    spark = batch.sparkSession
    agg = (batch.groupBy(F.to_date("time").alias("date"), "latitude", "longitude")
           .agg(*[F.max(m).alias(m) for m in WEATHER_MEASURES]).withColumn("year", F.year("date")))
    if is_complete(spark, table):
        years = agg.select("year").distinct()
        old = spark.read.parquet(table).join(years, "year", "left_semi").select(*agg.columns)
        agg = (old.unionByName(agg).groupBy("year", *DAY_KEY)
               .agg(*[F.max(m).alias(m) for m in WEATHER_MEASURES]))
    # Cut the lineage to the stored table before its partitions are replaced.
    merged = agg.checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year")
     .parquet(table))
    mark_complete(spark, table)


def stream_weather_daily_max(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily per-cell maxima of the hourly readings, maintained as readings arrive.

    Runs the stream over everything available, then returns the maintained table with
    every box cell on every day of the calendar."""
    ensure_checkpoint_dir(spark)
    table, ckpt = _stream_paths(spark, "weather_daily_max", data_dir, out_dir)
    readings = nan_to_null(_source(spark, data_dir, "weather_hourly"), WEATHER_MEASURES).where(
        in_box("latitude", "longitude", CORE_BOX))
    q = (readings.writeStream.foreachBatch(lambda df, _id: merge_daily_max(df, table))
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination()
    if not path_exists(spark, table):
        schema = "date date, latitude double, longitude double, " + ", ".join(f"{m} double" for m in WEATHER_MEASURES)
        return spark.createDataFrame([], schema)
    return fill_calendar(spark.read.parquet(table).select(*DAY_KEY, *WEATHER_MEASURES), WEATHER_MEASURES)


def stream_fire_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct fire reports and labelled reports per snapped cell and day, kept up to
    date from a stream of reports; a report number counts once however late or often
    it arrives."""
    ensure_checkpoint_dir(spark)
    table, ckpt = _stream_paths(spark, "fire_counts", data_dir, out_dir)
    reports = _source(spark, data_dir, "fire_records").dropDuplicates(["fire_number"])
    snapped = snap_to_grid(reports, F.col("latitude"), add_360_if_negative("longitude"), "cell")
    counts = (snapped.where(F.col("cell").isNotNull())
              .groupBy(F.to_date("date").alias("day"), F.col("cell.latitude").alias("cell_latitude"),
                       F.col("cell.longitude").alias("cell_longitude"))
              .agg(F.count(F.lit(1)).alias("n_fires"), F.count("fire_type").alias("labelled")))

    def write(df: DataFrame, _id: int) -> None:
        df.write.mode("overwrite").parquet(table)

    q = (counts.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination()
    if not path_exists(spark, table):
        return spark.createDataFrame([], "day date, cell_latitude double, cell_longitude double, n_fires bigint, "
                                         "labelled bigint")
    return spark.read.parquet(table).select("day", "cell_latitude", "cell_longitude", "n_fires", "labelled")
