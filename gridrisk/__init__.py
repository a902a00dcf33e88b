"""gridrisk: space-time event prediction on Spark DataFrames.

The package turns gridded weather measurements and located event reports into a
cell-by-day panel, adds history features, draws distance-aware training samples,
splits the data repeatably, trains classifiers with Spark ML and evaluates stored
scores, all as DataFrame operators that scale with the data.

Layout:
    functions  column expressions (distances, longitudes, calendars, text cleaning)
    sources    table readers and writers (parquet tables, partitioned outputs, stores)
    operators  distributed building blocks (grid snapping, radius joins, ranks,
               panels, splits, profiles, metrics, features, models, tuning)
    plans      the jobs: each takes (spark, data_dir) and returns a DataFrame
    streaming  incremental versions of the daily reductions
"""

__version__ = "0.2.0"
