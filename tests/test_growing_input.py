"""Inputs that are folders of files and grow between runs."""

import datetime as dt

from pyspark.sql import functions as F

from gridrisk.operators.profile import crosstab_full
from gridrisk.plans.ingest import index_file_catalog, ingest_weather_daily
from gridrisk.streaming.jobs import stream_fire_counts, stream_weather_daily_max


def _as_folder(spark, source, target, table, where="true", mode="append"):
    spark.read.parquet(f"{source}/{table}.parquet").where(where).write.mode(mode).parquet(f"{target}/{table}.parquet")


def _rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def test_streams_read_tables_stored_as_folders(spark, small_dir, tmp_path):
    for table in ("weather_hourly", "fire_records"):
        _as_folder(spark, small_dir, tmp_path, table)
    assert _rows(stream_fire_counts(spark, str(tmp_path))) == _rows(stream_fire_counts(spark, small_dir))
    found = stream_weather_daily_max(spark, str(tmp_path))
    assert found.count() > 0
    assert _rows(found) == _rows(stream_weather_daily_max(spark, small_dir))


def test_a_restarted_stream_adds_what_arrived_since(spark, small_dir, tmp_path):
    _as_folder(spark, small_dir, tmp_path, "fire_records", "year < 2015")
    before = stream_fire_counts(spark, str(tmp_path)).agg(F.sum("n_fires")).first()[0]
    _as_folder(spark, small_dir, tmp_path, "fire_records", "year >= 2015 or year is null")
    after = stream_fire_counts(spark, str(tmp_path)).agg(F.sum("n_fires")).first()[0]
    assert before < after == stream_fire_counts(spark, small_dir).agg(F.sum("n_fires")).first()[0]


def test_years_that_arrive_later_are_ingested(spark, small_dir, tmp_path):
    data, out = tmp_path / "in", tmp_path / "out"
    _as_folder(spark, small_dir, data, "weather_hourly", "year(time) < 2019")
    first = ingest_weather_daily(spark, str(data), str(out)).agg(F.max("date")).first()[0]
    stamp = {p: p.stat().st_mtime_ns for p in (out / "weather_daily").glob("year=2012/*.parquet")}
    _as_folder(spark, small_dir, data, "weather_hourly", "year(time) = 2019")
    second = ingest_weather_daily(spark, str(data), str(out))
    assert first < dt.date(2019, 1, 1) <= second.agg(F.max("date")).first()[0]
    assert stamp == {p: p.stat().st_mtime_ns for p in (out / "weather_daily").glob("year=2012/*.parquet")}


def test_cross_table_takes_any_category_text(spark):
    rows = [("a", "SP1.0"), ("a", "x y"), ("kind", "kind"), ("b", "SP1.0"), (None, "x"), ("b", None)]
    found = {(r["kind"], r["fuel"]): r["n"] for r in crosstab_full(spark.createDataFrame(rows, "kind string, fuel string"), "kind", "fuel").collect()}
    assert len(found) == 9
    assert {k: n for k, n in found.items() if n} == {("a", "SP1.0"): 1, ("a", "x y"): 1, ("kind", "kind"): 1, ("b", "SP1.0"): 1}


def test_index_files_are_counted_without_sorting_their_rows(spark, small_dir, capsys):
    index_file_catalog(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "Sort " not in plan
