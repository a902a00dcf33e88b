"""A panel that takes new deliveries equals one built from everything at once."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridrisk.plans.growth import extend_panel
from gridrisk.plans.ingest import parsed_index
from gridrisk.plans.panel import history_features
from gridrisk.sources.tables import fire_records, weather_hourly


def _rows(df):
    return sorted(map(repr, df.collect()))


def _deliveries(spark, data_dir):
    return [(weather_hourly(spark, data_dir), "time"), (parsed_index(spark, data_dir), "date"), (fire_records(spark, data_dir), "date")]


def _stamps(folder, table="history"):
    versions = sorted((folder / "versions").glob("*.json"))
    return len(versions), {p: p.stat().st_mtime_ns for p in (folder / table).rglob("*.parquet")}


@pytest.mark.parametrize("cuts", [["2019-01-01"], ["2015-07-10", "2019-06-15"]])
def test_growing_panel_equals_one_from_all_years(spark, small_dir, tmp_path, cuts):
    want = _rows(history_features(spark, small_dir))
    arrived = _deliveries(spark, small_dir)
    for low, high in zip(["1900-01-01", *cuts], [*cuts, "2100-01-01"]):
        found = extend_panel(spark, str(tmp_path), *(t.where((F.col(c) >= low) & (F.col(c) < high)) for t, c in arrived))
    assert _rows(found) == want
    before = _stamps(tmp_path)
    assert _rows(extend_panel(spark, str(tmp_path), *(t for t, _ in arrived))) == want
    assert _stamps(tmp_path) == before


def test_late_rows_reach_back_and_forward(spark, small_dir, tmp_path):
    """Seasons out of order, and reports that come last: cells then gain rows of earlier years."""
    want = _rows(history_features(spark, small_dir))
    weather, index, fires = (t for t, _ in _deliveries(spark, small_dir))
    none = fires.limit(0)
    odd = lambda date: F.year(date) % 2 == 1
    assert extend_panel(spark, str(tmp_path), weather.where(odd("time")), index.where(odd("date")), none).count() == 0
    extend_panel(spark, str(tmp_path), weather.limit(0), index.limit(0), fires.where("month(date) < 8"))
    extend_panel(spark, str(tmp_path), weather.where(~odd("time")), index.where(~odd("date")), none)
    assert _rows(extend_panel(spark, str(tmp_path), weather.limit(0), index.limit(0), fires)) == want


def test_a_contradiction_leaves_the_panel_as_it_was(spark, small_dir, tmp_path):
    arrived = [t for t, _ in _deliveries(spark, small_dir)]
    want = _rows(extend_panel(spark, str(tmp_path), *arrived))
    wrong = arrived[1].where("value is not null").limit(1).withColumn("value", F.col("value") + 1)
    with pytest.raises(PySparkException, match="delivered again"):
        extend_panel(spark, str(tmp_path), arrived[0].limit(0), wrong, arrived[2].limit(0))
    assert _rows(extend_panel(spark, str(tmp_path), *(t.limit(0) for t in arrived))) == want
