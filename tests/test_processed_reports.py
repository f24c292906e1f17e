from collections import Counter

import pytest
from pyspark.sql import functions as F

from dockwise.operators import availability as A
from dockwise.plans import processed_reports as P
from dockwise.schemas import PROCESSED, PROCESSED_COLUMNS
from tests.oracle import assert_same

NAMES = ["scan_processed", "filter_snapshot", "station_hourly_availability", "network_snapshot_totals",
         "empty_full_share_hourly", "top_empty_stations", "availability_by_weather",
         "availability_by_temperature_band", "station_weekly_profile", "station_daily_summary",
         "availability_by_grid_cell", "capacity_violations", "processed_partition_counts",
         "repeated_appends", "snapshot_collected_at", "bike_flow_daily", "empty_spells",
         "outage_intervals"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, name):
    tables = request.getfixturevalue(scale)
    assert_same(getattr(P, name)(spark, tables), tables, getattr(P, name.upper() + "_SQL"))


def test_scan_keeps_partition_text_and_forecast_label(spark, small):
    df = P.scan_processed(spark, small)
    assert df.columns == PROCESSED_COLUMNS
    row = df.where("month IS NOT NULL AND weather_time IS NOT NULL").first()
    assert len(row.month) == 2 and "T" in row.weather_time


def test_missing_table_reads_as_empty(spark, scratch):
    assert P.scan_processed(spark, scratch + "/nowhere").count() == 0


def test_filter_snapshot_is_pushed_to_the_scan(spark, small):
    plan = P.filter_snapshot(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(snapshot_id), EqualTo(snapshot_id," in plan


def _readings(spark, rows):
    """Stored rows that are null but for snapshot, station and bikes."""
    df = spark.createDataFrame(rows, "snapshot_id string, station_id bigint, num_bikes_available bigint")
    return df.select(*(c if c in df.columns else F.lit(None).cast(PROCESSED[c].dataType).alias(c) for c in PROCESSED_COLUMNS))


def test_only_snapshots_that_name_a_station_again_are_compared(spark):
    rows = [("a", 1, 5), ("a", 2, 5), ("b", 1, 5), ("b", 1, 5), ("b", 1, 6), ("b", 2, 0), (None, 1, 1), (None, 1, 1),
            ("c", None, 1), ("c", None, 1), ("d", None, None)]
    stored = _readings(spark, rows)
    single, repeated = A._by_repeats(stored)
    assert {r.snapshot_id for r in single.collect()} == {"a", "d"}
    assert {r.snapshot_id for r in repeated.collect()} == {"b", None, "c"}
    copies = {(r.snapshot_id, r.station_id, r.num_bikes_available): r.copies for r in A.row_copies(stored).collect()}
    assert copies == Counter(rows)
    assert Counter(A.distinct_rows(stored).collect()) == Counter(stored.distinct().collect())


def test_a_snapshot_is_compared_by_one_short_row_for_64_stations(spark):
    once = [("a", station, 0) for station in range(1000, 1128)] + [("a", None, 0)]
    twice = [("b", station, 0) for station in range(1000, 1064)] + [("b", 1063, 1)]
    stored = _readings(spark, once + twice)
    blocks = [(r.snapshot_id, r.n, r.bits.bit_count() if r.bits >= 0 else 64 - (~r.bits).bit_count())
              for r in A._station_blocks(stored).collect()]
    assert sorted(blocks) == [("a", 1, 1), ("a", 64, 64), ("a", 64, 64), ("b", 65, 64)]
    assert {r.snapshot_id for r in A._by_repeats(stored)[1].collect()} == {"b"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stations_of_a_snapshot_are_counted_without_multiplying_rows(spark):
    rows = [("a", station, 1) for station in range(70)] + [("a", 3, 2), ("a", None, 4), ("b", None, None)]
    totals = A.network_snapshot_totals(_readings(spark, rows).withColumn("is_installed", F.col("station_id") % 2))
    assert "Expand" not in _plan(totals)
    assert {(r.snapshot_id, r.n_stations, r.total_bikes, r.total_docks, r.installed_stations) for r in totals.collect()} == {
        ("a", 70, 76, 0, 35), ("b", 0, 0, 0, 0)}


def test_snapshots_of_a_day_are_counted_without_multiplying_rows(spark):
    rows = [(f"s{i:03}", 1, i % 3) for i in range(100)] + [("s000", 1, 5), (None, 1, None), ("s000", 2, None)]
    hour = F.lit("2024-10-01 05:00:00").cast("timestamp")
    days = A.station_daily_summary(_readings(spark, rows).withColumn("hour_match", hour))
    assert "Expand" not in _plan(days)
    assert {(r.station_id, r.n_snapshots, r.min_bikes, r.max_bikes, r.avg_bikes, r.empty_snapshots)
            for r in days.collect()} == {(1, 100, 0, 5, 104 / 101, 34), (2, 1, None, None, None, 0)}
