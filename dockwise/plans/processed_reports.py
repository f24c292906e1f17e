"""Reports over the processed table (the stored enriched readings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise.operators import availability as A
from dockwise.operators.quality import filter_snapshot as select_snapshot
from dockwise.plans import duck
from dockwise.plans.common import distinct_processed, processed

DEFAULT_SNAPSHOT = "20241013T060000Z"


def scan_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with its partition values; a missing table is empty."""
    return processed(spark, tables_dir)


def filter_snapshot(spark: SparkSession, tables_dir: str, snapshot_id: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Stored rows of one snapshot; the equality filter reaches the Parquet scan."""
    return select_snapshot(processed(spark, tables_dir), snapshot_id)


def station_hourly_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC hour: mean, min and max free bikes and mean free docks."""
    return A.station_hourly_availability(distinct_processed(spark, tables_dir))


def network_snapshot_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: network-wide free bikes and docks and reporting stations."""
    return A.network_snapshot_totals(distinct_processed(spark, tables_dir))


def empty_full_share_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: share of installed stations with no bike or no dock."""
    return A.empty_full_share_hourly(distinct_processed(spark, tables_dir))


def top_empty_stations(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The stations most often found installed without any bike."""
    return A.top_empty_stations(processed(spark, tables_dir), k)


def availability_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fill of stations under each weather description."""
    return A.availability_by_weather(distinct_processed(spark, tables_dir))


def availability_by_temperature_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean free bikes per reading in five-degree temperature bands."""
    return A.availability_by_temperature_band(distinct_processed(spark, tables_dir))


def station_weekly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's mean free bikes by local day of week and hour."""
    return A.station_weekly_profile(distinct_processed(spark, tables_dir))


def station_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC day: snapshots, free-bike range and mean, empty snapshots."""
    return A.station_daily_summary(distinct_processed(spark, tables_dir))


def availability_by_grid_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free bikes per roughly one-kilometre cell and UTC hour."""
    return A.availability_by_grid_cell(distinct_processed(spark, tables_dir))


def capacity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings with more bikes plus docks than capacity."""
    return A.capacity_violations(distinct_processed(spark, tables_dir))


def processed_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows, snapshots and distinct rows per hour partition."""
    return A.partition_counts(processed(spark, tables_dir))


def repeated_appends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots appended more than once."""
    return A.repeated_appends(processed(spark, tables_dir))


def snapshot_collected_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored snapshot's collection label, taken deterministically."""
    return A.snapshot_collected_at(processed(spark, tables_dir))


def bike_flow_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes taken from and returned to each station per UTC day."""
    return A.bike_flow_daily(processed(spark, tables_dir))


def empty_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's spells of consecutive snapshots without bikes."""
    return A.empty_spells(processed(spark, tables_dir))


def outage_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's intervals of consecutive snapshots out of service."""
    return A.outage_intervals(processed(spark, tables_dir))


# Plain-SQL statements of the same results (DuckDB), used by the tests.
_D = "(SELECT DISTINCT * FROM processed_readings)"

SCAN_PROCESSED_SQL = "SELECT * FROM processed_readings"
FILTER_SNAPSHOT_SQL = f"SELECT * FROM processed_readings WHERE snapshot_id = '{DEFAULT_SNAPSHOT}'"

STATION_HOURLY_AVAILABILITY_SQL = f"""
SELECT station_id, hour_match, count(*)::BIGINT AS n_readings, avg(num_bikes_available) AS avg_bikes,
       avg(num_docks_available) AS avg_docks, min(num_bikes_available) AS min_bikes,
       max(num_bikes_available) AS max_bikes
FROM {_D} WHERE station_id IS NOT NULL AND hour_match IS NOT NULL GROUP BY ALL
"""

NETWORK_SNAPSHOT_TOTALS_SQL = f"""
SELECT snapshot_id, min(hour_match) AS hour_match, count(DISTINCT station_id)::BIGINT AS n_stations,
       coalesce(sum(num_bikes_available), 0)::BIGINT AS total_bikes,
       coalesce(sum(num_docks_available), 0)::BIGINT AS total_docks,
       count(DISTINCT CASE WHEN is_installed = 1 THEN station_id END)::BIGINT AS installed_stations
FROM {_D} GROUP BY snapshot_id
"""

EMPTY_FULL_SHARE_HOURLY_SQL = f"""
SELECT hour_match, count(*)::BIGINT AS n_readings,
       avg((num_bikes_available = 0)::DOUBLE) AS empty_share,
       avg((num_docks_available = 0)::DOUBLE) AS full_share
FROM {_D} WHERE hour_match IS NOT NULL AND is_installed = 1 AND num_bikes_available IS NOT NULL
  AND num_docks_available IS NOT NULL GROUP BY hour_match
"""

TOP_EMPTY_STATIONS_SQL = """
SELECT (row_number() OVER (ORDER BY empty_snapshots DESC, station_id))::INTEGER AS rank,
       station_id, empty_snapshots, n_snapshots
FROM (SELECT station_id,
             count(DISTINCT CASE WHEN is_installed = 1 AND num_bikes_available = 0 THEN snapshot_id END)::BIGINT
               AS empty_snapshots,
             count(DISTINCT snapshot_id)::BIGINT AS n_snapshots
      FROM processed_readings WHERE station_id IS NOT NULL GROUP BY station_id)
WHERE empty_snapshots > 0
ORDER BY empty_snapshots DESC, station_id LIMIT 20
"""

AVAILABILITY_BY_WEATHER_SQL = f"""
SELECT weather_description, count(*)::BIGINT AS n_readings,
       avg(num_bikes_available / capacity) AS avg_fill
FROM {_D} WHERE num_bikes_available IS NOT NULL AND capacity > 0 GROUP BY weather_description
"""

AVAILABILITY_BY_TEMPERATURE_BAND_SQL = f"""
SELECT (floor(temperature / 5) * 5)::BIGINT AS band_start, count(*)::BIGINT AS n_readings,
       avg(num_bikes_available) AS avg_bikes
FROM {_D} WHERE num_bikes_available IS NOT NULL GROUP BY 1
"""

STATION_WEEKLY_PROFILE_SQL = f"""
SELECT station_id, isodow(timezone('Europe/Paris', timezone('UTC', hour_match)))::INTEGER AS local_dow,
       hour(timezone('Europe/Paris', timezone('UTC', hour_match)))::INTEGER AS local_hour,
       count(*)::BIGINT AS n_readings, avg(num_bikes_available) AS avg_bikes
FROM (SELECT DISTINCT * EXCLUDE (hour_match), timezone('UTC', hour_match) AS hour_match FROM processed_readings)
WHERE station_id IS NOT NULL AND hour_match IS NOT NULL AND num_bikes_available IS NOT NULL
GROUP BY ALL
"""

STATION_DAILY_SUMMARY_SQL = f"""
SELECT station_id, CAST(timezone('UTC', hour_match) AS DATE) AS day,
       count(DISTINCT snapshot_id)::BIGINT AS n_snapshots,
       min(num_bikes_available) AS min_bikes, max(num_bikes_available) AS max_bikes,
       avg(num_bikes_available) AS avg_bikes,
       count(DISTINCT CASE WHEN num_bikes_available = 0 THEN snapshot_id END)::BIGINT AS empty_snapshots
FROM {_D} WHERE station_id IS NOT NULL AND hour_match IS NOT NULL GROUP BY ALL
"""

AVAILABILITY_BY_GRID_CELL_SQL = f"""
SELECT floor(lat * 100)::BIGINT AS cell_lat, floor(lon * 100)::BIGINT AS cell_lon, hour_match,
       count(DISTINCT station_id)::BIGINT AS n_stations, count(*)::BIGINT AS n_readings,
       sum(num_bikes_available)::BIGINT AS total_bikes
FROM {_D} WHERE lat IS NOT NULL AND lon IS NOT NULL AND hour_match IS NOT NULL
  AND num_bikes_available IS NOT NULL GROUP BY ALL
"""

CAPACITY_VIOLATIONS_SQL = f"""
SELECT snapshot_id, station_id, hour_match, num_bikes_available, num_docks_available, capacity,
       num_bikes_available + num_docks_available - capacity AS excess
FROM {_D} WHERE num_bikes_available + num_docks_available > capacity
"""

_COPIES = "(SELECT *, count(*) AS copies FROM processed_readings GROUP BY ALL)"

PROCESSED_PARTITION_COUNTS_SQL = f"""
SELECT year, month, day, hour, sum(copies)::BIGINT AS n_rows,
       count(DISTINCT snapshot_id)::BIGINT AS n_snapshots, count(*)::BIGINT AS n_distinct_rows
FROM {_COPIES} GROUP BY year, month, day, hour
"""

REPEATED_APPENDS_SQL = f"""
SELECT snapshot_id, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct_rows,
       max(copies)::BIGINT AS max_copies
FROM {_COPIES} GROUP BY snapshot_id HAVING max(copies) >= 2
"""

SNAPSHOT_COLLECTED_AT_SQL = """
SELECT snapshot_id, min(collected_at) AS collected_at, count(DISTINCT collected_at)::BIGINT AS n_labels,
       count(*)::BIGINT AS n_rows
FROM processed_readings GROUP BY snapshot_id
"""

_STATION_READINGS = f"""
(SELECT station_id, snapshot_id, max(num_bikes_available) AS bikes,
        min({duck.instant('collected_at')}) AS instant,
        max(CASE WHEN is_installed = 0 OR is_renting = 0 THEN 1 ELSE 0 END) AS out_of_service
 FROM processed_readings WHERE station_id IS NOT NULL GROUP BY station_id, snapshot_id)
"""

BIKE_FLOW_DAILY_SQL = f"""
SELECT station_id, CAST(instant AS DATE) AS day,
       coalesce(sum(CASE WHEN delta < 0 THEN -delta END), 0)::BIGINT AS taken,
       coalesce(sum(CASE WHEN delta > 0 THEN delta END), 0)::BIGINT AS returned,
       count_if(delta <> 0)::BIGINT AS changes
FROM (SELECT station_id, instant,
             bikes - lag(bikes) OVER (PARTITION BY station_id ORDER BY instant, snapshot_id) AS delta
      FROM {_STATION_READINGS} WHERE bikes IS NOT NULL AND instant IS NOT NULL)
WHERE delta IS NOT NULL GROUP BY ALL
"""


def _spells_sql(where: str, flag: str) -> str:
    return f"""
SELECT station_id, arg_min(snapshot_id, pos) AS start_snapshot, min_by(instant, pos) AS start_time,
       max_by(instant, pos) AS end_time, count(*)::BIGINT AS n_readings
FROM (SELECT *, pos - row_number() OVER (PARTITION BY station_id ORDER BY instant, snapshot_id) AS grp
      FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY instant, snapshot_id) AS pos,
                   {flag} AS flag
            FROM {_STATION_READINGS} WHERE {where})
      WHERE flag)
GROUP BY station_id, grp
"""


EMPTY_SPELLS_SQL = _spells_sql("bikes IS NOT NULL AND instant IS NOT NULL", "bikes = 0")
OUTAGE_INTERVALS_SQL = _spells_sql("instant IS NOT NULL", "out_of_service = 1")
