"""Enrichment jobs over the whole raw zone, and the flat views they start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.functions.labels import hour_bucket, partition_fields, snapshot_id
from dockwise.operators.enrich import LOCAL_ZONE, enrich_snapshots
from dockwise.operators.flatten import flatten_info, flatten_status, flatten_weather
from dockwise.operators.quality import missing_station_info, missing_weather, preview, quality_counts
from dockwise.plans import duck
from dockwise.plans.common import docs, raw_zone


def enriched_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station reading of every stored status file, with its station's
    attributes and its hour's forecast, matched per snapshot (labels read
    as UTC, the way the hourly transform matches)."""
    return enrich_snapshots(*raw_zone(spark, tables_dir))


def enriched_readings_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As `enriched_readings`, with forecasts matched in Paris wall-clock
    time, which is what the forecast labels mean."""
    return enrich_snapshots(*raw_zone(spark, tables_dir), weather_tz=LOCAL_ZONE)


def readings_without_station_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched readings that got no location."""
    return missing_station_info(enriched_readings(spark, tables_dir))


def readings_without_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched readings that got no temperature."""
    return missing_weather(enriched_readings(spark, tables_dir))


def enrichment_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: enriched rows, and those without attributes or weather."""
    return quality_counts(enriched_readings(spark, tables_dir))


PREVIEW_ORDER = ["snapshot_id", "station_id", "num_bikes_available", "num_docks_available",
                 "capacity", "name", "lat", "lon", "weather_time"]


def enriched_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first `n` enriched readings in a fixed order, for inspection."""
    return preview(enriched_readings(spark, tables_dir), n, PREVIEW_ORDER)


def station_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per station entry of every stored status file."""
    flat = flatten_status(docs(spark, tables_dir, "status"))
    return flat.select("file_path", "snapshot_id", "collected_at", "station_id",
                       "num_bikes_available", "num_docks_available", "is_installed",
                       "is_renting", "is_returning", "last_reported")


def station_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station listed in every stored station-information file."""
    flat = flatten_info(docs(spark, tables_dir, "info"))
    return flat.select("file_path", "snapshot_id", "station_id", "capacity", "lat", "lon", "name")


def hourly_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled row per forecast hour of every stored forecast file."""
    flat = flatten_weather(docs(spark, tables_dir, "weather"))
    return flat.select("file_path", "snapshot_id", F.col("position").cast("int").alias("position"),
                       "weather_time", "temperature", "weather_code", "weather_description")


def snapshot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot id, UTC hour and partition fields of each stored status file."""
    status = docs(spark, tables_dir, "status")
    label = F.col("metadata.collected_at")
    return status.select(
        "file_path",
        snapshot_id(F.col("file_path"), label).alias("snapshot_id"),
        hour_bucket(label).alias("hour_match"),
        *partition_fields(label),
    )


# Plain-SQL statements of the same results (DuckDB), used by the tests.
ENRICHED_READINGS_SQL = duck.enriched()
ENRICHED_READINGS_LOCAL_TIME_SQL = duck.enriched(local_time=True)
READINGS_WITHOUT_STATION_INFO_SQL = f"SELECT * FROM ({duck.enriched()}) WHERE lat IS NULL"
READINGS_WITHOUT_WEATHER_SQL = f"SELECT * FROM ({duck.enriched()}) WHERE temperature IS NULL"
ENRICHMENT_QUALITY_COUNTS_SQL = f"""
SELECT snapshot_id, count(*)::BIGINT AS n_rows,
       count_if(lat IS NULL)::BIGINT AS no_station_info,
       count_if(temperature IS NULL)::BIGINT AS no_weather,
       count_if(weather_code IS NOT NULL AND weather_description IS NULL)::BIGINT AS unknown_code
FROM ({duck.enriched()}) GROUP BY snapshot_id
"""
STATION_READINGS_SQL = f"""
SELECT file_path, snapshot_id, collected_at, station_id, numBikesAvailable AS num_bikes_available,
       numDocksAvailable AS num_docks_available, is_installed, is_renting, is_returning, last_reported
FROM ({duck.STATUS_ENTRIES})
"""
STATION_LISTINGS_SQL = f"""
SELECT file_path, snapshot_id, station_id, capacity, lat, lon, name FROM ({duck.INFO_ENTRIES})
"""
HOURLY_FORECASTS_SQL = f"""
SELECT file_path, snapshot_id, position::INTEGER AS position, weather_time, temperature, weather_code,
       weather_description
FROM ({duck.FORECAST_ROWS})
"""
SNAPSHOT_KEYS_SQL = f"""
SELECT file_path, {duck.file_id('file_path', 'metadata.collected_at')} AS snapshot_id,
       {duck.hour_match('metadata.collected_at')} AS hour_match,
       strftime({duck.local('metadata.collected_at')}, '%Y') AS year,
       strftime({duck.local('metadata.collected_at')}, '%m') AS month,
       strftime({duck.local('metadata.collected_at')}, '%d') AS day,
       strftime({duck.local('metadata.collected_at')}, '%H') AS hour
FROM status_docs
"""
