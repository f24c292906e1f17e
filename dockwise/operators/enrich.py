"""Enrichment: give every station reading its station attributes and the
forecast for its hour.

All joins are left outer equi-joins keyed by snapshot, so many runs are
enriched in one job without pairing one run's reading with another run's
listing or forecast.  Null keys never match, and several matches give
several rows, exactly as a left join does.

Plan shape: the readings and the listings are shuffled once on
(snapshot_id, station_id).  A forecast covers many hours, but a run only has
readings of one.  So the forecasts of the runs' own hours are looked up first:
about one row per run, which is sent to every executor, and the enriched
readings are not shuffled again.  Only for more than `MAX_BROADCAST_IDS` of
them Spark decides how to join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.functions.labels import hour_bucket
from dockwise.operators.availability import MAX_BROADCAST_IDS
from dockwise.operators.flatten import flatten_info, flatten_status, flatten_weather, tag_snapshots
from dockwise.schemas import ENRICHED_COLUMNS
from dockwise.session import written

LOCAL_ZONE = "Europe/Paris"

_READING_COLUMNS = ["snapshot_id", "hour_match", "station_id", "num_bikes_available",
                    "num_docks_available", "is_installed", "is_renting", "is_returning",
                    "collected_at"]
# Station fields of a status entry that enriched readings carry.
READING_FIELDS = ["station_id", "numBikesAvailable", "numDocksAvailable", "is_installed", "is_renting",
                  "is_returning"]
_FORECAST_COLUMNS = ["weather_code", "temperature", "weather_time", "weather_description"]


def join_station_info(readings: DataFrame, listings: DataFrame,
                      keys: tuple[str, ...] = ("snapshot_id", "station_id")) -> DataFrame:
    """Left-join station attributes onto readings by snapshot and station."""
    right = listings.select(*keys, "capacity", "lat", "lon", "name")
    right = right.where(" AND ".join(f"{k} IS NOT NULL" for k in keys))
    return readings.join(right, list(keys), "left")


def forecast_hour_key(weather_time: Column, weather_tz: str = "UTC") -> Column:
    """Join key of a forecast row.

    With `weather_tz='UTC'` the label is read as a UTC time and cut to the
    hour (how the scheduled transform has always matched).  With a real
    zone the label itself is the key: readings are converted to that
    zone's wall clock instead, because converting labels would merge or
    drop hours at clock changes.
    """
    if weather_tz == "UTC":
        return F.date_trunc("hour", F.try_to_timestamp(weather_time))
    return weather_time


def reading_hour_key(hour_match: Column, weather_tz: str = "UTC") -> Column:
    if weather_tz == "UTC":
        return hour_match
    return F.date_format(F.from_utc_timestamp(hour_match, weather_tz), "yyyy-MM-dd'T'HH:00")


def join_hourly_weather(readings: DataFrame, forecasts: DataFrame, weather_tz: str = "UTC",
                        by_snapshot: bool = True) -> DataFrame:
    """Left-join the forecast of the same snapshot and hour onto readings."""
    keys = ["snapshot_id"] if by_snapshot else []
    key_type = "timestamp" if weather_tz == "UTC" else "string"
    left = readings.withColumn("_hour_key", reading_hour_key(F.col("hour_match"), weather_tz).cast(key_type))
    right = forecasts.select(
        *keys,
        forecast_hour_key(F.col("weather_time"), weather_tz).alias("_hour_key"),
        *_FORECAST_COLUMNS,
    ).where(" AND ".join(f"{k} IS NOT NULL" for k in keys + ["_hour_key"]))
    return left.join(right, keys + ["_hour_key"], "left").drop("_hour_key")


def forecasts_of_runs(status_docs: DataFrame, forecasts: DataFrame, weather_tz: str = "UTC") -> DataFrame:
    """The forecast rows whose snapshot and hour some status file has."""
    hours = tag_snapshots(status_docs).select(
        "snapshot_id", reading_hour_key(hour_bucket(F.col("metadata.collected_at")), weather_tz).alias("_hour_key"))
    labelled = forecasts.withColumn("_hour_key", forecast_hour_key(F.col("weather_time"), weather_tz))
    needed = written(labelled.join(hours, ["snapshot_id", "_hour_key"], "left_semi").select(
        "snapshot_id", *_FORECAST_COLUMNS), "forecasts")
    return F.broadcast(needed) if needed.count() <= MAX_BROADCAST_IDS else needed


def enrich_readings(readings: DataFrame, listings: DataFrame, forecasts: DataFrame,
                    weather_tz: str = "UTC", by_snapshot: bool = True) -> DataFrame:
    """Join already flattened readings, listings and forecast rows."""
    info_keys = ("snapshot_id", "station_id") if by_snapshot else ("station_id",)
    with_info = join_station_info(readings.select(*_READING_COLUMNS), listings, info_keys)
    with_weather = join_hourly_weather(with_info, forecasts, weather_tz, by_snapshot)
    return with_weather.select(*ENRICHED_COLUMNS)


def enrich_snapshots(status_docs: DataFrame, info_docs: DataFrame, weather_docs: DataFrame,
                     weather_tz: str = "UTC") -> DataFrame:
    """Flagship enrichment of any number of runs.

    One row per station entry of each status file, with the attributes of
    the same station from info files of the same snapshot and the forecast
    row of the same snapshot whose hour matches the reading's
    `hour_match`.  `weather_tz='UTC'` reads forecast labels as UTC;
    `weather_tz='Europe/Paris'` matches them in the forecast's own local
    time, which is what the labels mean.
    """
    readings = flatten_status(status_docs, fields=READING_FIELDS)
    forecasts = forecasts_of_runs(status_docs, flatten_weather(weather_docs), weather_tz)
    return enrich_readings(readings, flatten_info(info_docs), forecasts, weather_tz)
