"""Flatten stored documents into one row per station entry or forecast hour.

Each function takes the raw-zone rows of one feed (one row per stored
file, see `dockwise.sources.raw_zone`) and explodes the nested array with
a generator, so no per-row Python runs.  A null or empty array yields no
rows, and repeated entries yield repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.functions.labels import hour_bucket, snapshot_id
from dockwise.functions.weather_codes import describe_code


STATUS_FIELDS = ["station_id", "numBikesAvailable", "numDocksAvailable", "is_installed", "is_renting",
                 "is_returning", "last_reported"]
INFO_FIELDS = ["station_id", "capacity", "lat", "lon", "name"]


def _entries(fields: list[str]) -> Column:
    """The station array reduced to `fields`.

    Each field is taken as its own array (`stations.field`) and the arrays
    are zipped back by position, so a Parquet scan reads only those leaf
    columns; a null station array stays null and an empty one stays empty.
    """
    stations = F.col("data.data.stations")
    return F.arrays_zip(*[stations[f].alias(f) for f in fields])


def tag_snapshots(docs: DataFrame, has_label: bool = True) -> DataFrame:
    """Add each file's snapshot id: from its path, else from its label."""
    label = F.col("metadata.collected_at") if has_label else None
    return docs.withColumn("snapshot_id", snapshot_id(F.col("file_path"), label))


_STATUS_NAMES = {"numBikesAvailable": "num_bikes_available", "numDocksAvailable": "num_docks_available"}


def flatten_status(status_docs: DataFrame, with_position: bool = False,
                   keep: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """One row per station entry of every status file.

    Columns: file_path, snapshot_id, collected_at, hour_match, then the
    station fields (by default station_id, num_bikes_available from
    numBikesAvailable, num_docks_available from numDocksAvailable,
    is_installed, is_renting, is_returning, last_reported), plus
    file_modification_time and the entry's position when `with_position`
    is set, and any per-file columns named in `keep`.  Asking for fewer
    `fields` (feed names) makes the scan read fewer columns.
    """
    keep = list(keep or [])
    fields = list(fields or STATUS_FIELDS)
    # Everything derived from the file (id, label, hour) is computed once per
    # file, before the explode multiplies rows by the number of stations.
    docs = tag_snapshots(status_docs).select(
        "file_path", "file_modification_time", "snapshot_id",
        F.col("metadata.collected_at").alias("collected_at"),
        hour_bucket(F.col("metadata.collected_at")).alias("hour_match"),
        _entries(fields).alias("stations"),
        *keep,
    )
    if with_position:
        entries = docs.select("*", F.posexplode("stations").alias("position", "s"))
    else:
        entries = docs.select("*", F.explode("stations").alias("s"))
    extra = (["file_modification_time", "position"] if with_position else []) + keep
    return entries.select(
        "file_path", "snapshot_id", "collected_at", "hour_match",
        *[F.col(f"s.{f}").alias(_STATUS_NAMES.get(f, f)) for f in fields],
        *extra,
    )


def flatten_info(info_docs: DataFrame, with_position: bool = False,
                 fields: list[str] | None = None) -> DataFrame:
    """One row per station listed in every station-information file.

    Columns: file_path, snapshot_id, collected_at, then the station fields
    (by default station_id, capacity, lat, lon, name, as stored), plus
    file_modification_time and position when `with_position` is set.
    Asking for fewer `fields` makes the scan read fewer columns.
    """
    fields = list(fields or INFO_FIELDS)
    docs = tag_snapshots(info_docs).select(
        "file_path", "file_modification_time", "snapshot_id",
        F.col("metadata.collected_at").alias("collected_at"),
        _entries(fields).alias("stations"),
    )
    if with_position:
        entries = docs.select("*", F.posexplode("stations").alias("position", "s"))
    else:
        entries = docs.select("*", F.explode("stations").alias("s"))
    extra = ["file_modification_time", "position"] if with_position else []
    return entries.select(
        "file_path", "snapshot_id", "collected_at",
        *[F.col(f"s.{f}").alias(f) for f in fields],
        *extra,
    )


def flatten_weather(weather_docs: DataFrame) -> DataFrame:
    """One row per forecast hour of every forecast file.

    The three parallel arrays are zipped by position; shorter arrays are
    padded with null, and a file where any array is null gives no rows.
    Columns: file_path, file_modification_time, snapshot_id (from the path
    only: forecasts carry no label), position, weather_time, temperature,
    weather_code, weather_description.
    """
    zipped = tag_snapshots(weather_docs, has_label=False).select(
        "file_path", "file_modification_time", "snapshot_id",
        F.posexplode(F.arrays_zip(
            F.col("hourly.time").alias("weather_time"),
            F.col("hourly.temperature_2m").alias("temperature"),
            F.col("hourly.weather_code").alias("weather_code"),
        )).alias("position", "h"),
    )
    return zipped.select(
        "file_path", "file_modification_time", "snapshot_id", "position",
        F.col("h.weather_time").alias("weather_time"),
        F.col("h.temperature").alias("temperature"),
        F.col("h.weather_code").alias("weather_code"),
        describe_code(F.col("h.weather_code")).alias("weather_description"),
    )
