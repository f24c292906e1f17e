"""Fixed schemas of the feeds, the raw-zone tables and the processed table.

Raw documents are always read with these schemas instead of inferring
one per read: inference costs an extra pass over the files, and fails on
a document whose station array is empty.  Fields a feed adds later are
ignored; a field it drops reads as null.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DataType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)

_TYPES: dict[str, DataType] = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(),
    "double": DoubleType(), "timestamp": TimestampType(), "boolean": BooleanType(),
}


def struct(*fields: tuple[str, DataType | str]) -> StructType:
    """A nullable struct from (name, type) pairs; simple types may be named."""
    return StructType([StructField(n, _TYPES[t] if isinstance(t, str) else t, True) for n, t in fields])


def columns(spec: str) -> StructType:
    """A flat schema from `name type, name type` text."""
    return struct(*[tuple(part.split()) for part in spec.split(",")])


# Station entry of the availability (status) feed.
STATUS_STATION = struct(
    ("stationCode", "string"), ("station_id", "bigint"), ("num_bikes_available", "bigint"),
    ("numBikesAvailable", "bigint"), ("numDocksAvailable", "bigint"), ("is_installed", "bigint"),
    ("is_renting", "bigint"), ("is_returning", "bigint"), ("last_reported", "bigint"),
)

# Station entry of the station-information feed.
INFO_STATION = struct(
    ("station_id", "bigint"), ("stationCode", "string"), ("name", "string"), ("lat", "double"),
    ("lon", "double"), ("capacity", "bigint"), ("rental_methods", ArrayType(StringType())),
)

ENVELOPE_METADATA = struct(("collected_at", "string"), ("record_count", "bigint"))


def _envelope(station: StructType) -> StructType:
    return struct(
        ("metadata", ENVELOPE_METADATA),
        ("data", struct(("data", struct(("stations", ArrayType(station)))))),
    )


# One stored status document: the collection envelope around the feed payload.
STATUS_DOC = _envelope(STATUS_STATION)

# One stored station-information document.
INFO_DOC = _envelope(INFO_STATION)

# One stored hourly forecast document; it is stored without an envelope.
WEATHER_DOC = struct(
    ("latitude", "double"), ("longitude", "double"), ("generationtime_ms", "double"),
    ("utc_offset_seconds", "int"), ("timezone", "string"),
    ("hourly", struct(("time", ArrayType(StringType())),
                      ("temperature_2m", ArrayType(DoubleType())),
                      ("weather_code", ArrayType(LongType())))),
)

# Columns the raw zone adds to each document: where it is and when it landed.
FILE_COLUMNS = ["file_path", "file_modification_time"]

# Table of logged fetches, before validation.
RESPONSES = columns(
    "feed string, collected_at string, http_status int, body string, fetched_at timestamp"
)

# Enriched station readings, in output order.
ENRICHED_DDL = (
    "hour_match timestamp, station_id bigint, num_bikes_available bigint, "
    "num_docks_available bigint, is_installed bigint, is_renting bigint, is_returning bigint, "
    "collected_at string, capacity bigint, lat double, lon double, name string, "
    "weather_code bigint, temperature double, weather_time string, "
    "weather_description string, snapshot_id string"
)
ENRICHED = columns(ENRICHED_DDL)
ENRICHED_COLUMNS = ENRICHED.fieldNames()

# Partition columns of the processed table: zero-padded text of collected_at as written.
PARTITION_COLUMNS = ["year", "month", "day", "hour"]

# The processed table: enriched readings plus their partition fields.
PROCESSED_DDL = ENRICHED_DDL + ", year string, month string, day string, hour string"
PROCESSED = columns(PROCESSED_DDL)
PROCESSED_COLUMNS = PROCESSED.fieldNames()

# Validated fetches, ready for the raw zone.
INGESTED = columns(
    "feed string, collected_at string, fetched_at timestamp, error string, "
    "raw_key string, document string"
)

# Latest availability per station.
STATION_STATE = columns(
    "station_id bigint, snapshot_id string, collected_at string, num_bikes_available bigint, "
    "num_docks_available bigint, is_installed bigint, is_renting bigint, is_returning bigint, "
    "last_reported bigint"
)

FEEDS = ("status", "info", "weather")
