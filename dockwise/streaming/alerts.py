"""Alerts for stations without bikes or without free docks, as files land.

The state store keeps for each station the latest instant seen and its open
alerts.  It belongs to the query's checkpoint, as does the log of written
results, so a stopped query goes on without losing or repeating an alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.functions.labels import label_instant

KINDS = {"empty": "bikes", "full": "docks"}
EVENTS = "station_id bigint, kind string, raised_at bigint, cleared_at bigint"
_STATE = "seen bigint, empty_since bigint, full_since bigint"


def station_readings(status: DataFrame) -> DataFrame:
    """One row per station entry of every file with a readable label; instants in microseconds."""
    stations = F.col("data.data.stations")
    fields = {"station_id": "station_id", "is_installed": "is_installed", "bikes": "numBikesAvailable",
              "docks": "numDocksAvailable"}
    files = status.select("file_path", F.unix_micros("file_modification_time").alias("arrived"),
                          F.unix_micros(label_instant(F.col("metadata.collected_at"))).alias("instant"),
                          F.arrays_zip(*[stations[f].alias(name) for name, f in fields.items()]).alias("stations"))
    entries = files.where(F.col("instant").isNotNull()).select(
        "file_path", "arrived", "instant", F.posexplode("stations").alias("position", "s"))
    return entries.select("file_path", "arrived", "instant", "position", "s.*").where(F.col("station_id").isNotNull())


def _follow(key: tuple, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Read one station's new entries in order of arrival; report alerts that begin or end."""
    seen, *since = state.get if state.exists else (None, None, None)
    since = dict(zip(KINDS, since or (None, None), strict=True))
    rows = pd.concat(parts).sort_values(["arrived", "instant", "file_path", "position"])
    events = []
    # Of several entries in a file, the last one counts.
    for row in rows.drop_duplicates("file_path", keep="last").itertuples():
        if seen is not None and row.instant <= seen:
            continue
        seen = int(row.instant)
        for kind, column in KINDS.items():
            count = getattr(row, column)
            if pd.isna(row.is_installed) or pd.isna(count):
                continue
            holds = row.is_installed == 1 and count == 0
            if holds and since[kind] is None:
                since[kind] = seen
                events.append((key[0], kind, seen, None))
            elif not holds and since[kind] is not None:
                events.append((key[0], kind, since[kind], seen))
                since[kind] = None
    state.update((seen, since["empty"], since["full"]))
    if events:
        yield pd.DataFrame(events, columns=["station_id", "kind", "raised_at", "cleared_at"]).astype(
            {"station_id": "int64", "raised_at": "int64", "cleared_at": "Int64"})


def alert_events(status_stream: DataFrame) -> DataFrame:
    """A stream with one row when an alert begins (`cleared_at` null) and one when it ends."""
    return station_readings(status_stream).groupBy("station_id").applyInPandasWithState(
        _follow, EVENTS, _STATE, "append", "NoTimeout")


def alerts(events: DataFrame) -> DataFrame:
    """One row per alert from the events reported so far; open ones have a null `cleared_at`."""
    return events.groupBy("station_id", "kind", "raised_at").agg(F.max("cleared_at").alias("cleared_at")).select(
        "station_id", "kind", F.timestamp_micros("raised_at").alias("raised_at"),
        F.timestamp_micros("cleared_at").alias("cleared_at"))


def station_alert_stream(spark: SparkSession, status_stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Follow the stations through all files that have landed, append events
    to `sink` and return all alerts so far."""
    (alert_events(status_stream).writeStream.option("checkpointLocation", checkpoint).outputMode("append")
     .format("parquet").option("path", sink).trigger(availableNow=True).start().awaitTermination())
    return alerts(spark.read.schema(EVENTS).parquet(sink))
