"""Checks on the raw zone: which runs are complete, which files are
repeated, mislabelled or inconsistent, and how labels are written.

Per-file checks use higher-order array functions on the document row, so
they never explode the station arrays; cross-file checks group by
snapshot id with partial aggregation before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.functions.labels import (label_instant, label_local, label_snapshot_id, path_day,
                                       path_snapshot_id, snapshot_id)
from dockwise.functions.weather_codes import KNOWN_CODES


def file_ids(status: DataFrame, info: DataFrame, weather: DataFrame) -> DataFrame:
    """(feed, file_path, file_modification_time, snapshot_id) of every stored
    file.  Station files fall back on their label; forecasts have none."""
    label = F.col("metadata.collected_at")
    parts = [
        status.select(F.lit("status").alias("feed"), "file_path", "file_modification_time",
                      snapshot_id(F.col("file_path"), label).alias("snapshot_id")),
        info.select(F.lit("info").alias("feed"), "file_path", "file_modification_time",
                    snapshot_id(F.col("file_path"), label).alias("snapshot_id")),
        weather.select(F.lit("weather").alias("feed"), "file_path", "file_modification_time",
                       path_snapshot_id(F.col("file_path")).alias("snapshot_id")),
    ]
    return reduce(DataFrame.unionByName, parts)


def _feed_count(feed: str) -> Column:
    return F.count_if(F.col("feed") == feed).alias(f"n_{feed}")


def run_completeness(ids: DataFrame) -> DataFrame:
    """Per snapshot id: files of each feed, and whether all three exist."""
    counts = (ids.where(F.col("snapshot_id").isNotNull())
              .groupBy("snapshot_id")
              .agg(_feed_count("status"), _feed_count("info"), _feed_count("weather")))
    return counts.withColumn(
        "complete", (F.col("n_status") >= 1) & (F.col("n_info") >= 1) & (F.col("n_weather") >= 1))


def complete_runs(ids: DataFrame) -> DataFrame:
    """Snapshot ids with at least one stored file of each feed."""
    return run_completeness(ids).where("complete").drop("complete")


def stored_snapshot_ids(processed: DataFrame) -> DataFrame:
    """Distinct snapshot ids present in the processed table."""
    return processed.select("snapshot_id").where(F.col("snapshot_id").isNotNull()).distinct()


def new_snapshots(rows: DataFrame, processed: DataFrame) -> DataFrame:
    """Rows whose snapshot id has no row in the processed table: a snapshot
    is skipped whole if any row of it is stored (the first write wins)."""
    return rows.join(stored_snapshot_ids(processed), "snapshot_id", "left_anti")


def pending_runs(ids: DataFrame, processed: DataFrame) -> DataFrame:
    """Complete runs the processed table does not hold yet."""
    return complete_runs(ids).join(stored_snapshot_ids(processed), "snapshot_id", "left_anti")


def snapshot_exists(asked: DataFrame, processed: DataFrame) -> DataFrame:
    """For each asked id: stored rows (repeats counted) and whether any exist."""
    stored = (processed.where(F.col("snapshot_id").isNotNull())
              .groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("stored_rows")))
    out = asked.join(stored, "snapshot_id", "left")
    rows = F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint")
    return out.select("snapshot_id", rows.alias("stored_rows"), (rows > 0).alias("exists"))


def duplicate_snapshots(ids: DataFrame) -> DataFrame:
    """(feed, snapshot_id) stored in two or more files, with their sorted paths."""
    return (ids.where(F.col("snapshot_id").isNotNull())
            .groupBy("feed", "snapshot_id")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.array_sort(F.collect_list("file_path")).alias("file_paths"))
            .where(F.col("n_files") >= 2))


def _length(arr: Column) -> Column:
    return F.when(arr.isNotNull(), F.size(arr))


def record_count_mismatch(docs: DataFrame, feed: str) -> DataFrame:
    """Station files whose envelope count is missing or differs from the
    number of stations they carry."""
    n = _length(F.col("data.data.stations")).cast("bigint")
    rc = F.col("metadata.record_count")
    return (docs.select(F.lit(feed).alias("feed"), "file_path", rc.alias("record_count"),
                        n.alias("n_stations"))
            .where(F.col("record_count").isNull() | F.col("n_stations").isNull()
                   | (F.col("record_count") != F.col("n_stations"))))


def file_label_mismatch(docs: DataFrame, feed: str) -> DataFrame:
    """Station files whose path names another snapshot than their label."""
    label = F.col("metadata.collected_at")
    return (docs.select(F.lit(feed).alias("feed"), "file_path",
                        path_snapshot_id(F.col("file_path")).alias("name_id"),
                        label_snapshot_id(label).alias("label_id"))
            .where(F.col("name_id").isNotNull() & F.col("label_id").isNotNull()
                   & (F.col("name_id") != F.col("label_id"))))


def forecast_gaps(weather: DataFrame) -> DataFrame:
    """Per forecast file: array lengths, distinct labels, unknown codes and
    whether the arrays are uneven."""
    t, temp, code = F.col("hourly.time"), F.col("hourly.temperature_2m"), F.col("hourly.weather_code")
    known = F.array(*[F.lit(c).cast("bigint") for c in KNOWN_CODES])
    n_labels = F.size(F.array_distinct(F.filter(t, lambda x: x.isNotNull())))
    unknown = F.size(F.filter(code, lambda x: x.isNotNull() & ~F.array_contains(known, x)))
    out = weather.select(
        "file_path",
        _length(t).alias("n_times"), _length(temp).alias("n_temperatures"),
        _length(code).alias("n_codes"),
        F.coalesce(F.when(t.isNotNull(), n_labels), F.lit(0)).cast("bigint").alias("n_labels"),
        F.coalesce(F.when(code.isNotNull(), unknown), F.lit(0)).cast("bigint").alias("unknown_codes"),
    )
    lengths = [F.col("n_times"), F.col("n_temperatures"), F.col("n_codes")]
    uneven = (lengths[0].isNull() | lengths[1].isNull() | lengths[2].isNull()
              | (lengths[0] != lengths[1]) | (lengths[1] != lengths[2]))
    return out.withColumn("uneven", uneven)


def stale_station_reports(status: DataFrame, stale_after_seconds: int = 3600) -> DataFrame:
    """Per status file: entries, entries whose last report is older than
    `stale_after_seconds` before collection, and the largest lag."""
    stations = F.col("data.data.stations")
    # The label is parsed once per file; the lambda only subtracts.
    timed = status.withColumn("_epoch", F.unix_seconds(label_instant(F.col("metadata.collected_at"))))
    lags = F.filter(F.transform(stations, lambda s: F.col("_epoch") - s["last_reported"]),
                    lambda x: x.isNotNull())
    return timed.select(
        "file_path",
        F.coalesce(_length(stations), F.lit(0)).cast("bigint").alias("n_entries"),
        F.coalesce(F.size(F.filter(lags, lambda x: x > stale_after_seconds)), F.lit(0))
         .cast("bigint").alias("n_stale"),
        F.array_max(lags).cast("bigint").alias("max_lag_seconds"),
    )


def daily_counts(ids: DataFrame) -> DataFrame:
    """Per feed and partition day of the path: files, snapshots, last arrival."""
    return (ids.withColumn("day", path_day(F.col("file_path")))
            .groupBy("feed", "day")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.count_distinct("snapshot_id").alias("n_snapshots"),
                 F.max("file_modification_time").alias("last_arrival")))


# Label forms, checked in this order after validity.
_UTC_SUFFIX = r"(Z|\+00:00)$"
_ANY_OFFSET = r"[T ].*[+-]\d{2}(:?\d{2})?$"
_FRACTION = r"[.,]\d+$"


def label_form(label: Column) -> Column:
    """How a label is written: null, utc, offset (also a zero offset in
    another form), naive_fraction, naive or malformed (not a valid ISO 8601
    date or date-time)."""
    return (F.when(label.isNull(), F.lit(None).cast("string"))
            .when(label_local(label).isNull(), "malformed")
            .when(label.rlike(_UTC_SUFFIX), "utc")
            .when(label.rlike(_ANY_OFFSET), "offset")
            .when(label.rlike(_FRACTION), "naive_fraction")
            .otherwise("naive"))


def label_forms(docs: DataFrame, feed: str) -> DataFrame:
    label = F.col("metadata.collected_at")
    return docs.select(F.lit(feed).alias("feed"), label_form(label).alias("form"), label.alias("label"))


def profile_label_forms(forms: DataFrame) -> DataFrame:
    return forms.groupBy("feed", "form").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.min("label").alias("first_label"),
        F.max("label").alias("last_label"),
    )


def station_pairs(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("snapshot_id").isNotNull() & F.col("station_id").isNotNull())


def unlisted_stations(status_flat: DataFrame, info_flat: DataFrame, info_ids: DataFrame) -> DataFrame:
    """(snapshot, station) reporting availability but absent from every info
    file of a snapshot that has one."""
    reported = station_pairs(status_flat).select("snapshot_id", "station_id").distinct()
    listed = station_pairs(info_flat).select("snapshot_id", "station_id")
    return (reported.join(info_ids, "snapshot_id", "left_semi")
            .join(listed, ["snapshot_id", "station_id"], "left_anti"))


def silent_stations(status_flat: DataFrame, info_flat: DataFrame, status_ids: DataFrame) -> DataFrame:
    """(snapshot, station) listed in info but sending no reading in a
    snapshot that has a status file; with the smallest listed capacity."""
    listed = (station_pairs(info_flat).groupBy("snapshot_id", "station_id")
              .agg(F.min("capacity").alias("capacity")))
    reported = station_pairs(status_flat).select("snapshot_id", "station_id")
    return (listed.join(status_ids, "snapshot_id", "left_semi")
            .join(reported, ["snapshot_id", "station_id"], "left_anti"))
