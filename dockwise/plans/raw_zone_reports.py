"""Reports on the raw zone: run completeness, pending work, repeated,
mislabelled and inconsistent files, and station coverage per snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.operators import raw_checks as R
from dockwise.operators.flatten import flatten_info, flatten_status
from dockwise.plans import duck
from dockwise.plans.common import docs, processed, raw_zone


def _ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.file_ids(*raw_zone(spark, tables_dir))


def run_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot id: stored files of each feed, and whether the run is complete."""
    return R.run_completeness(_ids(spark, tables_dir))


def pending_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete runs not yet in the processed table: the next incremental job's work."""
    return R.pending_runs(_ids(spark, tables_dir), processed(spark, tables_dir))


def snapshot_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each snapshot id of the stored status files: stored rows and whether any exist."""
    ids = _ids(spark, tables_dir)
    asked = ids.where((F.col("feed") == "status") & F.col("snapshot_id").isNotNull()) \
               .select("snapshot_id").distinct()
    return R.snapshot_exists(asked, processed(spark, tables_dir))


def duplicate_raw_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots stored more than once for one feed."""
    return R.duplicate_snapshots(_ids(spark, tables_dir)).select(
        "feed", "snapshot_id", "n_files", "file_paths")


def record_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station files whose envelope record count is missing or wrong."""
    return R.record_count_mismatch(docs(spark, tables_dir, "status"), "status").unionByName(
        R.record_count_mismatch(docs(spark, tables_dir, "info"), "info"))


def file_label_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station files whose name says another snapshot than their label."""
    return R.file_label_mismatch(docs(spark, tables_dir, "status"), "status").unionByName(
        R.file_label_mismatch(docs(spark, tables_dir, "info"), "info"))


def forecast_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per forecast file: missing hours, uneven arrays and unknown codes."""
    return R.forecast_gaps(docs(spark, tables_dir, "weather"))


def stale_station_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status file: stations whose last report is over an hour old."""
    return R.stale_station_reports(docs(spark, tables_dir, "status"))


def raw_zone_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored files and snapshots per feed and partition day."""
    return R.daily_counts(_ids(spark, tables_dir))


def collection_label_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How collection labels are written across the station files."""
    forms = reduce(DataFrame.unionByName, [R.label_forms(docs(spark, tables_dir, f), f)
                                           for f in ("status", "info")])
    return R.profile_label_forms(forms)


def _snapshot_files(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    ids = _ids(spark, tables_dir)
    return ids.where((F.col("feed") == feed) & F.col("snapshot_id").isNotNull()).select("snapshot_id").distinct()


def unlisted_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations reporting in a snapshot but missing from its station information."""
    return R.unlisted_stations(flatten_status(docs(spark, tables_dir, "status"), fields=["station_id"]),
                               flatten_info(docs(spark, tables_dir, "info"), fields=["station_id"]),
                               _snapshot_files(spark, tables_dir, "info"))


def silent_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations listed in a snapshot that sent no reading in it."""
    return R.silent_stations(flatten_status(docs(spark, tables_dir, "status"), fields=["station_id"]),
                             flatten_info(docs(spark, tables_dir, "info"), fields=["station_id", "capacity"]),
                             _snapshot_files(spark, tables_dir, "status")).select(
        "snapshot_id", "station_id", "capacity")


# Plain-SQL statements of the same results (DuckDB), used by the tests.
FILE_IDS = f"""
SELECT 'status' AS feed, file_path, file_modification_time,
       {duck.file_id('file_path', 'metadata.collected_at')} AS snapshot_id FROM status_docs
UNION ALL
SELECT 'info', file_path, file_modification_time,
       {duck.file_id('file_path', 'metadata.collected_at')} FROM info_docs
UNION ALL
SELECT 'weather', file_path, file_modification_time, {duck.path_id('file_path')} FROM weather_docs
"""

RUN_COMPLETENESS_SQL = f"""
SELECT snapshot_id, count_if(feed = 'status')::BIGINT AS n_status,
       count_if(feed = 'info')::BIGINT AS n_info, count_if(feed = 'weather')::BIGINT AS n_weather,
       count_if(feed = 'status') > 0 AND count_if(feed = 'info') > 0 AND count_if(feed = 'weather') > 0
         AS complete
FROM ({FILE_IDS}) WHERE snapshot_id IS NOT NULL GROUP BY snapshot_id
"""

PENDING_SNAPSHOTS_SQL = f"""
SELECT snapshot_id, n_status, n_info, n_weather FROM ({RUN_COMPLETENESS_SQL})
WHERE complete AND snapshot_id NOT IN (SELECT snapshot_id FROM processed_readings)
"""

SNAPSHOT_EXISTS_SQL = f"""
SELECT a.snapshot_id, coalesce(p.n, 0)::BIGINT AS stored_rows, coalesce(p.n, 0) > 0 AS exists
FROM (SELECT DISTINCT snapshot_id FROM ({FILE_IDS}) WHERE feed = 'status' AND snapshot_id IS NOT NULL) a
LEFT JOIN (SELECT snapshot_id, count(*) AS n FROM processed_readings GROUP BY 1) p USING (snapshot_id)
"""

DUPLICATE_RAW_SNAPSHOTS_SQL = f"""
SELECT feed, snapshot_id, count(*)::BIGINT AS n_files, list_sort(list(file_path)) AS file_paths
FROM ({FILE_IDS}) WHERE snapshot_id IS NOT NULL GROUP BY feed, snapshot_id HAVING count(*) >= 2
"""

RECORD_COUNT_MISMATCH_SQL = """
SELECT * FROM (
  SELECT 'status' AS feed, file_path, metadata.record_count AS record_count,
         len(data.data.stations)::BIGINT AS n_stations FROM status_docs
  UNION ALL
  SELECT 'info', file_path, metadata.record_count, len(data.data.stations)::BIGINT FROM info_docs)
WHERE record_count IS NULL OR n_stations IS NULL OR record_count <> n_stations
"""

FILE_LABEL_MISMATCH_SQL = f"""
SELECT * FROM (
  SELECT 'status' AS feed, file_path, {duck.path_id('file_path')} AS name_id,
         {duck.label_id('metadata.collected_at')} AS label_id FROM status_docs
  UNION ALL
  SELECT 'info', file_path, {duck.path_id('file_path')},
         {duck.label_id('metadata.collected_at')} FROM info_docs)
WHERE name_id IS NOT NULL AND label_id IS NOT NULL AND name_id <> label_id
"""

_KNOWN = ", ".join(str(c) for c in R.KNOWN_CODES)
FORECAST_GAPS_SQL = f"""
SELECT file_path, len(hourly.time)::INTEGER AS n_times,
       len(hourly.temperature_2m)::INTEGER AS n_temperatures,
       len(hourly.weather_code)::INTEGER AS n_codes,
       coalesce(len(list_distinct(list_filter(hourly.time, lambda x: x IS NOT NULL))), 0)::BIGINT AS n_labels,
       coalesce(len(list_filter(hourly.weather_code, lambda x: x IS NOT NULL AND x NOT IN ({_KNOWN}))), 0)::BIGINT
         AS unknown_codes,
       coalesce(NOT (len(hourly.time) = len(hourly.temperature_2m)
                     AND len(hourly.temperature_2m) = len(hourly.weather_code)), true) AS uneven
FROM weather_docs
"""

STALE_STATION_REPORTS_SQL = f"""
WITH lags AS (
  SELECT file_path, data.data.stations AS st,
         list_filter(list_transform(data.data.stations,
           lambda s: floor(epoch({duck.instant('metadata.collected_at')}))::BIGINT - s.last_reported),
           lambda x: x IS NOT NULL) AS l
  FROM status_docs)
SELECT file_path, coalesce(len(st), 0)::BIGINT AS n_entries,
       coalesce(len(list_filter(l, lambda x: x > 3600)), 0)::BIGINT AS n_stale,
       list_max(l)::BIGINT AS max_lag_seconds
FROM lags
"""

RAW_ZONE_DAILY_COUNTS_SQL = f"""
SELECT feed,
       CASE WHEN regexp_extract(file_path, '(^|/)year=(\\d{{4}})(/|$)', 2) <> ''
             AND regexp_extract(file_path, '(^|/)month=(\\d{{1,2}})(/|$)', 2) <> ''
             AND regexp_extract(file_path, '(^|/)day=(\\d{{1,2}})(/|$)', 2) <> ''
            THEN try_cast(make_date(
              CAST(regexp_extract(file_path, '(^|/)year=(\\d{{4}})(/|$)', 2) AS BIGINT),
              CAST(regexp_extract(file_path, '(^|/)month=(\\d{{1,2}})(/|$)', 2) AS BIGINT),
              CAST(regexp_extract(file_path, '(^|/)day=(\\d{{1,2}})(/|$)', 2) AS BIGINT)) AS DATE) END AS day,
       count(*)::BIGINT AS n_files, count(DISTINCT snapshot_id)::BIGINT AS n_snapshots,
       max(file_modification_time) AS last_arrival
FROM ({FILE_IDS}) GROUP BY ALL
"""

_FORM = f"""CASE WHEN x IS NULL THEN NULL
  WHEN {duck.local('x')} IS NULL THEN 'malformed'
  WHEN regexp_matches(x, '{R._UTC_SUFFIX}') THEN 'utc'
  WHEN regexp_matches(x, '{R._ANY_OFFSET}') THEN 'offset'
  WHEN regexp_matches(x, '{R._FRACTION}') THEN 'naive_fraction'
  ELSE 'naive' END"""

COLLECTION_LABEL_FORMS_SQL = f"""
SELECT feed, {_FORM} AS form, count(*)::BIGINT AS n_files, min(x) AS first_label, max(x) AS last_label
FROM (SELECT 'status' AS feed, metadata.collected_at AS x FROM status_docs
      UNION ALL SELECT 'info', metadata.collected_at FROM info_docs)
GROUP BY ALL
"""

UNLISTED_STATIONS_SQL = f"""
SELECT DISTINCT s.snapshot_id, s.station_id FROM ({duck.STATUS_ENTRIES}) s
WHERE s.snapshot_id IS NOT NULL AND s.station_id IS NOT NULL
  AND s.snapshot_id IN (SELECT snapshot_id FROM ({FILE_IDS}) WHERE feed = 'info')
  AND NOT EXISTS (SELECT 1 FROM ({duck.INFO_ENTRIES}) i
                  WHERE i.snapshot_id = s.snapshot_id AND i.station_id = s.station_id)
"""

SILENT_STATIONS_SQL = f"""
SELECT i.snapshot_id, i.station_id, min(i.capacity) AS capacity FROM ({duck.INFO_ENTRIES}) i
WHERE i.snapshot_id IS NOT NULL AND i.station_id IS NOT NULL
  AND i.snapshot_id IN (SELECT snapshot_id FROM ({FILE_IDS}) WHERE feed = 'status')
  AND NOT EXISTS (SELECT 1 FROM ({duck.STATUS_ENTRIES}) s
                  WHERE s.snapshot_id = i.snapshot_id AND s.station_id = i.station_id)
GROUP BY ALL
"""
