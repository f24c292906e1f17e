"""Jobs that find and fill what hourly collection left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.functions.labels import hour_bucket
from dockwise.operators import recovery
from dockwise.operators.enrich import READING_FIELDS
from dockwise.operators.flatten import flatten_status, tag_snapshots
from dockwise.operators.ingest import accepted_labels
from dockwise.operators.raw_checks import file_ids, pending_runs, run_completeness
from dockwise.plans import duck
from dockwise.plans.common import docs, processed, processed_path, raw_zone, responses
from dockwise.plans.histories import LATEST_FORECAST_PER_HOUR_SQL
from dockwise.plans.incremental import chosen, docs_of, stored_among, with_partitions
from dockwise.plans.ingest_jobs import RESPONSE_ERRORS
from dockwise.plans.raw_zone_reports import PENDING_SNAPSHOTS_SQL
from dockwise.schemas import PARTITION_COLUMNS
from dockwise.session import configure, new_work_dir, written
from dockwise.sources.processed import append_processed, scan_processed, write_processed

# One forecast per hour of 20 years, a few MB; more are joined by a shuffle.
MAX_BROADCAST_HOURS = 200_000


def missing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours without stored readings, and what could still fill each."""
    stored = processed(spark, tables_dir)
    files = tag_snapshots(docs(spark, tables_dir, "status")).select(
        "snapshot_id", hour_bucket(F.col("metadata.collected_at")).alias("hour_match"))
    fetches = accepted_labels(responses(spark, tables_dir), "status").select(
        hour_bucket(F.col("collected_at")).alias("hour_match"))
    return recovery.missing_hours(stored.select("hour_match"), files,
                                  pending_runs(file_ids(*raw_zone(spark, tables_dir)), stored), fetches)


def recover_runs(spark: SparkSession, status: DataFrame, info: DataFrame, weather: DataFrame,
                 stored: DataFrame, out_root: str) -> DataFrame:
    """Append the runs that will never be complete, and return their rows.

    These are runs with a status file but no station information or no
    forecast of their id, of which nothing is stored.  The missing feed is
    replaced by the station information collected nearest in time, or by the
    latest forecast of the hour.  Running the job again appends nothing.
    """
    configure(spark)
    runs = written(run_completeness(file_ids(status, info, weather)).where("n_status > 0 and not complete").select(
        "snapshot_id", (F.col("n_info") > 0).alias("has_info"), (F.col("n_weather") > 0).alias("has_weather")),
        "incomplete")
    lost = written(runs.join(stored_among(stored, runs), "snapshot_id", "left_anti"), "incomplete")
    todo = chosen(lost)
    wanted = docs_of(status, todo)
    without_info = tag_snapshots(wanted).join(lost.where("not has_info"), "snapshot_id", "left_semi")
    nearest = written(recovery.nearest_files(recovery.info_instants(without_info), recovery.info_instants(info)),
                      "nearest")
    nearest_info = info.join(nearest.select("file_path").distinct(), "file_path", "left_semi")
    readings = flatten_status(wanted, fields=READING_FIELDS).join(lost, "snapshot_id")
    batch = recovery.enrich_with_substitutes(readings, docs_of(info, todo), nearest, nearest_info,
                                             docs_of(weather, todo, has_label=False), weather)
    return append_processed(with_partitions(batch), out_root)


def recover_incomplete_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows added for runs that lack station information or a forecast."""
    return recover_runs(spark, *raw_zone(spark, tables_dir), scan_processed(spark, processed_path(tables_dir)),
                        new_work_dir(spark, "processed"))


def correct_weather(spark: SparkSession, rows: DataFrame, weather: DataFrame, out_root: str) -> DataFrame:
    """Rewrite a processed table at `out_root` with the forecast of each
    reading's true local hour.  Running the job again changes nothing."""
    forecasts = written(recovery.forecasts_by_label(rows, weather), "forecasts")
    if forecasts.count() <= MAX_BROADCAST_HOURS:
        forecasts = F.broadcast(forecasts)
    write_processed(recovery.with_local_weather(rows, forecasts), out_root, mode="overwrite")
    return scan_processed(spark, out_root)


def correct_stored_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed table with its weather matched in local time."""
    weather = docs(spark, tables_dir, "weather")
    return correct_weather(spark, scan_processed(spark, processed_path(tables_dir)), weather,
                           new_work_dir(spark, "corrected"))


# Plain-SQL statements of the same results (DuckDB), used by the tests.
_FILES = f"""
SELECT file_path, {duck.file_id('file_path', 'metadata.collected_at')} AS snapshot_id,
       {duck.instant('metadata.collected_at')} AS instant, {duck.hour_match('metadata.collected_at')} AS hour_match
"""
MISSING_HOURS_SQL = f"""
WITH files AS ({_FILES} FROM status_docs),
stored AS (SELECT DISTINCT timezone('UTC', hour_match) AS hour_match FROM processed_readings),
span AS (SELECT min(hour_match) AS low, max(hour_match) AS high
         FROM (SELECT hour_match FROM files UNION ALL SELECT hour_match FROM stored))
SELECT h AS hour_match, CASE
  WHEN h IN (SELECT hour_match FROM files WHERE hour_match IS NOT NULL AND snapshot_id IN (
    SELECT snapshot_id FROM ({PENDING_SNAPSHOTS_SQL}))) THEN 'pending'
  WHEN h IN (SELECT hour_match FROM files WHERE hour_match IS NOT NULL) THEN 'incomplete'
  WHEN h IN (SELECT {duck.hour_match('collected_at')} FROM ({RESPONSE_ERRORS})
             WHERE feed = 'status' AND error IS NULL AND collected_at IS NOT NULL) THEN 'logged'
  ELSE 'lost' END AS source
FROM (SELECT unnest(generate_series(low, high, INTERVAL 1 HOUR)) AS h FROM span)
WHERE h NOT IN (SELECT hour_match FROM stored WHERE hour_match IS NOT NULL)
"""

_PARTS = ", ".join(f"strftime({duck.local('e.collected_at')}, '{fmt}') AS {name}"
                   for name, fmt in zip(PARTITION_COLUMNS, ["%Y", "%m", "%d", "%H"]))
RECOVER_INCOMPLETE_RUNS_SQL = f"""
WITH s AS ({_FILES} FROM status_docs), i AS ({_FILES} FROM info_docs),
w AS (SELECT DISTINCT {duck.path_id('file_path')} AS snapshot_id FROM weather_docs),
lost AS (SELECT *, snapshot_id IN (SELECT snapshot_id FROM i WHERE snapshot_id IS NOT NULL) AS has_info,
                snapshot_id IN (SELECT snapshot_id FROM w WHERE snapshot_id IS NOT NULL) AS has_weather
         FROM s WHERE snapshot_id IS NOT NULL
         AND snapshot_id NOT IN (SELECT snapshot_id FROM processed_readings)),
ranked AS (SELECT lost.file_path, i.file_path AS info_path, row_number() OVER (
             PARTITION BY lost.file_path
             ORDER BY abs(epoch_us(lost.instant) - epoch_us(i.instant)), i.instant, i.file_path) AS n
           FROM lost JOIN i ON NOT has_info AND lost.instant IS NOT NULL AND i.instant IS NOT NULL),
entries AS ({duck.INFO_ENTRIES}), forecasts AS ({duck.FORECAST_ROWS}),
latest AS ({LATEST_FORECAST_PER_HOUR_SQL})
SELECT l.hour_match, e.station_id, e.numBikesAvailable, e.numDocksAvailable, e.is_installed, e.is_renting,
       e.is_returning, e.collected_at, a.capacity, a.lat, a.lon, a.name,
       CASE WHEN has_weather THEN f.weather_code ELSE t.weather_code END,
       CASE WHEN has_weather THEN f.temperature ELSE t.temperature END,
       CASE WHEN has_weather THEN f.weather_time ELSE t.weather_time END,
       CASE WHEN has_weather THEN f.weather_description ELSE t.weather_description END, l.snapshot_id, {_PARTS}
FROM lost l JOIN ({duck.STATUS_ENTRIES}) e USING (file_path)
LEFT JOIN ranked r ON r.file_path = l.file_path AND r.n = 1
LEFT JOIN entries a ON a.station_id = e.station_id
  AND CASE WHEN has_info THEN a.snapshot_id = l.snapshot_id ELSE a.file_path = r.info_path END
LEFT JOIN forecasts f ON has_weather AND f.snapshot_id = l.snapshot_id
  AND date_trunc('hour', try_cast(replace(f.weather_time, 'T', ' ') AS TIMESTAMP)) = l.hour_match
LEFT JOIN latest t ON t.weather_time = strftime(l.hour_match, '%Y-%m-%dT%H:00')
WHERE NOT (has_info AND has_weather)
"""

CORRECT_STORED_WEATHER_SQL = f"""
WITH chosen AS (
  SELECT weather_time, weather_code, temperature, 0 AS rank FROM ({LATEST_FORECAST_PER_HOUR_SQL})
  UNION ALL
  SELECT weather_time, weather_code, temperature, row_number() OVER (
    PARTITION BY weather_time ORDER BY snapshot_id DESC, temperature NULLS LAST, weather_code NULLS LAST)
  FROM processed_readings WHERE weather_time IS NOT NULL),
best AS (SELECT * FROM chosen QUALIFY row_number() OVER (PARTITION BY weather_time ORDER BY rank) = 1)
SELECT p.* REPLACE (b.weather_code AS weather_code, b.temperature AS temperature, b.weather_time AS weather_time,
                    c.weather_description AS weather_description)
FROM processed_readings p
LEFT JOIN best b ON b.weather_time = strftime(timezone('Europe/Paris', p.hour_match), '%Y-%m-%dT%H:00')
LEFT JOIN {duck.codes_table()} c ON c.weather_code = b.weather_code
"""
