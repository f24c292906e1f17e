"""History jobs: station attribute changes and versions, latest station
state, forecast revisions, and drift between stored and fresh enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise.operators import history as H
from dockwise.operators.enrich import enrich_snapshots
from dockwise.plans import duck
from dockwise.plans.common import docs, processed, raw_zone
from dockwise.session import new_work_dir
from dockwise.sources.published import publish, read_published


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    info = docs(spark, tables_dir, "info")
    return H.station_listings(H.listing_candidates(info), H.snapshot_instants(info))


def station_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a station's capacity, name or coordinates between
    consecutive station-information snapshots."""
    return H.attribute_changes(_listings(spark, tables_dir))


def station_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versioned station dimension built from every info file."""
    return H.station_versions(_listings(spark, tables_dir))


def current_station_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's reading from the most recent status file."""
    return H.current_state(docs(spark, tables_dir, "status"))


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much successive forecasts of each hour label disagreed."""
    return H.forecast_revisions(docs(spark, tables_dir, "weather"))


def latest_forecast_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The freshest forecast for each hour label."""
    return H.latest_forecasts(docs(spark, tables_dir, "weather"))


def publish_station_board(spark: SparkSession, status: DataFrame, info: DataFrame, weather: DataFrame,
                          root: str) -> DataFrame:
    """Publish the availability of every station, for a service to read, and return it."""
    board = H.station_board(H.current_state(status), H.latest_listings(info, ["name", "capacity", "lat", "lon"]), H.latest_forecasts(weather))
    publish(board, root)
    return read_published(spark, root)


def station_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published board of all stations: latest bikes and docks, place and current weather."""
    return publish_station_board(spark, *raw_zone(spark, tables_dir), new_work_dir(spark, "board"))


def raw_processed_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored snapshots compared with a fresh enrichment of their raw files."""
    return H.drift(processed(spark, tables_dir), enrich_snapshots(*raw_zone(spark, tables_dir)))


# Plain-SQL statements of the same results (DuckDB), used by the tests.
_LISTINGS = f"""
(WITH files AS (
   SELECT {duck.file_id('file_path', 'metadata.collected_at')} AS snapshot_id,
          {duck.instant('metadata.collected_at')} AS instant, data.data.stations AS st
   FROM info_docs),
 inst AS (SELECT snapshot_id, min(instant) AS instant FROM files
          WHERE snapshot_id IS NOT NULL AND instant IS NOT NULL GROUP BY 1),
 entries AS (SELECT snapshot_id, u.s.station_id AS station_id, u.s.capacity AS capacity,
                    u.s.name AS name, u.s.lat AS lat, u.s.lon AS lon
             FROM files, LATERAL (SELECT unnest(st) AS s) u
             WHERE snapshot_id IS NOT NULL AND instant IS NOT NULL),
 picks AS (SELECT station_id, snapshot_id,
                  arg_min({{'c': capacity, 'n': name, 'la': lat, 'lo': lon}},
                          {{'a': capacity IS NULL, 'b': capacity, 'c': name IS NULL, 'd': name,
                            'e': lat IS NULL, 'f': lat, 'g': lon IS NULL, 'h': lon}}) AS p
           FROM entries WHERE station_id IS NOT NULL GROUP BY 1, 2)
 SELECT station_id, snapshot_id, instant, p.c AS capacity, p.n AS name, p.la AS lat, p.lo AS lon
 FROM picks JOIN inst USING (snapshot_id))
"""

_ORDER = "OVER (PARTITION BY station_id ORDER BY instant, snapshot_id)"
_DIFF = " OR ".join(f"lag({a}) {_ORDER} IS DISTINCT FROM {a}" for a in H.ATTRIBUTES)

STATION_ATTRIBUTE_CHANGES_SQL = f"""
SELECT station_id, snapshot_id, changed_at, old_capacity, new_capacity, old_name, new_name,
       old_lat, new_lat, old_lon, new_lon
FROM (SELECT station_id, snapshot_id, instant AS changed_at,
             {', '.join(f'lag({a}) {_ORDER} AS old_{a}, {a} AS new_{a}' for a in H.ATTRIBUTES)},
             lag(snapshot_id) {_ORDER} IS NOT NULL AND ({_DIFF}) AS changed
      FROM {_LISTINGS})
WHERE changed
"""

STATION_HISTORY_SCD2_SQL = f"""
SELECT station_id, valid_from, lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from) IS NULL AS is_current,
       capacity, name, lat, lon
FROM (SELECT station_id, instant AS valid_from, capacity, name, lat, lon,
             lag(snapshot_id) {_ORDER} IS NULL OR ({_DIFF}) AS starts
      FROM {_LISTINGS})
WHERE starts
"""

CURRENT_STATION_STATE_SQL = f"""
SELECT station_id, arg_max({{'s': snapshot_id, 'c': collected_at, 'b': numBikesAvailable,
                            'd': numDocksAvailable, 'i': is_installed, 'r': is_renting,
                            'rt': is_returning, 'l': last_reported}},
                           {{'t': {duck.instant('collected_at')}, 'm': file_modification_time,
                             'p': file_path, 'q': position}}) AS e
FROM ({duck.STATUS_ENTRIES})
WHERE station_id IS NOT NULL AND {duck.instant('collected_at')} IS NOT NULL
GROUP BY station_id
"""
CURRENT_STATION_STATE_SQL = f"""
SELECT station_id, e.s AS snapshot_id, e.c AS collected_at, e.b AS num_bikes_available,
       e.d AS num_docks_available, e.i AS is_installed, e.r AS is_renting, e.rt AS is_returning,
       e.l AS last_reported
FROM ({CURRENT_STATION_STATE_SQL})
"""

FORECAST_REVISIONS_SQL = f"""
SELECT weather_time, count(*)::BIGINT AS n_forecasts, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, max(temperature) - min(temperature) AS spread,
       count(DISTINCT weather_code)::BIGINT AS n_codes
FROM ({duck.FORECAST_ROWS}) WHERE weather_time IS NOT NULL GROUP BY weather_time
"""

LATEST_FORECAST_PER_HOUR_SQL = f"""
SELECT weather_time, v.t AS temperature, v.c AS weather_code, v.d AS weather_description, v.p AS file_path
FROM (SELECT weather_time,
             arg_max({{'t': temperature, 'c': weather_code, 'd': weather_description, 'p': file_path}},
                     {{'m': file_modification_time, 'p': file_path, 'q': -position}}) AS v
      FROM ({duck.FORECAST_ROWS}) WHERE weather_time IS NOT NULL GROUP BY weather_time)
"""

_VALS = """(SELECT snapshot_id, station_id,
        list_sort(list(DISTINCT {{'b': num_bikes_available, 'd': num_docks_available}})) AS vals
 FROM {src} WHERE station_id IS NOT NULL
   AND snapshot_id IN (SELECT snapshot_id FROM processed_readings
                       INTERSECT SELECT snapshot_id FROM ({fresh}))
 GROUP BY 1, 2)"""

RAW_PROCESSED_DRIFT_SQL = f"""
WITH fresh AS ({duck.enriched()}),
common AS (SELECT DISTINCT snapshot_id FROM processed_readings
           INTERSECT SELECT DISTINCT snapshot_id FROM fresh),
s AS {_VALS.format(src='processed_readings', fresh='SELECT snapshot_id FROM fresh')},
f AS {_VALS.format(src='fresh', fresh='SELECT snapshot_id FROM fresh')},
j AS (SELECT coalesce(s.snapshot_id, f.snapshot_id) AS snapshot_id, s.vals AS sv, f.vals AS fv
      FROM s FULL JOIN f ON s.snapshot_id = f.snapshot_id AND s.station_id = f.station_id)
SELECT c.snapshot_id, coalesce(count(sv), 0)::BIGINT AS stations_stored,
       coalesce(count(fv), 0)::BIGINT AS stations_raw,
       coalesce(count_if(fv IS NULL AND sv IS NOT NULL), 0)::BIGINT AS only_stored,
       coalesce(count_if(sv IS NULL AND fv IS NOT NULL), 0)::BIGINT AS only_raw,
       coalesce(count_if(sv IS NOT NULL AND fv IS NOT NULL AND sv IS DISTINCT FROM fv), 0)::BIGINT AS changed
FROM common c LEFT JOIN j USING (snapshot_id) GROUP BY c.snapshot_id
"""

STATION_BOARD_SQL = f"""
SELECT station_id, l.n AS name, l.c AS capacity, l.la AS lat, l.lo AS lon, collected_at, num_bikes_available,
       num_docks_available, is_installed, is_renting, is_returning, weather_time, temperature, weather_description
FROM (SELECT *, strftime(timezone('Europe/Paris', timezone('UTC', {duck.instant('collected_at')})),
                         '%Y-%m-%dT%H:00') AS weather_time
      FROM ({CURRENT_STATION_STATE_SQL})) s
LEFT JOIN (SELECT station_id, arg_max({{'n': name, 'c': capacity, 'la': lat, 'lo': lon}},
                                      {{'m': file_modification_time, 'p': file_path, 'q': -position}}) AS l
           FROM ({duck.INFO_ENTRIES}) WHERE station_id IS NOT NULL GROUP BY station_id) USING (station_id)
LEFT JOIN (SELECT weather_time, temperature, weather_description FROM ({LATEST_FORECAST_PER_HOUR_SQL})) USING (weather_time)
"""
