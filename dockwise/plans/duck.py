"""DuckDB expressions for the same label and key rules, used to state in
plain SQL what several jobs return (each job module keeps its statement
next to its code, and the tests compare the two).

Tables are expected as views under their own names: status_docs,
info_docs, weather_docs, feed_responses, processed_readings.
"""

from __future__ import annotations

from dockwise.functions.labels import LABEL_PATTERN

_OFFSET = r"(Z|[+-]\d{2}:?\d{2})$"


def local(x: str) -> str:
    """Written date-time of a label as TIMESTAMP, offset dropped; null if malformed."""
    return (f"(CASE WHEN regexp_full_match({x}, '{LABEL_PATTERN}') THEN "
            f"try_cast(replace(regexp_replace({x}, '{_OFFSET}', ''), 'T', ' ') AS TIMESTAMP) END)")


def offset_seconds(x: str) -> str:
    o = f"regexp_replace(regexp_extract({x}, '{_OFFSET}', 1), ':', '')"
    return (f"(CASE WHEN regexp_extract({x}, '{_OFFSET}', 1) IN ('', 'Z') THEN 0 ELSE "
            f"(CASE WHEN left({o}, 1) = '-' THEN -1 ELSE 1 END) * "
            f"(CAST(substr({o}, 2, 2) AS INTEGER) * 3600 + CAST(substr({o}, 4, 2) AS INTEGER) * 60) END)")


def instant(x: str) -> str:
    """The instant of a label, as a naive UTC TIMESTAMP."""
    return f"({local(x)} - to_seconds({offset_seconds(x)}))"


def hour_match(x: str) -> str:
    return f"date_trunc('hour', {instant(x)})"


def label_id(x: str) -> str:
    return f"(strftime({local(x)}, '%Y%m%dT%H%M%S') || 'Z')"


def path_id(p: str) -> str:
    return (rf"coalesce(nullif(regexp_extract({p}, 'snapshot_(\d{{8}}T\d{{6}}Z)\.json', 1), ''), "
            rf"nullif(regexp_extract({p}, 'snapshot=(\d{{8}}T\d{{6}}Z)(/|$)', 1), ''))")


def file_id(p: str, x: str | None) -> str:
    return f"coalesce({path_id(p)}, {label_id(x)})" if x else path_id(p)


def distance_m(a: str, b: str) -> str:
    """Great-circle distance between the locations of two table aliases."""
    return (f"(2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians({b}.lat - {a}.lat) / 2), 2) "
            f"+ cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)))))")


# The weather-code table as an inline VALUES list.
def codes_table() -> str:
    from dockwise.functions.weather_codes import WEATHER_CODES
    rows = ", ".join(f"({c}, '{label}')" for c, label in WEATHER_CODES)
    return f"(SELECT * FROM (VALUES {rows}) AS t(weather_code, weather_description))"


STATUS_ENTRIES = f"""
SELECT file_path, file_modification_time, {file_id('file_path', 'metadata.collected_at')} AS snapshot_id,
       metadata.collected_at AS collected_at, u.pos AS position, u.s.station_id AS station_id,
       u.s.numBikesAvailable AS numBikesAvailable, u.s.numDocksAvailable AS numDocksAvailable,
       u.s.is_installed AS is_installed, u.s.is_renting AS is_renting, u.s.is_returning AS is_returning,
       u.s.last_reported AS last_reported
FROM status_docs, LATERAL (SELECT unnest(data.data.stations) AS s,
                                  generate_subscripts(data.data.stations, 1) - 1 AS pos) u
"""

INFO_ENTRIES = f"""
SELECT file_path, file_modification_time, {file_id('file_path', 'metadata.collected_at')} AS snapshot_id,
       metadata.collected_at AS collected_at, u.pos AS position, u.s.station_id AS station_id,
       u.s.capacity AS capacity, u.s.lat AS lat, u.s.lon AS lon, u.s.name AS name
FROM info_docs, LATERAL (SELECT unnest(data.data.stations) AS s,
                                generate_subscripts(data.data.stations, 1) - 1 AS pos) u
"""

FORECAST_ROWS = f"""
SELECT w.file_path, w.file_modification_time, {path_id('w.file_path')} AS snapshot_id, i AS position,
       w.hourly.time[i + 1] AS weather_time, w.hourly.temperature_2m[i + 1] AS temperature,
       w.hourly.weather_code[i + 1] AS weather_code, c.weather_description
FROM weather_docs w,
     range(greatest(len(w.hourly.time), len(w.hourly.temperature_2m), len(w.hourly.weather_code))) t(i)
     LEFT JOIN {codes_table()} c ON c.weather_code = w.hourly.weather_code[i + 1]
WHERE w.hourly.time IS NOT NULL AND w.hourly.temperature_2m IS NOT NULL
  AND w.hourly.weather_code IS NOT NULL
"""


def enriched(local_time: bool = False) -> str:
    """The enriched readings, as a SELECT."""
    if local_time:
        cond = ("f.weather_time = strftime(timezone('Europe/Paris', "
                "timezone('UTC', r.hour_match)), '%Y-%m-%dT%H:00')")
    else:
        cond = "date_trunc('hour', try_cast(replace(f.weather_time, 'T', ' ') AS TIMESTAMP)) = r.hour_match"
    return f"""
SELECT r.hour_match, r.station_id, r.num_bikes_available, r.num_docks_available, r.is_installed,
       r.is_renting, r.is_returning, r.collected_at, i.capacity, i.lat, i.lon, i.name,
       f.weather_code, f.temperature, f.weather_time, f.weather_description, r.snapshot_id
FROM (SELECT snapshot_id, {hour_match('collected_at')} AS hour_match, station_id,
             numBikesAvailable AS num_bikes_available, numDocksAvailable AS num_docks_available,
             is_installed, is_renting, is_returning, collected_at
      FROM ({STATUS_ENTRIES})) r
LEFT JOIN ({INFO_ENTRIES}) i ON i.snapshot_id = r.snapshot_id AND i.station_id = r.station_id
LEFT JOIN ({FORECAST_ROWS}) f ON f.snapshot_id = r.snapshot_id AND {cond}
"""
