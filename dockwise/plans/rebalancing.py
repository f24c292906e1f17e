"""Rebalancing jobs: needs per hour of the week, the moves that meet them
now, and where riders were left without a bike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise.operators import rebalancing as R
from dockwise.plans import duck
from dockwise.plans.common import processed
from dockwise.plans.geography import _LOCATIONS, station_locations
from dockwise.plans.histories import CURRENT_STATION_STATE_SQL, current_station_state
from dockwise.plans.processed_reports import STATION_WEEKLY_PROFILE_SQL, station_weekly_profile


def station_rebalancing_needs(spark: SparkSession, tables_dir: str, target_fill: float = 0.5) -> DataFrame:
    """Bikes to add to or remove from each station for every hour of the coming week."""
    return R.station_needs(current_station_state(spark, tables_dir), station_weekly_profile(spark, tables_dir), target_fill)


def plan_bike_moves(spark: SparkSession, tables_dir: str, target_fill: float = 0.5) -> DataFrame:
    """Which stations hand how many bikes to which others now, shortest ways first."""
    return R.plan_moves(spark, R.current_needs(current_station_state(spark, tables_dir), target_fill),
                        station_locations(spark, tables_dir))


def unserved_stations(spark: SparkSession, tables_dir: str, radius_m: float = 500.0) -> DataFrame:
    """How often each station was empty while no station within `radius_m` had a bike."""
    return R.unserved(processed(spark, tables_dir), station_locations(spark, tables_dir), radius_m)


# Plain-SQL statements of the same results (DuckDB), used by the tests.
_LOCAL = f"timezone('Europe/Paris', timezone('UTC', {duck.instant('collected_at')}))"
STATION_REBALANCING_NEEDS_SQL = f"""
WITH s AS (SELECT station_id, num_bikes_available AS bikes, num_bikes_available + num_docks_available AS places,
                  isodow({_LOCAL})::INTEGER AS dow, hour({_LOCAL})::INTEGER AS h
           FROM ({CURRENT_STATION_STATE_SQL}) WHERE is_installed = 1 AND num_bikes_available + num_docks_available > 0),
p AS (SELECT station_id, local_dow, local_hour, round(avg_bikes)::BIGINT AS typical FROM ({STATION_WEEKLY_PROFILE_SQL})),
hours AS (SELECT station_id, local_dow, local_hour FROM p UNION SELECT station_id, dow, h FROM s),
e AS (SELECT station_id, local_dow, local_hour, places,
             CASE WHEN local_dow = dow AND local_hour = h THEN bikes
                  WHEN n.typical IS NULL THEN p.typical ELSE bikes + p.typical - n.typical END AS expected
      FROM hours JOIN s USING (station_id) LEFT JOIN p USING (station_id, local_dow, local_hour)
      LEFT JOIN p n ON n.station_id = s.station_id AND n.local_dow = dow AND n.local_hour = h)
SELECT station_id, local_dow, local_hour, greatest(0, least(expected, places))::BIGINT AS expected_bikes,
       round(0.5 * places)::BIGINT AS target_bikes,
       round(0.5 * places)::BIGINT - greatest(0, least(expected, places))::BIGINT AS bikes_to_add
FROM e
"""
UNSERVED_STATIONS_SQL = f"""
WITH loc AS {_LOCATIONS},
c AS (SELECT snapshot_id, station_id, max(num_bikes_available) AS bikes
      FROM processed_readings JOIN loc USING (station_id)
      WHERE is_installed = 1 AND num_bikes_available IS NOT NULL GROUP BY ALL),
near AS (SELECT a.station_id, b.station_id AS other FROM loc a JOIN loc b ON a.station_id <> b.station_id
         WHERE {duck.distance_m('a', 'b')} <= 500)
SELECT station_id, count(*)::BIGINT AS empty_snapshots, count_if(NOT served)::BIGINT AS unserved_snapshots
FROM (SELECT station_id, EXISTS (SELECT 1 FROM near n JOIN c o ON o.station_id = n.other
                                 WHERE n.station_id = c.station_id AND o.snapshot_id = c.snapshot_id AND o.bikes > 0) AS served
      FROM c WHERE bikes = 0)
GROUP BY station_id
"""
