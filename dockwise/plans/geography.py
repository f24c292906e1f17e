"""Station geography jobs: nearest stations, proximity groups and zones.

Station locations come from the station-information files: for each
station, its first entry in the file that arrived last among those
listing it; stations without coordinates there are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise.operators import geo
from dockwise.operators.history import latest_locations
from dockwise.plans import duck
from dockwise.plans.common import docs


def station_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_locations(docs(spark, tables_dir, "info"))


def nearest_stations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each station's `k` nearest other stations by great-circle distance."""
    return geo.nearest_neighbors(spark, station_locations(spark, tables_dir), k)


def station_proximity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations grouped by chains of stations at most 200 metres apart."""
    return geo.proximity_components(spark, station_locations(spark, tables_dir), 200.0)


def station_location_clusters(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Stations partitioned into `k` geographic zones."""
    return geo.location_clusters(station_locations(spark, tables_dir), k)


# Plain-SQL statement of the nearest stations (DuckDB, by comparing every
# pair, which is fine for a check on small tables), used by the tests.
_LOCATIONS = f"""
(SELECT station_id, l.la AS lat, l.lo AS lon FROM (
   SELECT station_id, arg_max({{'la': lat, 'lo': lon}},
                              {{'m': file_modification_time, 'p': file_path, 'q': -position}}) AS l
   FROM ({duck.INFO_ENTRIES}) WHERE station_id IS NOT NULL GROUP BY station_id)
 WHERE l.la IS NOT NULL AND l.lo IS NOT NULL)
"""
_R = geo.EARTH_RADIUS_M
NEAREST_STATIONS_SQL = f"""
WITH loc AS {_LOCATIONS},
d AS (SELECT a.station_id, b.station_id AS neighbor_id,
             2 * {_R} * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
               AS distance_m
      FROM loc a JOIN loc b ON a.station_id <> b.station_id)
SELECT station_id, rank::INTEGER AS rank, neighbor_id, distance_m FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbor_id) AS rank FROM d)
WHERE rank <= 5
"""
