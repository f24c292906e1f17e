"""Estimates over stored readings: sketches and next-hour predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise.operators import approx, features, models
from dockwise.plans.common import distinct_processed, docs
from dockwise.plans.geography import NEAREST_STATIONS_SQL, nearest_stations
from dockwise.session import written

# Hours from this instant on are predicted; earlier hours train the models.
PREDICTION_START = "2024-11-06 00:00:00"


def approx_bikes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of free bikes per station."""
    return approx.bikes_quantiles(distinct_processed(spark, tables_dir))


def approx_distinct_stations_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per UTC day."""
    return approx.distinct_stations_daily(docs(spark, tables_dir, "status"))


def approx_top_empty_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations holding a large share of all empty readings."""
    return approx.heavy_empty_stations(distinct_processed(spark, tables_dir))


def forecast_bikes_next_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's free bikes in the next UTC hour, learned from earlier hours."""
    return models.next_hour_bikes(distinct_processed(spark, tables_dir), PREDICTION_START)


def predict_station_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a station runs empty in the next UTC hour."""
    return models.next_hour_empty(distinct_processed(spark, tables_dir), PREDICTION_START)


def build_forecast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored feature table of availability forecasts: a row per station and hour."""
    return written(features.forecast_features(distinct_processed(spark, tables_dir), nearest_stations(spark, tables_dir)),
                   "forecast-features")


def station_usage_groups(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Stations grouped by how full they are through the day."""
    return features.usage_groups(distinct_processed(spark, tables_dir), k)


BUILD_FORECAST_FEATURES_SQL = f"""
WITH h AS (
  SELECT station_id, hour_match, avg(num_bikes_available) AS bikes, avg(temperature) AS temperature,
         avg(CASE WHEN weather_code IS NOT NULL THEN (weather_code BETWEEN 51 AND 99)::INT END) AS wet_share,
         timezone('Europe/Paris', hour_match) AS local
  FROM (SELECT DISTINCT * FROM processed_readings)
  WHERE station_id IS NOT NULL AND hour_match IS NOT NULL AND num_bikes_available IS NOT NULL
  GROUP BY station_id, hour_match),
near AS ({NEAREST_STATIONS_SQL})
SELECT h.station_id, h.hour_match, h.bikes, a.bikes, b.bikes, c.bikes,
       avg(h.bikes) OVER (PARTITION BY h.station_id, hour(h.local) ORDER BY h.hour_match
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       s.bikes, isodow(h.local)::INT, hour(h.local)::INT, h.temperature, h.wet_share, n.bikes
FROM h
LEFT JOIN h a ON a.station_id = h.station_id AND a.hour_match = h.hour_match - INTERVAL 1 HOUR
LEFT JOIN h b ON b.station_id = h.station_id AND b.hour_match = h.hour_match - INTERVAL 24 HOUR
LEFT JOIN h c ON c.station_id = h.station_id AND c.hour_match = h.hour_match - INTERVAL 168 HOUR
LEFT JOIN h n ON n.station_id = h.station_id AND n.hour_match = h.hour_match + INTERVAL 1 HOUR
LEFT JOIN (SELECT near.station_id, x.hour_match, sum(x.bikes) AS bikes
           FROM near JOIN h x ON x.station_id = near.neighbor_id GROUP BY ALL) s
  ON s.station_id = h.station_id AND s.hour_match = h.hour_match
"""

# Plain-SQL statement of the heavy hitters (DuckDB, exact counts), used by the tests.
APPROX_TOP_EMPTY_STATIONS_SQL = """
SELECT station_id, c AS est_empty FROM (
  SELECT station_id, count(*)::BIGINT AS c, sum(count(*)) OVER () AS total
  FROM (SELECT DISTINCT * FROM processed_readings)
  WHERE station_id IS NOT NULL AND is_installed = 1 AND num_bikes_available = 0
  GROUP BY station_id)
WHERE c >= 0.01 * total
"""
