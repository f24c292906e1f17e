"""Approximate aggregates over readings.

Quantiles use Spark's mergeable quantile summaries (`percentile_approx`)
and distinct counts HyperLogLog++ (`approx_count_distinct`); both are
partial aggregates, so a group holding a large share of the rows is
summarised inside each task and only the small sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.functions.labels import label_instant


def bikes_quantiles(readings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per station: readings, and approximate median and 90th percentile of
    free bikes (rank error at most 1/accuracy of the station's readings)."""
    kept = readings.where(F.col("station_id").isNotNull() & F.col("num_bikes_available").isNotNull())
    q = F.percentile_approx("num_bikes_available", [0.5, 0.9], accuracy)
    return (kept.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n_readings"), q.alias("q"))
            .select("station_id", "n_readings", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def distinct_stations_daily(status_docs: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Per UTC day of collection: status files, and an estimate of the
    distinct stations reporting in them."""
    files = status_docs.select(
        F.to_date(label_instant(F.col("metadata.collected_at"))).alias("day"),
        F.col("data.data.stations").alias("stations")).where(F.col("day").isNotNull())
    n_files = files.groupBy("day").agg(F.count(F.lit(1)).alias("n_files"))
    stations = (files.select("day", F.explode("stations.station_id").alias("station_id"))
                .groupBy("day").agg(F.approx_count_distinct("station_id", relative_error).alias("approx_stations")))
    return n_files.join(stations, "day", "left").select(
        "day", "n_files", F.coalesce("approx_stations", F.lit(0)).cast("bigint").alias("approx_stations"))


def heavy_empty_stations(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Stations holding at least `share` of all empty readings (installed,
    no bike), with their counts.

    Counts are partial aggregates per station, kept so that the total (one
    number) and the share test read them without counting again.
    """
    empty = readings.where(F.col("station_id").isNotNull() & (F.col("is_installed") == 1)
                           & (F.col("num_bikes_available") == 0))
    counts = empty.groupBy("station_id").agg(F.count(F.lit(1)).alias("est_empty")).checkpoint()
    # One number: the total of empty readings.
    total = counts.agg(F.sum("est_empty")).first()[0] or 0
    return counts.where(F.col("est_empty") >= F.lit(share * total)).select("station_id", "est_empty")
