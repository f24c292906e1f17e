"""Features that describe stations: a table to learn forecasts from, and the
daily rhythm by which stations are grouped."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.operators.enrich import LOCAL_ZONE
from dockwise.session import written

# Groupings from this many random starts are compared.
STARTS = 8


def _counted(readings: DataFrame) -> DataFrame:
    return readings.where("station_id is not null and hour_match is not null and num_bikes_available is not null")


def forecast_features(readings: DataFrame, neighbours: DataFrame) -> DataFrame:
    """A row per station and hour with readings: what is known at that hour,
    and the bikes one hour later (`next_bikes`), the value to learn.

    `neighbours` has `station_id` and `neighbor_id`.  Readings are
    aggregated per station and hour first, so a station's history is one short
    row per hour.
    """
    local = F.from_utc_timestamp("hour_match", LOCAL_ZONE)
    wet = F.when(F.col("weather_code").isNotNull(), F.col("weather_code").between(51, 99).cast("double"))
    hourly = written(_counted(readings).groupBy("station_id", "hour_match").agg(
        F.avg("num_bikes_available").alias("bikes"), F.avg("temperature").alias("temperature"),
        F.avg(wet).alias("wet_share")), "station-hours")
    hourly = hourly.select("*", (F.weekday(local) + 1).alias("local_dow"), F.hour(local).alias("local_hour"),
                           F.floor(F.unix_seconds("hour_match") / 3600).alias("hours"))
    by_hour = Window.partitionBy("station_id").orderBy("hours")
    same_hour = Window.partitionBy("station_id", "local_hour").orderBy("hours")

    def bikes_at(hours: int) -> Column:
        return F.max("bikes").over(by_hour.rangeBetween(hours, hours))
    around = (neighbours.select(F.col("neighbor_id").alias("other"), F.col("station_id").alias("near"))
              .join(hourly, F.col("other") == F.col("station_id"))
              .groupBy(F.col("near").alias("station_id"), "hour_match").agg(F.sum("bikes").alias("neighbour_bikes")))
    rows = hourly.select(
        "*", bikes_at(-1).alias("bikes_1h_ago"), bikes_at(-24).alias("bikes_24h_ago"),
        bikes_at(-168).alias("bikes_168h_ago"), bikes_at(1).alias("next_bikes"),
        F.avg("bikes").over(same_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("usual_bikes"))
    return rows.join(around, ["station_id", "hour_match"], "left").select(
        "station_id", "hour_match", "bikes", "bikes_1h_ago", "bikes_24h_ago", "bikes_168h_ago", "usual_bikes",
        "neighbour_bikes", "local_dow", "local_hour", "temperature", "wet_share", "next_bikes")


def daily_rhythms(readings: DataFrame) -> DataFrame:
    """Per station, `rhythm`: for each local hour of day, how much fuller it
    is than the mean of its hours; 0 for hours without readings."""
    fill = F.col("num_bikes_available") / F.col("capacity")
    hourly = (_counted(readings).where("capacity > 0")
              .groupBy("station_id", F.hour(F.from_utc_timestamp("hour_match", LOCAL_ZONE)).alias("hour"))
              .agg(F.avg(fill).alias("fill")))
    hours = [F.max(F.when(F.col("hour") == h, F.col("fill"))) for h in range(24)]
    return hourly.groupBy("station_id").agg(F.avg("fill").alias("mean"), F.array(*hours).alias("fills")).select(
        "station_id", F.transform("fills", lambda x: F.coalesce(x - F.col("mean"), F.lit(0.0))).alias("rhythm"))


def usage_groups(readings: DataFrame, k: int = 4) -> DataFrame:
    """Stations in `k` groups (`group_id`) of like daily rhythm, each with the
    `distance` to its group's mean; with fewer distinct rhythms than `k`, one
    group for each of them."""
    stations = written(daily_rhythms(readings), "rhythms")
    rhythms = [row["rhythm"] for row in stations.select("rhythm").distinct().limit(k + 1).collect()]
    if len(rhythms) <= k:
        group = F.lit(None).cast("int")
        for number, rhythm in enumerate(rhythms, 1):
            group = F.when(F.col("rhythm") == F.array(*map(F.lit, rhythm)), number).otherwise(group)
        grouped = stations.withColumn("group_id", group)
    else:
        points = stations.withColumn("point", array_to_vector("rhythm"))
        models = [KMeans(featuresCol="point", predictionCol="group", k=k, seed=seed, maxIter=100, tol=1e-6).fit(points)
                  for seed in range(STARTS)]
        best = min(models, key=lambda model: model.summary.trainingCost)
        grouped = best.transform(points).select("station_id", "rhythm", (F.col("group") + 1).alias("group_id"))
    means = grouped.groupBy("group_id").agg(F.array(*(F.avg(F.col("rhythm")[h]) for h in range(24))).alias("centre"))
    square = F.aggregate(F.zip_with("rhythm", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b)
    return grouped.join(means, "group_id").select("station_id", "group_id", F.sqrt(square).alias("distance"))
