"""Learned next-hour predictions per station.

Both models work on hourly station features built with grouped
aggregates and windows partitioned by station, and are fitted with Spark
ML's distributed linear and logistic regression on hours before a cut-off
instant; predictions for later hours use only what was known at the hour
being predicted from.

Features of a station at hour H:
* its value at H and at H-1 (mean free bikes, or whether it was empty);
* the temperature at H;
* its typical value at H's and at H+1's hour of day, and overall, learned
  from the training hours only;
* the network-wide typical value at those hours of day.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.session import written


def _next() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def hourly_station_values(readings: DataFrame, value: Column, name: str) -> DataFrame:
    """One row per (station_id, hour_match) with the aggregated `value` and
    the mean `temperature`."""
    kept = readings.where(F.col("station_id").isNotNull() & F.col("hour_match").isNotNull()
                          & F.col("num_bikes_available").isNotNull())
    return kept.groupBy("station_id", "hour_match").agg(value.alias(name), F.avg("temperature").alias("temperature"))


def _pairs(hourly: DataFrame, name: str) -> DataFrame:
    """(station, H) with the value at H and, when they exist, at H + 1 and H - 1."""
    order = Window.partitionBy("station_id").orderBy("hour_match")
    hour = F.col("hour_match")
    return hourly.withColumns({
        "next_value": F.when(F.lead(hour).over(order) == hour + _next(), F.lead(name).over(order)),
        "previous": F.when(F.lag(hour).over(order) == hour - _next(), F.lag(name).over(order)),
    }).withColumnRenamed(name, "value")


def _profiles(train_hourly: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Typical values of each station, by hour of day (`station_hods`) and overall, and of the network."""
    hod = F.hour("hour_match")
    stations = train_hourly.groupBy("station_id").agg(
        F.avg(name).alias("station_all"),
        F.array(*(F.avg(F.when(hod == h, F.col(name))) for h in range(24))).alias("station_hods"))
    network_hod = train_hourly.groupBy(hod.alias("hod")).agg(F.avg(name).alias("network_hod"),
                                                            F.avg("temperature").alias("usual_temperature"))
    return stations, network_hod


def _features(pairs: DataFrame, profiles: tuple[DataFrame, DataFrame]) -> DataFrame:
    stations, network_hod = profiles
    out = pairs.withColumn("hod", F.hour("hour_match")).withColumn("next_hod", F.hour(F.col("hour_match") + _next()))
    out = (out.join(stations, "station_id", "left")
           .withColumn("station_hod", F.col("station_hods")[F.col("hod")])
           .withColumn("station_next_hod", F.col("station_hods")[F.col("next_hod")])
           .join(F.broadcast(network_hod), "hod", "left")
           .join(F.broadcast(network_hod.drop("usual_temperature").withColumnRenamed("hod", "next_hod")
                             .withColumnRenamed("network_hod", "network_next_hod")), "next_hod", "left"))
    fallback = F.col("value")
    return out.select(
        "station_id", "hour_match", "value", "next_value",
        F.coalesce("temperature", "usual_temperature", F.lit(0.0)).alias("temperature"),
        *[F.coalesce(F.col(c), fallback).alias(c) for c in
          ["previous", "station_hod", "station_next_hod", "station_all", "network_hod", "network_next_hod"]])


FEATURES = ["value", "previous", "temperature", "station_hod", "station_next_hod", "station_all", "network_hod",
            "network_next_hod"]


def _split(hourly: DataFrame, name: str, cutoff: str):
    """Training and test rows.  Hours and features are stored, so that learning,
    which reads them many times, never repeats the work before it."""
    cut = F.lit(cutoff).cast("timestamp")
    hourly = written(hourly, "station-hours")
    profiles = _profiles(hourly.where(F.col("hour_match") < cut), name)
    rows = written(_features(_pairs(hourly, name).where(F.col("next_value").isNotNull()), profiles), "next-hours")
    # Training pairs end before the cut-off: their next hour is known then.
    train, test = rows.where(F.col("hour_match") + _next() < cut), rows.where(F.col("hour_match") >= cut)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return assembler.transform(train), assembler.transform(test)


def _nothing_to_learn(test: DataFrame, needed: str) -> None:
    """Without training rows only an empty result is right."""
    if not test.isEmpty():
        raise ValueError(f"no readings before the cutoff have {needed}, so there is nothing to learn from")


def next_hour_bikes(readings: DataFrame, cutoff: str) -> DataFrame:
    """Predicted mean free bikes of each station in the next UTC hour, for
    every hour from `cutoff` on that has readings at it and the next hour."""
    hourly = hourly_station_values(readings, F.avg("num_bikes_available").cast("double"), "bikes")
    train, test = _split(hourly, "bikes", cutoff)
    if train.isEmpty():
        _nothing_to_learn(test, "two consecutive hours")
        predicted = test.withColumn("prediction", F.lit(None).cast("double"))
    else:
        model = LinearRegression(featuresCol="features", labelCol="next_value", regParam=0.01,
                                 elasticNetParam=0.0, loss="huber").fit(train)
        predicted = model.transform(test)
    return predicted.select("station_id", "hour_match", F.col("next_value").alias("actual_bikes"),
                            F.col("prediction").alias("predicted_bikes"))


def next_hour_empty(readings: DataFrame, cutoff: str) -> DataFrame:
    """Probability that each installed station has no free bike at some
    reading of the next UTC hour, for every hour from `cutoff` on that has
    readings at it and the next hour."""
    installed = readings.where(F.col("is_installed") == 1)
    empty = F.max((F.col("num_bikes_available") == 0).cast("double"))
    hourly = hourly_station_values(installed, empty, "empty")
    train, test = _split(hourly, "empty", cutoff)
    if train.select("next_value").distinct().count() < 2:
        _nothing_to_learn(test, "both outcomes")
        predicted, p1 = test, F.lit(None).cast("double")
    else:
        model = LogisticRegression(featuresCol="features", labelCol="next_value", regParam=0.001,
                                   probabilityCol="p").fit(train)
        predicted = model.transform(test)
        p1 = vector_to_array(F.col("p"))[1]
    return predicted.select("station_id", "hour_match", F.col("next_value").cast("int").alias("actual"),
                            p1.alias("probability"))

