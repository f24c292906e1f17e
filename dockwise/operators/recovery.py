"""Finding and filling what hourly collection left out: missing hours, runs
that lack a feed, and forecasts matched to the wrong hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.labels import label_instant
from dockwise.functions.weather_codes import describe_code
from dockwise.operators.enrich import LOCAL_ZONE, forecast_hour_key, join_station_info, reading_hour_key
from dockwise.operators.flatten import flatten_info, flatten_weather
from dockwise.operators.history import latest_forecasts
from dockwise.schemas import ENRICHED_COLUMNS, PROCESSED_COLUMNS

# What an hour without stored readings could still be filled from, best first.
SOURCES = ("pending", "incomplete", "logged")


def missing_hours(stored: DataFrame, files: DataFrame, pending: DataFrame, fetches: DataFrame) -> DataFrame:
    """Hours (`hour_match`) of the covered time span without stored readings,
    and their `source`: one of `SOURCES`, or `lost`.

    `stored` and `fetches` have the hours of stored readings and of accepted
    status fetches, `files` the `snapshot_id` and hour of each status file,
    and `pending` the ids of complete runs that wait to be processed.  The
    span is that of stored readings and files.
    """
    waiting = files.join(pending.select("snapshot_id", F.lit(True).alias("waits")).distinct(), "snapshot_id", "left")
    found = (stored.select("hour_match", F.lit(0).alias("best"))
             .union(waiting.select("hour_match", F.when(F.col("waits"), 1).otherwise(2)))
             .union(fetches.select("hour_match", F.lit(3)))
             .where(F.col("hour_match").isNotNull()).groupBy("hour_match").agg(F.min("best").alias("best")))
    covered = F.when(F.col("best") < 3, F.col("hour_match"))
    hours = found.agg(F.min(covered).alias("first"), F.max(covered).alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("hour_match"))
    source = F.coalesce(F.get(F.array(*map(F.lit, SOURCES)), F.col("best") - 1), F.lit("lost"))
    return (hours.join(found, "hour_match", "left").where("best is null or best > 0")
            .select("hour_match", source.alias("source")))


def nearest_files(asked: DataFrame, files: DataFrame) -> DataFrame:
    """For each distinct `instant` in `asked`, the `file_path` of the file in
    `files` whose own `instant` is nearest (ties: earlier, then smaller path).

    Instants are ordered day by day; only one row per day is ordered over the
    whole history, to carry the nearest file over days without any.
    """
    day = F.to_date("instant").alias("day")
    files = files.where(F.col("instant").isNotNull()).groupBy("instant").agg(F.min("file_path").alias("file_path"))
    files = files.select(day, "instant", F.struct("instant", "file_path").alias("file"))
    asked = asked.where(F.col("instant").isNotNull()).select("instant").distinct()
    events = files.withColumn("asked", F.lit(False)).union(
        asked.select(day, "instant", F.lit(None).cast(files.schema["file"].dataType), F.lit(True)))

    through_day = Window.partitionBy("day").orderBy("instant")
    before = F.last("file", ignorenulls=True).over(through_day.rangeBetween(Window.unboundedPreceding, 0))
    after = F.first("file", ignorenulls=True).over(through_day.rangeBetween(0, Window.unboundedFollowing))
    within = events.select("day", "instant", "asked", before.alias("before"), after.alias("after")).where("asked")

    days = events.groupBy("day").agg(F.min("file").alias("first"), F.max("file").alias("last"))
    through_all = Window.orderBy("day")
    carried = days.select(
        "day",
        F.last("last", ignorenulls=True).over(through_all.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.first("first", ignorenulls=True).over(through_all.rowsBetween(1, Window.unboundedFollowing)).alias("later"))

    def away(file: Column) -> Column:
        return F.abs(F.unix_micros("instant") - F.unix_micros(file["instant"]))
    closest = within.join(carried, "day").select(
        "instant", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after"))
    use_later = F.col("before").isNull() | (away(F.col("after")) < away(F.col("before")))
    return closest.select("instant", F.when(use_later, F.col("after.file_path")).otherwise(
        F.col("before.file_path")).alias("file_path")).where("file_path is not null")


def info_instants(info_docs: DataFrame) -> DataFrame:
    """`file_path` and collection `instant` of each station-information file."""
    return info_docs.select("file_path", label_instant(F.col("metadata.collected_at")).alias("instant"))


def enrich_with_substitutes(readings: DataFrame, own_info: DataFrame, nearest: DataFrame, nearest_info: DataFrame,
                            own_weather: DataFrame, weather_docs: DataFrame) -> DataFrame:
    """Enrich readings of runs that lack station information or a forecast.

    `readings` say in `has_info` and `has_weather` which feeds their run has.
    A run without its own information takes that of the file which `nearest`
    names for its instant, one of `nearest_info`; a run without a forecast
    takes the latest one of each hour.  A feed that a run has is never
    replaced, even where it has no value.
    """
    listings = flatten_info(own_info).withColumn("listing", F.col("snapshot_id")).unionByName(
        flatten_info(nearest_info).withColumn("listing", F.col("file_path")))
    readings = (readings.withColumn("instant", label_instant(F.col("collected_at")))
                .join(nearest.withColumnRenamed("file_path", "nearest_path"), "instant", "left")
                .withColumn("listing", F.when(F.col("has_info"), F.col("snapshot_id")).otherwise(F.col("nearest_path")))
                .withColumn("forecast", F.when(F.col("has_weather"), F.col("snapshot_id")).otherwise(F.lit("latest"))))
    columns = ["weather_code", "temperature", "weather_time", "weather_description"]
    own = flatten_weather(own_weather).select(
        F.col("snapshot_id").alias("forecast"), forecast_hour_key(F.col("weather_time")).alias("hour_match"), *columns)
    hour = F.try_to_timestamp("weather_time")
    latest = latest_forecasts(weather_docs).where(
        F.date_format(F.date_trunc("hour", hour), "yyyy-MM-dd'T'HH:00") == F.col("weather_time")).select(
        F.lit("latest").alias("forecast"), hour.alias("hour_match"), *columns)
    with_info = join_station_info(readings, listings, ("listing", "station_id"))
    return with_info.join(own.union(latest), ["forecast", "hour_match"], "left").select(*ENRICHED_COLUMNS)


def forecasts_by_label(rows: DataFrame, weather_docs: DataFrame) -> DataFrame:
    """One forecast (`label`, `code`, `degrees`) per local hour label: the
    latest stored file's, else that of the stored reading with the largest
    snapshot id (ties: smaller temperature, then smaller code, nulls last)."""
    value = F.struct(F.col("weather_code").alias("code"), F.col("temperature").alias("degrees"))
    kept = rows.where(F.col("weather_time").isNotNull()).groupBy("weather_time").agg(
        F.max_by(value, F.struct("snapshot_id", -F.col("temperature"), -F.col("weather_code"))).alias("old"))
    fresh = latest_forecasts(weather_docs).select("weather_time", value.alias("new"))
    both = kept.join(fresh, "weather_time", "full")
    return both.select(F.col("weather_time").alias("label"), F.inline(F.array(F.coalesce("new", "old"))))


def with_local_weather(rows: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Stored readings with the forecast of their local hour in place of the
    one they had; all four weather columns are null where there is none."""
    label = reading_hour_key(F.col("hour_match"), LOCAL_ZONE)
    replaced = {"weather_time": F.col("label"), "weather_code": F.col("code"), "temperature": F.col("degrees"),
                "weather_description": describe_code(F.col("code"))}
    return rows.join(forecasts, label == F.col("label"), "left").select(
        *(replaced[c].alias(c) if c in replaced else F.col(c) for c in PROCESSED_COLUMNS))
