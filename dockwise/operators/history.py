"""Histories: how stations and forecasts change from one file to the next.

Everything here is a grouped aggregate or a window.  Station histories are
ordered by station and month, and only their turning points by station.
"Latest" and "smallest" picks use `max_by` / `min` over an ordering struct,
which aggregate partially before the shuffle instead of sorting whole groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.labels import label_instant
from dockwise.operators.flatten import flatten_info, flatten_status, flatten_weather, tag_snapshots

ATTRIBUTES = ["capacity", "name", "lat", "lon"]


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


# -- station listings -------------------------------------------------------

def snapshot_instants(info_docs: DataFrame) -> DataFrame:
    """Each snapshot's instant: the smallest collection instant of its info files."""
    files = tag_snapshots(info_docs).select(
        "snapshot_id", label_instant(F.col("metadata.collected_at")).alias("instant"))
    return (files.where(F.col("snapshot_id").isNotNull() & F.col("instant").isNotNull())
            .groupBy("snapshot_id").agg(F.min("instant").alias("instant")))


def listing_candidates(info_docs: DataFrame) -> DataFrame:
    """Per station and snapshot, its smallest entry by (capacity, name, lat,
    lon) with nulls last, from files that have an id and a readable label.

    The pick is kept as an ordering struct so that several batches of files
    can be merged by taking the minimum again.
    """
    readable = tag_snapshots(info_docs).where(
        label_instant(F.col("metadata.collected_at")).isNotNull() & F.col("snapshot_id").isNotNull())
    flat = flatten_info(readable.drop("snapshot_id"), fields=["station_id", *ATTRIBUTES])
    key = F.struct(*[F.struct(F.col(a).isNull().alias("missing"), F.col(a).alias("value"))
                     .alias(a) for a in ATTRIBUTES])
    return (flat.where(F.col("station_id").isNotNull())
            .groupBy("station_id", "snapshot_id").agg(F.min(key).alias("pick")))


def station_listings(candidates: DataFrame, instants: DataFrame) -> DataFrame:
    """(station_id, snapshot_id, instant, capacity, name, lat, lon)."""
    return candidates.join(instants, "snapshot_id").select(
        "station_id", "snapshot_id", "instant",
        *[F.col(f"pick.{a}.value").alias(a) for a in ATTRIBUTES])


def _turning_points(listings: DataFrame) -> DataFrame:
    """The listings that differ from the station's previous one (`old`, null
    for its first).

    There are few stations however long their history is, so listings are
    compared month by month.  Only those that differ, and the first of each
    month, are then compared over a station's whole history.
    """
    def differing(rows: DataFrame, *group: str) -> DataFrame:
        now = F.struct(*ATTRIBUTES)
        old = F.lag(now).over(Window.partitionBy(*group).orderBy("instant", "snapshot_id"))
        return rows.withColumn("old", old).where(F.col("old").isNull() | ~_same(F.col("old"), now))
    monthly = differing(listings.withColumn("month", F.date_trunc("month", "instant")), "station_id", "month")
    return differing(monthly, "station_id")


def attribute_changes(listings: DataFrame) -> DataFrame:
    """Every listing that differs from the station's previous listing."""
    return _turning_points(listings).where(F.col("old").isNotNull()).select(
        "station_id", "snapshot_id", F.col("instant").alias("changed_at"),
        *[c for a in ATTRIBUTES for c in (F.col(f"old.{a}").alias(f"old_{a}"), F.col(a).alias(f"new_{a}"))])


def station_versions(listings: DataFrame) -> DataFrame:
    """Versioned station dimension: consecutive equal listings form one
    version, valid from its first listing until the next version starts."""
    versions = _turning_points(listings).select("station_id", F.col("instant").alias("valid_from"), *ATTRIBUTES)
    valid_to = F.lead("valid_from").over(Window.partitionBy("station_id").orderBy("valid_from"))
    return versions.select("station_id", "valid_from", valid_to.alias("valid_to"),
                           valid_to.isNull().alias("is_current"), *ATTRIBUTES)


def merge_station_history(candidates: DataFrame, instants: DataFrame, new_info_docs: DataFrame
                          ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fold new info files into the stored listing state.

    The state is two small min-aggregates (per station and snapshot, and
    per snapshot), so applying the same files again changes nothing and
    files may arrive in any order.  Returns the new candidate state, the
    new snapshot instants and the station dimension rebuilt from them.
    """
    merged_candidates = (candidates.unionByName(listing_candidates(new_info_docs))
                         .groupBy("station_id", "snapshot_id").agg(F.min("pick").alias("pick")))
    merged_instants = (instants.unionByName(snapshot_instants(new_info_docs))
                       .groupBy("snapshot_id").agg(F.min("instant").alias("instant")))
    dimension = station_versions(station_listings(merged_candidates, merged_instants))
    return merged_candidates, merged_instants, dimension


def files_with_latest(docs: DataFrame, time: Column) -> DataFrame:
    """The station files among which every station's entry of the greatest `time` is.

    These are few, so that only their entries have to be compared in full.
    Files with an equal `time` are kept or left out together.
    """
    # The time is read once per file, before its stations are listed.
    files = docs.select(time.alias("_last"), F.col("data.data.stations.station_id").alias("ids"))
    seen = files.select("_last", F.explode("ids").alias("station_id"))
    last = (seen.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(F.max("_last").alias("_last"))
            .select("_last").distinct())
    return docs.join(F.broadcast(last), time.eqNullSafe(F.col("_last")), "left_semi")


def latest_listings(info_docs: DataFrame, fields: list[str]) -> DataFrame:
    """`fields` of each station's latest listing: its first entry (array
    order) in the info file that arrived last among those listing it (ties:
    larger path)."""
    files = files_with_latest(info_docs, F.col("file_modification_time"))
    flat = (flatten_info(files, with_position=True, fields=["station_id", *fields])
            .where(F.col("station_id").isNotNull()))
    order = F.struct(F.col("file_modification_time"), F.col("file_path"), (-F.col("position")).alias("p"))
    picked = flat.groupBy("station_id").agg(F.max_by(F.struct(*fields), order).alias("entry"))
    return picked.select("station_id", "entry.*")


def latest_locations(info_docs: DataFrame) -> DataFrame:
    """Each station's location in its latest listing; stations that lack lat
    or lon there are left out."""
    return latest_listings(info_docs, ["lat", "lon"]).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def station_board(state: DataFrame, listings: DataFrame, forecasts: DataFrame, zone: str = "Europe/Paris") -> DataFrame:
    """One row per reporting station: its latest state, its latest listing
    and the freshest forecast for the local hour of its state.

    Takes the results of `state_rows`, `latest_listings` and `latest_forecasts`.
    """
    hour = F.date_format(F.from_utc_timestamp(label_instant(F.col("collected_at")), zone), "yyyy-MM-dd'T'HH:00")
    rows = state.withColumn("weather_time", hour).join(listings, "station_id", "left").join(
        forecasts.select("weather_time", "temperature", "weather_description"), "weather_time", "left")
    return rows.select("station_id", "name", "capacity", "lat", "lon", "collected_at", "num_bikes_available",
                       "num_docks_available", "is_installed", "is_renting", "is_returning", "weather_time",
                       "temperature", "weather_description")


# -- station availability state --------------------------------------------

STATE_ORDER = ["instant", "file_modification_time", "file_path", "position"]
STATE_VALUES = ["snapshot_id", "collected_at", "num_bikes_available", "num_docks_available",
                "is_installed", "is_renting", "is_returning", "last_reported"]


def state_candidates(status_docs: DataFrame) -> DataFrame:
    """Status entries with their ordering key, for the latest-state pick."""
    # The label is parsed once per file, before the entries are exploded.
    timed = status_docs.withColumn("_instant", label_instant(F.col("metadata.collected_at")))
    flat = flatten_status(timed.where(F.col("_instant").isNotNull()), with_position=True, keep=["_instant"])
    return (flat.withColumnRenamed("_instant", "instant")
            .where(F.col("station_id").isNotNull())
            .select("station_id", F.struct(*STATE_ORDER).alias("order"),
                    F.struct(*STATE_VALUES).alias("entry")))


def current_state(status_docs: DataFrame) -> DataFrame:
    """Each station's entry in the status file with the latest label."""
    readable = status_docs.where(label_instant(F.col("metadata.collected_at")).isNotNull())
    files = files_with_latest(readable, label_instant(F.col("metadata.collected_at")))
    return state_rows(latest_state(state_candidates(files)))


def latest_state(candidates: DataFrame) -> DataFrame:
    """Per station, the entry with the greatest (instant, arrival, path,
    position): the last entry of the status file with the latest label.
    Merging a stored state with new entries is the same aggregate, so an
    older file can never replace a newer state."""
    return (candidates.groupBy("station_id")
            .agg(F.max_by("entry", "order").alias("entry"), F.max("order").alias("order")))


def state_rows(state: DataFrame) -> DataFrame:
    return state.select("station_id", *[F.col(f"entry.{c}").alias(c) for c in STATE_VALUES])


def upsert_state(stored: DataFrame, new_status_docs: DataFrame) -> DataFrame:
    """Merge new status files into a stored state (columns of `latest_state`)."""
    fresh = state_candidates(new_status_docs)
    return latest_state(stored.select("station_id", "order", "entry").unionByName(fresh))


# -- forecasts --------------------------------------------------------------

def forecast_revisions(weather_docs: DataFrame) -> DataFrame:
    """Per forecast hour label: forecasts, temperature extremes and spread, codes."""
    rows = flatten_weather(weather_docs).where(F.col("weather_time").isNotNull())
    return (rows.groupBy("weather_time")
            .agg(F.count(F.lit(1)).alias("n_forecasts"),
                 F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"),
                 F.count_distinct("weather_code").alias("n_codes"))
            .withColumn("spread", F.col("max_temperature") - F.col("min_temperature"))
            .select("weather_time", "n_forecasts", "min_temperature", "max_temperature", "spread", "n_codes"))


def latest_forecasts(weather_docs: DataFrame) -> DataFrame:
    """Per forecast hour label, the value from the file that arrived last
    (ties: larger path; several rows of the label in it: lowest position)."""
    rows = flatten_weather(weather_docs).where(F.col("weather_time").isNotNull())
    order = F.struct("file_modification_time", "file_path", (-F.col("position")).alias("p"))
    value = F.struct("temperature", "weather_code", "weather_description", "file_path")
    return (rows.groupBy("weather_time").agg(F.max_by(value, order).alias("v"))
            .select("weather_time", "v.temperature", "v.weather_code", "v.weather_description", "v.file_path"))


# -- stored versus fresh enrichment -----------------------------------------

def _station_values(rows: DataFrame) -> DataFrame:
    pairs = F.array_sort(F.collect_set(F.struct("num_bikes_available", "num_docks_available")))
    return (rows.where(F.col("station_id").isNotNull())
            .groupBy("snapshot_id", "station_id").agg(F.to_json(pairs).alias("vals")))


def drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per snapshot present on both sides: stations on each side, on one side
    only, and on both with different sets of (bikes, docks) values."""
    common = (stored.select("snapshot_id").distinct()
              .join(fresh.select("snapshot_id").distinct(), "snapshot_id"))
    # Aggregated first, so that one row per station is filtered and not every stored copy.
    s = _station_values(stored).join(common, "snapshot_id", "left_semi").withColumnRenamed("vals", "s")
    f = _station_values(fresh).join(common, "snapshot_id", "left_semi").withColumnRenamed("vals", "f")
    both = s.join(f, ["snapshot_id", "station_id"], "full")
    per_snapshot = both.groupBy("snapshot_id").agg(
        F.count("s").alias("stations_stored"),
        F.count("f").alias("stations_raw"),
        F.count_if(F.col("f").isNull()).alias("only_stored"),
        F.count_if(F.col("s").isNull()).alias("only_raw"),
        F.count_if(F.col("s").isNotNull() & F.col("f").isNotNull() & (F.col("s") != F.col("f"))).alias("changed"),
    )
    return common.join(per_snapshot, "snapshot_id", "left").select(
        "snapshot_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                         ["stations_stored", "stations_raw", "only_stored", "only_raw", "changed"]])
