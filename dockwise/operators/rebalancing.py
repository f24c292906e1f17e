"""Rebalancing: how many bikes stations need, and who hands them to whom.

A station should hold a target share of its places.  `station_needs` states
for each hour of the week how far it will be from that, `plan_moves` pairs
stations that have too many bikes with those that have too few, and
`unserved` counts how often riders found no bike at all nearby.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.functions.labels import label_instant
from dockwise.operators.availability import LOCAL_ZONE
from dockwise.operators.geo import EARTH_RADIUS_M, candidate_pairs
from dockwise.session import written

_HOUR = ["local_dow", "local_hour"]


def station_places(state: DataFrame, target_fill: float, zone: str = LOCAL_ZONE) -> DataFrame:
    """Installed stations with known places: bikes now, places, target and
    the local weekday and hour of their state.

    `state` has one row per station, as `history.state_rows` gives it.
    """
    local = F.from_utc_timestamp(label_instant(F.col("collected_at")), zone)
    places = F.col("num_bikes_available") + F.col("num_docks_available")
    return state.where((F.col("is_installed") == 1) & (places > 0)).select(
        "station_id", F.col("num_bikes_available").alias("bikes"), places.alias("places"),
        F.round(F.lit(float(target_fill)) * places).cast("bigint").alias("target_bikes"),
        ((F.dayofweek(local) + 5) % 7 + 1).cast("int").alias("now_dow"), F.hour(local).cast("int").alias("now_hour"))


def _within(bikes: Column, places: Column) -> Column:
    return F.greatest(F.lit(0), F.least(bikes, places)).cast("bigint")


def current_needs(state: DataFrame, target_fill: float = 0.5) -> DataFrame:
    """`station_id` and `bikes_to_add` now; negative means too many bikes."""
    return station_places(state, target_fill).select(
        "station_id", (F.col("target_bikes") - _within(F.col("bikes"), F.col("places"))).alias("bikes_to_add"))


def station_needs(state: DataFrame, profile: DataFrame, target_fill: float = 0.5) -> DataFrame:
    """Bikes to add at each station for every hour of the week that its profile covers, and now.

    The bikes expected at an hour are those of now, changed by as much as the
    station's profile changes between the two hours.
    """
    stations = station_places(state, target_fill)
    hours = profile.select("station_id", *_HOUR, F.round("avg_bikes").cast("bigint").alias("typical"))
    now = stations.select("station_id", F.col("now_dow").alias("local_dow"), F.col("now_hour").alias("local_hour"))
    # The hour of the state counts even if the profile lacks it.
    hours = hours.unionByName(now.withColumn("typical", F.lit(None).cast("bigint"))).groupBy("station_id", *_HOUR).agg(
        F.max("typical").alias("typical"))
    rows = hours.join(stations, "station_id")
    is_now = (F.col("local_dow") == F.col("now_dow")) & (F.col("local_hour") == F.col("now_hour"))
    typical_now = F.max(F.when(is_now, F.col("typical"))).over(Window.partitionBy("station_id"))
    expected = F.when(is_now, F.col("bikes")).otherwise(
        F.coalesce(F.col("bikes") + F.col("typical") - F.col("typical_now"), F.col("typical")))
    return (rows.withColumn("typical_now", typical_now)
            .select("station_id", *_HOUR, _within(expected, F.col("places")).alias("expected_bikes"), "target_bikes")
            .withColumn("bikes_to_add", F.col("target_bikes") - F.col("expected_bikes")))


# -- moves ------------------------------------------------------------------

def _settle(pairs: DataFrame) -> list[DataFrame]:
    """Move bikes along `pairs` (from_station_id, to_station_id, distance_m,
    give, take), shortest first, until no pair can move any.

    A pair that is the nearest one left for both its stations comes before
    every other pair of theirs, so all such pairs are settled at once.  Each
    settles one of its stations.
    """
    moves = []
    while True:
        way = F.struct("distance_m", "from_station_id", "to_station_id")
        nearest = [F.min(way).over(Window.partitionBy(c)) for c in ("from_station_id", "to_station_id")]
        chosen = (nearest[0] == way) & (nearest[1] == way)
        marked = written(pairs.withColumn("bikes", F.when(chosen, F.least("give", "take")).otherwise(0)), "moves")
        settled = marked.where(F.col("bikes") > 0)
        if settled.isEmpty():
            return moves
        moves.append(settled.select("from_station_id", "to_station_id", "bikes", "distance_m"))
        # A station has one nearest pair, so it moves bikes once in a round.
        given = settled.select("from_station_id", F.col("bikes").alias("given"))
        taken = settled.select("to_station_id", F.col("bikes").alias("taken"))
        pairs = (marked.drop("bikes").join(given, "from_station_id", "left").join(taken, "to_station_id", "left")
                 .withColumn("give", F.col("give") - F.coalesce("given", F.lit(0)))
                 .withColumn("take", F.col("take") - F.coalesce("taken", F.lit(0)))
                 .where((F.col("give") > 0) & (F.col("take") > 0)).drop("given", "taken"))


def plan_moves(spark: SparkSession, needs: DataFrame, locations: DataFrame, first_way_m: float = 1000.0) -> DataFrame:
    """Which stations hand how many bikes to which others, shortest ways first.

    `needs` has `bikes_to_add` per station, `locations` its lat and lon;
    stations without a location are left out.  The result equals that of
    going through all pairs of a giver and a taker by distance, ties by
    smaller ids, each moving as many bikes as it can.  Pairs are searched up
    to a longest way, which grows until all givers or all takers are settled.
    """
    open_ = written(needs.where(F.col("bikes_to_add") != 0)
                    .join(locations.select("station_id", "lat", "lon"), "station_id"), "moves")
    moves: list[DataFrame] = []
    way = first_way_m
    while open_.select(F.signum("bikes_to_add").alias("side")).distinct().count() == 2:
        givers, takers = open_.where("bikes_to_add < 0"), open_.where("bikes_to_add > 0")
        near = candidate_pairs(givers, takers, min(way, 2 * EARTH_RADIUS_M)).where(F.col("distance_m") <= way)
        pairs = (near.withColumnsRenamed({"station_id": "from_station_id", "neighbor_id": "to_station_id"})
                 .join(givers.select(F.col("station_id").alias("from_station_id"), (-F.col("bikes_to_add")).alias("give")),
                       "from_station_id")
                 .join(takers.select(F.col("station_id").alias("to_station_id"), F.col("bikes_to_add").alias("take")),
                       "to_station_id"))
        found = _settle(pairs)
        if found:
            change = reduce(DataFrame.unionByName, found).select(F.inline(F.array(
                F.struct(F.col("from_station_id").alias("station_id"), F.col("bikes").alias("change")),
                F.struct(F.col("to_station_id").alias("station_id"), (-F.col("bikes")).alias("change")))))
            open_ = open_.join(change.groupBy("station_id").agg(F.sum("change").alias("change")), "station_id", "left").withColumn(
                "bikes_to_add", F.col("bikes_to_add") + F.coalesce("change", F.lit(0))).drop("change")
        open_ = written(open_.where(F.col("bikes_to_add") != 0), "moves")
        moves += found
        way *= 4
    if not moves:
        return spark.createDataFrame([], "from_station_id bigint, to_station_id bigint, bikes bigint, distance_m double")
    return reduce(DataFrame.unionByName, moves)


# -- unserved riders --------------------------------------------------------

def unserved(readings: DataFrame, locations: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """How often each station was empty, and how often no other station
    within `radius_m` had a bike in the same snapshot.

    Only located stations count.  A station has as many bikes in a snapshot
    as its fullest row there with `is_installed` = 1 says.
    """
    places = locations.select("station_id", "lat", "lon")
    bikes = (readings.where((F.col("is_installed") == 1) & F.col("num_bikes_available").isNotNull())
             .groupBy("snapshot_id", "station_id").agg(F.max("num_bikes_available").alias("bikes"))
             .join(places.select("station_id"), "station_id", "left_semi"))
    empty = bikes.where(F.col("bikes") == 0).select("snapshot_id", "station_id")
    near = candidate_pairs(places, places, max(radius_m, 1.0)).where(F.col("distance_m") <= radius_m)
    offers = bikes.where(F.col("bikes") > 0).select("snapshot_id", F.col("station_id").alias("neighbor_id"))
    served = (empty.join(near.select("station_id", "neighbor_id"), "station_id")
              .join(offers, ["snapshot_id", "neighbor_id"], "left_semi")
              .select("snapshot_id", "station_id").distinct().withColumn("served", F.lit(1)))
    return empty.join(served, ["snapshot_id", "station_id"], "left").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("empty_snapshots"), F.count_if(F.col("served").isNull()).alias("unserved_snapshots"))
