"""Station geometry: nearest neighbours, proximity groups and zones.

Distances are great-circle (haversine) distances on a sphere.  Candidate
pairs never come from a cross join: stations are placed in a grid of cubes
over their 3-D position on the sphere, and each station only meets the
stations of the 27 cubes around its own.  Because the straight-line
(chord) distance never exceeds the great-circle distance, every station
within chord distance S of a station lies in those cubes when the cube
side is S; that makes both searches exact:

* nearest neighbours: a station is settled once its k-th candidate is
  within chord distance S; unsettled stations retry with cubes eight times
  larger, and a cube side of the Earth's diameter holds every station;
* proximity links (at most 200 m apart) use cubes of 200 m.

Connected groups are found by repeated min-label propagation over the
links with pointer jumping, each round a join and a grouped minimum.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.session import checkpoint_root

EARTH_RADIUS_M = 6371008.8

_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def chord_m(distance_m: Column) -> Column:
    """Straight-line distance through the sphere for a great-circle distance."""
    return 2 * EARTH_RADIUS_M * F.sin(distance_m / (2 * EARTH_RADIUS_M))


def with_cube(points: DataFrame, side_m: float) -> DataFrame:
    """Add the integer cube (cx, cy, cz) of side `side_m` holding each point."""
    lat, lon = F.radians("lat"), F.radians("lon")
    xyz = {"cx": F.cos(lat) * F.cos(lon), "cy": F.cos(lat) * F.sin(lon), "cz": F.sin(lat)}
    return points.select("*", *[F.floor(v * EARTH_RADIUS_M / side_m).alias(k) for k, v in xyz.items()])


def _around(points: DataFrame) -> DataFrame:
    """Each point repeated once for each of the 27 cubes around its own."""
    offsets = F.explode(F.array(*[F.array(*[F.lit(d) for d in o]) for o in _OFFSETS]))
    return (points.select("*", offsets.alias("_o"))
            .select("*", *[(F.col(c) + F.col("_o")[i]).alias(f"n{c}") for i, c in enumerate(["cx", "cy", "cz"])])
            .drop("_o"))


def candidate_pairs(queries: DataFrame, stations: DataFrame, side_m: float) -> DataFrame:
    """(station_id, neighbor_id, distance_m) for every other station in the
    27 cubes around each query station."""
    q = _around(with_cube(queries, side_m)).select(
        "station_id", F.col("lat").alias("qlat"), F.col("lon").alias("qlon"),
        F.col("ncx").alias("cx"), F.col("ncy").alias("cy"), F.col("ncz").alias("cz"))
    s = with_cube(stations, side_m).select(
        F.col("station_id").alias("neighbor_id"), F.col("lat").alias("nlat"), F.col("lon").alias("nlon"),
        "cx", "cy", "cz")
    pairs = q.join(s, ["cx", "cy", "cz"]).where(F.col("station_id") != F.col("neighbor_id"))
    return pairs.select("station_id", "neighbor_id",
                        haversine_m(F.col("qlat"), F.col("qlon"), F.col("nlat"), F.col("nlon")).alias("distance_m"))


def nearest_neighbors(spark: SparkSession, locations: DataFrame, k: int = 5,
                      first_side_m: float = 500.0) -> DataFrame:
    """For each station, its `k` nearest other stations (ties: smaller id).

    `locations` holds station_id, lat and lon (degrees), one row per
    station.  Each round settles the stations whose k-th candidate lies
    within chord distance of the cube side; the rest retry with larger
    cubes.  Rounds are checkpointed so each starts from stored rows.
    """
    checkpoint_root(spark)
    stations = locations.select("station_id", "lat", "lon").checkpoint()
    pending = stations
    done: list[DataFrame] = []
    side = first_side_m
    while True:
        last = side >= 2 * EARTH_RADIUS_M
        ranked = candidate_pairs(pending, stations, side).withColumn(
            "rank", F.row_number().over(Window.partitionBy("station_id").orderBy("distance_m", "neighbor_id")))
        top = ranked.where(F.col("rank") <= k)
        if last:
            done.append(top)
            break
        kth = top.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"), F.max("distance_m").alias("d"))
        settled = kth.where((F.col("n") >= k) & (chord_m(F.col("d")) <= side)).select("station_id")
        top = top.checkpoint()
        settled = settled.checkpoint()
        done.append(top.join(settled, "station_id", "left_semi"))
        pending = pending.join(settled, "station_id", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        side *= 8
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select("station_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "distance_m")


def proximity_links(locations: DataFrame, max_m: float) -> DataFrame:
    """Pairs (a, b), a < b, of stations at most `max_m` metres apart."""
    pairs = candidate_pairs(locations, locations, max_m)
    return (pairs.where((F.col("distance_m") <= max_m) & (F.col("station_id") < F.col("neighbor_id")))
            .select(F.col("station_id").alias("a"), F.col("neighbor_id").alias("b")))


def connected_groups(spark: SparkSession, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(station_id, component_id): the smallest station id reachable
    through `links` (columns a, b).  Stations without a link are alone.

    Each round gives every station the smallest label among itself and its
    neighbours, then jumps to the label of its label; rounds stop when no
    label changes.
    """
    checkpoint_root(spark)
    edges = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = edges.checkpoint()
    labels = nodes.select("station_id", F.col("station_id").alias("label")).checkpoint()
    while True:
        via = (edges.join(labels.withColumnRenamed("station_id", "b"), "b")
               .groupBy(F.col("a").alias("station_id")).agg(F.min("label").alias("via")))
        step = (labels.join(via, "station_id", "left")
                .select("station_id", F.least("label", F.coalesce("via", "label")).alias("label")))
        jumped = (step.alias("s").join(step.alias("t"), F.col("s.label") == F.col("t.station_id"), "left")
                  .select(F.col("s.station_id").alias("station_id"),
                          F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "station_id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component_id")


def proximity_components(spark: SparkSession, locations: DataFrame, max_m: float = 200.0) -> DataFrame:
    """Stations grouped by chains of links at most `max_m` apart, with the
    group's smallest station id and size."""
    locations = locations.select("station_id", "lat", "lon")
    groups = connected_groups(spark, locations, proximity_links(locations, max_m))
    sizes = groups.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return groups.join(sizes, "component_id").select("station_id", "component_id", "component_size")


def location_clusters(locations: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """Partition stations into `k` geographic zones with k-means on their
    3-D position on the sphere (so zones do not stretch with longitude).

    Output: station_id, cluster_id, lat, lon, the zone's centre (degrees)
    and size.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    lat, lon = F.radians("lat"), F.radians("lon")
    points = locations.select(
        "station_id", "lat", "lon",
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster_id").fit(features)
    assigned = model.transform(features).select("station_id", "lat", "lon", "x", "y", "z",
                                                F.col("cluster_id").cast("int").alias("cluster_id"))
    centres = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_size"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.avg("z").alias("mz"))
    centre_lat = F.degrees(F.atan2(F.col("mz"), F.sqrt(F.col("mx") ** 2 + F.col("my") ** 2)))
    centre_lon = F.degrees(F.atan2(F.col("my"), F.col("mx")))
    return assigned.join(centres, "cluster_id").select(
        "station_id", "cluster_id", "lat", "lon", centre_lat.alias("center_lat"),
        centre_lon.alias("center_lon"), "cluster_size")

