import math

from dockwise.operators import geo
from dockwise.plans import geography as G
from tests.oracle import assert_same


def test_nearest_matches_all_pairs(spark, small):
    assert_same(G.nearest_stations(spark, small), small, G.NEAREST_STATIONS_SQL)


def test_nearest_far_outliers(spark):
    # Made-up stations: a dense cluster plus points far away and a lone pair.
    rows = [(i, 48.85 + 0.001 * (i % 7), 2.35 + 0.001 * (i // 7)) for i in range(30)]
    rows += [(100, 0.0, 0.0), (101, -33.9, 151.2), (102, -33.9, 151.21)]
    locations = spark.createDataFrame(rows, "station_id bigint, lat double, lon double")
    got = {(r.station_id, r.rank): (r.neighbor_id, r.distance_m)
           for r in geo.nearest_neighbors(spark, locations, k=3).collect()}

    def dist(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        h = (math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2)
             * math.sin(math.radians(b[2] - a[2]) / 2) ** 2)
        return 2 * geo.EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))

    for a in rows:
        want = sorted((dist(a, b), b[0]) for b in rows if b[0] != a[0])[:3]
        for rank, (d, n) in enumerate(want, start=1):
            assert got[(a[0], rank)][0] == n
            assert abs(got[(a[0], rank)][1] - d) < 1e-6


def _components(rows, max_m):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in rows:
        for b in rows:
            if a[0] < b[0]:
                p1, p2 = math.radians(a[1]), math.radians(b[1])
                h = (math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2)
                     * math.sin(math.radians(b[2] - a[2]) / 2) ** 2)
                if 2 * geo.EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h))) <= max_m:
                    ra, rb = find(a[0]), find(b[0])
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    return {s: (min(g), len(g)) for g in groups.values() for s in g}


def test_components_match_union_find(spark, small):
    locations = G.station_locations(spark, small)
    rows = [(r.station_id, r.lat, r.lon) for r in locations.collect()]
    got = {r.station_id: (r.component_id, r.component_size)
           for r in G.station_proximity_components(spark, small).collect()}
    assert got == _components(rows, 200.0)


def test_components_of_a_long_chain(spark):
    # Made-up stations 150 m apart along a meridian, then a gap.
    step = 150 / (geo.EARTH_RADIUS_M * math.pi / 180)
    rows = [(i, 48.0 + i * step, 2.0) for i in range(40)] + [(99, 49.0, 2.0)]
    locations = spark.createDataFrame(rows, "station_id bigint, lat double, lon double")
    got = {r.station_id: (r.component_id, r.component_size)
           for r in geo.proximity_components(spark, locations, 200.0).collect()}
    assert got == _components(rows, 200.0)


def test_clusters_cover_every_located_station(spark, small):
    out = G.station_location_clusters(spark, small, k=8)
    n = G.station_locations(spark, small).count()
    assert out.count() == n
    assert out.select("cluster_id").distinct().count() <= 8
