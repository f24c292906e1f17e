"""Rebalancing against SQL and a plan made pair by pair; the stations are made up."""

import math

import numpy as np
import pytest

from dockwise.operators import geo
from dockwise.operators import rebalancing as R
from dockwise.plans import rebalancing as P
from tests.oracle import assert_same

PLACES = "station_id bigint, lat double, lon double"


def test_needs_match_sql(spark, small, odd):
    for tables in (small, odd):
        assert_same(P.station_rebalancing_needs(spark, tables), tables, P.STATION_REBALANCING_NEEDS_SQL)


def test_needs_of_one_station(spark):
    state = spark.createDataFrame([(1, "2024-10-07T06:10:00+00:00", 3, 4, 1), (2, "2024-10-07T06:10:00+00:00", 3, None, 1),
                                   (3, "2024-10-07T06:10:00+00:00", 3, 4, 0), (4, "2024-10-07T06:10:00+00:00", 0, 0, 1)],
                                  "station_id bigint, collected_at string, num_bikes_available bigint, "
                                  "num_docks_available bigint, is_installed bigint")
    profile = spark.createDataFrame([(1, 1, 8, 2.5), (1, 1, 9, 0.4), (1, 2, 9, 20.0)],
                                    "station_id bigint, local_dow int, local_hour int, avg_bikes double")
    rows = {(r.local_dow, r.local_hour): (r.expected_bikes, r.target_bikes, r.bikes_to_add)
            for r in R.station_needs(state, profile, 0.5).collect()}
    # Monday 8:10 in Paris: 3 bikes of 7 places, where 2.5 (rounded to 3) are usual.
    assert rows == {(1, 8): (3, 4, 1), (1, 9): (0, 4, 4), (2, 9): (7, 4, -3)}
    assert [tuple(r) for r in R.current_needs(state, 0.2).collect()] == [(1, -2)]


def distance(a, b):
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * geo.EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("seed", [0])
def test_moves_equal_a_plan_made_pair_by_pair(spark, seed):
    rng = np.random.default_rng(seed)
    # A coarse grid gives many equal distances; one station stands far away.
    places = [(i, 48.8 + .01 * int(rng.integers(8)), 2.3 + .01 * int(rng.integers(8))) for i in range(60)] + [(60, -30.0, 100.0)]
    needs = {i: int(rng.integers(-9, 10)) for i in range(62)}
    given = spark.createDataFrame(list(needs.items()), "station_id bigint, bikes_to_add bigint")
    found = R.plan_moves(spark, given, spark.createDataFrame(places, PLACES)).collect()
    pairs = sorted((distance(a, b), a[0], b[0]) for a in places for b in places if needs[a[0]] < 0 < needs[b[0]])
    expected = {}
    for _, a, b in pairs:
        bikes = min(-needs[a], needs[b])
        if bikes > 0:
            expected[a, b] = bikes
            needs[a] += bikes
            needs[b] -= bikes
    by_id = {p[0]: p for p in places}
    assert sum(r.bikes for r in found) == sum(expected.values())
    # The order of almost equal distances depends on rounding, so ways are compared by length.
    assert sorted((round(r.distance_m, 3), r.bikes) for r in found)[:20] == sorted(
        (round(distance(by_id[a], by_id[b]), 3), n) for (a, b), n in expected.items())[:20]


def test_no_moves_without_givers(spark):
    given = spark.createDataFrame([(1, 3), (2, 4)], "station_id bigint, bikes_to_add bigint")
    assert R.plan_moves(spark, given, spark.createDataFrame([(1, 1.0, 1.0), (2, 1.0, 1.0)], PLACES)).count() == 0


def test_unserved_stations_match_sql(spark, small):
    assert_same(P.unserved_stations(spark, small), small, P.UNSERVED_STATIONS_SQL)


def test_a_larger_radius_serves_more(spark):
    places = spark.createDataFrame([(i, 48.8, 2.3 + .002 * i) for i in range(6)], PLACES)
    rows = [(s, i, int((i * 7 + s) % 3 == 0) * i, int(i != 4 or s > 2)) for s in range(6) for i in range(6)]
    readings = spark.createDataFrame([(f"s{s}", i, b, on) for s, i, b, on in rows],
                                     "snapshot_id string, station_id bigint, num_bikes_available bigint, is_installed bigint")
    counts = {(s, i): b for s, i, b, on in rows if on}
    for radius in (0.0, 150.0, 300.0, 1e5):
        found = {r.station_id: (r.empty_snapshots, r.unserved_snapshots) for r in R.unserved(readings, places, radius).collect()}
        expected = {}
        for (s, i), bikes in counts.items():
            if bikes == 0:
                near = [j for j in range(6) if j != i and distance((0, 48.8, 2.3 + .002 * i), (0, 48.8, 2.3 + .002 * j)) <= radius]
                empty, alone = expected.get(i, (0, 0))
                expected[i] = (empty + 1, alone + (not any(counts.get((s, j), 0) for j in near)))
        assert found == expected
