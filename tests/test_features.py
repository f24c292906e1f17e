import math

import numpy as np
import pytest

from dockwise.operators.features import daily_rhythms, usage_groups
from dockwise.plans import estimates as E
from dockwise.plans import ingest_jobs as I
from dockwise.plans.common import distinct_processed
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_forecast_features(spark, request, scale):
    tables = request.getfixturevalue(scale)
    assert_same(E.build_forecast_features(spark, tables), tables, E.BUILD_FORECAST_FEATURES_SQL)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_fields_of_feeds(spark, request, scale):
    tables = request.getfixturevalue(scale)
    assert_same(I.feed_schema_changes(spark, tables), tables, I.FEED_SCHEMA_CHANGES_SQL,
                ["feed", "path", "type", "n_responses", "first_seen", "last_seen"])


def test_field_paths_and_types():
    from dockwise.operators.feed_fields import body_fields

    assert body_fields('{"a": [1, 2.5, {"b c": null}], "a": [1e3, true, {"B": "x"}], "d": {}}') == {
        ("$", "object"), ("$.a", "array"), ("$.a[]", "decimal"), ("$.a[]", "boolean"), ("$.a[]", "object"),
        ("$.a[].B", "string"), ("$.d", "object")}
    assert body_fields("9" * 6000) == {("$", "integer")}


def _best_of_random_starts(points, k, starts=10):
    """Least sum of squared distances that plain k-means reaches."""
    random, best = np.random.default_rng(0), math.inf
    for _ in range(starts):
        centres = points[random.choice(len(points), k, replace=False)]
        for _ in range(100):
            group = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[group == g].mean(0) if (group == g).any() else centres[g] for g in range(k)])
        best = min(best, ((points[:, None] - centres) ** 2).sum(2).min(1).sum())
    return best


def test_usage_groups_are_as_tight_as_plain_ones(spark, small):
    readings = distinct_processed(spark, small)
    points = {r.station_id: np.array(r.rhythm) for r in daily_rhythms(readings).collect()}
    rows = E.station_usage_groups(spark, small).collect()
    assert {r.station_id for r in rows} == set(points) and {r.group_id for r in rows} == {1, 2, 3, 4}
    means = {g: np.mean([points[r.station_id] for r in rows if r.group_id == g], axis=0) for g in range(1, 5)}
    for r in rows:
        away = {g: np.linalg.norm(points[r.station_id] - m) for g, m in means.items()}
        assert r.distance == pytest.approx(away[r.group_id]) and r.distance <= 1.01 * min(away.values()) + 1e-9
    assert sum(r.distance ** 2 for r in rows) <= 1.05 * _best_of_random_starts(np.array(list(points.values())), 4)


def test_few_rhythms_are_a_group_each(spark):
    # Made-up readings: two stations fill up alike, one empties, one has no capacity.
    rows = [(s, f"2024-10-01 {h:02d}:00:00", b, c) for s, c, bikes in
            ((1, 10, (2, 4)), (2, 20, (4, 8)), (3, 10, (4, 2)), (4, 0, (1, 1))) for h, b in enumerate(bikes)]
    readings = spark.createDataFrame(rows, "station_id long, h string, num_bikes_available long, capacity long")
    groups = {r.station_id: (r.group_id, r.distance) for r in usage_groups(
        readings.selectExpr("*", "cast(h as timestamp) as hour_match")).collect()}
    assert set(groups) == {1, 2, 3} and groups[1] == groups[2] != groups[3]
    assert {g for g, _ in groups.values()} == {1, 2} and all(d == 0 for _, d in groups.values())
