import math

import pytest

from dockwise.plans import estimates as E
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_quantiles_rank_condition(spark, request, scale):
    tables = request.getfixturevalue(scale)
    got = {r.station_id: r for r in E.approx_bikes_quantiles(spark, tables).collect()}
    values = {}
    for sid, b in duck(tables).sql(
            "SELECT station_id, num_bikes_available FROM (SELECT DISTINCT * FROM processed_readings) "
            "WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL").fetchall():
        values.setdefault(sid, []).append(b)
    assert set(got) == set(values)
    for sid, vals in values.items():
        n = len(vals)
        assert got[sid].n_readings == n
        for q, v in ((0.5, got[sid].p50), (0.9, got[sid].p90)):
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x < v for x in vals) <= (q + 0.01) * n


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_distinct_stations_within_five_percent(spark, request, scale):
    from dockwise.plans import duck as D

    tables = request.getfixturevalue(scale)
    got = {r.day: r for r in E.approx_distinct_stations_daily(spark, tables).collect()}
    want = duck(tables).sql(f"""
        SELECT CAST({D.instant('metadata.collected_at')} AS DATE) AS day, count(*) AS n_files,
               (SELECT count(DISTINCT s.station_id) FROM status_docs d2, unnest(d2.data.data.stations) t(s)
                WHERE CAST({D.instant('d2.metadata.collected_at')} AS DATE)
                      = CAST({D.instant('status_docs.metadata.collected_at')} AS DATE)) AS exact
        FROM status_docs WHERE {D.instant('metadata.collected_at')} IS NOT NULL GROUP BY ALL""").fetchall()
    assert set(got) == {w[0] for w in want}
    for day, n_files, exact in want:
        assert got[day].n_files == n_files
        assert abs(got[day].approx_stations - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_heavy_hitters_match_exact_counts(spark, request, scale):
    tables = request.getfixturevalue(scale)
    assert_same(E.approx_top_empty_stations(spark, tables), tables, E.APPROX_TOP_EMPTY_STATIONS_SQL)


def test_heavy_hitters_are_found_among_many_stations(spark):
    from dockwise.operators.approx import heavy_empty_stations

    # Made up: two stations are often empty, 300 others once, one never.
    rows = ([("often", 1, 0)] * 200 + [("at times", 1, 0)] * 6 + [(f"s{i}", 1, 0) for i in range(300)]
            + [("closed", 0, 0)] * 50 + [("full", 1, 9)] * 50)
    readings = spark.createDataFrame(rows, "station_id string, is_installed int, num_bikes_available int")
    found = {r.station_id: r.est_empty for r in heavy_empty_stations(readings).collect()}
    assert found == {"often": 200, "at times": 6}


def test_next_hour_bikes_beats_persistence(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = E.forecast_bikes_next_hour(spark, tables)
    from pyspark.sql import functions as F

    from dockwise.operators.models import hourly_station_values
    from dockwise.plans.common import distinct_processed

    hourly = hourly_station_values(distinct_processed(spark, tables),
                                   F.avg("num_bikes_available").cast("double"), "now")
    joined = rows.join(hourly, ["station_id", "hour_match"])
    m = joined.agg(F.avg(F.abs(F.col("predicted_bikes") - F.col("actual_bikes"))).alias("model"),
                   F.avg(F.abs(F.col("now") - F.col("actual_bikes"))).alias("persist"),
                   F.count(F.lit(1)).alias("n")).first()
    assert m.n > 0 and m.model < m.persist


def test_empty_probability_beats_base_rate(spark, data_root):
    from pyspark.sql import functions as F

    from dockwise.operators.models import hourly_station_values
    from dockwise.plans.common import distinct_processed

    tables = f"{data_root}/sf0.1"
    rows = E.predict_station_empty(spark, tables).collect()
    installed = distinct_processed(spark, tables).where("is_installed = 1")
    hourly = hourly_station_values(installed, F.max((F.col("num_bikes_available") == 0).cast("double")), "e")
    rate = hourly.where(F.col("hour_match") < F.lit(E.PREDICTION_START).cast("timestamp")).agg(F.avg("e")).first()[0]

    def loss(p, y):
        p = min(max(p, 1e-12), 1 - 1e-12)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    assert rows and all(0 <= r.probability <= 1 for r in rows)
    model = sum(loss(r.probability, r.actual) for r in rows) / len(rows)
    base = sum(loss(rate, r.actual) for r in rows) / len(rows)
    assert model < base


def test_predictions_without_consecutive_hours_are_empty(spark, odd):
    assert E.forecast_bikes_next_hour(spark, odd).count() == 0
    assert E.predict_station_empty(spark, odd).count() == 0
