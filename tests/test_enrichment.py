import pytest

from dockwise.operators.enrich import LOCAL_ZONE, enrich_snapshots
from dockwise.plans import enrichment as E
from dockwise.schemas import ENRICHED_COLUMNS
from tests.oracle import assert_same

CASES = [
    (E.enriched_readings, E.ENRICHED_READINGS_SQL),
    (E.enriched_readings_local_time, E.ENRICHED_READINGS_LOCAL_TIME_SQL),
    (E.readings_without_station_info, E.READINGS_WITHOUT_STATION_INFO_SQL),
    (E.readings_without_weather, E.READINGS_WITHOUT_WEATHER_SQL),
    (E.enrichment_quality_counts, E.ENRICHMENT_QUALITY_COUNTS_SQL),
    (E.station_readings, E.STATION_READINGS_SQL),
    (E.station_listings, E.STATION_LISTINGS_SQL),
    (E.hourly_forecasts, E.HOURLY_FORECASTS_SQL),
    (E.snapshot_keys, E.SNAPSHOT_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    tables = request.getfixturevalue(scale)
    assert_same(job(spark, tables), tables, sql)


def test_enriched_columns(spark, small):
    assert E.enriched_readings(spark, small).columns == ENRICHED_COLUMNS


def test_preview_is_first_rows_in_order(spark, small):
    rows = E.enriched_preview(spark, small, n=7).collect()
    full = sorted(E.enriched_readings(spark, small).collect(),
                  key=lambda r: tuple((v is not None, v) for v in
                                      [r[c] for c in E.PREVIEW_ORDER] +
                                      [r[c] for c in ENRICHED_COLUMNS if c not in E.PREVIEW_ORDER]))
    assert rows == full[:7]


_FILE = "file_path string, file_modification_time timestamp"
_LABELLED = _FILE + ", metadata struct<collected_at: string, record_count: bigint>, data struct<data: struct<stations: array<struct<"


@pytest.mark.parametrize("zone,temperature", [("UTC", 6.0), (LOCAL_ZONE, 8.0)])
def test_long_forecasts_do_not_move_readings(spark, zone, temperature):
    name, label = "snapshot_20241013T060000Z.json", ("2024-10-13T06:00:00+00:00", 2)
    status = spark.createDataFrame(
        [(f"status/{name}", None, label, (([(1, 5, 6, 1, 1, 1, 0), (2, 7, 8, 1, 1, 1, 0)],),))],
        _LABELLED + "station_id: bigint, numBikesAvailable: bigint, numDocksAvailable: bigint, is_installed: bigint, "
                    "is_renting: bigint, is_returning: bigint, last_reported: bigint>>>>")
    info = spark.createDataFrame(
        [(f"info/{name}", None, label, (([(1, 20, 48.0, 2.0, "A")],),))],
        _LABELLED + "station_id: bigint, capacity: bigint, lat: double, lon: double, name: string>>>>")
    hours = [f"2024-10-13T{h:02d}:00" for h in range(24)]
    weather = spark.createDataFrame(
        [(f"weather/{name}", None, (hours, [float(h) for h in range(24)], [1] * 24))],
        _FILE + ", hourly struct<time: array<string>, temperature_2m: array<double>, weather_code: array<bigint>>")
    rows = enrich_snapshots(status, info, weather, zone)
    assert sorted((r.station_id, r.capacity, r.temperature) for r in rows.collect()) == [(1, 20, temperature), (2, None, temperature)]
    # Only the join with station information shuffles.
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastHashJoin") == 1
