import pytest

from dockwise.plans import raw_zone_reports as R
from tests.oracle import assert_same

CASES = [
    (R.run_completeness, R.RUN_COMPLETENESS_SQL),
    (R.pending_snapshots, R.PENDING_SNAPSHOTS_SQL),
    (R.snapshot_exists, R.SNAPSHOT_EXISTS_SQL),
    (R.duplicate_raw_snapshots, R.DUPLICATE_RAW_SNAPSHOTS_SQL),
    (R.record_count_mismatch, R.RECORD_COUNT_MISMATCH_SQL),
    (R.file_label_mismatch, R.FILE_LABEL_MISMATCH_SQL),
    (R.forecast_gaps, R.FORECAST_GAPS_SQL),
    (R.stale_station_reports, R.STALE_STATION_REPORTS_SQL),
    (R.raw_zone_daily_counts, R.RAW_ZONE_DAILY_COUNTS_SQL),
    (R.collection_label_forms, R.COLLECTION_LABEL_FORMS_SQL),
    (R.unlisted_stations, R.UNLISTED_STATIONS_SQL),
    (R.silent_stations, R.SILENT_STATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    tables = request.getfixturevalue(scale)
    assert_same(job(spark, tables), tables, sql)


def test_label_forms_cover_each_shape(spark):
    from pyspark.sql import functions as F

    from dockwise.operators.raw_checks import label_form

    cases = {
        "2024-10-25T00:00:09+00:00": "utc", "2024-10-25T00:00:09Z": "utc",
        "2024-11-14T05:00:03+01:00": "offset", "2024-11-14T05:00:03-05:00": "offset",
        "2024-10-27T09:00:13.612839": "naive_fraction", "2024-10-27T20:00:21": "naive",
        "2024": "malformed", "yesterday": "malformed", "2024-13-01T00:00:00": "malformed",
        "": "malformed", None: None, "2024-08-01": "naive", "20240801T120000Z": "utc", "2024-08-01T12Z": "utc",
        "2024-08-01T12:00:00+0000": "offset", "2024-08-01T12:00:00+02": "offset", "2024-08-01T12:00:00,5": "naive_fraction",
    }
    df = spark.createDataFrame([(k,) for k in cases], "x string")
    got = {r.x: r.form for r in df.select("x", label_form(F.col("x")).alias("form")).collect()}
    assert got == cases
