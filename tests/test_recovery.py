import pytest

from dockwise.plans import recovery as R
from dockwise.schemas import PROCESSED_COLUMNS
from tests.oracle import assert_same, rows_of_spark


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_missing_hours(spark, request, scale):
    tables = request.getfixturevalue(scale)
    assert_same(R.missing_hours(spark, tables), tables, R.MISSING_HOURS_SQL, ["hour_match", "source"])


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_incomplete_runs_get_the_nearest_information_and_forecast(spark, request, scale):
    tables = request.getfixturevalue(scale)
    assert_same(R.recover_incomplete_runs(spark, tables), tables, R.RECOVER_INCOMPLETE_RUNS_SQL, PROCESSED_COLUMNS)


def test_recovering_again_appends_nothing(spark, odd, scratch):
    from dockwise.plans.common import raw_zone
    from dockwise.sources.processed import scan_processed

    zone = raw_zone(spark, odd)
    assert R.recover_runs(spark, *zone, scan_processed(spark, scratch + "/p"), scratch + "/p").count() > 0
    assert R.recover_runs(spark, *zone, scan_processed(spark, scratch + "/p"), scratch + "/p").count() == 0


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_stored_weather_is_matched_in_local_time(spark, request, scale, scratch):
    from dockwise.plans.common import docs

    tables = request.getfixturevalue(scale)
    corrected = R.correct_stored_weather(spark, tables)
    assert_same(corrected, tables, R.CORRECT_STORED_WEATHER_SQL, PROCESSED_COLUMNS)
    again = R.correct_weather(spark, corrected, docs(spark, tables, "weather"), scratch + "/again")
    assert rows_of_spark(again) == rows_of_spark(corrected)


def test_nearest_files_over_days_without_any(spark):
    from dockwise.operators.recovery import nearest_files

    # Made-up instants: ties, equal instants, and days without a file.
    files = [("b", "2024-01-01 10:00:00"), ("a", "2024-01-01 10:00:00"), ("c", "2024-01-01 12:00:00"),
             ("d", "2024-01-09 00:00:00"), ("n", None)]
    asked = {"2023-12-30 00:00:00": "a", "2024-01-01 10:00:00": "a", "2024-01-01 11:00:00": "a",
             "2024-01-01 11:00:01": "c", "2024-01-02 00:00:00": "c", "2024-01-08 23:00:00": "d",
             "2024-02-01 00:00:00": "d", None: None}
    rows = nearest_files(
        spark.createDataFrame([(a,) for a in asked], "a string").selectExpr("cast(a as timestamp) as instant"),
        spark.createDataFrame(files, "file_path string, a string").selectExpr("file_path", "cast(a as timestamp) as instant"))
    assert {str(r.instant): r.file_path for r in rows.collect()} == {a: p for a, p in asked.items() if a}
