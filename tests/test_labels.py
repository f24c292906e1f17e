import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockwise.functions import labels as L
from dockwise.functions.weather_codes import describe_code


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "x string").select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize("label,instant", [
    ("2024-08-01T00:30:00+02:00", dt.datetime(2024, 7, 31, 22, 30)),
    ("2024-08-01T12:00+02:00", dt.datetime(2024, 8, 1, 10, 0)),
    ("2024-08-01T12:00:00Z", dt.datetime(2024, 8, 1, 12, 0)),
    ("2024-08-01T12:00:00", dt.datetime(2024, 8, 1, 12, 0)),
    ("2024-08-01T12:00:00.250000-05:00", dt.datetime(2024, 8, 1, 17, 0, 0, 250000)),
    ("2024-08-01T12:00:00+0130", dt.datetime(2024, 8, 1, 10, 30)),
    ("2024-08-01 12:00:00+01:00", dt.datetime(2024, 8, 1, 11, 0)),
    ("2024-08-01", dt.datetime(2024, 8, 1, 0, 0)),
    ("2024", None), ("yesterday", None), ("2024-13-01T00:00:00", None), ("", None), (None, None),
])
def test_instant(spark, label, instant):
    assert _one(spark, L.label_instant, label) == instant


def test_written_fields_ignore_the_offset(spark):
    label = "2024-08-01T00:30:00+02:00"
    row = spark.createDataFrame([(label,)], "x string").select(
        L.label_snapshot_id("x").alias("id"), L.hour_bucket("x").alias("hour_match"),
        *L.partition_fields("x")).first()
    assert row.id == "20240801T003000Z"
    assert (row.year, row.month, row.day, row.hour) == ("2024", "08", "01", "00")
    assert row.hour_match == dt.datetime(2024, 7, 31, 22, 0)


@pytest.mark.parametrize("path,label,want", [
    ("raw/status/year=2024/month=08/day=01/hour=12/snapshot_20240801T120000Z.json",
     "2024-08-01T12:00:05+00:00", "20240801T120000Z"),
    ("raw/status/year=2024/month=08/day=01/hour=12/snapshot=20240801T120000Z/part-00000-1.json",
     None, "20240801T120000Z"),
    ("raw/status/manual/run-1/status.json", "2024-08-01T12:00:05.123456", "20240801T120005Z"),
    ("raw/status/manual/run-1/status.json", None, None),
    ("raw/status/snapshot_2024.json", "garbage", None),
])
def test_snapshot_id_prefers_the_path(spark, path, label, want):
    row = spark.createDataFrame([(path, label)], "p string, x string").select(
        L.snapshot_id("p", "x").alias("id")).first()
    assert row.id == want


def test_raw_key_uses_written_fields(spark):
    row = spark.createDataFrame([("info", "2024-08-01T00:30:00+02:00")], "f string, x string").select(
        L.raw_key("f", "x").alias("k")).first()
    assert row.k == "raw/info/year=2024/month=08/day=01/hour=00/snapshot_20240801T003000Z.json"


@pytest.mark.parametrize("path,day", [
    ("raw/status/year=2024/month=10/day=27/hour=00/snapshot_20241027T000008Z.json", dt.date(2024, 10, 27)),
    ("raw/status/manual/run-0-652/status.json", None),
    ("raw/status/year=2024/month=02/day=30/x.json", None),
])
def test_path_day(spark, path, day):
    assert _one(spark, L.path_day, path) == day


def test_weather_code_labels(spark):
    df = spark.createDataFrame([(0,), (3,), (4,), (99,), (None,)], "c bigint")
    got = [r.d for r in df.select(describe_code("c").alias("d")).collect()]
    assert got == ["Ciel dégagé", "Couvert", None, "Orage avec grêle", None]


def test_short_and_basic_forms(spark):
    from dockwise.functions.labels import canonical_label, label_instant

    expected = {
        "2024-08-01T12": "2024-08-01T12:00:00", "20240801T120000": "2024-08-01T12:00:00",
        "2024-08-01T12:00:00+02": "2024-08-01T12:00:00+02:00", "2024-08-01": "2024-08-01T00:00:00",
        "20240801": "2024-08-01T00:00:00", "2024-08-01T12:30:15.123456789Z": "2024-08-01T12:30:15.123456+00:00",
        "20240801T1230-0330": "2024-08-01T12:30:00-03:30", "2024-08-01T12:00:00+25:00": None,
        "2024-08-01Z": None, "2024": None, "2024-13-01T00:00:00": None, "yesterday": None, "": None,
    }
    table = spark.createDataFrame([(k,) for k in expected], "label string")
    rows = table.select("label", canonical_label("label").alias("text"), label_instant("label").alias("at")).collect()
    assert {r.label: r.text for r in rows} == expected
    assert all((r.at is None) == (r.text is None) for r in rows)
