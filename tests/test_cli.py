import os

from dockwise.cli import main
from dockwise.sources.processed import scan_processed
from tests.test_incremental import _store_golden


def test_transform_twice_appends_once(spark, scratch):
    paths = _store_golden(scratch)
    args = ["transform", "--status-path", paths["status"], "--info-path", paths["info"],
            "--weather-path", paths["weather"], "--processed", f"{scratch}/processed"]
    assert main(args).startswith("appended 3 rows")
    assert main(args).startswith("appended 0 rows")
    assert scan_processed(spark, f"{scratch}/processed").count() == 3


def test_incremental_and_backfill_over_a_raw_zone(spark, scratch):
    _store_golden(scratch)
    assert main(["incremental", "--raw", f"{scratch}/raw", "--processed", f"{scratch}/p"]).startswith("appended 3")
    assert main(["incremental", "--raw", f"{scratch}/raw", "--processed", f"{scratch}/p"]).startswith("appended 0")
    assert main(["backfill", "--raw", f"{scratch}/raw", "--out", f"{scratch}/b"]).endswith("with 3 rows")
    assert main(["stream", "--raw", f"{scratch}/raw", "--processed", f"{scratch}/s",
                 "--state", f"{scratch}/state"]).endswith("holds 3 rows")


def test_ingest_command(spark, scratch, capsys):
    import datetime as dt
    import json

    import pytest

    from dockwise.schemas import RESPONSES
    from dockwise.sources.raw_zone import scan_raw

    # Made-up logged fetches: one valid forecast and one failed call.
    body = json.dumps({"hourly": {"time": ["2024-08-01T12:00"], "temperature_2m": [20.0],
                                  "weather_code": [0]}})
    logged = spark.createDataFrame([
        ("weather", "2024-08-01T12:00:00+00:00", 200, body, dt.datetime(2024, 8, 1, 12, 1)),
        ("weather", "2024-08-01T13:00:00+00:00", 502, "bad gateway", dt.datetime(2024, 8, 1, 13, 1)),
    ], RESPONSES)
    logged.write.parquet(f"{scratch}/log")
    with pytest.raises(ValueError, match="http_error"):
        main(["ingest", "--responses", f"{scratch}/log", "--out", f"{scratch}/zone", "--strict"])
    assert not os.path.exists(f"{scratch}/zone")
    assert main(["ingest", "--responses", f"{scratch}/log", "--out", f"{scratch}/zone"]) == \
        f"validated 2 fetches into {scratch}/zone"
    (path,) = [line for line in capsys.readouterr().out.splitlines() if line.startswith(scratch)]
    stored = scan_raw(spark, path, "weather").collect()
    assert [r.hourly.temperature_2m for r in stored] == [[20.0]]
    assert spark.read.parquet(f"{scratch}/zone/quarantine").first().error == "http_error"


def test_recover_and_correct_weather_commands(spark, scratch):
    # A made-up run that never got its forecast; another run's forecast covers the hour.
    paths = _store_golden(scratch)
    late = paths["weather"].replace("120000Z", "130000Z")
    os.rename(paths["weather"], late)
    zone = ["--raw", f"{scratch}/raw", "--processed", f"{scratch}/p"]
    assert main(["recover", *zone]).startswith("appended 3 rows")
    assert main(["recover", *zone]).startswith("appended 0 rows")
    assert {r.temperature for r in scan_processed(spark, f"{scratch}/p").collect()} == {21.5}
    assert main(["correct-weather", *zone]).endswith("with 3 rows")
    rows = scan_processed(spark, f"{scratch}/p").collect()
    assert {(r.weather_time, r.temperature) for r in rows} == {("2024-08-01T14:00", 23.5)}
