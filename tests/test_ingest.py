import datetime as dt
import json

import pytest

from dockwise.operators.ingest import validate_responses
from dockwise.plans import ingest_jobs as I
from dockwise.schemas import RESPONSES
from dockwise.sources.processed import scan_processed
from dockwise.sources.raw_zone import scan_raw
from tests.oracle import assert_same

T0 = dt.datetime(2024, 8, 1, 12, 5)
LABEL = "2024-08-01T12:00:00+00:00"
GOOD_STATUS = json.dumps({"data": {"stations": [{"station_id": 1, "numBikesAvailable": 5}]}})
GOOD_WEATHER = json.dumps({"hourly": {"time": ["2024-08-01T12:00"], "temperature_2m": [21.5],
                                      "weather_code": [3]}})

# Made-up logged fetches, one per validation rule.
CASES = [
    ("other", LABEL, 200, GOOD_STATUS, "unknown_feed"),
    ("Status", LABEL, 200, GOOD_STATUS, "unknown_feed"),
    ("status", "2024", 200, GOOD_STATUS, "bad_label"),
    ("status", "2024-13-01T00:00:00", 200, GOOD_STATUS, "bad_label"),
    ("status", LABEL, None, None, "no_response"),
    ("status", LABEL, 404, "<html>not found</html>", "http_error"),
    ("info", LABEL, 503, GOOD_STATUS, "http_error"),
    ("status", LABEL, 200, "nope", "invalid_json"),
    ("status", LABEL, 200, "", "invalid_json"),
    ("status", LABEL, 200, "null", "empty"),
    ("status", LABEL, 200, "[]", "not_object"),
    ("status", LABEL, 200, "{}", "missing_section"),
    ("status", LABEL, 200, '{"data":null}', "section_not_object"),
    ("status", LABEL, 200, '{"data":{}}', "missing_list"),
    ("status", LABEL, 200, '{"data":{"stations":"[1]"}}', "not_list"),
    ("status", LABEL, 200, '{"data":{"stations":[]}}', "empty_list"),
    ("status", LABEL, 200, '{"data":{"stations":[1]}}', None),
    ("weather", LABEL, 200, "null", "empty"),
    ("weather", LABEL, 200, "[]", "not_object"),
    ("weather", LABEL, 200, "{}", "missing_section"),
    ("weather", LABEL, 200, '{"hourly":[]}', "section_not_object"),
    ("weather", LABEL, 200, '{"hourly":{}}', "missing_list"),
    ("weather", LABEL, 200, '{"hourly":{"time":null}}', "not_list"),
    ("weather", LABEL, 200, '{"hourly":{"time":[]}}', "empty_list"),
    ("weather", LABEL, 200, '{"hourly":{"time":["x"]}}', None),
]


def _responses(spark, rows):
    return spark.createDataFrame([(f, c, s, b, T0) for f, c, s, b, *_ in rows], RESPONSES)


def test_first_broken_rule(spark):
    got = [r.error for r in validate_responses(_responses(spark, CASES)).collect()]
    assert got == [c[4] for c in CASES]


@pytest.mark.parametrize("given,canonical", [
    ("2024-08-01T12:00", "2024-08-01T12:00:00"),
    ("2024-08-01T12:00:00.5+02:00", "2024-08-01T12:00:00.500000+02:00"),
    ("2024-08-01T12:00+02:00", "2024-08-01T12:00:00+02:00"),
    ("2024-08-01T12:00:00Z", "2024-08-01T12:00:00+00:00"),
    ("2024-08-01", "2024-08-01T00:00:00"),
    ("2024-08-01 12:00:00", "2024-08-01T12:00:00"),
])
def test_canonical_label(spark, given, canonical):
    row = validate_responses(_responses(spark, [("status", given, 200, GOOD_STATUS)])).first()
    assert row.collected_at == canonical and row.error is None


def test_missing_label_takes_now(spark):
    row = validate_responses(_responses(spark, [("status", None, 200, GOOD_STATUS)]),
                             now="2024-08-01T00:30:00+02:00").first()
    assert row.collected_at == "2024-08-01T00:30:00+02:00"
    assert row.raw_key == "raw/status/year=2024/month=08/day=01/hour=00/snapshot_20240801T003000Z.json"


def test_feed_choice_drops_other_valid_feeds(spark):
    rows = [("status", LABEL, 200, GOOD_STATUS), ("weather", LABEL, 200, GOOD_WEATHER),
            ("both", LABEL, 200, GOOD_STATUS)]
    got = [(r.feed, r.error) for r in validate_responses(_responses(spark, rows), feeds="both").collect()]
    assert got == [("status", None), ("both", "unknown_feed")]


def test_envelope_and_raw_zone_round_trip(spark, scratch):
    later = T0 + dt.timedelta(minutes=5)
    newer = json.dumps({"data": {"stations": [{"station_id": 1, "numBikesAvailable": 7},
                                              {"station_id": 2, "numBikesAvailable": 0}]}})
    logged = spark.createDataFrame([
        ("status", LABEL, 200, GOOD_STATUS, T0),
        ("status", LABEL, 200, newer, later),
        ("weather", LABEL, 200, GOOD_WEATHER, T0),
        ("info", LABEL, 404, "gone", T0),
    ], RESPONSES)
    out = I.ingest_to(spark, logged, scratch).collect()
    docs = [json.loads(r.document) for r in out if r.feed == "status"]
    assert docs[1] == {"metadata": {"collected_at": LABEL, "record_count": 2}, "data": json.loads(newer)}
    status = scan_raw(spark, f"{scratch}/raw/status", "status").collect()
    assert len(status) == 1
    assert [s.numBikesAvailable for s in status[0].data.data.stations] == [7, 0]
    assert "snapshot=20240801T120000Z/" in status[0].file_path
    weather = scan_raw(spark, f"{scratch}/raw/weather", "weather").collect()
    assert weather[0].hourly.temperature_2m == [21.5]
    quarantined = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert [(q.feed, q.error) for q in quarantined] == [("info", "http_error")]


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_error_counts_match_sql(spark, request, scale):
    tables = request.getfixturevalue(scale)
    assert_same(I.response_error_counts(spark, tables), tables, I.RESPONSE_ERROR_COUNTS_SQL)


def test_stored_documents_are_single_valid_lines(spark):
    """Made-up bodies: printed over lines, with text after the value, with a repeated key."""
    import datetime
    import json

    from dockwise.operators.ingest import validate_responses

    station = '{"data": {"stations": [{"station_id": 1}]}}'
    bodies = [json.dumps(json.loads(station), indent=2), station + " oops", station + "] [", station + "}",
              '{"data": {"stations": [1], "a": 1, "a": 2}}', station + "\n"]
    rows = [("status", f"2024-08-01T12:00:0{i}+00:00", 200, body, datetime.datetime(2024, 8, 1, 12))
            for i, body in enumerate(bodies)]
    logged = spark.createDataFrame(rows, "feed string, collected_at string, http_status int, body string, fetched_at timestamp")
    out = {r.collected_at[18]: (r.error, r.document) for r in validate_responses(logged).collect()}
    assert [out[str(i)][0] for i in range(6)] == [None, "invalid_json", "invalid_json", "invalid_json", None, None]
    for i in (0, 4, 5):
        assert "\n" not in out[str(i)][1] and json.loads(out[str(i)][1])["data"] == json.loads(bodies[i])


def made_up_run(at, stations, fetched="2024-10-02 08:00:09"):
    """The three made-up fetches of one run."""
    listed = {"data": {"stations": [{"station_id": i, "name": f"n{i}", "capacity": 9, "lat": 48.0, "lon": 2.0} for i in (1, 2)]}}
    hours = {"hourly": {"time": [f"{at[:13]}:00"], "temperature_2m": [11.5], "weather_code": [3]}}
    bodies = {"status": {"data": {"stations": stations}}, "info": listed, "weather": hours}
    return [(feed, at, 200, json.dumps(body), dt.datetime.fromisoformat(fetched)) for feed, body in bodies.items()]


def test_fetches_become_processed_rows_once(spark, scratch):
    one = {"station_id": 1, "numBikesAvailable": 4, "numDocksAvailable": 5, "is_installed": 1}
    rows = made_up_run("2024-10-02T08:00:05+00:00", [one, 7, {"station_id": 2}])
    rows += rows  # logged twice
    rows += made_up_run("2024-10-02T09:00:00+00:00", [one])[:2]  # no forecast
    rows += made_up_run("2024-10-02T10:00:00+00:00", [one])
    rows += [("status", "2024-10-02T11:00:00+00:00", 500, "down", dt.datetime(2024, 10, 2, 11))]
    logged = spark.createDataFrame(rows, RESPONSES)

    def run():
        return I.run_pipeline(spark, logged, f"{scratch}/zone", scan_processed(spark, f"{scratch}/out"), f"{scratch}/out")
    found = run().orderBy("snapshot_id", "station_id").collect()
    assert [(r.snapshot_id, r.station_id, r.num_bikes_available, r.name, r.temperature, r.hour) for r in found] == [
        ("20241002T080005Z", 1, 4, "n1", 11.5, "08"), ("20241002T080005Z", 2, None, "n2", 11.5, "08"),
        ("20241002T100000Z", 1, 4, "n1", 11.5, "10")]
    assert run().count() == 0
    assert scan_processed(spark, f"{scratch}/out").count() == 3
    with pytest.raises(ValueError, match="rejected"):
        I.run_pipeline(spark, logged, f"{scratch}/strict", logged.limit(0), f"{scratch}/strict_out", strict=True)


def test_a_fetch_without_label_takes_its_own_time(spark, scratch):
    rows = [(feed, None, *rest) for feed, _, *rest in made_up_run("2024-10-02T08:00:05", [{"station_id": 1}])]
    found = I.run_pipeline(spark, spark.createDataFrame(rows, RESPONSES), f"{scratch}/zone",
                              scan_processed(spark, f"{scratch}/out"), f"{scratch}/out").collect()
    assert [(r.snapshot_id, r.collected_at) for r in found] == [("20241002T080009Z", "2024-10-02T08:00:09")]
