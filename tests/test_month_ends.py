"""Station histories go on over the end of a month.  All readings and
listings here are made up for the tests."""

import datetime as dt
import re

from dockwise.operators import availability, history

# Readings every twelve hours over two ends of months, with an empty March.
TIMES = [dt.datetime(2024, 1, 30) + dt.timedelta(hours=12 * i) for i in range(8)] + [
    dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 1, 12)]


def _rows(spark, bikes):
    rows = [("s1", t.strftime("%Y%m%dT%H%M%SZ"), t.isoformat() + "Z", b, 1, 1)
            for t, b in zip(TIMES, bikes, strict=True)]
    return spark.createDataFrame(rows, "station_id string, snapshot_id string, collected_at string, "
                                       "num_bikes_available int, is_installed int, is_renting int")


def test_a_spell_goes_on_over_month_ends(spark):
    found = availability.empty_spells(_rows(spark, [0, 3, 0, 0, 0, 0, 0, 0, 0, 5])).collect()
    assert sorted((r.start_time, r.end_time, r.n_readings) for r in found) == [
        (TIMES[0], TIMES[0], 1), (TIMES[2], TIMES[8], 7)]


def test_a_reading_ends_a_spell_at_a_month_end(spark):
    found = availability.empty_spells(_rows(spark, [0, 0, 0, 0, 1, 0, 0, 0, 2, 0])).collect()
    assert sorted((r.start_time, r.end_time, r.n_readings) for r in found) == [
        (TIMES[0], TIMES[3], 4), (TIMES[5], TIMES[7], 3), (TIMES[9], TIMES[9], 1)]


def test_a_months_first_reading_is_compared_with_the_month_before(spark):
    flows = {r.day: (r.taken, r.returned, r.changes)
             for r in availability.bike_flow_daily(_rows(spark, [5, 5, 5, 4, 9, 9, 9, 9, 2, 2])).collect()}
    assert flows[dt.date(2024, 2, 1)] == (0, 5, 1)
    assert flows[dt.date(2024, 4, 1)] == (7, 0, 1)


def test_readings_are_aggregated_before_their_first_shuffle(spark):
    plan = availability.empty_spells(_rows(spark, [0] * 10))._jdf.queryExecution().executedPlan().toString()
    steps = re.findall(r"(Exchange|HashAggregate|SortAggregate|Window)\b", plan)
    last_exchange = len(steps) - 1 - steps[::-1].index("Exchange")
    assert steps[last_exchange + 1].endswith("Aggregate")


def test_equal_listings_of_two_months_are_one_version(spark):
    rows = [("s1", t.isoformat(), t, 20 if t < TIMES[6] else 25, "Quai", 48.8, None) for t in TIMES]
    listings = spark.createDataFrame(rows, "station_id string, snapshot_id string, instant timestamp, capacity int, "
                                           "name string, lat double, lon double")
    versions = history.station_versions(listings).orderBy("valid_from").collect()
    assert [(v.valid_from, v.valid_to, v.capacity) for v in versions] == [
        (TIMES[0], TIMES[6], 20), (TIMES[6], None, 25)]
    (change,) = history.attribute_changes(listings).collect()
    assert (change.changed_at, change.old_capacity, change.new_capacity) == (TIMES[6], 20, 25)
