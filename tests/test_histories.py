import pytest
from pyspark.sql import functions as F

from dockwise.operators import history as H
from dockwise.plans import histories as P
from dockwise.plans.enrichment import enriched_readings
from dockwise.sources.published import publish, read_published
from tests.oracle import assert_same

NAMES = ["station_attribute_changes", "station_history_scd2", "current_station_state",
         "forecast_revisions", "latest_forecast_per_hour", "raw_processed_drift", "station_board"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, name):
    tables = request.getfixturevalue(scale)
    assert_same(getattr(P, name)(spark, tables), tables, getattr(P, name.upper() + "_SQL"))


def test_scd2_merge_is_order_free_and_idempotent(spark, odd):
    from dockwise.plans.common import docs

    info = docs(spark, odd, "info")
    early = info.where("file_modification_time < '2024-11-01'")
    late = info.where("file_modification_time >= '2024-11-01'")
    empty_c = H.listing_candidates(info.limit(0))
    empty_i = H.snapshot_instants(info.limit(0))
    c1, i1, _ = H.merge_station_history(empty_c, empty_i, late)
    c2, i2, _ = H.merge_station_history(c1, i1, early)
    _, _, dim = H.merge_station_history(c2, i2, early)
    want = P.station_history_scd2(spark, odd)
    assert sorted(dim.collect()) == sorted(want.collect())


def test_state_upsert_never_goes_back(spark, odd):
    from dockwise.plans.common import docs

    status = docs(spark, odd, "status")
    late = status.where("file_modification_time >= '2024-11-01'")
    early = status.where("file_modification_time < '2024-11-01'")
    state = H.latest_state(H.state_candidates(late))
    state = H.upsert_state(state, early)
    assert sorted(H.state_rows(state).collect()) == sorted(P.current_station_state(spark, odd).collect())


def test_readers_of_a_published_table_keep_their_version(spark, scratch):
    publish(spark.range(3).toDF("n"), scratch)
    reader = read_published(spark, scratch)
    publish(spark.range(5).toDF("n"), scratch)
    assert (reader.count(), read_published(spark, scratch).count()) == (3, 5)
    with pytest.raises(FileNotFoundError):
        read_published(spark, f"{scratch}/other")


def test_tables_without_a_field_can_be_read(spark, small, scratch):
    """A feed that drops a field leaves its column null."""
    for feed in ("status", "info", "weather"):
        table = spark.read.parquet(f"{small}/{feed}_docs.parquet")
        if feed == "info":
            kept = F.transform("data.data.stations", lambda s: s.dropFields("capacity"))
            table = table.withColumn("data", F.struct(F.struct(kept.alias("stations")).alias("data")))
        table.write.parquet(f"{scratch}/{feed}_docs.parquet")
    rows = enriched_readings(spark, scratch)
    assert rows.where("name is not null").count() > 0 and rows.where("capacity is not null").count() == 0


def test_latest_entries_are_sought_in_few_files(spark):
    files = [(f"snapshot_202410{day:02}T000000Z.json", f"2024-10-{day:02}T00:00:00+00:00", stations)
             for day, stations in ((1, [1, 2, 3]), (2, [1, 2, 3]), (3, [1, 2]), (4, [1]), (5, []), (6, None), (7, [None]))]
    docs = spark.createDataFrame(
        [(p, label, ({"collected_at": label}), ({"data": {"stations": s and [{"station_id": i} for i in s]}}))
         for p, label, s in files],
        "file_path string, label string, metadata struct<collected_at:string>, "
        "data struct<data:struct<stations:array<struct<station_id:bigint>>>>")
    found = H.files_with_latest(docs, F.col("label")).select("label").collect()
    assert sorted(r.label[8:10] for r in found) == ["02", "03", "04"]
