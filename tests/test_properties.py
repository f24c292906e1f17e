import datetime as dt
import random

from pyspark.sql import functions as F

from dockwise.functions import labels as L
from dockwise.operators.enrich import enrich_snapshots
from dockwise.operators.flatten import flatten_status, tag_snapshots
from dockwise.plans.common import raw_zone
from tests.oracle import rows_of_spark


def _labels(n=400, seed=11):
    """Generated collection labels in the shapes collectors write."""
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        base = dt.datetime(2000, 1, 1) + dt.timedelta(seconds=rnd.randrange(0, 40 * 365 * 86400))
        if rnd.random() < 0.5:
            base = base.replace(microsecond=rnd.randrange(0, 1_000_000))
        if rnd.random() < 0.7:
            minutes = rnd.randrange(-12 * 4, 14 * 4 + 1) * 15
            base = base.replace(tzinfo=dt.timezone(dt.timedelta(minutes=minutes)))
        sep = "T" if rnd.random() < 0.8 else " "
        out.append(base.isoformat(sep=sep))
    return out


def test_labels_agree_with_python_iso_parsing(spark):
    texts = _labels()
    df = spark.createDataFrame([(t,) for t in texts], "x string").select(
        "x", L.label_instant("x").alias("instant"), L.canonical_label("x").alias("canonical"),
        L.label_snapshot_id("x").alias("sid"))
    for row in df.collect():
        parsed = dt.datetime.fromisoformat(row.x)
        aware = parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)
        assert row.instant == aware.astimezone(dt.timezone.utc).replace(tzinfo=None), row.x
        assert row.canonical == parsed.isoformat(), row.x
        assert row.sid == parsed.strftime("%Y%m%dT%H%M%S") + "Z", row.x


def test_many_runs_in_one_job_equal_runs_one_at_a_time(spark, odd):
    status, info, weather = raw_zone(spark, odd)
    ids = [r.snapshot_id for r in tag_snapshots(status).select("snapshot_id").distinct()
           .where(F.col("snapshot_id").isNotNull()).orderBy("snapshot_id").limit(4).collect()]
    whole = enrich_snapshots(status, info, weather).where(F.col("snapshot_id").isin(ids))

    def of(docs, sid, label=True):
        return tag_snapshots(docs, label).where(F.col("snapshot_id") == sid).drop("snapshot_id")

    one_by_one = None
    for sid in ids:
        part = enrich_snapshots(of(status, sid), of(info, sid), of(weather, sid, label=False))
        one_by_one = part if one_by_one is None else one_by_one.unionByName(part)
    assert rows_of_spark(whole) == rows_of_spark(one_by_one)


def test_unique_right_keys_keep_the_row_count(spark, small):
    status, info, weather = raw_zone(spark, small)
    listings_unique = tag_snapshots(info).groupBy("snapshot_id").count().where("count = 1")
    forecasts_unique = tag_snapshots(weather, False).groupBy("snapshot_id").count().where("count = 1")
    ids = listings_unique.join(forecasts_unique, "snapshot_id").select("snapshot_id")
    keep = tag_snapshots(status).join(ids, "snapshot_id", "left_semi").drop("snapshot_id")
    entries = flatten_status(keep)
    assert enrich_snapshots(keep, info, weather).count() >= entries.count()
    assert enrich_snapshots(keep, info.limit(0), weather.limit(0)).count() == entries.count()
