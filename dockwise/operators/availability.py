"""Availability analytics over stored readings.

Most reports count a repeated append once: they start from the distinct
stored rows.  Only snapshots with several rows of one station can hold a row
twice, so only theirs are compared, and a report reads just the columns it
needs of all others.  These snapshots are found by one bit per station, so a
snapshot takes a few dozen short rows of the shuffle, however many stations it
has.  Copies collapse inside each map task before the shuffle instead of all
landing on one reducer; the grouped aggregates that follow are again partially
aggregated per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.labels import label_instant
from dockwise.schemas import PARTITION_COLUMNS, PROCESSED_COLUMNS
from dockwise.session import written

LOCAL_ZONE = "Europe/Paris"

# A list of this many snapshot or station ids takes some tens of MB in each executor.
MAX_BROADCAST_IDS = 500_000


def _bikes() -> Column:
    return F.col("num_bikes_available")


def _listed(ids: DataFrame, purpose: str) -> DataFrame:
    """Ids kept in the shared folder, and sent to every executor unless there are too many."""
    ids = written(ids, purpose)
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def _with_bits(rows: DataFrame, column: str) -> DataFrame:
    """Add `block` and `bit`: each value of `column` is one bit of a block of 64.

    Values that follow each other share blocks, so distinct values are
    counted from few short rows.  Rows without a value share a bit of a block
    of their own.
    """
    values = rows.select(F.col(column).alias("_value")).where("_value is not null").distinct()
    numbers = _listed(values.orderBy("_value").withColumn("_number", F.monotonically_increasing_id()), "numbers")
    number = F.coalesce("_number", F.lit(-1))
    return (rows.join(numbers, F.col(column) == F.col("_value"), "left").withColumn("_number", number)
            .select(*rows.columns, F.shiftright("_number", 6).alias("block"),
                    F.expr("shiftleft(1L, int(_number & 63))").alias("bit")))


def _n_bits(bits: str) -> Column:
    return F.coalesce(F.sum(F.bit_count(bits)), F.lit(0))


def station_hourly_availability(readings: DataFrame) -> DataFrame:
    """Per station and UTC hour: readings, mean, min and max free bikes, mean docks."""
    return (readings.where(F.col("station_id").isNotNull() & F.col("hour_match").isNotNull())
            .groupBy("station_id", "hour_match")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.avg("num_bikes_available").alias("avg_bikes"),
                 F.avg("num_docks_available").alias("avg_docks"),
                 F.min("num_bikes_available").alias("min_bikes"),
                 F.max("num_bikes_available").alias("max_bikes")))


def network_snapshot_totals(readings: DataFrame) -> DataFrame:
    """Per snapshot: its hour, reporting and installed stations, free bikes and docks."""
    known = F.col("station_id").isNotNull()
    blocks = _with_bits(readings, "station_id").groupBy("snapshot_id", "block").agg(
        F.min("hour_match").alias("hour_match"), F.sum(_bikes()).alias("bikes"),
        F.sum("num_docks_available").alias("docks"), F.bit_or(F.when(known, F.col("bit"))).alias("stations"),
        F.bit_or(F.when(known & (F.col("is_installed") == 1), F.col("bit"))).alias("installed"))
    return blocks.groupBy("snapshot_id").agg(
        F.min("hour_match").alias("hour_match"), _n_bits("stations").alias("n_stations"),
        F.coalesce(F.sum("bikes"), F.lit(0)).alias("total_bikes"),
        F.coalesce(F.sum("docks"), F.lit(0)).alias("total_docks"), _n_bits("installed").alias("installed_stations"))


def empty_full_share_hourly(readings: DataFrame) -> DataFrame:
    """Per UTC hour: share of installed-station readings with no bike, and with no dock."""
    kept = readings.where(F.col("hour_match").isNotNull() & (F.col("is_installed") == 1)
                          & _bikes().isNotNull() & F.col("num_docks_available").isNotNull())
    return kept.groupBy("hour_match").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg((_bikes() == 0).cast("double")).alias("empty_share"),
        F.avg((F.col("num_docks_available") == 0).cast("double")).alias("full_share"),
    )


def top_empty_stations(rows: DataFrame, k: int = 20) -> DataFrame:
    """The `k` stations with the most snapshots found installed and empty.

    A global top-k: each task keeps its own best `k` and one task merges
    them, so no full sort or single-partition window over all stations.
    """
    empty = (F.col("is_installed") == 1) & (_bikes() == 0)
    per_station = (rows.where(F.col("station_id").isNotNull())
                   .groupBy("station_id")
                   .agg(F.count_distinct(F.when(empty, F.col("snapshot_id"))).alias("empty_snapshots"),
                        F.count_distinct("snapshot_id").alias("n_snapshots")))
    top = (per_station.where(F.col("empty_snapshots") > 0)
           .orderBy(F.col("empty_snapshots").desc(), F.col("station_id").asc())
           .limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("empty_snapshots").desc(), F.col("station_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "station_id", "empty_snapshots", "n_snapshots")


def availability_by_weather(readings: DataFrame) -> DataFrame:
    """Per weather description: readings and mean share of the station filled with bikes."""
    kept = readings.where(_bikes().isNotNull() & (F.col("capacity") > 0))
    return kept.groupBy("weather_description").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg(_bikes() / F.col("capacity")).alias("avg_fill"),
    )


def availability_by_temperature_band(readings: DataFrame, width: int = 5) -> DataFrame:
    """Per temperature band of `width` degrees: readings and mean free bikes."""
    band = (F.floor(F.col("temperature") / width) * width).cast("bigint")
    return (readings.where(_bikes().isNotNull())
            .groupBy(band.alias("band_start"))
            .agg(F.count(F.lit(1)).alias("n_readings"), F.avg(_bikes()).alias("avg_bikes")))


def station_weekly_profile(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per station, local ISO day of week (1 = Monday) and local hour: mean free bikes."""
    local = F.from_utc_timestamp(F.col("hour_match"), zone)
    kept = readings.where(F.col("station_id").isNotNull() & F.col("hour_match").isNotNull()
                          & _bikes().isNotNull())
    return (kept.groupBy("station_id",
                         ((F.dayofweek(local) + 5) % 7 + 1).cast("int").alias("local_dow"),
                         F.hour(local).cast("int").alias("local_hour"))
            .agg(F.count(F.lit(1)).alias("n_readings"), F.avg(_bikes()).alias("avg_bikes")))


def station_daily_summary(readings: DataFrame) -> DataFrame:
    """Per station and UTC day: snapshots, free-bike range and mean, empty snapshots."""
    kept = readings.where(F.col("station_id").isNotNull() & F.col("hour_match").isNotNull())
    needed = kept.select("station_id", F.to_date("hour_match").alias("day"), "snapshot_id", _bikes().alias("bikes"))
    known = F.col("snapshot_id").isNotNull()
    blocks = _with_bits(needed, "snapshot_id").groupBy("station_id", "day", "block").agg(
        F.bit_or(F.when(known, F.col("bit"))).alias("snapshots"),
        F.bit_or(F.when(known & (F.col("bikes") == 0), F.col("bit"))).alias("empty"),
        F.min("bikes").alias("least"), F.max("bikes").alias("most"), F.sum("bikes").alias("total"), F.count("bikes").alias("n"))
    return blocks.groupBy("station_id", "day").agg(
        _n_bits("snapshots").alias("n_snapshots"), F.min("least").alias("min_bikes"), F.max("most").alias("max_bikes"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("avg_bikes"), _n_bits("empty").alias("empty_snapshots"))


def availability_by_grid_cell(readings: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Free bikes per grid cell (about 1 km at `cells_per_degree=100`) and UTC hour."""
    kept = readings.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                          & F.col("hour_match").isNotNull() & _bikes().isNotNull())
    return (kept.groupBy(F.floor(F.col("lat") * cells_per_degree).cast("bigint").alias("cell_lat"),
                         F.floor(F.col("lon") * cells_per_degree).cast("bigint").alias("cell_lon"),
                         "hour_match")
            .agg(F.count_distinct("station_id").alias("n_stations"),
                 F.count(F.lit(1)).alias("n_readings"),
                 F.sum(_bikes()).alias("total_bikes")))


def capacity_violations(readings: DataFrame) -> DataFrame:
    """Readings with more free bikes plus docks than the station's capacity."""
    total = _bikes() + F.col("num_docks_available")
    return (readings.where(total > F.col("capacity"))
            .select("snapshot_id", "station_id", "hour_match", "num_bikes_available",
                    "num_docks_available", "capacity", (total - F.col("capacity")).alias("excess")))


def _station_blocks(rows: DataFrame) -> DataFrame:
    """Per snapshot and block of 64 stations: rows (`n`), and a bit for each station (`bits`)."""
    return (_with_bits(rows.select("snapshot_id", "station_id"), "station_id").groupBy("snapshot_id", "block")
            .agg(F.count(F.lit(1)).alias("n"), F.bit_or("bit").alias("bits")))


def _by_repeats(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of snapshots that have one row per station, and those of all others."""
    # A block with more rows than bits names a station again.
    several = _station_blocks(rows).where(F.col("n") > F.bit_count("bits"))
    ids = _listed(several.select(F.col("snapshot_id").alias("_repeated")).distinct(), "repeated")
    same = F.col("snapshot_id").eqNullSafe(F.col("_repeated"))
    return rows.join(ids, same, "left_anti"), rows.join(ids, same, "left_semi")


def _copies(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PROCESSED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def row_copies(rows: DataFrame) -> DataFrame:
    """Each distinct stored row (all columns, nulls equal) with its number of copies."""
    single, repeated = _by_repeats(rows)
    return single.withColumn("copies", F.lit(1).cast("long")).unionByName(_copies(repeated))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Each distinct stored row once."""
    single, repeated = _by_repeats(rows)
    return single.unionByName(repeated.distinct())


def partition_counts(rows: DataFrame) -> DataFrame:
    """Per hour partition: stored rows, snapshots and distinct rows."""
    return (row_copies(rows).groupBy(*PARTITION_COLUMNS)
            .agg(F.sum("copies").alias("n_rows"),
                 F.count_distinct("snapshot_id").alias("n_snapshots"),
                 F.count(F.lit(1)).alias("n_distinct_rows")))


def repeated_appends(rows: DataFrame) -> DataFrame:
    """Snapshots with at least one row stored two or more times."""
    return (_copies(_by_repeats(rows)[1]).groupBy("snapshot_id")
            .agg(F.sum("copies").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_distinct_rows"),
                 F.max("copies").alias("max_copies"))
            .where(F.col("max_copies") >= 2))


def snapshot_collected_at(rows: DataFrame) -> DataFrame:
    """Per snapshot: its smallest collection label, distinct labels and rows."""
    return rows.groupBy("snapshot_id").agg(
        F.min("collected_at").alias("collected_at"),
        F.count_distinct("collected_at").alias("n_labels"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def station_snapshot_readings(rows: DataFrame) -> DataFrame:
    """One reading per station and snapshot, at the snapshot's instant.

    Bikes: the largest non-null value among the station's rows of the
    snapshot; the instant comes from the collection label (offset applied,
    none meaning UTC).  Used by the sequence analyses below.
    """
    kept = rows.where(F.col("station_id").isNotNull())
    return (kept.groupBy("station_id", "snapshot_id")
            .agg(F.max(_bikes()).alias("bikes"),
                 F.min(label_instant(F.col("collected_at"))).alias("instant"),
                 F.max(((F.col("is_installed") == 0) | (F.col("is_renting") == 0)).cast("int"))
                  .alias("out_of_service")))


def _by_month(readings: DataFrame) -> tuple[DataFrame, Window]:
    """Readings with their `month`, and the order within station and month.

    There are few stations however long their history is, so readings are
    ordered month by month; only a few values per month are then ordered
    over a station's whole history.
    """
    return (readings.withColumn("month", F.date_trunc("month", "instant")),
            Window.partitionBy("station_id", "month").orderBy("instant", "snapshot_id"))


def bike_flow_daily(rows: DataFrame) -> DataFrame:
    """Bikes taken and returned per station and UTC day, from changes
    between consecutive readings of the station.

    Readings are ordered within each day; only one row per day is then ordered
    over a station's history, as a day's first reading follows the last one
    before it.
    """
    readings = station_snapshot_readings(rows).where(F.col("bikes").isNotNull() & F.col("instant").isNotNull())
    within_day = Window.partitionBy("station_id", "day").orderBy("instant", "snapshot_id")
    delta, order = F.col("delta"), F.struct("instant", "snapshot_id")
    daily = (readings.withColumn("day", F.to_date("instant"))
             .withColumn("delta", F.col("bikes") - F.lag("bikes").over(within_day))
             .groupBy("station_id", "day")
             .agg(F.sum(F.greatest(-delta, F.lit(0))).alias("taken"), F.sum(F.greatest(delta, F.lit(0))).alias("returned"),
                  F.count_if(delta != 0).alias("changes"), F.count(delta).alias("n"),
                  F.min_by("bikes", order).alias("first"), F.max_by("bikes", order).alias("last")))
    overnight = F.col("first") - F.lag("last").over(Window.partitionBy("station_id").orderBy("day"))
    change = F.coalesce("overnight", F.lit(0))
    return (daily.withColumn("overnight", overnight).where("n > 0 or overnight is not null")
            .select("station_id", "day", (F.coalesce("taken", F.lit(0)) + F.greatest(-change, F.lit(0))).alias("taken"),
                    (F.coalesce("returned", F.lit(0)) + F.greatest(change, F.lit(0))).alias("returned"),
                    (F.col("changes") + (change != 0).cast("long")).alias("changes")))


def _numbered_runs(rows: DataFrame, order: Window) -> DataFrame:
    """Number the runs of consecutive rows with the same `flag`."""
    turns = F.coalesce((F.col("flag") != F.lag("flag").over(order)).cast("int"), F.lit(0))
    return rows.withColumn("turns", turns).withColumn("run", F.sum("turns").over(order))


def spells(readings: DataFrame, flag: Column) -> DataFrame:
    """Maximal runs of consecutive readings (per station, by instant then
    snapshot) for which `flag` holds, with first and last reading.

    Runs are found within each month first, for readings with and without
    the flag; of these few rows, neighbours with the same flag are one run
    that goes on over the end of a month.
    """
    readings, within_month = _by_month(readings.withColumn("flag", flag))
    monthly = (_numbered_runs(readings, within_month)
               .groupBy("station_id", "month", "run", "flag")
               .agg(F.min(F.struct("instant", "snapshot_id")).alias("first"), F.max("instant").alias("end_time"),
                    F.count(F.lit(1)).alias("n_readings"))
               .drop("run"))
    whole = _numbered_runs(monthly, Window.partitionBy("station_id").orderBy("first"))
    return (whole.where("flag").groupBy("station_id", "run")
            .agg(F.min("first").alias("first"), F.max("end_time").alias("end_time"),
                 F.sum("n_readings").alias("n_readings"))
            .select("station_id", F.col("first.snapshot_id").alias("start_snapshot"),
                    F.col("first.instant").alias("start_time"), "end_time", "n_readings"))


def empty_spells(rows: DataFrame) -> DataFrame:
    """Each station's runs of consecutive snapshots with no bike available."""
    readings = station_snapshot_readings(rows).where(
        F.col("bikes").isNotNull() & F.col("instant").isNotNull())
    return spells(readings, F.col("bikes") == 0)


def outage_intervals(rows: DataFrame) -> DataFrame:
    """Each station's runs of consecutive snapshots not installed or not renting."""
    readings = station_snapshot_readings(rows).where(F.col("instant").isNotNull())
    return spells(readings, F.coalesce(F.col("out_of_service") == 1, F.lit(False)))
