"""Column functions for collection labels, snapshot ids and partition keys.

A collection label (`collected_at`) is ISO 8601 text as the collector
wrote it: usually with a `+00:00` offset, sometimes with a local offset,
with microseconds, or with no offset at all.  Three readings of it are
used throughout:

* the *written* fields (date and time digits as written, offset ignored)
  name snapshots and partitions, so `00:30+02:00` stays day/hour `00`;
* the *instant* (offset applied, none meaning UTC) places a reading in
  time and gives `hour_match`;
* the *canonical* text is what ingestion stores.

All of them are built-in expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted label shape: a date, optionally a time down to hours, minutes,
# seconds or a fraction, and only after a time an offset under 24 hours; with
# or without separators.
_OFFSET = r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)"
LABEL_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}|\d{8})"
    r"([T ](\d{2}(:\d{2}(:\d{2}([.,]\d+)?)?)?|\d{4}(\d{2}([.,]\d+)?)?)" + _OFFSET + r"?)?$"
)
_OFFSET_SUFFIX = r"(?<=[T ][\d:.,]{2,40})(" + _OFFSET + r")$"
# The usual form, which needs no rewriting.
_PLAIN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$"
_TO_PLAIN = (
    (r"^(\d{4})(\d{2})(\d{2})(?!\d)", "$1-$2-$3"),
    (r"([T ]\d{2})(\d{2})", "$1:$2"),
    (r"([T ]\d{2}:\d{2})(\d{2})", "$1:$2"),
    (r"([T ]\d{2})$", "$1:00"),
    (r"[.,](\d{1,6})\d*$", ".$1"),
)

# Snapshot id in a path: the writer layout `snapshot_ID.json`, or the
# directory layout `snapshot=ID/part-*.json`.
_NAME_ID = r"snapshot_(\d{8}T\d{6}Z)\.json"
_DIR_ID = r"snapshot=(\d{8}T\d{6}Z)(/|$)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def label_local(label: Column | str) -> Column:
    """The written date-time of a label as TIMESTAMP_NTZ, offset dropped.

    Null for null or malformed text, including impossible dates such as
    month 13 and bare years, which a plain cast would accept.
    """
    label = _c(label)
    naive = F.regexp_replace(label, _OFFSET_SUFFIX, "")
    plain = naive
    for written, extended in _TO_PLAIN:
        plain = F.regexp_replace(plain, written, extended)
    return F.when(label.rlike(LABEL_PATTERN),
                  F.when(naive.rlike(_PLAIN), naive).otherwise(plain).try_cast("timestamp_ntz"))


def label_offset(label: Column | str) -> Column:
    """The written offset as `+HH:MM` (`Z` gives `+00:00`); null when absent."""
    raw = F.regexp_extract(_c(label), _OFFSET_SUFFIX, 1)
    digits = F.rpad(F.regexp_replace(raw, ":", ""), 5, "0")
    return (
        F.when(raw == "Z", F.lit("+00:00"))
        .when(raw != "", F.concat(F.substring(digits, 1, 3), F.lit(":"), F.substring(digits, 4, 2)))
    )


def label_instant(label: Column | str) -> Column:
    """The instant a label names: its offset applied, no offset meaning UTC.

    Most labels parse directly (the session is UTC, so an offset-less label
    is read as UTC); only shapes the parser rejects, such as an offset
    after minutes without seconds, take the slower rewrite.
    """
    label = _c(label)
    local = label_local(label)
    rewritten = F.concat(
        F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
        F.coalesce(label_offset(label), F.lit("+00:00")),
    )
    direct = F.when(label.rlike(r"^.{10}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"), F.try_to_timestamp(label))
    return F.when(label.rlike(LABEL_PATTERN),
                  F.coalesce(direct, F.when(local.isNotNull(), F.try_to_timestamp(rewritten))))


def hour_bucket(label: Column | str) -> Column:
    """`hour_match`: the label's instant cut to the UTC hour."""
    return F.date_trunc("hour", label_instant(label))


def label_snapshot_id(label: Column | str) -> Column:
    """`YYYYMMDDTHHMMSSZ` from the written date-time; the `Z` is only a letter."""
    return F.concat(F.date_format(label_local(label), "yyyyMMdd'T'HHmmss"), F.lit("Z"))


def path_snapshot_id(path: Column | str) -> Column:
    """The snapshot id named by a stored file's path, or null."""
    path = _c(path)
    name = F.regexp_extract(path, _NAME_ID, 1)
    folder = F.regexp_extract(path, _DIR_ID, 1)
    # Plain conditionals (not nullif) keep the projection collapsible, so
    # scans still prune the nested columns a job does not use.
    return F.when(name != "", name).when(folder != "", folder)


def snapshot_id(path: Column | str, label: Column | str | None = None) -> Column:
    """A file's snapshot id: from its path, else from its collection label."""
    if label is None:
        return path_snapshot_id(path)
    return F.coalesce(path_snapshot_id(path), label_snapshot_id(label))


def partition_values(label: Column | str) -> dict[str, Column]:
    """Zero-padded year, month, day and hour text of the label as written."""
    local = label_local(label)
    return {"year": F.date_format(local, "yyyy"), "month": F.date_format(local, "MM"),
            "day": F.date_format(local, "dd"), "hour": F.date_format(local, "HH")}


def partition_fields(label: Column | str) -> list[Column]:
    """`partition_values` as named columns."""
    return [value.alias(name) for name, value in partition_values(label).items()]


def canonical_label(label: Column | str) -> Column:
    """Canonical ISO text: seconds always, six fraction digits only when not
    zero, and the written offset kept as `+HH:MM`; null when malformed."""
    local = label_local(label)
    fraction = F.when(
        F.date_format(local, "SSSSSS") != "000000",
        F.concat(F.lit("."), F.date_format(local, "SSSSSS")),
    ).otherwise(F.lit(""))
    return F.when(
        local.isNotNull(),
        F.concat(
            F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"),
            fraction,
            F.coalesce(label_offset(label), F.lit("")),
        ),
    )


def raw_key(feed: Column | str, label: Column | str) -> Column:
    """Raw-zone key `raw/FEED/year=/month=/day=/hour=/snapshot_ID.json` from
    the label's written fields."""
    local = label_local(label)
    return F.when(
        local.isNotNull(),
        F.concat(
            F.lit("raw/"), _c(feed),
            F.date_format(local, "'/year='yyyy'/month='MM'/day='dd'/hour='HH"),
            F.lit("/snapshot_"), F.date_format(local, "yyyyMMdd'T'HHmmss"), F.lit("Z.json"),
        ),
    )


def path_day(path: Column | str) -> Column:
    """The DATE named by `year=`, `month=` and `day=` path segments, or null."""
    path = _c(path)
    y = F.regexp_extract(path, r"(^|/)year=(\d{4})(/|$)", 2)
    m = F.regexp_extract(path, r"(^|/)month=(\d{1,2})(/|$)", 2)
    d = F.regexp_extract(path, r"(^|/)day=(\d{1,2})(/|$)", 2)
    return F.when(
        (y != "") & (m != "") & (d != ""),
        F.try_make_timestamp_ntz(y.cast("int"), m.cast("int"), d.cast("int"),
                                 F.lit(0), F.lit(0), F.lit(0)).cast("date"),
    )


def snapshot_id_instant(snapshot: Column | str) -> Column:
    """A snapshot id `YYYYMMDDTHHMMSSZ` read as a UTC instant."""
    return F.try_to_timestamp(_c(snapshot), F.lit("yyyyMMdd'T'HHmmss'Z'"))
