"""Validation of logged feed responses, and their envelope.

Input: one row per logged fetch (feed, collected_at, http_status, body,
fetched_at).  Each row gets the first rule it breaks, in this order:

1. `unknown_feed`: the feed is not exactly `status`, `info` or `weather`;
2. `bad_label`: the collection label is present but not ISO 8601;
3. `no_response`: no HTTP status (timeout or network failure);
4. `http_error`: status 400 to 599;
5. `invalid_json`: the body does not parse;
6. seven shape rules on `data.stations` (station feeds) or `hourly.time`
   (forecasts): `empty` (JSON null), `not_object`, `missing_section`,
   `section_not_object`, `missing_list`, `not_list`, `empty_list`.

The body is parsed once into a VARIANT, and every rule is a built-in
expression over it, so validation runs in generated code on executors.
Accepted station payloads are wrapped in the collection envelope
`{"metadata": {"collected_at", "record_count"}, "data": payload}`;
forecasts are stored as they came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.functions.labels import (canonical_label, label_local, label_snapshot_id,
                                       partition_values, raw_key)

STATION_FEEDS = ("status", "info")
FEED_CHOICES = {
    "status": ("status",), "info": ("info",), "weather": ("weather",),
    "both": ("status", "info"), "all": ("status", "info", "weather"),
}

# The shape rules, in order, for station payloads and forecasts:
# (section, list) paths.
_PATHS = {"station": ("$.data", "$.data.stations"), "weather": ("$.hourly", "$.hourly.time")}


def _shape_error(v: Column, kind: str) -> Column:
    section, items = _PATHS[kind]
    as_list = F.try_variant_get(v, items, "array<variant>")
    return (F.when(F.is_variant_null(v), "empty")
            .when(F.try_variant_get(v, "$", "map<string,variant>").isNull(), "not_object")
            .when(F.try_variant_get(v, section, "variant").isNull(), "missing_section")
            .when(F.try_variant_get(v, section, "map<string,variant>").isNull(), "section_not_object")
            .when(F.try_variant_get(v, items, "variant").isNull(), "missing_list")
            .when(as_list.isNull(), "not_list")
            .when(F.size(as_list) == 0, "empty_list"))


def validate_station_payloads(payload: Column) -> Column:
    """First broken shape rule of a parsed station payload (VARIANT), or
    null: it must be an object whose `data` object holds a non-empty
    `stations` list."""
    return _shape_error(payload, "station")


def validate_weather_payloads(payload: Column) -> Column:
    """First broken shape rule of a parsed forecast (VARIANT), or null: it
    must be an object whose `hourly` object holds a non-empty `time` list.
    The temperature and code lists are not checked."""
    return _shape_error(payload, "weather")


def current_label() -> Column:
    """The current time as a canonical UTC collection label."""
    return F.concat(F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def route_feeds(responses: DataFrame, feeds: str = "all") -> DataFrame:
    """Keep the rows of the chosen feeds (`status`, `info`, `weather`,
    `both` for the two station feeds, or `all`); rows whose feed is not a
    known one are kept so that they are rejected, not silently lost."""
    feed = F.col("feed")
    known = feed.isin(*FEED_CHOICES["all"])
    return responses.where(~known | feed.isNull() | feed.isin(*FEED_CHOICES[feeds]))


def parsed_body(body: Column) -> Column:
    """A response body as VARIANT, or null when it is not one JSON value."""
    # The parser ignores what follows a complete value; inside a list and an
    # object such text is an error.
    alone = (F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull())
    return F.when(alone, F.try_parse_json(body))


def decode_responses(responses: DataFrame, now: str | None = None) -> DataFrame:
    """Parse each body once and settle the transport-level outcome.

    Adds `label` (canonical collection label; `now`, or the current time,
    when none was logged), `payload` (the body as VARIANT, null when it is
    not JSON) and `error` for the first broken rule among unknown_feed,
    bad_label, no_response, http_error and invalid_json.
    """
    feed, given, status = F.col("feed"), F.col("collected_at"), F.col("http_status")
    fallback = canonical_label(F.lit(now)) if now is not None else current_label()
    decoded = responses.withColumn("payload", parsed_body(F.col("body")))
    error = (F.when(~feed.isin(*FEED_CHOICES["all"]) | feed.isNull(), "unknown_feed")
             .when(given.isNotNull() & label_local(given).isNull(), "bad_label")
             .when(status.isNull(), "no_response")
             .when((status >= 400) & (status <= 599), "http_error")
             .when(F.col("payload").isNull(), "invalid_json"))
    return decoded.select(
        "*", F.when(given.isNull(), fallback).otherwise(canonical_label(given)).alias("label"),
        error.alias("error"))


def check_payloads(decoded: DataFrame) -> DataFrame:
    """Fill `error` with the first broken shape rule of rows that passed
    decoding: station rules for station feeds, forecast rules otherwise."""
    shape = (F.when(F.col("feed").isin(*STATION_FEEDS), validate_station_payloads(F.col("payload")))
             .otherwise(validate_weather_payloads(F.col("payload"))))
    return decoded.withColumn("error", F.coalesce(F.col("error"), shape))


def accepted_labels(responses: DataFrame, feed: str) -> DataFrame:
    """`collected_at`, as logged, of the responses of a feed that break no rule."""
    checked = check_payloads(decode_responses(responses.where(F.col("feed") == feed)))
    return checked.where(F.col("error").isNull() & F.col("collected_at").isNotNull()).select("collected_at")


def wrap_snapshots(checked: DataFrame) -> DataFrame:
    """Add `document`, the text to store for accepted rows: station payloads
    inside the envelope {"metadata": {collected_at, record_count}, "data":
    payload} with record_count the number of stations; forecasts as
    received.  Rejected rows get null."""
    stations = F.try_variant_get(F.col("payload"), "$.data.stations", "array<variant>")
    # Line breaks only stand between JSON values; without them a document is one line.
    line = F.trim(F.regexp_replace("body", r"[\r\n]+", " "))
    envelope = F.concat(
        F.lit('{"metadata":'),
        F.to_json(F.struct(F.col("label").alias("collected_at"),
                           F.size(stations).cast("bigint").alias("record_count"))),
        F.lit(',"data":'), line, F.lit("}"),
    )
    document = F.when(F.col("feed").isin(*STATION_FEEDS), envelope).otherwise(line)
    return checked.withColumn("document", F.when(F.col("error").isNull(), document))


def validate_responses(responses: DataFrame, feeds: str = "all", now: str | None = None) -> DataFrame:
    """Classify and wrap logged responses: route, decode, check, wrap.

    Output: feed, collected_at (canonical), fetched_at, error, raw_key,
    document, plus `body` and `label_text` (the label as logged) and the
    partition fields and snapshot id used to store accepted documents.
    """
    wrapped = wrap_snapshots(check_payloads(decode_responses(route_feeds(responses, feeds), now)))
    accepted = F.col("error").isNull()
    parts = partition_values(F.col("label"))
    return wrapped.select(
        "feed", F.col("label").alias("collected_at"), "fetched_at", "error",
        F.when(accepted, raw_key(F.col("feed"), F.col("label"))).alias("raw_key"),
        "document", "body",
        F.col("collected_at").alias("label_text"),
        *[F.when(accepted, value).alias(name) for name, value in parts.items()],
        F.when(accepted, label_snapshot_id(F.col("label"))).alias("snapshot"),
    )


INGESTED_COLUMNS = ["feed", "collected_at", "fetched_at", "error", "raw_key", "document"]


def error_counts(validated: DataFrame) -> DataFrame:
    """Rows and distinct collection labels (as logged) per feed and first broken rule."""
    return validated.groupBy("feed", "error").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("label_text").alias("n_distinct_labels"),
    )
