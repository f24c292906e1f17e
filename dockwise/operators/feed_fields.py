"""Which fields the feeds' responses have, of which types, and since when."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.operators.ingest import FEED_CHOICES, parsed_body

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer",
          float: "decimal"}


def body_fields(body: str) -> set[tuple[str, str]]:
    """The (path, type) pairs of a JSON text: `$` is the whole, `.NAME` a
    member of an object and `[]` any element of an array."""
    # Only the form of a number counts, however many digits it has.
    whole = json.loads(body, strict=False, parse_int=lambda _: 0, parse_float=lambda _: 0.0)
    found, waiting = set(), [("$", whole)]
    while waiting:
        path, value = waiting.pop()
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}", member) for name, member in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", element) for element in value]
    return {(path.encode("utf-8", "replace").decode(), kind) for path, kind in found}


def field_history(responses: DataFrame) -> DataFrame:
    """Per feed, path and type: in how many responses it occurs, and the first
    and last fetch with it.

    Responses without success or without a JSON body are left out, and one
    logged twice counts once.  Bodies are read where they are stored; only
    their distinct fields are shuffled.
    """
    kept = responses.where(F.col("feed").isin(*FEED_CHOICES["all"]) & ~F.col("http_status").between(400, 599)
                           & parsed_body(F.col("body")).isNotNull())
    digest = F.sha2(F.to_json(F.struct("feed", "collected_at", "http_status", "body", "fetched_at")), 256)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(row.response, row.feed, row.fetched_at, path, kind) for row in batch.itertuples()
                                for path, kind in sorted(body_fields(row.body))],
                               columns=["response", "feed", "fetched_at", "path", "type"])
    fields = kept.select(digest.alias("response"), "feed", "fetched_at", "body").mapInPandas(
        run, "response string, feed string, fetched_at timestamp, path string, type string")
    return fields.distinct().groupBy("feed", "path", "type").agg(
        F.count(F.lit(1)).alias("n_responses"), F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"))
