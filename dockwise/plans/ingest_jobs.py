"""Ingestion: validate logged fetches and store accepted documents in the
raw zone; rejected rows go to a quarantine table with their error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.operators.feed_fields import field_history
from dockwise.operators.ingest import INGESTED_COLUMNS, error_counts, validate_responses
from dockwise.plans import duck
from dockwise.plans.common import processed, responses
from dockwise.plans.incremental import process_new_runs
from dockwise.schemas import FEEDS
from dockwise.session import checkpoint_root, new_work_dir
from dockwise.sources.raw_zone import docs_table_schema, scan_raw, write_raw


def ingest(validated: DataFrame, raw_root: str, quarantine_root: str) -> None:
    """Write accepted documents to the raw zone and rejected rows to quarantine."""
    write_raw(validated, raw_root)
    (validated.where(F.col("error").isNotNull())
     .select(*INGESTED_COLUMNS, "label_text")
     .write.mode("append").parquet(quarantine_root))


def ingest_to(spark: SparkSession, logged: DataFrame, root: str, feeds: str = "all",
              now: str | None = None, strict: bool = False) -> DataFrame:
    """Validate `logged`, store the outcome under `root` (`raw/` and
    `quarantine/`) and return one row per input row.

    The validated rows are checkpointed first, so validation runs once and
    completes before anything is written.  With `strict`, any rejected row
    is an error and nothing is written.
    """
    checkpoint_root(spark)
    validated = validate_responses(logged, feeds, now).checkpoint()
    rejected = validated.where(F.col("error").isNotNull()).select("feed", "error").first() if strict else None
    if rejected:
        raise ValueError(f"a {rejected.feed} response was rejected: {rejected.error}")
    ingest(validated, f"{root}/raw", f"{root}/quarantine")
    return validated.select(*INGESTED_COLUMNS)


def stored_folders(ingested: DataFrame, root: str) -> DataFrame:
    """The folder (`path`) of each document that `ingest_to` stored under `root`."""
    folder = F.regexp_replace("raw_key", r"/snapshot_([^/]*)\.json$", "/snapshot=$1")
    return ingested.where(F.col("error").isNull()).select(F.concat(F.lit(f"{root}/"), folder).alias("path")).distinct()


def run_pipeline(spark: SparkSession, logged: DataFrame, root: str, stored: DataFrame, processed_root: str,
                 strict: bool = False) -> DataFrame:
    """The scheduled run: validate and store `logged` under `root`, then
    enrich and append what it stored.

    Ingestion hands over the paths of its documents; only these are read.
    Each complete run among them is appended to `processed_root` unless
    `stored` holds it.  A fetch without a label takes its own time.  Returns
    the appended rows.
    """
    own_time = F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    logged = logged.withColumn("collected_at", F.coalesce("collected_at", own_time))
    ingested = ingest_to(spark, logged, root, strict=strict)
    # Readers take file names from the driver, so the names are gathered there.
    paths = [row.path for row in stored_folders(ingested, root).toLocalIterator()]
    feeds = []
    for feed in FEEDS:
        mine = [p for p in paths if p.startswith(f"{root}/raw/{feed}/")]
        feeds.append(scan_raw(spark, mine, feed) if mine else spark.createDataFrame([], docs_table_schema(feed)))
    return process_new_runs(spark, *feeds, stored, processed_root)


def ingest_to_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that a scheduled run appends for all logged fetches, starting with an empty raw zone."""
    return run_pipeline(spark, responses(spark, tables_dir), new_work_dir(spark, "ingest"),
                        processed(spark, tables_dir), new_work_dir(spark, "processed"))


def ingest_responses(spark: SparkSession, tables_dir: str, feeds: str = "all",
                     now: str | None = None) -> DataFrame:
    """Validate every logged fetch and store it in a fresh raw zone."""
    return ingest_to(spark, responses(spark, tables_dir), new_work_dir(spark, "ingest"), feeds, now)


def response_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged fetches per feed and first broken rule."""
    return error_counts(validate_responses(responses(spark, tables_dir)))


def feed_schema_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and type that the feeds' responses had, and from when to when."""
    return field_history(responses(spark, tables_dir))


# Plain-SQL statements of the same results (DuckDB), used by the tests.
def _shape(sec: str, lst: str) -> str:
    return f"""WHEN json_type(body) = 'NULL' THEN 'empty'
       WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
       WHEN json_type(body, '{sec}') IS NULL THEN 'missing_section'
       WHEN json_type(body, '{sec}') <> 'OBJECT' THEN 'section_not_object'
       WHEN json_type(body, '{lst}') IS NULL THEN 'missing_list'
       WHEN json_type(body, '{lst}') <> 'ARRAY' THEN 'not_list'
       WHEN json_array_length(body, '{lst}') = 0 THEN 'empty_list'"""


RESPONSE_ERRORS = f"""
SELECT *, CASE
       WHEN feed IS NULL OR feed NOT IN ('status', 'info', 'weather') THEN 'unknown_feed'
       WHEN collected_at IS NOT NULL AND {duck.local('collected_at')} IS NULL THEN 'bad_label'
       WHEN http_status IS NULL THEN 'no_response'
       WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
       WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json'
       WHEN feed = 'weather' THEN CASE {_shape('$.hourly', '$.hourly.time')} END
       ELSE CASE {_shape('$.data', '$.data.stations')} END END AS error
FROM feed_responses
"""

RESPONSE_ERROR_COUNTS_SQL = f"""
SELECT feed, error, count(*)::BIGINT AS n_rows, count(DISTINCT collected_at)::BIGINT AS n_distinct_labels
FROM ({RESPONSE_ERRORS}) GROUP BY ALL
"""

FEED_SCHEMA_CHANGES_SQL = r"""
SELECT feed, path, type, count(DISTINCT id)::BIGINT AS n_responses, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT r.id, r.feed, r.fetched_at, regexp_replace(t.fullkey, '\[\d+\]', '[]', 'g') AS path,
             CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                         WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'DOUBLE' THEN 'decimal'
                         ELSE 'integer' END AS type
      FROM (SELECT *, row_number() OVER () AS id
            FROM (SELECT DISTINCT * FROM feed_responses)
            WHERE feed IN ('status', 'info', 'weather') AND http_status NOT BETWEEN 400 AND 599 AND json_valid(body)) r,
           json_tree(r.body) t)
GROUP BY feed, path, type
"""
