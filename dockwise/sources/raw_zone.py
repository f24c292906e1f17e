"""Reading the raw zone: one row per stored document.

The raw zone holds one JSON document per feed and run.  It can be read in
two ways that give the same columns:

* `scan_raw` reads the JSON files themselves with the fixed schemas of
  `dockwise.schemas`, keeping each file's path and arrival time from the
  file-source metadata column (no schema inference, no extra pass);
* `read_docs_table` reads a Parquet table that already holds one row per
  stored file in that shape (for instance a compacted copy of the zone).

Both layouts of the zone are accepted: `.../hour=HH/snapshot_ID.json`
and `.../hour=HH/snapshot=ID/part-*.json`; files are found recursively so
that partition-like folder names are not turned into columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from dockwise.schemas import INFO_DOC, RESPONSES, STATUS_DOC, WEATHER_DOC

DOC_SCHEMAS = {"status": STATUS_DOC, "info": INFO_DOC, "weather": WEATHER_DOC}

_BROKEN = "_broken"  # the text of a document that does not fit its schema

# Names of the tables that hold the stored documents of each feed.
DOC_TABLES = {"status": "status_docs", "info": "info_docs", "weather": "weather_docs"}


def _station_objects(docs: DataFrame, feed: str) -> DataFrame:
    """Station documents without the list entries that are not objects.

    The JSON reader gives up a whole list for one such entry and keeps the
    text of the document, from which the list is taken again.
    """
    items = DOC_SCHEMAS[feed]["data"].dataType["data"].dataType["stations"].dataType
    listed = F.try_variant_get(F.try_parse_json(_BROKEN), "$.data.data.stations", "array<variant>")
    objects = F.filter(listed, lambda v: F.try_variant_get(v, "$", "map<string,variant>").isNotNull())
    stations = F.when(F.col(_BROKEN).isNotNull(), F.from_json(F.to_json(objects), items)).otherwise(
        F.filter("data.data.stations", lambda s: s.isNotNull()))
    return docs.withColumn("data", F.struct(F.struct(stations.alias("stations")).alias("data")))


def scan_raw(spark: SparkSession, paths: str | list[str], feed: str) -> DataFrame:
    """Read stored JSON documents of one feed with its fixed schema.

    `paths` may be files, folders or globs; folders are read recursively.
    """
    schema = DOC_SCHEMAS[feed]
    paths = [paths] if isinstance(paths, str) else list(paths)
    docs = (spark.read.schema(StructType([*schema.fields, StructField(_BROKEN, StringType())]))
            .option("recursiveFileLookup", "true")
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", _BROKEN)
            .json(paths))
    if feed != "weather":
        docs = _station_objects(docs, feed)
    return docs.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_modification_time"),
        *schema.fieldNames(),
    )


def scan_status(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Stored availability documents, one row per file."""
    return scan_raw(spark, paths, "status")


def scan_info(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Stored station-information documents, one row per file."""
    return scan_raw(spark, paths, "info")


def scan_weather(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Stored forecast documents, one row per file; the path is their only
    run identity."""
    return scan_raw(spark, paths, "weather")


def docs_table_schema(feed: str) -> StructType:
    """The columns of a table of stored documents: path, arrival time and the document's fields."""
    return StructType([StructField("file_path", StringType()), StructField("file_modification_time", TimestampType()),
                       *DOC_SCHEMAS[feed].fields])


def read_docs_table(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a Parquet table of one feed's stored documents (one row per
    file); fields that the table lacks are null."""
    return spark.read.schema(docs_table_schema(feed)).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_docs(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """The stored documents of one feed from a folder of tables."""
    return read_docs_table(spark, table_path(tables_dir, DOC_TABLES[feed]), feed)


def load_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetch log: one row per logged feed response."""
    return spark.read.schema(RESPONSES).parquet(table_path(tables_dir, "feed_responses"))


def write_raw(accepted: DataFrame, root: str) -> None:
    """Store accepted documents as one JSON line per file under
    `root/FEED/year=YYYY/month=MM/day=DD/hour=HH/snapshot=ID/`.

    Expects the columns of `dockwise.operators.ingest.validate_responses`.
    When several rows share a raw key, the one fetched last is kept (ties:
    larger body, then larger label).  Each
    write replaces only the snapshot folders it touches (dynamic partition
    overwrite), so storing a run again replaces its document and leaves
    every other run in place.
    """
    latest = (accepted.where(F.col("error").isNull())
              .groupBy("feed", "raw_key", "year", "month", "day", "hour", "snapshot")
              .agg(F.max_by("document", F.struct("fetched_at", "body", "collected_at")).alias("value")))
    for feed in DOC_SCHEMAS:
        (latest.where(F.col("feed") == feed)
         .select("year", "month", "day", "hour", "snapshot", "value")
         .repartition("year", "month", "day", "hour", "snapshot")
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "month", "day", "hour", "snapshot")
         .text(f"{root.rstrip('/')}/{feed}"))
