"""Loading helpers shared by the table-level jobs.

Every job takes a folder of tables (`status_docs`, `info_docs`,
`weather_docs`, `feed_responses`, `processed_readings`, each a Parquet
table) and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise.operators.availability import distinct_rows
from dockwise.schemas import PROCESSED_COLUMNS
from dockwise.session import configure
from dockwise.sources.processed import scan_processed
from dockwise.sources.raw_zone import load_docs, load_responses, table_path


def docs(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    configure(spark)
    return load_docs(spark, tables_dir, feed)


def raw_zone(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stored status, info and weather documents."""
    return docs(spark, tables_dir, "status"), docs(spark, tables_dir, "info"), docs(spark, tables_dir, "weather")


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return load_responses(spark, tables_dir)


def processed_path(tables_dir: str) -> str:
    return table_path(tables_dir, "processed_readings")


def processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row of the processed table, repeats kept."""
    configure(spark)
    return scan_processed(spark, processed_path(tables_dir)).select(*PROCESSED_COLUMNS)


def distinct_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored rows: a repeated append counts once."""
    return distinct_rows(processed(spark, tables_dir))
