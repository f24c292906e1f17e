"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.session import configure, new_work_dir

# A join with a small, filtered side first drops the other side's rows without
# a partner by a Bloom filter (4 MB at most) instead of shuffling them.  Spark
# does so by itself from 10 GB on; here it already pays for smaller tables.
_BLOOM = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "16MB",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256MB",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(1 << 25),
}


# Texts compress far less than readings, and larger tasks add up more before a shuffle.
# Long texts go to Python in small batches, which both sides hold in memory.
_SCANS = {"spark.sql.files.maxPartitionBytes": "128MB", "spark.sql.execution.arrow.maxBytesPerBatch": "4MB"}


def corpus_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    configure(spark)
    for key, value in (_BLOOM | _SCANS).items():
        spark.conf.set(key, value)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*columns or "*")


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return corpus_table(spark, tables_dir, "documents", *columns)


def nested(df: DataFrame) -> DataFrame:
    """Every row as one struct `row`, so new columns cannot clash with its own."""
    return df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to the shared work folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
