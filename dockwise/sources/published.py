"""Published tables: readers always see one whole version.

Each version is a folder of its own below `versions`.  The file `CURRENT`
names the one that counts and is replaced in one step, once the new version
is complete.  Earlier versions stay for readers that still use them, until
the table's owner removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_POINTER = "CURRENT"


def _files(spark: SparkSession, path: str) -> tuple:
    """The file context of a path, and the path as Hadoop's object."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    at = hadoop.Path(path)
    uri = at.getFileSystem(spark._jsc.hadoopConfiguration()).getUri()
    return hadoop.FileContext.getFileContext(uri, spark._jsc.hadoopConfiguration()), at


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the version that counts, or None before the first."""
    context, pointer = _files(spark, f"{root.rstrip('/')}/{_POINTER}")
    if not context.util().exists(pointer):
        return None
    stream = context.open(pointer)
    try:
        name = bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
    return f"{root.rstrip('/')}/versions/{name}"


def publish(df: DataFrame, root: str) -> str:
    """Write `df` as the new version of the table at `root` and return its folder."""
    spark, root = df.sparkSession, root.rstrip("/")
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    df.write.parquet(f"{root}/versions/{name}")
    context, pointer = _files(spark, f"{root}/{_POINTER}")
    fresh = _files(spark, f"{root}/.{name}")[1]
    files = fresh.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = files.create(fresh, False)
    stream.write(bytearray(name.encode()))
    stream.close()
    rename = getattr(spark._jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context.rename(fresh, pointer, options)
    return f"{root}/versions/{name}"


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The version of the table at `root` that counts now; it stays the same while it is read."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing is published at {root}")
    return spark.read.parquet(version)
