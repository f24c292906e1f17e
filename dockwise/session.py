"""Session settings every job relies on, and the shared work folder.

All time logic in this library assumes a UTC session: `hour_match` is an
instant cut to the UTC hour, and Spark formats and truncates timestamps in
the session time zone.  `configure` pins that, and turns on adaptive query
execution so joins whose small side is only known at run time (forecasts,
lookups) become broadcasts when their measured size allows it, and skewed
shuffle partitions (one snapshot holding a large share of the rows) are
split.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Broadcasts are decided from measured sizes only: the planner's static
# estimate of a side is taken before an explode multiplies its rows, so a
# table that looks small on disk can be large once flattened.  Adaptive
# execution broadcasts a join side whose shuffle output measured below the
# limit and keeps a shuffle join otherwise.
_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
}

# A repeated key is valid JSON; the last value counts.
_JSON = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Stored readings and documents compress to a few bytes a row, so the usual
# 128 MB of a file would be tens of millions of rows in one task.
_SCANS = {"spark.sql.files.maxPartitionBytes": "16MB"}

_RUNTIME_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, broadcast only by measured size, and enable
    adaptive execution.

    The time zone is always set, because every timestamp column produced
    here is defined in UTC.  The other adaptive settings are only filled in
    when the session has not chosen them itself.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in (_BROADCAST | _JSON | _SCANS).items():
        spark.conf.set(key, value)
    for key, value in _RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "dockwise",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster, leave `master` as None so spark-submit decides.  The
    checkpoint folder is whatever the cluster configured; for a local
    master without one, a private temporary folder is used.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder.config("spark.sql.session.timeZone", "UTC").config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session (`spark.checkpoint.dir` or the context's
    checkpoint directory).  Only a local-mode session without one gets a
    fresh private folder; a cluster session without one is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    root = tempfile.mkdtemp(prefix="dockwise-ckpt-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder below the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/dockwise/{purpose}/{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    Unlike `checkpoint()`, this also ends what the planner knows about the
    rows, which grows with every step of a loop.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
