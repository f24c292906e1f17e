"""The processed table: enriched readings in Parquet, partitioned by the
zero-padded `year/month/day/hour` of each snapshot's collection label.

The table is read with its fixed schema, so partition values stay text
(`month=08`, not `8`) and the forecast label keeps its own column name
(`weather_time`), separate from the `hour` partition column.

Jobs append whole batches.  A batch is first written, with its counts per
snapshot, to a folder of its own below `_appends`, and belongs to the table
from the moment its marker file exists.  Its files then move one by one to
the partitions of the table, where every Parquet reader finds them.  A job
that stops before the marker leaves a folder that no reader uses; one that
stops later leaves files that `scan_processed` reads where they are and that
the next append moves on.

A table may be spread over several locations (for instance a frozen
history plus the folder new runs are appended to); `scan_processed`
takes them all and returns their union.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dockwise.operators.quality import quality_counts
from dockwise.schemas import PARTITION_COLUMNS, PROCESSED, PROCESSED_COLUMNS

# Marks of a batch: all its rows are written; all its files are in the table's partitions.
_APPENDS, _MARKER, _MOVED = "_appends", "_COMPLETE", "_MOVED"
_FILES = "_FILES"  # the names of a batch's files, one in a line


def _hadoop(spark: SparkSession, path: str):
    """The file system of a path, and the path as that system's object."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def _complete_appends(spark: SparkSession, root: str, waiting: bool = False) -> list[str]:
    """Folders of the complete batches, or only of those with files that wait to be moved."""
    files, at = _hadoop(spark, f"{root.rstrip('/')}/{_APPENDS}/*/{{{_MARKER},{_MOVED}}}")
    marks = [f.getPath() for f in files.globStatus(at) or []]
    moved = {m.getParent().toString() for m in marks if m.getName() == _MOVED}
    complete = {m.getParent().toString() for m in marks if m.getName() == _MARKER}
    return sorted(complete - moved if waiting else complete)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    files, at = _hadoop(spark, path)
    stream = files.create(at, True)
    stream.write(bytearray(text.encode()))
    stream.close()


def _read_text(spark: SparkSession, path: str) -> str:
    files, at = _hadoop(spark, path)
    stream = files.open(at)
    text = bytes(stream.readAllBytes()).decode()
    stream.close()
    return text


def _written_files(spark: SparkSession, folder: str) -> list[str]:
    """The Parquet files below a folder, relative to it."""
    files, at = _hadoop(spark, folder)
    base, found, names = files.makeQualified(at).toString() + "/", files.listFiles(at, True), []
    while found.hasNext():
        names.append(found.next().getPath().toString().removeprefix(base))
    return sorted(n for n in names if n.endswith(".parquet"))


def _places(spark: SparkSession, folder: str, root: str) -> dict[str, str]:
    """Where each file of a complete batch was written, and where it belongs in the table."""
    batch, places = folder.rsplit("/", 1)[-1], {}
    for name in _read_text(spark, f"{folder}/{_FILES}").splitlines():
        partition, _, file = name.rpartition("/")
        places[f"{folder}/rows/{name}"] = f"{root}/{partition}/{batch}-{file}"
    return places


def _move_in(spark: SparkSession, folder: str, root: str) -> None:
    """Move the files of a complete batch to the partitions of the table."""
    for source, target in _places(spark, folder, root).items():
        files, source = _hadoop(spark, source)
        if files.exists(source):  # an interrupted job may have moved it
            target = _hadoop(spark, target)[1]
            files.mkdirs(target.getParent())
            if not files.rename(source, target):
                raise OSError(f"{source} could not be moved to {target}")
    _write_text(spark, f"{folder}/{_MOVED}", "")


def _is_missing_path(err: AnalysisException) -> bool:
    cls = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    condition = cls() if cls else None
    return condition == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def _read_one(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return (spark.read.schema(PROCESSED)
                .parquet(path)
                .select(*PROCESSED_COLUMNS))
    except AnalysisException as err:
        if _is_missing_path(err):
            return None
        raise


def empty_processed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], PROCESSED)


def scan_processed(spark: SparkSession, *paths: str) -> DataFrame:
    """All stored rows of the processed table at `paths`, repeats kept.

    A location that does not exist counts as an empty table; every other
    read failure is raised, so that a broken read never looks like an
    empty table (which would let a snapshot be appended twice).
    """
    for path in paths:
        _finish_replacement(spark, path)
    appends = [f"{folder}/rows" for p in dict.fromkeys(paths) for folder in _complete_appends(spark, p, waiting=True)]
    parts = [df for df in (_read_one(spark, p) for p in paths) if df is not None]
    if appends:
        parts.append(spark.read.schema(PROCESSED).parquet(*appends).select(*PROCESSED_COLUMNS))
    if not parts:
        return empty_processed(spark)
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out


def write_processed(df: DataFrame, root: str, mode: str = "append") -> None:
    """Write enriched rows under their collection hour.

    Rows are first rebalanced by their partition values so that each hour
    partition receives few files instead of one per input task; adaptive
    execution splits an hour that holds a large share of the rows over
    several tasks instead of giving it to one.
    """
    (df.select(*PROCESSED_COLUMNS)
       .hint("rebalance", *PARTITION_COLUMNS)
       .write.mode(mode)
       .partitionBy(*PARTITION_COLUMNS)
       .parquet(root))


def append_processed(df: DataFrame, root: str, name: str | None = None) -> DataFrame:
    """Append a batch with its counts per snapshot, all or nothing, and
    return the batch as stored.

    `name` identifies the batch: one that is already complete is not written
    again, and what an interrupted attempt left of it is replaced.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    _finish_replacement(spark, root)
    batch = name or uuid.uuid4().hex
    folder = f"{root}/{_APPENDS}/{batch}"
    files, marker = _hadoop(spark, f"{folder}/{_MARKER}")
    if not files.exists(marker):
        write_processed(df, f"{folder}/rows", mode="overwrite")
        rows = spark.read.schema(PROCESSED).parquet(f"{folder}/rows").select(*PROCESSED_COLUMNS)
        quality_counts(rows).write.mode("overwrite").parquet(f"{folder}/counts")
        _write_text(spark, f"{folder}/{_FILES}", "\n".join(_written_files(spark, f"{folder}/rows")))
        files.create(marker, True).close()
    for waiting in _complete_appends(spark, root, waiting=True):
        _move_in(spark, waiting, root)
    paths = list(_places(spark, folder, root).values())
    if not paths:
        return empty_processed(spark)
    return spark.read.schema(PROCESSED).option("basePath", root).parquet(*paths).select(*PROCESSED_COLUMNS)


def append_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per appended snapshot, as recorded with each complete batch."""
    folders = [f"{folder}/counts" for folder in _complete_appends(spark, root)]
    return spark.read.parquet(*folders) if folders else quality_counts(empty_processed(spark))


def _replacement(spark: SparkSession, root: str) -> tuple:
    """The note that names the table which is about to take the place of the one at `root`."""
    return _hadoop(spark, f"{root.rstrip('/')}-replacement")


def _finish_replacement(spark: SparkSession, root: str) -> None:
    """If a job stopped between taking the old table away and putting the new one in its place, do the rest."""
    files, note = _replacement(spark, root)
    target = _hadoop(spark, root.rstrip("/"))[1]
    if files.exists(target) or not files.exists(note):
        return
    source = _hadoop(spark, _read_text(spark, note.toString()))[1]
    if files.exists(source) and not files.rename(source, target):
        raise OSError(f"{source} could not take the place of {target}")


def replace_processed(spark: SparkSession, new: str, root: str) -> str | None:
    """Put a completely written table in the place of the one at `root`.

    The old table is moved aside.  A note written before says which table
    comes next, so that readers and jobs finish the replacement if this job
    stops halfway.  Returns where the old table is now, for its owner to
    remove.
    """
    files, target = _hadoop(spark, root.rstrip("/"))
    source, aside = _hadoop(spark, new)[1], _hadoop(spark, f"{root.rstrip('/')}-replaced-{uuid.uuid4().hex}")[1]
    if not files.exists(source):
        raise OSError(f"{source} could not take the place of {target}")
    _write_text(spark, _replacement(spark, root)[1].toString(), new)
    existed = files.exists(target)
    if existed and not files.rename(target, aside):
        raise OSError(f"{target} could not be moved aside")
    _finish_replacement(spark, root)
    return aside.toString() if existed else None
