"""Embedding vectors of a table as rows of plain matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """`vec_id` and `vector` (doubles) of the rows whose vector has entries, all of them finite.

    Rows with a null or empty vector, or with a null or non-finite entry, are left out.
    """
    vector = F.col(f"`{column}`").cast("array<double>")
    broken = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return df.select(F.col("vec_id").cast("long"), vector.alias("vector")).filter((F.size("vector") > 0) & ~broken)


def matrices(batch: pa.RecordBatch, column: str = "vector") -> list[tuple[np.ndarray, np.ndarray]]:
    """The vectors of a batch as one matrix per vector length, each with the numbers of its rows."""
    lists = batch.column(column)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(lists.offsets.to_numpy())
    starts = np.cumsum(sizes) - sizes
    found = []
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        found.append((rows, values[starts[rows][:, None] + np.arange(size)]))
    return found
