"""Whitening of embeddings: uncorrelated components of variance one.

Entries are put on a grid of `1 / GRID` first, which makes counts, sums and
deviations exact whole numbers.  The covariance is taken over the distinct
grid vectors, so copies of a vector don't weigh more than one.  Tasks add up
their own vectors; only matrices as wide as a vector reach the driver, where
`eigen` splits the covariance into components.  The components are then sent
to all tasks.

Rows with a null or empty vector, or with a null or non-finite entry, are left
out, as are entries from 2**40 on, which have no place on the grid, and vectors
of another length than the most frequent one.  A repeated `vec_id` gives
repeated rows.  A component without variance has null in place of a whitened
value, and a deviation over 64 bits is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.eigen import eigenvectors
from dockwise.llm.tables import corpus_table, stored
from dockwise.llm.vectors import matrices, usable_vectors

GRID = 64
ORIGIN = 1_000_000
COMPONENTS = 16
_LARGEST = float(1 << 40)
_COLUMNS = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """`vec_id` and the whole-number vector `x` of every usable row."""
    rows = usable_vectors(vectors).filter(~F.exists("vector", lambda c: F.abs(c) >= _LARGEST))
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size("vector") == (usual.length if usual else 0)).select(
        "vec_id", F.transform("vector", lambda c: F.floor(GRID * c) + ORIGIN).alias("x"))


def _added(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of what `part` makes of a block of them, as one flat array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, x in matrices(batch, "x"):
                total = part(x) + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["part"])
    sums = (fit.mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part").alias("place", "value"))
            .groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect())
    return np.array([r["value"] for r in sums])


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x - sums / n without rounding the large parts."""
    return (x - sums // n) - (sums % n) / n


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The exact sum of (n * x - sums)**2 over the entries of each vector, null beyond 64 bits."""
    size = (n * _centred(x, n, sums)) ** 2
    fits = size.sum(1) < 2.0 ** 63 * (1 - 1e-9)
    exact = np.zeros(len(x), np.int64)
    exact[fits] = ((n * (x[fits] - sums // n) - sums % n) ** 2).sum(1)
    return pa.array(exact, mask=~fits)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for every usable row of `vectors` (`vec_id`, `embedding`) and component.

    `whitened` is the value of the component, `explained` its share of the
    whole variance, `n` the number of distinct vectors and `identity_error`
    how far the covariance of all whitened values is from the identity.
    """
    spark = vectors.sparkSession
    rows = stored(grid_vectors(vectors), "grid")
    fit = stored(rows.select("x").distinct(), "grid")
    n = fit.count()
    if not n:
        return spark.createDataFrame([], _COLUMNS)
    sums = _added(fit, lambda x: x.sum(0), "long")
    width = len(sums)

    def products(x: np.ndarray) -> np.ndarray:
        centred = _centred(x, n, sums)
        return centred.T @ centred

    covariance = _added(fit, products, "double").reshape(width, width) / n
    values, directions = eigenvectors(covariance)
    total = np.trace(covariance)
    values, directions = values[:components], directions[:, :components]
    varied = values > 1e-13 * total
    scaled = directions[:, varied] / np.sqrt(values[varied])

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = _centred(x, n, sums) @ scaled
        return np.vstack([white.T @ white, white.sum(0)])

    error = None
    if varied.any():
        found = _added(fit, whitened_products, "double").reshape(-1, varied.sum()) / n
        error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(varied.sum())).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in matrices(batch, "x"):
                white = np.full((len(x), len(values)), np.nan)
                white[:, varied] = _centred(x, n, sums) @ scaled
                each = np.repeat(np.arange(len(x)), len(values))
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(pa.array(at[each])),
                    pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    _deviations(x, n, sums).take(pa.array(each)),
                    pa.array(white.ravel(), from_pandas=True),
                    pa.array(np.tile(values / total if total else np.full(len(values), np.nan), len(x)), from_pandas=True),
                    pa.array([error] * len(each), pa.float64()),
                ], names=[c.split()[0] for c in _COLUMNS.split(", ")])
    return rows.mapInArrow(run, _COLUMNS)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every stored embedding."""
    return whiten(corpus_table(spark, tables_dir, "embeddings"))
