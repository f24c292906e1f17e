"""Nearest vectors by inner product, found by counting collisions of projections.

Every block of vectors is indexed by `PROJECTIONS` sorted arrays, one for
each random direction.  A query looks at a window around its own value in
each array.  Vectors that lie in at least a threshold of the windows are
verified by their true inner product.  A query whose results may still
improve repeats this with wider windows, as if all buckets had been made
`GROWTH` times as wide.

Distances stand for inner products here: with one more coordinate, which
gives all vectors of a block the same length, the nearest vector is the one
with the largest inner product.  A vector at distance R lies in a window of
half-width `HALF_WIDTH` * R with a known probability in each array.  The
threshold is the largest count that such a vector reaches with probability
`CONFIDENCE`.  A query stops once its last result is nearer than the radius
that its windows cover, so no count of candidates ends a search early.

Queries and vectors meet in cells, each holding one block of queries and one
share of all vectors, which passes through in blocks of bounded size.

Null, empty and zero vectors, and those with null or non-finite entries, take
no part.  A query is compared with vectors of its own length only.  Rows with
a repeated `vec_id` are vectors of their own, but a query never finds its own
`vec_id`.  Equal vectors are ranked by `vec_id`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.llm.tables import corpus_table, stored
from dockwise.llm.vectors import matrices, usable_vectors

PROJECTIONS = 24
HALF_WIDTH = 1.0
CONFIDENCE = 0.97
GROWTH = 1.1
QUERY_BLOCK = 1 << 15
# Sorted places within a block fit 16 bits.
VECTOR_BLOCK = 1 << 15
SHARE = 1 << 20
_TOGETHER = 64
_FOUND = "query_id long, vec_id long, score double"


def collision_threshold(projections: int, half_width: float, confidence: float) -> int:
    """How many windows a vector at the covered radius lies in, with this confidence."""
    inside = math.erf(half_width / math.sqrt(2))
    reached = 0.0
    for count in range(projections, 0, -1):
        reached += math.comb(projections, count) * inside ** count * (1 - inside) ** (projections - count)
        if reached >= confidence:
            return count
    return 0


class SortedProjections:
    """One block of vectors under `projections` sorted arrays."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projections: int, seed: int = 42):
        self.ids, self.vectors = ids, vectors
        norms = np.linalg.norm(vectors, axis=1)
        self.length = norms.max()
        directions = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, projections))
        last = np.sqrt(np.maximum(0, 1 - (norms / self.length) ** 2))
        self.directions = directions[:-1]
        values = (vectors / self.length) @ self.directions + last[:, None] * directions[-1]
        order = values.argsort(0)
        self.sorted = np.take_along_axis(values, order, 0).T.copy()
        self.places = np.empty((projections, len(ids)), np.uint16)
        np.put_along_axis(self.places, order.T, np.arange(len(ids), dtype=np.uint16)[None], 1)

    def collisions(self, queries: np.ndarray, half_width: float) -> np.ndarray:
        """In how many windows around each unit query each vector lies."""
        counts = np.zeros((len(queries), len(self.ids)), np.uint8)
        for values, places, centre in zip(self.sorted, self.places, (queries @ self.directions).T, strict=True):
            low = np.searchsorted(values, centre - half_width)
            width = np.searchsorted(values, centre + half_width, "right") - low
            # A place before the window wraps round to a large number.
            counts += (places[None] - low.astype(np.uint16)[:, None]) < width.astype(np.uint16)[:, None]
        return counts


class Search:
    """The best vectors found so far for a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, projections: int):
        self.k, self.projections = k, projections
        self.norms = np.linalg.norm(queries, axis=1)
        # Neighbouring queries share candidates, so they are searched together.
        order = np.argsort(queries[:, 0] / self.norms)
        self.ids, self.queries, self.norms = ids[order], queries[order], self.norms[order]
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search one more block of vectors."""
        ids, vectors = _without_spare_copies(ids, vectors, self.k + 1)
        index = SortedProjections(ids, vectors, self.projections)
        for at in range(0, len(self.ids), _TOGETHER):
            self._search(np.arange(at, min(at + _TOGETHER, len(self.ids))), index)

    def _search(self, rows: np.ndarray, index: SortedProjections) -> None:
        threshold = collision_threshold(self.projections, HALF_WIDTH, CONFIDENCE)
        start = self._distances(rows, index)
        # Queries without results start at the distance of unrelated vectors.
        radius = np.where(np.isfinite(start), start, math.sqrt(2) / GROWTH)
        before = self.scores[rows].copy(), self.found[rows].copy()
        while len(rows):
            unit = self.queries[rows] / self.norms[rows][:, None]
            near = index.collisions(unit, HALF_WIDTH * radius) >= threshold
            near |= (radius >= 2)[:, None]  # no two vectors are further apart
            self.scores[rows], self.found[rows] = before
            self._verify(rows, near, index)
            open_ = (self._distances(rows, index) > radius) & (radius < 2)
            rows, radius, before = rows[open_], radius[open_] * GROWTH, (before[0][open_], before[1][open_])

    def _distances(self, rows: np.ndarray, index: SortedProjections) -> np.ndarray:
        """How far the last result of each query is, on the scale of this index."""
        return np.sqrt(np.maximum(0, 2 - 2 * self.scores[rows, -1] / (self.norms[rows] * index.length)))

    def _verify(self, rows: np.ndarray, near: np.ndarray, index: SortedProjections) -> None:
        """Score the candidates of all rows by one product, and keep the best."""
        near &= index.ids[None] != self.ids[rows][:, None]
        some = np.flatnonzero(near.any(0))
        scores = self.queries[rows] @ index.vectors[some].T
        scores[~near[:, some]] = -np.inf
        # The product rounds equal vectors differently, so near ties are scored again one by one.
        slack = 1e-12 * self.norms[rows] * index.length
        least = self.scores[rows, -1]
        if len(some) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        pair, column = np.nonzero((scores >= (least - slack)[:, None]) & (scores > -np.inf))
        exact = (self.queries[rows[pair]] * index.vectors[some[column]]).sum(1)
        bounds = np.searchsorted(pair, np.arange(len(rows) + 1))
        for i, row in enumerate(rows):
            part = slice(bounds[i], bounds[i + 1])
            score = np.concatenate([self.scores[row], exact[part]])
            found = np.concatenate([self.found[row], index.ids[some[column[part]]]])
            best = np.lexsort((found, -score))[:self.k]
            self.scores[row], self.found[row] = score[best], found[best]

    def results(self) -> pa.RecordBatch:
        row, place = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[row]), pa.array(self.found[row, place]), pa.array(self.scores[row, place])],
            names=["query_id", "vec_id", "score"])


def _without_spare_copies(ids: np.ndarray, vectors: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Keep the `keep` smallest ids of equal vectors; the others can't be among the results."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order]) + 0.0
    group = np.unique(vectors.view(f"V{vectors.shape[1] * 8}").ravel(), return_inverse=True)[1]
    by_group = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.diff(group[by_group], prepend=-1))
    rank = np.arange(len(ids)) - np.repeat(starts, np.diff(starts, append=len(ids)))
    kept = np.sort(by_group[rank < keep])
    return ids[kept], vectors[kept]


def _search_cells(k: int, projections: int):
    """Search every cell of a partition: its queries come first, then its vectors."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
        """Ids and vectors of one cell, kind and vector length, in blocks."""
        key, held, size = None, [], 0
        for batch in batches:
            for rows, vectors in matrices(batch):
                ids = batch.column("vec_id").to_numpy()[rows]
                keys = np.stack([batch.column("cell").to_numpy()[rows], vectors.shape[1] + 0 * ids,
                                 batch.column("kind").to_numpy()[rows]], 1)
                for part in np.split(np.arange(len(rows)), np.flatnonzero((np.diff(keys, axis=0) != 0).any(1)) + 1):
                    now = tuple(keys[part[0]].tolist())
                    if held and (now != key or size + len(part) > VECTOR_BLOCK):
                        yield key, np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])
                        held, size = [], 0
                    key = now
                    held.append((ids[part], vectors[part]))
                    size += len(part)
        if held:
            yield key, np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, searches = None, []
        for (number, length, kind), ids, vectors in blocks(batches):
            if (number, length) != cell:
                yield from (s.results() for s in searches)
                cell, searches = (number, length), []
            if kind == 0:
                searches.append(Search(ids, vectors, k, projections))
            else:
                for search in searches:
                    search.add(ids, vectors)
        yield from (s.results() for s in searches)
    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, projections: int = PROJECTIONS) -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id` and `score` of the `k` nearest vectors found for every query.

    `vectors` has the columns `vec_id` and `embedding`; `is_query` is a
    condition on `vec_id` that names the queries.
    """
    spark = vectors.sparkSession
    rows = stored(usable_vectors(vectors).filter(F.exists("vector", lambda c: c != 0)), "vectors")
    total, queries = rows.agg(F.count("*"), F.count_if(is_query)).first()
    blocks = max(1, -(-queries // QUERY_BLOCK))
    shares = max(-(-total // SHARE), -(-2 * spark.sparkContext.defaultParallelism // blocks))
    # Of several queries with one id, the smallest vector asks.
    asked = rows.filter(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).withColumn("kind", F.lit(0))
    stock = rows.withColumn("share", F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(shares))).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("kind", F.lit(1))
    cells = asked.unionByName(stock).select(
        (F.col("block") * shares + F.col("share")).cast("long").alias("cell"), F.col("kind").cast("long"),
        "vec_id", "vector")
    # Cells of one partition follow each other; the vectors of a length stand behind its queries.
    found = (cells.repartition(blocks * shares, "cell").sortWithinPartitions("cell", F.size("vector"), "kind")
             .mapInArrow(_search_cells(k, projections), _FOUND))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every stored vector whose id is divisible by 20."""
    return nearest_vectors(corpus_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
