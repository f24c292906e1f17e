"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    # Adaptive execution splits a hot node only if the other side of the join is
    # read from files, not straight from an aggregation.
    return both.filter("b > a").join(stored(least, "links"), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = stored(links.groupBy("a").agg(F.min("b").alias("least")), "links")
    moved = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Columns `node` and `component` (its smallest reachable node) of every
    linked node that is not itself the smallest.

    `links` has the integer columns `a` and `b`, in either order, repeats
    allowed.  The number of steps grows with the logarithm of the number of
    nodes; links of a node with very many neighbours are spread over tasks
    by adaptive skew handling, and minima are aggregated before a shuffle.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = _state(links)
    while before[0]:
        links = stored(_small_star(_large_star(links)), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
