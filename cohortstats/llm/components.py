"""Connected components of a graph that is kept as a table of edges.

Each round hangs every node's larger neighbours, then its smaller ones, on the
smallest node in reach.  The edges turn into one star per component after a
number of rounds that grows with the logarithm of the component's size.  Every
round is written to the shared folder, and only counts come to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstats.llm.stored import stored


def _hung(pairs: DataFrame) -> DataFrame:
    """``pairs`` (``node``, ``other``) with the smallest node of ``node`` and its others.

    The minima are a table of their own, so that a join on a node with very many
    neighbours has a plain shuffle on both sides, which Spark can split.
    """
    least = stored(pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), "least")
    return pairs.join(least, "node")


def _round(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("other", "node"))
    large = _hung(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    large = stored(large.where("node <> other").distinct(), "edges")
    downward = large.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    small = _hung(downward)
    hung = small.select(F.col("other").alias("node"), F.col("least").alias("other")).union(small.select("node", "least"))
    return stored(hung.where("node <> other").distinct(), "edges")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``edges`` but the roots.

    ``edges`` has two long columns and may hold repeats, either direction and loops.
    """
    first, second = edges.columns
    edges = stored(edges.select(F.col(first).alias("node"), F.col(second).alias("other")).where("node <> other").distinct(), "edges")
    before = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            return edges.select("node", F.col("other").alias("root"))
        before, edges = mark, _round(edges)
