"""Exact search for the highest inner products, on a cover tree that holds queries and rows alike.

The tree is built on a bounded sample of vectors, its pivots: a farthest-first
traversal gives nested nets, each half as coarse as the one before.  Every row hangs
on its nearest pivot, and each node knows how far its rows and its queries lie from
its centre at most.  So the tree holds all rows, and its size does not grow with them.

Queries first meet rows of their own leaf, which gives each a kth score to beat.
Then pairs of nodes are followed from the root: a pair ends where no row of the one
can beat the worst kth score among the queries of the other.  Queries visit the
leaves that are left, so nothing that belongs in a result is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortstats.llm.stored import stored
from cohortstats.llm.vectors import SLACK, TASKS, best, brought_together, exact, finite, matrix, meetings, of_one_length, whole

PIVOTS, PER_PIVOT = 512, 2048  # most pivots, and rows for each pivot up to that number
BLOCK = 1 << 16  # rows of a leaf that are searched at a time
PARTS = 64  # tasks that may share a leaf when the rows are put in order


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


class CoverTree:
    """Nested nets over ``pivots``, the leaves; ``pivots`` stand in farthest-first order.

    ``nets`` holds how many of the first pivots each level has, from 1 to all.
    """

    def __init__(self, sample: np.ndarray):
        apart = distances(sample, sample)
        order, gap, reach = [0], apart[0].copy(), [np.inf]
        for _ in range(1, len(sample)):
            order.append(int(gap.argmax()))
            reach.append(gap[order[-1]])
            gap = np.minimum(gap, apart[order[-1]])
        self.pivots, self.apart = sample[order], apart[np.ix_(order, order)]
        nets, scale = [1], reach[1] if len(reach) > 1 else 0.0
        while nets[-1] < len(sample):
            scale /= 2
            # Pivots closer together than rounding shows join at once.
            size = int((np.array(reach) > scale).sum()) if scale > reach[1] * 1e-6 else len(sample)
            if size > nets[-1]:
                nets.append(size)
        self.nets = nets
        #: For each level but the first, the node of the level above that each of its nodes hangs on.
        self.parents = []
        for above, size in zip(nets, nets[1:]):
            parent = self.apart[:size, :above].argmin(axis=1)
            parent[:above] = np.arange(above)
            self.parents.append(parent)

    def surviving(self, rows: np.ndarray, queries: np.ndarray, worst: np.ndarray) -> np.ndarray:
        """For each leaf with queries (rows of the result), the leaves that may hold a result of theirs.

        ``rows`` and ``queries`` are the covering radii of each leaf over its rows and
        its queries, below 0 where it has none; ``worst`` is the lowest kth score of its queries.
        """
        norm, scores = np.sqrt((self.pivots**2).sum(axis=1)), self.pivots @ self.pivots.T
        nodes = [np.arange(self.nets[-1])]  # for each level, the last first, the node that holds each leaf
        for parent in reversed(self.parents):
            nodes.append(parent[nodes[-1]])
        open_, above = np.ones((1, 1), dtype=bool), np.zeros(1, dtype=int)
        for size, node, parent in zip(self.nets, reversed(nodes), [above, *self.parents]):
            span = self.apart[np.arange(len(node)), node]
            r, q, least = np.full(size, -1.0), np.full(size, -1.0), np.full(size, np.inf)
            np.maximum.at(r, node, np.where(rows >= 0, span + rows, -1))
            np.maximum.at(q, node, np.where(queries >= 0, span + queries, -1))
            np.minimum.at(least, node, np.where(queries >= 0, worst, np.inf))
            bound = scores[:size, :size] + np.outer(norm[:size], r) + np.outer(q, norm[:size] + r)
            hopeful = bound * (1 + 1e-9) + SLACK >= least[:, None]
            open_ = open_[np.ix_(parent, parent)] & hopeful & (r >= 0) & (q >= 0)[:, None]
        return open_


def _leaf(pivots: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = distances(matrix(batch.column("vector")).astype("f8"), pivots)
                leaf = apart.argmin(axis=1)
                columns = [*batch.columns, pa.array(leaf.astype("i4")), pa.array(apart[np.arange(len(leaf)), leaf])]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "wanted", "leaf", "apart"])

    return assign


def _found(rows: pa.RecordBatch, queries: pa.RecordBatch, k: int, least: np.ndarray | None = None):
    """``query``, ``row`` and ``score`` of the ``k`` best rows of each query, other than itself, that reach its ``least`` score."""
    there, here = exact(matrix(rows.column("vector")), matrix(queries.column("vector")))
    ids, asked = rows.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
    scores = here @ there.T
    enough = np.full(len(asked), -np.inf) if least is None else least
    if scores.shape[1] > k + 1:  # one of them may be the query itself
        enough = np.maximum(enough, np.partition(scores, -k - 1, axis=1)[:, -k - 1])
    i, j = np.nonzero(scores >= enough[:, None])
    other = asked[i] != ids[j]
    i, j = i[other], j[other]
    score = scores[i, j].astype("i8")
    top = best(i, ids[j], score, k)
    return asked[i[top]], ids[j[top]], score[top]


def _first_scores(k: int):
    """The kth score of each query among the rows of its own batch, from a table in which rows of a leaf stand together."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = batch.filter(batch.column("wanted"))
            for at in range(0, queries.num_rows, 256):
                query, _, score = _found(batch, queries.slice(at, 256), k)
                asked, start, count = np.unique(query, return_index=True, return_counts=True)
                full = count == k
                yield pa.RecordBatch.from_arrays([pa.array(asked[full]), pa.array(score[start[full] + k - 1])], ["vec_id", "least"])

    return search


def _visit(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, queries in meetings(batches):
            least = queries.column("least").cast(pa.float64()).fill_null(-np.inf).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _found(rows, queries, k, least)], ["query_id", "vec_id", "score"])

    return search


def highest_products(vectors: DataFrame, queries: Column, steps: int, k: int = 10) -> DataFrame:
    """The ``k`` other rows with the highest inner product for each row of ``vectors`` (``vec_id``, ``embedding``) where ``queries`` holds.

    Components count in whole steps of ``1 / steps``, rounded down, so that scores
    are exact and equal ones are ties, which go to the smaller ``vec_id``.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, with fewer than ``k``
    rows where there are no more.  Vectors that are null or hold a null or a value
    that is not finite take no part, nor do those of another length than most, nor do
    rows without ``vec_id``.  Rows that repeat a ``vec_id`` and its vector count once.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & finite("embedding"))
    rows = of_one_length(rows.select(F.col("vec_id").cast("long").alias("vec_id"), whole("embedding", steps).alias("vector"), F.coalesce(queries, F.lit(False)).alias("wanted")), "vector")
    parts = rows.count() // PER_PIVOT + 1
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(min(PIVOTS, parts)).collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    tree = CoverTree(np.unique(np.array([r[0] for r in sample], dtype="f8"), axis=0))

    hung = rows.mapInArrow(_leaf(tree.pivots), "vec_id long, vector array<long>, wanted boolean, leaf int, apart double")
    hung = hung.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(PARTS))).repartition(min(parts, TASKS), "leaf", "part")
    hung = stored(hung.distinct().sortWithinPartitions("leaf"), "leaves")
    first = hung.select("vec_id", "vector", "wanted").mapInArrow(_first_scores(k), "vec_id long, least long").groupBy("vec_id").agg(F.max("least").alias("least"))
    asked = stored(hung.where("wanted").join(first, "vec_id", "left").select("vec_id", "vector", "leaf", "apart", "least"), "queries")

    # A row for each leaf, so at most PIVOTS.
    size, radius, radius_asked, worst = np.zeros(len(tree.pivots), "i8"), *(np.full(len(tree.pivots), -1.0) for _ in range(2)), np.full(len(tree.pivots), np.inf)
    for leaf, count, apart in hung.groupBy("leaf").agg(F.count(F.lit(1)), F.max("apart")).collect():
        size[leaf], radius[leaf] = count, apart
    for leaf, apart, least, known, count in asked.groupBy("leaf").agg(F.max("apart"), F.min("least"), F.count("least"), F.count(F.lit(1))).collect():
        radius_asked[leaf], worst[leaf] = apart, least if known == count else -np.inf
    parts = -(-size // BLOCK)
    begin = np.cumsum(parts) - parts
    places = spark.createDataFrame([(i, int(b), int(p)) for i, (b, p) in enumerate(zip(begin, parts))], "leaf int, begin long, parts long")
    visits = [(int(i), int(begin[j]), int(parts[j])) for i, j in np.argwhere(tree.surviving(radius, radius_asked, worst))]
    visits = spark.createDataFrame(visits, "leaf int, begin long, parts long")

    block = (F.col("begin") + F.pmod(F.xxhash64("vec_id"), "parts")).alias("block")
    dealt = hung.join(F.broadcast(places), "leaf").select(block, "vec_id", "vector")
    sent = asked.join(F.broadcast(visits), "leaf").select(F.explode(F.sequence("begin", F.col("begin") + F.col("parts") - 1)).alias("block"), "vec_id", "vector", "least")
    found = brought_together(dealt, sent, int(parts.sum())).mapInArrow(_visit(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
