"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

A threshold join finds all rows whose inner product with an anchor reaches its floor.
Dimensions from which on a row's norm is too small to reach any floor are left out of
the index.  The others are added up in steps, and a pair ends as soon as the norms of
what is left cannot lift its partial score to the floor.

Floors start high and fall until an anchor's windows are full, first among the rows of
its own batch.  The floor at which that happens holds for all rows: there can only be
more that reach it.  So the joins with the whole table follow with floors that are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortstats.llm.stored import stored
from cohortstats.llm.vectors import SLACK, best, brought_together, exact, finite, matrix, meetings, of_one_length, whole

STEP = 16  # dimensions that are added up at a time
FALL = 0.7  # by which floors fall
PER_BLOCK, LEAST_BLOCKS = 1 << 16, 16  # rows that a task holds, and tasks that share a small table
LOWEST = -(2**63)


def _norms_left(table: np.ndarray) -> np.ndarray:
    """For each row, the norm of what is left from each step of ``STEP`` dimensions on, and 0 at the end."""
    squares = np.add.reduceat(table.astype("f8") ** 2, np.arange(0, table.shape[1], STEP), axis=1)
    return np.sqrt(np.hstack([np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(table), 1))]))


def reaching(rows: np.ndarray, anchors: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``anchor``, ``row`` and ``score`` of all pairs whose inner product reaches the floor of the anchor."""
    if not len(rows) or not len(anchors) or not rows.shape[1]:
        anchor, row = np.nonzero(np.zeros((len(anchors), len(rows))) >= floors[:, None])
        return anchor, row, np.zeros(len(anchor), "i8")
    there, here = exact(rows, anchors)
    left, ahead, floor = _norms_left(rows), _norms_left(anchors), floors.astype("f8") - SLACK
    # What a row must still have from a step on so that some anchor can reach its floor by it alone.
    needed = (floor / np.maximum(ahead[:, 0], 1e-300)).min()
    indexed = (left[:, :-1] >= needed).sum(axis=1)
    order = np.argsort(-indexed, kind="stable")
    there, left, indexed = there[order], left[order], indexed[order]
    found, partial = [], np.zeros((len(anchors), len(rows)), here.dtype)
    for step in range(left.shape[1] - 1):
        listed = int((indexed > step).sum())
        if not listed:
            break
        at = slice(step * STEP, (step + 1) * STEP)
        there, left, indexed, order = there[:listed], left[:listed], indexed[:listed], order[:listed]
        partial = partial[:, :listed] + here[:, at] @ there[:, at].T
        hopeful = partial + np.outer(ahead[:, step + 1], left[:, step + 1]) >= floor[:, None]
        ends = int((indexed > step + 1).sum())  # the rows behind have no further dimension in the index
        anchor, row = np.nonzero(hopeful[:, ends:])
        found.append((anchor, row + ends, order[row + ends], there[row + ends]))
        goes_on = hopeful[:, :ends].any(axis=0)
        there, left, indexed, order, partial = there[:ends][goes_on], left[:ends][goes_on], indexed[:ends][goes_on], order[:ends][goes_on], partial[:, :ends][:, goes_on]
    if not found:
        return np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0, "i8")
    anchor, row = np.concatenate([f[0] for f in found]), np.concatenate([f[2] for f in found])
    score = np.concatenate([np.einsum("ij,ij->i", here[f[0]], f[3]) for f in found]).astype("i8")
    enough = score >= floors[anchor]
    return anchor[enough], row[enough], score[enough]


def window(positive: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and the largest whole score from ``low`` to ``high`` percent of ``positive``."""
    return -(-positive * low // 100), positive * high // 100


def _own_floors(positives: int, negatives: int, low: int, high: int):
    """Floors for each anchor from the rows of its own batch: for its positives, and for each of its windows."""

    def fill(same: np.ndarray, other: np.ndarray) -> tuple[int, list[int]] | None:
        """``same`` and ``other`` are falling scores; None while a window is not full."""
        if len(same) < positives:
            return None
        floors = []
        for top in window(same[:positives], low, high)[1]:
            under = other[other <= top]
            if len(under) < negatives:
                return None
            floors.append(int(under[negatives - 1]))
        return int(same[positives - 1]), floors

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asks = np.flatnonzero(batch.column("wanted").to_numpy(zero_copy_only=False).astype(bool))
            if not len(asks):
                continue
            rows, labels = matrix(batch.column("vector")), batch.column("label").to_numpy()
            ids, found = batch.column("vec_id").to_numpy(), {}
            norms = np.sqrt((rows.astype("f8") ** 2).sum(axis=1))
            floors, open_ = norms[asks] * norms.max() * FALL, asks
            while len(open_):
                anchor, row, score = reaching(rows, rows[open_], np.ceil(floors))
                order = np.lexsort((-score, anchor))
                anchor, row, score = anchor[order], row[order], score[order]
                ends, full = np.searchsorted(anchor, np.arange(len(open_) + 1)), np.zeros(len(open_), bool)
                for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                    me, others, scores = open_[i], row[a:b], score[a:b]
                    same = labels[others] == labels[me]
                    known = fill(scores[same & (ids[others] != ids[me])], scores[~same])
                    if known:
                        found[int(ids[me])] = known
                    full[i] = known is not None or floors[i] < 1
                open_, floors = open_[~full], floors[~full] * FALL
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.int64()), pa.array([f[0] for f in found.values()], pa.int64()), pa.array([f[1] for f in found.values()], pa.list_(pa.int64()))],
                ["vec_id", "floor", "floors"],
            )

    return search


def _positives(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, anchors in meetings(batches):
            floors = anchors.column("floor").fill_null(LOWEST).to_numpy()
            anchor, row, score = reaching(matrix(rows.column("vector")), matrix(anchors.column("vector")), floors)
            ids, asked = rows.column("vec_id").to_numpy(), anchors.column("vec_id").to_numpy()
            fits = (rows.column("label").to_numpy()[row] == anchors.column("label").to_numpy()[anchor]) & (ids[row] != asked[anchor])
            anchor, row, score = anchor[fits], row[fits], score[fits]
            top = best(anchor, ids[row], score, k)
            yield pa.RecordBatch.from_arrays([pa.array(asked[anchor[top]]), pa.array(ids[row[top]]), pa.array(score[top])], ["anchor_id", "positive_id", "positive_score"])

    return search


def _negatives(k: int, low: int, high: int):
    names = ["anchor_id", "nth", "negative_id", "negative_score"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, anchors in meetings(batches):
            # A row for each window: anchors with fewer positives have fewer.
            of = np.repeat(np.arange(anchors.num_rows), np.diff(anchors.column("scores").offsets.to_numpy()))
            least, most = window(anchors.column("scores").flatten().to_numpy(), low, high)
            least = np.maximum(least, anchors.column("floors").flatten().to_numpy())
            nth = np.arange(len(of)) - np.searchsorted(of, of)
            floors = np.full(anchors.num_rows, np.iinfo("i8").max)
            np.minimum.at(floors, of, least)
            anchor, row, score = reaching(matrix(rows.column("vector")), matrix(anchors.column("vector")), floors)
            ids, asked = rows.column("vec_id").to_numpy(), anchors.column("vec_id").to_numpy()
            fits = rows.column("label").to_numpy()[row] != anchors.column("label").to_numpy()[anchor]
            anchor, row, score = anchor[fits], row[fits], score[fits]
            for n in range(nth.max(initial=-1) + 1):
                lows, highs = np.full(anchors.num_rows, np.iinfo("i8").max), np.full(anchors.num_rows, LOWEST)
                lows[of[nth == n]], highs[of[nth == n]] = least[nth == n], most[nth == n]
                inside = np.flatnonzero((score >= lows[anchor]) & (score <= highs[anchor]))
                top = inside[best(anchor[inside], ids[row[inside]], score[inside], k)]
                columns = [asked[anchor[top]], np.full(len(top), n, "i4"), ids[row[top]], score[top]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return search


def hard_negatives(vectors: DataFrame, anchors: Column, steps: int, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score from ``low`` to ``high`` percent of the positive.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; anchors are the rows where
    ``anchors`` holds, and their positives the ``positives`` other rows of the same
    label with the highest inner products.  Components count in whole steps of
    ``1 / steps``, rounded down, so that scores are exact; ties go to the smaller
    ``vec_id``.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``; nothing for a positive
    without such rows, as when its score is below 0.

    Rows without a ``vec_id``, a label or a vector take no part, nor do vectors that
    hold a null or a value that is not finite or have another length than most.  Rows
    that repeat a ``vec_id``, its vector and its label count once.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding"))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole("embedding", steps).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("wanted"))
    rows = stored(of_one_length(rows, "vector").dropDuplicates(["vec_id", "label", "vector"]), "labelled-vectors")
    blocks = max(-(-rows.count() // PER_BLOCK), LEAST_BLOCKS)
    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), "vec_id", "label", "vector")
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")

    own = rows.mapInArrow(_own_floors(positives, negatives, low, high), "vec_id long, floor long, floors array<long>")
    asked = stored(rows.where("wanted").drop("wanted").join(own, "vec_id", "left"), "anchors")
    near = brought_together(dealt, asked.select(everywhere, "vec_id", "label", "vector", "floor"), blocks).mapInArrow(_positives(positives), "anchor_id long, positive_id long, positive_score long")
    nth = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")) - 1
    near = stored(near.withColumn("nth", nth).where(F.col("nth") < positives), "positives")

    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.transform(F.array_sort(F.collect_list(F.struct("nth", "positive_score"))), lambda p: p["positive_score"]).alias("scores"))
    lowest = F.transform("scores", lambda _: F.lit(LOWEST))
    sent = asked.join(scores, "vec_id").select(everywhere, "vec_id", "label", "vector", "scores", F.coalesce("floors", lowest).alias("floors"))
    found = brought_together(dealt, sent, blocks).mapInArrow(_negatives(negatives, low, high), "anchor_id long, nth int, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "nth").orderBy(F.desc("negative_score"), "negative_id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return found.join(near, ["anchor_id", "nth"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
