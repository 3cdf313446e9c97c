"""Packing documents into training sequences of fixed length.

Documents are cut into full sequences and one rest each.  How the rests share
sequences is a cutting-stock problem: lengths are counted in classes, a linear
program over patterns (the classes that share one sequence) covers the counts,
and a knapsack over the program's dual prices finds each next pattern worth
adding.  The rounded patterns then take the pieces of a class by rank.

The program sees a histogram of fixed size, whatever the number of documents.
A null or empty text is a document that holds the end id alone.  Repeated rows
are packed each for itself.  A table without rows gives no pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortstats.llm.stored import stored
from cohortstats.llm.tokens import chunks, encode_rows, encoder

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, part int, size_class int, nth long"
# Largest table of rank offsets (24 bytes a row) that is sent to every executor.
BROADCAST_ROWS = 1_000_000


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The multiset of ``sizes`` within ``capacity`` that is worth most, by dynamic programming."""
    worth, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fitting = np.searchsorted(sizes, room, "right")
        worth[room] = worth[room - 1]
        if fitting:
            with_item = worth[room - sizes[:fitting]] + prices[:fitting]
            item = int(with_item.argmax())
            if with_item[item] > worth[room] + 1e-12:
                worth[room], choice[room] = with_item[item], item
    pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(worth[capacity]), pattern


def cutting_patterns(demand: np.ndarray, sizes: np.ndarray, capacity: int, gap: float = 5e-4, rounds: int = 4000) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that every item of ``demand`` has its place.

    ``sizes`` ascend.  Columns are added until the program is within ``gap`` of
    its lower bound.  Rounding down leaves fewer items than the patterns hold;
    they are placed first-fit, largest first.
    """
    if not len(demand):
        return []
    columns = np.diag(capacity // sizes)
    inverse = np.diag(1.0 / np.diag(columns))
    used = demand / np.diag(columns)
    for _ in range(rounds):
        prices = inverse.sum(axis=0)
        worth, pattern = best_pattern(prices, sizes, capacity)
        if worth <= 1 + 1e-9 or used.sum() <= (prices @ demand) / worth * (1 + gap):
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratio.argmin())
        used = np.maximum(used - ratio[leaving] * change, 0)
        used[leaving] = ratio[leaving]
        inverse[leaving] /= change[leaving]
        others = np.arange(len(sizes)) != leaving
        inverse[others] -= np.outer(change[others], inverse[leaving])
        columns[:, leaving] = pattern
    plan, left = Counter(), demand.astype(np.int64).copy()
    for column, times in zip(columns.T, used):
        held = column > 0
        times = min(int(times + 1e-6), int((left[held] // column[held]).min()))
        if times:
            plan[tuple(column.tolist())] += times
            left -= times * column
    while left.any():
        room, pattern = capacity, np.zeros(len(sizes), dtype=np.int64)
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan[tuple(pattern.tolist())] += times
        left -= times * pattern
    return [(np.array(pattern), times) for pattern, times in plan.items()]


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, step: int) -> DataFrame:
    """Encode the texts and cut them at multiples of ``capacity``; number each task's pieces by length class."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for rows in chunks(batch, "text"):
                out = []
                for key, ids in zip(rows.column("doc_id").to_pylist(), encode_rows(encoder(tokenizer), rows.column("text"), end_id)):
                    for start in range(0, len(ids), capacity):
                        piece = ids[start : start + capacity]
                        size_class = -(-len(piece) // step)
                        out.append((key, start, len(piece), len(ids), piece.tobytes(), part, size_class, seen[size_class]))
                        seen[size_class] += 1
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int64())
                names = [field.split()[0] for field in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048, step: int = 8) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` ids.

    Returns a row for each piece: ``doc_id``, ``start`` and ``length`` in its
    document, ``doc_tokens``, ``ids``, and its place ``sequence_id``, ``offset``.
    ``step`` is the width of a length class; a piece wastes less than that.
    """
    spark = docs.sparkSession
    pieces = stored(cut_documents(docs, tokenizer, end_id, capacity, step), "pieces")

    counts = pieces.groupBy("part", "size_class").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("size_class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = stored(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "ranks")
    histogram = sorted(tuple(r) for r in ranks.groupBy("size_class").agg(F.sum("n")).collect())  # a row for each class
    sizes, demand = (np.array(x, dtype=np.int64) for x in zip(*histogram)) if histogram else (np.array([], int),) * 2

    places, taken, sequence = [], Counter(), 0
    for pattern, times in cutting_patterns(demand, sizes, capacity // step):
        slot = 0
        for i in np.flatnonzero(pattern):
            each = int(pattern[i])
            places.append((int(sizes[i]), taken[i], taken[i] + each * times, each, sequence, slot))
            taken[i] += each * times
            slot += each
        sequence += times
    slots = spark.createDataFrame(places, "size_class int, first long, last long, each long, sequence long, slot long")

    small = ranks.count() <= BROADCAST_ROWS
    offsets = ranks.select("part", "size_class", "before")
    ranked = pieces.join(F.broadcast(offsets) if small else offsets, ["part", "size_class"]).withColumn("rank", F.col("before") + F.col("nth"))
    here = (ranked.size_class == slots.size_class) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    placed = ranked.join(F.broadcast(slots), here).select(
        "doc_id", "start", "length", "doc_tokens", "ids",
        (F.col("sequence") + F.expr("(rank - first) div each")).alias("sequence_id"),
        (F.col("slot") + (F.col("rank") - F.col("first")) % F.col("each")).alias("slot"),
    )
    # A full piece has its sequence to itself, so only the ids of the others are shuffled.
    full = placed.where(F.col("length") == capacity).withColumn("offset", F.lit(0).cast("long"))
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    shared = placed.where(F.col("length") < capacity).withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
    return full.unionByName(shared).drop("slot")
