"""Tables of vectors, and exact products of whole-number vectors, for the searches of this package.

A search deals the rows into numbered blocks of bounded size and sends each query to
the blocks that it must see.  One shuffle brings both together, so a task holds the
rows of one block at a time and the queries pass by in batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASKS = 10_000  # tasks that share the blocks, at most
PAIRS = 1 << 22  # products that a task holds at a time
SLACK = 2  # bounds are compared with this much to spare, for rounding


def finite(vector: str) -> Column:
    """Whether a vector is not null and holds neither nulls nor values that are not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(False))


def of_one_length(rows: DataFrame, vector: str) -> DataFrame:
    """The ``rows`` whose vectors have the commonest length; of equally common ones the greatest."""
    lengths = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(vector) == (lengths[0] if lengths else 0))


def whole(vector: str, steps: int) -> Column:
    """The components in whole steps of ``1 / steps``, rounded down: scores made of them are exact."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long"))


def matrix(column: pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact(*tables: np.ndarray) -> list[np.ndarray]:
    """The tables in the fastest type in which products of their rows are exact.

    No sum of some of a product's terms exceeds the product of the two norms.
    """
    most = np.prod([np.sqrt((t.astype("f8") ** 2).sum(axis=1).max(initial=1)) for t in tables])
    return [t.astype("f4" if most < 2**24 else "f8" if most < 2**53 else "i8", copy=False) for t in tables]


def best(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among the ``k`` with the highest score of their query; ties go to the smaller ``row``."""
    order = np.lexsort((row, -score, query))
    sorted_ = query[order]
    first = np.concatenate([[True], sorted_[1:] != sorted_[:-1]]) if len(order) else np.zeros(0, bool)
    begin = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    return order[np.arange(len(order)) - begin < k]


def brought_together(rows: DataFrame, queries: DataFrame, blocks: int) -> DataFrame:
    """Both tables, with the rows of each ``block`` before the queries that visit it.

    ``blocks`` is the number of blocks, which are numbered from 0.  Columns that
    one table lacks are null there; ``asks`` tells queries from rows.
    """
    both = rows.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    tasks = max(1, min(blocks, TASKS))
    return both.repartitionById(tasks, (F.col("block") % tasks).cast("int")).sortWithinPartitions("block", "asks")


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """From a partition of ``brought_together``: the rows of a block with each batch of its queries.

    A batch has so few queries that ``PAIRS`` bounds its products with the rows.
    """
    block, held = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False).astype(bool)
        cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(asks.astype("i1")) != 0)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
            part = batch.slice(start, end - start)
            if not asks[start]:
                held = [*held, part] if block == keys[start] else [part]
                block = keys[start]
            elif block == keys[start]:
                held = [pa.concat_batches(held)]
                step = max(1, PAIRS // held[0].num_rows)
                for at in range(0, part.num_rows, step):
                    yield held[0], part.slice(at, step)
