"""Integer series.

A series is generated from a row's bound with ``sequence`` and ``explode``.
Long series are first cut into chunks of at most ``chunk`` values; the chunk
rows are shuffled so that one very long series is expanded by many tasks, and
each chunk then expands locally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def int_range(spark: SparkSession, first: int, last: int, step: int = 1, name: str = "k") -> DataFrame:
    """The integers from ``first`` to ``last`` inclusive, stepping by ``step``."""
    if step == 0:
        raise ValueError("step must not be 0")
    end = last + (1 if step > 0 else -1)
    return spark.range(first, end, step).withColumnRenamed("id", name)


def series_expand(
    df: DataFrame,
    first: Column,
    last: Column,
    step: int = 1,
    name: str = "k",
    chunk: int = DEFAULT_CHUNK,
    key: str = "id",
) -> DataFrame:
    """One row per value of ``first, first + step, ..., last`` for every input row.

    ``first`` and ``last`` are bigint Columns; the series is empty when it would
    run against ``step`` or either end is NULL, and the row then gives nothing.
    ``key`` is a unique column of ``df`` used to spread chunks over tasks.
    """
    if step not in (1, -1):
        raise ValueError("step must be 1 or -1")
    lo = F.col("_first").cast("long")
    hi = F.col("_last").cast("long")
    length = (hi - lo) * F.lit(step) + F.lit(1)
    n_chunks = F.expr(f"CAST((_len + {chunk} - 1) div {chunk} AS INT)")
    staged = df.withColumn("_first", first).withColumn("_last", last).withColumn("_len", length)
    staged = staged.where(F.col("_len") >= 1)
    chunks = staged.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), n_chunks - F.lit(1)))
    ).repartition(key, "_chunk")
    start = F.col("_first").cast("long") + F.col("_chunk").cast("long") * F.lit(chunk * step)
    stop_len = F.least(F.lit(chunk).cast("long"), F.col("_len") - F.col("_chunk").cast("long") * F.lit(chunk))
    stop = start + (stop_len - F.lit(1)) * F.lit(step)
    out = chunks.withColumn(name, F.explode(F.sequence(start, stop, F.lit(step).cast("long"))))
    return out.drop("_first", "_last", "_len", "_chunk")
