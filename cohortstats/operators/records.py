"""Record identity and validity splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

RECORD_KEY = ("batch_id", "seq")


def distinct_records(df: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """One row per key.

    Rows that share the key are repeated deliveries of the same record and are
    identical, so keeping any one of them is exact.  The shuffle is hashed on
    the whole key (not only the batch), so one very large batch is spread over
    all tasks; repeats are also dropped map-side before the shuffle.
    """
    return df.dropDuplicates(list(key))


def is_first_copy(by_key: WindowSpec) -> Column:
    """True for one row of each order value of the window ``by_key``, for use where rows are sorted anyway."""
    return F.row_number().over(by_key) == F.rank().over(by_key)


def earliest_records(df: DataFrame, order: str, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """One row per key, the one with the smallest ``order`` (NULL last), sorted by key within each task.

    For tables that are then joined by ``key``: the join uses the same sort, and no
    task builds a hash table of its rows.
    """
    place = F.row_number().over(Window.partitionBy(*key).orderBy(F.col(order).asc_nulls_last()))
    return df.withColumn("_place", place).where(F.col("_place") == 1).drop("_place")


def split_valid(df: DataFrame, ok: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected) by a predicate that is never NULL.

    Pass a NULL-safe predicate (for instance ``is_valid_code``); together the
    two sides hold every row exactly once.
    """
    return df.where(ok), df.where(~ok)
