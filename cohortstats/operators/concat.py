"""Ordered concatenation of a group's values.

A group's joined string must end up in one row, but the work of ordering and
joining does not have to: values are first joined per (group, block of the
order column) in parallel, then the few block strings of each group are joined
in block order.  NULL values are skipped without leaving an empty entry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstats.operators.ordinal import DEFAULT_BLOCK_SIZE


def _joined_in_order(key: str, value: str, sep: str):
    pairs = F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), F.col(value).alias("v"))))
    return F.array_join(F.transform(pairs, lambda p: p["v"]), sep)


def ordered_concat(
    df: DataFrame,
    value: str,
    name: str,
    order: str = "seq",
    by: Sequence[str] = ("batch_id",),
    sep: str = ", ",
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Per group, the text of ``value`` ordered by ``order`` and joined by ``sep``.

    ``order`` must be unique within a group.  A group whose values are all NULL
    gives the empty string.
    """
    by = list(by)
    width = int(block_size)
    text = df.select(
        *by,
        F.col(order),
        F.expr(f"(`{order}` - pmod(`{order}`, {width})) div {width}").alias("_block"),
        F.col(value).cast("string").alias("_v"),
    )
    pieces = text.groupBy(*by, "_block").agg(_joined_in_order(order, "_v", sep).alias("_piece"), F.count("_v").alias("_n"))
    # A block whose values are all NULL joins to "", like one empty text; only the first is left out.
    pieces = pieces.withColumn("_piece", F.when(F.col("_n") > 0, F.col("_piece")))
    return pieces.groupBy(*by).agg(_joined_in_order("_block", "_piece", sep).alias(name))
