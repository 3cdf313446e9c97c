"""Ordinals and running counts that stay parallel inside one huge group.

A plain ``row_number().over(Window.partitionBy(batch))`` sends a whole group to
one task.  Here a group of more than ``block_size`` rows is cut into blocks of the
order column (``order div block_size``); the window runs per (group, block), so a
group of any size is spread over many tasks, and each block then adds the total
of the blocks before it.  Only the groups that are cut need such totals, so all
other rows are shuffled once.

``global_ordinal`` numbers all rows of a table as one run in the same way: the
rows before a block are summed over ranges of the group column first, so that no
window sees more than a range or the list of ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortstats.operators.records import is_first_copy

# Width of an order-value block, and the rows of a group that is not cut.  It
# bounds the rows one window task sorts for a single group.
DEFAULT_BLOCK_SIZE = 1 << 20

_BLOCK = "_block"
_HIT = "_hit"


def _blocks(df: DataFrame, order: str, by: Sequence[str], width: int, how: str) -> DataFrame:
    """``df`` with ``_block``, NULL in groups of at most ``width`` rows; with ``how`` inner only the others."""
    rows = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"))
    # Each of these groups holds over ``width`` rows, which bounds their number.
    large = F.broadcast(rows.where(F.col("_rows") > width))
    # Both joins need ``_rows``, so Spark makes the list once for the two.
    block = F.when(F.col("_rows") > width, F.expr(f"(`{order}` - pmod(`{order}`, {width})) div {width}"))
    return df.join(large, list(by), how).withColumn(_BLOCK, block).drop("_rows")


def running_count(
    df: DataFrame,
    name: str,
    order: str = "seq",
    by: Sequence[str] = ("batch_id",),
    pred: Column | None = None,
    distinct: bool = True,
    block_size: int = DEFAULT_BLOCK_SIZE,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``name``: the rows of the same group with a smaller ``order`` where ``pred`` holds.

    ``pred`` must be NULL-safe (NULL counts as false); without it every earlier
    row counts.  With ``distinct`` rows repeating a ``(by, order)`` key count
    once; the repeat removal shares the single full shuffle of the method.
    ``tasks`` is the number of tasks that the rows are sorted in, without it the session's.
    """
    by = list(by)
    width = int(block_size)
    hit = F.lit(True) if pred is None else F.coalesce(pred, F.lit(False))

    in_order = Window.partitionBy(*by, _BLOCK).orderBy(order)
    keyed = _blocks(df, order, by, width, "left").repartition(*([tasks] if tasks else []), *by, _BLOCK)
    if distinct:
        # The count needs the rows sorted, so repeats are found there and not in a hash table of all rows.
        keyed = keyed.withColumn("_first", is_first_copy(in_order)).where("_first").drop("_first")
    earlier_rows = in_order.rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn(_HIT, hit).withColumn(name, F.count_if(F.col(_HIT)).over(earlier_rows))

    cut = _blocks(df, order, by, width, "inner")
    cut = (cut.dropDuplicates([*by, _BLOCK, order]) if distinct else cut).withColumn(_HIT, hit)
    totals = cut.groupBy(*by, _BLOCK).agg(F.count_if(F.col(_HIT)).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, _BLOCK, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))

    joined = local.join(offsets, [*by, _BLOCK], "left")
    return joined.withColumn(name, (F.col(name) + F.coalesce("_offset", F.lit(0))).cast("long")).drop(
        _BLOCK, _HIT, "_offset"
    )


def with_ordinal(
    df: DataFrame,
    name: str = "ordinal",
    order: str = "seq",
    by: Sequence[str] = ("batch_id",),
    block_size: int = DEFAULT_BLOCK_SIZE,
    tasks: int | None = None,
) -> DataFrame:
    """Number the records of each group 1, 2, ... by ``order``, repeats counted once."""
    out = running_count(df, name, order=order, by=by, block_size=block_size, tasks=tasks)
    return out.withColumn(name, F.col(name) + F.lit(1))


def with_slot(
    df: DataFrame,
    ok: Column,
    name: str = "voter_no",
    order: str = "seq",
    by: Sequence[str] = ("batch_id",),
    block_size: int = DEFAULT_BLOCK_SIZE,
    tasks: int | None = None,
) -> DataFrame:
    """Give each attempt its slot: 1 plus the valid attempts before it.

    Retries after an invalid attempt share the slot of the record they repeat.
    """
    out = running_count(df, name, order=order, by=by, pred=ok, block_size=block_size, tasks=tasks)
    return out.withColumn(name, F.col(name) + F.lit(1))


def _running_total(sizes: DataFrame, order: Sequence[str], width: int) -> DataFrame:
    """``order`` columns and ``_offset``, the sum of ``_n`` over all rows before, in the order of long columns.

    Rows are summed per range of ``width`` values of the first column, so the
    only window over the whole table has a row for each such range.
    """
    band = F.expr(f"(`{order[0]}` - pmod(`{order[0]}`, {width})) div {width}").alias("_range")
    banded = sizes.select("*", band)
    whole = Window.orderBy(F.col("_range").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = banded.groupBy("_range").agg(F.sum("_n").alias("_total"))
    ranges = ranges.select(F.col("_range").alias("_of"), F.coalesce(F.sum("_total").over(whole), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = banded.withColumn("_local", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    joined = local.join(ranges, local._range.eqNullSafe(ranges._of))
    return joined.select(*order, (F.col("_local") + F.col("_before")).alias("_offset"))


def global_ordinal(
    df: DataFrame,
    order: Sequence[str] = ("batch_id", "seq"),
    name: str = "ordinal",
    distinct: bool = True,
    block_size: int = DEFAULT_BLOCK_SIZE,
    range_width: int = 4096,
) -> DataFrame:
    """Number every row of the table from 1 by ``order`` as one run.

    ``order`` holds a group column and an order column, both whole numbers, and
    must be unique per row once repeats are removed; rows without one of them are left
    out.  A row's number is its place in its block of the order column plus the rows of
    all blocks before.  Blocks follow from the values alone, so the two sides of the
    join always agree.
    """
    group, seq = order
    width = int(block_size)
    # The join would drop rows with nulls on one side only.  Without them from the
    # start both sides are alike, so Spark shuffles the table once for the two.
    keyed = df.withColumn(_BLOCK, F.expr(f"(`{seq}` - pmod(`{seq}`, {width})) div {width}")).where(F.col(group).isNotNull() & F.col(_BLOCK).isNotNull())
    keyed = keyed.repartition(group, _BLOCK)
    if distinct:
        keyed = keyed.dropDuplicates([group, _BLOCK, seq])
    placed = keyed.withColumn(name, F.row_number().over(Window.partitionBy(group, _BLOCK).orderBy(seq)))
    sizes = keyed.groupBy(group, _BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    offsets = _running_total(sizes, [group, _BLOCK], range_width)
    return placed.join(offsets, [group, _BLOCK]).withColumn(name, (F.col(name) + F.col("_offset")).cast("long")).drop(_BLOCK, "_offset")
