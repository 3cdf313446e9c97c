"""What the first records of a group were at any past moment.

Records become known out of order, so a late one with a small order value pushes
another out of the first n.  ``first_n_periods`` tells for every record that was ever
among them when it came in and when it was pushed out; any question about past states
is then a question about these few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order values of a group that are looked at together at first; they bound a task's memory.
BLOCK_WIDTH = 4096


def order_block(order: str, width: int = BLOCK_WIDTH) -> Column:
    """The block of ``width`` order values that a row belongs to."""
    return F.expr(f"(`{order}` - pmod(`{order}`, {int(width)})) div {int(width)}")


def first_n_periods(
    df: DataFrame,
    n: int,
    at: str,
    payload: Sequence[str] = (),
    order: str = "seq",
    by: Sequence[str] = ("batch_id",),
    block_width: int = BLOCK_WIDTH,
    block: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """The records that were ever among the ``n`` of their group with the smallest ``order``.

    ``df`` has one row per ``(by, order)``, and ``at`` tells when it became known (never
    NULL).  Returns ``by``, ``order``, ``payload``, ``known_from`` and ``known_until``,
    which is NULL for those that are still among the first.  Rows known at the same
    moment take effect together.

    A record is in from ``at`` until the n-th record before it is known; if that is no
    later, it never was.  Groups are searched in blocks of the order column first, where
    most records drop out, so that a group of any size is spread over many tasks.
    ``block`` names a column that has each row's ``order_block`` already: rows that are
    partitioned by it are searched where they are.  ``tasks`` is the number of tasks in which
    the blocks of a group meet, without it the session's.
    """
    by = list(by)
    blocks = (F.col(block) if block else order_block(order, block_width)).alias("_block")
    row = F.struct(order, F.col(at).alias("known_from"), *payload)
    rows = df.select(*by, blocks, row.alias("_row"))
    row_type, at_type = rows.schema["_row"].dataType.simpleString(), df.schema[at].dataType.simpleString()

    def ever_first(sorted_rows: Column) -> Column:
        def step(state: Column, r: Column) -> Column:
            # The smallest moments of all rows before, and the rows that were ever among the first.
            nth = F.get(state["moments"], F.lit(n - 1))
            moments = F.slice(F.array_sort(F.concat(state["moments"], F.array(r["known_from"]))), 1, n)
            found = F.concat(state["found"], F.array(F.struct(r.alias("row"), nth.alias("until"))))
            return F.when(nth.isNull() | (r["known_from"] < nth), F.struct(moments.alias("moments"), found.alias("found"))).otherwise(state)

        start = F.struct(
            F.array().cast(f"array<{at_type}>").alias("moments"),
            F.array().cast(f"array<struct<row:{row_type},until:{at_type}>>").alias("found"),
        )
        return F.aggregate(sorted_rows, start, step, lambda state: state["found"])

    in_order = rows.groupBy(*by, "_block").agg(F.array_sort(F.collect_list("_row")).alias("_rows"))
    found = in_order.select(*by, "_block", F.inline(ever_first(F.col("_rows"))))
    if tasks:
        found = found.repartition(tasks, *by)
    in_block = F.struct("_block")  # also compares blocks of rows without an order value
    groups = found.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("row", "until"))).alias("_found"), (F.min(in_block) == F.max(in_block)).alias("_one_block")
    )
    # What was found in the only block of a group holds for the group.
    last = F.when(F.col("_one_block"), F.col("_found")).otherwise(ever_first(F.transform("_found", lambda f: f["row"])))
    return groups.select(*by, F.inline(last)).select(*by, "row.*", F.col("until").alias("known_until"))
