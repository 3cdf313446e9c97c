"""First-N quotas per group.

``first_n`` keeps, per group, the rows with the n smallest distinct order
values.  It ranks with ``dense_rank`` and filters ``rank <= n``; Spark plans
that as a map-side ``WindowGroupLimit`` before the shuffle, so every task
forwards at most n order values per group and a group holding a third of all
rows costs no more in the shuffle than a small one.  Repeated deliveries share
a rank, and only the first row of each rank stays.  Both follow from the one sort
of the window, so a task holds its rows once and builds no hash table of them.

Where the number of tasks is given, groups are first cut into blocks of the order column,
and the limit holds in each block before the blocks of a group meet.  So no task sorts much
more than its share of the table, however large the table or the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortstats.operators.records import is_first_copy
from cohortstats.session import ROWS_PER_TASK


def first_n(
    df: DataFrame,
    n: int,
    order: str = "seq",
    by: Sequence[str] = ("batch_id",),
    name: str = "ordinal",
    valid=None,
    tasks: int | None = None,
) -> DataFrame:
    """Rows whose ``order`` is among the ``n`` smallest of their group, ranked from 1.

    ``valid`` (a NULL-safe Column) is applied before the limit, so rows that
    fail it never use up a place.  Rows repeating the same ``(by, order)`` key
    count once.  A group with fewer rows keeps all of them.  ``tasks`` is the number of
    tasks that the rows are sorted in, without it the session's; with it ``order`` must be a
    whole number.
    """
    if valid is not None:
        df = df.where(valid)

    def smallest(rows: DataFrame, group: Sequence[str]) -> DataFrame:
        w = Window.partitionBy(*group).orderBy(order)
        ranked = rows.select("*", F.dense_rank().over(w).alias(name), is_first_copy(w).alias("_first"))
        return ranked.where((F.col(name) <= F.lit(n)) & F.col("_first")).drop("_first")

    if tasks:
        blocks = df.withColumn("_block", F.expr(f"`{order}` div {ROWS_PER_TASK}")).repartition(tasks, *by, "_block")
        df = smallest(blocks, [*by, "_block"]).drop("_block", name).repartition(tasks, *by)
    return smallest(df, by).withColumn(name, F.col(name).cast("long"))
