"""Conditional aggregates.

Each returns an aggregate Column for ``groupBy(...).agg`` (or a global
``agg``).  They all combine partially on the map side, so a very large group is
reduced before any shuffle.  Put several of them into ONE ``agg`` to compute
all measures in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortstats.functions._cols import as_col


def count_where(pred: Column) -> Column:
    """Number of rows where ``pred`` is true (NULL counts as false); 0 if none."""
    return F.count_if(pred)


def sum_where(col, pred: Column) -> Column:
    """Exact sum of ``col`` over rows where ``pred`` holds, skipping NULL; 0 if none."""
    c = as_col(col)
    return F.coalesce(F.sum(F.when(pred, c.cast("long"))), F.lit(0).cast("long"))


def mean_where(col, pred: Column) -> Column:
    """Mean of non-NULL ``col`` where ``pred`` holds; NULL when there is none."""
    return F.avg(F.when(pred, as_col(col)))


def mean_where_or_zero(col, pred: Column) -> Column:
    """Mean of non-NULL ``col`` where ``pred`` holds; 0.0 when there is none."""
    return F.coalesce(F.avg(F.when(pred, as_col(col))), F.lit(0.0))


def percent_where(pred: Column, total: Column | None = None) -> Column:
    """Matching rows as a percentage of all rows (divide, then multiply by 100).

    ``total`` overrides the divisor (for instance a fixed quota); the default is
    the number of rows in the group, NULL-valued rows included.  An empty group
    gives NULL instead of a division error.
    """
    denominator = F.count(F.lit(1)) if total is None else total
    return F.try_divide(F.count_if(pred), denominator) * F.lit(100)


def mean_of_means(*cols) -> Column:
    """Average of the per-row unrounded means of ``cols`` (NULL rows skipped, NaN propagates)."""
    from cohortstats.functions.arithmetic import row_mean

    return F.avg(row_mean(*cols))
