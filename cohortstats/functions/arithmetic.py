"""Row-wise arithmetic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortstats.functions._cols import as_col


def square(col) -> Column:
    """Exact 64-bit square of an integer column; never wraps, never a double."""
    c = as_col(col).cast("long")
    return c * c


def row_mean(*cols) -> Column:
    """Unweighted mean of the fields, added left to right; NULL if any is NULL."""
    parts = [as_col(c) for c in cols]
    return reduce(lambda a, b: a + b, parts) / F.lit(float(len(parts)))


def row_total(*cols) -> Column:
    """Sum across columns; NULL if any is NULL."""
    return reduce(lambda a, b: a + b, [as_col(c) for c in cols])
