"""Threshold predicates.

A NULL input matches no threshold.  Spark orders NaN above every number, so
``NaN > limit`` would be true; ``above`` excludes NaN so a missing measurement
never counts as a large one, while ``below`` and ``within`` are already false
for NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortstats.functions._cols import as_col


def above(col, limit) -> Column:
    """``col > limit``; the limit itself is out, NULL and NaN never match."""
    c = as_col(col)
    return (c > F.lit(limit)) & ~F.isnan(c)


def below(col, limit) -> Column:
    """``col < limit``; the limit itself is out, NULL and NaN never match."""
    c = as_col(col)
    return c < F.lit(limit)


def within(col, low, high) -> Column:
    """``low <= col <= high``; both ends are in, NULL and NaN never match."""
    c = as_col(col)
    return (c >= F.lit(low)) & (c <= F.lit(high))


def outside(col, low, high) -> Column:
    """Not ``low <= col <= high``: below, above, or NaN; NULL stays NULL (matches nothing)."""
    c = as_col(col)
    return F.isnan(c) | (c < F.lit(low)) | (c > F.lit(high))
