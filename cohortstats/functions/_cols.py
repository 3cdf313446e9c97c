"""Small helpers to accept column names or Column objects alike."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col) -> Column:
    return col if isinstance(col, Column) else F.col(col)
