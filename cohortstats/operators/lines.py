"""Rendering summary rows as numbered text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def report_lines(df: DataFrame, lines: Sequence[Column], by: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Turn each row into ``len(lines)`` rows ``(by..., line_no, line)``.

    ``lines`` are string Columns over ``df``; line numbers start at 1 and
    follow the order given.  The unpivot is a narrow ``explode`` of a small
    array, so it adds no shuffle.
    """
    entries = F.array(*[F.struct(F.lit(i + 1).alias("line_no"), c.alias("line")) for i, c in enumerate(lines)])
    out = df.select(*by, F.explode(entries).alias("_l"))
    return out.select(*by, F.col("_l.line_no").cast("int").alias("line_no"), F.col("_l.line").alias("line"))
