"""Small helpers for building test tables and comparing results."""

from __future__ import annotations

import math

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PEOPLE = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("seq", LongType()),
        StructField("age", IntegerType()),
        StructField("height_cm", IntegerType()),
        StructField("weight_kg", DoubleType()),
        StructField("entered_at", TimestampNTZType()),
    ]
)
GRADES = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("seq", LongType()),
        StructField("grade1", DoubleType()),
        StructField("grade2", DoubleType()),
        StructField("entered_at", TimestampNTZType()),
    ]
)
BALLOTS = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("seq", LongType()),
        StructField("code", IntegerType()),
        StructField("cast_at", TimestampNTZType()),
    ]
)
BOUNDS = StructType([StructField("id", LongType()), StructField("n", IntegerType())])
UPLOADS = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("kind", StringType()),
        StructField("text", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    return v


def rows_of(df, order=None):
    """Collected rows as tuples, floats rounded, sorted for comparison."""
    rows = [tuple(norm(x) for x in r) for r in df.collect()]
    return sorted(rows, key=repr) if order is None else rows


def as_dicts(df):
    return [r.asDict() for r in df.collect()]
