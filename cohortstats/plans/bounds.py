"""Integer series requested by bound: countdowns, ascending ranges, squares and
sequence lines.

Every bounds row asks for a series ending (or starting) at its ``n``.  Row
forms explode the series with ``series_expand`` (long series are cut into
chunks spread over tasks); line forms build one string per row with
``sequence`` and ``array_join``.  An empty series (bound 0, negative or NULL)
gives no rows in row forms and an empty series text in line forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstats.functions import square
from cohortstats.operators import series_expand
from cohortstats.sources import read_table

# Fixed ends of the original programs' series: the countdown stops at 1, the
# squares start at 15 and the sequence starts at 1.
COUNTDOWN_LAST = 1
SQUARES_FIRST = 15
SEQUENCE_FIRST = 1

# Printed texts: the square sentence and the sequence prefix.
SQUARE_SENTENCE = ("O quadrado de ", " é ")
SEQUENCE_PREFIX = "Sequência: "


def series_text(first: Column, last: Column, step: int, sep: str) -> Column:
    """``first .. last`` joined by ``sep``; the empty string for an empty or NULL series."""
    lo, hi = first.cast("long"), last.cast("long")
    nonempty = (hi - lo) * F.lit(step) >= F.lit(0)
    seq = F.sequence(lo, hi, F.lit(step).cast("long"))
    return F.coalesce(F.when(nonempty, F.array_join(seq, sep)), F.lit(""))


def series_of(bounds: DataFrame) -> DataFrame:
    """For every bound n, the rows k = 1 .. n."""
    return series_expand(bounds, F.lit(SEQUENCE_FIRST), F.col("n")).select("id", "n", "k")


def countdown_of(bounds: DataFrame) -> DataFrame:
    """For every bound n, the rows k = n down to 1 with their place in the countdown."""
    out = series_expand(bounds, F.col("n"), F.lit(COUNTDOWN_LAST), step=-1)
    return out.select("id", "n", "k", (F.col("n").cast("long") - F.col("k") + F.lit(1)).alias("pos"))


def ascending_of(bounds: DataFrame) -> DataFrame:
    """For every bound n, the rows k = 15 .. n."""
    return series_expand(bounds, F.lit(SQUARES_FIRST), F.col("n")).select("id", "n", "k")


def squares_rows(bounds: DataFrame) -> DataFrame:
    """For every bound n, each k = 15 .. n with its square and the sentence stating it."""
    rows = ascending_of(bounds).withColumn("square", square("k"))
    sentence = F.concat(
        F.lit(SQUARE_SENTENCE[0]), F.col("k").cast("string"), F.lit(SQUARE_SENTENCE[1]), F.col("square").cast("string")
    )
    return rows.select("id", "n", "k", "square", sentence.alias("sentence"))


def countdown_lines(bounds: DataFrame) -> DataFrame:
    """For every bound n, the line ``n, n-1, ..., 1``; empty for n below 1."""
    return bounds.select("id", "n", series_text(F.col("n"), F.lit(COUNTDOWN_LAST), -1, ", ").alias("line"))


def sequence_lines(bounds: DataFrame) -> DataFrame:
    """For every bound n, the line ``Sequência: 1 2 ... n``; only the prefix for n below 1."""
    text = series_text(F.lit(SEQUENCE_FIRST), F.col("n"), 1, " ")
    return bounds.select("id", "n", F.concat(F.lit(SEQUENCE_PREFIX), text).alias("line"))


# ---------------------------------------------------------------- jobs


def _bounds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bounds")


def series_rows(spark: SparkSession, root: str) -> DataFrame:
    """For every bound n, the rows k = 1 .. n."""
    return series_of(_bounds(spark, root))


def countdown_rows(spark: SparkSession, root: str) -> DataFrame:
    """For every bound n, the rows k = n down to 1 with their place in the countdown."""
    return countdown_of(_bounds(spark, root))


def ascending_rows(spark: SparkSession, root: str) -> DataFrame:
    """For every bound n, the rows k = 15 .. n."""
    return ascending_of(_bounds(spark, root))


def bound_squares(spark: SparkSession, root: str) -> DataFrame:
    """Each bound with its exact 64-bit square."""
    return _bounds(spark, root).select("id", "n", square("n").alias("n_squared"))


def squares_report(spark: SparkSession, root: str) -> DataFrame:
    """For every bound n, each k = 15 .. n with its square and the sentence stating it."""
    return squares_rows(_bounds(spark, root))


def countdown_report(spark: SparkSession, root: str) -> DataFrame:
    """For every bound n, the line ``n, n-1, ..., 1``; empty for n below 1."""
    return countdown_lines(_bounds(spark, root))


def sequence_report(spark: SparkSession, root: str) -> DataFrame:
    """For every bound n, the line ``Sequência: 1 2 ... n``; only the prefix for n below 1."""
    return sequence_lines(_bounds(spark, root))
