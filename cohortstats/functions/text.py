"""Number and label text.

Numbers are written the way a console program prints them: integers in plain
decimal, doubles as the shortest decimal that reads back as the same value with
at least one fractional digit (``170.0``, ``4.958333333333333``), ``NaN`` for
NaN.  Spark's cast of a double to string already gives the shortest digits but
switches to exponent form outside [1e-3, 1e7); ``decimal_text`` turns that form
back into plain decimal so every magnitude prints the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortstats.functions._cols import as_col


def decimal_text(col) -> Column:
    """Plain decimal text of a double: shortest round-trip digits, never an exponent."""
    s = as_col(col).cast("double").cast("string")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    mantissa = F.regexp_extract(s, r"^-?([0-9.]+)E", 1)
    exponent = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).cast("int")
    digits_raw = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "0+$", "")
    digits = F.when(digits_raw == "", F.lit("0")).otherwise(digits_raw)
    point = exponent + 1  # digits before the decimal point
    n_digits = F.length(digits)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), point - n_digits), F.lit(".0"))
    plain = (
        F.when(point <= 0, small)
        .when(point >= n_digits, whole)
        .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, n_digits)))
    )
    return F.when(s.contains("E"), F.concat(sign, plain)).otherwise(s)


def number_text(col) -> Column:
    """Console text of a number column: integers as they are, doubles by ``decimal_text``."""
    return as_col(col).cast("string")


def label(*parts) -> Column:
    """Concatenate literal text and columns.

    Strings are taken as literals, Columns as values; double columns must be
    wrapped in ``decimal_text`` by the caller where exact console text matters.
    NULL in any column part gives a NULL label.
    """
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.concat(*cols)
