"""Column expressions: predicates, bands, code lookups, arithmetic, text and
conditional aggregates.  Every function returns a ``pyspark.sql.Column`` built
from Spark's own expressions, so it runs JVM-side inside whole-stage codegen."""

from cohortstats.functions.aggregates import (
    count_where,
    mean_of_means,
    mean_where,
    mean_where_or_zero,
    percent_where,
    sum_where,
)
from cohortstats.functions.arithmetic import row_mean, row_total, square
from cohortstats.functions.bands import GRADE_BANDS, GRADE_TOP, band
from cohortstats.functions.codes import BALLOT_LABELS, decode, is_valid_code
from cohortstats.functions.predicates import above, below, outside, within
from cohortstats.functions.text import decimal_text, label

__all__ = [
    "BALLOT_LABELS",
    "GRADE_BANDS",
    "GRADE_TOP",
    "above",
    "band",
    "below",
    "count_where",
    "decimal_text",
    "decode",
    "is_valid_code",
    "label",
    "mean_of_means",
    "mean_where",
    "mean_where_or_zero",
    "outside",
    "percent_where",
    "row_mean",
    "row_total",
    "square",
    "sum_where",
    "within",
]
