"""DataFrame operators: repeat removal, first-N quotas, ordinals,
ordered concatenation, integer series and report-line rendering."""

from cohortstats.operators.concat import ordered_concat
from cohortstats.operators.lines import report_lines
from cohortstats.operators.ordinal import global_ordinal, running_count, with_ordinal, with_slot
from cohortstats.operators.periods import first_n_periods, order_block
from cohortstats.operators.quota import first_n
from cohortstats.operators.records import distinct_records, earliest_records, split_valid
from cohortstats.operators.series import int_range, series_expand

__all__ = [
    "distinct_records",
    "earliest_records",
    "first_n",
    "first_n_periods",
    "global_ordinal",
    "int_range",
    "order_block",
    "ordered_concat",
    "report_lines",
    "running_count",
    "series_expand",
    "split_valid",
    "with_ordinal",
    "with_slot",
]
