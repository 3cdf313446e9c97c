"""Score banding: the first band whose upper edge the value does not pass.

Each edge closes on its own side, so uniform half-open buckets would be wrong:
with the grade bands a mean of exactly 3 fails and exactly 7 passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortstats.functions._cols import as_col

# Result bands of a student's mean grade, as (upper edge, edge included, label):
# up to 3 inclusive fails, below 7 goes to the resit exam, anything else passes.
GRADE_BANDS: tuple[tuple[float, bool, str], ...] = (
    (3.0, True, "REPROVADO"),
    (7.0, False, "EXAME"),
)
GRADE_TOP = "APROVADO"

FAIL, RESIT, PASS = "REPROVADO", "EXAME", "APROVADO"


def band(col, bands: Sequence[tuple[float, bool, str]] = GRADE_BANDS, top: str = GRADE_TOP) -> Column:
    """Label of the first band that holds ``col``; ``top`` for anything above.

    A NULL value has no band.  NaN fails every comparison and so lands in
    ``top``, as it does in a chain of ``<=``/``<`` tests.
    """
    c = as_col(col)
    expr = None
    for limit, inclusive, name in bands:
        test = c <= F.lit(limit) if inclusive else c < F.lit(limit)
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    last = c.isNotNull()
    return F.when(last, F.lit(top)) if expr is None else expr.when(last, F.lit(top))
