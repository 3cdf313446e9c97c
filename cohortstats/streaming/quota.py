"""First-N quotas on a stream.

Spark has no ranking window on a stream, so each micro-batch goes through the
batch form of the quota (``first_n``) together with the rows that its groups
hold already.  Those are kept in a table next to the checkpoint: one row per
group with its first n records so far.  A group whose first n did not change is
neither stored nor reported again, so records beyond a full quota cost nothing
further, and a late record with a smaller order value reports its group anew.

All work stays in the JVM.  A micro-batch sends at most n rows per task and group
to the shuffle, however large the group is, and reads the kept table once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortstats.operators import first_n


def changed_firsts(
    arrived: DataFrame,
    kept: DataFrame | None,
    n: int,
    payload: Sequence[str],
    order: str = "seq",
    by: Sequence[str] = ("batch_id",),
    valid: Column | None = None,
) -> DataFrame:
    """The groups whose first ``n`` records change with ``arrived``, as ``by`` and ``firsts``.

    ``kept`` is what this function returned for the records before, the latest row of
    each group, or None.  ``firsts`` is an array in the order of ``order`` and shorter
    than ``n`` while the quota is not met.  ``valid`` (NULL-safe) is applied first, so
    failing records never take a place; a record whose order value is known adds nothing.
    """
    rows = first_n(arrived, n, order=order, by=by, valid=valid)
    new = rows.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct(order, *payload))).alias("firsts"))
    if kept is None:
        return new
    both = new.join(kept.withColumnRenamed("firsts", "_kept"), list(by), "left")
    before = F.coalesce(F.col("_kept"), F.slice("firsts", 1, 0))
    known = F.transform(before, lambda r: r[order])
    fresh = F.filter("firsts", lambda r: ~F.array_contains(known, r[order]))
    firsts = F.slice(F.array_sort(F.concat(before, fresh)), 1, n)
    return both.select(*by, firsts.alias("firsts"), known.alias("_known")).where(F.transform("firsts", lambda r: r[order]) != F.col("_known")).drop("_known")
