"""People intake: cleaning, threshold filters and the cohort and population measures.

A record is one distinct ``(batch_id, seq)``; repeated deliveries are identical
and count once.  Measures over every record of a batch combine map-side after
the repeat removal; quota measures (the first 10 records of a batch, by seq)
use the map-side group limit of ``first_n``.  Cohort and population measures of
the same records are computed in one aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstats.functions import (
    above,
    below,
    count_where,
    mean_where,
    mean_where_or_zero,
    percent_where,
    sum_where,
    within,
)
from cohortstats.operators import distinct_records, first_n, global_ordinal, with_ordinal
from cohortstats.session import tasks_for
from cohortstats.sources import append_new_records, read_table

PEOPLE_COLUMNS = ["batch_id", "seq", "age", "height_cm", "weight_kg", "entered_at"]

# Thresholds of the cohort and population programs: over 50 years, 10 to 20
# years (both ends in), under 40 kg, over the first 10 records of a batch.
AGE_OVER = 50
AGE_LOW, AGE_HIGH = 10, 20
WEIGHT_UNDER = 40
PEOPLE_QUOTA = 10


def over_50(limit: int = AGE_OVER) -> Column:
    return above("age", limit)


def aged_10_20(low: int = AGE_LOW, high: int = AGE_HIGH) -> Column:
    return within("age", low, high)


def under_40kg(limit: float = WEIGHT_UNDER) -> Column:
    return below("weight_kg", limit)


def measure_columns(n_quota: int | None = None) -> dict[str, Column]:
    """All cohort and population measures as aggregate columns, by output name.

    With ``n_quota`` the percentage divides by the quota (the programs' fixed
    record count); otherwise by the number of records in the group.
    """
    total = None if n_quota is None else F.lit(n_quota)
    return {
        "n_records": F.count(F.lit(1)),
        "n_over_50": count_where(over_50()),
        "sum_height_over_50": sum_where("height_cm", over_50()),
        "mean_height_over_50": mean_where("height_cm", over_50()),
        "mean_height_10_20": mean_where_or_zero("height_cm", aged_10_20()),
        "pct_under_40kg": percent_where(under_40kg(), total),
    }


def batch_measures(people: DataFrame, names: Sequence[str], by: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Per batch, over all its records (no quota), the named measures."""
    cols = measure_columns()
    return distinct_records(people).groupBy(*by).agg(*[cols[n].alias(n) for n in names])


def overall_measures(people: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row of the named measures over every record of the table."""
    cols = measure_columns()
    return distinct_records(people).agg(*[cols[n].alias(n) for n in names])


def quota_measures(
    people: DataFrame,
    names: Sequence[str],
    n: int = PEOPLE_QUOTA,
    order: str = "seq",
    by: Sequence[str] = ("batch_id",),
    on_short: str = "drop",
    tasks: int | None = None,
) -> DataFrame:
    """Per batch, over its first ``n`` records by ``order``, the named measures.

    ``on_short='drop'`` gives no row for a batch with fewer than ``n`` records
    (the console program would stop before printing); ``'keep'`` measures what
    there is, dividing the percentage by the real record count.
    """
    if on_short not in ("drop", "keep"):
        raise ValueError("on_short must be 'drop' or 'keep'")
    cols = measure_columns(n if on_short == "drop" else None)
    top = first_n(people, n, order=order, by=by, tasks=tasks)
    agg = top.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), *[cols[c].alias(c) for c in names])
    if on_short == "drop":
        agg = agg.where(F.col("_rows") == F.lit(n))
    return agg.drop("_rows")


# ---------------------------------------------------------------- jobs


def _people(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "people")


def people_clean(spark: SparkSession, root: str) -> DataFrame:
    """One row per person record, repeated deliveries removed, values as typed."""
    return distinct_records(_people(spark, root)).select(*PEOPLE_COLUMNS)


def publish_people_clean(spark: SparkSession, root: str, path: str) -> None:
    """Add newly arrived person records to the clean table at ``path``; reruns add nothing twice."""
    append_new_records(_people(spark, root).select(*PEOPLE_COLUMNS), path)


def filter_above(spark: SparkSession, root: str) -> DataFrame:
    """Person records whose age is over 50 (the filter runs in the Parquet scan)."""
    return distinct_records(_people(spark, root).where(over_50())).select(*PEOPLE_COLUMNS)


def filter_below(spark: SparkSession, root: str) -> DataFrame:
    """Person records weighing under 40 kg."""
    return distinct_records(_people(spark, root).where(under_40kg())).select(*PEOPLE_COLUMNS)


def filter_between(spark: SparkSession, root: str) -> DataFrame:
    """Person records aged 10 to 20, both ends included."""
    return distinct_records(_people(spark, root).where(aged_10_20())).select(*PEOPLE_COLUMNS)


def count_over_50(spark: SparkSession, root: str) -> DataFrame:
    return batch_measures(_people(spark, root), ["n_over_50"])


def sum_height_over_50(spark: SparkSession, root: str) -> DataFrame:
    return batch_measures(_people(spark, root), ["sum_height_over_50"])


def mean_height_over_50(spark: SparkSession, root: str) -> DataFrame:
    return batch_measures(_people(spark, root), ["mean_height_over_50"])


def mean_height_10_20(spark: SparkSession, root: str) -> DataFrame:
    return batch_measures(_people(spark, root), ["mean_height_10_20"])


def percent_under_40kg(spark: SparkSession, root: str) -> DataFrame:
    return batch_measures(_people(spark, root), ["pct_under_40kg"])


def people_measures(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, every cohort and population measure over all records in one pass."""
    return batch_measures(
        _people(spark, root),
        ["n_records", "n_over_50", "mean_height_over_50", "mean_height_10_20", "pct_under_40kg"],
    )


def population_overall(spark: SparkSession, root: str) -> DataFrame:
    """The population measures over the whole table as one run."""
    return overall_measures(
        _people(spark, root), ["n_records", "n_over_50", "mean_height_10_20", "pct_under_40kg"]
    )


def record_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Each record's place in its batch by seq, from 1, with no gaps."""
    p = _people(spark, root).select("batch_id", "seq")
    return with_ordinal(p, tasks=tasks_for(p))


def global_record_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Each record's place in the whole table ordered by batch and seq, from 1."""
    return global_ordinal(_people(spark, root).select("batch_id", "seq"))


def first_records(spark: SparkSession, root: str, n: int = PEOPLE_QUOTA) -> DataFrame:
    """The first ``n`` records of every batch with their rank."""
    p = _people(spark, root)
    top = first_n(p, n, tasks=tasks_for(p))
    return top.select("batch_id", "seq", "ordinal", "age", "height_cm", "weight_kg")


def cohort_report(spark: SparkSession, root: str, n: int = PEOPLE_QUOTA) -> DataFrame:
    """Per batch over its first 10 records: the count over 50 and their mean height."""
    p = _people(spark, root)
    return quota_measures(p, ["n_over_50", "mean_height_over_50"], n=n, tasks=tasks_for(p))


def population_report(spark: SparkSession, root: str, n: int = PEOPLE_QUOTA) -> DataFrame:
    """Per batch over its first 10 records: count over 50, mean height at 10-20, percent under 40 kg."""
    p = _people(spark, root)
    return quota_measures(p, ["n_over_50", "mean_height_10_20", "pct_under_40kg"], n=n, tasks=tasks_for(p))
