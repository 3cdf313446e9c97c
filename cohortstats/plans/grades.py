"""Grades intake: student means, result bands, band counts and class means.

A student's mean is ``(grade1 + grade2) / 2``, unrounded; NULL if either grade
is NULL and NaN if either is NaN.  Bands: a mean up to 3 inclusive fails
(REPROVADO), below 7 goes to the resit exam (EXAME), anything else passes
(APROVADO), NaN included; a NULL mean has no band.  Grades are used as typed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstats.functions import band, decimal_text, label, row_mean
from cohortstats.functions.bands import FAIL, PASS, RESIT
from cohortstats.operators import distinct_records, first_n
from cohortstats.session import tasks_for
from cohortstats.sources import append_new_records, read_table

GRADES_COLUMNS = ["batch_id", "seq", "grade1", "grade2", "entered_at"]

# Number of students of one class run.
GRADES_QUOTA = 6

# Printed prefix of a student's mean.
MEAN_PREFIX = "Média: "


def student_mean() -> Column:
    return row_mean("grade1", "grade2")


def mean_line(mean: Column) -> Column:
    """``Média: <mean>``; NULL for a NULL mean."""
    return label(MEAN_PREFIX, decimal_text(mean))


def summary_columns() -> dict[str, Column]:
    """Band counts and class mean as aggregate columns over rows that carry ``mean``."""
    b = band(F.col("mean"))
    return {
        "n_records": F.count(F.lit(1)),
        "n_pass": F.count_if(b == F.lit(PASS)),
        "n_resit": F.count_if(b == F.lit(RESIT)),
        "n_fail": F.count_if(b == F.lit(FAIL)),
        "class_mean": F.avg(F.col("mean")),
    }


def with_mean(grades: DataFrame) -> DataFrame:
    return grades.withColumn("mean", student_mean())


def batch_summary(grades: DataFrame, names: Sequence[str], by: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Per batch over all its student records (no quota), the named summary columns."""
    cols = summary_columns()
    return with_mean(distinct_records(grades)).groupBy(*by).agg(*[cols[n].alias(n) for n in names])


def quota_summary(
    grades: DataFrame,
    names: Sequence[str],
    n: int = GRADES_QUOTA,
    order: str = "seq",
    by: Sequence[str] = ("batch_id",),
    on_short: str = "drop",
    tasks: int | None = None,
) -> DataFrame:
    """Per batch over its first ``n`` students by ``order``; short batches dropped by default."""
    if on_short not in ("drop", "keep"):
        raise ValueError("on_short must be 'drop' or 'keep'")
    cols = summary_columns()
    top = with_mean(first_n(grades, n, order=order, by=by, tasks=tasks))
    agg = top.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), *[cols[c].alias(c) for c in names])
    if on_short == "drop":
        agg = agg.where(F.col("_rows") == F.lit(n))
    return agg.drop("_rows")


# ---------------------------------------------------------------- jobs


def _grades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "grades")


def grades_clean(spark: SparkSession, root: str) -> DataFrame:
    """One row per student record, repeated deliveries removed, values as typed."""
    return distinct_records(_grades(spark, root)).select(*GRADES_COLUMNS)


def publish_grades_clean(spark: SparkSession, root: str, path: str) -> None:
    """Add newly arrived student records to the clean table at ``path``; reruns add nothing twice."""
    append_new_records(_grades(spark, root).select(*GRADES_COLUMNS), path)


def student_means(spark: SparkSession, root: str) -> DataFrame:
    """Each student record's unrounded mean grade."""
    return with_mean(distinct_records(_grades(spark, root))).select("batch_id", "seq", "mean")


def classify_students(spark: SparkSession, root: str) -> DataFrame:
    """Each student record's mean and result band."""
    g = with_mean(distinct_records(_grades(spark, root)))
    return g.select("batch_id", "seq", "mean", band(F.col("mean")).alias("band"))


def mean_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each student's printed mean label."""
    g = with_mean(distinct_records(_grades(spark, root)))
    return g.select("batch_id", "seq", mean_line(F.col("mean")).alias("label"))


def class_means(spark: SparkSession, root: str) -> DataFrame:
    """Per class run, the average of the unrounded student means over all records."""
    return batch_summary(_grades(spark, root), ["class_mean"])


def class_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per class run, passes, resits and fails over all records, zeros included."""
    return batch_summary(_grades(spark, root), ["n_pass", "n_resit", "n_fail"])


def grade_summary_full(spark: SparkSession, root: str) -> DataFrame:
    """Per class run, with no quota, the record count, band counts and class mean."""
    return batch_summary(_grades(spark, root), ["n_records", "n_pass", "n_resit", "n_fail", "class_mean"])


def grade_overall(spark: SparkSession, root: str) -> DataFrame:
    """One row of band counts and mean over every student record of the table."""
    cols = summary_columns()
    names = ["n_records", "n_pass", "n_resit", "n_fail", "class_mean"]
    return with_mean(distinct_records(_grades(spark, root))).agg(*[cols[n].alias(n) for n in names])


def grade_report(spark: SparkSession, root: str, n: int = GRADES_QUOTA) -> DataFrame:
    """Per class run over its first 6 students: pass, resit and fail counts and the class mean."""
    g = _grades(spark, root)
    return quota_summary(g, ["n_pass", "n_resit", "n_fail", "class_mean"], n=n, tasks=tasks_for(g))


def grade_detail_lines(spark: SparkSession, root: str, n: int = GRADES_QUOTA) -> DataFrame:
    """Per class run, one row per student among its first 6: mean, band and printed mean line."""
    g = _grades(spark, root)
    top = with_mean(first_n(g, n, name="student_no", tasks=tasks_for(g)))
    return top.select(
        "batch_id",
        "seq",
        "student_no",
        "mean",
        band(F.col("mean")).alias("band"),
        mean_line(F.col("mean")).alias("mean_line"),
    )
