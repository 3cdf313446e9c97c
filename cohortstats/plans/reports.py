"""Printed result lines of the four batch programs, their combined publication,
and the list of batches too short to get a report.

Each report row becomes numbered lines ``(batch_id, line_no, line)``.  Counts
print as plain integers and doubles as the shortest decimal that reads back as
the same value, always with a fractional digit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstats.functions import decimal_text, is_valid_code, label
from cohortstats.operators import distinct_records, report_lines
from cohortstats.plans import ballots as ballot_plan
from cohortstats.plans import grades as grade_plan
from cohortstats.plans import people as people_plan
from cohortstats.session import tasks_for
from cohortstats.sources import read_table, write_lines, write_table

# Printed lines of the cohort program: the mean height line and the message
# when nobody is over 50.
COHORT_MEAN_LINE = "Média das alturas das pessoas com mais de 50 anos: "
COHORT_EMPTY_LINE = "Nenhuma pessoa com mais de 50 anos foi informada."

# Printed lines of the population program.
POPULATION_LINES = (
    "Quantidade de pessoas com mais de 50 anos: ",
    "Média das alturas (10 a 20 anos): ",
    "Porcentagem com peso inferior a 40kg: ",
)

# Printed lines of the grades program.
GRADE_LINES = (
    "Total de aprovados: ",
    "Total de exame: ",
    "Total de reprovados: ",
    "Média da classe: ",
)

# Printed lines of the election program: heading, candidate lines, null and
# blank votes, and the two percentages.
ELECTION_HEADING = "Resultado da eleição:"
ELECTION_CANDIDATE = ("Candidato ", ": ", " votos")
ELECTION_LINES = (
    "Votos nulos: ",
    "Votos em branco: ",
    "Percentual de nulos: ",
    "Percentual de brancos: ",
)


def _int(col: str) -> Column:
    return F.col(col).cast("string")


def _cohort_text() -> list[Column]:
    mean = F.col("mean_height_over_50")
    return [F.when(mean.isNotNull(), label(COHORT_MEAN_LINE, decimal_text(mean))).otherwise(F.lit(COHORT_EMPTY_LINE))]


def _population_text() -> list[Column]:
    return [
        label(POPULATION_LINES[0], _int("n_over_50")),
        label(POPULATION_LINES[1], decimal_text(F.col("mean_height_10_20"))),
        label(POPULATION_LINES[2], decimal_text(F.col("pct_under_40kg")), "%"),
    ]


def cohort_lines(report: DataFrame) -> DataFrame:
    return report_lines(report, _cohort_text())


def population_lines(report: DataFrame) -> DataFrame:
    return report_lines(report, _population_text())


def grade_lines(report: DataFrame, by: Sequence[str] = ("batch_id",)) -> DataFrame:
    mean = F.coalesce(decimal_text(F.col("class_mean")), F.lit("null"))
    return report_lines(
        report,
        [
            label(GRADE_LINES[0], _int("n_pass")),
            label(GRADE_LINES[1], _int("n_resit")),
            label(GRADE_LINES[2], _int("n_fail")),
            label(GRADE_LINES[3], mean),
        ],
        by,
    )


def election_lines(report: DataFrame, by: Sequence[str] = ("batch_id",)) -> DataFrame:
    pre, mid, post = ELECTION_CANDIDATE
    candidates = [label(f"{pre}{k}{mid}", _int(f"votes_{k}"), post) for k in range(1, 5)]
    return report_lines(
        report,
        [
            F.lit(ELECTION_HEADING),
            *candidates,
            label(ELECTION_LINES[0], _int("votes_null")),
            label(ELECTION_LINES[1], _int("votes_blank")),
            label(ELECTION_LINES[2], decimal_text(F.col("pct_null")), "%"),
            label(ELECTION_LINES[3], decimal_text(F.col("pct_blank")), "%"),
        ],
        by,
    )


def people_report_lines(people: DataFrame, tasks: int | None = None, by: Sequence[str] = ("batch_id",), near: Sequence[str] = ()) -> DataFrame:
    """Cohort and population lines, tagged by program, from one quota aggregate over the people table."""
    measures = people_plan.quota_measures(
        people, ["n_over_50", "mean_height_over_50", "mean_height_10_20", "pct_under_40kg"], by=by, tasks=tasks
    ).hint("rebalance", *map(F.col, near))
    cohort = _cohort_text()
    lines = report_lines(measures, [*cohort, *_population_text()], by)
    of_cohort = F.col("line_no") <= len(cohort)
    return lines.select(
        F.when(of_cohort, "cohort").otherwise("population").alias("program"),
        *by,
        F.when(of_cohort, F.col("line_no")).otherwise(F.col("line_no") - len(cohort)).alias("line_no"),
        "line",
    )


def program_lines(
    people: DataFrame,
    grades: DataFrame,
    ballots: DataFrame,
    tasks: int | None = None,
    by: Sequence[str] = ("batch_id",),
    near: Sequence[str] = (),
) -> DataFrame:
    """Every result line of the four programs, tagged by program; each table is read once.

    The summaries, a row for each batch, are dealt out anew before they are printed.  So each
    quota has a stage of its own: in one stage with the others it would run in fewer, larger tasks.
    ``tasks`` is the number of tasks of a quota, without it the session's.  Each group of ``by``
    gets its own lines.  Lines that agree in the columns ``near`` are made in one task, so that
    they can be compared without another shuffle of the texts.
    """
    summary = grade_plan.quota_summary(grades, ["n_pass", "n_resit", "n_fail", "class_mean"], by=by, tasks=tasks)
    of_grades = grade_lines(summary.hint("rebalance", *map(F.col, near)), by).select(F.lit("grades").alias("program"), "*")
    tally = ballot_plan.quota_tally(ballots, by=by, tasks=tasks).hint("rebalance", *map(F.col, near))
    of_election = election_lines(tally, by).select(F.lit("election").alias("program"), "*")
    return people_report_lines(people, tasks, by, near).unionByName(of_grades).unionByName(of_election)


def short_batches(people: DataFrame, grades: DataFrame, ballots: DataFrame) -> DataFrame:
    """Batches that cannot fill their program's quota, with their record count."""

    def short(df: DataFrame, source: str, quota: int, ok: Column | None = None) -> DataFrame:
        n_records = F.count(F.lit(1)) if ok is None else F.count_if(ok)
        sizes = distinct_records(df).groupBy("batch_id").agg(n_records.alias("n_records"))
        return sizes.where(F.col("n_records") < F.lit(quota)).select(
            F.lit(source).alias("source"), "batch_id", "n_records", F.lit(quota).cast("int").alias("quota")
        )

    return (
        short(people, "people", people_plan.PEOPLE_QUOTA)
        .unionByName(short(grades, "grades", grade_plan.GRADES_QUOTA))
        .unionByName(short(ballots, "ballots", ballot_plan.BALLOT_QUOTA, is_valid_code("code")))
    )


# ---------------------------------------------------------------- jobs


def cohort_report_lines(spark: SparkSession, root: str) -> DataFrame:
    return cohort_lines(people_plan.cohort_report(spark, root))


def population_report_lines(spark: SparkSession, root: str) -> DataFrame:
    return population_lines(people_plan.population_report(spark, root))


def grade_report_lines(spark: SparkSession, root: str) -> DataFrame:
    return grade_lines(grade_plan.grade_report(spark, root))


def election_report_lines(spark: SparkSession, root: str) -> DataFrame:
    return election_lines(ballot_plan.election_report(spark, root))


def incomplete_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches of people, grades and ballots that fall short of their quota."""
    return short_batches(
        read_table(spark, root, "people"), read_table(spark, root, "grades"), read_table(spark, root, "ballots")
    )


def all_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every printed result line of the four programs, tagged by program."""
    tables = [read_table(spark, root, name) for name in ("people", "grades", "ballots")]
    return program_lines(*tables, tasks=tasks_for(*tables))


def publish_report_lines(spark: SparkSession, root: str, path: str) -> None:
    """Write every report line as text partitioned by program, and the short
    batches beside them as a table (``<path>/lines`` and ``<path>/incomplete_batches``)."""
    write_lines(all_report_lines(spark, root), f"{path}/lines", partition_by=["program"])
    write_table(incomplete_batches(spark, root), f"{path}/incomplete_batches")


def publish_program_lines(lines: DataFrame, path: str) -> None:
    """Write one program's lines as text, each carrying batch_id and line_no."""
    write_lines(lines, path)
