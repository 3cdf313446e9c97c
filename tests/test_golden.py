"""Worked cases of the seven programs: every threshold edge, the empty
cohort, zero band counts, retried ballots and the series edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortstats.plans import ballots as ballot_plan
from cohortstats.plans import bounds as bound_plan
from cohortstats.plans import grades as grade_plan
from cohortstats.plans import people as people_plan
from cohortstats.plans import reports
from helpers import BALLOTS, BOUNDS, GRADES, PEOPLE

T0 = dt.datetime(2026, 3, 2, 9, 0)

# Ten person records that sit on every threshold: ages 10, 20 and 50, weight 40.0.
COHORT = [
    (9, 130, 28.5),
    (10, 140, 39.9),
    (15, 165, 40.0),
    (20, 176, 68.0),
    (21, 180, 75.5),
    (50, 170, 80.0),
    (51, 168, 72.0),
    (60, 175, 90.0),
    (75, 159, 39.0),
    (35, 182, 85.0),
]

# Six students whose means sit on the band edges 3 and 7.
STUDENTS = [(2.0, 4.0), (3.0, 4.0), (6.5, 7.0), (6.0, 8.0), (10.0, 9.0), (0.0, 0.0)]

# Fourteen ballot attempts: codes 0, 7 and -1 are invalid and retried; the
# fourteenth comes after the tenth valid ballot.
CODES = [1, 0, 2, 5, 7, -1, 1, 6, 3, 5, 1, 2, 6, 4]


def people_df(spark, records, batch=1):
    rows = [(batch, i + 1, a, h, w, T0 + dt.timedelta(minutes=i)) for i, (a, h, w) in enumerate(records)]
    return spark.createDataFrame(rows, PEOPLE)


def grades_df(spark, records, batch=1):
    rows = [(batch, i + 1, g1, g2, T0) for i, (g1, g2) in enumerate(records)]
    return spark.createDataFrame(rows, GRADES)


def ballots_df(spark, codes, batch=1):
    return spark.createDataFrame([(batch, i + 1, c, T0) for i, c in enumerate(codes)], BALLOTS)


def test_population_report_edges(spark):
    out = people_plan.quota_measures(
        people_df(spark, COHORT), ["n_over_50", "mean_height_10_20", "pct_under_40kg"]
    ).collect()
    assert [tuple(r) for r in out] == [(1, 3, 160.33333333333334, 30.0)]


def test_cohort_report_and_line(spark):
    report = people_plan.quota_measures(people_df(spark, COHORT), ["n_over_50", "mean_height_over_50"])
    assert [tuple(r) for r in report.collect()] == [(1, 3, 167.33333333333334)]
    line = reports.cohort_lines(report).collect()[0]
    assert line.line == "Média das alturas das pessoas com mais de 50 anos: 167.33333333333334"
    assert line.line_no == 1


def test_empty_cohort(spark):
    df = people_df(spark, [(30, 170, 70.0)] * 10)
    names = ["n_over_50", "mean_height_over_50", "mean_height_10_20", "pct_under_40kg"]
    row = people_plan.quota_measures(df, names).collect()[0]
    assert (row.n_over_50, row.mean_height_over_50, row.mean_height_10_20, row.pct_under_40kg) == (0, None, 0.0, 0.0)
    line = reports.cohort_lines(people_plan.quota_measures(df, ["mean_height_over_50"])).collect()[0].line
    assert line == "Nenhuma pessoa com mais de 50 anos foi informada."


def test_population_lines(spark):
    report = people_plan.quota_measures(
        people_df(spark, COHORT), ["n_over_50", "mean_height_10_20", "pct_under_40kg"]
    )
    lines = [r.line for r in reports.population_lines(report).orderBy("line_no").collect()]
    assert lines == [
        "Quantidade de pessoas com mais de 50 anos: 3",
        "Média das alturas (10 a 20 anos): 160.33333333333334",
        "Porcentagem com peso inferior a 40kg: 30.0%",
    ]


def test_student_bands_on_edges(spark):
    g = grade_plan.with_mean(grades_df(spark, STUDENTS))
    from cohortstats.functions import band

    out = g.select("seq", "mean", band(F.col("mean")).alias("band")).orderBy("seq").collect()
    assert [(r.mean, r.band) for r in out] == [
        (3.0, "REPROVADO"),
        (3.5, "EXAME"),
        (6.75, "EXAME"),
        (7.0, "APROVADO"),
        (9.5, "APROVADO"),
        (0.0, "REPROVADO"),
    ]


def test_grade_report_and_lines(spark):
    report = grade_plan.quota_summary(grades_df(spark, STUDENTS), ["n_pass", "n_resit", "n_fail", "class_mean"])
    assert [tuple(r) for r in report.collect()] == [(1, 2, 2, 2, 4.958333333333333)]
    lines = [r.line for r in reports.grade_lines(report).orderBy("line_no").collect()]
    assert lines == [
        "Total de aprovados: 2",
        "Total de exame: 2",
        "Total de reprovados: 2",
        "Média da classe: 4.958333333333333",
    ]


def test_zero_band_count_is_kept(spark):
    df = grades_df(spark, [(8.0, 8.0)] * 4 + [(5.0, 5.0)] * 2)
    row = grade_plan.quota_summary(df, ["n_pass", "n_resit", "n_fail", "class_mean"]).collect()[0]
    assert (row.n_pass, row.n_resit, row.n_fail, row.class_mean) == (4, 2, 0, 7.0)


def test_detail_mean_label(spark):
    g = grade_plan.with_mean(grades_df(spark, STUDENTS))
    labels = [r.l for r in g.select(grade_plan.mean_line(F.col("mean")).alias("l")).orderBy("seq").collect()]
    assert labels[0] == "Média: 3.0" and labels[2] == "Média: 6.75"


def test_election_with_retries(spark):
    report = ballot_plan.quota_tally(ballots_df(spark, CODES))
    row = report.collect()[0].asDict()
    assert row == {
        "batch_id": 1,
        "votes_1": 3,
        "votes_2": 2,
        "votes_3": 1,
        "votes_4": 0,
        "votes_null": 2,
        "votes_blank": 2,
        "total_votes": 10,
        "pct_null": 20.0,
        "pct_blank": 20.0,
    }
    lines = [r.line for r in reports.election_lines(report).orderBy("line_no").collect()]
    assert lines == [
        "Resultado da eleição:",
        "Candidato 1: 3 votos",
        "Candidato 2: 2 votos",
        "Candidato 3: 1 votos",
        "Candidato 4: 0 votos",
        "Votos nulos: 2",
        "Votos em branco: 2",
        "Percentual de nulos: 20.0%",
        "Percentual de brancos: 20.0%",
    ]


def test_voter_slots(spark):
    slots = ballot_plan.attempts_with_slot(ballots_df(spark, CODES)).orderBy("seq").collect()
    assert [r.voter_no for r in slots] == [1, 2, 2, 3, 4, 4, 4, 5, 6, 7, 8, 9, 10, 11]
    assert [r.seq for r in slots if not r.valid] == [2, 5, 6]


def test_limit_after_filter_not_before(spark):
    # Limiting to 10 attempts before dropping invalid ones would count only 7 ballots.
    report = ballot_plan.quota_tally(ballots_df(spark, CODES)).collect()[0]
    assert report.total_votes == 10


def _bounds(spark, values):
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(values)], BOUNDS)


def test_countdown_line(spark):
    line = bound_plan.countdown_lines(_bounds(spark, [100])).collect()[0].line
    assert len(line) == 390 and line.startswith("100, 99, ") and line.endswith("2, 1")


def test_squares(spark):
    rows = bound_plan.squares_rows(_bounds(spark, [100])).orderBy("k").collect()
    assert len(rows) == 86
    assert rows[0].sentence == "O quadrado de 15 é 225"
    assert rows[-1].sentence == "O quadrado de 100 é 10000"
    assert sum(r.square for r in rows) == 337335


@pytest.mark.parametrize(
    "n, expected",
    [(5, "Sequência: 1 2 3 4 5"), (1, "Sequência: 1"), (0, "Sequência: "), (-2, "Sequência: ")],
)
def test_sequence_line(spark, n, expected):
    assert bound_plan.sequence_lines(_bounds(spark, [n])).collect()[0].line == expected
