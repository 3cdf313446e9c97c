"""Semantic rules: empty series, band edges, empty means, retries, zero
counts, percentage order, short groups, overflow, NULL, NaN, tokens and
number text."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from cohortstats.functions import (
    above,
    band,
    below,
    count_where,
    decimal_text,
    decode,
    is_valid_code,
    mean_where,
    mean_where_or_zero,
    percent_where,
    row_mean,
    row_total,
    square,
    sum_where,
    within,
)
from cohortstats.plans import ballots as ballot_plan
from cohortstats.plans import bounds as bound_plan
from cohortstats.plans import grades as grade_plan
from cohortstats.plans import people as people_plan
from helpers import BALLOTS, BOUNDS, GRADES, PEOPLE

T0 = dt.datetime(2026, 3, 2, 9, 0)
NAN = float("nan")


def test_empty_series_rows_and_lines(spark):
    b = spark.createDataFrame([(1, 0), (2, -3), (3, None), (4, 2)], BOUNDS)
    assert sorted((r.id, r.k) for r in bound_plan.series_of(b).collect()) == [(4, 1), (4, 2)]
    lines = {r.id: r.line for r in bound_plan.countdown_lines(b).collect()}
    assert lines == {1: "", 2: "", 3: "", 4: "2, 1"}


def test_band_edges_and_null_nan(spark):
    df = spark.createDataFrame([(3.0,), (3.0000001,), (6.9999,), (7.0,), (None,), (NAN,)], "m double")
    got = [r.b for r in df.select(band(F.col("m")).alias("b")).collect()]
    assert got == ["REPROVADO", "EXAME", "EXAME", "APROVADO", None, "APROVADO"]


def test_mean_where_empty_is_null_and_zero(spark):
    df = spark.createDataFrame([(1, 30, 170), (1, 40, 180)], "g int, age int, h int")
    row = df.groupBy("g").agg(
        mean_where("h", above("age", 50)).alias("m"), mean_where_or_zero("h", above("age", 50)).alias("z")
    ).collect()[0]
    assert row.m is None and row.z == 0.0


def test_zero_counts_for_absent_codes(spark):
    df = spark.createDataFrame([(1, 1, 1, T0), (1, 2, 1, T0)], BALLOTS)
    row = ballot_plan.tally(df, ballot_plan.TALLY_NAMES).collect()[0]
    assert [row[c] for c in ballot_plan.TALLY_NAMES] == [2, 0, 0, 0, 0, 0]


def test_percentage_divides_then_multiplies(spark):
    df = spark.createDataFrame([(1, 10.0), (1, 50.0), (1, 60.0)], "g int, w double")
    pct = df.groupBy("g").agg(percent_where(below("w", 40)).alias("p")).collect()[0].p
    assert pct == 1 / 3 * 100 and pct != 100 * 1 / 3


def test_short_group_dropped_or_kept(spark):
    rows = [(1, i, 60, 170, 50.0, T0) for i in range(1, 10)]
    df = spark.createDataFrame(rows, PEOPLE)
    assert people_plan.quota_measures(df, ["n_over_50"]).count() == 0
    kept = people_plan.quota_measures(df, ["n_over_50", "pct_under_40kg"], on_short="keep").collect()[0]
    assert kept.n_over_50 == 9 and kept.pct_under_40kg == 0.0


def test_square_widens_instead_of_overflowing(spark):
    df = spark.createDataFrame([(46341,), (2147483647,)], "n int")
    got = [r.s for r in df.select(square("n").alias("s")).collect()]
    assert got == [46341 * 46341, 2147483647 * 2147483647]


def test_sum_where_is_long_and_zero_when_empty(spark):
    df = spark.createDataFrame([(1, 60, 2147483647), (1, 70, 2147483647), (2, 10, 5)], "g int, age int, h int")
    got = {
        r.g: r.s for r in df.groupBy("g").agg(sum_where("h", above("age", 50)).alias("s")).collect()
    }
    assert got == {1: 2 * 2147483647, 2: 0}


def test_null_matches_no_threshold(spark):
    df = spark.createDataFrame([(None, None)], "age int, w double")
    row = df.select(
        above("age", 50).alias("a"), below("w", 40).alias("b"), within("age", 10, 20).alias("c")
    ).collect()[0]
    assert not row.a and not row.b and not row.c


def test_nan_is_not_above_or_below(spark):
    df = spark.createDataFrame([(NAN,)], "w double")
    row = df.select(above("w", 50).alias("a"), below("w", 40).alias("b"), within("w", 10, 20).alias("c")).collect()[0]
    assert (row.a, row.b, row.c) == (False, False, False)


def test_null_row_counts_in_divisor(spark):
    df = spark.createDataFrame([(1, 30.0), (1, None), (1, NAN), (1, 50.0)], "g int, w double")
    row = df.groupBy("g").agg(percent_where(below("w", 40)).alias("p"), count_where(below("w", 40)).alias("c")).collect()[0]
    assert row.c == 1 and row.p == 25.0


def test_row_functions_propagate_null_and_nan(spark):
    df = spark.createDataFrame([(1.0, None), (NAN, 2.0), (4.0, 5.0)], "a double, b double")
    got = df.select(row_mean("a", "b").alias("m"), row_total("a", "b").alias("t")).collect()
    assert got[0].m is None and got[0].t is None
    assert math.isnan(got[1].m)
    assert got[2].m == 4.5 and got[2].t == 9.0


def test_null_and_nan_grades(spark):
    rows = [(1, i, g1, g2, T0) for i, (g1, g2) in enumerate([(None, 5.0), (NAN, 5.0), (8.0, 8.0)], 1)]
    df = spark.createDataFrame(rows, GRADES)
    out = grade_plan.with_mean(df).select("seq", band(F.col("mean")).alias("b")).orderBy("seq").collect()
    assert [r.b for r in out] == [None, "APROVADO", "APROVADO"]
    summary = grade_plan.batch_summary(df, ["n_records", "n_pass", "n_resit", "n_fail", "class_mean"]).collect()[0]
    assert (summary.n_records, summary.n_pass, summary.n_resit, summary.n_fail) == (3, 2, 0, 0)
    assert math.isnan(summary.class_mean)


def test_null_code_is_invalid_and_has_no_label(spark):
    df = spark.createDataFrame([(None,), (0,), (6,), (7,)], "code int")
    got = df.select(is_valid_code("code").alias("v"), decode("code").alias("l")).collect()
    assert [r.v for r in got] == [False, False, True, False]
    assert [r.l for r in got] == [None, None, "Votos em branco", None]


def test_repeats_count_once(spark):
    base = [(1, i, 60, 170, 50.0, T0) for i in range(1, 11)]
    df = spark.createDataFrame(base + base[:4], PEOPLE)
    row = people_plan.batch_measures(df, ["n_records", "n_over_50"]).collect()[0]
    assert (row.n_records, row.n_over_50) == (10, 10)


def test_number_text(spark):
    values = [170.0, 4.958333333333333, 1e7, 1.0e-4, 123456789.125, -2.5e-7, 0.0, NAN]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(decimal_text("x").alias("t")).collect()]
    assert got == [
        "170.0",
        "4.958333333333333",
        "10000000.0",
        "0.0001",
        "123456789.125",
        "-0.00000025",
        "0.0",
        "NaN",
    ]
    assert [float(t) for t in got[:-1]] == values[:-1]
