"""Late and lost deliveries, election night and rankings on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortstats.plans import arrivals, rankings, uploads
from helpers import BALLOTS, GRADES, PEOPLE, UPLOADS, rows_of

T0 = dt.datetime(2026, 3, 8, 2, 30)
MINUTE = dt.timedelta(minutes=1)
RECEIPTS = "batch_id long, seq long, received_at timestamp_ntz"


@pytest.fixture(scope="module")
def found(spark):
    people = [(1, 1, 60, 170, 70.0, T0), (1, 1, 60, 170, 70.0, T0), (1, 2, 60, 170, 70.0, T0), (1, 3, 60, 170, 70.0, T0), (2, 1, 60, 170, 70.0, T0)]
    # Record 1 came in time and again late, 2 exactly an hour late, 3 was never logged, 4 was never stored.
    receipts = [(1, 1, T0 + MINUTE), (1, 1, T0 + 300 * MINUTE), (1, 2, T0 + 60 * MINUTE), (1, 4, T0 + MINUTE), (2, 1, T0 + 59 * MINUTE)]
    return arrivals.deliveries(spark.createDataFrame(people, PEOPLE), spark.createDataFrame(receipts, RECEIPTS), "entered_at")


def test_first_receipt_tells_whether_a_record_is_late(found):
    assert rows_of(arrivals.late_per_batch(found)) == [(1, 3, 1, 3600, T0 + 60 * MINUTE)]


def test_delays_do_not_depend_on_the_session_time_zone(spark, found):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # its clocks went forward at 02:00 on this day
    try:
        assert rows_of(arrivals.late_per_batch(found)) == [(1, 3, 1, 3600, T0 + 60 * MINUTE)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_gaps_name_lost_and_unlogged_records(found):
    assert rows_of(arrivals.gaps_per_batch(found)) == [(1, 3, 1, 1)]


def test_votes_add_up_as_batches_report(spark):
    at = [T0 + i * MINUTE for i in range(10)]
    ballots = [(b, i, 1 + b % 2, at[i]) for b in (1, 2) for i in range(10)] + [(3, 1, 1, T0), (4, 1, 9, T0)]
    receipts = [(2, 4, T0 + 90 * MINUTE)]  # batch 2 waits for one ballot; the others have no receipt
    hours = arrivals.reporting_hours(spark.createDataFrame(ballots, BALLOTS), spark.createDataFrame(receipts, RECEIPTS))
    two, four = (dt.datetime(2026, 3, 8, h) for h in (2, 4))
    assert rows_of(hours) == [(two, 1, 1, 25.0, 0, 10, 0, 0, 0, 0), (four, 1, 2, 50.0, 10, 10, 0, 0, 0, 0)]


def test_equal_classes_share_a_place(spark):
    report = spark.createDataFrame([(1, 7.5), (2, 3.0), (3, 7.5), (4, 7.25), (5, None), (6, float("nan"))], "batch_id long, class_mean double")
    ranked = rankings.class_places(report).select("batch_id", "place", "pct_below")
    assert rows_of(ranked) == [(1, 1, 50.0), (2, 4, 0.0), (3, 1, 50.0), (4, 3, 25.0)]


def test_standings_count_won_and_tied_batches(spark):
    names = [f"votes_{k}" for k in range(1, 5)]
    report = spark.createDataFrame([(5, 1, 0, 0, 10), (2, 2, 0, 0, 10), (0, 0, 0, 0, 10)], [*names, "total_votes"])
    want = [(1, 7, round(7 * 100 / 30, 9), 1, 1, 1), (2, 3, 10.0, 0, 1, 2), (3, 0, 0.0, 0, 0, 3), (4, 0, 0.0, 0, 0, 3)]
    assert rows_of(rankings.standings(report)) == want
    assert rows_of(rankings.standings(report.where("false"))) == [(k, 0, None, 0, 0, 1) for k in range(1, 5)]


def test_growth_percentiles_are_typed_values(spark):
    heights = [(1, i, 1, h, w, T0) for i, (h, w) in enumerate([(50, 4.0), (52, None), (60, float("nan")), (61, 3.5), (None, 3.5)])]
    people = spark.createDataFrame([*heights, heights[0], (1, 9, None, 170, 70.0, T0), (1, 10, -3, None, None, T0)], PEOPLE)
    assert rows_of(rankings.growth_percentiles(people)) == [(-3, 1, None, None, None, None, None, None), (1, 5, 50, 52, 61, 3.5, 3.5, 4.0)]


def test_upload_reports_cut_texts_before_they_move(spark):
    text = "8 6.5 x 7 " + "2 2 " * 5
    rows = [(1, " Grades ", text, T0), (1, " Grades ", text, T0), (2, "grades", "1 1", T0)]
    rows += [(1, "ballots", "9 x " + "1 " * 9 + "5 6", T0), (3, None, text, T0), (3, "notes", text, T0), (4, "ballots", "", T0)]
    wanted = {"grades": uploads.leading_records("grades", 6), "ballots": uploads.leading_codes(10)}
    first = uploads.cut_uploads(spark.createDataFrame(rows, UPLOADS), wanted)
    assert rows_of(uploads.grade_measures(first["grades"])) == [(1, 1, 0, 4, round((7.25 + 8) / 5, 9))]
    assert rows_of(uploads.ballot_tally(first["ballots"])) == [(1, 9, 0, 0, 0, 1, 0, 10, 10.0, 0.0)]


def test_upload_reports_read_and_shuffle_the_texts_once(spark, sf0001):
    lines = uploads.upload_report_lines(spark, sf0001)
    lines.collect()
    plan = lines._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 3


def test_late_records_change_published_lines(spark, scratch):
    people = [(1, i, 60, 170 + i, 70.0, T0) for i in range(11)]
    tables = {"people": (people, PEOPLE), "grades": ([], GRADES), "ballots": ([], BALLOTS)}
    receipts = {"people": [(1, 0, T0 + 100 * MINUTE)], "grades": [], "ballots": []}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
        spark.createDataFrame(receipts[name], RECEIPTS).write.parquet(f"{scratch}/{name}_receipts.parquet")
    changed = arrivals.late_corrections(spark, scratch).select("program", "line_no", F.regexp_extract("line_on_time", "[0-9.]+$", 0), F.regexp_extract("line_final", "[0-9.]+$", 0))
    assert rows_of(changed) == [("cohort", 1, "175.5", "174.5")]
    arrivals.publish_late_records(spark, scratch, f"{scratch}/late")
    assert rows_of(spark.read.parquet(f"{scratch}/late")) == [("people", 1, 0, T0, T0 + 100 * MINUTE)]
