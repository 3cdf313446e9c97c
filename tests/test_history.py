"""Retyped batches, gaps in the numbering, sittings and past states, on small tables."""

from __future__ import annotations

import datetime as dt
import re

from cohortstats.operators import first_n_periods
from cohortstats.plans import history, sittings, uploads
from cohortstats.plans.numbering import missing_numbers, missing_runs
from cohortstats.plans.retyped import shared_batches
from cohortstats.plans.sittings import busiest_moments
from cohortstats.sources.sinks import read_lines
from helpers import BALLOTS, PEOPLE, UPLOADS, rows_of

T0 = dt.datetime(2026, 3, 2, 9, 0)
MINUTE = dt.timedelta(minutes=1)
NAN = float("nan")


def test_batches_typed_twice_are_found_with_a_few_differences(spark):
    def batch(number, measures, start=1):
        return [(number, start + 2 * i, *m, T0) for i, m in enumerate(measures)]

    typed = [(30 + i, 150 + i, 50.0 + i) for i in range(7)] + [(None, 170, NAN), (None, 170, NAN), (8, None, None)]
    rows = batch(1, typed) + batch(2, typed[::-1], 50) + batch(3, [*typed[:8], (1, 1, 1.0), (2, 2, 2.0)])
    rows += batch(4, [*typed[:7], (1, 1, 1.0), (2, 2, 2.0), (3, 3, 3.0)])  # 7 of 10 are too few
    rows += batch(5, [*typed, (5, 5, 5.0), (6, 6, 6.0), (7, 7, 7.0)])  # 10 of 13 as well
    rows += batch(6, typed[:9])  # too short for a report
    rows += [(7, s, 40, 170, 60.0, T0) for s in range(12)] + [(8, s, 40, 170, 60.0, T0) for s in range(10)]
    got = shared_batches(spark.createDataFrame(rows + rows[:5], PEOPLE))
    assert got.columns == ["batch_id", "other_batch_id", "n_records", "n_other", "n_shared"]
    assert {tuple(r) for r in got.collect()} == {(1, 2, 10, 10, 10), (1, 3, 10, 10, 8), (2, 3, 10, 10, 8), (3, 4, 10, 10, 9), (7, 8, 12, 10, 10)}


def test_runs_of_missing_numbers(spark):
    stored = [(1, 2), (1, 3), (1, 3), (1, 7), (2, 1), (2, 5_000_000_000), (3, -4), (3, 1), (3, 0)]
    logged = [(1, 1), (1, 5), (1, 5), (1, 6), (1, 7), (1, 9), (2, 8), (2, 4_000_000_000), (4, 1)]
    got = missing_runs(spark.createDataFrame(stored, "batch_id long, seq long"), spark.createDataFrame(logged, "batch_id long, seq long"))
    assert {tuple(r) for r in got.collect()} == {(1, 1, 1, 1, 1), (1, 4, 6, 3, 2), (2, 2, 4_999_999_999, 4_999_999_998, 2)}


def test_runs_of_missing_numbers_across_blocks_and_odd_ids(spark):
    stored = [(1, s) for s in range(1, 5000) if s not in (1023, 1024, 2048) and not 3000 <= s < 4500]
    stored += [(None, 2), (None, 2), (None, 4), (5, None), (6, 1), (6, 2)]
    logged = [(1, 1024), (1, 1024), (1, 3000), (1, 4499), (None, 3), (None, None), (5, 3), (6, None), (7, 1)]
    frames = [spark.createDataFrame(rows, "batch_id long, seq long") for rows in (stored, logged)]
    runs = missing_runs(*frames)
    want = {(1, 1023, 1024, 2, 1), (1, 2048, 2048, 1, 0), (1, 3000, 4499, 1500, 2), (None, 1, 1, 1, 0), (None, 3, 3, 1, 1)}
    assert {tuple(r) for r in runs.collect()} == want


def test_missing_numbers_read_and_shuffle_each_table_once(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows reused shuffles before it runs
    try:
        plan = missing_numbers(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("FileScan") == 6


def test_a_pause_of_half_an_hour_begins_a_new_sitting(spark):
    minutes = {1: [0, 29, 58, 88, 90], 2: [20], 3: [58, 60]}
    rows = [(b, i, 1, T0 + m * MINUTE) for b, ms in minutes.items() for i, m in enumerate(ms)]
    found = sittings.sittings(spark.createDataFrame(rows, BALLOTS), "cast_at")
    want = {(1, 0, 58, 3), (1, 88, 90, 2), (2, 20, 20, 1), (3, 58, 60, 2)}
    assert {(r.batch_id, (r.first_at - T0) // MINUTE, (r.last_at - T0) // MINUTE, r.n_records) for r in found.collect()} == want
    # Both ends of a sitting belong to it, and the end of an hour to the next one.
    peaks = {(r.hour - T0) // MINUTE: (r.max_open, (r.peak_at - T0) // MINUTE) for r in busiest_moments(found).collect()}
    assert peaks == {0: (2, 20), 60: (1, 60)}


def test_first_records_at_every_moment_match_a_replay(spark):
    import random

    rng = random.Random(7)
    rows = [(b, s, rng.randrange(12), f"p{s}") for b in range(4) for s in rng.sample(range(60), 3 + 12 * b)]
    df = spark.createDataFrame(rows, "batch_id long, seq long, at int, note string").repartition(3)
    periods = first_n_periods(df, 5, "at", ["note"], block_width=8).collect()
    assert all(r.note == f"p{r.seq}" for r in periods)
    for moment in range(12):
        for b in range(4):
            want = sorted(s for batch, s, at, _ in rows if batch == b and at <= moment)[:5]
            got = sorted(r.seq for r in periods if r.batch_id == b and r.known_from <= moment and (r.known_until is None or r.known_until > moment))
            assert got == want


def test_a_late_ballot_makes_a_new_version_and_equal_tallies_none(spark):
    rows = [(1, s, 1, T0 + s * MINUTE) for s in range(2, 13)]
    rows += [(1, 1, 2, T0 + 60 * MINUTE), (1, 0, 2, T0 + 60 * MINUTE), (1, -1, 2, T0 + 70 * MINUTE), (1, -2, 9, T0 + 80 * MINUTE), (2, 1, 1, T0)]
    ballots = spark.createDataFrame(rows, "batch_id long, seq long, code int, received_at timestamp_ntz")
    got = [((r.valid_from - T0) // MINUTE, r.valid_to and (r.valid_to - T0) // MINUTE, r.votes_1, r.votes_2) for r in history.tally_versions(ballots).orderBy("valid_from").collect()]
    assert got == [(11, 60, 10, 0), (60, 70, 8, 2), (70, None, 7, 3)]


def test_a_day_is_published_on_its_own(spark, sf0001, scratch):
    lines = history.nightly_reports(spark, sf0001).persist()
    days = [str(r.day) for r in lines.groupBy("day").count().orderBy("day").limit(2).collect()]
    for day in days:
        history.publish_day(spark, sf0001, scratch, day)
    for day in days:
        want = lines.where(lines.day == day).select("batch_id", "line_no", "line", "program")
        assert rows_of(read_lines(spark, f"{scratch}/day={day}").select("batch_id", "line_no", "line", "program")) == rows_of(want)


def test_repaired_records_are_typed_and_complete(spark, scratch):
    # Made-up uploads with decimal commas, a unit after a no-break space and full-width digits.
    texts = [(1, "people", "9 130 28,5 1\uff10 140\u00a0cm 39.9 12a 150 40 7 7", T0), (2, " Grades", "7,5 8 x 1", T0), (3, "notes", "1,5", T0)]
    df = spark.createDataFrame([*texts, texts[0]], UPLOADS)
    assert rows_of(uploads.repaired_tokens(df)) == rows_of(spark.createDataFrame(
        [(1, 1, "weight_kg", "28,5", 28.5), (1, 2, "age", "1\uff10", 10.0), (1, 2, "height_cm", "140\u00a0cm", 140.0), (2, 1, "grade1", "7,5", 7.5)],
        "batch_id long, record_no long, field string, token string, value double"))
    assert rows_of(uploads.repaired_records(df, "people")) == [(1, 1, 9, 130, 28.5), (1, 2, 10, 140, 39.9)]
    df.coalesce(1).write.parquet(f"{scratch}/in/token_text.parquet")
    uploads.publish_repaired_records(spark, f"{scratch}/in", f"{scratch}/out")
    assert rows_of(spark.read.parquet(f"{scratch}/out/grades")) == [(2, 1, 7.5, 8.0)]


def test_first_receipts_of_odd_records(spark):
    day = dt.timedelta(days=1)
    ballots = [(1, 1, 5, T0), (1, 1, 5, T0), (1, 2, 5, None), (1, 3, 5, None), (1, None, 5, T0), (2, 1, None, T0), (2, 5000, 5, T0)]
    receipts = [(1, 1, T0 + 2 * day), (1, 1, T0 + day), (1, 1, None), (1, 2, T0 + day), (1, None, T0 + day), (2, 1, None), (2, 4999, T0), (3, 1, T0)]
    tables = spark.createDataFrame(ballots, BALLOTS), spark.createDataFrame(receipts, "batch_id long, seq long, received_at timestamp_ntz")
    want = [(1, 1, 5, T0 + day), (1, 2, 5, T0 + day), (1, 3, 5, None), (1, None, 5, T0), (2, 1, None, T0), (2, 5000, 5, T0)]
    columns = ["batch_id", "seq", "code", "received_at"]
    assert rows_of(history.with_receipt(*tables, "cast_at").select(columns)) == sorted(want, key=repr)
    daily = history.with_receipt(*tables, "cast_at", daily=True, tasks=3).select(columns)
    assert rows_of(daily) == sorted([(*r[:3], r[3] and r[3].date()) for r in want], key=repr)


def test_nightly_reports_shuffle_records_and_lines_no_more_than_needed(spark, sf0001):
    spark.catalog.clearCache()  # else the plan also shows how kept lines were made
    plan = history.nightly_reports(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    # For each table: records with their receipts by block, first records by batch, and one summary for each day by batch.
    assert len(re.findall(r"Exchange hashpartitioning\(batch_id#\d+L, block#\d+L, ", plan)) == 3
    assert len(re.findall(r"Exchange hashpartitioning\(batch_id#\d+L, \d+\)", plan)) == 6
    assert plan.count("Exchange ") == 9
