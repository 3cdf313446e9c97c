"""Streams against their batch forms, over several micro-batches (one input
file each) and restarts from the checkpoint between them."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cohortstats.plans import ballots as ballot_plan
from cohortstats.plans import grades as grade_plan
from cohortstats.plans import people as people_plan
from cohortstats.plans import uploads as upload_plan
from cohortstats.streaming import (
    changed_firsts,
    jobs,
    read_alerts,
    read_appended,
    read_upserts,
    start_band_counts,
    start_classify,
    start_election_running,
    start_grade_quota,
    start_overdue,
    start_population_quota,
    start_quota_tally,
    start_reject_invalid,
    start_summary,
    start_token_intake,
    stream_files,
)
from cohortstats.streaming.sinks import WHOLE_EVERY, write_upserts
from cohortstats.streaming.sources import stream_table
from helpers import BALLOTS, GRADES, PEOPLE, UPLOADS, rows_of

T0 = dt.datetime(2026, 3, 2, 9, 0)
CODES = [1, 0, 2, 5, 7, -1, 1, 6, 3, 5, 1, 2, 6, 4]


class Feed:
    """An input folder that receives one Parquet file per delivery."""

    def __init__(self, spark, folder, schema, name):
        self.spark, self.folder, self.schema, self.name, self.n = spark, folder, schema, name, 0
        os.makedirs(folder, exist_ok=True)

    def deliver(self, rows):
        df = self.spark.createDataFrame(rows, self.schema).coalesce(1)
        tmp = f"{self.folder}/../staging-{self.name}-{self.n}"
        df.write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(f"{tmp}/{part}", f"{self.folder}/{self.name}-{self.n:04d}.parquet")
        self.n += 1

    def stream(self):
        return stream_files(self.spark, self.folder, self.schema, f"{self.name}-*.parquet")


def _run(query):
    query.awaitTermination()


def _ballots(codes, batch=1, start=1):
    return [(batch, start + i, c, T0) for i, c in enumerate(codes)]


def test_quota_tally_emits_when_met_and_reflects_late_rows(spark, scratch):
    feed = Feed(spark, f"{scratch}/in", BALLOTS, "ballots")
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    rows = _ballots(CODES)
    for chunk in (rows[:6], rows[6:13], rows[13:]):
        feed.deliver(chunk)
        _run(start_quota_tally(feed.stream(), sink, ckpt))
    result = read_upserts(spark, sink, ["batch_id"]).collect()
    assert [(r.votes_1, r.votes_4, r.total_votes, r.pct_null) for r in result] == [(3, 0, 10, 20.0)]
    expected = ballot_plan.quota_tally(spark.createDataFrame(_ballots(CODES), BALLOTS))
    assert rows_of(read_upserts(spark, sink, ["batch_id"])) == rows_of(expected)

    # A late attempt with a smaller seq than the tenth valid ballot changes the result;
    # one with a larger seq leaves the closed batch alone.
    feed.deliver([(1, 0, 4, T0), (1, 99, 4, T0)])
    _run(start_quota_tally(feed.stream(), sink, ckpt))
    late = ballot_plan.quota_tally(spark.createDataFrame(_ballots(CODES) + [(1, 0, 4, T0), (1, 99, 4, T0)], BALLOTS))
    assert rows_of(read_upserts(spark, sink, ["batch_id"])) == rows_of(late)
    assert read_upserts(spark, sink, ["batch_id"]).collect()[0].votes_4 == 1


def test_quota_tally_emits_only_on_the_batch_that_meets_the_quota(spark, scratch):
    feed = Feed(spark, f"{scratch}/in", BALLOTS, "ballots")
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    rows = _ballots(CODES)
    emitted = []
    for chunk in (rows[:6], rows[6:13], rows[13:]):
        feed.deliver(chunk)
        _run(start_quota_tally(feed.stream(), sink, ckpt))
        emitted.append(read_appended(spark, sink).count())
    assert emitted == [0, 1, 1]


def _people_rows(batches=3, per=14, seed=0):
    import random

    rnd = random.Random(seed)
    rows = []
    for b in range(batches):
        for s in rnd.sample(range(1, 40), per if b else 8):
            rows.append((b, s, rnd.choice([5, 10, 20, 51, 70, None]), rnd.choice([150, 170, None]),
                         rnd.choice([35.0, 40.0, 60.0, float("nan"), None]), T0))
    rows += rows[:5]
    rnd.shuffle(rows)
    return rows


def test_population_quota_and_summary_match_batch(spark, scratch):
    rows = _people_rows()
    feed = Feed(spark, f"{scratch}/in", PEOPLE, "people")
    quota_sink, summary_sink = f"{scratch}/quota", f"{scratch}/summary"
    for i in range(0, len(rows), 11):
        feed.deliver(rows[i : i + 11])
        _run(start_population_quota(feed.stream(), quota_sink, f"{scratch}/ck1"))
        _run(start_summary(feed.stream(), summary_sink, f"{scratch}/ck2"))
    df = spark.createDataFrame(rows, PEOPLE)
    names = ["n_over_50", "mean_height_10_20", "pct_under_40kg"]
    assert rows_of(read_upserts(spark, quota_sink, ["batch_id"])) == rows_of(people_plan.quota_measures(df, names))
    summary = people_plan.batch_measures(df, ["n_records", *names])
    assert rows_of(read_upserts(spark, summary_sink, ["batch_id"])) == rows_of(summary)


def _grade_rows():
    vals = [(2.0, 4.0), (3.0, 4.0), (6.5, 7.0), (6.0, 8.0), (10.0, 9.0), (0.0, 0.0), (float("nan"), 1.0), (None, 3.0)]
    rows = [(b, s, *vals[(b + s) % len(vals)], T0) for b in range(3) for s in range(1, 9 - 2 * b)]
    return rows + rows[:3]


def test_grade_streams_match_batch(spark, scratch):
    rows = _grade_rows()
    feed = Feed(spark, f"{scratch}/in", GRADES, "grades")
    for i in range(0, len(rows), 7):
        feed.deliver(rows[i : i + 7])
        _run(start_grade_quota(feed.stream(), f"{scratch}/quota", f"{scratch}/ck1"))
        _run(start_band_counts(feed.stream(), f"{scratch}/bands", f"{scratch}/ck2"))
        _run(start_classify(feed.stream(), f"{scratch}/classes", f"{scratch}/ck3"))
    df = spark.createDataFrame(rows, GRADES)
    quota = grade_plan.quota_summary(df, ["n_pass", "n_resit", "n_fail", "class_mean"])
    assert rows_of(read_upserts(spark, f"{scratch}/quota", ["batch_id"])) == rows_of(quota)
    bands = grade_plan.batch_summary(df, ["n_pass", "n_resit", "n_fail"])
    assert rows_of(read_upserts(spark, f"{scratch}/bands", ["batch_id"])) == rows_of(bands)
    classes = spark.read.parquet(f"{scratch}/classes")
    assert classes.count() == len(set((r[0], r[1]) for r in rows))


def test_running_tally_and_rejects_survive_restarts(spark, scratch):
    rows = _ballots(CODES) + _ballots([None, 9, 3, 3], batch=2) + _ballots(CODES[:3])
    feed = Feed(spark, f"{scratch}/in", BALLOTS, "ballots")
    for i in range(0, len(rows), 5):
        feed.deliver(rows[i : i + 5])
        _run(start_election_running(feed.stream(), f"{scratch}/tally", f"{scratch}/ck1"))
        _run(start_reject_invalid(feed.stream(), f"{scratch}/ok", f"{scratch}/rej", f"{scratch}/ck2"))
    df = spark.createDataFrame(rows, BALLOTS)
    full = ballot_plan.tally(df, ballot_plan.FULL_NAMES)
    assert rows_of(read_upserts(spark, f"{scratch}/tally", ["batch_id"])) == rows_of(full)
    rejected = read_appended(spark, f"{scratch}/rej")
    assert sorted((r.batch_id, r.seq) for r in rejected.collect()) == [(1, 2), (1, 5), (1, 6), (2, 1), (2, 2)]
    assert read_appended(spark, f"{scratch}/ok").count() == 14 - 3 + 2


def test_token_intake_stream(spark, scratch):
    # Made-up uploads: one good, one with a malformed token, one repeated, one of unknown layout.
    uploads = [
        (1, "people", "9 130 28.5\n10 140\t39.9", T0),
        (2, " People ", "9 1,30 28.5 50 170 70.0 12", T0),
        (1, "people", "9 130 28.5\n10 140\t39.9", T0),
        (3, "notes", "hello", T0),
    ]
    feed = Feed(spark, f"{scratch}/in", UPLOADS, "uploads")
    for u in uploads:
        feed.deliver([u])
        _run(start_token_intake(feed.stream(), f"{scratch}/good", f"{scratch}/bad", f"{scratch}/unk", f"{scratch}/ck"))
    good = read_appended(spark, f"{scratch}/good")
    expected, _ = upload_plan.intake(spark.createDataFrame(uploads, UPLOADS), "people")
    assert rows_of(good) == rows_of(expected)
    bad = {(r.batch_id, r.record_no): r.reason for r in read_appended(spark, f"{scratch}/bad").collect()}
    assert bad == {(2, 1): "malformed height_cm", (2, 3): "missing height_cm; missing weight_kg"}
    assert [r.batch_id for r in read_appended(spark, f"{scratch}/unk").collect()] == [3]


def test_repeats_are_dropped_and_a_row_three_days_late_counts(spark, scratch):
    day = dt.timedelta(days=1)

    def person(batch, seq, at):
        return (batch, seq, 30 + seq, 170, 60.0, at)

    deliveries = [
        [person(1, s, T0) for s in range(1, 6)] + [person(1, 2, T0)],
        [person(2, 1, T0 + 3 * day), person(2, 2, T0 + 3 * day)],
        # A repeat, and a new record of batch 1 typed three days earlier.
        [person(2, 2, T0 + 3 * day), person(1, 6, T0)],
    ]
    feed = Feed(spark, f"{scratch}/in", PEOPLE, "people")
    for rows in deliveries:
        feed.deliver(rows)
        _run(start_summary(feed.stream(), f"{scratch}/sink", f"{scratch}/ckpt"))
    counts = {r.batch_id: r.n_records for r in read_upserts(spark, f"{scratch}/sink", ["batch_id"]).collect()}
    assert counts == {1: 6, 2: 2}


def test_first_records_change_only_with_smaller_order_values(spark):
    schema = "batch_id long, seq long, weight double"
    nan = float("nan")
    first = changed_firsts(spark.createDataFrame([(1, 5, nan), (1, 5, nan), (1, 7, None), (2, 1, 1.0), (3, 9, 2.0)], schema), None, 2, ["weight"])
    kept = {r.batch_id: [x.seq for x in r.firsts] for r in first.collect()}
    assert kept == {1: [5, 7], 2: [1], 3: [9]}
    # A repeat, a record beyond the quota, one that completes it, one that comes before, and a new group.
    later = spark.createDataFrame([(1, 7, None), (1, 8, 0.0), (2, 3, None), (3, 4, 1.0), (3, 2, nan), (4, 1, 1.0)], schema)
    changed = changed_firsts(later, first, 2, ["weight"])
    assert {r.batch_id: [x.seq for x in r.firsts] for r in changed.collect()} == {2: [1, 3], 3: [2, 4], 4: [1]}


def test_a_replayed_micro_batch_reads_the_first_records_before_it(spark, scratch):
    feed = Feed(spark, f"{scratch}/in", BALLOTS, "ballots")
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    rows = _ballots(CODES)
    for chunk in (rows[:6], rows[6:]):
        feed.deliver(chunk)
        _run(start_quota_tally(feed.stream(), sink, ckpt))
    want = rows_of(read_upserts(spark, sink, ["batch_id"]))
    # As if the job had died in its last micro-batch: the commit is missing, the written tables are there.
    for name in ("1", ".1.crc"):
        os.rename(f"{ckpt}/commits/{name}", f"{scratch}/{name}")
    _run(start_quota_tally(feed.stream(), sink, ckpt))
    assert len(want) == 1
    assert rows_of(read_upserts(spark, sink, ["batch_id"])) == want


def test_readers_leave_out_an_epoch_that_is_still_being_written(spark, scratch):
    for epoch in range(WHOLE_EVERY + 1):
        write_upserts(spark.createDataFrame([(epoch, epoch)], "batch_id long, n long").coalesce(1), scratch, epoch, ["batch_id"])
    os.rename(f"{scratch}/epoch={WHOLE_EVERY}/_SUCCESS", f"{scratch}/mark")
    assert read_upserts(spark, scratch, ["batch_id"]).count() == WHOLE_EVERY
    os.rename(f"{scratch}/mark", f"{scratch}/epoch={WHOLE_EVERY}/_SUCCESS")
    assert read_upserts(spark, scratch, ["batch_id"]).count() == WHOLE_EVERY + 1


def test_an_alert_is_raised_once_and_withdrawn_by_a_receipt_that_was_in_time(spark, scratch):
    minute, receipt = dt.timedelta(minutes=1), "batch_id long, seq long, received_at timestamp_ntz"
    people, log = Feed(spark, f"{scratch}/people", PEOPLE, "people"), Feed(spark, f"{scratch}/log", receipt, "log")

    def alerts():
        _run(start_overdue(people.stream(), log.stream(), "entered_at", f"{scratch}/sink", f"{scratch}/ckpt"))
        return {r.seq: r.due_at for r in read_alerts(spark, f"{scratch}/sink").collect()}

    people.deliver([(1, s, 30, 170, 60.0, T0 + s * minute) for s in (1, 2, 3, 4, 30)])
    log.deliver([(1, 1, T0 + 5 * minute), (1, 2, T0 + 62 * minute)])
    # Record 2 was logged exactly when it was due, which is too late; records 3 to 30 are not due yet.
    assert alerts() == {2: T0 + 62 * minute}
    log.deliver([(7, 7, T0 + 64 * minute)])
    people.deliver([(1, 2, 30, 170, 60.0, T0 + 2 * minute)])  # a repeat raises nothing further
    assert alerts() == {2: T0 + 62 * minute, 3: T0 + 63 * minute, 4: T0 + 64 * minute}
    log.deliver([(1, 3, T0 + 9 * minute), (1, 4, T0 + 90 * minute)])  # the first was in time, but arrives late
    assert alerts() == {2: T0 + 62 * minute, 4: T0 + 64 * minute, 30: T0 + 90 * minute}
    written = spark.read.parquet(f"{scratch}/sink").groupBy("seq").count().collect()
    assert {r.seq: r["count"] for r in written} == {2: 1, 3: 2, 4: 1, 30: 1}


STREAM_JOBS = {
    jobs.stream_classify: grade_plan.classify_students,
    jobs.stream_summary: lambda spark, root: people_plan.people_measures(spark, root).select("batch_id", "n_records", "n_over_50", "mean_height_10_20", "pct_under_40kg"),
    jobs.stream_quota_tally: ballot_plan.election_report,
    jobs.stream_population_quota: people_plan.population_report,
    jobs.stream_grade_quota: grade_plan.grade_report,
    jobs.stream_token_intake: upload_plan.text_people_intake,
    jobs.stream_reject_invalid: ballot_plan.rejected_attempts,
    jobs.stream_election_running: ballot_plan.election_summary_full,
    jobs.stream_band_counts: grade_plan.class_band_counts,
}


@pytest.fixture(scope="module")
def folder_tables(spark, sf0001, tmp_path_factory):
    """The tables as Spark writes them: folders of part files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("people", "grades", "ballots", "token_text"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", STREAM_JOBS, ids=lambda job: job.__name__)
def test_streams_read_tables_in_one_file_and_in_folders(spark, sf0001, folder_tables, job):
    want = rows_of(STREAM_JOBS[job](spark, sf0001))
    assert want
    assert rows_of(job(spark, sf0001)) == want
    assert rows_of(job(spark, folder_tables)) == want


def test_reading_upserts_costs_the_same_after_many_epochs(spark, scratch):
    want = {}
    for epoch in range(2 * WHOLE_EVERY + 3):
        changed = {epoch % 7: epoch, 100 + epoch: epoch}
        want |= changed
        df = spark.createDataFrame(list(changed.items()), "batch_id long, n long").coalesce(1)
        for _ in range(2 if epoch == WHOLE_EVERY else 1):  # a replayed epoch changes nothing
            write_upserts(df, scratch, epoch, ["batch_id"])
    # Epochs before the last whole table are no longer needed.
    spark.createDataFrame([(0, -1)], "batch_id long, n long").write.mode("overwrite").parquet(f"{scratch}/epoch=3")
    now = read_upserts(spark, scratch, ["batch_id"])
    assert {r.batch_id: r.n for r in now.collect()} == want
    assert spark.read.parquet(f"{scratch}/epoch={2 * WHOLE_EVERY}").count() == 7 + 2 * WHOLE_EVERY + 1


def test_a_streamed_table_leaves_out_tables_whose_names_begin_alike(spark, scratch):
    feed = Feed(spark, f"{scratch}/in", BALLOTS, "ballots")
    for _ in range(3):
        feed.deliver(_ballots([feed.n + 1]))
    os.rename(f"{scratch}/in/ballots-0000.parquet", f"{scratch}/in/ballots.parquet")
    os.rename(f"{scratch}/in/ballots-0002.parquet", f"{scratch}/in/ballots_receipts.parquet")
    seen = []
    query = stream_table(spark, f"{scratch}/in", "ballots").writeStream.foreachBatch(lambda mb, _: seen.extend(r.code for r in mb.collect()))
    _run(query.option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start())
    assert sorted(seen) == [1, 2]
