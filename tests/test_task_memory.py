"""Tasks find repeated records in rows that are sorted anyway, not in hash tables of all their rows."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import BALLOTS, GRADES, PEOPLE

from cohortstats import session
from cohortstats.operators import quota
from cohortstats.plans import arrivals, ballots, history, numbering, people, rankings, reports

# Queries and the hash aggregates by record that their plans keep: two for the
# totals of batches cut into blocks, and two for each delivery log.
QUERIES = [
    (history.nightly_reports, 0),
    (reports.all_report_lines, 0),
    (arrivals.late_corrections, 6),
    (ballots.unread_ballots, 2),
    (ballots.first_valid_ballots, 0),
    (ballots.election_rejects, 2),
    (ballots.voter_numbers, 2),
    (ballots.election_quota_status, 2),
    (arrivals.election_night, 0),
    (ballots.election_report, 0),
    (reports.election_report_lines, 0),
    (rankings.election_standings, 0),
    (rankings.recount_candidates, 0),
]


@pytest.mark.parametrize("query, kept", QUERIES)
def test_repeats_are_found_by_sorting(spark, sf0001, query, kept):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"HashAggregate\(keys=\[[^\]]*\bseq#", plan)) == kept


def test_stored_numbers_without_a_gap_are_one_row_when_gaps_are_matched(spark):
    stored = spark.createDataFrame([(1, i) for i in [*range(1, 1001), *range(1004, 2001)]], "batch_id long, seq long")
    logged = spark.createDataFrame([(1, 1002), (1, 1002), (1, 1003), (1, 2001)], "batch_id long, seq long")
    runs = numbering.missing_runs(stored, logged)
    assert [tuple(r) for r in runs.collect()] == [(1, 1001, 1003, 3, 2)]
    plan = runs._jdf.queryExecution().optimizedPlan().toString()
    # The rows are joined into runs below the point where each becomes the ends of two gaps.
    assert re.search(r"Generate inline.*Aggregate \[batch_id#\d+L, _stored#\d+, ", plan, re.S)


def test_both_editions_of_corrected_lines_have_a_stage_for_each_quota(spark, sf0001):
    plan = arrivals.late_corrections(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RebalancePartitions") == 6


def test_each_quota_of_the_report_lines_has_a_stage_of_its_own(spark, sf0001):
    plan = reports.all_report_lines(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    _, *branches = re.split(r"(?m)^(?=[+:]- )", plan[plan.index("Union") :])
    assert len(branches) == 3
    # Rows are dealt out between the printing of a summary and the quota that it comes from.
    assert all(re.search(r"RebalancePartitions.*Aggregate.*Window", b, re.S) for b in branches)


@pytest.fixture()
def many_batches(spark, scratch, monkeypatch):
    """4,000 ballots and people in 200 batches, where a task is to hold about 100 rows."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    keys = [(b, s) for b in range(200) for s in range(1, 21)]
    spark.createDataFrame([(b, s, s % 8, None) for b, s in keys], BALLOTS).write.parquet(f"{scratch}/ballots.parquet")
    spark.createDataFrame([(b, s, 30, 170, 70.0, None) for b, s in keys], PEOPLE).write.parquet(f"{scratch}/people.parquet")
    return scratch


@pytest.mark.parametrize("query", [ballots.voter_numbers, ballots.election_rejects, ballots.election_quota_status, ballots.unread_ballots, people.record_ordinal])
def test_a_larger_table_is_numbered_in_more_tasks(spark, many_batches, query):
    plan = query(spark, many_batches)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(batch_id#\d+L, _block#\d+L, 40\), REPARTITION_BY_NUM", plan)


def test_no_task_numbers_much_more_than_its_share(spark, many_batches):
    rows = ballots.voter_numbers(spark, many_batches).groupBy(F.spark_partition_id()).count()
    assert max(r["count"] for r in rows.collect()) <= 400


@pytest.mark.parametrize("query", [ballots.election_report, reports.election_report_lines, rankings.election_standings, rankings.recount_candidates, people.first_records, people.cohort_report, people.population_report])
def test_a_larger_table_fills_its_quotas_in_more_tasks(spark, many_batches, query):
    plan = query(spark, many_batches)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(batch_id#\d+L, 40\), REPARTITION_BY_NUM", plan)


def test_a_quota_across_blocks_takes_the_smallest_of_the_whole_group(spark, monkeypatch):
    monkeypatch.setattr(quota, "ROWS_PER_TASK", 4)
    # Every third number is missing, and every record was delivered twice.
    keys = [(b, s) for b in (1, 2) for s in range(1, 40 * b) if s % 3] * 2
    rows = quota.first_n(spark.createDataFrame(keys, "batch_id long, seq long"), 7, tasks=5)
    expected = [(b, s, i) for b in (1, 2) for i, s in enumerate((1, 2, 4, 5, 7, 8, 10), 1)]
    assert sorted(tuple(r) for r in rows.collect()) == expected


def test_late_corrections_join_lines_in_more_tasks_for_larger_tables(spark, many_batches):
    at = datetime(2026, 3, 5, 9)
    keys = [(b, s) for b in range(200) for s in range(1, 21)]
    spark.createDataFrame([(b, s, 5.0, 6.0, at) for b, s in keys], GRADES).write.parquet(f"{many_batches}/grades.parquet")
    for source in arrivals.TYPED_AT:
        spark.createDataFrame([(*k, at) for k in keys], "batch_id long, seq long, received_at timestamp_ntz").write.parquet(f"{many_batches}/{source}_receipts.parquet")
    plan = arrivals.late_corrections(spark, many_batches)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(program#\d+, batch_id#\d+L, line_no#\d+, 40\), REPARTITION_BY_NUM", plan)) == 2
    # Records and their logs meet by record in as many tasks: two shuffles for each table.
    assert len(re.findall(r"hashpartitioning\(batch_id#\d+L, seq#\d+L, 40\), REPARTITION_BY_NUM", plan)) == 6
