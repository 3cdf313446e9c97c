"""Every job that writes: what lands on disk agrees with the query, and a rerun adds nothing twice."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from cohortstats.plans import arrivals, ballots, grades, people, reports, uploads
from cohortstats.sources import append_new_records
from cohortstats.sources.sinks import read_lines
from helpers import rows_of


@pytest.mark.parametrize("publish, clean", [(people.publish_people_clean, people.people_clean), (grades.publish_grades_clean, grades.grades_clean)])
def test_clean_loads_can_run_again(spark, sf0001, scratch, publish, clean):
    early = clean(spark, sf0001).where("seq % 3 = 0")
    append_new_records(early, f"{scratch}/clean")
    for _ in range(2):
        publish(spark, sf0001, f"{scratch}/clean")
    assert rows_of(spark.read.parquet(f"{scratch}/clean")) == rows_of(clean(spark, sf0001))


def test_a_table_that_cannot_be_read_is_not_appended_to(spark, sf0001, scratch):
    spark.range(3).write.parquet(f"{scratch}/other")
    with pytest.raises(AnalysisException):
        people.publish_people_clean(spark, sf0001, f"{scratch}/other")
    assert spark.read.parquet(f"{scratch}/other").count() == 3


def test_ballots_split_into_accepted_and_rejected(spark, sf0001, scratch):
    ballots.publish_rejects(spark, sf0001, f"{scratch}/yes", f"{scratch}/no")
    assert rows_of(spark.read.parquet(f"{scratch}/yes")) == rows_of(ballots.accepted_attempts(spark, sf0001))
    assert rows_of(spark.read.parquet(f"{scratch}/no")) == rows_of(ballots.rejected_attempts(spark, sf0001))
    ballots.publish_ballots_clean(spark, sf0001, f"{scratch}/valid", f"{scratch}/invalid")
    both = spark.read.parquet(f"{scratch}/valid").union(spark.read.parquet(f"{scratch}/invalid"))
    assert rows_of(both) == rows_of(ballots.ballots_clean(spark, sf0001))


def test_report_lines_read_back_in_order(spark, sf0001, scratch):
    reports.publish_report_lines(spark, sf0001, scratch)
    lines = read_lines(spark, f"{scratch}/lines").select("program", "batch_id", "line_no", "line")
    assert rows_of(lines) == rows_of(reports.all_report_lines(spark, sf0001))
    assert rows_of(spark.read.parquet(f"{scratch}/incomplete_batches")) == rows_of(reports.incomplete_batches(spark, sf0001))
    reports.publish_program_lines(reports.grade_report_lines(spark, sf0001), f"{scratch}/grades")
    assert rows_of(read_lines(spark, f"{scratch}/grades")) == rows_of(reports.grade_report_lines(spark, sf0001))


def test_upload_lines_read_back(spark, sf001, scratch):
    uploads.publish_upload_lines(spark, sf001, scratch)
    lines = read_lines(spark, scratch).select("batch_id", "program", "line_no", "line")
    assert rows_of(lines) == rows_of(uploads.upload_report_lines(spark, sf001))


def test_intake_keeps_every_record_somewhere(spark, sf001, scratch):
    uploads.publish_intake(spark, sf001, "people", f"{scratch}/good", f"{scratch}/bad")
    good, bad = (spark.read.parquet(f"{scratch}/{p}") for p in ("good", "bad"))
    assert rows_of(good) == rows_of(uploads.text_people_intake(spark, sf001))
    assert bad.where("reason IS NULL").count() == 0
    uploads.publish_ballot_intake(spark, sf001, f"{scratch}/attempts", f"{scratch}/tokens")
    attempts = spark.read.parquet(f"{scratch}/attempts")
    assert spark.read.parquet(f"{scratch}/tokens").count() == attempts.where("NOT well_formed").count()
    uploads.publish_unknown_uploads(spark, sf001, f"{scratch}/unknown")
    kinds = {r.kind for r in spark.read.parquet(f"{scratch}/unknown").collect()}
    assert not {k.strip().lower() for k in kinds if k} & {"people", "cohort", "grades", "ballots"}


def test_gaps_are_listed_record_by_record(spark, sf001, scratch):
    arrivals.publish_intake_gaps(spark, sf001, f"{scratch}/gaps")
    listed = spark.read.parquet(f"{scratch}/gaps").groupBy("source", "batch_id").pivot("problem", ["lost", "unlogged"]).count().fillna(0)
    assert rows_of(listed) == rows_of(arrivals.intake_reconciliation(spark, sf001).drop("n_stored"))


def test_people_are_read_once_for_both_programs(spark, sf0001):
    plan = reports.all_report_lines(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 3
    plan = reports.incomplete_batches(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 3
