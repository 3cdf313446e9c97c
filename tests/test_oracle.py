"""Every job against its DuckDB statement over the sf0.01 tables: same column
names, same types class, same rows (doubles to 9 places)."""

from __future__ import annotations

import duckdb
import pytest

from cohortstats.plans import arrivals, arrivals_sql, audits, audits_sql, ballots, ballots_sql, bounds, bounds_sql, grades, grades_sql
from cohortstats.plans import history, history_sql, numbering, numbering_sql, retyped, retyped_sql, sittings, sittings_sql
from cohortstats.plans import people, people_sql, rankings, rankings_sql, reports, reports_sql, uploads, uploads_sql
from cohortstats.streaming import jobs as streams
from helpers import norm

TABLES = ["people", "grades", "ballots", "bounds", "token_text", "people_receipts", "grades_receipts", "ballots_receipts"]

CASES = [
    (people.count_over_50, people_sql.COUNT_OVER_50_SQL),
    (people.sum_height_over_50, people_sql.SUM_HEIGHT_OVER_50_SQL),
    (people.mean_height_over_50, people_sql.MEAN_HEIGHT_OVER_50_SQL),
    (people.mean_height_10_20, people_sql.MEAN_HEIGHT_10_20_SQL),
    (people.percent_under_40kg, people_sql.PERCENT_UNDER_40KG_SQL),
    (people.filter_above, people_sql.FILTER_ABOVE_SQL),
    (people.filter_below, people_sql.FILTER_BELOW_SQL),
    (people.filter_between, people_sql.FILTER_BETWEEN_SQL),
    (people.record_ordinal, people_sql.RECORD_ORDINAL_SQL),
    (people.global_record_ordinal, people_sql.GLOBAL_RECORD_ORDINAL_SQL),
    (people.first_records, people_sql.FIRST_RECORDS_SQL),
    (people.people_measures, people_sql.PEOPLE_MEASURES_SQL),
    (people.population_overall, people_sql.POPULATION_OVERALL_SQL),
    (people.people_clean, people_sql.PEOPLE_CLEAN_SQL),
    (people.cohort_report, people_sql.COHORT_REPORT_SQL),
    (people.population_report, people_sql.POPULATION_REPORT_SQL),
    (grades.class_means, grades_sql.CLASS_MEANS_SQL),
    (grades.class_band_counts, grades_sql.CLASS_BAND_COUNTS_SQL),
    (grades.classify_students, grades_sql.CLASSIFY_STUDENTS_SQL),
    (grades.grade_summary_full, grades_sql.GRADE_SUMMARY_FULL_SQL),
    (grades.grade_overall, grades_sql.GRADE_OVERALL_SQL),
    (grades.grades_clean, grades_sql.GRADES_CLEAN_SQL),
    (grades.mean_labels, grades_sql.MEAN_LABELS_SQL),
    (grades.student_means, grades_sql.STUDENT_MEANS_SQL),
    (grades.grade_report, grades_sql.GRADE_REPORT_SQL),
    (grades.grade_detail_lines, grades_sql.GRADE_DETAIL_LINES_SQL),
    (ballots.code_counts, ballots_sql.CODE_COUNTS_SQL),
    (ballots.null_blank_shares, ballots_sql.NULL_BLANK_SHARES_SQL),
    (ballots.codes_in_order, ballots_sql.CODES_IN_ORDER_SQL),
    (ballots.total_votes, ballots_sql.TOTAL_VOTES_SQL),
    (ballots.decode_codes, ballots_sql.DECODE_CODES_SQL),
    (ballots.rejected_attempts, ballots_sql.REJECTED_ATTEMPTS_SQL),
    (ballots.voter_numbers, ballots_sql.VOTER_NUMBERS_SQL),
    (ballots.first_valid_ballots, ballots_sql.FIRST_VALID_BALLOTS_SQL),
    (ballots.election_summary_full, ballots_sql.ELECTION_SUMMARY_FULL_SQL),
    (ballots.election_overall, ballots_sql.ELECTION_OVERALL_SQL),
    (ballots.election_quota_status, ballots_sql.ELECTION_QUOTA_STATUS_SQL),
    (ballots.unread_ballots, ballots_sql.UNREAD_BALLOTS_SQL),
    (ballots.ballots_clean, ballots_sql.BALLOTS_CLEAN_SQL),
    (ballots.election_report, ballots_sql.ELECTION_REPORT_SQL),
    (ballots.election_rejects, ballots_sql.ELECTION_REJECTS_SQL),
    (bounds.countdown_rows, bounds_sql.COUNTDOWN_ROWS_SQL),
    (bounds.ascending_rows, bounds_sql.ASCENDING_ROWS_SQL),
    (bounds.series_rows, bounds_sql.SERIES_ROWS_SQL),
    (bounds.bound_squares, bounds_sql.BOUND_SQUARES_SQL),
    (bounds.countdown_report, bounds_sql.COUNTDOWN_REPORT_SQL),
    (bounds.squares_report, bounds_sql.SQUARES_REPORT_SQL),
    (bounds.sequence_report, bounds_sql.SEQUENCE_REPORT_SQL),
    (reports.incomplete_batches, reports_sql.INCOMPLETE_BATCHES_SQL),
    (reports.cohort_report_lines, reports_sql.COHORT_REPORT_LINES_SQL),
    (reports.grade_report_lines, reports_sql.GRADE_REPORT_LINES_SQL),
    (reports.election_report_lines, reports_sql.ELECTION_REPORT_LINES_SQL),
    (reports.population_report_lines, reports_sql.POPULATION_REPORT_LINES_SQL),
    (reports.all_report_lines, reports_sql.ALL_REPORT_LINES_SQL),
    (uploads.cohort_text_records, uploads_sql.COHORT_TEXT_RECORDS_SQL),
    (uploads.text_people_intake, uploads_sql.TEXT_PEOPLE_INTAKE_SQL),
    (uploads.text_grades_intake, uploads_sql.TEXT_GRADES_INTAKE_SQL),
    (uploads.text_ballots_intake, uploads_sql.TEXT_BALLOTS_INTAKE_SQL),
    (uploads.text_population_report, uploads_sql.TEXT_POPULATION_REPORT_SQL),
    (uploads.text_election_report, uploads_sql.TEXT_ELECTION_REPORT_SQL),
    (audits.repeat_deliveries, audits_sql.REPEAT_DELIVERIES_SQL),
    (audits.batch_sizes, audits_sql.BATCH_SIZES_SQL),
    (audits.measure_outliers, audits_sql.MEASURE_OUTLIERS_SQL),
    (audits.upload_quality, audits_sql.UPLOAD_QUALITY_SQL),
    (arrivals.late_arrivals, arrivals_sql.LATE_ARRIVALS_SQL),
    (arrivals.intake_reconciliation, arrivals_sql.INTAKE_RECONCILIATION_SQL),
    (arrivals.late_corrections, arrivals_sql.LATE_CORRECTIONS_SQL),
    (arrivals.election_night, arrivals_sql.ELECTION_NIGHT_SQL),
    (rankings.class_ranking, rankings_sql.CLASS_RANKING_SQL),
    (rankings.election_standings, rankings_sql.ELECTION_STANDINGS_SQL),
    (rankings.growth_chart, rankings_sql.GROWTH_CHART_SQL),
    (uploads.upload_report_lines, uploads_sql.UPLOAD_REPORT_LINES_SQL),
    (uploads.upload_repairs, uploads_sql.UPLOAD_REPAIRS_SQL),
    (rankings.recount_candidates, rankings_sql.RECOUNT_CANDIDATES_SQL),
    (rankings.growth_screening, rankings_sql.GROWTH_SCREENING_SQL),
    (numbering.missing_numbers, numbering_sql.MISSING_NUMBERS_SQL),
    (sittings.terminals_needed, sittings_sql.TERMINALS_NEEDED_SQL),
    (retyped.retyped_batches, retyped_sql.RETYPED_BATCHES_SQL),
    (history.election_history, history_sql.ELECTION_HISTORY_SQL),
    (history.nightly_reports, history_sql.NIGHTLY_REPORTS_SQL),
    (streams.stream_overdue_records, arrivals_sql.OVERDUE_RECORDS_SQL),
]

# Spark type names and the DuckDB types that stand for them.
SAME_TYPE = {
    "bigint": {"BIGINT"},
    "int": {"INTEGER"},
    "double": {"DOUBLE"},
    "string": {"VARCHAR"},
    "boolean": {"BOOLEAN"},
    "timestamp_ntz": {"TIMESTAMP"},
    "date": {"DATE"},
}


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


def _rows(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, duck, sf001, job, sql):
    df = job(spark, sf001)
    rel = duck.sql(sql)
    assert df.columns == rel.columns
    for (_, spark_type), duck_type in zip(df.dtypes, rel.types):
        assert str(duck_type) in SAME_TYPE[spark_type], (spark_type, duck_type)
    got, want = _rows(df.collect()), _rows(rel.fetchall())
    assert len(got) == len(want)
    assert got == want
