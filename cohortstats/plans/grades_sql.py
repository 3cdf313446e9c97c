"""DuckDB statements of what the grades jobs return (used as test oracles)."""

from cohortstats.plans._sql import GRADE_BAND, GRADE_RECORDS

_W = f"WITH {GRADE_RECORDS} "
_SUMMARY = (
    "CAST(count(*) FILTER (WHERE mean >= 7 OR isnan(mean)) AS BIGINT) AS n_pass, "
    "CAST(count(*) FILTER (WHERE mean > 3 AND mean < 7) AS BIGINT) AS n_resit, "
    "CAST(count(*) FILTER (WHERE mean <= 3) AS BIGINT) AS n_fail, "
    "CASE WHEN bool_or(isnan(mean)) THEN CAST('NaN' AS DOUBLE) ELSE avg(mean) END AS class_mean"
)
_FIRST6 = (
    f"WITH {GRADE_RECORDS}, t AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY seq) AS rn "
    "FROM g QUALIFY rn <= 6) "
)
_MEAN_TEXT = (
    "CASE WHEN isnan(mean) THEN 'NaN' WHEN mean = floor(mean) AND abs(mean) < 1e15 "
    "THEN CAST(CAST(mean AS BIGINT) AS VARCHAR) || '.0' ELSE CAST(mean AS VARCHAR) END"
)

GRADES_CLEAN_SQL = _W + "SELECT batch_id, seq, grade1, grade2, entered_at FROM g"
STUDENT_MEANS_SQL = _W + "SELECT batch_id, seq, mean FROM g"
CLASSIFY_STUDENTS_SQL = _W + f"SELECT batch_id, seq, mean, {GRADE_BAND} AS band FROM g"
MEAN_LABELS_SQL = _W + f"SELECT batch_id, seq, 'Média: ' || ({_MEAN_TEXT}) AS label FROM g"
CLASS_MEANS_SQL = _W + (
    "SELECT batch_id, CASE WHEN bool_or(isnan(mean)) THEN CAST('NaN' AS DOUBLE) ELSE avg(mean) END AS class_mean "
    "FROM g GROUP BY batch_id"
)
CLASS_BAND_COUNTS_SQL = _W + (
    "SELECT batch_id, CAST(count(*) FILTER (WHERE mean >= 7 OR isnan(mean)) AS BIGINT) AS n_pass, "
    "CAST(count(*) FILTER (WHERE mean > 3 AND mean < 7) AS BIGINT) AS n_resit, "
    "CAST(count(*) FILTER (WHERE mean <= 3) AS BIGINT) AS n_fail FROM g GROUP BY batch_id"
)
GRADE_SUMMARY_FULL_SQL = _W + (
    f"SELECT batch_id, CAST(count(*) AS BIGINT) AS n_records, {_SUMMARY} FROM g GROUP BY batch_id"
)
GRADE_OVERALL_SQL = _W + f"SELECT CAST(count(*) AS BIGINT) AS n_records, {_SUMMARY} FROM g"
GRADE_REPORT_SQL = _FIRST6 + f"SELECT batch_id, {_SUMMARY} FROM t GROUP BY batch_id HAVING count(*) = 6"
GRADE_DETAIL_LINES_SQL = _FIRST6 + (
    f"SELECT batch_id, seq, CAST(rn AS BIGINT) AS student_no, mean, {GRADE_BAND} AS band, "
    f"'Média: ' || ({_MEAN_TEXT}) AS mean_line FROM t"
)
