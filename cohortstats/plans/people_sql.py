"""DuckDB statements of what the people jobs return (used as test oracles)."""

from cohortstats.plans._sql import PEOPLE_RECORDS

_W = f"WITH {PEOPLE_RECORDS} "
_FIRST10 = (
    f"WITH {PEOPLE_RECORDS}, t AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY seq) AS rn "
    "FROM p QUALIFY rn <= 10) "
)

PEOPLE_CLEAN_SQL = _W + "SELECT batch_id, seq, age, height_cm, weight_kg, entered_at FROM p"
FILTER_ABOVE_SQL = PEOPLE_CLEAN_SQL + " WHERE age > 50"
FILTER_BELOW_SQL = PEOPLE_CLEAN_SQL + " WHERE weight_kg < 40"
FILTER_BETWEEN_SQL = PEOPLE_CLEAN_SQL + " WHERE age BETWEEN 10 AND 20"

COUNT_OVER_50_SQL = _W + (
    "SELECT batch_id, CAST(count(*) FILTER (WHERE age > 50) AS BIGINT) AS n_over_50 FROM p GROUP BY batch_id"
)
SUM_HEIGHT_OVER_50_SQL = _W + (
    "SELECT batch_id, CAST(coalesce(sum(height_cm) FILTER (WHERE age > 50), 0) AS BIGINT) AS sum_height_over_50 "
    "FROM p GROUP BY batch_id"
)
MEAN_HEIGHT_OVER_50_SQL = _W + (
    "SELECT batch_id, avg(height_cm) FILTER (WHERE age > 50) AS mean_height_over_50 FROM p GROUP BY batch_id"
)
MEAN_HEIGHT_10_20_SQL = _W + (
    "SELECT batch_id, coalesce(avg(height_cm) FILTER (WHERE age BETWEEN 10 AND 20), CAST(0 AS DOUBLE)) "
    "AS mean_height_10_20 FROM p GROUP BY batch_id"
)
PERCENT_UNDER_40KG_SQL = _W + (
    "SELECT batch_id, CAST(count(*) FILTER (WHERE weight_kg < 40) AS DOUBLE) / count(*) * 100 AS pct_under_40kg "
    "FROM p GROUP BY batch_id"
)
PEOPLE_MEASURES_SQL = _W + (
    "SELECT batch_id, CAST(count(*) AS BIGINT) AS n_records, "
    "CAST(count(*) FILTER (WHERE age > 50) AS BIGINT) AS n_over_50, "
    "avg(height_cm) FILTER (WHERE age > 50) AS mean_height_over_50, "
    "coalesce(avg(height_cm) FILTER (WHERE age BETWEEN 10 AND 20), CAST(0 AS DOUBLE)) AS mean_height_10_20, "
    "CAST(count(*) FILTER (WHERE weight_kg < 40) AS DOUBLE) / count(*) * 100 AS pct_under_40kg "
    "FROM p GROUP BY batch_id"
)
RUNNING_MEASURES_SQL = _W + (
    "SELECT batch_id, CAST(count(*) AS BIGINT) AS n_records, "
    "CAST(count(*) FILTER (WHERE age > 50) AS BIGINT) AS n_over_50, "
    "coalesce(avg(height_cm) FILTER (WHERE age BETWEEN 10 AND 20), CAST(0 AS DOUBLE)) AS mean_height_10_20, "
    "CAST(count(*) FILTER (WHERE weight_kg < 40) AS DOUBLE) / count(*) * 100 AS pct_under_40kg "
    "FROM p GROUP BY batch_id"
)
POPULATION_OVERALL_SQL = _W + (
    "SELECT CAST(count(*) AS BIGINT) AS n_records, "
    "CAST(count(*) FILTER (WHERE age > 50) AS BIGINT) AS n_over_50, "
    "coalesce(avg(height_cm) FILTER (WHERE age BETWEEN 10 AND 20), CAST(0 AS DOUBLE)) AS mean_height_10_20, "
    "CAST(count(*) FILTER (WHERE weight_kg < 40) AS DOUBLE) / count(*) * 100 AS pct_under_40kg FROM p"
)
RECORD_ORDINAL_SQL = _W + (
    "SELECT batch_id, seq, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY seq) AS BIGINT) AS ordinal FROM p"
)
GLOBAL_RECORD_ORDINAL_SQL = _W + (
    "SELECT batch_id, seq, CAST(row_number() OVER (ORDER BY batch_id, seq) AS BIGINT) AS ordinal FROM p"
)
FIRST_RECORDS_SQL = _FIRST10 + (
    "SELECT batch_id, seq, CAST(rn AS BIGINT) AS ordinal, age, height_cm, weight_kg FROM t"
)
COHORT_REPORT_SQL = _FIRST10 + (
    "SELECT batch_id, CAST(count(*) FILTER (WHERE age > 50) AS BIGINT) AS n_over_50, "
    "avg(height_cm) FILTER (WHERE age > 50) AS mean_height_over_50 FROM t GROUP BY batch_id HAVING count(*) = 10"
)
POPULATION_REPORT_SQL = _FIRST10 + (
    "SELECT batch_id, CAST(count(*) FILTER (WHERE age > 50) AS BIGINT) AS n_over_50, "
    "coalesce(avg(height_cm) FILTER (WHERE age BETWEEN 10 AND 20), CAST(0 AS DOUBLE)) AS mean_height_10_20, "
    "CAST(count(*) FILTER (WHERE weight_kg < 40) AS DOUBLE) / 10 * 100 AS pct_under_40kg "
    "FROM t GROUP BY batch_id HAVING count(*) = 10"
)
