"""Shared DuckDB fragments: one row per record key, as the jobs define records."""

PEOPLE_RECORDS = (
    "p AS (SELECT * FROM people "
    "QUALIFY row_number() OVER (PARTITION BY batch_id, seq ORDER BY entered_at) = 1)"
)
GRADE_RECORDS = (
    "g AS (SELECT *, (grade1 + grade2) / 2 AS mean FROM grades "
    "QUALIFY row_number() OVER (PARTITION BY batch_id, seq ORDER BY entered_at) = 1)"
)
BALLOT_RECORDS = (
    "b AS (SELECT *, coalesce(code BETWEEN 1 AND 6, false) AS valid FROM ballots "
    "QUALIFY row_number() OVER (PARTITION BY batch_id, seq ORDER BY cast_at) = 1)"
)
GRADE_BAND = (
    "CASE WHEN mean <= 3 THEN 'REPROVADO' WHEN mean < 7 THEN 'EXAME' "
    "WHEN mean IS NOT NULL THEN 'APROVADO' END"
)
