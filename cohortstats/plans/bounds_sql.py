"""DuckDB statements of what the series jobs return (used as test oracles)."""

SERIES_ROWS_SQL = (
    "SELECT id, n, CAST(k AS BIGINT) AS k FROM bounds, range(1, CAST(n AS BIGINT) + 1) r(k) WHERE n >= 1"
)
COUNTDOWN_ROWS_SQL = (
    "SELECT id, n, CAST(k AS BIGINT) AS k, CAST(n - k + 1 AS BIGINT) AS pos "
    "FROM bounds, range(1, CAST(n AS BIGINT) + 1) r(k) WHERE n >= 1"
)
ASCENDING_ROWS_SQL = (
    "SELECT id, n, CAST(k AS BIGINT) AS k FROM bounds, range(15, CAST(n AS BIGINT) + 1) r(k) WHERE n >= 15"
)
BOUND_SQUARES_SQL = "SELECT id, n, CAST(n AS BIGINT) * CAST(n AS BIGINT) AS n_squared FROM bounds"
SQUARES_REPORT_SQL = (
    "SELECT id, n, CAST(k AS BIGINT) AS k, CAST(k * k AS BIGINT) AS square, "
    "'O quadrado de ' || k || ' é ' || (k * k) AS sentence "
    "FROM bounds, range(15, CAST(n AS BIGINT) + 1) r(k) WHERE n >= 15"
)
COUNTDOWN_REPORT_SQL = (
    "SELECT id, n, CASE WHEN n >= 1 THEN array_to_string(range(CAST(n AS BIGINT), 0, -1), ', ') ELSE '' END AS line "
    "FROM bounds"
)
SEQUENCE_REPORT_SQL = (
    "SELECT id, n, 'Sequência: ' || CASE WHEN n >= 1 THEN array_to_string(range(1, CAST(n AS BIGINT) + 1), ' ') "
    "ELSE '' END AS line FROM bounds"
)
