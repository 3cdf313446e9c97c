"""DuckDB statements of what the arrival jobs return (used as test oracles)."""

from cohortstats.plans.reports_sql import ALL_REPORT_LINES_SQL

_TYPED_AT = {"people": "entered_at", "grades": "entered_at", "ballots": "cast_at"}


def _received(table: str) -> str:
    return f"(SELECT batch_id, seq, min(received_at) AS received_at FROM {table}_receipts GROUP BY ALL)"


def _delays(table: str) -> str:
    """Stored records with the microseconds from typing to receipt."""
    return (
        f"SELECT batch_id, seq, received_at, epoch_us(received_at) - epoch_us(typed_at) AS delay "
        f"FROM (SELECT DISTINCT batch_id, seq, {_TYPED_AT[table]} AS typed_at FROM {table}) "
        f"LEFT JOIN {_received(table)} USING (batch_id, seq)"
    )


_HOUR = 3_600_000_000

LATE_ARRIVALS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, batch_id, CAST(count(*) AS BIGINT) AS n_records, "
    f"CAST(count(*) FILTER (WHERE delay >= {_HOUR}) AS BIGINT) AS n_late, "
    f"CAST(max(delay) // 1000000 AS BIGINT) AS max_delay_s, "
    f"max(received_at) FILTER (WHERE delay >= {_HOUR}) AS last_received_at "
    f"FROM ({_delays(t)}) GROUP BY batch_id HAVING count(*) FILTER (WHERE delay >= {_HOUR}) > 0"
    for t in _TYPED_AT
)

INTAKE_RECONCILIATION_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, batch_id, CAST(count(s) AS BIGINT) AS n_stored, "
    "CAST(count(*) FILTER (WHERE s IS NULL) AS BIGINT) AS n_lost, "
    "CAST(count(*) FILTER (WHERE l IS NULL) AS BIGINT) AS n_unlogged "
    f"FROM (SELECT DISTINCT batch_id, seq, 1 AS s FROM {t}) "
    f"FULL JOIN (SELECT DISTINCT batch_id, seq, 1 AS l FROM {t}_receipts) USING (batch_id, seq) "
    "GROUP BY batch_id HAVING count(s) < count(*) OR count(l) < count(*)"
    for t in _TYPED_AT
)

# The tables as a report published on time would have seen them, under the tables' own names.
_ON_TIME = ", ".join(
    f"{t} AS (SELECT * FROM main.{t} ANTI JOIN (SELECT batch_id, seq FROM late_{t}) USING (batch_id, seq))" for t in _TYPED_AT
)
_LATE = ", ".join(f"late_{t} AS MATERIALIZED (SELECT * FROM ({_delays(t)}) WHERE delay >= {_HOUR})" for t in _TYPED_AT)
LATE_CORRECTIONS_SQL = (
    f"WITH {_LATE}, final AS MATERIALIZED ({ALL_REPORT_LINES_SQL}), "
    f"on_time AS MATERIALIZED (WITH {_ON_TIME} {ALL_REPORT_LINES_SQL}) "
    "SELECT program, batch_id, line_no, on_time.line AS line_on_time, final.line AS line_final "
    "FROM final LEFT JOIN on_time USING (program, batch_id, line_no) WHERE on_time.line IS DISTINCT FROM final.line"
)

_VOTES = {"votes_1": 1, "votes_2": 2, "votes_3": 3, "votes_4": 4, "votes_null": 5, "votes_blank": 6}
ELECTION_NIGHT_SQL = (
    "WITH f AS (SELECT * FROM (SELECT DISTINCT * FROM ballots WHERE code BETWEEN 1 AND 6) "
    "QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY seq) <= 10), "
    f"t AS (SELECT *, coalesce(received_at, cast_at) AS done_at FROM f LEFT JOIN {_received('ballots')} USING (batch_id, seq)), "
    "b AS (SELECT date_trunc('hour', max(done_at)) AS hour, "
    + ", ".join(f"count(*) FILTER (WHERE code = {c}) AS {n}" for n, c in _VOTES.items())
    + " FROM t GROUP BY batch_id HAVING count(*) = 10), "
    "h AS (SELECT hour, count(*) AS n_new, " + ", ".join(f"sum({n}) AS {n}" for n in _VOTES) + " FROM b GROUP BY hour) "
    "SELECT hour, CAST(n_new AS BIGINT) AS n_new, CAST(sum(n_new) OVER w AS BIGINT) AS n_reported, "
    "CAST(sum(n_new) OVER w AS DOUBLE) / (SELECT count(DISTINCT batch_id) FROM ballots) * 100 AS pct_reported, "
    + ", ".join(f"CAST(sum({n}) OVER w AS BIGINT) AS {n}" for n in _VOTES)
    + " FROM h WINDOW w AS (ORDER BY hour)"
)

OVERDUE_RECORDS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, batch_id, seq, typed_at, typed_at + INTERVAL 1 HOUR AS due_at "
    f"FROM (SELECT DISTINCT batch_id, seq, {typed} AS typed_at FROM {t}) LEFT JOIN {_received(t)} USING (batch_id, seq) "
    f"WHERE typed_at + INTERVAL 1 HOUR <= (SELECT max(received_at) FROM {t}_receipts) AND coalesce(received_at >= typed_at + INTERVAL 1 HOUR, true)"
    for t, typed in _TYPED_AT.items()
)
