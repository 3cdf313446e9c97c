"""DuckDB statements of what the history jobs return (used as test oracles)."""

from cohortstats.plans.arrivals_sql import _TYPED_AT as TYPED_AT
from cohortstats.plans.arrivals_sql import _received
from cohortstats.plans.reports_sql import ALL_REPORT_LINES_SQL

_TALLIES = {"votes_1": 1, "votes_2": 2, "votes_3": 3, "votes_4": 4, "votes_null": 5, "votes_blank": 6}


def _known(table: str) -> str:
    """Distinct records with the moment they were received."""
    return (
        f"(SELECT r.*, coalesce(received_at, {TYPED_AT[table]}) AS known_at FROM (SELECT DISTINCT * FROM main.{table}) r "
        f"LEFT JOIN {_received(table)} USING (batch_id, seq))"
    )


# The tallies are made anew for every moment at which a batch received something.
ELECTION_HISTORY_SQL = (
    f"WITH v AS MATERIALIZED (SELECT * FROM {_known('ballots')} WHERE code BETWEEN 1 AND 6), "
    "m AS (SELECT DISTINCT batch_id, known_at AS valid_from FROM v), "
    "f AS (SELECT m.batch_id, valid_from, code FROM m JOIN v ON v.batch_id = m.batch_id AND known_at <= valid_from "
    "QUALIFY row_number() OVER (PARTITION BY m.batch_id, valid_from ORDER BY seq) <= 10), "
    "t AS (SELECT batch_id, valid_from, " + ", ".join(f"CAST(count(*) FILTER (WHERE code = {c}) AS BIGINT) AS {n}" for n, c in _TALLIES.items())
    + f" FROM f GROUP BY batch_id, valid_from HAVING count(*) = 10), c AS (SELECT *, [{', '.join(_TALLIES)}] AS now FROM t), "
    "d AS (SELECT * FROM c QUALIFY lag(now) OVER (PARTITION BY batch_id ORDER BY valid_from) IS DISTINCT FROM now) "
    f"SELECT batch_id, valid_from, lead(valid_from) OVER (PARTITION BY batch_id ORDER BY valid_from) AS valid_to, {', '.join(_TALLIES)} FROM d"
)

# Every day's edition is made from all records received by then, as if it were a batch of its own.
_EDITIONS = ", ".join(
    f"{t} AS (SELECT k.* REPLACE ({{'day': day, 'batch': batch_id}} AS batch_id) FROM {_known(t)} k JOIN days ON CAST(known_at AS DATE) <= day)" for t in TYPED_AT
)
_DAYS = " UNION ".join(f"SELECT CAST(known_at AS DATE) AS day FROM {_known(t)}" for t in TYPED_AT)
NIGHTLY_REPORTS_SQL = (
    f"WITH days AS MATERIALIZED ({_DAYS}), {_EDITIONS}, "
    f"e AS (SELECT batch_id.day AS day, program, batch_id.batch AS batch_id, line_no, line FROM ({ALL_REPORT_LINES_SQL})) "
    "SELECT * FROM e QUALIFY lag(line) OVER (PARTITION BY program, batch_id, line_no ORDER BY day) IS DISTINCT FROM line"
)
