"""DuckDB statements of what the ballot jobs return (used as test oracles)."""

from cohortstats.plans._sql import BALLOT_RECORDS

_W = f"WITH {BALLOT_RECORDS} "
_COUNTS = ", ".join(
    f"CAST(count(*) FILTER (WHERE code = {c}) AS BIGINT) AS {n}"
    for c, n in [(1, "votes_1"), (2, "votes_2"), (3, "votes_3"), (4, "votes_4"), (5, "votes_null"), (6, "votes_blank")]
)
_TALLY = f"{_COUNTS}, CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS n_invalid"
_TOTAL = "(votes_1 + votes_2 + votes_3 + votes_4 + votes_null + votes_blank)"
_SHARES = (
    f"CAST({_TOTAL} AS BIGINT) AS total_votes, "
    f"CASE WHEN {_TOTAL} > 0 THEN CAST(votes_null AS DOUBLE) / {_TOTAL} * 100 END AS pct_null, "
    f"CASE WHEN {_TOTAL} > 0 THEN CAST(votes_blank AS DOUBLE) / {_TOTAL} * 100 END AS pct_blank"
)
_SLOT = (
    f"WITH {BALLOT_RECORDS}, s AS (SELECT *, 1 + coalesce(count(*) FILTER (WHERE valid) OVER "
    "(PARTITION BY batch_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS voter_no FROM b) "
)
_LABEL = (
    "CASE code WHEN 1 THEN 'Candidato 1' WHEN 2 THEN 'Candidato 2' WHEN 3 THEN 'Candidato 3' "
    "WHEN 4 THEN 'Candidato 4' WHEN 5 THEN 'Votos nulos' WHEN 6 THEN 'Votos em branco' END"
)

BALLOTS_CLEAN_SQL = _W + f"SELECT batch_id, seq, code, cast_at, valid, {_LABEL} AS label FROM b"
DECODE_CODES_SQL = _W + f"SELECT batch_id, seq, code, {_LABEL} AS label FROM b"
REJECTED_ATTEMPTS_SQL = _W + "SELECT batch_id, seq, code, cast_at FROM b WHERE NOT valid"
CODE_COUNTS_SQL = _W + f"SELECT batch_id, {_COUNTS} FROM b GROUP BY batch_id"
_FULL = f"SELECT batch_id, {_TALLY} FROM b GROUP BY batch_id"
NULL_BLANK_SHARES_SQL = _W + f", t AS ({_FULL}) SELECT batch_id, pct_null, pct_blank FROM (SELECT batch_id, {_SHARES} FROM t)"
TOTAL_VOTES_SQL = _W + f", t AS ({_FULL}) SELECT batch_id, CAST({_TOTAL} AS BIGINT) AS total_votes FROM t"
ELECTION_SUMMARY_FULL_SQL = _W + (
    f", t AS ({_FULL}) SELECT batch_id, votes_1, votes_2, votes_3, votes_4, votes_null, votes_blank, "
    f"CAST({_TOTAL} AS BIGINT) AS total_votes, n_invalid, "
    f"CASE WHEN {_TOTAL} > 0 THEN CAST(votes_null AS DOUBLE) / {_TOTAL} * 100 END AS pct_null, "
    f"CASE WHEN {_TOTAL} > 0 THEN CAST(votes_blank AS DOUBLE) / {_TOTAL} * 100 END AS pct_blank FROM t"
)
ELECTION_OVERALL_SQL = _W + (
    f", t AS (SELECT {_TALLY} FROM b) SELECT votes_1, votes_2, votes_3, votes_4, votes_null, votes_blank, "
    f"CAST({_TOTAL} AS BIGINT) AS total_votes, n_invalid, "
    f"CASE WHEN {_TOTAL} > 0 THEN CAST(votes_null AS DOUBLE) / {_TOTAL} * 100 END AS pct_null, "
    f"CASE WHEN {_TOTAL} > 0 THEN CAST(votes_blank AS DOUBLE) / {_TOTAL} * 100 END AS pct_blank FROM t"
)
CODES_IN_ORDER_SQL = _W + (
    "SELECT batch_id, coalesce(string_agg(CAST(code AS VARCHAR), ', ' ORDER BY seq), '') AS codes "
    "FROM b GROUP BY batch_id"
)
VOTER_NUMBERS_SQL = _SLOT + "SELECT batch_id, seq, code, valid, CAST(voter_no AS BIGINT) AS voter_no FROM s"
FIRST_VALID_BALLOTS_SQL = _W + (
    ", v AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY seq) AS rn FROM b WHERE valid) "
    "SELECT batch_id, seq, CAST(rn AS BIGINT) AS voter_no, code FROM v WHERE rn <= 10"
)
ELECTION_REPORT_SQL = _W + (
    ", v AS (SELECT * FROM b WHERE valid QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY seq) <= 10), "
    f"t AS (SELECT batch_id, {_COUNTS} FROM v GROUP BY batch_id HAVING count(*) = 10) "
    "SELECT batch_id, votes_1, votes_2, votes_3, votes_4, votes_null, votes_blank, "
    f"CAST({_TOTAL} AS BIGINT) AS total_votes, "
    f"CAST(votes_null AS DOUBLE) / {_TOTAL} * 100 AS pct_null, "
    f"CAST(votes_blank AS DOUBLE) / {_TOTAL} * 100 AS pct_blank FROM t"
)
ELECTION_REJECTS_SQL = _SLOT + (
    "SELECT batch_id, seq, code, CAST(voter_no AS BIGINT) AS voter_no, 'Voto inválido!' AS message "
    "FROM s WHERE NOT valid AND voter_no <= 10"
)
UNREAD_BALLOTS_SQL = _SLOT + "SELECT batch_id, seq, code, cast_at FROM s WHERE voter_no > 10"
ELECTION_QUOTA_STATUS_SQL = _SLOT + (
    "SELECT batch_id, CAST(count(*) AS BIGINT) AS n_attempts, "
    "CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS n_valid, "
    "CAST(count(*) FILTER (WHERE NOT valid AND voter_no <= 10) AS BIGINT) AS n_rejected_read, "
    "count(*) FILTER (WHERE valid) >= 10 AS quota_met, "
    "max(seq) FILTER (WHERE valid AND voter_no = 10) AS last_read_seq, "
    "CAST(count(*) FILTER (WHERE voter_no > 10) AS BIGINT) AS n_unread FROM s GROUP BY batch_id"
)
