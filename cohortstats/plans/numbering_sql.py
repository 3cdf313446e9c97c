"""DuckDB statement of what the numbering audit returns (used as a test oracle)."""

MISSING_NUMBERS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, batch_id, first_seq, last_seq, last_seq - first_seq + 1 AS n_missing, "
    f"(SELECT CAST(count(DISTINCT seq) AS BIGINT) FROM {t}_receipts r WHERE r.batch_id = g.batch_id AND r.seq BETWEEN first_seq AND last_seq) AS n_logged "
    "FROM (SELECT batch_id, coalesce(lag(seq) OVER (PARTITION BY batch_id ORDER BY seq), 0) + 1 AS first_seq, seq - 1 AS last_seq "
    f"FROM (SELECT DISTINCT batch_id, seq FROM {t} WHERE seq >= 1)) g WHERE last_seq >= first_seq"
    for t in ("people", "grades", "ballots")
)
