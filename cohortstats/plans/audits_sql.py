"""DuckDB statements of what the intake audits return (used as test oracles)."""


def _repeats(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS \"table\", batch_id, CAST(sum(copies) AS BIGINT) AS n_rows, "
        "CAST(count(*) AS BIGINT) AS n_records, CAST(count(*) FILTER (WHERE copies > 1) AS BIGINT) AS n_repeated_records, "
        "CAST(sum(copies) - count(*) AS BIGINT) AS n_dropped "
        f"FROM (SELECT batch_id, count(*) AS copies FROM {table} GROUP BY {key}) "
        "GROUP BY batch_id HAVING sum(copies) > count(*)"
    )


REPEAT_DELIVERIES_SQL = " UNION ALL ".join(
    [
        _repeats("people", "batch_id, seq"),
        _repeats("grades", "batch_id, seq"),
        _repeats("ballots", "batch_id, seq"),
        _repeats("token_text", "batch_id"),
    ]
)


def _sizes(table: str) -> str:
    return (
        f"SELECT '{table}' AS \"table\", batch_size, CAST(count(*) AS BIGINT) AS n_batches "
        f"FROM (SELECT batch_id, count(DISTINCT seq) AS batch_size FROM {table} GROUP BY batch_id) GROUP BY batch_size"
    )


BATCH_SIZES_SQL = (
    "WITH d AS (" + " UNION ALL ".join(_sizes(t) for t in ("people", "grades", "ballots")) + ") "
    "SELECT \"table\", CAST(batch_size AS BIGINT) AS batch_size, n_batches, "
    "CAST(batch_size * n_batches AS BIGINT) AS n_records, "
    "n_batches / sum(n_batches) OVER (PARTITION BY \"table\") * 100 AS pct_batches FROM d"
)


def _problems(table: str, measure: str, low: float, high: float) -> str:
    return (
        f"SELECT '{table}' AS \"table\", batch_id, '{measure}' AS measure, CAST(count(*) AS BIGINT) AS n_records, "
        f"CAST(count(*) FILTER (WHERE NOT ({measure} BETWEEN {low} AND {high})) AS BIGINT) AS n_out_of_range, "
        f"CAST(count(*) FILTER (WHERE {measure} IS NULL) AS BIGINT) AS n_missing "
        f"FROM (SELECT DISTINCT batch_id, seq, {measure} FROM {table}) GROUP BY batch_id"
    )


MEASURE_OUTLIERS_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(
        [
            _problems("people", "age", 0, 120),
            _problems("people", "height_cm", 20, 250),
            _problems("people", "weight_kg", 0.5, 300.0),
            _problems("grades", "grade1", 0.0, 10.0),
            _problems("grades", "grade2", 0.0, 10.0),
        ]
    )
    + ") WHERE n_out_of_range > 0 OR n_missing > 0"
)

_TOK = r"[^ \t\n\r\x0B\f]+"
_KIND = "lower(regexp_replace(kind, '^\\s+|\\s+$', '', 'g'))"
_INT_OK = "(CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END) IS NOT NULL"
_DBL_OK = "(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END) IS NOT NULL"

UPLOAD_QUALITY_SQL = (
    f"WITH u AS (SELECT batch_id, {_KIND} AS kind, text, received_at FROM token_text "
    "QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY received_at) = 1), "
    f"t AS (SELECT batch_id, kind, received_at, regexp_extract_all(text, '{_TOK}') AS toks, "
    "CASE kind WHEN 'people' THEN 3 WHEN 'cohort' THEN 2 WHEN 'grades' THEN 2 WHEN 'ballots' THEN 1 END AS nf FROM u), "
    "bad AS (SELECT batch_id, count(*) FILTER (WHERE NOT ok) AS n_bad FROM ("
    "SELECT batch_id, CASE WHEN (kind = 'people' AND (i - 1) % 3 < 2) OR kind IN ('cohort', 'ballots') "
    f"THEN {_INT_OK.format(t='toks[i]')} ELSE {_DBL_OK.format(t='toks[i]')} END AS ok "
    "FROM t, range(1, len(toks) + 1) rr(i) WHERE nf IS NOT NULL) GROUP BY batch_id) "
    "SELECT batch_id, kind, nf IS NOT NULL AS known_layout, CAST(len(toks) AS INTEGER) AS n_tokens, "
    "CAST(ceil(len(toks) / nf) AS BIGINT) AS n_records, "
    "CASE WHEN nf IS NOT NULL THEN CAST(coalesce(n_bad, 0) AS INTEGER) END AS n_malformed_tokens, "
    "CAST(len(toks) % nf AS INTEGER) AS trailing_tokens, received_at "
    "FROM t LEFT JOIN bad USING (batch_id)"
)
