"""DuckDB statement of what the terminals job returns (used as a test oracle)."""

from cohortstats.plans.arrivals_sql import _TYPED_AT as TYPED_AT

_SITTINGS = " UNION ALL ".join(
    f"SELECT '{t}' AS source, min(ts) AS a, max(ts) AS z FROM (SELECT *, sum(new) OVER (PARTITION BY batch_id ORDER BY ts, seq) AS s FROM "
    f"(SELECT batch_id, seq, {typed} AS ts, CASE WHEN {typed} - lag({typed}) OVER (PARTITION BY batch_id ORDER BY {typed}, seq) >= INTERVAL 30 MINUTE "
    f"THEN 1 ELSE 0 END AS new FROM (SELECT DISTINCT batch_id, seq, {typed} FROM {t}))) GROUP BY batch_id, s"
    for t, typed in TYPED_AT.items()
)
# The number of open sittings can only be highest where one begins or an hour does.
TERMINALS_NEEDED_SQL = (
    f"WITH s AS MATERIALIZED ({_SITTINGS}), "
    "h AS (SELECT DISTINCT source, unnest(generate_series(date_trunc('hour', a), z, INTERVAL 1 HOUR)) AS ts FROM s), "
    "e AS (SELECT source, a AS ts, 1 AS d FROM s UNION ALL SELECT source, z + INTERVAL 1 MICROSECOND, -1 FROM s UNION ALL SELECT source, ts, 0 FROM h), "
    "m AS (SELECT source, ts, sum(sum(d)) OVER (PARTITION BY source ORDER BY ts) AS n FROM e GROUP BY source, ts), "
    "p AS (SELECT source, date_trunc('hour', ts) AS hour, n, ts FROM m WHERE n > 0) "
    "SELECT source, hour, CAST(n AS BIGINT) AS max_open, ts AS peak_at FROM p "
    "QUALIFY row_number() OVER (PARTITION BY source, hour ORDER BY n DESC, ts) = 1"
)
