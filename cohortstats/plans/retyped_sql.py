"""DuckDB statement of which batches were typed twice, from a comparison of all pairs (used as a test oracle)."""

from cohortstats.plans._sql import PEOPLE_RECORDS

RETYPED_BATCHES_SQL = (
    f"WITH {PEOPLE_RECORDS}, i AS MATERIALIZED (SELECT batch_id, count(*) OVER (PARTITION BY batch_id) AS n, "
    "concat_ws('/', coalesce(age::VARCHAR, '-'), coalesce(height_cm::VARCHAR, '-'), coalesce(weight_kg::VARCHAR, '-')) AS item, "
    "row_number() OVER (PARTITION BY batch_id, item ORDER BY seq) AS nth FROM p) "
    "SELECT a.batch_id, b.batch_id AS other_batch_id, CAST(any_value(a.n) AS BIGINT) AS n_records, CAST(any_value(b.n) AS BIGINT) AS n_other, "
    "CAST(count(*) AS BIGINT) AS n_shared FROM i a JOIN i b ON a.item = b.item AND a.nth = b.nth AND a.batch_id < b.batch_id "
    "WHERE a.n >= 10 AND b.n >= 10 GROUP BY a.batch_id, b.batch_id HAVING count(*) * 100 >= greatest(any_value(a.n), any_value(b.n)) * 80"
)
