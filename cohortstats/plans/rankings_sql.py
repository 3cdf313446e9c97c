"""DuckDB statements of what the ranking jobs return (used as test oracles)."""

from cohortstats.plans._sql import PEOPLE_RECORDS
from cohortstats.plans.ballots_sql import ELECTION_REPORT_SQL
from cohortstats.plans.grades_sql import GRADE_REPORT_SQL

CLASS_RANKING_SQL = (
    f"WITH r AS (SELECT * FROM ({GRADE_REPORT_SQL}) WHERE class_mean IS NOT NULL AND NOT isnan(class_mean)) "
    "SELECT batch_id, class_mean, n_pass, CAST(rank() OVER (ORDER BY class_mean DESC) AS BIGINT) AS place, "
    "CAST(rank() OVER (ORDER BY class_mean) - 1 AS DOUBLE) / count(*) OVER () * 100 AS pct_below FROM r"
)

ELECTION_STANDINGS_SQL = (
    f"WITH r AS (SELECT *, greatest(votes_1, votes_2, votes_3, votes_4) AS top FROM ({ELECTION_REPORT_SQL})), "
    "v AS (SELECT batch_id, k AS candidate, [votes_1, votes_2, votes_3, votes_4][k] AS votes, top, total_votes, "
    "len(list_filter([votes_1, votes_2, votes_3, votes_4], lambda x: x = top)) AS leaders FROM r, range(1, 5) t(k)), "
    "s AS (SELECT k AS candidate, coalesce(sum(votes), 0) AS votes, sum(total_votes) AS total, "
    "count(*) FILTER (WHERE votes = top AND leaders = 1) AS n_won, "
    "count(*) FILTER (WHERE votes = top AND leaders > 1 AND top > 0) AS n_tied "
    "FROM range(1, 5) t(k) LEFT JOIN v ON v.candidate = k GROUP BY k) "
    "SELECT CAST(candidate AS INTEGER) AS candidate, CAST(votes AS BIGINT) AS votes, "
    "CAST(votes AS DOUBLE) / nullif(total, 0) * 100 AS pct_votes, CAST(n_won AS BIGINT) AS n_won, "
    "CAST(n_tied AS BIGINT) AS n_tied, CAST(rank() OVER (ORDER BY votes DESC) AS BIGINT) AS place FROM s"
)


def _percentile(column: str, percent: int) -> str:
    """The value at place ceil(percent * n / 100) of the known values in order."""
    known = f"list({column} ORDER BY {column}) FILTER (WHERE {column} IS NOT NULL)"
    return f"({known})[(len({known}) * {percent} + 99) // 100]"


GROWTH_CHART_SQL = (
    f"WITH {PEOPLE_RECORDS}, k AS (SELECT age, height_cm, CASE WHEN NOT isnan(weight_kg) THEN weight_kg END AS weight FROM p) "
    "SELECT age, CAST(count(*) AS BIGINT) AS n_records, "
    + ", ".join(f"{_percentile('height_cm', p)} AS height_p{p}" for p in (3, 50, 97))
    + ", "
    + ", ".join(f"{_percentile('weight', p)} AS weight_p{p}" for p in (3, 50, 97))
    + " FROM k WHERE age IS NOT NULL GROUP BY age"
)

_TALLIES = ("votes_1", "votes_2", "votes_3", "votes_4", "votes_null", "votes_blank")
_EXPECTED = {n: f"(sum({n}) OVER () / CAST(sum(total_votes) OVER () AS DOUBLE) * 10)" for n in _TALLIES}
RECOUNT_CANDIDATES_SQL = (
    f"SELECT batch_id, {', '.join(_TALLIES)}, chi_square FROM (SELECT *, "
    + " + ".join(f"coalesce(({n} - {e}) ** 2 / nullif({e}, 0), 0)" for n, e in _EXPECTED.items())
    + f" AS chi_square FROM ({ELECTION_REPORT_SQL})) WHERE chi_square > 20.515"
)

GROWTH_SCREENING_SQL = (
    f"WITH {PEOPLE_RECORDS}, c AS ({GROWTH_CHART_SQL}), f AS (SELECT batch_id, seq, p.age, height_cm, weight_kg, "
    "CASE WHEN height_cm < height_p3 THEN 'low' WHEN height_cm > height_p97 THEN 'high' END AS height_flag, "
    "CASE WHEN isnan(weight_kg) THEN NULL WHEN weight_kg < weight_p3 THEN 'low' WHEN weight_kg > weight_p97 THEN 'high' END AS weight_flag "
    "FROM p JOIN c ON p.age = c.age) SELECT * FROM f WHERE height_flag IS NOT NULL OR weight_flag IS NOT NULL"
)
