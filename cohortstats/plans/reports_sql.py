"""DuckDB statements of the printed report lines and the short-batch list (used as test oracles)."""

from cohortstats.plans._sql import BALLOT_RECORDS, GRADE_RECORDS, PEOPLE_RECORDS
from cohortstats.plans.ballots_sql import ELECTION_REPORT_SQL
from cohortstats.plans.grades_sql import GRADE_REPORT_SQL
from cohortstats.plans.people_sql import COHORT_REPORT_SQL, POPULATION_REPORT_SQL


def _num(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN 'NaN' ELSE CAST({x} AS VARCHAR) END"


def report_lines_sql(report_sql: str, lines: list[str]) -> str:
    parts = [f"SELECT batch_id, CAST({i + 1} AS INTEGER) AS line_no, {expr} AS line FROM r" for i, expr in enumerate(lines)]
    return f"WITH r AS ({report_sql}) " + " UNION ALL ".join(parts)


COHORT_TEXTS = [
    "CASE WHEN mean_height_over_50 IS NOT NULL THEN 'Média das alturas das pessoas com mais de 50 anos: ' || "
    + _num("mean_height_over_50")
    + " ELSE 'Nenhuma pessoa com mais de 50 anos foi informada.' END"
]
POPULATION_TEXTS = [
    "'Quantidade de pessoas com mais de 50 anos: ' || CAST(n_over_50 AS VARCHAR)",
    "'Média das alturas (10 a 20 anos): ' || " + _num("mean_height_10_20"),
    "'Porcentagem com peso inferior a 40kg: ' || " + _num("pct_under_40kg") + " || '%'",
]
GRADE_TEXTS = [
    "'Total de aprovados: ' || CAST(n_pass AS VARCHAR)",
    "'Total de exame: ' || CAST(n_resit AS VARCHAR)",
    "'Total de reprovados: ' || CAST(n_fail AS VARCHAR)",
    "'Média da classe: ' || coalesce(" + _num("class_mean") + ", 'null')",
]
ELECTION_TEXTS = [
    "'Resultado da eleição:'",
    *[f"'Candidato {k}: ' || CAST(votes_{k} AS VARCHAR) || ' votos'" for k in range(1, 5)],
    "'Votos nulos: ' || CAST(votes_null AS VARCHAR)",
    "'Votos em branco: ' || CAST(votes_blank AS VARCHAR)",
    "'Percentual de nulos: ' || " + _num("pct_null") + " || '%'",
    "'Percentual de brancos: ' || " + _num("pct_blank") + " || '%'",
]

COHORT_REPORT_LINES_SQL = report_lines_sql(COHORT_REPORT_SQL, COHORT_TEXTS)
POPULATION_REPORT_LINES_SQL = report_lines_sql(POPULATION_REPORT_SQL, POPULATION_TEXTS)
GRADE_REPORT_LINES_SQL = report_lines_sql(GRADE_REPORT_SQL, GRADE_TEXTS)
ELECTION_REPORT_LINES_SQL = report_lines_sql(ELECTION_REPORT_SQL, ELECTION_TEXTS)
ALL_REPORT_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{program}' AS program, batch_id, line_no, line FROM ({sql})"
    for program, sql in (
        ("cohort", COHORT_REPORT_LINES_SQL),
        ("population", POPULATION_REPORT_LINES_SQL),
        ("grades", GRADE_REPORT_LINES_SQL),
        ("election", ELECTION_REPORT_LINES_SQL),
    )
)
INCOMPLETE_BATCHES_SQL = (
    f"WITH {PEOPLE_RECORDS}, {GRADE_RECORDS}, {BALLOT_RECORDS} "
    "SELECT 'people' AS source, batch_id, CAST(count(*) AS BIGINT) AS n_records, CAST(10 AS INTEGER) AS quota "
    "FROM p GROUP BY batch_id HAVING count(*) < 10 "
    "UNION ALL SELECT 'grades', batch_id, CAST(count(*) AS BIGINT), CAST(6 AS INTEGER) "
    "FROM g GROUP BY batch_id HAVING count(*) < 6 "
    "UNION ALL SELECT 'ballots', batch_id, CAST(count(*) FILTER (WHERE valid) AS BIGINT), CAST(10 AS INTEGER) "
    "FROM b GROUP BY batch_id HAVING count(*) FILTER (WHERE valid) < 10"
)
