"""DuckDB statements of what the upload jobs return (used as test oracles).

Tokens are split with the same rule as the jobs: maximal runs of characters
other than space, tab, LF, CR, VT and FF.
"""

from cohortstats.plans.reports_sql import COHORT_TEXTS, ELECTION_TEXTS, GRADE_TEXTS, POPULATION_TEXTS, report_lines_sql

_TOK = r"[^ \t\n\r\x0B\f]+"
_KIND = "lower(regexp_replace(kind, '^\\s+|\\s+$', '', 'g'))"


def _uploads(kind: str) -> str:
    return (
        f"u AS (SELECT batch_id, text FROM token_text WHERE {_KIND} = '{kind}' "
        "QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY received_at) = 1), "
        f"tk AS (SELECT batch_id, regexp_extract_all(text, '{_TOK}') AS toks FROM u)"
    )


_INT = "CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"
_DBL = "CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END"


def _records(kind: str, fields: list[tuple[str, str]]) -> str:
    k = len(fields)
    cols = []
    for i, (name, typ) in enumerate(fields):
        t = f"toks[r * {k} + {i + 1}]"
        pattern = _INT if typ == "int" else _DBL
        cols.append(f"{pattern.format(t=t)} AS {name}, {t} AS {name}_raw")
    return (
        f"WITH {_uploads(kind)}, rec AS (SELECT batch_id, CAST(r + 1 AS BIGINT) AS record_no, {', '.join(cols)} "
        f"FROM tk, range(0, CAST(ceil(len(toks) / {k}) AS BIGINT)) rr(r)) "
    )


_PEOPLE = [("age", "int"), ("height_cm", "int"), ("weight_kg", "double")]

COHORT_TEXT_RECORDS_SQL = _records("cohort", [("age", "int"), ("height_cm", "int")]) + (
    "SELECT batch_id, record_no, age, height_cm FROM rec"
)
TEXT_PEOPLE_INTAKE_SQL = _records("people", _PEOPLE) + (
    "SELECT batch_id, record_no, age, height_cm, weight_kg FROM rec "
    "WHERE age IS NOT NULL AND height_cm IS NOT NULL AND weight_kg IS NOT NULL"
)
TEXT_GRADES_INTAKE_SQL = _records("grades", [("grade1", "double"), ("grade2", "double")]) + (
    "SELECT batch_id, record_no, grade1, grade2 FROM rec WHERE grade1 IS NOT NULL AND grade2 IS NOT NULL"
)
TEXT_BALLOTS_INTAKE_SQL = (
    f"WITH {_uploads('ballots')}, a AS (SELECT batch_id, CAST(i AS BIGINT) AS attempt_no, toks[i] AS token "
    "FROM tk, range(1, len(toks) + 1) rr(i)) "
    f"SELECT batch_id, attempt_no, {_INT.format(t='token')} AS code, "
    f"({_INT.format(t='token')}) IS NOT NULL AS well_formed FROM a"
)
TEXT_POPULATION_REPORT_SQL = _records("people", _PEOPLE) + (
    "SELECT batch_id, CAST(count(*) FILTER (WHERE age > 50) AS BIGINT) AS n_over_50, "
    "coalesce(avg(height_cm) FILTER (WHERE age BETWEEN 10 AND 20), CAST(0 AS DOUBLE)) AS mean_height_10_20, "
    "CAST(count(*) FILTER (WHERE weight_kg < 40) AS DOUBLE) / 10 * 100 AS pct_under_40kg "
    "FROM rec WHERE record_no <= 10 GROUP BY batch_id HAVING count(*) = 10"
)
_COUNTS = ", ".join(
    f"CAST(count(*) FILTER (WHERE code = {c}) AS BIGINT) AS {n}"
    for c, n in [(1, "votes_1"), (2, "votes_2"), (3, "votes_3"), (4, "votes_4"), (5, "votes_null"), (6, "votes_blank")]
)
_TOTAL = "(votes_1 + votes_2 + votes_3 + votes_4 + votes_null + votes_blank)"
TEXT_ELECTION_REPORT_SQL = (
    f"WITH {_uploads('ballots')}, a AS (SELECT batch_id, i AS attempt_no, "
    f"{_INT.format(t='toks[i]')} AS code FROM tk, range(1, len(toks) + 1) rr(i)), "
    "v AS (SELECT * FROM a WHERE code BETWEEN 1 AND 6 "
    "QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY attempt_no) <= 10), "
    f"t AS (SELECT batch_id, {_COUNTS} FROM v GROUP BY batch_id HAVING count(*) = 10) "
    "SELECT batch_id, votes_1, votes_2, votes_3, votes_4, votes_null, votes_blank, "
    f"CAST({_TOTAL} AS BIGINT) AS total_votes, CAST(votes_null AS DOUBLE) / {_TOTAL} * 100 AS pct_null, "
    f"CAST(votes_blank AS DOUBLE) / {_TOTAL} * 100 AS pct_blank FROM t"
)
_COHORT_MEASURES_SQL = _records("cohort", [("age", "int"), ("height_cm", "int")]) + (
    "SELECT batch_id, avg(height_cm) FILTER (WHERE age > 50) AS mean_height_over_50 "
    "FROM rec WHERE record_no <= 10 GROUP BY batch_id HAVING count(*) = 10"
)
_GRADE_MEASURES_SQL = _records("grades", [("grade1", "double"), ("grade2", "double")]) + (
    "SELECT batch_id, CAST(count(*) FILTER (WHERE mean >= 7) AS BIGINT) AS n_pass, "
    "CAST(count(*) FILTER (WHERE mean > 3 AND mean < 7) AS BIGINT) AS n_resit, "
    "CAST(count(*) FILTER (WHERE mean <= 3) AS BIGINT) AS n_fail, "
    "list_reduce(list_prepend(CAST(0 AS DOUBLE), list(mean ORDER BY record_no) FILTER (WHERE mean IS NOT NULL)), "
    "lambda a, b: a + b) / nullif(count(mean), 0) AS class_mean "
    "FROM (SELECT *, (grade1 + grade2) / 2 AS mean FROM rec WHERE record_no <= 6) GROUP BY batch_id HAVING count(*) = 6"
)
UPLOAD_REPORT_LINES_SQL = " UNION ALL ".join(
    f"SELECT batch_id, '{program}' AS program, line_no, line FROM ({report_lines_sql(sql, lines)})"
    for program, sql, lines in (
        ("population", TEXT_POPULATION_REPORT_SQL, POPULATION_TEXTS),
        ("cohort", _COHORT_MEASURES_SQL, COHORT_TEXTS),
        ("grades", _GRADE_MEASURES_SQL, GRADE_TEXTS),
        ("election", TEXT_ELECTION_REPORT_SQL, ELECTION_TEXTS),
    )
)


def _mended(t: str) -> str:
    return f"translate(regexp_replace({t}, '\\x{{00A0}}[A-Za-z]+$', ''), '\uff10\uff11\uff12\uff13\uff14\uff15\uff16\uff17\uff18\uff19,', '0123456789.')"


def _repairs(kind: str, fields: list[tuple[str, str]]) -> str:
    parts = []
    for i, (name, typ) in enumerate(fields):
        pattern = _INT if typ == "int" else _DBL
        parts.append(
            f"SELECT batch_id, CAST((i - 1) // {len(fields)} + 1 AS BIGINT) AS record_no, '{name}' AS field, t AS token, "
            f"CAST({pattern.format(t=_mended('t'))} AS DOUBLE) AS value FROM x WHERE (i - 1) % {len(fields)} = {i} AND ({pattern.format(t='t')}) IS NULL"
        )
    return (
        f"SELECT * FROM (WITH {_uploads(kind)}, x AS (SELECT batch_id, i, toks[i] AS t FROM tk, range(1, len(toks) + 1) rr(i)) "
        + " UNION ALL ".join(parts) + ") WHERE value IS NOT NULL"
    )


UPLOAD_REPAIRS_SQL = " UNION ALL ".join(
    _repairs(kind, fields)
    for kind, fields in (("people", _PEOPLE), ("cohort", _PEOPLE[:2]), ("grades", [("grade1", "double"), ("grade2", "double")]), ("ballots", [("code", "int")]))
)
