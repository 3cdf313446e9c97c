"""Cutting uploaded texts into typed records.

A text is a sequence of tokens separated by any mix of ASCII white space
(space, tab, LF, CR, VT, FF); a record may span lines.  Token i (from 0) is
field ``i mod k`` of record ``i div k + 1``.  All parsing is done with Spark's
regular expressions and array functions inside the row, so a text is cut and
typed where it is read, with no shuffle and no Python.

Token grammar: an int is an optional '-' and ASCII digits within 32 bits; a
double is an optional '-', ASCII digits and optionally '.' and more digits
(no exponent, comma, NaN or non-ASCII digit).  A token that breaks the grammar
is malformed; the caller decides whether that nulls the field or rejects the
record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[^ \t\n\r\x0B\f]+"
SPACE_PATTERN = r"[ \t\n\r\x0B\f]+"
INT_TOKEN = r"^-?[0-9]+$"
DOUBLE_TOKEN = r"^-?[0-9]+(\.[0-9]+)?$"

# Record layouts of the uploaded texts: field name and type, in text order.
LAYOUTS: dict[str, tuple[tuple[str, str], ...]] = {
    "people": (("age", "int"), ("height_cm", "int"), ("weight_kg", "double")),
    "cohort": (("age", "int"), ("height_cm", "int")),
    "grades": (("grade1", "double"), ("grade2", "double")),
    "ballots": (("code", "int"),),
}


def normalized_kind(col="kind") -> Column:
    """Layout name with surrounding white space removed and lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def uploads_of_kind(df: DataFrame, kind: str, key: str = "batch_id") -> DataFrame:
    """Uploads of one layout, one row per upload (repeated uploads are identical)."""
    return df.where(normalized_kind("kind") == F.lit(kind)).select(key, "text").dropDuplicates([key])


def tokens(text="text") -> Column:
    """Array of the text's tokens in order."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)


def parse_int(token: Column) -> Column:
    """Int value of a well-formed token, else NULL (also beyond 32 bits)."""
    return F.when(token.rlike(INT_TOKEN), token.try_cast("int"))


def parse_double(token: Column) -> Column:
    """Double value of a well-formed token, else NULL."""
    return F.when(token.rlike(DOUBLE_TOKEN), token.try_cast("double"))


def parse_field(token: Column, kind: str) -> Column:
    return parse_int(token) if kind == "int" else parse_double(token)


def record_pattern(k: int) -> str:
    """Regex matching one record: a token and up to ``k - 1`` more, each after white space.

    Field i is capture group i + 1; a field the text does not reach is an
    empty group, so the last record may be cut short and still keeps its place.
    """
    inner = ""
    for _ in range(k - 1):
        inner = f"(?:{SPACE_PATTERN}({TOKEN_PATTERN}){inner})?"
    return f"({TOKEN_PATTERN}){inner}"


def record_array(text: Column, fields: Sequence[tuple[str, str]]) -> Column:
    """Array of record structs ``(<field>_raw ...)`` cut from a text, in text order.

    Each field's tokens come from one left-to-right regex scan of the text, so
    cutting a text costs time linear in its length; the per-field arrays are
    aligned by record and zipped.  A missing field is NULL.
    """
    pattern = F.lit(record_pattern(len(fields)))
    arrays = []
    for i, (name, _) in enumerate(fields):
        raw = F.regexp_extract_all(text, pattern, i + 1)
        arrays.append(F.transform(raw, lambda t: F.when(t != F.lit(""), t)).alias(f"{name}_raw"))
    return F.arrays_zip(*arrays)


def token_records(
    df: DataFrame,
    fields: Sequence[tuple[str, str]],
    text: str = "text",
    by: Sequence[str] = ("batch_id",),
    keep_raw: bool = False,
) -> DataFrame:
    """One row per record of every text: ``(by..., record_no, fields...)``.

    A malformed or missing token gives a NULL field and the record keeps its
    place.  With ``keep_raw`` each field's raw token is kept as ``<field>_raw``.
    Texts of only white space give no rows.
    """
    recs = df.select(*by, F.posexplode(record_array(F.col(text), fields)).alias("_pos", "_r"))
    cols = [(F.col("_pos") + F.lit(1)).cast("long").alias("record_no")]
    for name, kind in fields:
        raw = F.col(f"_r.{name}_raw")
        cols.append(parse_field(raw, kind).alias(name))
        if keep_raw:
            cols.append(raw.alias(f"{name}_raw"))
    return recs.select(*by, *cols)


def record_problems(fields: Sequence[tuple[str, str]]) -> Column:
    """Why a record from ``token_records(keep_raw=True)`` is not good; NULL when it is.

    Each field contributes ``missing <field>`` or ``malformed <field>``.
    """
    issues = []
    for name, _ in fields:
        raw = F.col(f"{name}_raw")
        issues.append(
            F.when(raw.isNull(), F.lit(f"missing {name}")).when(F.col(name).isNull(), F.lit(f"malformed {name}"))
        )
    reason = F.concat_ws("; ", *issues)
    return F.when(reason != "", reason)


def repaired(token: Column) -> Column:
    """The token with what was plainly meant: without a unit after a no-break space, with ASCII digits and a decimal point."""
    without_unit = F.regexp_replace(token, "\u00a0[A-Za-z]+$", "")
    wide_digits = "".join(chr(0xFF10 + d) for d in range(10))
    return F.translate(without_unit, wide_digits + ",", "0123456789.")
