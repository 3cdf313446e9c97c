"""Table readers, token parsing of uploaded texts, and sinks."""

from cohortstats.sources.sinks import append_new_records, write_lines, write_split, write_table
from cohortstats.sources.tables import read_table
from cohortstats.sources.tokens import (
    DOUBLE_TOKEN,
    INT_TOKEN,
    TOKEN_PATTERN,
    normalized_kind,
    parse_double,
    parse_int,
    token_records,
    tokens,
    uploads_of_kind,
)

__all__ = [
    "DOUBLE_TOKEN",
    "INT_TOKEN",
    "TOKEN_PATTERN",
    "append_new_records",
    "normalized_kind",
    "parse_double",
    "parse_int",
    "read_table",
    "token_records",
    "tokens",
    "uploads_of_kind",
    "write_lines",
    "write_split",
    "write_table",
]
