"""Closed code domains and their labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortstats.functions._cols import as_col

# Printed category of each ballot code: candidates 1 to 4, 5 the spoiled (null)
# vote and 6 the blank vote.  Any other code is invalid.
BALLOT_LABELS: dict[int, str] = {
    1: "Candidato 1",
    2: "Candidato 2",
    3: "Candidato 3",
    4: "Candidato 4",
    5: "Votos nulos",
    6: "Votos em branco",
}

# Message printed for a ballot whose code is outside the domain.
INVALID_MESSAGE = "Voto inválido!"


def decode(col, mapping: Mapping[int, str] = BALLOT_LABELS) -> Column:
    """Label of a code, NULL for a code outside the mapping or a NULL code."""
    c = as_col(col)
    expr = None
    for code, name in mapping.items():
        test = c == F.lit(code)
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr


def is_valid_code(col, codes=tuple(BALLOT_LABELS)) -> Column:
    """True when the code is in the domain; a NULL code is invalid (False, not NULL)."""
    return F.coalesce(as_col(col).isin(list(codes)), F.lit(False))
