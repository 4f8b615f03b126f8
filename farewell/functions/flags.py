"""Hand-coded flag tokens."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only token that reads as true; case and surrounding spaces count.
TRUE_TOKEN = "TRUE"


def decode_flag(c: Column | str, token: str = TRUE_TOKEN) -> Column:
    """True exactly when the cell equals ``token``; anything else, null
    included, is false (never null)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.eqNullSafe(F.lit(token))


def flag_score(flags: list[Column]) -> Column:
    """How many of the boolean ``flags`` are true, as a long."""
    return reduce(lambda a, b: a + b, [f.cast("long") for f in flags])
