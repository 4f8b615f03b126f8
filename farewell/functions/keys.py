"""Keys that arrive as number-like text (``'47'`` or ``'47.0'``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A decimal number; the cast alone also takes '47d' and hexadecimal floats.
NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_value(c: Column | str) -> Column:
    """The number written in a text column as a double, or null when the text is
    not a number. Spark's ANSI cast rejects ``'1.0'`` as an integer, so number
    keys go through double (exact up to 2^53)."""
    text = _col(c).cast("string")
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def integer_text(c: Column | str) -> Column:
    """The number in the text with any fraction cut off toward zero, written as
    integer text: ``'47.0'`` and ``'47'`` give ``'47'``; null if not a number."""
    return numeric_value(c).try_cast("long").cast("string")


def canonical_key(c: Column | str, message: str = "key is not a number") -> Column:
    """Like :func:`integer_text`, but fails the job on a value that is null or
    not a number, for keys that must be present."""
    value = numeric_value(c).try_cast("long")
    return F.coalesce(value, F.raise_error(F.lit(message)).cast("long")).cast("string")
