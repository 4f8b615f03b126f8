"""Rounding and small derivations for summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_hundredths(total: Column | str, n: Column | str) -> Column:
    """``total / n`` in hundredths, rounded half up, computed on integers.

    ``(200 * total + n) div (2 * n)`` is exact for a non-negative integer
    total, where rounding a double would depend on the engine (1.005)."""
    count = _col(n).cast("long")
    num = _col(total).cast("long") * 200 + count
    den = count * 2
    return F.when(count > 0, ((num - F.pmod(num, den)) / den).cast("long"))


def rounded_mean(total: Column | str, n: Column | str) -> Column:
    """Mean rounded to two decimals with halves up, as a double (``13/8`` gives 1.63)."""
    return half_up_hundredths(total, n) / F.lit(100.0)


def deviation(value_hundredths: Column | str, baseline_hundredths: Column | str) -> Column:
    """Difference of two rounded figures given in hundredths, as a double."""
    return (_col(value_hundredths) - _col(baseline_hundredths)) / F.lit(100.0)


def last_word(c: Column | str) -> Column:
    """The text after the last space (the whole text when there is none;
    ``''`` after a trailing space; null stays null)."""
    return F.substring_index(_col(c), " ", -1)
