"""Joins of events to dimensions and annotations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def enrich(df: DataFrame, dim: DataFrame, left_on: str, right_on: str,
           how: str = "inner") -> DataFrame:
    """Equi-join on differently named keys where null matches null, keeping
    both key columns. Duplicate keys in ``dim`` multiply rows, on purpose.

    Non-key columns present on both sides are an error rather than silently
    suffixed."""
    clash = (set(df.columns) & set(dim.columns)) - {left_on, right_on}
    if clash or left_on == right_on:
        raise ValueError(f"columns on both sides: {sorted(clash | {left_on} & {right_on})}")
    return df.join(dim, df[left_on].eqNullSafe(dim[right_on]), how)


def has_match(df: DataFrame, other: DataFrame, pairs: list[tuple[str, str]],
              null_safe: bool = False, negate: bool = False) -> DataFrame:
    """Rows of ``df`` that have (or, with ``negate``, lack) a row in ``other``
    with equal key pairs; a semi or anti join, so ``other`` never multiplies
    rows and only its keys are shuffled."""
    right = other.select(*[other[r].alias(f"_m{i}") for i, (_, r) in enumerate(pairs)])
    conds = [(df[l].eqNullSafe(right[f"_m{i}"]) if null_safe else df[l] == right[f"_m{i}"])
             for i, (l, _) in enumerate(pairs)]
    return df.join(right, reduce(lambda a, b: a & b, conds),
                   "left_anti" if negate else "left_semi")
