"""Chooses how a join's smaller side travels, from its counted size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few short columns that may be sent whole to every executor.
BROADCAST_ROWS = 500_000


def sendable(df: DataFrame, rows: int) -> DataFrame:
    """``df``, marked for broadcast if its counted ``rows`` are few enough; a larger
    one is joined by a shuffle."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df
