"""How far a season's mean reaction score could be chance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.plans.reactions import SCORED_FLAGS, scored_reactions
from farewell.runtime import ship_package

SCORES = len(SCORED_FLAGS) + 1
RESAMPLES = 20_000
# Share of the resampled means outside the interval on either side.
TAIL = 0.025


def mean_intervals(reactions: DataFrame) -> DataFrame:
    """For each ``season`` the number of ``reactions``, their mean ``ack_score``, and
    ``low`` and ``high``, between which lie the middle 95% of bootstrapped means.

    A resample draws as many rows as the season has, each equally likely each time. How
    often it draws each score follows from the season's counts alone, so rows are counted
    once and a season of any size is resampled from five numbers. Results repeat exactly."""
    ship_package(reactions.sparkSession)
    counted = reactions.groupBy(F.col("season").cast("long").alias("season")).agg(F.array(*[
        F.count_if(F.col("ack_score") == s) for s in range(SCORES)]).alias("counts"))

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = np.arange(SCORES)
        for batch in batches:
            rows = []
            for season, counts in zip(batch["season"], batch["counts"]):
                n = int(counts.sum())
                rng = np.random.default_rng(counts)
                totals = np.sort(rng.multinomial(n, counts / n, RESAMPLES) @ scores)
                edge = int(TAIL * RESAMPLES)
                total = int(counts @ scores)
                rows.append((season, n, total / n, min(totals[edge], total) / n,
                             max(totals[-1 - edge], total) / n))
            yield pd.DataFrame(rows, columns=["season", "reactions", "mean_ack_score", "low", "high"])

    return counted.where("season IS NOT NULL").mapInPandas(
        resample, "season long, reactions long, mean_ack_score double, low double, high double")


def season_mean_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean reaction scores of all seasons with their 95% intervals."""
    return mean_intervals(scored_reactions(spark, base_dir))
