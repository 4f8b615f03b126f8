"""All weekly editions of the season scores in one run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewell.functions import rounded_mean
from farewell.operators.sequence import next_within
from farewell.plans.lookup import build_lookup
from farewell.plans.reactions import FLAGS, score_reactions
from farewell.plans.sheet import ENTRY_ORDER, KEY
from farewell.plans.sql import half_up, reactions_cte
from farewell.runtime import read_table

DAY_MICROS = 86_400_000_000
WEEK_MICROS = 7 * DAY_MICROS
# 5 January 1970 was the first Monday of the calendar's count.
FIRST_MONDAY = 4 * DAY_MICROS


def first_edition(instant: str) -> Column:
    """The first Monday whose start, in UTC, is not before ``instant``."""
    micros = F.unix_micros(instant)
    monday = micros + F.pmod(F.lit(FIRST_MONDAY) - micros, F.lit(WEEK_MICROS))
    return F.date_from_unix_date((monday / DAY_MICROS).cast("int"))


def edition_changes(sheet: DataFrame, lookup: DataFrame) -> DataFrame:
    """Seasons whose scores change from one weekly edition to the next.

    An entry is in all editions from the first after it was made up to the first after
    its correction. So it adds its score once and takes it back once, and sums over the
    editions so far give each edition, without building any of them from the sheet."""
    day = F.floor(F.unix_micros("entered_at") / F.lit(DAY_MICROS))
    keyed = sheet.where(F.col("season").isNotNull() & F.col("vote").isNotNull()) \
        .select(*KEY, *ENTRY_ORDER, "castaway", *FLAGS, "ack_quote")
    linked = next_within(keyed, KEY, ENTRY_ORDER, "entered_at", "replaced_at", day)
    scored = score_reactions(linked, lookup, carry=["entered_at", "replaced_at"]).select(
        F.col("season").cast("long").alias("season"), "ack_score",
        first_edition("entered_at").alias("appears"), first_edition("replaced_at").alias("goes")) \
        .where("goes IS NULL OR appears < goes")
    turns = F.explode(F.array(F.struct(F.col("appears").alias("edition"), F.lit(1).alias("sign")),
                              F.struct(F.col("goes").alias("edition"), F.lit(-1).alias("sign"))))
    changes = scored.select("season", "ack_score", turns.alias("t")).where("t.edition IS NOT NULL") \
        .groupBy("t.edition", "season").agg(F.sum("t.sign").alias("n"),
                                            F.sum(F.col("t.sign") * F.col("ack_score")).alias("score"))
    so_far = Window.partitionBy("season").orderBy("edition")
    # One row for each week, however many entries there are.
    series = changes.groupBy("edition").agg(F.sum("n").alias("n"), F.sum("score").alias("score"))
    weeks = Window.orderBy("edition")
    series = series.select("edition", rounded_mean(F.sum("score").over(weeks), F.sum("n").over(weeks))
                           .alias("series_score"))
    return changes.withColumn("reactions", F.sum("n").over(so_far)) \
        .withColumn("score_sum", F.sum("score").over(so_far)).where("n != 0 OR score != 0") \
        .join(series, "edition").select(
            "edition", "season", "reactions", "score_sum",
            rounded_mean("score_sum", "reactions").alias("mean_ack_score"), "series_score")


def weekly_editions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of a season's score in the weekly editions, from the first to the last."""
    lookup = build_lookup(read_table(spark, base_dir, "vote_history"),
                          read_table(spark, base_dir, "castaway_details"))
    return edition_changes(read_table(spark, base_dir, "reaction_sheet"), lookup)


WEEKLY_EDITIONS_SQL = f"""
WITH versions AS (
  SELECT *, lead(entered_at) OVER (PARTITION BY season, vote ORDER BY entered_at, sheet_row) AS replaced_at
  FROM reaction_sheet WHERE season IS NOT NULL AND vote IS NOT NULL),
{reactions_cte('versions').replace('s.ack_quote,', 's.ack_quote, s.entered_at, s.replaced_at,')},
mondays AS (
  SELECT CAST(m AS DATE) AS edition, m AS t FROM generate_series(
    (SELECT date_trunc('week', min(CAST(entered_at AS TIMESTAMP))) FROM reaction_sheet),
    (SELECT date_trunc('week', max(CAST(entered_at AS TIMESTAMP))) + INTERVAL 7 DAY FROM reaction_sheet),
    INTERVAL 7 DAY) AS g(m)),
figures AS (
  SELECT edition, CAST(season AS BIGINT) AS season, count(*) AS reactions, CAST(sum(ack_score) AS BIGINT) AS score_sum
  FROM mondays JOIN reactions ON CAST(entered_at AS TIMESTAMP) <= t
                             AND (replaced_at IS NULL OR CAST(replaced_at AS TIMESTAMP) > t)
  GROUP BY ALL),
series AS (SELECT edition, CAST(sum(reactions) AS BIGINT) AS n, CAST(sum(score_sum) AS BIGINT) AS total
           FROM figures GROUP BY edition)
SELECT f.edition, f.season, f.reactions, f.score_sum,
       CAST({half_up('f.score_sum', 'f.reactions')} AS DOUBLE) / 100 AS mean_ack_score,
       CAST({half_up('s.total', 's.n')} AS DOUBLE) / 100 AS series_score
FROM figures f JOIN series s USING (edition)
LEFT JOIN figures b ON b.season = f.season AND b.edition = f.edition - INTERVAL 7 DAY
WHERE f.reactions <> coalesce(b.reactions, 0) OR f.score_sum <> coalesce(b.score_sum, 0)"""
