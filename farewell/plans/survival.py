"""How long players stay in the game, by personality type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewell.plans.repair import merge_details
from farewell.runtime import read_table


def last_seen(history: DataFrame) -> DataFrame:
    """For each ``version_season`` and ``castaway_id`` the last ``day`` on which the
    player was at a council, and whether they ``left`` there.

    Councils are ordered by their first line, so lines that are sent again late don't
    matter. Players without a day at their last council are left out."""
    councils = history.groupBy("council_id").agg(F.min("line_no").alias("began"))
    own = history.groupBy("version_season", "castaway_id", "council_id").agg(F.max("day").alias("day"))
    last = own.join(councils, "council_id").groupBy("version_season", "castaway_id").agg(
        F.max(F.struct("began", "council_id", "day")).alias("last")) \
        .select("version_season", "castaway_id", "last.council_id", "last.day").where("day IS NOT NULL")
    exits = history.select("council_id", F.col("voted_out_id").alias("castaway_id"),
                           F.lit(True).alias("left")).distinct()
    return last.join(exits, ["council_id", "castaway_id"], "left").select(
        "version_season", "castaway_id", "day", F.coalesce("left", F.lit(False)).alias("left"))


def staying_curve(seen: DataFrame, by: str) -> DataFrame:
    """The Kaplan-Meier estimate over ``seen`` (``day``, ``left``, ``by``): for each group and
    day on which somebody left, who was still there (``at_risk``), who left (``departures``)
    and the estimated share ``staying`` beyond that day. Players who never left count until
    they were last seen. Rows are first added up by day, so groups of any size are small."""
    days = seen.groupBy(by, "day").agg(F.count(F.lit(1)).alias("n"), F.count_if("left").alias("departures"))
    later = Window.partitionBy(by).orderBy(F.desc("day"))
    earlier = Window.partitionBy(by).orderBy("day")
    return days.withColumn("at_risk", F.sum("n").over(later)).where("departures > 0") \
        .withColumn("staying", F.product(1 - F.col("departures") / F.col("at_risk")).over(earlier)) \
        .select(by, "day", "at_risk", "departures", "staying")


def exit_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of players still in the game by day, for each personality type."""
    types = merge_details(read_table(spark, base_dir, "castaway_details")) \
        .select("castaway_id", "personality_type")
    return staying_curve(last_seen(read_table(spark, base_dir, "vote_history"))
                         .join(types, "castaway_id", "left"), "personality_type")


EXIT_SURVIVAL_SQL = """
WITH councils AS (SELECT council_id, min(line_no) AS began FROM vote_history GROUP BY 1),
last AS (
  SELECT DISTINCT h.version_season, h.castaway_id, h.council_id FROM vote_history h JOIN councils c USING (council_id)
  QUALIFY rank() OVER (PARTITION BY h.version_season, h.castaway_id ORDER BY c.began DESC) = 1),
types AS (
  SELECT castaway_id, CASE WHEN count(DISTINCT t) = 1 THEN min(t) END AS personality_type
  FROM (SELECT castaway_id, CASE WHEN personality_type NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', '<NA>')
                                 THEN personality_type END AS t FROM castaway_details) GROUP BY 1),
seen AS (
  SELECT t.personality_type, max(h.day) AS day,
         (h.council_id, h.castaway_id) IN (SELECT (council_id, voted_out_id) FROM vote_history) AS gone
  FROM vote_history h JOIN last USING (version_season, castaway_id, council_id) LEFT JOIN types t USING (castaway_id)
  GROUP BY h.version_season, h.castaway_id, h.council_id, t.personality_type HAVING max(h.day) IS NOT NULL),
days AS (
  SELECT a.personality_type, a.day, count(*) FILTER (WHERE a.gone) AS departures,
         (SELECT count(*) FROM seen b WHERE b.personality_type IS NOT DISTINCT FROM a.personality_type
                                        AND b.day >= a.day) AS at_risk
  FROM seen a GROUP BY 1, 2 HAVING count(*) FILTER (WHERE a.gone) > 0)
SELECT personality_type, day, at_risk, departures,
       product(1 - departures / at_risk) OVER (PARTITION BY personality_type ORDER BY day) AS staying
FROM days"""
