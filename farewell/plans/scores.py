"""Reports over the scored reactions: by person, personality, gender, age,
vote number, era, country and season, and consistency checks of the coding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewell.functions import casefold, integer_text, numeric_value, strip_whitespace
from farewell.operators.sequence import global_row_number
from farewell.plans.lookup import build_lookup
from farewell.plans.reactions import score_reactions, scored_reactions
from farewell.plans.sql import ELIMINATION_ORDER_CTE, REACTIONS_CTE, SUMMARY_CTE, WS, is_true, score
from farewell.plans.summary import (
    season_totals, series_scalar, summarize_seasons, summarize_totals,
)
from farewell.runtime import read_table


def _mean(total: str = "ack_score"):
    return F.avg(F.col(total).cast("double"))


def _series_mean(reactions: DataFrame):
    n_all, sum_all = series_scalar(season_totals(reactions))
    return F.try_divide(sum_all, n_all)


def _us_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "seasons").where(F.col("version") == F.lit("US"))


def _valid_date(c: str):
    """The date written exactly YYYY-MM-DD, or null ('NA', junk, 2023-02-30)."""
    return F.when(F.col(c).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(F.col(c), "yyyy-MM-dd"))


def personality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score per personality type ('NA' joins the null group) against the series mean."""
    rs = scored_reactions(spark, base_dir)
    ptype = F.when(F.col("personality_type") == F.lit("NA"), F.lit(None)) \
        .otherwise(F.col("personality_type"))
    grouped = rs.groupBy(ptype.alias("personality_type")).agg(
        F.count(F.lit(1)).alias("reactions"), _mean().alias("mean_ack_score"))
    return grouped.withColumn("diff", F.col("mean_ack_score") - _series_mean(rs))


def gender_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score per gender text against the series mean."""
    rs = scored_reactions(spark, base_dir)
    grouped = rs.groupBy("gender").agg(F.count(F.lit(1)).alias("reactions"),
                                       _mean().alias("mean_ack_score"))
    return grouped.withColumn("diff", F.col("mean_ack_score") - _series_mean(rs))


def score_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score per ten-year band of age at the season's premiere."""
    rs = scored_reactions(spark, base_dir).withColumn("_season", F.col("season").cast("long"))
    facts = _us_seasons(spark, base_dir).select(F.col("season").alias("_season"), "premiered")
    dated = rs.join(facts, "_season", "left").withColumn("_dob", _valid_date("date_of_birth"))
    p, d = F.col("premiered"), F.col("_dob")
    before_birthday = (F.month(p) < F.month(d)) | (
        (F.month(p) == F.month(d)) & (F.dayofmonth(p) < F.dayofmonth(d)))
    age = F.year(p) - F.year(d) - F.when(before_birthday, 1).otherwise(0)
    band = (F.floor(age / 10) * 10).cast("long")
    return dated.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("reactions"), _mean().alias("mean_ack_score"))


def score_by_vote_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score and share acknowledging by position of the exit in the season."""
    rs = scored_reactions(spark, base_dir)
    return rs.groupBy("vote").agg(
        F.count(F.lit(1)).alias("reactions"), _mean().alias("mean_ack_score"),
        F.avg(F.col("acknowledge").cast("double")).alias("acknowledged"))


def castaway_careers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person: reactions, seasons, mean and best score, first and last season."""
    rs = scored_reactions(spark, base_dir).withColumn("_season", F.col("season").cast("long"))
    return rs.groupBy("castaway_id").agg(
        F.count(F.lit(1)).alias("reactions"),
        F.countDistinct("_season").alias("seasons"),
        _mean().alias("mean_ack_score"),
        F.max("ack_score").alias("best_score"),
        F.min("_season").alias("first_season"),
        F.max("_season").alias("last_season"))


def acknowledge_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reactions whose overall mark contradicts the four detailed flags."""
    rs = scored_reactions(spark, base_dir)
    kind = (F.when(F.col("acknowledge") & (F.col("ack_score") == 0), F.lit("ack_without_flags"))
            .when(~F.col("acknowledge") & (F.col("ack_score") > 0), F.lit("flags_without_ack")))
    return rs.select("season", "vote", "castaway_id", "acknowledge", "ack_score",
                     kind.alias("kind")).where(F.col("kind").isNotNull())


def score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reactions at each score per season, with the share of the season."""
    rs = scored_reactions(spark, base_dir)
    counts = rs.groupBy(F.col("season").cast("long").alias("season"), "ack_score") \
        .agg(F.count(F.lit(1)).alias("reactions"))
    # At most five rows per season, so this window sorts aggregates, not reactions.
    season_rows = F.sum("reactions").over(Window.partitionBy("season"))
    return counts.withColumn("share", F.col("reactions") / season_rows)


def era_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reactions grouped by the decade their season premiered (null without season facts)."""
    rs = scored_reactions(spark, base_dir).withColumn("_season", F.col("season").cast("long"))
    facts = _us_seasons(spark, base_dir).select(F.col("season").alias("_season"), "premiered")
    decade = (F.floor(F.year("premiered") / 10) * 10).cast("long")
    return rs.join(facts, "_season", "left").groupBy(decade.alias("decade")).agg(
        F.countDistinct("_season").alias("seasons"), F.count(F.lit(1)).alias("reactions"),
        _mean().alias("mean_ack_score"))


def seasons_without_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seasons with scored reactions but no US season facts."""
    totals = season_totals(scored_reactions(spark, base_dir))
    facts = _us_seasons(spark, base_dir).select("season")
    return totals.join(facts, "season", "left_anti").select("season", "reactions")


# The four scored flags in alphabetical order; co-occurrence pairs follow it.
PAIR_FLAGS = ["ack_gesture", "ack_look", "ack_smile", "ack_speak"]


def flag_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """For the six pairs of scored flags: rows with both true, rows with either."""
    rs = scored_reactions(spark, base_dir)
    pairs = [(a, b) for i, a in enumerate(PAIR_FLAGS) for b in PAIR_FLAGS[i + 1:]]
    sums = []
    for a, b in pairs:
        sums.append(F.count_if(F.col(a) & F.col(b)).alias(f"{a}__{b}__both"))
        sums.append(F.count_if(F.col(a) | F.col(b)).alias(f"{a}__{b}__either"))
    one = rs.agg(*sums)
    stacked = ", ".join(f"'{a}', '{b}', `{a}__{b}__both`, `{a}__{b}__either`" for a, b in pairs)
    return one.selectExpr(f"stack({len(pairs)}, {stacked}) AS (flag_a, flag_b, both, either)")


def flag_rates_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season: reactions and the share of rows with each flag true."""
    rs = scored_reactions(spark, base_dir)
    names = {"acknowledge": "acknowledge_rate", "ack_gesture": "gesture_rate",
             "ack_speak": "speak_rate", "ack_look": "look_rate", "ack_smile": "smile_rate"}
    return rs.groupBy(F.col("season").cast("long").alias("season")).agg(
        F.count(F.lit(1)).alias("reactions"),
        *[F.avg(F.col(c).cast("double")).alias(n) for c, n in names.items()])


def quote_presence_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season: how often a parting quote is on record, and speaking without one."""
    rs = scored_reactions(spark, base_dir)
    stripped = strip_whitespace("ack_quote")
    has_quote = stripped.isNotNull() & (stripped != F.lit(""))
    with_quote = rs.withColumn("_q", has_quote)
    return with_quote.groupBy(F.col("season").cast("long").alias("season")).agg(
        F.count(F.lit(1)).alias("reactions"), F.count_if("_q").alias("with_quote"),
        (F.count_if("_q") / F.count(F.lit(1))).alias("share"),
        F.count_if(F.col("ack_speak") & ~F.col("_q")).alias("speak_without_quote"))


def castaway_name_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored rows whose typed name is not the person the lookup says left,
    ignoring outer whitespace and case; a null on either side is a mismatch."""
    lookup = build_lookup(read_table(spark, base_dir, "vote_history"),
                          read_table(spark, base_dir, "castaway_details"))
    sheet = read_table(spark, base_dir, "reaction_sheet")
    left = sheet.select(F.col("season").cast("double").alias("_season"),
                        F.col("vote").alias("_vote"), "castaway")
    right = lookup.select(numeric_value("season").alias("_season"), F.col("vote").alias("_vote"),
                          "season", "vote", "voted_out")
    pairs = left.join(right, ["_season", "_vote"], "inner")
    a, b = casefold(strip_whitespace("castaway")), casefold(strip_whitespace("voted_out"))
    return pairs.where(~a.eqNullSafe(b) | a.isNull() | b.isNull()).select(
        integer_text("season").alias("season"), "vote", "castaway", "voted_out")


def _season_summary_with_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    totals = season_totals(scored_reactions(spark, base_dir))
    return summarize_totals(totals, read_table(spark, base_dir, "seasons"),
                            keep=["reactions", "score_sum"])


def seasons_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season summary rows grouped by country of filming."""
    rows = _season_summary_with_totals(spark, base_dir)
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("seasons"), F.sum("reactions").cast("long").alias("reactions"),
        (F.sum("score_sum") / F.sum("reactions")).alias("mean_ack_score"))


def season_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense rank of seasons by rounded mean score, highest first.

    The rounded mean takes at most 401 values (0.00 to 4.00), so ranking the
    distinct values needs one small task, and the ranks are broadcast back."""
    rs = scored_reactions(spark, base_dir)
    summary = summarize_seasons(rs, read_table(spark, base_dir, "seasons")) \
        .select("season", "mean_ack_score")
    values = summary.select("mean_ack_score").distinct()
    ranks = values.withColumn(
        "season_rank", F.dense_rank().over(Window.orderBy(F.desc("mean_ack_score"))).cast("long"))
    return summary.join(F.broadcast(ranks), "mean_ack_score", "inner") \
        .select("season", "mean_ack_score", "season_rank")


def top_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten seasons with the highest rounded mean score, ties to the smaller season."""
    rs = scored_reactions(spark, base_dir)
    summary = summarize_seasons(rs, read_table(spark, base_dir, "seasons"))
    order = [F.desc("mean_ack_score"), F.asc("season")]
    # A distributed top-k (per-partition top ten, then merged); the window
    # below only numbers the ten rows kept.
    top = summary.orderBy(*order).limit(10)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
        "season", "season_name", "mean_ack_score")


PERSONALITY_SCORES_SQL = f"""WITH {REACTIONS_CTE},
b AS (SELECT sum(ack_score) / count(*) AS m FROM reactions)
SELECT CASE WHEN personality_type = 'NA' THEN NULL ELSE personality_type END AS personality_type,
       count(*) AS reactions, avg(ack_score) AS mean_ack_score, avg(ack_score) - any_value(b.m) AS diff
FROM reactions, b GROUP BY 1"""

GENDER_SCORES_SQL = f"""WITH {REACTIONS_CTE},
b AS (SELECT sum(ack_score) / count(*) AS m FROM reactions)
SELECT gender, count(*) AS reactions, avg(ack_score) AS mean_ack_score,
       avg(ack_score) - any_value(b.m) AS diff
FROM reactions, b GROUP BY 1"""

SCORE_BY_AGE_BAND_SQL = f"""WITH {REACTIONS_CTE},
d AS (
  SELECT r.ack_score, s.premiered,
         CASE WHEN regexp_full_match(r.date_of_birth, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
              THEN TRY_CAST(try_strptime(r.date_of_birth, '%Y-%m-%d') AS DATE) END AS dob
  FROM reactions r LEFT JOIN seasons s ON s.version = 'US' AND s.season = CAST(r.season AS BIGINT)),
a AS (
  SELECT ack_score,
         year(premiered) - year(dob)
           - CASE WHEN month(premiered) < month(dob)
                    OR (month(premiered) = month(dob) AND day(premiered) < day(dob)) THEN 1 ELSE 0 END AS age
  FROM d)
SELECT CAST(floor(age / 10) * 10 AS BIGINT) AS band, count(*) AS reactions, avg(ack_score) AS mean_ack_score
FROM a GROUP BY 1"""

SCORE_BY_VOTE_NUMBER_SQL = f"""WITH {REACTIONS_CTE}
SELECT vote, count(*) AS reactions, avg(ack_score) AS mean_ack_score,
       avg(CAST(acknowledge AS DOUBLE)) AS acknowledged
FROM reactions GROUP BY vote"""

CASTAWAY_CAREERS_SQL = f"""WITH {REACTIONS_CTE}
SELECT castaway_id, count(*) AS reactions, count(DISTINCT CAST(season AS BIGINT)) AS seasons,
       avg(ack_score) AS mean_ack_score, max(ack_score) AS best_score,
       min(CAST(season AS BIGINT)) AS first_season, max(CAST(season AS BIGINT)) AS last_season
FROM reactions GROUP BY castaway_id"""

ACKNOWLEDGE_DISAGREEMENT_SQL = f"""WITH {REACTIONS_CTE}
SELECT season, vote, castaway_id, acknowledge, ack_score,
       CASE WHEN acknowledge THEN 'ack_without_flags' ELSE 'flags_without_ack' END AS kind
FROM reactions WHERE (acknowledge AND ack_score = 0) OR (NOT acknowledge AND ack_score > 0)"""

SCORE_DISTRIBUTION_SQL = f"""WITH {REACTIONS_CTE},
c AS (SELECT CAST(season AS BIGINT) AS season, ack_score, count(*) AS reactions FROM reactions GROUP BY 1, 2)
SELECT season, ack_score, reactions, reactions / sum(reactions) OVER (PARTITION BY season) AS share FROM c"""

ERA_COMPARISON_SQL = f"""WITH {REACTIONS_CTE}
SELECT CAST(floor(year(s.premiered) / 10) * 10 AS BIGINT) AS decade,
       count(DISTINCT CAST(r.season AS BIGINT)) AS seasons, count(*) AS reactions,
       avg(r.ack_score) AS mean_ack_score
FROM reactions r LEFT JOIN seasons s ON s.version = 'US' AND s.season = CAST(r.season AS BIGINT)
GROUP BY 1"""

SEASONS_WITHOUT_DIMENSION_SQL = f"""WITH {REACTIONS_CTE}
SELECT CAST(season AS BIGINT) AS season, count(*) AS reactions FROM reactions r
WHERE NOT EXISTS (SELECT 1 FROM seasons s WHERE s.version = 'US' AND s.season = CAST(r.season AS BIGINT))
GROUP BY 1"""

FLAG_COOCCURRENCE_SQL = f"""WITH {REACTIONS_CTE},
p AS (SELECT * FROM (VALUES ('ack_gesture', 'ack_look'), ('ack_gesture', 'ack_smile'),
        ('ack_gesture', 'ack_speak'), ('ack_look', 'ack_smile'), ('ack_look', 'ack_speak'),
        ('ack_smile', 'ack_speak')) v(flag_a, flag_b)),
u AS (SELECT {', '.join(PAIR_FLAGS)} FROM reactions)
SELECT flag_a, flag_b,
  count(*) FILTER (WHERE (CASE flag_a WHEN 'ack_gesture' THEN ack_gesture WHEN 'ack_look' THEN ack_look
        WHEN 'ack_smile' THEN ack_smile ELSE ack_speak END)
      AND (CASE flag_b WHEN 'ack_gesture' THEN ack_gesture WHEN 'ack_look' THEN ack_look
        WHEN 'ack_smile' THEN ack_smile ELSE ack_speak END)) AS both,
  count(*) FILTER (WHERE (CASE flag_a WHEN 'ack_gesture' THEN ack_gesture WHEN 'ack_look' THEN ack_look
        WHEN 'ack_smile' THEN ack_smile ELSE ack_speak END)
      OR (CASE flag_b WHEN 'ack_gesture' THEN ack_gesture WHEN 'ack_look' THEN ack_look
        WHEN 'ack_smile' THEN ack_smile ELSE ack_speak END)) AS either
FROM p CROSS JOIN u GROUP BY flag_a, flag_b"""

FLAG_RATES_BY_SEASON_SQL = f"""WITH {REACTIONS_CTE}
SELECT CAST(season AS BIGINT) AS season, count(*) AS reactions,
       avg(CAST(acknowledge AS DOUBLE)) AS acknowledge_rate, avg(CAST(ack_gesture AS DOUBLE)) AS gesture_rate,
       avg(CAST(ack_speak AS DOUBLE)) AS speak_rate, avg(CAST(ack_look AS DOUBLE)) AS look_rate,
       avg(CAST(ack_smile AS DOUBLE)) AS smile_rate
FROM reactions GROUP BY 1"""

QUOTE_PRESENCE_BY_SEASON_SQL = f"""WITH {REACTIONS_CTE},
q AS (SELECT *, coalesce(regexp_replace(ack_quote, '^{WS}+|{WS}+$', '', 'g'), '') <> '' AS has_q FROM reactions)
SELECT CAST(season AS BIGINT) AS season, count(*) AS reactions, count(*) FILTER (WHERE has_q) AS with_quote,
       (count(*) FILTER (WHERE has_q)) / count(*) AS share,
       count(*) FILTER (WHERE ack_speak AND NOT has_q) AS speak_without_quote
FROM q GROUP BY 1"""

SEASONS_BY_COUNTRY_SQL = f"""WITH {SUMMARY_CTE}
SELECT ss.country, count(*) AS seasons, CAST(sum(p.n) AS BIGINT) AS reactions, sum(p.total) / sum(p.n) AS mean_ack_score
FROM season_summary ss JOIN per_season p ON p.season = ss.season GROUP BY ss.country"""

SEASON_RANKING_SQL = f"""WITH {SUMMARY_CTE}
SELECT season, mean_ack_score, dense_rank() OVER (ORDER BY mean_ack_score DESC) AS season_rank
FROM season_summary"""

TOP_SEASONS_SQL = f"""WITH {SUMMARY_CTE}
SELECT row_number() OVER (ORDER BY mean_ack_score DESC, season) AS position, season, season_name, mean_ack_score
FROM season_summary ORDER BY mean_ack_score DESC, season LIMIT 10"""


# Seasons in each moving mean: the season and up to this many before it.
TREND_WINDOW = 5


def season_trend(spark: SparkSession, base_dir: str, width: int = TREND_WINDOW) -> DataFrame:
    """Moving mean of the unrounded season means over the season and up to
    ``width - 1`` seasons before it, in premiere order (ties by season).

    Seasons are numbered in that order with a distributed row number; each
    season's mean is then sent to the ``width`` windows it belongs to and
    averaged per window, so no step gathers all seasons on one task."""
    rs = scored_reactions(spark, base_dir)
    totals = season_totals(rs)
    seasons = read_table(spark, base_dir, "seasons")
    summary = summarize_seasons(rs, seasons).select("season")
    premiered = seasons.where(F.col("version") == F.lit("US")).select("season", "premiered")
    rows = summary.join(premiered, "season").join(totals, "season").withColumn(
        "_mean", F.col("score_sum") / F.col("reactions"))
    ranked = global_row_number(rows.select("season", "premiered", "_mean"),
                               ["premiered", "season"], "_rank")
    spread = ranked.select(F.explode(F.sequence(F.col("_rank"), F.col("_rank") + (width - 1)))
                           .alias("_rank"), "_mean")
    windows = spread.groupBy("_rank").agg(F.avg("_mean").alias("moving_mean"),
                                          F.count(F.lit(1)).alias("seasons_in_window"))
    return ranked.join(windows, "_rank").select("season", "premiered", "moving_mean",
                                                "seasons_in_window")


SEASON_TREND_SQL = f"""WITH {SUMMARY_CTE},
m AS (SELECT ss.season, s.premiered, p.total / p.n AS m FROM season_summary ss
      JOIN per_season p ON p.season = ss.season
      JOIN seasons s ON s.version = 'US' AND s.season = ss.season)
SELECT season, premiered,
       avg(m) OVER (ORDER BY premiered, season ROWS BETWEEN {TREND_WINDOW - 1} PRECEDING AND CURRENT ROW) AS moving_mean,
       count(*) OVER (ORDER BY premiered, season ROWS BETWEEN {TREND_WINDOW - 1} PRECEDING AND CURRENT ROW) AS seasons_in_window
FROM m"""


def tribe_status_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reaction scores by the tribe phase (original, swapped, merged) recorded
    on the first vote-log line of the council where the person left."""
    lookup = build_lookup(read_table(spark, base_dir, "vote_history"),
                          read_table(spark, base_dir, "castaway_details"), carry=["tribe_status"])
    rs = score_reactions(read_table(spark, base_dir, "reaction_sheet"), lookup,
                         lookup_carry=["tribe_status"])
    return rs.groupBy("tribe_status").agg(
        F.count(F.lit(1)).alias("reactions"), _mean().alias("mean_ack_score"),
        F.avg(F.col("acknowledge").cast("double")).alias("acknowledged"))


def jury_phase_reactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reaction scores of people voted out before the jury phase against those
    who joined the jury: with n_cast, n_finalists and n_jury of the US season,
    the last n_jury people voted out before the final are jurors. Seasons
    without those facts form the null phase."""
    rs = scored_reactions(spark, base_dir).withColumn("_season", F.col("season").cast("long"))
    facts = _us_seasons(spark, base_dir).select(
        F.col("season").alias("_season"), "n_cast", "n_finalists", "n_jury")
    first_juror = F.col("n_cast") - F.col("n_finalists") - F.col("n_jury") + 1
    phase = F.when(first_juror.isNull(), F.lit(None)) \
        .when(F.col("vote") >= first_juror, F.lit("jury")).otherwise(F.lit("pre_jury"))
    return rs.join(facts, "_season", "left").groupBy(phase.alias("phase")).agg(
        F.count(F.lit(1)).alias("reactions"), _mean().alias("mean_ack_score"),
        F.avg(F.col("acknowledge").cast("double")).alias("acknowledged"))


TRIBE_STATUS_SCORES_SQL = f"""WITH {ELIMINATION_ORDER_CTE},
phased AS (SELECT e.*, h.tribe_status FROM elimination_order e LEFT JOIN vote_history h ON h.line_no = e.first_line),
lookup AS (SELECT p.season, p.vote, p.episode, p.tribe_status, d.castaway_id FROM phased p
           JOIN castaway_details d ON p.voted_out_id IS NOT DISTINCT FROM d.castaway_id),
r AS (SELECT l.tribe_status, {is_true('s.acknowledge')} AS acknowledge, {score('s.')} AS ack_score
      FROM reaction_sheet s JOIN lookup l ON s.season = TRY_CAST(l.season AS DOUBLE) AND s.vote = l.vote)
SELECT tribe_status, count(*) AS reactions, avg(ack_score) AS mean_ack_score,
       avg(CAST(acknowledge AS DOUBLE)) AS acknowledged
FROM r GROUP BY tribe_status"""

JURY_PHASE_REACTIONS_SQL = f"""WITH {REACTIONS_CTE},
j AS (SELECT r.*, s.n_cast - s.n_finalists - s.n_jury + 1 AS first_juror FROM reactions r
      LEFT JOIN seasons s ON s.version = 'US' AND s.season = CAST(r.season AS BIGINT))
SELECT CASE WHEN first_juror IS NULL THEN NULL WHEN vote >= first_juror THEN 'jury' ELSE 'pre_jury' END AS phase,
       count(*) AS reactions, avg(ack_score) AS mean_ack_score, avg(CAST(acknowledge AS DOUBLE)) AS acknowledged
FROM j GROUP BY 1"""


def returnee_reaction_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """For people with scored reactions in two or more seasons: their mean
    score in the first and in the last of those seasons, and the change."""
    rs = scored_reactions(spark, base_dir).withColumn("_season", F.col("season").cast("long"))
    per_season = rs.groupBy("castaway_id", "_season").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("ack_score").alias("_sum"))
    entry = F.struct("_season", (F.col("_sum") / F.col("_n")).alias("_mean"))
    ends = per_season.groupBy("castaway_id").agg(
        F.count(F.lit(1)).alias("seasons"), F.min(entry).alias("_first"), F.max(entry).alias("_last"))
    return ends.where(F.col("seasons") >= 2).select(
        "castaway_id", "seasons", F.col("_first._season").alias("first_season"),
        F.col("_last._season").alias("last_season"), F.col("_first._mean").alias("first_mean"),
        F.col("_last._mean").alias("last_mean"),
        (F.col("_last._mean") - F.col("_first._mean")).alias("change"))


RETURNEE_REACTION_CHANGE_SQL = f"""WITH {REACTIONS_CTE},
p AS (SELECT castaway_id, CAST(season AS BIGINT) AS season, avg(ack_score) AS m
      FROM reactions GROUP BY 1, 2),
e AS (SELECT castaway_id, count(*) AS seasons, min(season) AS first_season, max(season) AS last_season
      FROM p GROUP BY castaway_id HAVING count(*) >= 2)
SELECT e.castaway_id, e.seasons, e.first_season, e.last_season, f.m AS first_mean, l.m AS last_mean,
       l.m - f.m AS change
FROM e JOIN p f ON f.castaway_id IS NOT DISTINCT FROM e.castaway_id AND f.season = e.first_season
JOIN p l ON l.castaway_id IS NOT DISTINCT FROM e.castaway_id AND l.season = e.last_season"""
