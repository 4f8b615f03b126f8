"""Input checks that set rows aside before they are joined.

Each check job returns one row per failing row (or id) and reason; a row can
fail several checks. :func:`set_aside` stores the rows that pass every check apart
from the failures and their reasons, for later jobs to use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.functions import numeric_value
from farewell.plans.lookup import number_eliminations
from farewell.plans.reactions import FLAGS
from farewell.plans.sql import ELIMINATION_ORDER_CTE
from farewell.runtime import new_location, read_table

# Tokens a sheet flag may hold.
FLAG_TOKENS = ["TRUE", "FALSE", ""]

# Season and episode numbers as the vote log writes them: digits, maybe '.0'.
NUMBER_TEXT = r"^[0-9]+(\.0)?\z"

# Neighbouring vote-log lines that are checked together for repeated content.
BLOCK_LINES = 512

# Calendar dates as biographies write them.
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"

DETAIL_COLUMNS = ["castaway_id", "full_name", "castaway", "date_of_birth", "date_of_death",
                  "gender", "personality_type", "occupation", "hometown"]


def _checked(df: DataFrame, columns: list[str], checks: dict[str, F.Column]) -> DataFrame:
    """``columns`` of every row of ``df`` and the names of its true checks, ``reasons``."""
    tagged = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
                      lambda r: r.isNotNull())
    return df.select(*columns, tagged.alias("reasons"))


def set_aside(checked: DataFrame, location: str) -> DataFrame:
    """Stores checked rows in the new folder ``location`` in one pass: those without
    reasons under ``outcome=clean``, the others under ``outcome=quarantine``. Returns
    the stored rows."""
    outcome = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    tagged = checked.withColumn("outcome", outcome)
    tagged.write.partitionBy("outcome").parquet(location)
    return checked.sparkSession.read.schema(tagged.schema).parquet(location)


def failures(stored: DataFrame, key: str) -> DataFrame:
    """One row per quarantined row and reason."""
    return stored.where("outcome = 'quarantine'").select(key, F.explode("reasons").alias("reason"))


def check_sheet(sheet: DataFrame, eliminations: DataFrame) -> DataFrame:
    missing_key = F.col("season").isNull() | F.col("vote").isNull()
    bad_flag = reduce(lambda a, b: a | b,
                      [~F.coalesce(F.col(c).isin(*FLAG_TOKENS), F.lit(False)) for c in FLAGS])
    # Per-key counts are pre-aggregated, so a key entered many times costs one
    # row here; AQE splits the join if one key holds many sheet rows.
    counts = sheet.where(~missing_key).groupBy("season", "vote").agg(
        F.count(F.lit(1)).alias("_entries"))
    known = eliminations.select(numeric_value("season").alias("_s"), F.col("vote").alias("_v")) \
        .where(F.col("_s").isNotNull()).distinct().withColumn("_known", F.lit(True))
    flagged = sheet.join(counts, ["season", "vote"], "left").join(
        known, (F.col("season").cast("double") == F.col("_s")) & (F.col("vote") == F.col("_v")),
        "left")
    return _checked(flagged, sheet.columns, {
        "missing_key": missing_key,
        "bad_flag": bad_flag,
        "duplicate_key": ~missing_key & (F.col("_entries") > 1),
        "no_elimination": ~missing_key & F.col("_known").isNull(),
    })


def sheet_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheet rows with missing keys, unreadable flags, repeated keys or no elimination."""
    sheet = read_table(spark, base_dir, "reaction_sheet")
    checked = check_sheet(sheet, number_eliminations(read_table(spark, base_dir, "vote_history")))
    return failures(set_aside(checked, new_location(spark, "checked-sheet")), "sheet_row")


def check_history(history: DataFrame, franchises: DataFrame) -> DataFrame:
    content = [c for c in history.columns if c != "line_no"]
    # Lines are compared by a digest of their content, which is far shorter to exchange.
    digest = F.unhex(F.md5(F.to_json(F.struct(*content)))).alias("_content")
    lines = history.select("line_no", digest)
    # The earliest line of each content that occurs again; later lines repeat it.
    firsts = lines.groupBy("_content").agg(
        F.min("line_no").alias("_first"), F.max("line_no").alias("_last")) \
        .where(F.col("_first") < F.col("_last"))
    # Whole lines are exchanged in blocks, as neighbours are alike and so stay well compressed.
    block = F.floor(F.col("line_no") / F.lit(BLOCK_LINES)).alias("_block")
    repeats = lines.join(firsts, "_content").where(F.col("line_no") > F.col("_first")) \
        .groupBy(block).agg(F.collect_set(F.struct("line_no", "_content")).alias("_repeats"))
    codes = franchises.select(F.col("version").alias("_code")).distinct()
    flagged = history.select("*", block).join(repeats, "_block", "left") \
        .join(codes, F.col("version") == F.col("_code"), "left")
    repeated = F.array_contains(F.col("_repeats.line_no"), F.col("line_no")) \
        & F.array_contains("_repeats", F.struct("line_no", digest))
    bad_number = (~F.coalesce(F.col("season").rlike(NUMBER_TEXT), F.lit(False))
                  | ~F.coalesce(F.col("episode").rlike(NUMBER_TEXT), F.lit(False)))
    return _checked(flagged, history.columns, {
        "bad_version": F.col("_code").isNull(),
        "bad_number": bad_number,
        "missing_voted_out": F.col("voted_out_id").isNull(),
        "repeated_line": F.coalesce(repeated, F.lit(False)),
    })


def history_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vote-log lines with unknown franchise codes, malformed numbers, no
    eliminated person, or content repeated from an earlier line."""
    checked = check_history(read_table(spark, base_dir, "vote_history"),
                            read_table(spark, base_dir, "franchises"))
    return failures(set_aside(checked, new_location(spark, "checked-votes")), "line_no")


def details_reasons(details: DataFrame) -> DataFrame:
    dob = F.col("date_of_birth")
    valid = dob.rlike(DATE_TEXT) & F.try_to_date(dob, "yyyy-MM-dd").isNotNull()
    bad_date = dob.isNotNull() & (dob != F.lit("NA")) & ~F.coalesce(valid, F.lit(False))
    na_text = reduce(lambda a, b: a | b,
                     [F.coalesce(F.col(c) == F.lit("NA"), F.lit(False)) for c in DETAIL_COLUMNS])
    per_id = details.groupBy("castaway_id").agg(
        F.count(F.lit(1)).alias("duplicate_id"), F.count_if(bad_date).alias("bad_date"),
        F.count_if(na_text).alias("na_text"))
    stacked = per_id.selectExpr(
        "castaway_id", "stack(3, 'duplicate_id', IF(duplicate_id > 1, duplicate_id, 0), "
        "'bad_date', bad_date, 'na_text', na_text) AS (reason, rows)")
    return stacked.where(F.col("rows") > 0)


def details_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per biography id: repeated ids, impossible birth dates and 'NA' placeholders."""
    location = new_location(spark, "quarantined-details")
    details_reasons(read_table(spark, base_dir, "castaway_details")).write.parquet(location)
    return spark.read.parquet(location)


SHEET_VALIDATION_SQL = f"""WITH {ELIMINATION_ORDER_CTE},
c AS (SELECT season, vote, count(*) AS n FROM reaction_sheet WHERE season IS NOT NULL AND vote IS NOT NULL GROUP BY 1, 2),
f AS (
  SELECT s.sheet_row, s.season IS NULL OR s.vote IS NULL AS missing_key,
         {' OR '.join(f"coalesce(s.{c} NOT IN ('TRUE', 'FALSE', ''), true)" for c in FLAGS)} AS bad_flag,
         coalesce(c.n, 0) > 1 AS dup,
         s.season IS NOT NULL AND s.vote IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM elimination_order e WHERE TRY_CAST(e.season AS DOUBLE) = s.season AND e.vote = s.vote) AS orphan
  FROM reaction_sheet s LEFT JOIN c ON c.season = s.season AND c.vote = s.vote)
SELECT sheet_row, 'missing_key' AS reason FROM f WHERE missing_key
UNION ALL SELECT sheet_row, 'bad_flag' FROM f WHERE bad_flag
UNION ALL SELECT sheet_row, 'duplicate_key' FROM f WHERE dup
UNION ALL SELECT sheet_row, 'no_elimination' FROM f WHERE orphan"""

HISTORY_VALIDATION_SQL = """
WITH f AS (
  SELECT line_no, version NOT IN (SELECT version FROM franchises) OR version IS NULL AS bad_version,
         NOT coalesce(regexp_full_match(season, '[0-9]+(\\.0)?'), false)
           OR NOT coalesce(regexp_full_match(episode, '[0-9]+(\\.0)?'), false) AS bad_number,
         voted_out_id IS NULL AS missing,
         line_no > min(line_no) OVER (PARTITION BY version, version_season, season_name, season, episode, day,
           tribe_status, tribe, castaway, castaway_id, immunity, vote, vote_id, nullified, tie, voted_out,
           voted_out_id, vote_order, council_id) AS repeated
  FROM vote_history)
SELECT line_no, 'bad_version' AS reason FROM f WHERE bad_version
UNION ALL SELECT line_no, 'bad_number' FROM f WHERE bad_number
UNION ALL SELECT line_no, 'missing_voted_out' FROM f WHERE missing
UNION ALL SELECT line_no, 'repeated_line' FROM f WHERE repeated"""

DETAILS_VALIDATION_SQL = f"""
WITH f AS (
  SELECT castaway_id,
         date_of_birth IS NOT NULL AND date_of_birth <> 'NA' AND NOT coalesce(
           regexp_full_match(date_of_birth, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
           AND try_strptime(date_of_birth, '%Y-%m-%d') IS NOT NULL, false) AS bad_date,
         {' OR '.join(f"coalesce({c} = 'NA', false)" for c in DETAIL_COLUMNS)} AS na_text
  FROM castaway_details),
g AS (SELECT castaway_id, count(*) AS n, count(*) FILTER (WHERE bad_date) AS bd,
             count(*) FILTER (WHERE na_text) AS na FROM f GROUP BY castaway_id)
SELECT castaway_id, 'duplicate_id' AS reason, n AS rows FROM g WHERE n > 1
UNION ALL SELECT castaway_id, 'bad_date', bd FROM g WHERE bd > 0
UNION ALL SELECT castaway_id, 'na_text', na FROM g WHERE na > 0"""
