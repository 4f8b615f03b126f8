"""Scored reactions and tidy parting quotes.

Hand-coded sheet rows name an elimination by (season number, vote number).
They are joined to the numbered lookup, their flag tokens are decoded (only
the exact text 'TRUE' is true) and four of the flags are counted into a 0-4
score; ``acknowledge`` is coded separately and passes through unscored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.functions import decode_flag, flag_score, integer_text, normalize_text, numeric_value
from farewell.plans import schemas
from farewell.plans.lookup import build_lookup
from farewell.plans.sql import QUOTES_CTE, REACTIONS_CTE, clean_quote, is_true, score
from farewell.runtime import read_table, shared_dir
from farewell.sources import replace_published

FLAGS = ["acknowledge", "ack_gesture", "ack_speak", "ack_look", "ack_smile"]
SCORED_FLAGS = ["ack_gesture", "ack_speak", "ack_look", "ack_smile"]

REACTION_COLUMNS = [
    "season", "season_name", "vote", "episode", "castaway", "full_name", "castaway_id",
    "gender", "date_of_birth", "personality_type", "occupation", "acknowledge", "ack_look",
    "ack_speak", "ack_gesture", "ack_smile", "ack_quote", "ack_score",
]
QUOTE_COLUMNS = ["season", "season_name", "episode", "gender", "castaway_id", "castaway",
                 "full_name", "acknowledge", "ack_score", "ack_quote_clean"]


def decode_flags(sheet: DataFrame) -> DataFrame:
    """Replaces the five flag tokens with booleans and adds ``ack_score``."""
    decoded = sheet.withColumns({c: decode_flag(c) for c in FLAGS})
    return decoded.withColumn("ack_score", flag_score([F.col(c) for c in SCORED_FLAGS]))


def score_reactions(sheet: DataFrame, lookup: DataFrame, carry: list[str] = (),
                    lookup_carry: list[str] = ()) -> DataFrame:
    """Sheet rows inner-joined to lookup rows on (season as a number, vote),
    with decoded flags and the score. Null keys match nothing; repeated keys
    on either side multiply rows. ``carry`` sheet columns and then
    ``lookup_carry`` lookup columns follow the result's."""
    left = sheet.select(
        F.col("season").cast("double").alias("_season"), F.col("vote").alias("_vote"),
        "castaway", *FLAGS, "ack_quote", *carry)
    right = lookup.select(
        numeric_value("season").alias("_season"), F.col("vote").alias("_vote"),
        F.col("season").alias("_season_text"), F.col("episode").alias("_episode_text"),
        "season_name", "vote", "full_name", "castaway_id", "gender", "date_of_birth",
        "personality_type", "occupation", *lookup_carry)
    joined = left.join(right, ["_season", "_vote"], "inner")
    scored = decode_flags(joined).withColumns({
        "season": integer_text("_season_text"),
        "episode": integer_text("_episode_text"),
    })
    return scored.select(*REACTION_COLUMNS, *carry, *lookup_carry)


def extract_quotes(reactions: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Reactions whose raw quote is not exactly '' (null and spaces stay), with
    integer season and episode and the cleaned quote. ``carry`` columns follow."""
    kept = reactions.where(~F.col("ack_quote").eqNullSafe(F.lit("")))
    return kept.select(
        F.col("season").cast("long").alias("season"), "season_name",
        F.col("episode").cast("long").alias("episode"), "gender", "castaway_id", "castaway",
        "full_name", "acknowledge", "ack_score",
        normalize_text("ack_quote").alias("ack_quote_clean"), *carry)


def scored_reactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scored reactions built from the raw tables under ``base_dir``."""
    lookup = build_lookup(read_table(spark, base_dir, "vote_history"),
                          read_table(spark, base_dir, "castaway_details"))
    return score_reactions(read_table(spark, base_dir, "reaction_sheet"), lookup)


def reaction_scoring(spark: SparkSession, base_dir: str,
                     publish_base: str | None = None) -> DataFrame:
    """Hand-coded reactions joined to the numbered US eliminations and scored 0-4,
    published and returned as stored."""
    return replace_published(scored_reactions(spark, base_dir),
                             publish_base or f"{shared_dir(spark)}/reaction-scoring", "reactions",
                             schemas.struct(schemas.REACTIONS))


def cleaned_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned parting words of every scored reaction with a non-empty raw quote."""
    return extract_quotes(scored_reactions(spark, base_dir))


def parting_quotes(spark: SparkSession, base_dir: str,
                   publish_base: str | None = None) -> DataFrame:
    """The cleaned quotes, published and returned as stored."""
    return replace_published(cleaned_quotes(spark, base_dir),
                             publish_base or f"{shared_dir(spark)}/parting-quotes", "quotes",
                             schemas.struct(schemas.QUOTES))


def flag_decoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sheet row's five flags as booleans, with the 0-4 score."""
    sheet = read_table(spark, base_dir, "reaction_sheet").select("sheet_row", *FLAGS)
    return decode_flags(sheet).select("sheet_row", *FLAGS, "ack_score")


def quote_normalization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sheet quote beside its cleaned form; no row is dropped."""
    sheet = read_table(spark, base_dir, "reaction_sheet")
    return sheet.select("sheet_row", "ack_quote",
                        normalize_text("ack_quote").alias("ack_quote_clean"))


REACTION_SCORING_SQL = f"WITH {REACTIONS_CTE} SELECT * FROM reactions"

PARTING_QUOTES_SQL = f"WITH {QUOTES_CTE} SELECT * FROM quotes"

FLAG_DECODING_SQL = f"""
SELECT sheet_row, {is_true('acknowledge')} AS acknowledge, {is_true('ack_gesture')} AS ack_gesture,
       {is_true('ack_speak')} AS ack_speak, {is_true('ack_look')} AS ack_look,
       {is_true('ack_smile')} AS ack_smile, {score()} AS ack_score
FROM reaction_sheet"""

QUOTE_NORMALIZATION_SQL = f"""
SELECT sheet_row, ack_quote, {clean_quote('ack_quote')} AS ack_quote_clean FROM reaction_sheet"""
