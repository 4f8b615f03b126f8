"""Column types of the inputs and published outputs, as DDL."""

from pyspark.sql.types import StructType

VOTE_HISTORY = (
    "line_no BIGINT, version STRING, version_season STRING, season_name STRING, season STRING, "
    "episode STRING, day BIGINT, tribe_status STRING, tribe STRING, castaway STRING, "
    "castaway_id STRING, immunity STRING, vote STRING, vote_id STRING, nullified BOOLEAN, "
    "tie BOOLEAN, voted_out STRING, voted_out_id STRING, vote_order BIGINT, council_id BIGINT")

# The vote log as delivered in CSV files: no line numbers.
VOTE_LOG_CSV = VOTE_HISTORY.replace("line_no BIGINT, ", "")

CASTAWAY_DETAILS = (
    "castaway_id STRING, full_name STRING, castaway STRING, date_of_birth STRING, "
    "date_of_death STRING, gender STRING, personality_type STRING, occupation STRING, "
    "hometown STRING")

REACTION_SHEET = (
    "sheet_row BIGINT, season BIGINT, vote BIGINT, castaway STRING, acknowledge STRING, "
    "ack_gesture STRING, ack_speak STRING, ack_look STRING, ack_smile STRING, ack_quote STRING, "
    "coder STRING, entered_at TIMESTAMP")

LOOKUP = (
    "season STRING, season_name STRING, episode STRING, voted_out STRING, voted_out_id STRING, "
    "version STRING, vote BIGINT, castaway_id STRING, full_name STRING, date_of_birth STRING, "
    "gender STRING, personality_type STRING, occupation STRING")

REACTIONS = (
    "season STRING, season_name STRING, vote BIGINT, episode STRING, castaway STRING, "
    "full_name STRING, castaway_id STRING, gender STRING, date_of_birth STRING, "
    "personality_type STRING, occupation STRING, acknowledge BOOLEAN, ack_look BOOLEAN, "
    "ack_speak BOOLEAN, ack_gesture BOOLEAN, ack_smile BOOLEAN, ack_quote STRING, "
    "ack_score BIGINT")

QUOTES = (
    "season BIGINT, season_name STRING, episode BIGINT, gender STRING, castaway_id STRING, "
    "castaway STRING, full_name STRING, acknowledge BOOLEAN, ack_score BIGINT, "
    "ack_quote_clean STRING")

SEASON_SUMMARY = (
    "season BIGINT, season_name STRING, n_cast BIGINT, location STRING, country STRING, "
    "mean_ack_score DOUBLE, series_score DOUBLE, season_score_diff DOUBLE")


def struct(ddl: str) -> StructType:
    """The ``StructType`` of a DDL string (needs an active session)."""
    return StructType.fromDDL(ddl)
