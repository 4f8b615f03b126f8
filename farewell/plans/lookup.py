"""Numbered eliminations: which people left each season, in what order, and who
they were.

The vote log has several lines per elimination, repeated lines and lines of
other franchises. An elimination is a distinct tuple of (season, season_name,
episode, voted_out, voted_out_id, version) placed at the first line where it
occurs; eliminations are numbered 1, 2, ... per season in that order. The
numbering happens before biographies are joined, so a person without a
biography leaves a gap rather than shifting later numbers (which would pair
later sheet rows with the wrong people).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.operators import distinct_first, enrich, sequence_within
from farewell.plans import schemas
from farewell.plans.sql import ELIMINATION_ORDER_CTE, LOOKUP_CTE
from farewell.runtime import read_table, shared_dir
from farewell.sources import in_source_order, replace_published

ELIMINATION = ["season", "season_name", "episode", "voted_out", "voted_out_id", "version"]
BIOGRAPHY = ["castaway_id", "full_name", "date_of_birth", "gender", "personality_type",
             "occupation"]
LOOKUP_COLUMNS = ELIMINATION + ["vote"] + BIOGRAPHY
ORDER_COLUMNS = ELIMINATION + ["vote", "first_line"]


def distinct_eliminations(history: DataFrame, version: str | None = "US",
                          carry: list[str] = ()) -> DataFrame:
    """Distinct eliminations with ``first_line`` and that line's ``carry`` columns,
    without numbering them, for reports that only count them."""
    log = history if version is None else history.where(F.col("version") == F.lit(version))
    return distinct_first(log.select(*ELIMINATION, "line_no", *carry), ELIMINATION, "line_no",
                          "first_line", carry)


def number_eliminations(history: DataFrame, version: str | None = "US",
                        carry: list[str] = ()) -> DataFrame:
    """Distinct eliminations with ``first_line``, ``vote`` and the first line's ``carry``
    columns.

    With a ``version`` only lines of exactly that franchise code count and
    eliminations are numbered per season text; with ``None`` every line counts
    and numbering is per (version, season) pair of raw texts."""
    tuples = distinct_eliminations(history, version, carry)
    keys = ["season"] if version is not None else ["version", "season"]
    return sequence_within(tuples, keys, "first_line", "vote") \
        .select(*ORDER_COLUMNS, *carry)


def build_lookup(history: DataFrame, details: DataFrame, version: str | None = "US",
                 carry: list[str] = ()) -> DataFrame:
    """Numbered eliminations inner-joined to biographies on voted_out_id =
    castaway_id, null matching null; n biography rows give n rows. ``carry`` columns of each
    elimination's first line, or ``first_line`` itself, follow the lookup's."""
    numbered = number_eliminations(history, version, [c for c in carry if c != "first_line"])
    return enrich(numbered, details.select(*BIOGRAPHY), "voted_out_id", "castaway_id") \
        .select(*LOOKUP_COLUMNS, *carry)


def lookup_in_log_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lookup of the tables under ``base_dir``, sorted as the vote log is."""
    lookup = build_lookup(read_table(spark, base_dir, "vote_history"),
                          read_table(spark, base_dir, "castaway_details"), carry=["first_line"])
    return in_source_order(lookup, "first_line").drop("first_line")


def elimination_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """US eliminations numbered per season in vote-log order, with the first
    line of each; every elimination is kept, with or without a biography."""
    return number_eliminations(read_table(spark, base_dir, "vote_history"))


def vote_off_lookup(spark: SparkSession, base_dir: str,
                    publish_base: str | None = None) -> DataFrame:
    """US eliminations numbered per season with the eliminated person's biography,
    published in vote-log order and returned as stored. ``publish_base`` is by default
    a folder of this job in the shared one."""
    return replace_published(lookup_in_log_order(spark, base_dir),
                             publish_base or f"{shared_dir(spark)}/vote-off-lookup", "lookup",
                             schemas.struct(schemas.LOOKUP))


def lookup_all_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lookup for every franchise code as stored, numbered per (version, season)."""
    return build_lookup(read_table(spark, base_dir, "vote_history"),
                        read_table(spark, base_dir, "castaway_details"), version=None)


ELIMINATION_ORDER_SQL = f"WITH {ELIMINATION_ORDER_CTE} SELECT * FROM elimination_order"

VOTE_OFF_LOOKUP_SQL = f"WITH {LOOKUP_CTE} SELECT * FROM lookup"

LOOKUP_ALL_VERSIONS_SQL = """
WITH t AS (
  SELECT season, season_name, episode, voted_out, voted_out_id, version, min(line_no) AS first_line
  FROM vote_history GROUP BY season, season_name, episode, voted_out, voted_out_id, version),
n AS (
  SELECT *, CASE WHEN season IS NULL THEN NULL
                 ELSE row_number() OVER (PARTITION BY version, season ORDER BY first_line) END AS vote
  FROM t)
SELECT n.season, n.season_name, n.episode, n.voted_out, n.voted_out_id, n.version, n.vote,
       d.castaway_id, d.full_name, d.date_of_birth, d.gender, d.personality_type, d.occupation
FROM n JOIN castaway_details d ON n.voted_out_id IS NOT DISTINCT FROM d.castaway_id
"""
