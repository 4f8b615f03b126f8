"""The reaction sheet as a corrected, append-only log: token usage, coders,
repeated keys, the history of each entry, changes between two times, late
entries, and the current (upserted) reactions at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from farewell.functions import decode_flag, flag_score
from farewell.functions.time import as_utc, parse_instant, utc_date, utc_midnight
from farewell.operators import latest_per_key
from farewell.operators.sequence import next_within
from farewell.plans.lookup import build_lookup
from farewell.plans.reactions import FLAGS, SCORED_FLAGS, score_reactions
from farewell.plans.sql import reactions_cte, score
from farewell.runtime import new_location, read_table
from farewell.sources.publish import current_run, mark_published, new_run_id, output_dir

KEY = ["season", "vote"]
ENTRY_ORDER = ["entered_at", "sheet_row"]
CONTENT = FLAGS + ["ack_quote"]

# Points in time used when a job is run without its own.
DEFAULT_AS_OF = "2015-01-01 00:00:00"
DEFAULT_FROM = "2012-01-01 00:00:00"
DEFAULT_TO = "2016-01-01 00:00:00"
DEFAULT_LATE_DAYS = 365

# Consecutive seasons that are stored, and rewritten, together; the number of parts is
# bounded whatever season numbers the sheet holds.
SEASONS_PER_PART = 5
MOST_PARTS = 32
PARTS = "name string, part int, run_id string, rows long"


def _sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reaction_sheet")


def _score(df: DataFrame) -> DataFrame:
    return df.withColumn("ack_score", flag_score([decode_flag(c) for c in SCORED_FLAGS]))


def token_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per raw token (null included) of each flag column."""
    sheet = _sheet(spark, base_dir)
    pairs = ", ".join(f"'{c}', `{c}`" for c in FLAGS)
    long = sheet.selectExpr(f"stack({len(FLAGS)}, {pairs}) AS (flag, token)")
    return long.groupBy("flag", "token").agg(F.count(F.lit(1)).alias("rows")) \
        .withColumn("decodes_true", decode_flag("token"))


def coder_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries and mean score per coder text as stored."""
    scored = _score(_sheet(spark, base_dir))
    return scored.groupBy("coder").agg(F.count(F.lit(1)).alias("entries"),
                                       F.avg(F.col("ack_score").cast("double")).alias("mean_score"))


def duplicate_sheet_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys entered more than once, their first and last entry time, and
    whether the entries disagree on any token or the quote."""
    sheet = _sheet(spark, base_dir).where(F.col("season").isNotNull() & F.col("vote").isNotNull())
    content = F.struct(*CONTENT)
    grouped = sheet.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("entries"), F.min("entered_at").alias("first_entered"),
        F.max("entered_at").alias("last_entered"),
        (F.min(content) != F.max(content)).alias("differing"))
    return grouped.where(F.col("entries") >= 2)


def versions(sheet: DataFrame) -> DataFrame:
    """Every entry of a non-null key with the span in which it was current.

    The next entry's time is found per key and UTC day in parallel, so a key
    corrected very many times is not sorted in one task."""
    keyed = _score(sheet.where(F.col("season").isNotNull() & F.col("vote").isNotNull())) \
        .select(*KEY, *ENTRY_ORDER, "ack_score")
    day = F.floor(F.unix_micros("entered_at") / F.lit(86_400_000_000))
    linked = next_within(keyed, KEY, ENTRY_ORDER, "entered_at", "valid_to", day)
    return linked.select(
        "season", "vote", "sheet_row", F.col("entered_at").alias("valid_from"),
        "valid_to", F.col("valid_to").isNull().alias("is_current"), "ack_score")


def reaction_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sheet entry with valid_from, valid_to and whether it is current, stored as
    a table by sheet_row and returned from there."""
    location = new_location(spark, "reaction-versions")
    write_versions(versions(_sheet(spark, base_dir)), location)
    return spark.read.parquet(location)


def write_versions(df: DataFrame, path: str) -> None:
    """Stores the entry history in a new Parquet folder, clustered by the sheet_row key."""
    df.repartitionByRange("sheet_row").sortWithinPartitions("sheet_row") \
        .write.parquet(path)


def current_entries(sheet: DataFrame, as_of=None) -> DataFrame:
    """Per non-null key, the latest entry (ties to the larger sheet_row),
    optionally only among entries made at or before ``as_of``."""
    if as_of is not None:
        sheet = sheet.where(F.col("entered_at") <= as_of)
    return latest_per_key(sheet, KEY, ENTRY_ORDER)


def sheet_changes_between(spark: SparkSession, base_dir: str, t1: str = DEFAULT_FROM,
                          t2: str = DEFAULT_TO) -> DataFrame:
    """Keys added, or changed in a token or the quote, between ``t1`` and ``t2``
    (ISO times, UTC unless a zone is given; ``t1`` must come first)."""
    if as_utc(t1) >= as_utc(t2):
        raise ValueError("t1 must be earlier than t2")
    sheet = _sheet(spark, base_dir).where(F.col("season").isNotNull() & F.col("vote").isNotNull())
    entry = F.struct(*ENTRY_ORDER, F.struct(*CONTENT).alias("content"))
    # Both snapshots come from one grouped pass: the latest entry at or
    # before each time, per key, reduced map-side.
    snap = sheet.where(F.col("entered_at") <= parse_instant(t2)).groupBy(*KEY).agg(
        F.max(F.when(F.col("entered_at") <= parse_instant(t1), entry)).alias("_old"),
        F.max(entry).alias("_new"))
    change = (F.when(F.col("_old").isNull(), F.lit("added"))
              .when(F.col("_old.content") != F.col("_new.content"), F.lit("changed")))
    return snap.select(*KEY, change.alias("change"), F.col("_new.sheet_row").alias("sheet_row")) \
        .where(F.col("change").isNotNull())


def late_sheet_entries(spark: SparkSession, base_dir: str,
                       days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    """Entries made more than ``days`` days after their US season ended."""
    sheet = _sheet(spark, base_dir)
    ends = read_table(spark, base_dir, "seasons").where(
        (F.col("version") == F.lit("US")) & F.col("ended").isNotNull()).select("season", "ended")
    joined = sheet.join(ends, "season", "inner")
    late = joined.where(F.col("entered_at") > utc_midnight(F.date_add("ended", days)))
    return late.select("sheet_row", "season", "vote", "entered_at",
                       F.datediff(utc_date("entered_at"), F.col("ended")).cast("long")
                       .alias("days_late"))


def _lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_lookup(read_table(spark, base_dir, "vote_history"),
                        read_table(spark, base_dir, "castaway_details"))


def _stored_parts(spark: SparkSession, store: str, parts: list[Row], schema: StructType) -> DataFrame:
    """The rows of the listed parts; ``schema`` also holds if there are none."""
    paths = [f"{store.rstrip('/')}/{r.name}/{r.run_id}/part={r.part}" for r in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_entries(batch: DataFrame, lookup: DataFrame, store: str) -> DataFrame:
    """Merges new sheet entries into the reactions stored under ``store`` by key, and
    returns the reactions as stored.

    Entries and reactions are kept in parts by range of seasons. A merge reads and writes
    only the parts that the batch has entries for, and ends with a list of the current
    parts, each with the run that wrote it. The list becomes the current one through its
    marker only when complete. A batch can therefore be merged again after a stop; entries
    that were merged before change nothing. Reactions of other parts stay as they were
    scored, also if ``lookup`` has changed since."""
    spark, last, run = batch.sparkSession, current_run(batch.sparkSession, store), new_run_id()
    known = [] if last is None else spark.read.schema(PARTS).json(output_dir(store, last, "parts")).collect()
    season_part = F.pmod(F.floor(F.col("season").cast("long") / SEASONS_PER_PART), F.lit(MOST_PARTS)).cast("int")
    touched = {r.part for r in batch.where("season IS NOT NULL AND vote IS NOT NULL")
               .select(season_part.alias("part")).distinct().collect()}

    def write(df: DataFrame, name: str) -> list[Row]:
        """Stores new parts and returns their entries in the list."""
        path = f"{store.rstrip('/')}/{name}/{run}"
        df.withColumn("part", season_part).hint("rebalance", "part").write.partitionBy("part").parquet(path)
        stored = spark.read.schema(StructType([*df.schema.fields, StructField("part", IntegerType())])).parquet(path)
        return stored.groupBy("part").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("name"), "part", F.lit(run).alias("run_id"), "rows").collect()

    before = [r for r in known if r.name == "entries" and r.part in touched]
    merged = current_entries(_stored_parts(spark, store, before, batch.schema).unionByName(batch))
    entries = write(merged, "entries")
    reactions = score_reactions(_stored_parts(spark, store, entries, merged.schema), lookup)
    parts = [r for r in known if r.part not in touched] + entries + write(reactions, "reactions")
    spark.createDataFrame(parts, PARTS).coalesce(1).write.json(output_dir(store, run, "parts"))
    current = [r for r in parts if r.name == "reactions"]
    mark_published(spark, store, run, {"reactions": sum(r.rows for r in current)})
    return _stored_parts(spark, store, current, reactions.schema)


def reactions_upsert(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """The scored reactions with only the current entry of each key, merged into those
    under ``store`` (by default a new, empty one)."""
    return merge_entries(_sheet(spark, base_dir), _lookup(spark, base_dir),
                         store or new_location(spark, "current-reactions"))


def reactions_as_of(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The upserted reactions as the sheet stood at ``as_of`` (UTC)."""
    sheet = current_entries(_sheet(spark, base_dir), parse_instant(as_of))
    return score_reactions(sheet, _lookup(spark, base_dir))


TOKEN_PROFILE_SQL = f"""
WITH l AS ({' UNION ALL '.join(f"SELECT '{c}' AS flag, {c} AS token FROM reaction_sheet" for c in FLAGS)})
SELECT flag, token, count(*) AS rows, token IS NOT DISTINCT FROM 'TRUE' AS decodes_true
FROM l GROUP BY flag, token"""

CODER_SCORES_SQL = f"""
SELECT coder, count(*) AS entries, avg({score()}) AS mean_score FROM reaction_sheet GROUP BY coder"""

DUPLICATE_SHEET_KEYS_SQL = f"""
SELECT season, vote, count(*) AS entries, min(entered_at) AS first_entered, max(entered_at) AS last_entered,
       count(DISTINCT ({', '.join(CONTENT)})) > 1 AS differing
FROM reaction_sheet WHERE season IS NOT NULL AND vote IS NOT NULL
GROUP BY season, vote HAVING count(*) >= 2"""

REACTION_VERSIONS_SQL = f"""
SELECT season, vote, sheet_row, entered_at AS valid_from,
       lead(entered_at) OVER w AS valid_to, lead(entered_at) OVER w IS NULL AS is_current,
       {score()} AS ack_score
FROM reaction_sheet WHERE season IS NOT NULL AND vote IS NOT NULL
WINDOW w AS (PARTITION BY season, vote ORDER BY entered_at, sheet_row)"""


def _current_sql(bound: str | None) -> str:
    where = "season IS NOT NULL AND vote IS NOT NULL"
    if bound:
        where += f" AND entered_at <= TIMESTAMPTZ '{bound}+00'"
    return f"""(SELECT * FROM reaction_sheet WHERE {where}
  QUALIFY row_number() OVER (PARTITION BY season, vote ORDER BY entered_at DESC, sheet_row DESC) = 1)"""


SHEET_CHANGES_BETWEEN_SQL = f"""
WITH a AS {_current_sql(DEFAULT_FROM)}, b AS {_current_sql(DEFAULT_TO)}
SELECT b.season, b.vote,
       CASE WHEN a.sheet_row IS NULL THEN 'added' ELSE 'changed' END AS change, b.sheet_row
FROM b LEFT JOIN a ON a.season = b.season AND a.vote = b.vote
WHERE a.sheet_row IS NULL OR ({' OR '.join(f'a.{c} IS DISTINCT FROM b.{c}' for c in CONTENT)})"""

LATE_SHEET_ENTRIES_SQL = f"""
SELECT r.sheet_row, r.season, r.vote, r.entered_at,
       CAST(date_diff('day', s.ended, CAST(r.entered_at AS DATE)) AS BIGINT) AS days_late
FROM reaction_sheet r JOIN seasons s ON s.version = 'US' AND s.season = r.season AND s.ended IS NOT NULL
WHERE r.entered_at > CAST(s.ended + INTERVAL {DEFAULT_LATE_DAYS} DAY AS TIMESTAMP)"""

REACTIONS_UPSERT_SQL = f"WITH current_sheet AS {_current_sql(None)}, {reactions_cte('current_sheet')} SELECT * FROM reactions"

REACTIONS_AS_OF_SQL = f"WITH current_sheet AS {_current_sql(DEFAULT_AS_OF)}, {reactions_cte('current_sheet')} SELECT * FROM reactions"


def coder_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inter-coder agreement: for eliminations (non-null season and vote)
    coded by two or more coders (non-null coder text, exact), each coder's
    latest entry counts; per flag, ``keys`` is the number of such
    eliminations and ``agreeing`` those where all coders decode it alike."""
    sheet = _sheet(spark, base_dir).where(F.col("coder").isNotNull())
    latest = latest_per_key(sheet.select(*KEY, "coder", *ENTRY_ORDER, *FLAGS),
                            KEY + ["coder"], ENTRY_ORDER)
    decoded = latest.select(*KEY, "coder", *[decode_flag(c).cast("int").alias(c) for c in FLAGS])
    per_key = decoded.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_coders"),
        *[(F.min(c) == F.max(c)).alias(c) for c in FLAGS]).where(F.col("_coders") >= 2)
    pairs = ", ".join(f"'{c}', `{c}`" for c in FLAGS)
    long = per_key.selectExpr(f"stack({len(FLAGS)}, {pairs}) AS (flag, agree)")
    return long.groupBy("flag").agg(F.count(F.lit(1)).alias("keys"),
                                    F.count_if("agree").alias("agreeing")) \
        .withColumn("agreement", F.col("agreeing") / F.col("keys"))


CODER_AGREEMENT_SQL = f"""
WITH l AS (SELECT * FROM reaction_sheet WHERE season IS NOT NULL AND vote IS NOT NULL AND coder IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY season, vote, coder ORDER BY entered_at DESC, sheet_row DESC) = 1),
k AS (SELECT season, vote, count(*) AS coders,
             {', '.join(f"min(CAST({c} IS NOT DISTINCT FROM 'TRUE' AS INT)) = max(CAST({c} IS NOT DISTINCT FROM 'TRUE' AS INT)) AS {c}" for c in FLAGS)}
      FROM l GROUP BY season, vote HAVING count(*) >= 2),
u AS ({' UNION ALL '.join(f"SELECT '{c}' AS flag, {c} AS agree FROM k" for c in FLAGS)})
SELECT flag, count(*) AS keys, count(*) FILTER (WHERE agree) AS agreeing,
       (count(*) FILTER (WHERE agree)) / count(*) AS agreement
FROM u GROUP BY flag"""
