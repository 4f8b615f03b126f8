"""Checks parting quotes against the captions of their episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewell.functions import numeric_value, words

EPISODE = ["season", "episode"]


def quotes_by_episode(sheet: DataFrame, eliminations: DataFrame) -> DataFrame:
    """``sheet_row`` and the words of its raw quote ``said``, with the ``season`` and
    ``episode`` (texts of the vote log) of each elimination to which the row belongs."""
    entries = sheet.select("sheet_row", F.col("season").cast("double").alias("_season"), "vote",
                           words("ack_quote").alias("said"))
    return entries.join(eliminations.select(*EPISODE, "vote", numeric_value("season").alias("_season")),
                        ["_season", "vote"]).select("sheet_row", *EPISODE, "said")


def find_quotes(quotes: DataFrame, captions: DataFrame) -> DataFrame:
    """Whether the words of each quote occur one after the other in the captions of its
    episode (``season``, ``episode``, ``line``, ``text``), also across lines.

    Returns ``sheet_row``, ``season``, ``episode``, ``confirmed`` and ``caption_line``, on
    which the first occurrence begins, for each of ``quotes`` (see
    :func:`quotes_by_episode`) with a word. The captions of one episode are put together
    in one task; an episode's length bounds them."""
    lines = captions.select(*EPISODE, "line", words("text").alias("heard")).where(F.size("heard") > 0)
    heard = lines.groupBy(*EPISODE).agg(F.array_sort(F.collect_list(F.struct("line", "heard"))).alias("lines")) \
        .select(*EPISODE, F.concat(F.lit(" "), F.array_join(F.flatten("lines.heard"), " "), F.lit(" ")).alias("text"),
                F.flatten(F.transform("lines", lambda x: F.array_repeat(x["line"], F.size(x["heard"])))).alias("line_of"))
    phrase = F.concat(F.lit(" "), F.array_join("said", " "), F.lit(" "))
    before = F.substr("text", F.lit(1), F.col("at"))
    # Each blank before the phrase ends a word, but for the first.
    place = F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit("")))
    return quotes.where(F.size("said") > 0).join(heard, EPISODE, "left") \
        .withColumn("at", F.coalesce(F.position(phrase, F.col("text")), F.lit(0))) \
        .select("sheet_row", *EPISODE, (F.col("at") > 0).alias("confirmed"),
                F.when(F.col("at") > 0, F.element_at("line_of", place)).cast("long").alias("caption_line"))


def confirm_quotes(sheet: DataFrame, eliminations: DataFrame, captions: DataFrame, location: str) -> DataFrame:
    """Decides on every parting quote and stores the decisions under ``location``, the
    unconfirmed quotes with their text once more in ``review``."""
    spark = sheet.sparkSession
    find_quotes(quotes_by_episode(sheet, eliminations), captions).write.parquet(f"{location}/decisions")
    decided = spark.read.parquet(f"{location}/decisions")
    decided.where("NOT confirmed").join(sheet.select("sheet_row", "ack_quote"), "sheet_row") \
        .select("sheet_row", *EPISODE, "ack_quote").write.parquet(f"{location}/review")
    return decided
