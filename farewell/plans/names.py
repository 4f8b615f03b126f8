"""Right spellings for names on the reaction sheet that nobody who left bears."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewell.functions import casefold, numeric_value, strip_whitespace

MAX_EDITS = 2
# Names within MAX_EDITS of each other already agree, but for as many deletions in either,
# in this many first characters; so long names have few entries in the index.
INDEXED_CHARS = 12


def without_one(text: Column) -> Column:
    """``text`` with each of its characters left out in turn."""
    places = F.sequence(F.lit(1), F.length(text))
    return F.when(F.length(text) > 0, F.transform(places, lambda i: F.concat(
        F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))).otherwise(F.array().cast("array<string>"))


def deletion_neighbours(text: Column) -> Column:
    """What is left of the first characters of ``text`` without up to ``MAX_EDITS`` of them."""
    found = fewer = F.array(F.substr(text, F.lit(1), F.lit(INDEXED_CHARS)))
    for _ in range(MAX_EDITS):
        fewer = F.array_distinct(F.flatten(F.transform(fewer, without_one)))
        found = F.concat(found, fewer)
    return F.array_distinct(found)


def suggest_names(sheet: DataFrame, eliminations: DataFrame) -> DataFrame:
    """Names typed on the ``sheet`` that none of the season's ``eliminations`` bears, each
    with the names of that season at most ``MAX_EDITS`` edits away.

    Names are compared without outer white space and case. Only names that share an entry
    of the season's index of deletions are compared letter by letter. Returns ``season``,
    ``typed``, ``suggested``, ``edits`` and ``entries``, the sheet rows with the typed name."""
    def folded(name: str) -> Column:
        return casefold(strip_whitespace(name))

    names = eliminations.select(numeric_value("season").alias("_season"), folded("voted_out").alias("name")) \
        .where("_season IS NOT NULL AND name IS NOT NULL").distinct()
    typed = sheet.where(F.col("season").isNotNull() & F.col("castaway").isNotNull()) \
        .groupBy("season", folded("castaway").alias("typed")).agg(F.count(F.lit(1)).alias("entries")) \
        .withColumn("_season", F.col("season").cast("double"))
    strange = typed.join(names.withColumnRenamed("name", "typed"), ["_season", "typed"], "left_anti")
    index = names.select("_season", F.col("name").alias("suggested"),
                         F.explode(deletion_neighbours(F.col("name"))).alias("_left"))
    return strange.withColumn("_left", F.explode(deletion_neighbours(F.col("typed")))) \
        .join(index, ["_season", "_left"]) \
        .select("season", "typed", "suggested", "entries").distinct() \
        .withColumn("edits", F.levenshtein("typed", "suggested", MAX_EDITS).cast("long")) \
        .where("edits > 0").select("season", "typed", "suggested", "edits", "entries")
