"""Streams stopped part way and resumed from their checkpoint end where an
uninterrupted run ends; batch-wise upserts equal one pass."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from farewell.plans import lookup as lookup_plans
from farewell.plans import sheet as sheet_plans
from farewell.plans.summary import season_totals
from farewell.runtime import new_location
from farewell.streaming import (
    read_current_reactions, read_daily_entries, read_incremental_lookup, read_season_scores,
    start_daily_entries_stream, start_lookup_stream, start_reactions_stream,
    start_season_scores_stream,
)
from farewell.streaming.common import run_to_end
from tests.conftest import rows_of

PARTS = 4


def _parts(spark, df, order):
    ranked = df.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(*order)))
    return [ranked.where(F.col("_part") == i).drop("_part") for i in range(1, PARTS + 1)]


def _deliver(parts, location):
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(location)


def _run_in_two_halves(spark, table_parts, start, table):
    source, checkpoint = new_location(spark, "src"), new_location(spark, "ckpt")
    _deliver(table_parts[:2], source)
    run_to_end(start(source, table, checkpoint))
    _deliver(table_parts[2:], source)
    run_to_end(start(source, table, checkpoint))
    # A third start with nothing new changes nothing.
    run_to_end(start(source, table, checkpoint))


@pytest.fixture(scope="module")
def fixed_lookup(spark, small):
    location = new_location(spark, "lookup")
    lookup_plans.vote_off_lookup(spark, small).write.parquet(location)
    return spark.read.parquet(location)


@pytest.fixture(scope="module")
def sheet_parts(spark, small):
    return _parts(spark, spark.read.parquet(f"{small}/reaction_sheet.parquet"),
                  ["entered_at", "sheet_row"])


def test_reactions_stream_resumes(spark, small, fixed_lookup, sheet_parts):
    table = new_location(spark, "reactions")
    _run_in_two_halves(spark, sheet_parts, lambda s, t, c: start_reactions_stream(
        spark, s, fixed_lookup, t, c, files_per_batch=1), table)
    assert rows_of(read_current_reactions(spark, table)) == rows_of(
        sheet_plans.reactions_upsert(spark, small))


def test_season_scores_stream_resumes(spark, small, fixed_lookup, sheet_parts):
    table = new_location(spark, "season-scores")
    _run_in_two_halves(spark, sheet_parts, lambda s, t, c: start_season_scores_stream(
        spark, s, fixed_lookup, t, c, files_per_batch=1), table)
    want = season_totals(sheet_plans.reactions_upsert(spark, small)).withColumn(
        "mean_ack_score", F.col("score_sum") / F.col("reactions"))
    assert rows_of(read_season_scores(spark, table)) == rows_of(want)


def test_late_arrivals_replace_by_entry_time(spark, small, fixed_lookup, sheet_parts):
    # Deliver newest entries first: the result must not depend on arrival order.
    table = new_location(spark, "reactions-reversed")
    _run_in_two_halves(spark, list(reversed(sheet_parts)), lambda s, t, c: start_reactions_stream(
        spark, s, fixed_lookup, t, c, files_per_batch=1), table)
    assert rows_of(read_current_reactions(spark, table)) == rows_of(
        sheet_plans.reactions_upsert(spark, small))


def test_daily_stream_resumes_and_ignores_order(spark, small, sheet_parts):
    one, two = new_location(spark, "daily-1"), new_location(spark, "daily-2")
    _run_in_two_halves(spark, sheet_parts, lambda s, t, c: start_daily_entries_stream(
        spark, s, t, c, files_per_batch=1), one)
    _run_in_two_halves(spark, list(reversed(sheet_parts)), lambda s, t, c: start_daily_entries_stream(
        spark, s, t, c, files_per_batch=1), two)
    assert rows_of(read_daily_entries(spark, one)) == rows_of(read_daily_entries(spark, two))


def test_lookup_stream_resumes(spark, small):
    log = spark.read.parquet(f"{small}/vote_history.parquet")
    table = new_location(spark, "inc-lookup")
    details = spark.read.parquet(f"{small}/castaway_details.parquet")
    _run_in_two_halves(spark, _parts(spark, log, ["line_no"]), lambda s, t, c: start_lookup_stream(
        spark, s, details, t, c, files_per_batch=1), table)
    assert rows_of(read_incremental_lookup(spark, table)) == rows_of(
        lookup_plans.vote_off_lookup(spark, small))


def test_lookup_stream_numbers_files_in_any_order(spark, small):
    log = spark.read.parquet(f"{small}/vote_history.parquet")
    details = spark.read.parquet(f"{small}/castaway_details.parquet")
    table = new_location(spark, "inc-lookup")
    _run_in_two_halves(spark, list(reversed(_parts(spark, log, ["line_no"]))),
                       lambda s, t, c: start_lookup_stream(spark, s, details, t, c, files_per_batch=1),
                       table)
    got = read_incremental_lookup(spark, table)
    assert rows_of(got.drop("vote")) == rows_of(lookup_plans.vote_off_lookup(spark, small).drop("vote"))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_upsert_in_batches_equals_one_pass(spark, request, which):
    base = request.getfixturevalue(which)
    sheet = spark.read.parquet(f"{base}/reaction_sheet.parquet")
    lookup = lookup_plans.build_lookup(spark.read.parquet(f"{base}/vote_history.parquet"),
                                       spark.read.parquet(f"{base}/castaway_details.parquet"))
    store = new_location(spark, "reactions")
    parts = _parts(spark, sheet, ["entered_at", "sheet_row"])
    for part in [*parts, parts[0]]:
        current = sheet_plans.merge_entries(part, lookup, store)
    assert rows_of(current) == rows_of(sheet_plans.reactions_upsert(spark, base))


def test_upsert_rewrites_only_the_seasons_it_touches(spark, small):
    sheet = spark.read.parquet(f"{small}/reaction_sheet.parquet")
    lookup = lookup_plans.build_lookup(spark.read.parquet(f"{small}/vote_history.parquet"),
                                       spark.read.parquet(f"{small}/castaway_details.parquet"))
    store = new_location(spark, "reactions")
    first = sheet_plans.merge_entries(sheet, lookup, store)
    files = set(first.inputFiles())
    want = rows_of(first)
    again = sheet_plans.merge_entries(sheet.where("season = 12"), lookup, store)
    replaced = files - set(again.inputFiles())
    assert {f.split("part=")[1].split("/")[0] for f in replaced} == {str(12 // sheet_plans.SEASONS_PER_PART)}
    assert len(replaced) < len(files) and rows_of(again) == want
    # A batch without a usable key changes nothing.
    assert rows_of(sheet_plans.merge_entries(sheet.where("season IS NULL"), lookup, store)) == want


def test_watermark_drops_entries_that_arrive_too_late(spark, small, sheet_parts):
    from farewell.streaming import read_windowed_scores, start_windowed_scores_stream
    newest, oldest = sheet_parts[-1], sheet_parts[0]
    source, table = new_location(spark, "src"), new_location(spark, "windows")
    # Newest entries first, then newer-middle ones, then entries years older
    # than the lateness bound: the bound seen after the first batch applies
    # to input from the third batch on.
    _deliver([newest, sheet_parts[-2], oldest], source)
    run_to_end(start_windowed_scores_stream(spark, source, table, new_location(spark, "ckpt"),
                                            files_per_batch=1))
    got = read_windowed_scores(spark, table)
    start_of_newest = newest.agg(F.min("entered_at")).first()[0]
    old_end = oldest.agg(F.max("entered_at")).first()[0]
    assert start_of_newest - old_end > dt.timedelta(days=30)
    assert got.where(F.col("window_end") <= F.lit(old_end)).count() == 0
    in_time = newest.count() + sheet_parts[-2].count()
    assert (got.agg(F.sum("entries")).first()[0] or 0) <= in_time


def test_season_scores_keys_share_states(spark, fixed_lookup, sheet_parts, monkeypatch):
    monkeypatch.setattr("farewell.streaming.reactions.KEY_GROUPS", 3)
    source, table, checkpoint = (new_location(spark, name) for name in ("src", "season-scores", "ckpt"))
    _deliver(sheet_parts[:1], source)
    query = start_season_scores_stream(spark, source, fixed_lookup, table, checkpoint)
    run_to_end(query)
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) == 3


def test_daily_entries_are_counted_without_a_call_for_each_key(spark, sheet_parts):
    source, table, checkpoint = (new_location(spark, name) for name in ("src", "daily-entries", "ckpt"))
    _deliver(sheet_parts[:1], source)
    query = start_daily_entries_stream(spark, source, table, checkpoint)
    run_to_end(query)
    assert {p["stateOperators"][0]["operatorName"] for p in query.recentProgress} == {"stateStoreSave"}
