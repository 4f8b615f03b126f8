"""Publishing: CSV and JSON round trips, atomic runs of the weekly rebuild."""

import pytest
from pyspark.sql import functions as F

from farewell.plans import lookup, reactions
from farewell.runtime import new_location
from tests.conftest import rows_of


def test_checked_rows_are_set_aside(spark, odd):
    from farewell.plans import validation
    from farewell.plans.lookup import number_eliminations
    sheet = spark.read.parquet(f"{odd}/reaction_sheet.parquet")
    checked = validation.check_sheet(
        sheet, number_eliminations(spark.read.parquet(f"{odd}/vote_history.parquet")))
    location = new_location(spark, "checked")
    stored = validation.set_aside(checked, location)
    clean = spark.read.parquet(f"{location}/outcome=clean")
    held = spark.read.parquet(f"{location}/outcome=quarantine")
    assert clean.count() and held.count() and clean.count() + held.count() == sheet.count()
    assert rows_of(stored.select(sheet.columns)) == rows_of(sheet)
    assert clean.where(F.size("reasons") > 0).count() == 0
    assert held.where(F.size("reasons") == 0).count() == 0


def test_checks_of_an_empty_table(spark):
    from farewell.plans import validation
    empty = spark.createDataFrame([], "line_no long, reasons array<string>")
    stored = validation.set_aside(empty, new_location(spark, "checked-empty"))
    assert validation.failures(stored, "line_no").count() == 0


def test_history_reasons_by_hand(spark):
    from farewell.plans import validation
    rows = [(1, "US", "1", "2.0", "a"), (2, "US", "1", "2.0", "a"), (3, "XX", "1", "2", None),
            (4, "US", "1x", "2", "a")]
    log = spark.createDataFrame(
        rows, "line_no long, version string, season string, episode string, voted_out_id string")
    checked = validation.check_history(log, spark.createDataFrame([("US",)], "version string"))
    assert {r.line_no: set(r.reasons) for r in checked.collect()} == {
        1: set(), 2: {"repeated_line"}, 3: {"bad_version", "missing_voted_out"}, 4: {"bad_number"}}


def test_repeated_lines_are_found_without_exchanging_their_content(spark, small):
    from farewell.plans import validation
    log, codes = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("vote_history", "franchises"))
    plan = validation.check_history(log, codes)._jdf.queryExecution().executedPlan().toString()
    keys = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert keys and not [line for line in keys if "season_name" in line]


def test_published_lookup_follows_the_vote_log(spark, small):
    lines = [r.first_line for r in lookup.build_lookup(
        spark.read.parquet(f"{small}/vote_history.parquet"),
        spark.read.parquet(f"{small}/castaway_details.parquet"), carry=["first_line"])
        .orderBy("first_line").collect()]
    rows = lookup.lookup_in_log_order(spark, small)
    assert lines == sorted(lines) and len(lines) == rows.count()
    order = {tuple(r[:-1]): r.first_line for r in lookup.elimination_order(spark, small).collect()}
    placed = [order[(*r[:6], r.vote)] for r in rows.collect()]
    assert placed == sorted(placed)
