"""Repairs of sheet keys and biographies, votes by former allies, and scores without
coder leniency, on small rows written here."""

import random

import numpy as np
import pytest

from farewell.plans import alliances, repair, schemas
from farewell.plans.leniency import adjust_seasons
from farewell.plans.lookup import number_eliminations
from tests.conftest import assert_same, duck, rows_of


def votes(spark, rows):
    """Vote-log lines from (line, season, council, voter, target, nullified, voted out)."""
    full = [dict(line_no=i, version="US", version_season=f"US{s}", season_name=f"S{s}", season=s,
                 episode=str(c), castaway=v, castaway_id=v, vote=t, vote_id=t, nullified=x, tie=False,
                 voted_out=out, voted_out_id=out and out.strip().lower(), vote_order=1, council_id=c)
            for i, s, c, v, t, x, out in rows]
    schema = schemas.struct(schemas.VOTE_HISTORY)
    return spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in full], schema)


def sheet(spark, rows):
    """Sheet rows from (row, season, vote, castaway)."""
    schema = schemas.struct(schemas.REACTION_SHEET)
    return spark.createDataFrame(
        [tuple(dict(zip(("sheet_row", "season", "vote", "castaway"), r)).get(n) for n in schema.names)
         for r in rows], schema)


LOG = [(1, "1", 1, "x", "ann", False, "Ann"), (2, "1", 2, "x", "y", False, None),
       (3, "1", 3, "x", "bo", False, " Bo"), (4, "1", 3, "x", "bo", False, " Bo"),
       (5, "1", 4, "x", "ann", False, "Ann"), (6, "2.0", 5, "x", "jo", False, "Joß")]


def test_votes_are_suggested_for_wrong_keys(spark):
    typed = [(1, 1, 1, "ann "), (2, 1, 2, "bo"), (3, 1, 9, "ANN"), (4, 2, None, "joSS"),
             (5, 1, 1, None), (6, None, 1, "ann"), (7, 1, 3, "bo")]
    got = repair.suggest_votes(sheet(spark, typed), number_eliminations(votes(spark, LOG)))
    assert {tuple(r) for r in got.collect()} == {
        (2, 1, 2, "bo", 1, 3), (3, 1, 9, "ANN", 2, None), (4, 2, None, "joSS", 1, 1),
        (5, 1, 1, None, 0, None), (6, None, 1, "ann", 0, None)}


def test_sheet_follows_a_revised_log(spark, tmp_path):
    old = votes(spark, LOG)
    typed = [(1, 1, 1, "a"), (2, 1, 2, "a"), (3, 1, 3, "a"), (4, 2, 1, "a"), (5, 9, 1, "a"), (6, None, None, "a")]
    got = repair.rekey_sheet(sheet(spark, typed), old, old.where("voted_out_id IS NOT NULL"), str(tmp_path / "k"))
    assert {tuple(r) for r in got.collect()} == {
        (1, "1", 1, 1, "same"), (2, "1", 2, None, "withdrawn"), (3, "1", 3, 2, "moved"),
        (4, "2.0", 1, 1, "same"), (5, None, 1, None, "unmatched"), (6, None, None, None, "unmatched")}
    stored = spark.read.parquet(str(tmp_path / "k/sheet"))
    assert {(r.sheet_row, r.vote) for r in stored.collect()} == {(1, 1), (3, 2), (4, 1)}
    assert spark.read.parquet(str(tmp_path / "k/set-aside")).count() == 3


def test_biographies_merge_where_they_agree(spark):
    details = spark.createDataFrame(
        [("a", "Ann", "NA", "cook"), ("a", "Ann", "F", "smith"), ("a", None, "", "cook"), ("b", "nan", None, "x")],
        "castaway_id string, full_name string, gender string, occupation string")
    merged = repair.merge_details(details)
    assert {tuple(map(str, r)) for r in merged.collect()} == {
        ("a", "Ann", "F", "None", "3", "['occupation']"), ("b", "None", "None", "x", "1", "[]")}
    assert {tuple(r) for r in repair.conflicting_values(details, merged).collect()} == {
        ("a", "occupation", "cook"), ("a", "occupation", "smith")}


def test_former_allies_are_counted(spark):
    log = votes(spark, [
        (1, "1", 1, "p", "z", False, "z"), (2, "1", 1, "q", "z", False, "z"), (3, "1", 1, "r", "z", True, "z"),
        (4, "1", 2, "q", "p", False, "p"), (5, "1", 2, "q", "p", False, "p"), (6, "1", 2, "r", "p", False, "p"),
        (7, "1", 2, "s", "p", True, "p"), (8, "1", 2, "p", "p", False, "p"), (9, "1", 3, "p", "w", False, "w"),
        (10, "1", 3, "r", "w", False, "w")])
    exits = spark.createDataFrame([(2, "US1", "p"), (1, "US1", "z"), (3, "US1", "nobody")],
                                  "council_id long, version_season string, castaway_id string")
    got = alliances.votes_against(exits, log)
    assert {(r.castaway_id, r.voters_against, r.allies_against) for r in got.collect()} == {
        ("p", 2, 1), ("z", 2, 0)}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(alliances.betrayal_at_exit(spark, base), duck(base, alliances.BETRAYAL_AT_EXIT_SQL))
    assert_same(repair.details_consolidation(spark, base), duck(base, repair.DETAILS_CONSOLIDATION_SQL))


def test_leniency_is_the_least_squares_fit(spark):
    rng = random.Random(7)
    coders = {0: ["a", "A", None], 1: ["x", "y"], 2: ["alone"]}
    rows = [(s, rng.choice(coders[s % 3]), rng.randint(0, 4)) for s in range(12) for _ in range(rng.randint(1, 9))]
    got = {r.season: r for r in adjust_seasons(
        spark.createDataFrame(rows, "season long, coder string, ack_score long")).collect()}
    names = sorted({c for _, c, _ in rows}, key=str)
    design = np.zeros((len(rows) + 3, 12 + len(names)))
    for i, (s, c, _) in enumerate(rows):
        design[i, s] = design[i, 12 + names.index(c)] = 1
        design[len(rows) + s % 3, 12 + names.index(c)] += 1
    fit = np.linalg.lstsq(design, [y for *_, y in rows] + [0] * 3, rcond=None)[0]
    for s in range(12):
        own = [y for t, _, y in rows if t == s]
        assert (got[s].reactions, got[s].mean_ack_score) == (len(own), pytest.approx(np.mean(own)))
        assert got[s].adjusted_score == pytest.approx(fit[s], abs=1e-6)
    assert rows_of(adjust_seasons(spark.createDataFrame([], "season long, coder string, ack_score long"))) == {}
