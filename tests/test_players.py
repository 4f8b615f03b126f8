"""Survival, strength and influence of players, misspelt names, ranked search, intervals
and editions, against DuckDB statements, exact solutions and brute force."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farewell.plans import captions, editions, intervals, names, patterns, search, survival, timing
from farewell.streaming import sessions
from tests.conftest import assert_same, duck, rows_of


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", [
    (survival.exit_survival, survival.EXIT_SURVIVAL_SQL),
    (search.ranked_quote_search, search.RANKED_QUOTE_SEARCH_SQL),
    (timing.newest_season_at_entry, timing.NEWEST_SEASON_AT_ENTRY_SQL),
    (patterns.reaction_cube, patterns.REACTION_CUBE_SQL),
    (patterns.vote_patterns, patterns.VOTE_PATTERNS_SQL),
    (editions.weekly_editions, editions.WEEKLY_EDITIONS_SQL),
    (lambda spark, base: sessions.entry_sessions(spark.read.parquet(f"{base}/reaction_sheet.parquet")),
     sessions.CODING_SESSIONS_SQL)], ids=[
        "survival", "search", "newest season", "cube", "orders", "editions", "sessions"])
def test_matches_duckdb(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base, sql))


def test_search_ignores_case_order_and_repeats(spark):
    quotes = spark.createDataFrame([(i, t) for i, t in enumerate(
        ["A game of games.", "Proud.", "Proud of you.", "Gameplay.", "", None, "A game of games."])],
        "sheet_row long, ack_quote_clean string")
    one, other = (rows_of(search.rank_quotes(quotes, q, 10)) for q in ("proud game", "GAME proud game"))
    assert one == other and {r[1] for r in one} == {0, 1, 2, 6}
    assert search.rank_quotes(quotes, "...", 10).count() == 0
    assert search.rank_quotes(quotes.where("false"), "game", 10).count() == 0


def test_names_like_all_pairs(spark):
    # Made-up names and misspellings.
    rng = random.Random(1)
    def name():
        return "".join(rng.choices("abé", k=rng.choice([1, 2, 5, 6, 7, 30])))
    left = [("7.0" if i % 2 else "8", i, name().upper()) for i in range(80)] + [("7.0", 99, None), (None, 1, "ab")]
    typed = [(7 + i % 2, f" {name()} ") for i in range(150)]
    for season, _, right in left[:60]:
        i = rng.randrange(len(right))
        typed += [(int(float(season)), right[:i] + rng.choice(["", "b", "xy"]) + right[i + 1:])] * 2
    typed += [(None, "abab"), (7, None), (7, "")]

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    known = {s: {n.casefold() for t, _, n in left if n and t and int(float(t)) == s} for s in (7, 8)}
    entries = {}
    for s, t in typed:
        if s and t is not None:
            entries[s, t.strip().casefold()] = entries.get((s, t.strip().casefold()), 0) + 1
    want = {(s, t, n, distance(t, n), k) for (s, t), k in entries.items() if t not in known[s]
            for n in known[s] if distance(t, n) <= 2}
    got = names.suggest_names(spark.createDataFrame(typed, "season long, castaway string"),
                              spark.createDataFrame(left, "season string, vote long, voted_out string"))
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)


def test_intervals_hold_exact_probabilities(spark):
    seasons = {1: [2], 2: [3] * 9, 3: [0] * 19 + [4], 4: [0, 1, 2, 3, 4, 4], 5: [1, 1, 2, 4] * 40}
    rows = [(str(s), x) for s, scores in seasons.items() for x in scores]
    found = intervals.mean_intervals(spark.createDataFrame(rows, "season string, ack_score long")).collect()
    assert len(found) == len(seasons)
    for r in found:
        scores = seasons[r.season]
        # The exact distribution of a resample's total.
        one, total = np.bincount(scores, minlength=5) / len(scores), np.ones(1)
        for _ in scores:
            total = np.convolve(total, one)
        means = np.arange(len(total)) / len(scores)
        assert r.mean_ack_score == sum(scores) / len(scores) and r.low <= r.mean_ack_score <= r.high
        assert total[means < r.low - 1e-9].sum() <= 0.04 and total[means <= r.low + 1e-9].sum() >= 0.01
        assert total[means > r.high + 1e-9].sum() <= 0.04 and total[means >= r.high - 1e-9].sum() >= 0.01


def test_sessions_joined_in_parts_equal_those_of_the_whole(spark):
    rng, start = random.Random(2), dt.datetime(2020, 1, 1)
    hour = dt.timedelta(hours=1)
    times = [start + rng.randrange(4000) * hour / 4 for _ in range(700)]
    # Exactly the gap apart is another session; a microsecond less is the same one.
    times += [start - 9 * hour, start - 7 * hour, start - 5 * hour - dt.timedelta(microseconds=1)]
    rows = [(rng.choice(["AB", " ab", None, ""]), t) for t in times[:-3]] + [("x", t) for t in times[-3:]]
    sheet = spark.createDataFrame(rows, "coder string, entered_at timestamp").withColumn("part", F.rand(1) < 0.5)
    sheet = sheet.checkpoint()
    parts = sessions.entry_sessions(sheet.where("part")).unionByName(sessions.entry_sessions(sheet.where("NOT part")))
    whole = rows_of(sessions.entry_sessions(sheet))
    assert rows_of(sessions.merge_sessions(parts)) == whole
    assert sum(n for *_, n in whole) == len(rows)
    assert sorted(n for coder, *_, n in whole if coder == "x") == [1, 2]


def test_quotes_are_found_across_lines(spark):
    # Made-up captions.
    heard = [("1", "2", 1, "Well, I never"), ("1", "2", 3, "--"), ("1", "2", 4, "ever GIVE up"), ("1", "3", 1, "well")]
    said = [(1, "1", "2", "Never ever!"), (2, "1", "2", "ever up"), (3, "1", "2", "eve"), (4, "1", "2", " ... "),
            (5, "1", "2", None), (6, "1", "4", "well"), (7, "1", "2", "give up"), (8, "1", "3", "Well.")]
    quotes = spark.createDataFrame(said, "sheet_row long, season string, episode string, quote string") \
        .withColumn("said", captions.words("quote"))
    found = captions.find_quotes(quotes, spark.createDataFrame(
        heard, "season string, episode string, line int, text string"))
    assert {r.sheet_row: r.caption_line for r in found.collect()} == {
        1: 1, 2: None, 3: None, 6: None, 7: 4, 8: 1}
    assert found.where("confirmed").count() == 3


def test_orders_are_counted_where_they_start(spark):
    votes = spark.createDataFrame([("S", f"p{p}", t, i) for p in range(4) for i, t in enumerate("abcd")],
                                  "version_season string, castaway_id string, vote_id string, first long")
    found = patterns.frequent_orders(votes)
    plan = found._jdf.queryExecution().executedPlan().toString()
    sent = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sent and not any("targets" in line.split("hashpartitioning(")[1].split(")")[0] for line in sent)
    assert rows_of(found) == rows_of(spark.createDataFrame(
        [("S", list(t), 4) for t in ("ab", "ac", "ad", "bc", "bd", "cd", "abc", "abd", "acd", "bcd", "abcd")],
        "version_season string, targets array<string>, voters long"))


def test_longer_orders_need_no_sorted_copies(spark):
    votes = spark.createDataFrame(
        [("S", f"p{p}", t, i) for p in range(4) for i, t in enumerate("abc" if p else "acb")]
        + [("S", "p5", "a", 1), ("S", "p5", "b", 1)],
        "version_season string, castaway_id string, vote_id string, first long")
    found = patterns.frequent_orders(votes)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # One exchange for voters and one for where orders start, whatever their length.
    assert "Window" not in plan and plan.count("Exchange hashpartitioning") == 2
    assert {(tuple(r.targets), r.voters) for r in found.collect()} == {(("a", "b"), 4), (("a", "c"), 4)}
