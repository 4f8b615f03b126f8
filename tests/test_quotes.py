"""Quote reports: exact ones against DuckDB, approximate ones against exact
answers within their stated error."""

import math

import pytest
from pyspark.sql import functions as F

from farewell.plans import quotes
from farewell.plans.reactions import parting_quotes
from tests.conftest import assert_same, duck

CASES = [
    (quotes.quote_word_counts, quotes.QUOTE_WORD_COUNTS_SQL),
    (quotes.quote_length_by_season, quotes.QUOTE_LENGTH_BY_SEASON_SQL),
    (quotes.quote_search, quotes.QUOTE_SEARCH_SQL),
    (quotes.repeated_quotes, quotes.REPEATED_QUOTES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base, sql))


def test_search_ignores_case_of_term(spark, small):
    lower = quotes.quote_search(spark, small, "played").collect()
    upper = quotes.quote_search(spark, small, "PLAYED").collect()
    assert sorted(map(tuple, lower)) == sorted(map(tuple, upper))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_quantiles_within_rank_error(spark, request, which):
    base = request.getfixturevalue(which)
    lengths = {}
    for r in parting_quotes(spark, base).select("season", F.char_length("ack_quote_clean").alias("n")).collect():
        lengths.setdefault(r.season, []).append(r.n)
    got = {r.season: r for r in quotes.approx_quote_length_quantiles(spark, base).collect()}
    assert set(got) == set(lengths)
    for season, ls in lengths.items():
        ls.sort()
        n = len(ls)
        assert got[season].quotes == n
        for q, v in ((0.5, got[season].median_chars), (0.9, got[season].p90_chars)):
            assert v in ls
            lo = 1 + sum(1 for x in ls if x < v)
            hi = sum(1 for x in ls if x <= v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("which", ["small", "odd"])
def test_top_words_within_error(spark, request, which):
    base = request.getfixturevalue(which)
    exact = {r.word: r.uses for r in quotes.quote_word_counts(spark, base).collect()}
    total = sum(exact.values())
    got = {r.word: r.est_uses for r in quotes.approx_top_quote_words(spark, base).collect()}
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.001 * total
        assert exact[word] >= 0.009 * total
    for word, uses in exact.items():
        if uses >= 0.011 * total:
            assert word in got
