"""The core jobs against DuckDB statements of what they return, on the small
tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from farewell.plans import lookup, reactions, summary
from tests.conftest import assert_same, duck

CASES = [
    (lookup.elimination_order, lookup.ELIMINATION_ORDER_SQL),
    (lookup.vote_off_lookup, lookup.VOTE_OFF_LOOKUP_SQL),
    (lookup.lookup_all_versions, lookup.LOOKUP_ALL_VERSIONS_SQL),
    (reactions.reaction_scoring, reactions.REACTION_SCORING_SQL),
    (reactions.parting_quotes, reactions.PARTING_QUOTES_SQL),
    (reactions.flag_decoding, reactions.FLAG_DECODING_SQL),
    (reactions.quote_normalization, reactions.QUOTE_NORMALIZATION_SQL),
    (summary.season_summary, summary.SEASON_SUMMARY_SQL),
    (summary.season_mean_scores, summary.SEASON_MEAN_SCORES_SQL),
    (summary.series_baseline, summary.SERIES_BASELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base, sql))
