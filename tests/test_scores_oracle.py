"""Score reports against DuckDB statements of what they return."""

import pytest

from farewell.plans import scores
from tests.conftest import assert_same, duck

CASES = [
    (scores.personality_scores, scores.PERSONALITY_SCORES_SQL),
    (scores.gender_scores, scores.GENDER_SCORES_SQL),
    (scores.score_by_age_band, scores.SCORE_BY_AGE_BAND_SQL),
    (scores.score_by_vote_number, scores.SCORE_BY_VOTE_NUMBER_SQL),
    (scores.castaway_careers, scores.CASTAWAY_CAREERS_SQL),
    (scores.acknowledge_disagreement, scores.ACKNOWLEDGE_DISAGREEMENT_SQL),
    (scores.score_distribution, scores.SCORE_DISTRIBUTION_SQL),
    (scores.era_comparison, scores.ERA_COMPARISON_SQL),
    (scores.seasons_without_dimension, scores.SEASONS_WITHOUT_DIMENSION_SQL),
    (scores.flag_cooccurrence, scores.FLAG_COOCCURRENCE_SQL),
    (scores.flag_rates_by_season, scores.FLAG_RATES_BY_SEASON_SQL),
    (scores.quote_presence_by_season, scores.QUOTE_PRESENCE_BY_SEASON_SQL),
    (scores.seasons_by_country, scores.SEASONS_BY_COUNTRY_SQL),
    (scores.season_ranking, scores.SEASON_RANKING_SQL),
    (scores.top_seasons, scores.TOP_SEASONS_SQL),
    (scores.season_trend, scores.SEASON_TREND_SQL),
    (scores.tribe_status_scores, scores.TRIBE_STATUS_SCORES_SQL),
    (scores.jury_phase_reactions, scores.JURY_PHASE_REACTIONS_SQL),
    (scores.returnee_reaction_change, scores.RETURNEE_REACTION_CHANGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base, sql))
