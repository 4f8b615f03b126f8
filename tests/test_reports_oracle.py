"""Coverage, vote-log, sheet and validation jobs against DuckDB statements."""

import pytest

from farewell.plans import councils, coverage, sheet, validation
from tests.conftest import assert_same, duck

CASES = [
    (coverage.double_elimination_episodes, coverage.DOUBLE_ELIMINATION_EPISODES_SQL),
    (coverage.repeat_leavers, coverage.REPEAT_LEAVERS_SQL),
    (coverage.unmatched_eliminations, coverage.UNMATCHED_ELIMINATIONS_SQL),
    (coverage.unscored_eliminations, coverage.UNSCORED_ELIMINATIONS_SQL),
    (coverage.sheet_coverage_by_season, coverage.SHEET_COVERAGE_BY_SEASON_SQL),
    (coverage.details_coverage, coverage.DETAILS_COVERAGE_SQL),
    (coverage.orphan_sheet_rows, coverage.ORPHAN_SHEET_ROWS_SQL),
    (councils.canonical_season_keys, councils.CANONICAL_SEASON_KEYS_SQL),
    (councils.council_tally, councils.COUNCIL_TALLY_SQL),
    (councils.tie_councils, councils.TIE_COUNCILS_SQL),
    (councils.votes_received, councils.VOTES_RECEIVED_SQL),
    (councils.voter_accuracy, councils.VOTER_ACCURACY_SQL),
    (councils.franchise_summary, councils.FRANCHISE_SUMMARY_SQL),
    (councils.idol_councils, councils.IDOL_COUNCILS_SQL),
    (sheet.token_profile, sheet.TOKEN_PROFILE_SQL),
    (sheet.coder_scores, sheet.CODER_SCORES_SQL),
    (sheet.duplicate_sheet_keys, sheet.DUPLICATE_SHEET_KEYS_SQL),
    (sheet.reaction_versions, sheet.REACTION_VERSIONS_SQL),
    (sheet.sheet_changes_between, sheet.SHEET_CHANGES_BETWEEN_SQL),
    (sheet.late_sheet_entries, sheet.LATE_SHEET_ENTRIES_SQL),
    (sheet.reactions_upsert, sheet.REACTIONS_UPSERT_SQL),
    (sheet.reactions_as_of, sheet.REACTIONS_AS_OF_SQL),
    (sheet.coder_agreement, sheet.CODER_AGREEMENT_SQL),
    (validation.sheet_validation, validation.SHEET_VALIDATION_SQL),
    (validation.history_validation, validation.HISTORY_VALIDATION_SQL),
    (validation.details_validation, validation.DETAILS_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base, sql))
