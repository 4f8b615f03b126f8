"""Jobs without a DuckDB statement: checked against brute force in Python."""

import pytest

from farewell.plans import councils, scores
from farewell.plans.lookup import vote_off_lookup

# Python's own whitespace stripping and case folding, as the job's rule states.
def _norm(x):
    return None if x is None else x.strip().casefold()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_castaway_name_mismatch(spark, request, which):
    base = request.getfixturevalue(which)
    lookup = vote_off_lookup(spark, base).collect()
    sheet = spark.read.parquet(f"{base}/reaction_sheet.parquet").collect()
    by_key = {}
    for r in lookup:
        try:
            s = float(r.season)
        except (TypeError, ValueError):
            continue
        by_key.setdefault((s, r.vote), []).append(r)
    want = []
    for s in sheet:
        if s.season is None or s.vote is None:
            continue
        for l in by_key.get((float(s.season), s.vote), []):
            a, b = _norm(s.castaway), _norm(l.voted_out)
            if a is None or b is None or a != b:
                want.append((str(int(float(l.season))), l.vote, s.castaway, l.voted_out))
    got = [tuple(r) for r in scores.castaway_name_mismatch(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_distinct_voters_within_five_percent(spark, request, which):
    base = request.getfixturevalue(which)
    exact = {}
    for r in spark.read.parquet(f"{base}/vote_history.parquet").collect():
        ids = exact.setdefault((r.version, r.season), set())
        if r.castaway_id is not None:
            ids.add(r.castaway_id)
    got = {(r.version, r.season): r.voters
           for r in councils.approx_distinct_voters(spark, base).collect()}
    assert set(got) == set(exact)
    for key, ids in exact.items():
        assert abs(got[key] - len(ids)) <= 0.05 * len(ids)
