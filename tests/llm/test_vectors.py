"""Whitening and near vectors against exact arithmetic and brute force."""

import math
from fractions import Fraction

import numpy as np

from farewell.llm import vector_dedup, whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def odd_rows(size):
    return [(900, None, "x"), (901, [], "x"), (902, [None] + [1.0] * (size - 1), None),
            (903, [math.nan] * size, "x"), (904, [math.inf] + [0.0] * (size - 1), "x")]


def test_whitening_is_exact_on_whole_numbers(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * [1, 1, 1, 90, 1, 0]) \
        .astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(5, vectors[0].tolist(), None)]
    docs = spark.createDataFrame([*rows, *odd_rows(6), (905, [1.0], "x")], SCHEMA)
    got = whitening.whiten(docs).toPandas()
    x = [[math.floor(Fraction(c) * 64) for c in v] for _, v, _ in rows]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    assert set(got["n"]) == {n} and len(got) == n * 6
    want = sorted((i, sum((n * a - s) ** 2 for a, s in zip(v, sums))) for (i, _, _), v in zip(rows, x))
    one = got[got["component"] == 1]
    assert sorted(zip(one["vec_id"], one["deviation"].map(int))) == want
    covariance = np.cov(np.array(x, dtype=float).T, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1]
    wide = np.stack(got.sort_values(["component"], kind="stable")
                    .groupby("component")["whitened"].apply(np.array).to_numpy())
    # The last dimension never varies, so the last component has no scale.
    assert got.loc[got["component"] == 6, "whitened"].isna().all()
    assert np.abs(np.cov(wide[:5], bias=True) - np.eye(5)).max() < 1e-9
    assert got["identity_error"].max() < 1e-9
    shares = got.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(shares, np.append(values[:5], 0) / values.sum(), rtol=1e-9, atol=1e-12)


def test_cross_products_of_large_numbers():
    values = np.random.default_rng(2).integers(0, 1 << 52, (130, 3))
    exact = values.astype(object).T @ values.astype(object)
    assert (whitening.cross_products(values) == exact).all()


def test_whitening_of_tables_without_spread(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame(odd_rows(3), SCHEMA)).count() == 0
    alone = whitening.whiten(spark.createDataFrame([(1, [0.5, 2.0], "x")], SCHEMA)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in alone] == [
        (1, 1, 0, None, 0.0), (2, 1, 0, None, 0.0)]


def groups_of_vectors(rng, size):
    """Vectors around centres at several distances, some on their way to other centres."""
    centres = rng.standard_normal((40, size))
    near = centres[rng.integers(0, 40, 500)] + rng.standard_normal((500, size)) * rng.choice(
        [0.02, 0.1, 0.2, 0.3], 500)[:, None]
    return np.concatenate([near, near[:40] * 3, np.repeat(near[:1], 60, axis=0)]).astype(np.float32)


def compared(got, vectors, ids, least):
    """Share of brute-force links found; checks that none is made up and groups are right."""
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    true_counts, found = linked.sum(axis=1), np.array([got[i].n_links for i in ids])
    assert (found <= true_counts).all()
    for i, row in zip(ids, linked):
        for j in np.nonzero(row)[0]:
            if true_counts[j] == got[ids[j]].n_links and true_counts[ids.index(i)] == got[i].n_links:
                assert got[i].component_id == got[ids[j]].component_id
    return found.sum() / true_counts.sum()


def test_near_vectors_like_brute_force(spark, monkeypatch):
    vectors = groups_of_vectors(np.random.default_rng(3), 24)
    ids = list(range(10, 10 + len(vectors)))
    docs = spark.createDataFrame([*((i, v.tolist(), "x") for i, v in zip(ids, vectors)),
                                  *odd_rows(24), (906, [0.0] * 24, "x"), (None, [1.0] * 24, "x"),
                                  (907, [2.0, 1.0], "x")], SCHEMA)
    results = []
    for block in (vector_dedup.BLOCK, 20):
        # Small blocks cut long lists into parts; nothing may change.
        monkeypatch.setattr(vector_dedup, "BLOCK", block)
        rows = vector_dedup.near_vectors(docs).collect()
        got = {r.vec_id: r for r in rows}
        assert len(rows) == len(vectors) + 8
        assert compared(got, vectors, ids, 0.9) >= 0.95
        for i in (900, 901, 902, 903, 904, 906, 907):
            assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
        assert (got[None].n_links, got[None].component_id, got[None].kept) == (0, None, True)
        assert sum(r.kept for r in rows if r.vec_id) == len({r.component_id for r in rows if r.vec_id})
        results.append(sorted(map(str, rows)))
    assert results[0] == results[1]
    # As among very many vectors, where a pair must collide more often before it meets.
    monkeypatch.setattr(vector_dedup, "CHANCE_MEETINGS", 0)
    assert vector_dedup.meeting_rule(vectors, len(vectors), 0.9)[0] > vector_dedup.COLLISIONS
    got = {r.vec_id: r for r in vector_dedup.near_vectors(docs).collect()}
    assert compared(got, vectors, ids, 0.9) >= 0.95
    assert vector_dedup.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
