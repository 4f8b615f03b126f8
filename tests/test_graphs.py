"""Graph jobs against union-find over the same rows."""

import pandas as pd
import pytest

from farewell.operators import graph
from farewell.operators.graph import clustered_components, connected_components
from farewell.plans import graphs


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_long_chain_settles(spark):
    # A path of 200 nodes: many rounds without pointer jumping.
    edges = spark.createDataFrame([(i, i + 1) for i in range(199)], "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in range(200)] + [(500,)], "node long")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {**{i: 0 for i in range(200)}, 500: 500}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_castaway_components(spark, request, which):
    base = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{base}/vote_history.parquet").collect()
    councils = {}
    for r in rows:
        for v in (r.castaway_id, r.vote_id, r.voted_out_id):
            if v is not None:
                councils.setdefault(r.council_id, set()).add(v)
    nodes = set().union(*councils.values())
    edges = [(a, b) for ids in councils.values() for a in ids for b in ids if a < b]
    want = _components(edges, nodes)
    got = {r.castaway_id: (r.component, r.component_size)
           for r in graphs.castaway_components(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_voting_blocs(spark, request, which):
    base = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{base}/vote_history.parquet").collect()
    groups = {}
    for r in rows:
        if r.castaway_id is not None and r.vote_id is not None and r.nullified is False:
            groups.setdefault((r.version_season, r.council_id, r.vote_id), set()).add(r.castaway_id)
    together = {}
    for (season, council, _), voters in groups.items():
        for a in voters:
            for b in voters:
                if a < b:
                    together.setdefault((season, a, b), set()).add(council)
    edges = [((s, a), (s, b)) for (s, a, b), cs in together.items() if len(cs) >= 3]
    nodes = {n for e in edges for n in e}
    comp = _components(edges, nodes)
    want = {(s, v): (c[1], size) for (s, v), (c, size) in comp.items()}
    got = {(r.version_season, r.castaway_id): (r.bloc, r.bloc_size)
           for r in graphs.voting_blocs(spark, base).collect()}
    assert got == want


def test_blocs_of_one_shared_council(spark):
    rows = [("S1", 1, "x", "a", False), ("S1", 1, "x", "b", False), ("S1", 1, "y", "c", False)]
    log = spark.createDataFrame(rows, "version_season string, council_id long, vote_id string, "
                                      "castaway_id string, nullified boolean")
    assert [(r.voter_a, r.voter_b) for r in graphs.bloc_links(log, 1).collect()] == [("a", "b")]


def test_clusters_are_grouped_before_the_rounds(spark, monkeypatch):
    # Ten chains of 20 nodes; node 5 of each links it to the next but for the last two.
    chains = [(c, 20 * c + i, 20 * c + i + 1) for c in range(10) for i in range(19)]
    bridges = [(c, 20 * c + 5, 20 * c + 25) for c in range(8)] + [(10, 900, 900)]
    left = []
    monkeypatch.setattr(graph, "connected_components", lambda nodes, edges: left.append(
        edges.select("dst").distinct().count()) or connected_components(nodes, edges))
    edges = spark.createDataFrame(chains + bridges, "part int, src long, dst long")
    got = {r.node: r.component for r in clustered_components(edges, "part").collect()}
    assert got == {**{i: 0 for i in range(180)}, **{i: 180 for i in range(180, 200)}, 900: 900}
    assert left[0] <= 10


def test_tasks_hold_few_nodes_at_once(monkeypatch):
    monkeypatch.setattr(graph, "GROUPED_NODES", 2)
    batches = [pd.DataFrame({"src": [1, 2], "dst": [2, 3]}), pd.DataFrame({"src": [3], "dst": [4]})]
    assert [g.values.tolist() for g in graph._grouped(iter(batches))] == [[[1, 1], [2, 1], [3, 1]], [[3, 3], [4, 3]]]


def test_crowded_events_give_the_same_links(spark, small):
    log = spark.read.parquet(f"{small}/vote_history.parquet")
    want = {tuple(r) for r in graphs.bloc_links(log).collect()}
    assert want
    for paired in (0, 2, 4):
        found = [tuple(r) for r in graphs.bloc_links(log, paired_voters=paired).collect()]
        assert set(found) == want and len(found) == len(want)
