import random
from collections import defaultdict, deque

import pytest

from rivulet.operators import graph
from rivulet.operators.graph import adjacency_sets, bfs_distances, connected_groups, influence, node_degree


def _random_edges(seed, n_nodes=40, n_edges=60):
    """A made-up random graph with repeated edges, a self loop and names with commas and trailing spaces."""
    rnd = random.Random(seed)
    names = [f"H{i:02d}" for i in range(n_nodes)] + ["KAKA, JR.", "ORBIT ", "ORBIT"]
    edges = [(rnd.choice(names), rnd.choice(names)) for _ in range(n_edges)]
    edges += edges[:5]  # repeated edges
    edges.append(("ORBIT", "ORBIT"))  # self loop
    return edges


def _components(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    label = {}
    for start in adj:
        if start in label:
            continue
        seen, todo = {start}, [start]
        while todo:
            for nxt in adj[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        low = min(seen)
        for v in seen:
            label[v] = low
    return label


def _distances(edges, source):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    if source not in adj:
        return {}
    dist, todo = {source: 0}, deque([source])
    while todo:
        v = todo.popleft()
        for w in adj[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                todo.append(w)
    return dist


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_connected_groups_match_brute_force(spark, seed):
    edges = _random_edges(seed)
    df = spark.createDataFrame(edges, "hero1 string, hero2 string")
    got = {r["node"]: r["group_id"] for r in connected_groups(df, "hero1", "hero2").collect()}
    assert got == _components(edges)


def test_connected_groups_long_chain(spark):
    edges = [(f"N{i:03d}", f"N{i + 1:03d}") for i in range(60)][::-1]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: r["group_id"] for r in connected_groups(df, "a", "b").collect()}
    assert set(got.values()) == {"N000"} and len(got) == 61


@pytest.mark.parametrize("seed", [4, 5])
def test_bfs_matches_brute_force(spark, seed):
    edges = _random_edges(seed)
    df = spark.createDataFrame(edges, "hero1 string, hero2 string")
    got = {r["node"]: r["degree"] for r in bfs_distances(df, "hero1", "hero2", "ORBIT").collect()}
    assert got == _distances(edges, "ORBIT")


def test_bfs_unknown_source_is_empty(spark):
    df = spark.createDataFrame([("A", "B")], "hero1 string, hero2 string")
    assert bfs_distances(df, "hero1", "hero2", "NOBODY").count() == 0


def test_adjacency_and_degree(spark):
    edges = [("A", "C"), ("A", "B"), ("A", "B"), ("A", "A"), ("B", "KAKA, JR."), ("C ", "A")]
    df = spark.createDataFrame(edges, "hero1 string, hero2 string")
    adj = {r["node"]: r["neighbours"] for r in adjacency_sets(df, "hero1", "hero2").collect()}
    assert adj == {"A": ["A", "B", "C"], "B": ["KAKA, JR."], "C ": ["A"]}
    deg = {r["node"]: r["degree"] for r in node_degree(df, "hero1", "hero2").collect()}
    assert deg == {"A": 3, "B": 1, "C ": 1}


@pytest.mark.parametrize("seed", [1, 2])
def test_influence_solves_its_equations(spark, seed):
    edges = _random_edges(seed)
    links = set(edges)
    nodes = {n for e in links for n in e}
    out = defaultdict(list)
    for a, b in links:
        out[a].append(b)
    exact = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        unlinked = sum(v for n, v in exact.items() if n not in out)
        new = dict.fromkeys(nodes, (0.15 + 0.85 * unlinked) / len(nodes))
        for a, targets in out.items():
            for b in targets:
                new[b] += 0.85 * exact[a] / len(targets)
        exact = new
    got = {r["node"]: r["influence"] for r in influence(spark.createDataFrame(edges, "a string, b string"), "a", "b").collect()}
    assert got == pytest.approx(exact, rel=1e-3)


def test_influence_of_no_edges(spark):
    assert influence(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0


def test_influence_settles_in_few_blocks_of_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(graph, "_checkpoint", lambda df: written.append(df.columns) or df.checkpoint())
    rnd = random.Random(7)
    edges = [(f"N{rnd.randrange(60)}", f"N{rnd.randrange(60)}") for _ in range(400)]  # made up
    got = {r["node"]: r["influence"] for r in influence(spark.createDataFrame(edges, "a string, b string"), "a", "b").collect()}
    assert sum(got.values()) == pytest.approx(1)
    assert sum("value" in columns for columns in written) <= 8
