"""Iterative graph jobs against direct solutions on small graphs."""

import os

import numpy as np
from rows import landing

from pyspark.sql import functions as F

from linelens import session
from linelens.operators import ingest, patents


def _pairs(spark, lines):
    return ingest.ingest_patent_pairs(landing(spark, lines))


def _exact_pagerank(nodes, edges, d=0.85):
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = {}
    for s, t in edges:
        out.setdefault(s, []).append(t)
    m = np.zeros((n, n))
    dangling = np.zeros(n)
    for s in nodes:
        targets = out.get(s, [])
        if not targets:
            dangling[index[s]] = 1.0
        for t in targets:
            m[index[t], index[s]] += 1.0 / len(targets)
    a = np.eye(n) - d * m - d * np.outer(np.ones(n), dangling) / n
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return {node: r[index[node]] for node in nodes}


def test_pagerank_matches_linear_solve(spark):
    lines = ["a b a c b c c a", "d a d a", "e e", "f c g c", "h i"]
    pairs = _pairs(spark, lines)
    got = {r["patent"]: r["rank"] for r in patents.patent_pagerank(pairs).collect()}
    edges = sorted({(r["patent_id"], r["related_id"]) for r in pairs.collect() if r["patent_id"] != r["related_id"]})
    nodes = sorted(got)
    want = _exact_pagerank(nodes, edges)
    assert set(nodes) == set("abcdefghi")
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node in nodes:
        assert abs(got[node] - want[node]) < 1e-9 * 10, node


def test_components_label_with_smallest_member(spark):
    lines = ["b a c b", "x y", "z z", "q p p r"]
    comps = {r["patent"]: r["component"] for r in patents.patent_citation_components(_pairs(spark, lines)).collect()}
    assert comps == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "z": "z", "p": "p", "q": "p", "r": "p"}


def test_components_on_a_long_chain(spark):
    chain = " ".join(f"n{i:03d} n{i + 1:03d}" for i in range(60))
    comps = patents.patent_citation_components(_pairs(spark, [chain])).collect()
    assert {r["component"] for r in comps} == {"n000"}
    assert len(comps) == 61


def test_reciprocal_and_two_hop(spark):
    pairs = _pairs(spark, ["a b b a a c c d", "d d"])
    assert [tuple(r) for r in patents.reciprocal_citations(pairs).collect()] == [("a", "b")]
    reach = {r["patent_id"]: (r["reach_1"], r["reach_2"]) for r in patents.patent_two_hop_reach(pairs).collect()}
    assert reach == {"a": (2, 3), "b": (1, 2), "c": (1, 1)}


def test_hub_split_over_tasks_gives_the_same_components(spark):
    from linelens.functions.components import component_labels

    edges = [(0, n) for n in range(1, 60)] + [(n, n + 100) for n in range(50, 60)] + [(300, 301), (301, 302), (5, 5), (None, 7)]
    labels = component_labels(spark.createDataFrame(edges, "u long, v long"), hub_edges=10)
    got = {r["node"]: r["component"] for r in labels.collect()}
    want = {n: 0 for n in list(range(60)) + list(range(150, 160))} | {300: 300, 301: 300, 302: 300}
    assert got == want


def test_unsettled_ranks_raise_an_error(spark):
    import pytest

    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "src string, dst string")
    with pytest.raises(RuntimeError):
        patents.pagerank(nodes, edges, max_iterations=2, check_every=1)


def test_long_chain_becomes_one_component_and_leaves_one_table(spark, tmp_path):
    from linelens.functions import components

    folders = []

    def remembered(df, name):
        df, path = session.stored(df, name)
        folders.append(path)
        return df, path

    plain, components.stored = components.stored, remembered
    try:
        chain = spark.range(400).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
        labels = components.component_labels(chain).collect()
    finally:
        components.stored = plain
    assert len(folders) > 5
    assert sorted(r["node"] for r in labels) == list(range(401))
    assert {r["component"] for r in labels} == {0}
    assert [os.path.exists(f.removeprefix("file:")) for f in folders] == [False] * (len(folders) - 1) + [True]


def _longest_chains(pairs):
    """Depth per patent by following every chain, with circles found by search."""
    out, nodes = {}, {n for pair in pairs for n in pair}
    for a, b in pairs:
        if a != b:
            out.setdefault(a, set()).add(b)

    def reached(start):
        seen, todo = set(), [start]
        while todo:
            for n in out.get(todo.pop(), ()):
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        return seen

    reach = {n: reached(n) for n in nodes}
    depth = {n: 0 for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in reach[a]:
                more = depth[b] + (a not in reach[b])
                if more > depth[a]:
                    depth[a], changed = more, True
    return depth


def test_citation_depth_counts_circles_once(spark):
    import random

    from linelens.operators.patents import patent_citation_depth

    rng = random.Random(8)
    pairs = [(f"chain{k}", f"chain{k + 1}") for k in range(300)]
    pairs += [(f"ring{k}", f"ring{(k + 1) % 40}") for k in range(40)] + [("ring7", "chain290"), ("top", "ring3")]
    pairs += [("self", "self"), ("a", "b"), ("b", "a"), ("a", "b")]
    pairs += [(f"r{rng.randrange(60)}", f"r{rng.randrange(60)}") for _ in range(90)]
    frame = spark.createDataFrame(pairs, "patent_id string, related_id string")
    got = {r["patent"]: r["depth"] for r in patent_citation_depth(frame).collect()}
    assert got["chain0"] == 300 and got["ring0"] == 11 and got["top"] == 12 and got["self"] == got["a"] == 0
    assert got == _longest_chains(pairs)


def test_citation_depth_is_the_same_over_many_blocks(spark):
    from linelens.operators.patents import patent_citation_depth

    pairs = [("a", "b"), ("b", "c"), ("c", "b"), ("c", "d"), ("d", "e"), ("x", "a"), ("x", "e"), ("y", "x")]
    frame = spark.createDataFrame(pairs, "patent_id string, related_id string")
    got = {r["patent"]: r["depth"] for r in patent_citation_depth(frame, block_edges=3).collect()}
    assert got == _longest_chains(pairs)
    assert patent_citation_depth(frame.limit(0)).count() == 0


def test_ranks_settle_once_nothing_is_passed_on(spark):
    """Without circles, a citation's weight ends where its chain does."""
    edges = [(f"n{k}", f"n{k + 1}") for k in range(5)] + [("x", "n3")]
    nodes = sorted({n for edge in edges for n in edge})
    ranks = patents.pagerank(
        spark.createDataFrame([(n,) for n in nodes], "node string"), spark.createDataFrame(edges, "src string, dst string"), max_iterations=7
    )
    want = _exact_pagerank(nodes, edges)
    got = {r["node"]: r["rank"] for r in ranks.collect()}
    assert set(got) == set(want) and all(abs(got[n] - want[n]) < 1e-12 for n in nodes)


def test_values_along_edges_are_never_broadcast(spark, monkeypatch):
    from linelens.functions import reach

    plans, plain = [], reach.stored

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return plain(df, name)

    monkeypatch.setattr(reach, "stored", noted)
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "src long, dst long")
    circles = {r["node"]: r["circle"] for r in reach.circle_groups(edges).collect()}
    assert [circles[n] for n in (1, 2, 3)] == [3, 3, 3]
    assert plans and not any("BroadcastExchange" in plan for plan in plans)
