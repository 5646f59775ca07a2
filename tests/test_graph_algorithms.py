"""Iterative graph jobs against plain-Python references on the small stored graphs."""

from __future__ import annotations

import os

import pytest

from linkforge.operators import algorithms as A
from linkforge.plans import graph_jobs as GJ
from tests import graph_reference as R

FOLDERS = ["sf0.01", "odd"]


def _adj(folder):
    return R.load_adjacency(os.path.join(folder, "adjacency_lines.parquet"))


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_pagerank_matches_fixed_point(spark, folder):
    want = R.pagerank(_adj(folder))
    got = {r["node"]: r["rank"] for r in GJ.pagerank(spark, folder).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for n, v in want.items():
        assert abs(got[n] - v) <= 1e-3 * v, n


def test_personalized_pagerank(spark, folder):
    adj = _adj(folder)
    seed = sorted({t for t, _ in adj})[0]
    want = {n: v for n, v in R.pagerank(adj, seed=seed).items() if v > 0}
    got = {r["node"]: r["rank"] for r in GJ.personalized_pagerank(spark, folder, seed).collect()}
    assert set(got) == set(want)
    for n, v in want.items():
        assert abs(got[n] - v) <= 1e-3 * v, n
    assert GJ.personalized_pagerank(spark, folder, "No such page at all").count() == 0


def test_components(spark, folder):
    adj = _adj(folder)
    weak = {r["node"]: (r["component"], r["size"]) for r in GJ.connected_components(spark, folder).collect()}
    assert weak == R.weak_components(adj)
    strong = {r["node"]: (r["component"], r["size"]) for r in GJ.strongly_connected_components(spark, folder).collect()}
    assert strong == R.strong_components(adj)


def test_bfs(spark, folder):
    adj = _adj(folder)
    seed = max(adj, key=lambda r: len(r[1]))[0]
    got = {r["node"]: r["distance"] for r in GJ.bfs_distances(spark, folder, seed).collect()}
    assert got == R.bfs(adj, seed)


def test_hits(spark, folder):
    want = R.hits(_adj(folder))
    got = {r["node"]: (r["hub"], r["authority"]) for r in GJ.hits_scores(spark, folder).collect()}
    assert set(got) == set(want)
    for n, (h, a) in want.items():
        gh, ga = got[n]
        assert abs(gh - h) <= max(1e-6 * abs(h), 1e-12) and abs(ga - a) <= max(1e-6 * abs(a), 1e-12), n


def test_cores_and_communities(spark, folder):
    adj = _adj(folder)
    cores = {r["node"]: (r["degree"], r["core"]) for r in GJ.k_core_numbers(spark, folder).collect()}
    assert cores == R.core_numbers(adj)
    comms = {r["node"]: r["community"] for r in GJ.label_propagation_communities(spark, folder).collect()}
    assert comms == R.label_propagation(adj)


def test_dump_top_pages_is_the_head_of_dump_pagerank(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    ranks = sorted(((-r["rank"], r["node"]) for r in GJ.dump_pagerank(spark, folder).collect()), key=lambda x: (x[0], x[1].encode()))
    top = GJ.dump_top_pages(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 101))
    assert [r["node"] for r in top] == [n for _, n in ranks[:100]]


def test_node_tables_are_not_broadcast_through_the_driver(spark):
    graph = A.index_graph(spark.createDataFrame([("a", ["b", "c"]), ("b", ["a"])], "title string, links array<string>"))
    ranks = A.pagerank_by_node(graph)
    assert "Broadcast" not in ranks._jdf.queryExecution().executedPlan().toString()
    assert abs(sum(r["rank"] for r in ranks.collect()) - 1) < 1e-6
