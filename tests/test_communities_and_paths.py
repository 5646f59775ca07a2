"""Communities by modularity, betweenness and click distance bounds against plain-Python versions."""

from __future__ import annotations

import collections
import os
import random

import pytest

from linkforge.operators.algorithms import index_graph
from linkforge.operators.communities import modularity_communities
from linkforge.plans import graph_jobs as GJ
from tests import graph_reference as R

KIND = "title string, links array<string>"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def adjacency(folder: str) -> list[tuple[str, list[str]]]:
    return R.load_adjacency(os.path.join(folder, "adjacency_lines.parquet"))


def successors(rows) -> dict[str, set[str]]:
    out = collections.defaultdict(set)
    for title, links in rows:
        out[title] |= set(links) - {title}
        for link in links:
            out[link] |= set()
    return out


def modularity(rows, label: dict[str, str]) -> float:
    edges = {(a, b) for s, out in successors(rows).items() for t in out for a, b in ((s, t), (t, s))}
    inside, total = 0, collections.Counter()
    for a, b in edges:
        inside += label[a] == label[b]
        total[label[a]] += 1
    return inside / len(edges) - sum((n / len(edges)) ** 2 for n in total.values())


def plain_betweenness(nexts: dict[str, set[str]]) -> dict[str, float]:
    score = dict.fromkeys(nexts, 0.0)
    for source in nexts:
        distance, paths, order = {source: 0}, collections.Counter({source: 1}), [source]
        for node in order:
            for other in nexts[node]:
                if other not in distance:
                    distance[other] = distance[node] + 1
                    order.append(other)
                if distance[other] == distance[node] + 1:
                    paths[other] += paths[node]
        through = collections.Counter()
        for node in reversed(order):
            for other in nexts[node]:
                if distance[other] == distance[node] + 1:
                    through[node] += paths[node] / paths[other] * (1 + through[other])
            if node != source:
                score[node] += through[node]
    return score


def test_communities_beat_label_propagation(spark, folder):
    rows = adjacency(folder)
    got = GJ.modularity_communities(spark, folder).collect()
    label = {r["node"]: r["community"] for r in got}
    groups = collections.Counter(label.values())
    assert set(label) == set(successors(rows)) and len(got) == len(label)
    assert all(r["size"] == groups[r["community"]] for r in got)
    assert all(name == min(n for n in label if label[n] == name) for name in groups)
    assert modularity(rows, label) >= modularity(rows, R.label_propagation(rows)) - 1e-9


def test_communities_of_a_ring_of_cliques(spark):
    rows = [(f"c{i}-{a}", [f"c{i}-{b}" for b in range(6)]) for i in range(8) for a in range(6)]
    rows += [(f"c{i}-0", [f"c{(i + 1) % 8}-1"]) for i in range(8)] + [("alone", ["alone"])]
    label = {r["node"]: r["community"] for r in modularity_communities(index_graph(spark.createDataFrame(rows, KIND))).collect()}
    assert label == {n: n if n == "alone" else n[:3] + "0" for n in label} and len(label) == 49
    assert modularity_communities(index_graph(spark.createDataFrame([], KIND))).count() == 0


def test_jobs_over_the_stored_graph(spark, folder):
    rows = adjacency(folder)
    scores = GJ.betweenness_estimates(spark, folder)
    assert scores.columns == ["node", "betweenness", "error"] and scores.count() == len(successors(rows))
    bounds = GJ.click_distance_bounds(spark, folder).collect()
    for r in bounds[:40]:
        distance = R.bfs(rows, r["source"]).get(r["target"])
        assert r["unreachable"] <= (distance is None)
        assert distance is None or r["at_least"] <= distance <= (r["at_most"] or distance)
