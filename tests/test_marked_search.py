"""Rounds over the link graph send and store little: a bit for each start page of a search, one table for hub scores."""

from __future__ import annotations

from linkforge.operators import algorithms
from linkforge.operators.algorithms import index_graph

KIND = "title string, links array<string>"


def ring(n: int) -> dict[str, list[str]]:
    """Pages that each link to the next one and to one further on."""
    return {f"p{i}": [f"p{(i + 1) % n}", f"p{(i * 7 + 3) % n}"] for i in range(n)}


def distances(links: dict[str, list[str]], start: str) -> dict[str, int]:
    found, edge = {start: 0}, [start]
    for page in edge:
        for to in links.get(page, ()):
            if to not in found:
                found[to] = found[page] + 1
                edge.append(to)
    return found


def harmonic(links: dict[str, list[str]]) -> dict[str, float]:
    sums = dict.fromkeys(links, 0.0)
    for start in links:
        for page, d in distances(links, start).items():
            sums[page] += 1 / d if d else 0
    return sums


def test_hub_scores_store_one_table_a_round(spark, monkeypatch):
    links = ring(30) | {"a": ["p0"], "b": []}
    graph = algorithms.index_graph(spark.createDataFrame([*links.items()], KIND))
    stored, materialize = [], algorithms.materialize
    monkeypatch.setattr(algorithms, "materialize", lambda df, *name: stored.append(name) or materialize(df, *name))
    got = {r["node"]: (r["hub"], r["authority"]) for r in algorithms.hits(graph, 6).collect()}
    assert len(stored) <= 6 + 3  # the first hubs, the last authorities and the links by target
    hub = dict.fromkeys([p for p in links if p != "b"], 1.0)
    for _ in range(6):
        authority = {p: sum(hub[s] for s in hub if p in links[s]) for p in hub}
        hub = {p: sum(authority[t] for t in {*links[p]}) for p in hub}
    for k, plain in enumerate((hub, authority)):
        norm = sum(v * v for v in plain.values()) ** 0.5
        assert all(abs(got[p][k] - plain[p] / norm) < 1e-9 for p in plain)
