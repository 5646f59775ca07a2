"""Triangles of the link graph: odd rows, and how many pairs of edges are tried around a hub."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from linkforge.operators.graph import triangle_counts

GRAPH = "title string, links array<string>"


def plain_counts(rows):
    edges = {frozenset((title, to)) for title, links in rows for to in links or [] if title is not None and to is not None and title != to}
    nodes = sorted(set().union(*edges))
    found = [t for t in combinations(nodes, 3) if all(frozenset(pair) in edges for pair in combinations(t, 2))]
    return Counter(node for t in found for node in t)


def joined_rows(plan) -> int:
    """How many rows the joins of an executed plan made."""
    own = plan.metrics().apply("numOutputRows").value() if "Join" in plan.nodeName() else 0
    children = plan.children()
    return own + sum(joined_rows(children.apply(i)) for i in range(children.size()))


@pytest.fixture
def fixed_plan(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_odd_rows(spark):
    rows = [("a", ["b", "c", "b", None, "a"]), ("a", ["b"]), ("b", ["a", "c", "é", ""]), ("c", None), (None, ["a", "b"]), ("", ["a", "é"]), ("A", ["b", "c"]), ("é", [])]
    got = triangle_counts(spark.createDataFrame(rows, GRAPH)).collect()
    assert sorted(map(tuple, got)) == sorted(plain_counts(rows).items())


def test_no_links(spark):
    assert triangle_counts(spark.createDataFrame([("a", []), ("b", ["b"])], GRAPH)).collect() == []


def test_links_into_a_hub_are_not_paired_with_its_own(spark, fixed_plan):
    hubs = [f"hub {i}" for i in range(6)]
    rows = [(hub, hubs) for hub in hubs] + [(f"page {i} of {hub}", [hub]) for hub in hubs for i in range(100)]
    found = triangle_counts(spark.createDataFrame(rows, GRAPH))
    assert {r["node"]: r["triangles"] for r in found.collect()} == dict.fromkeys(hubs, 10)
    assert joined_rows(found._jdf.queryExecution().executedPlan()) < 100  # the 600 pages are in no pair
