"""Updated ranks against a full run in plain Python.  Graphs and edits are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from linkforge.operators.rank_updates import update_ranks
from linkforge.plans import feed_jobs as FJ
from tests import graph_reference as R

GRAPH = "title string, links array<string>"


def ranks_after(spark, before: dict, after: dict, changed: list[str]) -> dict:
    ranks = spark.createDataFrame([(n, float(v)) for n, v in R.pagerank(list(before.items())).items()] if before else [], "node string, rank double")
    frames = [spark.createDataFrame(list(g.items()), GRAPH) for g in (before, after)]
    rows = update_ranks(ranks, *frames, spark.createDataFrame([(t,) for t in changed], "title string")).collect()
    assert len({r["node"] for r in rows}) == len(rows)
    return {r["node"]: (r["rank"], r["links_read"]) for r in rows}


def assert_close(got: dict, want: dict, share: float = 3e-4) -> None:
    assert set(got) == set(want)
    assert all(got[n][0] == pytest.approx(v, rel=share) for n, v in want.items())


def test_edits_of_every_kind(spark):
    draw = random.Random(8)
    before = {f"p{i}": [f"p{draw.randrange(90)}" for _ in range(draw.randint(1, 6))] for i in range(60)}
    before |= {"left": ["only here", "p1"], "alone": ["alone"], "hub": [f"p{i}" for i in range(50)]}
    after = {t: list(v) for t, v in before.items()}
    after["p3"] = ["new page", "p4", "p4"]  # a repeated link counts twice
    after["new page"] = ["newer page", "p3"]
    after["left"] = ["p1"]  # nothing links to "only here" any more
    del after["alone"], after["p5"]
    changed = ["p3", "new page", "left", "alone", "p5", "p6", "p3", "never seen"]
    assert_close(ranks_after(spark, before, after, changed), R.pagerank(list(after.items())))
    assert_close(ranks_after(spark, {}, after, list(after)), R.pagerank(list(after.items())))
    assert ranks_after(spark, {}, {}, []) == {}


def test_work_follows_the_edit(spark):
    before = {f"{part}{i}": [f"{part}{(i + 1) % 40}", f"{part}{(i * 7) % 40}"] for part in "ab" for i in range(40)}
    after = before | {"a3": ["a9"]}
    got = ranks_after(spark, before, after, ["a3"])
    assert_close(got, R.pagerank(list(after.items())))
    assert all(n == 0 for node, (_, n) in got.items() if node.startswith("b"))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ranks_after_the_feed(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    after = [(r["title"], r["links"]) for r in FJ.dump_feed_merged_graph(spark, folder).collect()]
    got = {r["node"]: (r["rank"], r["links_read"]) for r in FJ.pagerank_after_edits(spark, folder).collect()}
    assert_close(got, R.pagerank(after), 1e-3)
