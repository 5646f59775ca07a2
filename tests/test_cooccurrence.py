"""Pairs of items in common groups, against counting every pair."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from linkforge.operators.cooccurrence import BLOCK, common_groups
from linkforge.operators.graph import likely_pairs, two_hop_reach


def test_common_groups_counts_pairs_within_and_across_blocks(spark):
    draw = random.Random(3)
    items = [*range(40), *range(BLOCK - 20, BLOCK + 20), *range(3 * BLOCK, 3 * BLOCK + 30)]
    groups = {f"g{n}": set(draw.sample(items, draw.choice([1, 2, 9, 90]))) for n in range(60)}
    pairs = Counter(pair for found in groups.values() for pair in combinations(sorted(found), 2))
    members = spark.createDataFrame([(g, i) for g, found in groups.items() for i in found], "group string, item bigint")
    got = {(r["a"], r["b"]): r["n"] for r in common_groups(members, 5).collect()}
    assert got == {pair: n for pair, n in pairs.items() if n >= 5}


def test_common_groups_of_very_large_groups(spark):
    """Three groups of 12,000 items have 216 million pairs, nearly all of them in too few groups."""
    members = spark.range(12_000).selectExpr("explode(array(0, 1, 2)) as group", "id * 3 + if(id < 50, 0, group) as item")
    got = common_groups(members, 3)
    assert got.count() == 50 * 49 // 2


def test_similar_pages_are_verified_on_numbered_targets(spark):
    from linkforge.operators.graph import similar_pages_jaccard

    size = F.col("id") % 5 + 1
    links = F.transform(F.sequence(F.lit(1), size.cast("int")), lambda i: F.concat(F.lit("é"), ((F.col("id") % 7) * i % 11).cast("string")))
    adjacency = spark.range(60).select(F.concat(F.lit("t"), "id").alias("title"), F.concat(links, F.array(F.lit("hub"))).alias("links"))
    found = similar_pages_jaccard(adjacency)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    sets = {r["title"]: set(r["links"]) for r in adjacency.collect()}
    expected = {
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a in sets for b in sets
        if a < b and min(len(sets[a]), len(sets[b])) >= 3 and 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    }
    assert expected and {tuple(r) for r in found.collect()} == expected


def test_pairs_that_meet_too_late_are_not_compared(spark):
    """Sets 0 and 1 share only the last two of four targets, so they cannot be half alike."""
    sets = spark.createDataFrame([(0, 4, [1, 2, 9, 10]), (1, 4, [3, 4, 9, 10]), (2, 4, [1, 2, 9, 11])], "title bigint, size bigint, items array<int>")
    assert [tuple(r) for r in likely_pairs(sets, 0.5).collect()] == [(0, 2)]


def test_two_hop_paths_through_a_hub_are_dealt_out(spark):
    links = {f"t{i}": ["hub", f"t{i * 3 % 40}"] for i in range(40)} | {"hub": ["hub", *(f"x{i}" for i in range(30))]}
    got = two_hop_reach(spark.createDataFrame([*links.items()], "title string, links array<string>"), paths_per_task=100)
    near = {t: {*to} | {v for u in to for v in links.get(u, ())} for t, to in links.items()}
    assert {tuple(r) for r in got.collect()} == {(t, len({*to} - {t}), len(near[t] - {t})) for t, to in links.items()}
