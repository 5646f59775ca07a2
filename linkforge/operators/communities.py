"""Communities of high modularity, found over several levels of a graph.

Modularity compares the links inside communities with what the degrees of their
nodes would give by chance.  On each level nodes move to the neighbouring
community that raises it most; then every community becomes one node of a
smaller graph, on which the search goes on.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.operators.algorithms import IndexedGraph, kept_by, named_components, undirected
from linkforge.session import materialize, release

#: Rounds without a notable rise of modularity after which a level ends.
PATIENCE = 3


def _move_nodes(edges: DataFrame, whole: int, least_gain: float) -> tuple[DataFrame, float]:
    """The best communities found by moving single nodes, ``(id, label)``, and their modularity.

    ``edges(u, v, w)`` holds both directions and is stored by ``v``; ``whole`` is
    its total weight.  All nodes choose at the same time, so only a random-looking
    half may move in a round; otherwise neighbours would keep changing places.
    """
    loops = edges.where("u = v").agg(F.coalesce(F.sum("w"), F.lit(0))).first()[0]
    state = materialize(edges.groupBy(F.col("u").alias("id")).agg(F.sum("w").alias("k")).select("id", F.col("id").alias("label"), "k"), "communities")
    best, best_score, notable, since = state, float("-inf"), float("-inf"), 0
    for step in itertools.count():
        links = edges.where("u <> v").join(state.select(F.col("id").alias("v"), "label"), "v").select(F.col("u").alias("id"), "label", "w")
        near = links.union(state.select("id", "label", F.lit(0).cast("bigint"))).groupBy("id", "label").agg(F.sum("w").alias("n"))
        near = materialize(near.join(state.select("id", F.col("label").alias("own"), "k"), "id"), "near")
        totals = materialize(state.groupBy("label").agg(F.sum("k").alias("total")), "totals")
        inside = near.where("label = own").agg(F.sum("n")).first()[0] + loops
        score = inside / whole - totals.agg(F.sum((F.col("total") / whole) ** 2)).first()[0]
        if score > best_score:
            if best is not state:
                release(best)
            best, best_score = state, score
        since = 0 if score > notable + least_gain else since + 1
        notable = max(notable, score) if since == 0 else notable
        if since < PATIENCE:
            stays = F.col("label") == F.col("own")
            others = F.col("total") - F.when(stays, F.col("k")).otherwise(0)
            choice = F.struct((F.col("n") - F.col("k") * (others / whole)).alias("gain"), stays.alias("stays"), (-F.col("label")).alias("label"))
            chosen = near.join(totals, "label").groupBy("id", "own", "k").agg(F.max(choice).alias("to"))
            moves = F.pmod(F.xxhash64("id", F.lit(step)), F.lit(2)) == 0
            new = materialize(chosen.select("id", F.when(moves, -F.col("to.label")).otherwise(F.col("own")).alias("label"), "k"), "communities")
        for done in (near, totals, *([state] if state is not best else [])):
            release(done)
        if since >= PATIENCE:
            return best.select("id", "label"), best_score
        state = new


def modularity_communities(graph: IndexedGraph, least_gain: float = 1e-4) -> DataFrame:
    """Group nodes into communities, without regard to direction: ``(node, community, size)``.

    A community is named by its smallest node.  Nodes without links to others are
    communities of their own.  Levels are added while modularity rises by more
    than ``least_gain``.
    """
    edges = kept_by(undirected(graph).select("u", "v", F.lit(1).cast("bigint").alias("w")), "v")
    whole, reached = edges.count(), float("-inf")
    members = graph.nodes.select("id", F.col("id").alias("label"))
    while whole:
        found, score = _move_nodes(edges, whole, least_gain)
        if score <= reached + least_gain:
            break
        reached = score
        up = found.select(F.col("id").alias("label"), F.col("label").alias("next"))
        members = materialize(members.join(up, "label", "left").select("id", F.coalesce("next", "label").alias("label")), "members")
        ends = [found.select(F.col("id").alias(end), F.col("label").alias(f"{end}2")) for end in "uv"]
        merged = edges.join(ends[1], "v").groupBy("u", "v2").agg(F.sum("w").alias("w")).join(ends[0], "u")
        edges = kept_by(merged.groupBy(F.col("u2").alias("u"), F.col("v2").alias("v")).agg(F.sum("w").alias("w")), "v")
    smallest = materialize(members.groupBy("label").agg(F.min("id").alias("first")), "names")
    return named_components(members.join(smallest, "label").select("id", F.col("first").alias("label")), graph).withColumnRenamed("component", "community")
