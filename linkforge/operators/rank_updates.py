"""PageRank brought up to date after some pages changed their links.

Scaled so that every page gives out the same ``1 - damping`` of its own, ranks
solve a linear system in which a changed page disturbs only the pages that it
links to or used to link to.  These disturbances are pushed along links until
none is worth passing on, so the work follows the edits and not the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.operators.algorithms import by_node, kept_by
from linkforge.session import materialize, release


def update_ranks(ranks: DataFrame, before: DataFrame, after: DataFrame, changed: DataFrame, damping: float = 0.85, tol: float = 1e-4) -> DataFrame:
    """Ranks ``(node, rank, links_read)`` of the graph ``after`` from the ``ranks`` ``(node, rank)`` of the graph ``before``.

    Graphs are ``(title, links)`` with one row for each linking page; ``changed``
    holds the ``title`` of every page whose row may differ.  A rank is at most
    about ``2 * tol`` of its value away from a full run, besides the error that
    ``ranks`` brought along.  ``links_read`` counts the links of a page that were
    followed, over all rounds.  Pages that no longer link or get linked are left out.
    """
    own = 1 - damping
    changed = materialize(changed.select("title").distinct(), "changed")
    old, new = (materialize(g.select("title", "links").join(by_node(changed), "title", "left_semi"), "changed-links") for g in (before, after))
    after = kept_by(after.select("title", "links"), "title")

    # A full run spreads what dangling pages hold over all pages, which scales every rank alike.
    linking = before.select(F.col("title").alias("node"), F.lit(True).alias("links_on"))
    dangling = F.sum(F.when(F.col("links_on").isNull(), F.col("rank")))
    pages, held = ranks.join(by_node(linking), "node", "left").agg(F.count("*"), F.coalesce(dangling, F.lit(0.0))).first()
    values = ranks.select("node", (F.col("rank") * (own * pages / (own + damping * held))).alias("value"))

    state = materialize(_disturbances(values, old, new, damping), "residuals")
    waiting = F.abs("residual") > tol * own
    while not state.where(waiting).isEmpty():
        pushed = _push(state.where(waiting), after, damping).unionByName(state.where(~waiting))
        following = materialize(_added_up(pushed), "residuals")
        release(state)
        state = following

    value = F.coalesce("value", F.lit(0.0)) + F.coalesce(F.col("gained") + F.col("residual"), F.lit(0.0))
    updated = values.join(by_node(state), "node", "full").select("node", value.alias("value"), F.coalesce("links_read", F.lit(0)).alias("links_read"))
    updated = materialize(updated.join(by_node(_gone(changed, old, after)), "node", "left_anti"), "updated-ranks")
    return updated.select("node", (F.col("value") / updated.agg(F.sum("value")).scalar()).alias("rank"), "links_read")


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("residual", "gained", "links_read")))


def _disturbances(values: DataFrame, old: DataFrame, new: DataFrame, damping: float) -> DataFrame:
    """What the changed pages take from their old targets and give to their new ones, and the share that new pages start with."""
    parts = []
    for links, sign in ((old, -damping), (new, damping)):
        known = links.join(by_node(values.withColumnRenamed("node", "title")), "title", "left")
        each = F.coalesce("value", F.lit(0.0)) * sign / F.size("links")
        parts.append(known.select(F.explode("links").alias("node"), each.alias("residual"), F.lit(0).alias("links_read")))
        parts.append(links.select(F.col("title").alias("node"), F.lit(0.0).alias("residual"), F.size("links").alias("links_read")))
    found = new.select(F.explode(F.concat(F.array("title"), "links")).alias("node")).distinct()
    parts.append(found.join(by_node(values), "node", "left_anti").select("node", F.lit(1 - damping).alias("residual"), F.lit(0).alias("links_read")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return _added_up(rows.withColumn("gained", F.lit(0.0)))


def _push(hot: DataFrame, graph: DataFrame, damping: float) -> DataFrame:
    """Pages take up their residual and pass the damped rest on in equal parts, one for each link."""
    row = "struct<node:string,residual:double,gained:double,links_read:bigint>"
    links = F.coalesce("links", F.array().cast("array<string>"))
    own = F.struct("node", F.lit(0.0), F.col("gained") + F.col("residual"), F.col("links_read") + F.size(links)).cast(row)
    part = F.col("residual") * damping / F.size("links")
    passed = F.transform(links, lambda to: F.struct(to, part, F.lit(0.0), F.lit(0)).cast(row))
    # The few waiting pages are shuffled to where the graph lies; without the hint, the graph would be broadcast in every round.
    met = by_node(hot).join(graph.withColumnRenamed("title", "node"), "node", "left")
    return met.select(F.explode(F.concat(F.array(own), passed)).alias("row")).select("row.*")


def _gone(changed: DataFrame, old: DataFrame, graph: DataFrame) -> DataFrame:
    """Pages that a change left without any link from or to them."""
    perhaps = changed.select(F.col("title").alias("node")).union(old.select(F.explode("links"))).distinct()
    perhaps = materialize(perhaps.join(by_node(graph.select(F.col("title").alias("node"))), "node", "left_anti"), "perhaps-gone")
    # Only links to these few pages are kept before any shuffle, where they are few enough to be sent to the tasks.
    linked = graph.select(F.explode("links").alias("node")).join(perhaps, "node", "left_semi").distinct()
    return perhaps.join(by_node(linked), "node", "left_anti")
