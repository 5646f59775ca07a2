"""Connected groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.session import materialize, release


def connected_groups(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id of its group: ``(id, label)``.

    ``links`` has the columns ``a`` and ``b``.  Links are re-hung until each
    group is a star around its smallest id: first every larger neighbour of a
    node moves to the node's smallest neighbour, then every smaller one does.
    All state stays in tables of the shared checkpoint folder; only a row count
    reaches the driver.  Ids without a link are not returned.
    """

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))

    def ordered(edges: DataFrame) -> DataFrame:
        return edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()

    def settled(edges: DataFrame) -> bool:
        """Whether every node hangs on one centre, and no centre on another node."""
        ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("v", F.lit(0), F.lit(1)))
        return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up + down > 1").count() == 0

    edges = materialize(ordered(links.select(F.col("a").alias("u"), F.col("b").alias("v"))), "links")
    while not settled(edges):
        both = edges.union(edges.select("v", "u"))
        # Only nodes with a smaller neighbour pass links on; the centre of a star keeps its own.
        moved = both.where("v > u").join(smallest(both), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = materialize(ordered(moved), "links")
        low = smallest(large)
        moved = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(low.select("u", F.col("m").alias("v")))
        small = materialize(ordered(moved), "links")
        for done in (large, edges):
            release(done)
        edges = small
    return edges.select(F.col("u").alias("id"), F.col("v").alias("label")).union(edges.select("v", "v").distinct())
