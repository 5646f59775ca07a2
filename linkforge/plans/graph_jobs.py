"""Iterative link analysis jobs: PageRank variants, components, traversal, HITS, cores, communities.

The stored-graph jobs read ``adjacency_lines``; ``dump_pagerank`` builds the
link graph from the dump first.  All of them need ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkforge.operators import algorithms as A
from linkforge.operators import communities, paths
from linkforge.plans.dump_jobs import link_graph_of, resolved_link_graph
from linkforge.plans.stored_graph import adjacency_of, similar_pages_jaccard
from linkforge.session import materialize

SEED_PAGE = "Main_Page"


def _graph(spark: SparkSession, folder: str) -> A.IndexedGraph:
    return A.index_graph(adjacency_of(spark, folder).select("title", "links"))


def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every page and target of the stored link graph."""
    return A.pagerank_by_node(_graph(spark, folder))


def dump_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank straight from the dump, over the transition matrix of its link graph."""
    return A.pagerank_by_node(A.index_graph(materialize(link_graph_of(spark, folder).select("title", "links"), "adjacency")))


def dump_top_pages(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked nodes of the dump's link graph: ``(rank, node, score)``, ties by node bytes.

    A top-k report: the limit is the point of the job.  ``orderBy(...).limit``
    plans as a per-task top-k and a merge of ``k`` rows per task.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    order = [F.col("score").desc(), F.col("node").asc()]
    top = dump_pagerank(spark, folder).select("node", F.col("rank").alias("score")).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "node", "score")


def critical_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links of the graph a reader can walk that alone hold parts of it together, and how many articles each would cut off."""
    return A.critical_links(A.index_graph(resolved_link_graph(spark, folder).select("title", "links")))


def personalized_pagerank(spark: SparkSession, folder: str, seed: str = SEED_PAGE) -> DataFrame:
    """PageRank restarting at one seed page."""
    return A.personalized_pagerank_by_node(_graph(spark, folder), seed)


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return A.connected_components(_graph(spark, folder))


def strongly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return A.strongly_connected_components(_graph(spark, folder))


def bfs_distances(spark: SparkSession, folder: str, seed: str = SEED_PAGE) -> DataFrame:
    return A.bfs_distances(_graph(spark, folder), seed)


def hits_scores(spark: SparkSession, folder: str) -> DataFrame:
    return A.hits(_graph(spark, folder), 50)


def k_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return A.core_numbers(_graph(spark, folder))


def label_propagation_communities(spark: SparkSession, folder: str) -> DataFrame:
    return A.label_propagation(_graph(spark, folder), 10)


def modularity_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Topics of the wiki: groups of pages that link among themselves far more than chance would have it."""
    return communities.modularity_communities(_graph(spark, folder))


def betweenness_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that readers pass through: estimated number of shortest click paths through each page, with its standard error."""
    return paths.betweenness(_graph(spark, folder))


def click_distance_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """How many clicks lie between pages with similar links, in both directions; far-apart ones may lack a link."""
    similar = materialize(similar_pages_jaccard(spark, folder), "similar")
    first, second = similar.columns[:2]
    pairs = similar.selectExpr(f"{first} as source", f"{second} as target").union(similar.selectExpr(second, first))
    return paths.click_distance_bounds(_graph(spark, folder), pairs)
