"""Jobs over the revision change feed (``revision_feed``), in batch and as streams.

The streaming jobs read the feed table's files with ``readStream``, run to the
end of the available data (``availableNow``) and return the resulting table;
their state and outputs live in fresh folders under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.operators import feed as FD
from linkforge.operators.algorithms import by_node, index_graph, pagerank_by_node
from linkforge.operators.graph import build_adjacency
from linkforge.operators.history import daily_in_degree, line_authors, link_reverts
from linkforge.operators.rank_updates import update_ranks
from linkforge.plans.dump_jobs import edges_of
from linkforge.plans.graph_jobs import dump_pagerank
from linkforge.plans.tables import table
from linkforge.session import materialize, work_path
from linkforge.streaming import feed_streams as FS
from linkforge.streaming.log_table import append_batch, read_latest

GRAPH_SCHEMA = "title string, out_degree bigint, links array<string>"


#: A table is one Parquet file or a folder of them; streams read both by this pattern.
FEED_FILES = "revision_feed.parquet*"


def feed_of(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "revision_feed")


def events_of(spark: SparkSession, folder: str) -> DataFrame:
    return FD.distinct_events(feed_of(spark, folder))


def valid_of(spark: SparkSession, folder: str) -> DataFrame:
    return FD.valid_events(events_of(spark, folder))


def current_links_of(spark: SparkSession, folder: str) -> DataFrame:
    return FD.latest_revisions(valid_of(spark, folder))


# Streams ---------------------------------------------------------------------------------------


def feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: one row per event with its first arrival and delivery count."""
    out, ckpt = work_path(spark, "dedup"), work_path(spark, "dedup-ckpt")
    FS.run_dedup(spark, f"{folder}/{FEED_FILES}", out, ckpt)
    return FS.read_dedup(spark, out)


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: invalid events with their reason (valid ones go to a clean table)."""
    clean, bad, ckpt = work_path(spark, "clean"), work_path(spark, "quarantine"), work_path(spark, "quarantine-ckpt")
    FS.run_quarantine(spark, f"{folder}/{FEED_FILES}", clean, bad, ckpt)
    return FS.read_quarantine(spark, clean, bad)


def feed_current_links(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: upserted per-page links of the latest valid revision."""
    out, ckpt = work_path(spark, "current"), work_path(spark, "current-ckpt")
    FS.run_current_links(spark, f"{folder}/{FEED_FILES}", out, ckpt)
    return FS.read_current_links(spark, out)


def feed_link_reverts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: edits that undo link changes by bringing back an earlier set of the page's links.

    The stream stores the links of every event; reverts are read off all of them,
    since a late event can make or unmake a revert.
    """
    out, ckpt = work_path(spark, "link-events"), work_path(spark, "link-events-ckpt")
    FS.run_link_events(spark, f"{folder}/{FEED_FILES}", out, ckpt)
    return link_reverts(FS.read_link_events(spark, out))


def approx_hourly_distinct_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: estimated distinct pages per wiki and event-time hour."""
    out, ckpt = work_path(spark, "hourly"), work_path(spark, "hourly-ckpt")
    FS.run_hourly_distinct_pages(spark, f"{folder}/{FEED_FILES}", out, ckpt)
    return FS.read_hourly_distinct_pages(spark, out)


# Batch -----------------------------------------------------------------------------------------


def feed_late_events(spark: SparkSession, folder: str) -> DataFrame:
    return FD.late_events(events_of(spark, folder), 3600)


def feed_hourly_edits(spark: SparkSession, folder: str) -> DataFrame:
    return FD.hourly_edits(events_of(spark, folder))


def feed_top_edited_daily(spark: SparkSession, folder: str) -> DataFrame:
    return FD.top_edited_daily(events_of(spark, folder), 10)


def feed_link_changes(spark: SparkSession, folder: str) -> DataFrame:
    return FD.link_changes(valid_of(spark, folder))


def feed_link_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods during which each page carried each link, for graphs as of any moment."""
    return FD.link_history(valid_of(spark, folder))


def feed_daily_in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """How many pages linked to each target at the end of every day of the feed."""
    revisions = materialize(FD.with_targets(valid_of(spark, folder)), "revisions")
    return daily_in_degree(FD.link_periods(revisions), revisions.agg(F.max(FD.utc_day("event_time")).alias("last")))


def feed_line_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Who wrote each line of every page's current text, and in which edit."""
    return line_authors(FD.with_authors(valid_of(spark, folder)))


def feed_daily_link_churn(spark: SparkSession, folder: str) -> DataFrame:
    return FD.daily_link_churn(FD.link_changes(valid_of(spark, folder)))


def feed_link_graph_all_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Stage A over every valid revision, as over a full-history dump."""
    return build_adjacency(FD.revision_edges(valid_of(spark, folder)))


def feed_current_in_degree(spark: SparkSession, folder: str) -> DataFrame:
    return (
        current_links_of(spark, folder)
        .select(F.explode("links").alias("dst"))
        .groupBy("dst")
        .agg(F.count("*").cast("bigint").alias("in_degree"))
    )


def feed_current_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    current = materialize(current_links_of(spark, folder).select("title", "links"), "current")
    return pagerank_by_node(index_graph(current))


def _with_updates(edges: DataFrame, updates: DataFrame) -> DataFrame:
    """The graph of ``edges`` with the links of every updated title replaced."""
    base = edges.select("src", "dst").join(by_node(updates.select(F.col("title").alias("src")).distinct()), "src", "left_anti")
    fresh = updates.select(F.col("title").alias("src"), F.explode("links").alias("dst"))
    return materialize(build_adjacency(base.unionByName(fresh)), "merged")


def dump_feed_merged_graph(spark: SparkSession, folder: str, store: str | None = None, version: int = 0) -> DataFrame:
    """Dump link graph with every title updated by the feed replaced by its latest revision's links.

    The merged adjacency is upserted as ``version`` into the stored graph table
    ``store`` (by default a new one under the checkpoint folder): every merged
    row, plus an empty row for each updated title left without links, which
    readers treat as a deletion.
    """
    updates = materialize(current_links_of(spark, folder), "current")
    updated_titles = updates.select(F.col("title").alias("src")).distinct()
    merged = _with_updates(edges_of(spark, folder), updates)
    emptied = updated_titles.select(F.col("src").alias("title")).join(by_node(merged.select("title")), "title", "left_anti")
    tombstones = emptied.select("title", F.lit(0).cast("bigint").alias("out_degree"), F.array().cast("array<string>").alias("links"))
    append_batch(merged.unionByName(tombstones), store or work_path(spark, "graph-store"), version)
    return merged


def feed_rank_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's PageRank in the dump's link graph before and after the feed is merged into it, and their ratio."""
    before = dump_pagerank(spark, folder).withColumnRenamed("rank", "rank_before")
    after = pagerank_by_node(index_graph(dump_feed_merged_graph(spark, folder).select("title", "links"))).withColumnRenamed("rank", "rank_after")
    return before.join(after, "node", "full_outer").select("node", "rank_before", "rank_after", (F.col("rank_after") / F.col("rank_before")).alias("ratio"))


def pagerank_after_edits(spark: SparkSession, folder: str, ranks: DataFrame | None = None) -> DataFrame:
    """PageRank of the dump's link graph after the feed's edits, worked out from the ranks before them.

    ``ranks`` are those of the dump's graph, ``(node, rank)``; without them a
    full run comes first.  Returns ``(node, rank, links_read)``.
    """
    edges = materialize(edges_of(spark, folder).select("src", "dst"), "dump-links")
    before = materialize(build_adjacency(edges), "adjacency")
    updates = materialize(current_links_of(spark, folder).select("title", "links"), "current")
    ranks = materialize(pagerank_by_node(index_graph(before.select("title", "links"))), "ranks") if ranks is None else ranks
    return update_ranks(ranks, before, _with_updates(edges, updates), updates)


def stored_graph(spark: SparkSession, store: str) -> DataFrame:
    """The stored graph table: per title, the row of its newest version; deleted titles left out."""
    latest = read_latest(spark, store, GRAPH_SCHEMA, ["title"])
    return latest.where(F.size("links") > 0).select("title", "out_degree", "links")
