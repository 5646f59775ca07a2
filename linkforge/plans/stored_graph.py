"""Jobs over stored text outputs of earlier runs: adjacency, indexed and key/value lines.

Stage B (count and index) and stage C (transition matrix) live here, together
with analytics on a stored link graph.  Each job takes ``(spark, folder)``
where ``folder`` holds the line tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.operators import approx as AP
from linkforge.operators import graph as G
from linkforge.operators.algorithms import index_graph
from linkforge.operators.matrix import (
    assign_index,
    count_pages,
    join_index_links,
    transition_entries,
    transition_rows,
    vocabulary_positions,
)
from linkforge.operators.scan import gap_free_index
from linkforge.plans.tables import table
from linkforge.session import materialize, work_path
from linkforge.sinks.text import write_index_links, write_indexed, write_table
from linkforge.sources.text_lines import parse_adjacency, parse_indexed, parse_keyed, read_lines


def adjacency_of(spark: SparkSession, folder: str) -> DataFrame:
    return parse_adjacency(table(spark, folder, "adjacency_lines"))


def indexed_of(spark: SparkSession, folder: str) -> DataFrame:
    return parse_indexed(table(spark, folder, "indexed_lines"))


def keyed_of(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "keyed_lines").select("key", "value")


# Reading stored outputs back ---------------------------------------------------------------


def adjacency_read(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ``title<TAB>a,b,c`` lines as ``(title, links)``."""
    return adjacency_of(spark, folder).select("title", "links")


def indexed_read(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ``title<TAB>N;idx;links`` lines as typed columns."""
    return indexed_of(spark, folder).select("title", "n_pages", "idx", "links")


# Stage B: count and index ------------------------------------------------------------------


def linking_page_count(spark: SparkSession, folder: str) -> DataFrame:
    """The matrix dimension N: the number of stored adjacency lines."""
    return count_pages(adjacency_of(spark, folder))


def adjacency_matrix_index(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stage B: count the lines, index them 0..N-1 in title order and write the indexed lines.

    Without ``out_dir`` they go to a fresh folder under the checkpoint folder.
    """
    indexed = assign_index(adjacency_of(spark, folder).select("title", "links"))
    write_indexed(indexed, out_dir or work_path(spark, "indexed-lines"))
    return indexed


# Stage C: transition matrix ----------------------------------------------------------------


def indexed_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """One weighted cell per link occurrence of the stored indexed lines."""
    return transition_entries(indexed_of(spark, folder))


def transition_matrix_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cells grouped by target: each target's weighted list of source indexes."""
    return transition_rows(transition_entries(indexed_of(spark, folder)))


# Vocabulary ---------------------------------------------------------------------------------


def vocabulary_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Titles of the vocabulary row numbered by position."""
    return vocabulary_positions(keyed_of(spark, folder))


def vocabulary_link_join(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary index joined with the link rows, keeping titles missing from either side."""
    keyed = keyed_of(spark, folder)
    return join_index_links(vocabulary_positions(keyed), keyed)


def keyed_files_index_join(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """The vocabulary join over key/value text files; writes ``title<TAB>idx:links`` lines and returns the rows.

    Without ``out_dir`` the lines go to a fresh folder under the checkpoint folder.
    """
    keyed = parse_keyed(read_lines(spark, path))
    joined = materialize(join_index_links(vocabulary_positions(keyed), keyed), "index-links")
    write_index_links(joined, out_dir or work_path(spark, "index-link-lines"))
    return joined


# Validation ---------------------------------------------------------------------------------


def index_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check a stored index: N equals the line count, indexes are 0..N-1 once each, titles follow index order.

    Title order is checked pairwise: lines are numbered in (idx, title) order
    by range partitions and each is joined with the next one, an equi-join
    rather than a window over the whole table; ties in idx count as ordered.
    """
    ix = indexed_of(spark, folder).select("title", "n_pages", "idx", "links")
    stats = ix.agg(
        F.count("*").alias("lines"),
        F.countDistinct("n_pages").alias("distinct_n"),
        F.min("n_pages").alias("min_n"),
        F.max("n_pages").alias("max_n"),
        F.countDistinct("idx").alias("distinct_idx"),
        F.min("idx").alias("min_idx"),
        F.max("idx").alias("max_idx"),
    )
    ordered = gap_free_index(ix.select("idx", "title"), ["idx", "title"], "pos")
    nxt = ordered.select((F.col("pos") - 1).alias("pos"), F.col("title").alias("next_title"))
    bad_pairs = ordered.join(nxt, "pos").agg(F.count(F.when(F.col("title") > F.col("next_title"), 1))).scalar()
    titles = ix.select(F.col("title").alias("dst")).distinct()
    missing = ix.select(F.explode("links").alias("dst")).distinct().join(titles, "dst", "left_anti").agg(F.count("*")).scalar()
    lines = F.col("lines")
    return stats.select(
        lines.cast("bigint").alias("lines"),
        F.col("distinct_n").cast("bigint").alias("distinct_n"),
        ((lines == 0) | ((F.col("min_n") == lines) & (F.col("max_n") == lines))).alias("n_matches"),
        ((lines == 0) | ((F.col("distinct_idx") == lines) & (F.col("min_idx") == 0) & (F.col("max_idx") == lines - 1))).alias("gap_free"),
        (bad_pairs == 0).alias("title_order"),
        missing.cast("bigint").alias("missing_titles"),
    )


def duplicate_title_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Titles that occur on more than one stored line."""
    lines = parse_adjacency(table(spark, folder, "adjacency_lines").select("file", "line", F.col("line").alias("_l")), "_l")
    return G.duplicate_title_lines(lines.select("file", "line", "title"))


# Analytics on the stored graph ----------------------------------------------------------------


def target_in_degree(spark: SparkSession, folder: str) -> DataFrame:
    return G.target_in_degree(adjacency_of(spark, folder))


def top_linked_targets(spark: SparkSession, folder: str) -> DataFrame:
    return G.top_linked_targets(adjacency_of(spark, folder), 100)


def out_degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return G.out_degree_histogram(adjacency_of(spark, folder))


def dangling_targets(spark: SparkSession, folder: str) -> DataFrame:
    return G.dangling_targets(adjacency_of(spark, folder))


def reciprocal_links(spark: SparkSession, folder: str) -> DataFrame:
    return G.reciprocal_links(adjacency_of(spark, folder))


def self_links(spark: SparkSession, folder: str) -> DataFrame:
    return G.self_links(adjacency_of(spark, folder))


def two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    return G.two_hop_reach(adjacency_of(spark, folder))


def cocited_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return G.cocited_pairs(adjacency_of(spark, folder), 5)


def similar_pages_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    return G.similar_pages_jaccard(adjacency_of(spark, folder), 3, 0.5)


def triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    return G.triangle_counts(adjacency_of(spark, folder))


def integer_edge_list(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Distinct edges as dense integer ids (nodes numbered in byte order) with multiplicities.

    The node table ``(node, id)`` is written as Parquet to ``out_dir``, or else
    to a fresh folder under the checkpoint folder.
    """
    adjacency = adjacency_of(spark, folder)
    nodes = gap_free_index(G.node_table(adjacency), ["node"], "id")
    write_table(nodes, out_dir or work_path(spark, "nodes"))
    mult = G.edge_multiplicity(adjacency)
    return (
        mult.join(nodes.select(F.col("node").alias("src"), F.col("id").alias("src_id")), "src")
        .join(nodes.select(F.col("node").alias("dst"), F.col("id").alias("dst_id")), "dst")
        .select(
            F.col("src_id").cast("bigint"), F.col("dst_id").cast("bigint"), F.col("n").cast("bigint").alias("multiplicity")
        )
    )



# Approximate summaries ------------------------------------------------------------------------


def approx_distinct_targets(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_distinct_targets(adjacency_of(spark, folder))


def approx_in_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_in_degree_quantiles(adjacency_of(spark, folder))


def heavy_hitter_targets(spark: SparkSession, folder: str) -> DataFrame:
    return AP.heavy_hitter_targets(adjacency_of(spark, folder))


def edge_sample(spark: SparkSession, folder: str) -> DataFrame:
    return AP.edge_sample(adjacency_of(spark, folder), 0.01)


def approx_harmonic_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """How close every node is to all nodes that can reach it, from sketches of those nodes."""
    return AP.harmonic_centrality(index_graph(adjacency_of(spark, folder).select("title", "links")))


def approx_similar_pages(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_similar_pages(adjacency_of(spark, folder))
