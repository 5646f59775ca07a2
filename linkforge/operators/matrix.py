"""Matrix preparation: page count, gap-free index, transition cells, vocabulary join.

The matrix layout numbers the linking pages 0..N-1 and weighs each link of
page ``s`` by ``1 / out_degree(s)``, giving the column-stochastic transition
matrix used by PageRank.  Rows stay keyed by target text, because targets that
are not linking pages have no index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.operators.scan import gap_free_index
from linkforge.sources.text_lines import VOCABULARY_KEY


def count_pages(adjacency: DataFrame) -> DataFrame:
    """One row ``n_pages``: the number of adjacency rows (0 for empty input)."""
    return adjacency.agg(F.count("*").cast("bigint").alias("n_pages"))


def assign_index(adjacency: DataFrame) -> DataFrame:
    """Index the rows 0..N-1 by title bytes, then by the links text; add ``n_pages``.

    Columns: title, n_pages, idx, links.
    """
    keyed = adjacency.select("title", "links", F.array_join("links", ",").alias("_links_text"))
    indexed = gap_free_index(keyed, ["title", "_links_text"], "idx", total_col="n_pages")
    return indexed.select("title", "n_pages", F.col("idx").cast("bigint").alias("idx"), "links")


def transition_entries(indexed: DataFrame) -> DataFrame:
    """One cell per link occurrence: ``(dst, src_idx, weight = 1.0 / number of links)``."""
    return indexed.select(
        F.explode("links").alias("dst"),
        F.col("idx").alias("src_idx"),
        (F.lit(1.0) / F.size("links")).alias("weight"),
    )


def transition_rows(entries: DataFrame) -> DataFrame:
    """Cells grouped per target, sorted by source index then weight, repeats kept."""
    return entries.groupBy("dst").agg(
        F.array_sort(F.collect_list(F.struct(F.col("src_idx").cast("bigint").alias("src_idx"), F.col("weight").cast("double").alias("weight")))).alias("entries")
    )


def vocabulary_positions(keyed: DataFrame) -> DataFrame:
    """Titles of the vocabulary row(s) numbered by position from 0: ``(title, idx)``."""
    return keyed.where(F.col("key") == VOCABULARY_KEY).select(
        F.posexplode(F.split("value", ",", -1)).alias("idx", "title")
    ).select("title", F.col("idx").cast("bigint").alias("idx"))


def join_index_links(vocabulary: DataFrame, keyed: DataFrame) -> DataFrame:
    """Full outer join of the vocabulary index with the titles' link rows.

    Each side is reduced to one row per title first (largest index, greatest
    value by bytes), so the join is one-to-one.  Columns: title, idx, links.
    """
    index_side = vocabulary.groupBy("title").agg(F.max("idx").alias("idx"))
    link_side = (
        keyed.where(F.col("key") != VOCABULARY_KEY)
        .groupBy(F.col("key").alias("title"))
        .agg(F.max("value").alias("value"))
    )
    return index_side.join(link_side, "title", "full_outer").select(
        "title", F.col("idx").cast("bigint").alias("idx"), F.split("value", ",", -1).alias("links")
    )
