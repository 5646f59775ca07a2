"""Jobs over wiki XML dumps stored as chunk tables (``dump_chunks``).

Stage A of the project turns dump files into the link graph; the other jobs
here inspect the same records, pages and links from different angles.  Each
job takes ``(spark, folder)`` where ``folder`` holds the input tables.  Jobs with
text output take a folder for it; without one it goes to a fresh folder under
the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.functions.links import distinct_link_targets, is_redirect, link_targets
from linkforge.functions.text import is_project_page, namespace_of, normalize_title
from linkforge.operators.graph import build_adjacency
from linkforge.operators.links import (
    anchor_counts,
    candidate_table,
    follow_redirects,
    page_link_targets,
    piped_link_table,
    record_link_lists,
    redirect_targets,
    rejection_summary,
)
from linkforge.operators.matrix import assign_index, transition_entries, transition_rows
from linkforge.operators.mentions import phrase_mentions, unlinked_text
from linkforge.operators.pages import extract_pages, parse_records
from linkforge.plans.tables import table
from linkforge.session import materialize, work_path
from linkforge.sinks.text import write_adjacency, write_indexed, write_matrix_rows, write_offsets
from linkforge.sources.dump import scan_file_stats, scan_records
from linkforge.sources.raw_dump import read_raw_records


def records_of(spark: SparkSession, folder: str) -> DataFrame:
    return scan_records(table(spark, folder, "dump_chunks"))


def pages_of(spark: SparkSession, folder: str) -> DataFrame:
    return extract_pages(records_of(spark, folder))


def edges_of(spark: SparkSession, folder: str) -> DataFrame:
    return page_link_targets(pages_of(spark, folder))


def link_graph_of(spark: SparkSession, folder: str) -> DataFrame:
    return build_adjacency(edges_of(spark, folder))


def dump_records(spark: SparkSession, folder: str) -> DataFrame:
    """Page records of every dump file, numbered within the file."""
    return records_of(spark, folder).select("file", "record_no", "record")


def record_offsets(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Records with the UTF-8 byte offset just after their end tag, also written as ``offset<TAB>record``."""
    out = materialize(records_of(spark, folder).select("file", "end_offset", "record"), "records")
    write_offsets(out, out_dir or work_path(spark, "offset-lines"))
    return out


def raw_dump_records(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Records of the raw dump files below ``path``, each with the byte offset just after its end tag.

    Also written as ``offset<TAB>record`` lines.
    """
    out = materialize(read_raw_records(spark, path), "raw-records")
    write_offsets(out, out_dir or work_path(spark, "offset-lines"))
    return out


def dump_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised titles and texts of the dump's pages, project pages dropped."""
    return pages_of(spark, folder).select("file", "record_no", "title", "text")


def page_link_targets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct internal link targets of each page record."""
    return edges_of(spark, folder)


def link_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every bracketed candidate of each page in text order, before any rule."""
    return candidate_table(pages_of(spark, folder))


def dump_link_graph(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stage A: the adjacency list of every page that has links, also written as text."""
    adjacency = materialize(link_graph_of(spark, folder), "adjacency")
    write_adjacency(adjacency, out_dir or work_path(spark, "adjacency-lines"))
    return adjacency


def dump_transition_matrix(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stages A to C end to end: link graph, gap-free title index, weighted matrix cells.

    The adjacency lines, the indexed lines and the matrix rows grouped by target
    are written as text.
    """
    adjacency = materialize(link_graph_of(spark, folder), "adjacency")
    indexed = assign_index(adjacency.select("title", "links"))
    cells = indexed.select(
        F.explode("links").alias("dst"),
        F.col("idx").alias("src_idx"),
        (F.lit(1.0) / F.size("links")).alias("weight"),
        "n_pages",
    )
    base = (out_dir or work_path(spark, "matrix-lines")).rstrip("/")
    write_adjacency(adjacency, f"{base}/adjacency")
    write_indexed(indexed, f"{base}/indexed")
    write_matrix_rows(transition_rows(transition_entries(indexed)), f"{base}/matrix")
    return cells.select("dst", "src_idx", "weight", "n_pages")


def dump_scan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump file: chunks, bytes, complete records, cut-off flag, pages kept by the title filter."""
    chunks = table(spark, folder, "dump_chunks")
    # Titles only, stored, so the records are assembled and parsed once.
    titles = materialize(parse_records(scan_records(chunks)).select("file", "raw_title"), "titles")
    stats = scan_file_stats(chunks, titles)
    kept = titles.where(~is_project_page(F.col("raw_title"))).groupBy("file").agg(F.count("*").alias("kept_pages"))
    return stats.join(kept, "file", "left").select(
        "file", "chunks", "bytes", "records", "cut_off", F.coalesce("kept_pages", F.lit(0)).cast("bigint").alias("kept_pages")
    )


def link_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """How many candidates each extraction rule rejects, and on how many pages."""
    return rejection_summary(candidate_table(pages_of(spark, folder)))


def piped_links(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled links of each page in order, blanks removed, namespaces and repeats kept."""
    return piped_link_table(pages_of(spark, folder))


def redirect_map(spark: SparkSession, folder: str) -> DataFrame:
    """Redirect pages and the page each redirects to."""
    return redirect_targets(pages_of(spark, folder))


def resolved_link_graph(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The link graph a reader can walk: redirects followed to their article, links to missing pages dropped.

    A title is a redirect if all its records are; it leads to the smallest of
    their targets.  Links whose redirects run in a circle are dropped.  Also
    written as adjacency lines.
    """
    text = F.col("text")
    first_target = F.when(is_redirect(text), F.try_element_at(link_targets(text), F.lit(1)))
    pages = pages_of(spark, folder).select("file", "record_no", "title", first_target.alias("to"), distinct_link_targets(text).alias("targets"))
    pages = materialize(pages, "pages")
    titles = materialize(pages.groupBy("title").agg(F.min("to").alias("to"), F.every(F.col("to").isNotNull()).alias("redirect")), "titles")
    articles = titles.where("not redirect").select("title")
    ends = follow_redirects(titles.where("redirect")).withColumnRenamed("title", "dst")
    links = pages.join(articles, "title", "left_semi").select("file", "record_no", F.col("title").alias("src"), F.explode("targets").alias("dst"))
    links = links.join(ends, "dst", "left").select("file", "record_no", "src", F.coalesce("to", "dst").alias("dst")).distinct()
    adjacency = materialize(build_adjacency(links.join(articles.withColumnRenamed("title", "dst"), "dst", "left_semi")), "adjacency")
    write_adjacency(adjacency, out_dir or work_path(spark, "adjacency-lines"))
    return adjacency


def anchor_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """For every text that links show, the targets it leads to, how often, on how many pages, and their share."""
    counts = materialize(anchor_counts(pages_of(spark, folder)), "anchors")
    totals = counts.groupBy("anchor").agg(F.sum("occurrences").alias("total"))
    return counts.join(totals, "anchor").select("anchor", "dst", "occurrences", "pages", (F.col("occurrences") / F.col("total")).alias("share"))


def link_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Wordings on a page that lead to another page wherever they are linked, but are not linked on this one.

    A wording leads to the page that most of its links lead to; titles that no
    link shows count too.  ``link_rate`` is the share of a wording's occurrences,
    over all pages, that are links.  Only pages of the dump are suggested, never
    the page itself nor one that it already links to.
    """
    text = F.col("text")
    pages = pages_of(spark, folder).select("file", "record_no", "title", "raw_title", "text", distinct_link_targets(text).alias("targets"), unlinked_text(text).alias("plain"))
    pages = materialize(pages, "pages")
    first = F.min(F.struct(-F.col("occurrences"), "dst")).alias("first")
    leads = anchor_counts(pages).groupBy(F.col("anchor").alias("phrase")).agg(F.sum("occurrences").alias("links"), first)
    leads = materialize(leads.select("phrase", "links", "first.dst"), "anchors")
    titles = pages.select(F.col("raw_title").alias("phrase"), F.lit(0).cast("bigint").alias("links"), F.col("title").alias("dst")).distinct()
    phrases = leads.union(titles.join(leads, "phrase", "left_anti"))
    phrases = materialize(phrases.join(pages.select(F.col("title").alias("dst")).distinct(), "dst", "left_semi"), "phrases")

    mentions = materialize(phrase_mentions(pages, phrases), "mentions")
    rates = mentions.groupBy("phrase").agg(F.sum("mentions").alias("all")).join(phrases, "phrase")
    rates = rates.select("phrase", "dst", (F.col("links") / (F.col("links") + F.col("all"))).alias("link_rate"))
    found = mentions.join(rates, "phrase").join(pages.select("file", "record_no", "title", "targets"), ["file", "record_no"])
    new = (F.col("dst") != F.col("title")) & ~F.array_contains("targets", F.col("dst"))
    return found.where(new).select("file", "record_no", "title", "phrase", "dst", "mentions", "link_rate")


def title_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised titles shared by several records, with the raw titles behind them."""
    pages = pages_of(spark, folder)
    return (
        pages.groupBy("title")
        .agg(
            F.count("*").cast("bigint").alias("records"),
            F.sort_array(F.collect_set("raw_title")).alias("raw_titles"),
            F.countDistinct("file").cast("bigint").alias("files"),
        )
        .where(F.col("records") >= 2)
    )


def namespace_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per title namespace, how many pass the title filter, and how many of those have links."""
    parsed = parse_records(records_of(spark, folder))
    with_targets = record_link_lists(parsed.withColumn("title", normalize_title(F.col("raw_title"))))
    kept = ~is_project_page(F.col("raw_title"))
    return with_targets.groupBy(namespace_of(F.col("raw_title")).alias("namespace")).agg(
        F.count("*").cast("bigint").alias("records"),
        F.count(F.when(kept, 1)).cast("bigint").alias("kept"),
        F.count(F.when(kept & (F.size("targets") > 0), 1)).cast("bigint").alias("with_links"),
    )


def linked_pages_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every page record with its distinct targets, stored without the text so that jobs can read it repeatedly."""
    return materialize(record_link_lists(pages_of(spark, folder)).select("file", "record_no", "title", "targets"), "pages")


def dump_dead_links(spark: SparkSession, folder: str) -> DataFrame:
    """Targets matching no page title of the dump, with their linking titles and edge rows."""
    pages = linked_pages_of(spark, folder)
    titles = pages.select(F.col("title").alias("dst")).distinct()
    edges = pages.select(F.col("title").alias("src"), F.explode("targets").alias("dst"))
    per_src = edges.groupBy("dst", "src").agg(F.count("*").alias("n"))
    return (
        per_src.groupBy("dst")
        .agg(F.count("*").cast("bigint").alias("linking_titles"), F.sum("n").cast("bigint").alias("occurrences"))
        .join(titles, "dst", "left_anti")
    )


def orphan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages no other page links to, with their record count and distinct out-links."""
    pages = linked_pages_of(spark, folder)
    edges = pages.select(F.col("title").alias("src"), F.explode("targets").alias("dst")).distinct()
    adopted = edges.where(F.col("dst") != F.col("src")).select(F.col("dst").alias("title")).distinct()
    out_links = edges.groupBy(F.col("src").alias("title")).agg(F.count("*").alias("out_links"))
    records = pages.groupBy("title").agg(F.count("*").cast("bigint").alias("records"))
    return (
        records.join(adopted, "title", "left_anti")
        .join(out_links, "title", "left")
        .select("title", "records", F.coalesce("out_links", F.lit(0)).cast("bigint").alias("out_links"))
    )


def dump_link_graph_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the dump chunk files of ``folder`` into a stored graph and return the merged adjacency."""
    from linkforge.streaming.dump_stream import run_incremental_link_graph, stored_link_graph

    store, ckpt = work_path(spark, "graph-store"), work_path(spark, "graph-ckpt")
    run_incremental_link_graph(spark, f"{folder}/dump_chunks.parquet*", store, ckpt)
    return stored_link_graph(spark, store)


def graph_rebuild_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the stored link graph with a fresh stage-A build from the dump.

    Per title present in either graph: ``added`` = targets the rebuilt graph
    has and the stored one lacks, ``removed`` = the reverse, both sorted by
    bytes; titles whose target sets agree are left out.  Sets are distinct
    targets over all rows of a title, built with partial aggregation on
    ``(title, target)`` before the per-title grouping.
    """
    from linkforge.sources.text_lines import parse_adjacency

    stored = (
        parse_adjacency(table(spark, folder, "adjacency_lines"))
        .select("title", F.explode("links").alias("dst"))
        .distinct()
        .groupBy("title")
        .agg(F.array_sort(F.collect_list("dst")).alias("old"))
    )
    rebuilt = (
        edges_of(spark, folder)
        .select(F.col("src").alias("title"), "dst")
        .distinct()
        .groupBy("title")
        .agg(F.array_sort(F.collect_list("dst")).alias("new"))
    )
    empty = F.array().cast("array<string>")
    both = stored.join(rebuilt, "title", "full_outer").select(
        "title", F.coalesce("old", empty).alias("old"), F.coalesce("new", empty).alias("new")
    )
    return both.select(
        "title",
        F.array_sort(F.array_except("new", "old")).alias("added"),
        F.array_sort(F.array_except("old", "new")).alias("removed"),
    ).where((F.size("added") > 0) | (F.size("removed") > 0))
