"""Jobs that help readers find pages: a word index of the dump, and pages that moved since it was taken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.functions.links import distinct_link_targets
from linkforge.functions.xml import PARSE_OPTIONS
from linkforge.operators.algorithms import by_node, index_graph, pagerank_by_node
from linkforge.operators.graph import build_adjacency
from linkforge.operators.mentions import words
from linkforge.operators.pages import extract_pages
from linkforge.plans.dump_jobs import pages_of, records_of
from linkforge.plans.feed_jobs import current_links_of
from linkforge.session import materialize, work_path


def _lower_words(text: Column) -> Column:
    return F.transform(words(text), F.lower)


def search_index(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """For every word the pages that hold it, how often, and their PageRank: ``word, title, in_title, occurrences, rank``.

    The index is stored in order of words, so :func:`find_word` reads only the part
    that holds a word; the pages of a very common word fill several files.
    """
    pages = pages_of(spark, folder).select("title", "text", distinct_link_targets(F.col("text")).alias("targets"))
    pages = materialize(pages, "pages")
    links = build_adjacency(pages.select(F.col("title").alias("src"), F.explode("targets").alias("dst")))
    ranks = pagerank_by_node(index_graph(materialize(links.select("title", "links"), "adjacency"))).withColumnRenamed("node", "title")

    in_texts = pages.select(F.explode(_lower_words(F.col("text"))).alias("word"), "title", F.lit(False).alias("in_title"), F.lit(1).alias("n"))
    titles = pages.select("title").distinct()
    in_titles = titles.select(F.explode(_lower_words(F.col("title"))).alias("word"), "title", F.lit(True), F.lit(0))
    index = in_texts.union(in_titles).groupBy("word", "title").agg(F.max("in_title").alias("in_title"), F.sum("n").alias("occurrences"))
    index = materialize(index.join(by_node(ranks), "title", "left").select("word", "title", "in_title", "occurrences", "rank"), "index")
    path = out_dir or work_path(spark, "search-index")
    index.repartitionByRange("word", "title").sortWithinPartitions("word", "title").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The pages of a stored index that hold a word, the highest ranks first."""
    return spark.read.parquet(path).where(F.col("word") == F.lower(F.lit(word))).orderBy(F.desc_nulls_last("rank"), "title")


def moved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that the change feed shows under another title than the dump.

    Columns: ``wiki, page_id, old_title, new_title``, ``linking_titles`` (how many
    titles of the dump link to the old one) and ``reused`` (whether another page has
    the old title now).  A page is known by its site and its id.
    """
    number = F.from_xml(F.col("record"), "id string", PARSE_OPTIONS)["id"].try_cast("bigint")
    pages = extract_pages(records_of(spark, folder).select("file", "record", number.alias("page_id")))
    site = F.element_at(F.split("file", "/"), -2)
    pages = materialize(pages.select(site.alias("wiki"), "page_id", "title", distinct_link_targets(F.col("text")).alias("targets")), "pages")
    current = materialize(current_links_of(spark, folder).select("wiki", "page_id", F.col("title").alias("new_title")), "current")

    page = ["wiki", "page_id"]
    known = pages.where("page_id is not null").select(*page, F.col("title").alias("old_title")).distinct()
    moved = known.join(current, page).where("old_title != new_title")
    now = current.select("new_title").union(known.join(current, page, "left_anti").select("old_title"))
    now = now.select(F.col("new_title").alias("old_title"), F.lit(True).alias("taken")).distinct()
    links = pages.select("title", F.explode("targets").alias("old_title")).distinct().groupBy("old_title").agg(F.count("*").alias("linking_titles"))
    return moved.join(links, "old_title", "left").join(now, "old_title", "left").select(
        *page, "old_title", "new_title", F.coalesce("linking_titles", F.lit(0)).cast("bigint").alias("linking_titles"), F.coalesce("taken", F.lit(False)).alias("reused")
    )
