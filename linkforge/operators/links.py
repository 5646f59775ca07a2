"""Link extraction operators over page tables ``(..., title, text)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.functions.links import (
    accepted_target,
    distinct_link_targets,
    is_redirect,
    link_candidates,
    link_targets,
    link_wording,
    piped_link_targets,
    rejection_reason,
)
from linkforge.session import materialize, release


def page_link_targets(pages: DataFrame, keys=("file", "record_no")) -> DataFrame:
    """One row per page record and distinct target: keys, ``src`` (the title), ``dst``.

    Deduplication happens inside each record's array before the explode, so no
    shuffle is needed and nothing repeats per record.
    """
    return pages.select(*keys, F.col("title").alias("src"), F.explode(distinct_link_targets(F.col("text"))).alias("dst"))


def candidate_table(pages: DataFrame, keys=("file", "record_no")) -> DataFrame:
    """Every bracketed candidate in text order: keys, ``pos`` (0-based), ``candidate``."""
    return pages.select(*keys, F.posexplode(link_candidates(F.col("text"))).alias("pos", "candidate")).withColumn(
        "pos", F.col("pos").cast("bigint")
    )


def rejection_summary(candidates: DataFrame, keys=("file", "record_no")) -> DataFrame:
    """Candidates and pages per first failing rule (or ``accepted``)."""
    classified = candidates.select(*keys, rejection_reason(F.col("candidate")).alias("reason"))
    per_page = classified.groupBy("reason", *keys).agg(F.count("*").alias("n"))
    return per_page.groupBy("reason").agg(
        F.sum("n").cast("bigint").alias("candidates"), F.count("*").cast("bigint").alias("pages")
    )


def piped_link_table(pages: DataFrame, keys=("file", "record_no")) -> DataFrame:
    """Labelled links only, in order, blanks removed: keys, ``pos``, ``target``."""
    return pages.select(*keys, F.posexplode(piped_link_targets(F.col("text"))).alias("pos", "target")).withColumn(
        "pos", F.col("pos").cast("bigint")
    )


def redirect_targets(pages: DataFrame, keys=("file", "record_no")) -> DataFrame:
    """Redirect pages and the first accepted target of each: keys, ``title``, ``target``."""
    return (
        pages.where(is_redirect(F.col("text")))
        .select(*keys, "title", F.try_element_at(link_targets(F.col("text")), F.lit(1)).alias("target"))
        .where(F.col("target").isNotNull())
    )


def record_link_lists(pages: DataFrame) -> DataFrame:
    """Pages with their distinct targets as an array column ``targets``."""
    return pages.withColumn("targets", distinct_link_targets(F.col("text")))


def anchor_counts(pages: DataFrame, keys=("file", "record_no")) -> DataFrame:
    """Accepted links per wording and target: ``anchor, dst, occurrences, pages``; empty wordings left out."""
    cands = pages.select(*keys, F.explode(link_candidates(F.col("text"))).alias("c"))
    links = cands.select(*keys, link_wording(F.col("c")).alias("anchor"), accepted_target(F.col("c")).alias("dst"))
    per_page = links.where("anchor != '' and dst is not null").groupBy("anchor", "dst", *keys).agg(F.count("*").alias("n"))
    return per_page.groupBy("anchor", "dst").agg(F.sum("n").cast("bigint").alias("occurrences"), F.count("*").cast("bigint").alias("pages"))


def follow_redirects(hops: DataFrame) -> DataFrame:
    """Where each redirect ends: ``(title, to)`` from one row ``(title, to)`` per redirect.

    Every round doubles the steps taken, so long chains need few rounds.  A
    finite chain always has members that end in the next round; once their
    number stands still, only circles are left, and those are dropped.
    """
    state, before = materialize(hops.select("title", "to"), "redirects"), None
    while True:
        further = state.select(F.col("title").alias("to"), F.col("to").alias("further"))
        step = state.select("title", "to").join(further, "to", "left")
        new = materialize(step.select("title", F.coalesce("further", "to").alias("to"), F.col("further").isNotNull().alias("moved")), "redirects")
        release(state)
        state, moved = new, new.where("moved").count()
        if moved in (0, before):
            return state.where("not moved").select("title", "to")
        before = moved
