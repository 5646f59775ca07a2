"""Change-feed operators: delivery deduplication, validation, latest revisions and link changes.

A change event is identified by ``event_id``; a redelivery repeats every field
but ``arrival_time``.  Events of one page arrive out of order, so "latest" and
"previous" always follow ``(event_time, rev_id)``, never arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkforge.functions.feed import (
    AUTHOR_SCHEMA,
    CHECKED_OPTIONS,
    CHECKED_PAGE_SCHEMA,
    REASON_MALFORMED,
    REASON_MISSING,
    REASON_NO_PAGE,
    ends_with_root,
    root_name,
)
from linkforge.functions.links import distinct_link_targets
from linkforge.functions.text import is_project_page, normalize_title, xml_trim
from linkforge.functions.xml import page_text, raw_title
from linkforge.operators.scan import gap_free_index
from linkforge.session import materialize

EVENT_COLS = ["event_id", "wiki", "page_id", "rev_id", "event_time", "payload"]

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def distinct_events(feed: DataFrame) -> DataFrame:
    """One row per ``event_id`` with its fields as first delivered, ``first_arrival`` and ``deliveries``.

    The first delivery is the one with the earliest arrival; should two
    deliveries of one id disagree and arrive at the same instant, the smaller
    field values win, so the choice never depends on row order.  A minimum
    over a struct is a partial aggregate: a redelivered event costs one small
    row per task before the shuffle.
    """
    return feed.groupBy("event_id").agg(
        F.min(first_delivery_struct()).alias("e"),
        F.count("*").cast("bigint").alias("deliveries"),
    ).select("event_id", *[F.col(f"e.{c}") for c in EVENT_COLS if c != "event_id"], F.col("e.arrival_time").alias("first_arrival"), "deliveries")


def first_delivery_struct() -> F.Column:
    """Ordering key of deliveries: arrival time first, then the delivered fields."""
    return F.struct("arrival_time", *[c for c in EVENT_COLS if c != "event_id"])


def classify_events(events: DataFrame) -> DataFrame:
    """Add ``reason`` (null for valid events), ``raw_title`` and ``text`` parsed from the payload.

    Reasons: ``missing`` (null payload), ``malformed`` (not a well-formed XML
    document: the parser rejects it, or text follows the root element) and
    ``no_page`` (root element not named ``page``).
    """
    keep = events.columns
    parsed = events.select(
        *keep,
        F.inline(F.array(F.from_xml(F.col("payload"), CHECKED_PAGE_SCHEMA, CHECKED_OPTIONS))),
    )
    root = root_name(F.col("payload"))
    well_formed = F.col("_malformed").isNull() & (root != "") & ends_with_root(F.col("payload"), root)
    reason = (
        F.when(F.col("payload").isNull(), F.lit(REASON_MISSING))
        .when(~well_formed, F.lit(REASON_MALFORMED))
        .when(root != "page", F.lit(REASON_NO_PAGE))
    )
    page = F.struct("title", "text", "revision")
    return parsed.select(
        *keep,
        reason.alias("reason"),
        xml_trim(raw_title(page)).alias("raw_title"),
        page_text(page, F.col("payload")).alias("text"),
    )


def valid_events(events: DataFrame) -> DataFrame:
    """Valid distinct events with ``title`` (normalised), ``raw_title`` and ``text``."""
    c = classify_events(events)
    return c.where(F.col("reason").isNull()).drop("reason").withColumn("title", normalize_title(F.col("raw_title")))


def with_authors(valid: DataFrame) -> DataFrame:
    """Valid events with ``author``: the user name of the payload's revision, else its address, else null."""
    revisions = F.from_xml(F.col("payload"), AUTHOR_SCHEMA, {**CHECKED_OPTIONS, "columnNameOfCorruptRecord": "_none"})["revision"]
    by = F.get(revisions, F.lit(0))["contributor"]
    return valid.withColumn("author", F.coalesce(F.nullif(by["username"], F.lit("")), F.nullif(by["ip"], F.lit(""))))


def latest_revisions(valid: DataFrame) -> DataFrame:
    """Per ``(wiki, page_id)``: the valid event with the greatest ``(event_time, rev_id)`` and its sorted distinct targets.

    Targets are extracted before the aggregation so only link arrays, not
    revision texts, cross the shuffle (and sit in streaming state).  A max over
    a struct is a partial aggregate, so the busiest page reduces to one row
    per task before the shuffle.
    """
    return latest_of(with_targets(valid))


def with_targets(valid: DataFrame, *more: str | F.Column) -> DataFrame:
    """Valid events with ``links``, the sorted distinct targets of their text, instead of the text."""
    return valid.select(
        "event_id", "wiki", "page_id", "rev_id", "event_time", "title", *more,
        F.array_sort(distinct_link_targets(F.col("text"))).alias("links"),
    )


def latest_of(revisions: DataFrame) -> DataFrame:
    """Per ``(wiki, page_id)`` the revision with the greatest ``(event_time, rev_id)``."""
    latest = revisions.groupBy("wiki", "page_id").agg(
        F.max(F.struct("event_time", "rev_id", "title", "links")).alias("m")
    )
    return latest.select(
        "wiki",
        "page_id",
        F.col("m.rev_id").alias("rev_id"),
        F.col("m.event_time").alias("event_time"),
        F.col("m.title").alias("title"),
        F.col("m.links").alias("links"),
    )


def link_changes(valid: DataFrame) -> DataFrame:
    """Targets added and removed by every valid revision relative to the page's previous one.

    Revisions are numbered gap-free in ``(wiki, page_id, event_time, rev_id)``
    order by range partitioning, and each is joined to the number before it.
    A window per page would put the busiest page's whole history in one task;
    this equi-join on the number spreads it over all tasks.
    """
    return changes_between(with_targets(valid))


def changes_between(revisions: DataFrame) -> DataFrame:
    """:func:`link_changes` for revisions whose targets are already in ``links``."""
    revs = revisions.select("event_id", "wiki", "page_id", "rev_id", "event_time", F.col("links").alias("targets"))
    # Range partitioning samples its input first; stored targets keep that from parsing every payload twice.
    numbered = gap_free_index(materialize(revs, "revisions"), ["wiki", "page_id", "event_time", "rev_id", "event_id"], "n")
    prev = numbered.select(
        (F.col("n") + 1).alias("n"),
        F.col("wiki").alias("p_wiki"),
        F.col("page_id").alias("p_page"),
        F.col("targets").alias("p_targets"),
    )
    joined = numbered.join(prev, "n", "left")
    same_page = (F.col("p_wiki") == F.col("wiki")) & (F.col("p_page") == F.col("page_id"))
    before = F.when(same_page, F.col("p_targets")).otherwise(F.array().cast("array<string>"))
    return joined.select(
        "event_id", "wiki", "page_id", "rev_id", "event_time",
        F.array_sort(F.array_except("targets", before)).alias("added"),
        F.array_sort(F.array_except(before, "targets")).alias("removed"),
    )


def link_history(valid: DataFrame) -> DataFrame:
    """The unbroken periods in which each page carried each target: ``wiki, page_id, dst, valid_from, valid_to``.

    Of revisions saved at the same moment only the last one counts.  A target's
    additions and removals alternate, so a period runs from an addition to the
    next change.  That is found by number, as in :func:`link_changes`.
    """
    return link_periods(with_targets(valid))


def link_periods(revisions: DataFrame) -> DataFrame:
    """:func:`link_history` for revisions whose targets are already in ``links``."""
    page = ["wiki", "page_id"]
    last = revisions.groupBy(*page, "event_time").agg(F.max(F.struct("rev_id", "event_id", "links")).alias("m"))
    changes = materialize(changes_between(last.select(*page, "event_time", "m.*")), "changes")
    one = changes.select(*page, "event_time", F.explode("added").alias("dst"), F.lit(True).alias("starts")).union(
        changes.select(*page, "event_time", F.explode("removed"), F.lit(False))
    )
    numbered = gap_free_index(one, [*page, "dst", "event_time"], "n")
    after = numbered.where("not starts").select((F.col("n") - 1).alias("n"), F.struct(*page, "dst").alias("of"), F.col("event_time").alias("end"))
    return numbered.where("starts").join(after, "n", "left").select(
        *page, "dst", F.col("event_time").alias("valid_from"), F.when(F.col("of") == F.struct(*page, "dst"), F.col("end")).alias("valid_to")
    )


def daily_link_churn(changes: DataFrame) -> DataFrame:
    """Per wiki and UTC day of event time: revisions, distinct pages, links added and removed."""
    return changes.groupBy("wiki", utc_day("event_time").alias("day")).agg(
        F.count("*").cast("bigint").alias("revisions"),
        F.countDistinct("page_id").cast("bigint").alias("pages"),
        F.sum(F.size("added")).cast("bigint").alias("added"),
        F.sum(F.size("removed")).cast("bigint").alias("removed"),
    )


def hourly_edits(events: DataFrame) -> DataFrame:
    """Distinct events and distinct pages per wiki and event-time hour."""
    return events.groupBy("wiki", F.window("event_time", "1 hour").start.alias("window_start")).agg(
        F.count("*").cast("bigint").alias("edits"),
        F.countDistinct("page_id").cast("bigint").alias("pages"),
    )


def late_events(events: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Events whose first arrival came more than ``max_delay_seconds`` after they were saved."""
    delay = (F.unix_micros("first_arrival") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return events.select(
        "event_id", "wiki", "page_id", "event_time", "first_arrival", delay.alias("delay_seconds")
    ).where(F.col("delay_seconds") > max_delay_seconds)


def top_edited_daily(events: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` most edited pages of each UTC day, ties by wiki then page id.

    Top-k runs in two steps: within ``(day, hash bucket of the page)`` and then
    over the at most ``k * salt_buckets`` survivors of each day, so no task ever
    sorts a whole day.
    """
    counts = events.groupBy(utc_day("event_time").alias("day"), "wiki", "page_id").agg(
        F.count("*").cast("bigint").alias("edits")
    )
    order = [F.col("edits").desc(), F.col("wiki").asc(), F.col("page_id").asc()]
    salted = counts.withColumn("b", F.pmod(F.xxhash64("wiki", "page_id"), F.lit(salt_buckets)))
    first = salted.withColumn("r", F.row_number().over(Window.partitionBy("day", "b").orderBy(*order))).where(
        F.col("r") <= k
    )
    final = first.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order))).where(
        F.col("rank") <= k
    )
    return final.select("day", F.col("rank").cast("int"), "wiki", "page_id", "edits")


def revision_edges(valid: DataFrame) -> DataFrame:
    """Every valid revision as a page record: ``(event_id, src, dst)`` per distinct target, project pages dropped."""
    kept = valid.where(~is_project_page(F.col("raw_title")))
    return kept.select("event_id", F.col("title").alias("src"), F.explode(distinct_link_targets(F.col("text"))).alias("dst"))
