"""Structured Streaming jobs over the revision change feed.

Every job reads the feed with ``readStream`` (Parquet files appended to a
folder), keeps its state in a checkpoint location and writes each micro-batch
through ``foreachBatch`` into a replay-safe log table
(:mod:`linkforge.streaming.log_table`).  Stopping and restarting a job resumes
from its checkpoint: batches already committed are skipped, the rest are
replayed, so the final tables neither lose nor double events, however the
feed is batched.

Results must count every event however late it arrives.  Where that needs the
events themselves, a batch stores its own partial result (the first delivery of
each event it holds, and how many there were) and readers combine those of all
batches, so no payload stays in the stream's state and the order of the batches
does not matter.  The hourly estimate keeps one sketch per key as state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.functions.text import normalize_title
from linkforge.operators.feed import EVENT_COLS, classify_events, distinct_events, first_delivery_struct, latest_of, with_targets
from linkforge.streaming.log_table import append_batch, newest_batch, read_all, read_latest

FEED_SCHEMA = (
    "event_id bigint, wiki string, page_id bigint, rev_id bigint, event_time timestamp, "
    "arrival_time timestamp, payload string"
)

DEDUP_SCHEMA = (
    "event_id bigint, wiki string, page_id bigint, rev_id bigint, event_time timestamp, payload string, "
    "first_arrival timestamp, deliveries bigint"
)
ROUTED_SCHEMA = (
    "event_id bigint, wiki string, page_id bigint, rev_id bigint, event_time timestamp, payload string, "
    "arrival_time timestamp, reason string"
)
LINKS_SCHEMA = (
    "event_id bigint, wiki string, page_id bigint, rev_id bigint, event_time timestamp, payload string, "
    "arrival_time timestamp, title string, links array<string>"
)
CURRENT_SCHEMA = "wiki string, page_id bigint, rev_id bigint, event_time timestamp, title string, links array<string>"
HOURLY_SCHEMA = "wiki string, window_start timestamp, pages double"


def feed_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """The feed folder as a stream; ``file_glob`` restricts it to matching file names."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q


def _first_deliveries(rows: DataFrame, *carried: str) -> DataFrame:
    """Of the batches' first deliveries of each event the very first, with the columns ``carried``."""
    first = F.min(F.struct(first_delivery_struct().alias("d"), *carried)).alias("f")
    fields = [F.col(f"f.d.{c}").alias(c) for c in EVENT_COLS if c != "event_id"]
    return rows.groupBy("event_id").agg(first).select("event_id", *fields, *[F.col(f"f.{c}").alias(c) for c in carried])


def run_dedup(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True, file_glob: str | None = None):
    """Deduplicate deliveries: each batch stores, per event, its fields, first arrival and delivery count."""
    feed = feed_stream(spark, source, max_files_per_trigger, file_glob)
    sink = feed.writeStream.foreachBatch(lambda df, bid: append_batch(distinct_events(df), table, bid))
    return _run(sink, checkpoint, available_now)


def read_dedup(spark: SparkSession, table: str) -> DataFrame:
    """One row per event over all batches."""
    rows = read_all(spark, table, DEDUP_SCHEMA).withColumnRenamed("first_arrival", "arrival_time")
    first = rows.groupBy("event_id").agg(F.min(first_delivery_struct()).alias("e"), F.sum("deliveries").alias("deliveries"))
    return first.select("event_id", *[f"e.{c}" for c in EVENT_COLS if c != "event_id"], F.col("e.arrival_time").alias("first_arrival"), "deliveries")


def run_quarantine(spark: SparkSession, source: str, clean_table: str, quarantine_table: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True, file_glob: str | None = None):
    """Pass valid events to a clean table and quarantine the rest with their reason.

    Each batch routes the events it holds, as first delivered in it, to one table
    or the other.  If an event comes again in another batch, the readers keep its
    first delivery.
    """

    def route(df: DataFrame, batch_id: int) -> None:
        events = distinct_events(df).withColumnRenamed("first_arrival", "arrival_time")
        c = classify_events(events.drop("deliveries")).select(*EVENT_COLS, "arrival_time", "reason")
        append_batch(c.where(F.col("reason").isNull()), clean_table, batch_id)
        append_batch(c.where(F.col("reason").isNotNull()), quarantine_table, batch_id)

    feed = feed_stream(spark, source, max_files_per_trigger, file_glob)
    return _run(feed.writeStream.foreachBatch(route), checkpoint, available_now)


def _routed(spark: SparkSession, clean_table: str, quarantine_table: str) -> DataFrame:
    rows = read_all(spark, clean_table, ROUTED_SCHEMA).unionByName(read_all(spark, quarantine_table, ROUTED_SCHEMA))
    return _first_deliveries(rows, "reason")


def read_quarantine(spark: SparkSession, clean_table: str, quarantine_table: str) -> DataFrame:
    """Invalid events with their reason, one row per event."""
    return _routed(spark, clean_table, quarantine_table).where(F.col("reason").isNotNull()).select(
        "event_id", "wiki", "page_id", "rev_id", "event_time", "reason"
    )


def read_clean(spark: SparkSession, clean_table: str, quarantine_table: str) -> DataFrame:
    """Valid events, one row per event."""
    return _routed(spark, clean_table, quarantine_table).where(F.col("reason").isNull()).select(*EVENT_COLS)


def run_link_events(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True, file_glob: str | None = None):
    """Store the links of every event, null for invalid ones, and a digest in place of the payload."""

    def store(df: DataFrame, batch_id: int) -> None:
        events = distinct_events(df).withColumnRenamed("first_arrival", "arrival_time").drop("deliveries")
        parsed = classify_events(events).withColumn("title", F.when(F.col("reason").isNull(), normalize_title(F.col("raw_title"))))
        links = with_targets(parsed, "arrival_time", F.sha2("payload", 256).alias("payload"))
        append_batch(links, f"{table}/events", batch_id)

    feed = feed_stream(spark, source, max_files_per_trigger, file_glob)
    return _run(feed.writeStream.foreachBatch(store), checkpoint, available_now)


def read_link_events(spark: SparkSession, table: str) -> DataFrame:
    """The valid events stored so far with their ``title`` and ``links``, one row per event."""
    events = _first_deliveries(read_all(spark, f"{table}/events", LINKS_SCHEMA), "title", "links")
    return events.where(F.col("title").isNotNull())


def run_current_links(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True, file_glob: str | None = None):
    """Keep, per page, the links of its latest valid revision; late revisions win only if they are later.

    A run over the available data ends with an upsert of the pages
    (:func:`upsert_current_links`); call it as often as needed while a stream goes on.
    """
    query = run_link_events(spark, source, table, checkpoint, max_files_per_trigger, available_now, file_glob)
    if available_now:
        upsert_current_links(spark, table)
    return query


def upsert_current_links(spark: SparkSession, table: str) -> None:
    """Bring the stored pages up to the newest batch of events."""
    newest = newest_batch(spark, f"{table}/events")
    if newest is not None:
        append_batch(latest_of(read_link_events(spark, table)), f"{table}/pages", newest)


def read_current_links(spark: SparkSession, table: str) -> DataFrame:
    """The stored pages: per ``(wiki, page_id)`` the links of its latest valid revision."""
    pages = read_all(spark, f"{table}/pages", CURRENT_SCHEMA)
    return pages.where(F.col("batch_id") == F.lit(newest_batch(spark, f"{table}/pages"))).drop("batch_id")


def run_hourly_distinct_pages(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True, file_glob: str | None = None):
    """Estimated distinct pages per wiki and event-time hour (HyperLogLog++ state, 1% standard error)."""
    agg = (
        feed_stream(spark, source, max_files_per_trigger, file_glob)
        .groupBy("wiki", F.window("event_time", "1 hour"))
        .agg(F.approx_count_distinct("page_id", 0.01).cast("double").alias("pages"))
        .select("wiki", F.col("window.start").alias("window_start"), "pages")
    )
    sink = agg.writeStream.outputMode("update").foreachBatch(lambda df, bid: append_batch(df, table, bid))
    return _run(sink, checkpoint, available_now)


def read_hourly_distinct_pages(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, HOURLY_SCHEMA, ["wiki", "window_start"])
