"""What the revisions of pages tell over time: popularity by day, reverted link changes, authors of lines.

Revisions are numbered without gaps in page order, so a revision finds the one
before it by number.  A page with very many edits is then spread over all tasks,
where a window over each page would put its whole history into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkforge.operators.feed import utc_day
from linkforge.operators.scan import gap_free_index
from linkforge.session import materialize

PAGE = ["wiki", "page_id"]
ORDER = [*PAGE, "event_time", "rev_id", "event_id"]


def daily_in_degree(periods: DataFrame, last_day: DataFrame) -> DataFrame:
    """How many pages link to each target at the end of every UTC day: ``day, dst, in_degree``.

    ``periods`` are those of ``link_history``; ``last_day`` has one row ``last``,
    the last day to report.  Gains and losses are summed by day first, so the work
    follows the changes; days without any repeat the number before them.
    """
    gains = periods.select("dst", utc_day("valid_from").alias("day"), F.lit(1).alias("change"))
    losses = periods.where("valid_to is not null").select("dst", utc_day("valid_to").alias("day"), F.lit(-1).alias("change"))
    changes = gains.union(losses).groupBy("dst", "day").agg(F.sum("change").alias("change"))
    days = Window.partitionBy("dst").orderBy("day")
    levels = changes.select("dst", "day", F.sum("change").over(days).alias("in_degree"), F.date_sub(F.lead("day").over(days), 1).alias("until"))
    levels = levels.where("in_degree > 0").crossJoin(F.broadcast(last_day))
    return levels.select(F.explode(F.sequence("day", F.coalesce("until", "last"))).alias("day"), "dst", "in_degree")


def link_reverts(revisions: DataFrame) -> DataFrame:
    """Revisions that bring back an earlier set of links: ``..., restored_event_id, undone``.

    ``revisions`` hold sorted distinct targets in ``links``.  A revision undoes
    those since the latest earlier one with the same set, if there are any.
    """
    rows = revisions.select("event_id", "wiki", "page_id", "rev_id", "event_time", F.sha2(F.array_join("links", "\n"), 256).alias("set"))
    numbered = materialize(gap_free_index(materialize(rows, "revisions"), ORDER, "n"), "numbered")
    same = gap_free_index(numbered, [*PAGE, "set", "n"], "at")
    earlier = same.select((F.col("at") + 1).alias("at"), F.struct(*PAGE, "set").alias("of"), F.col("n").alias("earlier"), F.col("event_id").alias("restored_event_id"))
    found = same.join(earlier, "at").where((F.col("of") == F.struct(*PAGE, "set")) & (F.col("n") - F.col("earlier") > 1))
    return found.select("event_id", "wiki", "page_id", "rev_id", "event_time", "restored_event_id", (F.col("n") - F.col("earlier") - 1).alias("undone"))


def line_authors(revisions: DataFrame) -> DataFrame:
    """For each line of every page's last text, the revision that wrote it and its ``author``.

    A line's n-th copy, from the top, was written when the page last went from
    fewer than n copies of it to n or more.  So a line that moves keeps its author,
    and one that was removed and restored belongs to whoever restored it.  Columns:
    ``wiki, page_id, line_no, line, event_id, rev_id, event_time, author``.
    """
    texts = materialize(revisions.select(F.monotonically_increasing_id().alias("row"), *ORDER, "author", "text"), "texts")
    # Only the columns that order revisions are sorted; texts are shuffled once, to their numbers.
    numbered = materialize(gap_free_index(texts.drop("text"), ORDER, "n"), "numbered")
    key = F.unhex(F.sha2("line", 256)).alias("key")
    lines = texts.select("row", "text").join(numbered.select("row", *PAGE, "n").hint("shuffle_hash"), "row")
    lines = lines.select(*PAGE, "n", F.explode(F.split("text", "\n", -1)).alias("line")).select(*PAGE, "n", key)
    # A line counts for its own revision, and for the next one as a line that was there before.
    counted = lines.select(*PAGE, "key", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
    copies = counted.groupBy(*PAGE, "key", (F.col("n") + F.col("later")).alias("n")).agg(F.sum(1 - F.col("later")).alias("copies"), F.sum("later").alias("before"))
    written = copies.where("copies > before").select(*PAGE, "key", "n", F.explode(F.sequence(F.col("before") + 1, F.col("copies"))).alias("copy"))
    written = written.groupBy(*PAGE, "key", "copy").agg(F.max("n").alias("n"))

    last = numbered.groupBy(*PAGE).agg(F.max_by("row", "n").alias("row"))
    now = texts.select("row", "text").join(last.hint("shuffle_hash"), "row")
    now = now.select("row", *PAGE, F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line")).select("*", key)
    now = now.withColumn("copy", F.row_number().over(Window.partitionBy("row", "key").orderBy("line_no")).cast("bigint"))
    found = now.join(written, [*PAGE, "key", "copy"]).join(numbered.select("n", "event_id", "rev_id", "event_time", "author"), "n")
    return found.select(*PAGE, F.col("line_no").cast("bigint").alias("line_no"), "line", "event_id", "rev_id", "event_time", "author")
