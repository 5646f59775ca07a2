"""Exact deduplication by sorting whole texts.

Spark samples splitters and deals the rows over ranges of the sort key, each
range is sorted (spilling to disk as needed), and equal texts then stand next
to each other, where the whole texts are compared.

The sort key starts with the first bytes and the digest of a text, so the
sampled splitters stay short.  Copies of one text thus meet in one range.  Only
a text whose copies are too large for one task gets a salt behind its key: it
spreads over as many pieces as it needs, and the few runs of such texts are
joined by their digests afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkforge.session import materialize

#: Bytes of copies of one text that one task sorts; larger groups are split.
PIECE = 32 << 20
#: Only the largest groups are split.  All others hold less than this fraction of the table each.
MOST_SPLIT = 1 << 16


def normalized(text: Column) -> Column:
    """Each run of ASCII white space as one blank; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sorted_runs(df: DataFrame, key: str = "doc_id", text: str = "text", piece: int = PIECE) -> DataFrame:
    """Sort the normalised texts and compare neighbours: ``(id, digest, split, salt, first, n)`` for each row.

    ``first`` is the smallest key and ``n`` the number of the equal texts that
    stand together.  These are all copies of a text, unless ``split`` says that
    they take more than ``piece`` bytes and were spread over several runs.
    """
    rows = df.select(F.col(f"`{key}`").alias("id"), normalized(F.col(f"`{text}`")).alias("body"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("body", 256)))
    sizes = rows.groupBy("digest").agg(F.sum(F.octet_length("body") + 1).alias("size")).where(F.col("size") > piece)
    # The k-th largest group holds at most a k-th of the table, so this bounds the broadcast and what stays whole.
    large = materialize(sizes.orderBy(F.col("size").desc(), "digest").limit(MOST_SPLIT), "large-groups")
    pieces = large.select("digest", F.ceil(F.col("size") / piece).alias("pieces"))
    rows = rows.join(F.broadcast(pieces), "digest", "left").select(
        "id",
        "body",
        F.substring(F.col("body").cast("binary"), 1, 16).alias("head"),
        "digest",
        F.col("pieces").isNotNull().alias("split"),
        F.coalesce(F.pmod(F.xxhash64("id"), F.col("pieces")), F.lit(0)).alias("salt"),
    )
    run = Window.partitionBy("head", "digest", "salt", "body")
    return rows.repartitionByRange("head", "digest", "salt").select(
        "id", "digest", "split", "salt", F.min("id").over(run).alias("first"), F.count("*").over(run).alias("n")
    )


def copy_groups(df: DataFrame, key: str = "doc_id", text: str = "text", piece: int = PIECE) -> DataFrame:
    """Group rows with equal normalised texts; the smallest key of a group stays.

    Returns one row per input row: ``key``, ``keep_id`` (the key that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).  Null
    texts count as empty.  If keys repeat, each row counts, and all rows with the
    smallest key and text are marked kept.  An empty table gives no rows.
    """
    runs = materialize(sorted_runs(df, key, text, piece), "copy-runs")
    joined = (
        runs.where("split")
        .groupBy("digest", "salt")
        .agg(F.min("first").alias("first"), F.max("n").alias("n"))
        .groupBy("digest")
        .agg(F.min("first").alias("of_all"), F.sum("n").alias("n_all"))
    )
    return runs.join(F.broadcast(joined), "digest", "left").select(  # at most MOST_SPLIT texts
        F.col("id").alias(key),
        F.coalesce("of_all", "first").alias("keep_id"),
        F.coalesce("n_all", "n").alias("group_size"),
        (F.col("id") == F.coalesce("of_all", "first")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
