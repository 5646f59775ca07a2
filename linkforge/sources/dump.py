"""Dump files stored as ordered chunks, and the tagged-record scan over them.

A dump file arrives as rows ``(file, seq, body)``: the file is the
concatenation of its bodies in ``seq`` order, and chunk boundaries fall at
arbitrary characters, even inside tags.  :func:`scan_records` cuts the files
into ``<page>`` ... ``</page>`` records without ever assembling a file in one
place:

1. every chunk is joined with the first few characters of the chunks after it
   (enough to see a tag that straddles the boundary);
2. per-chunk character, byte and tag counts go through a two-level prefix sum
   (:mod:`linkforge.operators.scan`), giving each chunk its offsets and the
   number of tags before it;
3. each chunk is split just before every tag, so each piece starts with a tag;
   a window inside the chunk locates the pieces;
4. a record whose end tag follows in the same chunk is a single piece; the
   few records that run across a chunk boundary (or contain another start
   tag) gather their pieces by ``(file, number of end tags before them)``.

A record starts at every literal start tag and ends at the first end tag after
it; a record with no end tag before the end of its file is dropped.  Results do
not depend on where the chunks are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkforge.operators.scan import exclusive_prefix_sums
from linkforge.session import reliable_checkpoint

START_TAG = "<page>"
END_TAG = "</page>"


def _occurrences(text, tag: str):
    return F.floor((F.length(text) - F.length(F.replace(text, F.lit(tag), F.lit("")))) / F.lit(len(tag)))


def _java_literal(tag: str) -> str:
    return "\\Q" + tag + "\\E"


def chunk_layout(chunks: DataFrame, start_tag: str = START_TAG, end_tag: str = END_TAG) -> DataFrame:
    """Chunks with their look-ahead text, offsets and tag counts.

    Columns: file, seq, body, ext (body plus the next few characters of the
    file), n_chars, n_bytes, char_off, byte_off, starts_before, ends_before,
    starts_total, ends_total.  ``(file, seq)`` must identify a chunk.

    Everything but the final join works on one narrow row per chunk: tags are
    counted inside each body in the scan itself, and a tag straddling a
    boundary is found in the body's last few characters plus the following
    chunks' first few.  The narrow rows are checkpointed (a small table), so
    the bodies are read twice in all - once for these facts and once for the
    records - and cross the network once, in the join.
    """
    look = max(len(start_tag), len(end_tag)) - 1
    # Empty chunks add nothing; every other one has a character, so `look` of those always suffice.
    chunks = chunks.where(F.length("body") > 0).select("file", "seq", "body")

    narrow = chunks.select(
        "file",
        "seq",
        F.length("body").cast("bigint").alias("n_chars"),
        F.octet_length("body").cast("bigint").alias("n_bytes"),
        _occurrences(F.col("body"), start_tag).cast("bigint").alias("inner_starts"),
        _occurrences(F.col("body"), end_tag).cast("bigint").alias("inner_ends"),
        F.substring("body", 1, look).alias("head"),
        F.substring("body", -look, look).alias("last"),
    )
    # The narrow rows (one small row per chunk) feed several branches below;
    # checkpointing them means the bodies are read once for all of them.
    counted = exclusive_prefix_sums(narrow.withColumn("one", F.lit(1)), ["file"], "seq", ["one"])
    narrow = reliable_checkpoint(counted.withColumnRenamed("one_before", "place").drop("one").repartition("file", "place"))
    tails = (
        narrow.select("file", "head", F.explode(F.sequence(F.lit(1), F.lit(look))).alias("k"), "place")
        .select("file", (F.col("place") - F.col("k")).alias("place"), F.struct("k", "head").alias("h"))
        .where(F.col("place") >= 0)
        .groupBy("file", "place")
        .agg(F.array_sort(F.collect_list("h")).alias("hs"))
        .select("file", "place", F.substring(F.array_join(F.col("hs.head"), ""), 1, look).alias("tail"))
    )
    # These tables have a row for every chunk: they are shuffled, since a broadcast would pass all of it through the driver.
    joined = narrow.join(tails.hint("shuffle_hash"), ["file", "place"], "left").withColumn("tail", F.coalesce("tail", F.lit("")))
    edge = F.concat("last", "tail")

    def straddling(tag: str):
        return _occurrences(edge, tag) - _occurrences(F.col("last"), tag) - _occurrences(F.col("tail"), tag)

    counted = joined.select(
        "file",
        "seq",
        "tail",
        "n_chars",
        "n_bytes",
        (F.col("inner_starts") + straddling(start_tag)).cast("bigint").alias("starts"),
        (F.col("inner_ends") + straddling(end_tag)).cast("bigint").alias("ends"),
    )
    sums = exclusive_prefix_sums(counted, ["file"], "seq", ["n_chars", "n_bytes", "starts", "ends"], with_totals=True)
    sums = sums.select(
        "file",
        "seq",
        "tail",
        "n_chars",
        "n_bytes",
        F.col("n_chars_before").alias("char_off"),
        F.col("n_bytes_before").alias("byte_off"),
        "starts",
        "ends",
        "starts_before",
        "ends_before",
        "starts_total",
        "ends_total",
    )
    return chunks.join(sums.hint("shuffle_hash"), ["file", "seq"]).withColumn("ext", F.concat("body", "tail")).drop("tail")


def record_pieces(layout: DataFrame, start_tag: str = START_TAG, end_tag: str = END_TAG) -> DataFrame:
    """Split each chunk just before every tag and locate the pieces.

    Columns: file, seq, j, kind ('start', 'end' or 'text'), text (the piece,
    cut at the chunk end), grp (end tags at or before the piece in the file),
    record_no (for start pieces), byte_start, next_kind, prev_kind, ends_total.
    """
    split_re = f"(?={_java_literal(start_tag)})|(?={_java_literal(end_tag)})"
    p = layout.select(
        "file",
        "seq",
        "n_chars",
        "byte_off",
        "starts_before",
        "ends_before",
        "ends_total",
        F.posexplode(F.split("ext", split_re, -1)).alias("j", "piece"),
    )
    kind = (
        F.when(F.col("piece").startswith(start_tag), F.lit("start"))
        .when(F.col("piece").startswith(end_tag), F.lit("end"))
        .otherwise(F.lit("text"))
    )
    w = Window.partitionBy("file", "seq").orderBy("j")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    p = p.withColumn("kind", kind)
    p = p.select(
        "*",
        F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)).alias("lpos"),
        F.coalesce(F.sum(F.octet_length("piece")).over(before), F.lit(0)).alias("lbpos"),
        F.sum(F.when(F.col("kind") == "end", 1).otherwise(0)).over(upto).alias("ends_upto"),
        F.coalesce(F.sum(F.when(F.col("kind") == "start", 1).otherwise(0)).over(before), F.lit(0)).alias("start_rank"),
        F.lead("kind").over(w).alias("next_kind"),
        F.lag("kind").over(w).alias("prev_kind"),
    )
    # Pieces that begin in the look-ahead belong to the next chunk.
    p = p.where(F.col("lpos") < F.col("n_chars"))
    return p.select(
        "file",
        "seq",
        "j",
        "kind",
        F.substring("piece", 1, (F.col("n_chars") - F.col("lpos")).cast("int")).alias("text"),
        (F.col("ends_before") + F.col("ends_upto")).alias("grp"),
        (F.col("starts_before") + F.col("start_rank")).alias("record_no"),
        (F.col("byte_off") + F.col("lbpos")).alias("byte_start"),
        "next_kind",
        "prev_kind",
        "ends_total",
    )


def scan_records(chunks: DataFrame, start_tag: str = START_TAG, end_tag: str = END_TAG) -> DataFrame:
    """Tagged records of chunked files.

    Columns: file, record_no (position among the file's records, from 0),
    record (start tag through end tag, unchanged), end_offset (UTF-8 bytes from
    the start of the file to just after the end tag).

    One grouping assembles every record: a record that closes inside its
    chunk forms a group of one piece; the pieces of a record that runs past
    its chunk (or holds another start tag) meet in the group of the end tags
    before them.  The pieces are computed once.
    """
    pieces = record_pieces(chunk_layout(chunks, start_tag, end_tag), start_tag, end_tag)
    is_start = F.col("kind") == "start"
    closes_here = F.coalesce(F.col("next_kind") == "end", F.lit(False))
    after_end = F.coalesce(F.col("prev_kind") == "end", F.lit(False))
    alone = is_start & closes_here
    shipped = (is_start & (~closes_here | ~after_end)) | ((F.col("kind") == "text") & (F.col("seq") > 0))

    def piece(done):
        return F.struct("seq", "j", "kind", "text", "record_no", "byte_start", done.alias("done"))

    roles = F.array(
        F.when(alone, F.struct(F.col("record_no").alias("slot"), piece(F.lit(False)).alias("p"))),
        F.when(shipped, F.struct(F.lit(-1).cast("bigint").alias("slot"), piece(alone).alias("p"))),
    )
    routed = pieces.select("file", "grp", "ends_total", F.explode(F.filter(roles, lambda r: r.isNotNull())).alias("r"))
    groups = (
        routed.where(F.col("grp") < F.col("ends_total"))
        .groupBy("file", "grp", F.col("r.slot").alias("slot"))
        .agg(F.array_sort(F.collect_list("r.p")).alias("ps"))
    )
    idx = F.sequence(F.lit(1), F.size("ps"))
    records = groups.select(
        "file",
        F.explode(
            F.transform(
                F.filter(idx, lambda i: (F.element_at("ps", i)["kind"] == "start") & ~F.element_at("ps", i)["done"]),
                lambda i: F.struct(
                    F.element_at("ps", i)["record_no"].alias("record_no"),
                    F.concat(
                        F.array_join(F.slice(F.col("ps.text"), i, F.size("ps") - i + 1), ""),
                        F.lit(end_tag),
                    ).alias("record"),
                    F.element_at("ps", i)["byte_start"].alias("byte_start"),
                ),
            )
        ).alias("r"),
    ).select("file", "r.*")
    return records.select(
        "file",
        F.col("record_no").cast("bigint").alias("record_no"),
        "record",
        (F.col("byte_start") + F.octet_length("record")).cast("bigint").alias("end_offset"),
    )


def scan_file_stats(chunks: DataFrame, records: DataFrame, start_tag: str = START_TAG, end_tag: str = END_TAG) -> DataFrame:
    """Per file: chunks, bytes, complete records and whether a record was cut off at the end.

    A file is cut off when it holds more start tags than complete records: the
    complete records are exactly the start tags followed by some end tag, so
    any extra start tag lies after the last complete record.
    """
    layout = chunk_layout(chunks, start_tag, end_tag)
    per_file = layout.groupBy("file").agg(
        F.count("*").alias("chunks"),
        F.sum("n_bytes").alias("bytes"),
        F.max("starts_total").alias("starts_total"),
    )
    rec_counts = records.groupBy("file").agg(F.count("*").alias("records"))
    return per_file.join(rec_counts, "file", "left").select(
        "file",
        F.col("chunks").cast("bigint"),
        F.col("bytes").cast("bigint"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        (F.col("starts_total") > F.coalesce("records", F.lit(0))).alias("cut_off"),
    )


def scan_text_files(spark: SparkSession, path: str, start_tag: str = START_TAG, end_tag: str = END_TAG) -> DataFrame:
    """Tagged records straight from raw dump files (plain or compressed).

    Hadoop's line reader, with the start tag as the line separator, splits
    large files across tasks and hands each record to the task where its start
    tag begins.  Each chunk holding an end tag yields the record up to the
    first end tag; the text before the first start tag and a record cut off at
    the end of the file yield nothing.  Columns: file, record.
    """
    raw = spark.read.option("lineSep", start_tag).text(path)
    parts = raw.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("chunk"))
    # The first chunk of a file precedes its first start tag unless the file begins with one.
    return parts.where(F.instr("chunk", end_tag) > 0).select(
        "file",
        F.concat(F.lit(start_tag), F.substring_index("chunk", end_tag, 1), F.lit(end_tag)).alias("record"),
    )
