"""Incremental link graph: dump files arrive over time and are merged into a stored graph.

The arrival folder receives Parquet files of chunk rows ``(file, seq, body)``.
The chunks of a dump file may come in any order and over several batches.  Each
micro-batch:

1. stores the arriving chunks in a replay-safe log table, dealt into folders by
   file, so that only the folders of the files it touched are read again;
2. takes every dump file it touched whose stored chunks run from 0 without a
   gap, and cuts it into records, pages and per-record distinct targets,
   exactly as the batch job does;
3. appends the edges of these files, which replace those of earlier batches.

The stored adjacency groups, by title, the newest edges of each file.  The
stream's own checkpoint records which arrival files were consumed, so a restart
resumes where it stopped without skipping or repeating any file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.operators.graph import build_adjacency
from linkforge.operators.links import page_link_targets
from linkforge.operators.pages import extract_pages
from linkforge.sources.dump import scan_records
from linkforge.streaming.log_table import append_batch, read_all

CHUNK_SCHEMA = "file string, seq int, body string"
#: Folders that the stored chunks of each batch are dealt into.
BUCKETS = 1024
EDGE_SCHEMA = "file string, record_no bigint, src string, dst string"
FILE_SCHEMA = "file string"


def run_incremental_link_graph(
    spark: SparkSession,
    arrivals: str,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_glob: str | None = None,
):
    """Merge arriving dump files into the stored edge log under ``store``."""
    reader = spark.readStream.schema(CHUNK_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    chunks = reader.parquet(arrivals)
    edges_table = f"{store.rstrip('/')}/edges"
    files_table = f"{store.rstrip('/')}/files"
    chunks_table = f"{store.rstrip('/')}/chunks"

    def merge(batch: DataFrame, batch_id: int) -> None:
        dealt = batch.withColumn("bucket", F.pmod(F.xxhash64("file"), F.lit(BUCKETS)).cast("int"))
        append_batch(dealt.repartition("bucket"), chunks_table, batch_id, ["bucket"])
        touched = [r["bucket"] for r in dealt.select("bucket").distinct().collect()]
        stored = read_all(batch.sparkSession, chunks_table, f"{CHUNK_SCHEMA}, bucket int").where(F.col("bucket").isin(touched)).select("file", "seq", "body")
        seen = stored.join(batch.select("file").distinct(), "file", "left_semi")
        span = seen.groupBy("file").agg(F.max("seq").alias("last"), F.count_distinct("seq").alias("n"))
        whole = seen.join(span.where(F.col("n") == F.col("last") + 1), "file", "left_semi").dropDuplicates(["file", "seq"])
        append_batch(page_link_targets(extract_pages(scan_records(whole))), edges_table, batch_id)
        append_batch(whole.select("file").distinct(), files_table, batch_id)

    writer = chunks.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q


def stored_link_graph(spark: SparkSession, store: str) -> DataFrame:
    """The merged adjacency ``(title, out_degree, links)`` of every file processed so far."""
    edges = read_all(spark, f"{store.rstrip('/')}/edges", EDGE_SCHEMA)
    files = read_all(spark, f"{store.rstrip('/')}/files", FILE_SCHEMA)
    newest = files.groupBy("file").agg(F.max("batch_id").alias("batch_id"))
    return build_adjacency(edges.join(newest, ["file", "batch_id"], "left_semi").select("src", "dst"))
