"""The operators of this package applied to whole tables, with production settings.

Each job takes a session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.llm import bpe, exact_dedup, language, line_dedup, mixing, near_dups, simhash, suffix_dedup, topk, toxicity, warc
from linkforge.session import materialize, work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A reproducible fold number from a row's key."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def rows_with_keys(df: DataFrame, keys: DataFrame, key: str, marks: int = 1 << 25) -> DataFrame:
    """Join ``df`` with the smaller table ``keys``, shuffling few rows of ``df`` that have no match.

    Every key sets one of ``marks`` bits.  Rows whose bit is unset are dropped
    before the shuffle; the join then drops those that share a bit by chance.
    """
    place = F.pmod(F.xxhash64(key), F.lit(marks))
    bucket, at = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bits = keys.select(bucket.alias("__bucket"), at.alias("__at")).groupBy("__bucket").agg(F.bitmap_construct_agg("__at").alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = df.join(F.broadcast(bits), bucket == F.col("__bucket")).where(F.getbit(byte, (at % 8).cast("int")) == 1)
    return marked.select(df.columns).join(keys.hint("shuffle_hash"), key)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return bpe.round_trip_digests(docs, bpe.read_vocabulary()).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels: ``doc_id, held_out, score, predicted``."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(_fold("doc_id", 5) != 0).select("doc_id", "toxic")
    model = toxicity.train(docs, rows_with_keys(docs, labels, "doc_id"))
    scored = toxicity.score_texts(docs, model)
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    return exact_dedup.copy_groups(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products for every twentieth vector: ``query_id, rank, vec_id, score``."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), topk.quantized(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors, vectors.where(F.col("id") % 20 == 0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them: ``doc_id, held_out, lang_pred, score``."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(_fold("doc_id", 3) != 1))
    return language.identify(docs.select("doc_id", "text"), model).select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that three or more documents share: ``doc_id, n_lines, n_dropped, kept_sha256``."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    index = line_dedup.add_documents(line_dedup.new_index(spark), docs)
    return line_dedup.drop_repeated_lines(index, docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-byte strings that smaller ids hold: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    cut = suffix_dedup.remove_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The factor and probability that bring every document's source, language and topic to flatter shares, and whether it is drawn."""
    texts = _table(spark, folder, "documents")
    # Stored, so the texts are read and counted once and not for every attribute.
    docs = materialize(texts.select("doc_id", "source", "lang", mixing.text_form(F.col("text")).alias("topic"), mixing.word_count(F.col("text")).alias("tokens")), "attributes")
    targets = mixing.tempered_targets(docs, ["source", "lang", "topic"], F.col("tokens"))
    return mixing.mix_to_targets(docs, targets, F.col("tokens"), nearest=True).drop("tokens")


def document_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents: ``doc_id, class_id, group_id, n_links``."""
    return near_dups.near_duplicates(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read them back: ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    chunks = warc.payload_chunks(warc.archive_records(_table(spark, folder, "pages")))
    archives = warc.write_archives(chunks, work_path(spark, "archives"))
    return (
        warc.read_archives(archives)
        .where("last")
        .select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of documents it connects to: ``doc_id, fingerprint, component_id``."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))
