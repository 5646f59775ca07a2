"""From raw documents to a tokenised training corpus.

Each stage takes a session, the documents that the stage before it kept, and the
folder of the source tables.  All but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.llm import bpe, language, line_dedup, mixing, near_dups
from linkforge.session import materialize

#: Below this probability a text is not clearly in one language.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language of the text; texts in no clear language go."""
    model = language.train(docs)
    found = language.identify(docs, model, prediction="__lang", score="__score")
    kept = found.where((F.col("__lang") != language.UNDETERMINED) & (F.col("__score") >= LEAST_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.col("__lang")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that many documents share, except from the latest one; documents left without text go."""
    index = line_dedup.add_documents(line_dedup.new_index(spark), docs)
    cleaned = line_dedup.drop_repeated_lines(index, docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of nearly equal texts, keep the document with the smallest id."""
    groups = near_dups.near_duplicates(docs)
    kept = materialize(groups.where("doc_id = group_id").select("doc_id"), "kept")
    return docs.join(kept.hint("shuffle_hash"), "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that large sources, languages and topics weigh less."""
    described = docs.withColumn("__topic", mixing.text_form(F.col("text"))).withColumn("__tokens", mixing.word_count(F.col("text")))
    counted = materialize(described.select("source", "lang", "__topic", "__tokens"), "attributes")
    tokens = F.col("__tokens")
    targets = mixing.tempered_targets(counted, ["source", "lang", "__topic"], tokens)
    return mixing.mix_to_targets(described, targets, tokens, counted_on=counted, nearest=True).where("mix_kept").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining text: ``doc_id, lang, source, token_ids, n_tokens``."""
    encoded = bpe.encode_texts(docs, bpe.read_vocabulary())
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("bigint").alias("n_tokens"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
