"""Phrases that a text mentions without linking them.

A phrase may be any of millions, so the dictionary is never sent to the tasks.
Texts and phrases meet on their first two words: a page then gets a short list
of phrases that may occur on it, and only these are searched in its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from unicodedata import category

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkforge.functions.links import CANDIDATE_PATTERN
from linkforge.functions.text import WHITESPACE_CLASS

#: What a word is made of: letters, marks and numbers.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
#: Stands for a link; no XML text can hold it, so no phrase matches across a link.
GAP = "\x00"


def unlinked_text(text: Column) -> Column:
    """The text with every link candidate cut out and every white-space character as a blank."""
    return F.regexp_replace(F.regexp_replace(text, CANDIDATE_PATTERN, GAP), WHITESPACE_CLASS, " ")


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _first_words(phrase: Column) -> Column:
    return F.array_join(F.slice(words(phrase), 1, 2), " ")


def _openings(text: Column) -> Column:
    """Every word of a text, alone and with the next one."""
    found = words(text)
    pairs = F.zip_with(found, F.slice(found, 2, F.greatest(F.size(found) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(found, F.filter(pairs, lambda p: p.isNotNull())))


def count_mentions(text: str, phrase: str) -> int:
    """At how many places the text equals the phrase, with no letter, mark or number next to it; places may overlap."""
    n, at = 0, text.find(phrase)
    while at >= 0:
        around = text[max(0, at - 1) : at] + text[at + len(phrase) : at + len(phrase) + 1]
        n += not any(category(c)[0] in "LMN" for c in around)
        at = text.find(phrase, at + 1)
    return n


def phrase_mentions(pages: DataFrame, phrases: DataFrame, keys: tuple[str, ...] = ("file", "record_no")) -> DataFrame:
    """How often each page mentions each phrase outside its links: keys, ``phrase``, ``mentions``.

    ``pages`` has the keys and ``plain``, see :func:`unlinked_text`; ``phrases``
    has distinct ``phrase`` values, of which those without a letter or number are
    left out.  White-space characters match each other one for one.  Pages with a
    null text mention nothing.
    """
    usable = phrases.where(F.col("phrase").rlike(r"[\p{L}\p{N}]")).select("phrase", _first_words(F.col("phrase")).alias("opening"))
    openings = pages.select(*keys, F.explode(_openings(F.col("plain"))).alias("opening"))
    likely = openings.join(usable, "opening").groupBy(*keys).agg(F.collect_list("phrase").alias("phrases"))
    texts = pages.select(*keys, "plain").join(likely, list(keys))
    blanks = str.maketrans(dict.fromkeys("\t\n\x0b\f\r", " "))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                plain, possible = batch.column(len(keys))[at].as_py(), batch.column(len(keys) + 1)[at].as_py()
                found = [(p, n) for p in possible if (n := count_mentions(plain, p.translate(blanks)))]
                same = pa.array([at] * len(found), pa.int64())
                columns = [batch.column(k).take(same) for k in range(len(keys))]
                columns += [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*keys, "phrase", "mentions"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.select(*keys).schema)
    return texts.mapInArrow(search, f"{kinds}, phrase string, mentions bigint")
