"""Phrases mentioned without a link, against a plain search for every phrase on every page."""

from __future__ import annotations

import collections
import os
import unicodedata

import pytest

from linkforge.operators.mentions import count_mentions, phrase_mentions, unlinked_text
from linkforge.plans import dump_jobs as D
from pyspark.sql import functions as F
from tests import bruteforce as B
from tests.conftest import rows_of


def letter(text: str, kinds: str = "LMN") -> bool:
    return any(unicodedata.category(c)[0] in kinds for c in text)


def plain_mentions(text: str, phrase: str) -> int:
    one = lambda s: "".join(" " if c in B.BLANKS else c for c in s)
    linked, n, text, phrase = [m.span() for m in B.CAND.finditer(text)], 0, one(text), one(phrase)
    at = text.find(phrase)
    while at >= 0:
        end = at + len(phrase)
        free = all(end <= a or at >= b for a, b in linked)
        n += free and not letter(text[max(at - 1, 0) : at]) and not letter(text[end : end + 1])
        at = text.find(phrase, at + 1)
    return n


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_link_suggestions(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    pages = B.pages(B.files_of(os.path.join(folder, "dump_chunks.parquet")))
    anchors = collections.defaultdict(collections.Counter)
    for _, _, _, text, _ in pages:
        for c in B.candidates(text):
            target, wording = B.target_of(c)[0], (c.partition("|")[2] if "|" in c else c.removeprefix("[[") if c.startswith("[[") else c[1:])[:-1]
            if target is not None and wording:
                anchors[wording][target] += 1
    leads = {a: min(n, key=lambda t: (-n[t], t.encode())) for a, n in anchors.items()}
    leads = {raw: title for _, _, title, _, raw in pages} | leads
    titles = {title for _, _, title, _, _ in pages}
    leads = {p: t for p, t in leads.items() if t in titles and letter(p, "LN")}
    found = {(f, no, p): n for f, no, _, text, _ in pages for p in leads if (n := plain_mentions(text, p))}
    whole = collections.Counter()
    for (_, _, p), n in found.items():
        whole[p] += n
    expected = []
    for f, no, title, text, _ in pages:
        there = set(B.targets(text)) | {title}
        for p, t in leads.items():
            if (f, no, p) in found and t not in there:
                links = sum(anchors[p].values()) if p in anchors else 0
                expected.append((f, no, title, p, t, found[f, no, p], round(links / (links + whole[p]), 9)))
    assert rows_of(D.link_suggestions(spark, folder)) == sorted(expected, key=repr) and expected


def test_what_counts_as_a_mention(spark):
    # Texts made up for the test.
    texts = ["New\nYork, New York's [[New York]] new York xNew York New Yorké", "C++ C+++ [C++] (C++)", "a a a [a] a", None, "", "é e", "f(x) f(x)y g f(x"]
    df = spark.createDataFrame(list(enumerate(texts)), "file int, text string").withColumn("record_no", F.lit(0)).withColumn("plain", unlinked_text(F.col("text")))
    phrases = ["New York", "C++", "a a", "e", "f(x)", "++", "", "missing words"]
    got = rows_of(phrase_mentions(df, spark.createDataFrame([(p,) for p in phrases], "phrase string")))
    assert got == [(0, 0, "New York", 2), (1, 0, "C++", 3), (2, 0, "a a", 2), (5, 0, "e", 1), (6, 0, "f(x)", 1)]
    assert count_mentions("aXa a", "a") == 1
