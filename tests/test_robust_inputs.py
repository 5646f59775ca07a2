"""Inputs that are cut, malformed or delivered in parts.  All of them are made up for these tests."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from linkforge.operators.pages import parse_records
from linkforge.functions.feed import ends_with_root, root_name
from linkforge.plans import feed_jobs
from linkforge.plans.page_file_jobs import pages_of_files
from linkforge.sources.dump import scan_records
from linkforge.sources.text_lines import parse_indexed
from linkforge.streaming.dump_stream import run_incremental_link_graph, stored_link_graph

CHUNKS = "file string, seq int, body string"
PAGE = "<page><title>{}</title><text>see [[{}]]</text></page>"


def test_records_survive_many_empty_chunks_inside_a_tag(spark):
    bodies = [PAGE.format("A", "X") + "<pa", *[""] * 30, "ge><title>B</title><text>y</text></page>"]
    rows = [("f.xml", i, b) for i, b in enumerate(bodies)]
    assert scan_records(spark.createDataFrame(rows, CHUNKS)).count() == 2


def test_payload_needs_exactly_one_root_and_long_blanks_are_fine(spark):
    good, blanks = "<page><title>A</title></page>", "\n" * 200_000
    cases = {good: True, good + blanks: True, blanks + good + "<!-- end -->": True, good + good: False, good + "\n" + good: False, good + "junk": False}
    df = spark.createDataFrame([(i, p) for i, p in enumerate(cases)], "i int, p string")
    got = {r["i"]: r["ok"] for r in df.select("i", ends_with_root(F.col("p"), root_name(F.col("p"))).alias("ok")).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


@pytest.mark.parametrize("tail", ["junk", "<page></page>", "</page>"])
def test_page_file_with_anything_after_its_root_fails(spark, tail):
    files = spark.createDataFrame([("a.xml", PAGE.format("A", "X") + tail)], "path string, content string")
    with pytest.raises(Exception, match="(?i)xpath|parse|malformed|xml"):
        pages_of_files(files).collect()


@pytest.mark.parametrize("column", ["title", "n_pages", "idx", "links"])
def test_malformed_indexed_line_fails_whatever_column_is_read(spark, column):
    with pytest.raises(Exception, match="does not fit"):
        parse_indexed(spark.createDataFrame([("A\tx;1;b",)], "line string")).select(column).collect()


def test_stream_reads_a_table_that_is_a_folder(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{sf0001}/revision_feed.parquet").repartition(3).write.parquet(f"{folder}/revision_feed.parquet")
    rows = [sorted(map(str, feed_jobs.feed_dedup(spark, base).collect())) for base in (sf0001, folder)]
    assert rows[0] == rows[1] and rows[0]


def test_dump_file_arriving_in_parts_is_merged_whole(spark):
    text = "<mediawiki>" + "".join(PAGE.format(a, b) for a, b in ("AX", "BY", "CZ")) + "</mediawiki>"
    pieces = [("d.xml", i, text[k : k + 40]) for i, k in enumerate(range(0, len(text), 40))]
    arrivals, store, ckpt = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    for i, part in enumerate((pieces[3:], pieces[:3])):
        spark.createDataFrame(part, CHUNKS).coalesce(1).write.parquet(f"{arrivals}/drop-{i}")
        run_incremental_link_graph(spark, f"{arrivals}/*", store, ckpt, max_files_per_trigger=1)
    assert {r["title"]: r["links"] for r in stored_link_graph(spark, store).collect()} == {"A": ["X"], "B": ["Y"], "C": ["Z"]}


def test_page_texts_come_in_document_order(spark):
    revision = "<revision><id>1</id><text>{}</text></revision>"
    records = {  # made-up pages that have texts of their own between revisions
        "r1\nown\nr2 <text>": f"<page><title>a</title>{revision.format('r1')}<text a='>'>own</text>{revision.format('r2 <![CDATA[<text>]]>')}</page>",
        "\nr1\nlast": f"<page><text/>{revision.format('r1')}<TEXT>last<!-- <text> --></TEXT></page>".replace("TEXT", "text"),
        "\no\nr3": f"<page><revision><text/></revision><x><text>no</text></x><revision/><text>o</text>{revision.format('r3')}</page>",
        "r1\nr2": f"<page>{revision.format('r1')}{revision.format('r2')}</page>",
        "": "<page/>",
    }
    df = spark.createDataFrame(list(records.items()), "expected string, record string")
    assert all(r["text"] == r["expected"] for r in parse_records(df).collect())
