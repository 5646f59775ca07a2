"""Written outputs: indexed lines, node tables and offset lines, plus the failure rules for bad input and existing folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linkforge.plans import dump_jobs as D
from linkforge.plans import stored_graph as S


def _out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


def test_indexed_lines_written_in_index_order(spark, sf001):
    out = _out()
    indexed = S.adjacency_matrix_index(spark, sf001, out_dir=out)
    lines = [r["value"] for r in spark.read.text(out).collect()]
    want = [
        f"{r['title']}\t{r['n_pages']};{r['idx']};{','.join(r['links'])}"
        for r in indexed.orderBy("idx").collect()
    ]
    assert sorted(lines) == sorted(want)
    assert [int(line.split("\t", 1)[1].split(";")[1]) for line in lines] == sorted(int(line.split("\t", 1)[1].split(";")[1]) for line in lines)
    with pytest.raises(Exception):
        S.adjacency_matrix_index(spark, sf001, out_dir=out)


def test_line_without_tab_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up stored graph with one line that lacks the tab separator.
    spark.createDataFrame([("f", "A\tB,C"), ("f", "broken line")], "file string, line string").write.parquet(
        f"{folder}/adjacency_lines.parquet"
    )
    with pytest.raises(Exception):
        S.adjacency_read(spark, folder).collect()


def test_node_table_and_offsets(spark, sf001):
    out = _out()
    edges = S.integer_edge_list(spark, sf001, out_dir=out)
    nodes = spark.read.parquet(out)
    texts = [r["node"] for r in nodes.orderBy("id").collect()]
    assert texts == sorted(texts, key=lambda s: s.encode())
    assert [r["id"] for r in nodes.orderBy("id").collect()] == list(range(len(texts)))
    assert edges.agg(F.max("src_id"), F.max("dst_id")).first()[1] < len(texts)
    off = _out()
    recs = D.record_offsets(spark, sf001, out_dir=off)
    lines = sorted(r["value"] for r in spark.read.option("lineSep", "\u0000").text(off).collect())
    text = "".join(lines)
    for r in recs.limit(5).collect():
        assert f"{r['end_offset']}\t{r['record']}" in text
