"""The command-line jobs on files written to disk: dump XML to adjacency, index and matrix lines."""

from __future__ import annotations

import gzip
import os
import tempfile

from linkforge.__main__ import index, link_graph, matrix
from tests.test_dump_jobs import SMALL_DUMP


def test_file_pipeline(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{base}/dump")
    half = SMALL_DUMP.index("<page><title>Gamma, ray")
    with open(f"{base}/dump/part-1.xml", "w", encoding="utf-8") as fh:
        fh.write(SMALL_DUMP[:half] + "</mediawiki>\n")
    with gzip.open(f"{base}/dump/part-2.xml.gz", "wt", encoding="utf-8") as fh:
        fh.write("<mediawiki>\n" + SMALL_DUMP[half:])
    link_graph(spark, f"{base}/dump", f"{base}/adjacency")
    lines = [r["value"] for r in spark.read.text(f"{base}/adjacency").collect()]
    assert lines == ["Alpha\tAlpha,Beta,Gamma_ray,Missing", "Beta\tAlpha,Leaf", "Gamma_ray\tAlpha,Alpha,Beta,X;Y", "Talk:Alpha\tAlpha"]
    index(spark, f"{base}/adjacency", f"{base}/indexed")
    assert sorted(r["value"] for r in spark.read.text(f"{base}/indexed/indexed").collect()) == [
        "Alpha\t4;0;Alpha,Beta,Gamma_ray,Missing",
        "Beta\t4;1;Alpha,Leaf",
        "Gamma_ray\t4;2;Alpha,Alpha,Beta,X;Y",
        "Talk:Alpha\t4;3;Alpha",
    ]
    assert [r["value"] for r in spark.read.text(f"{base}/indexed/count").collect()] == ["total_links\t4"]
    matrix(spark, f"{base}/indexed/indexed", f"{base}/matrix")
    rows = dict(r["value"].split("\t") for r in spark.read.text(f"{base}/matrix").collect())
    assert rows["Alpha"] == "0:0.25,1:0.5,2:0.25,2:0.25,3:1.0"
    assert rows["X;Y"] == "2:0.25"
