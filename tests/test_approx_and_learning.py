"""Approximate summaries against exact counts, learning jobs against held-out checks, and the incremental dump stream."""

from __future__ import annotations

import collections
import math
import os
import tempfile

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkforge.plans import dump_jobs as D
from linkforge.plans import stored_graph as S
from linkforge.streaming.dump_stream import run_incremental_link_graph, stored_link_graph
from tests import graph_reference as R
from tests.conftest import rows_of


def adamic_adar_links(edges: DataFrame, k: int = 10, salt_buckets: int = 16) -> DataFrame:
    """Score missing links ``src -> dst`` by the Adamic-Adar index over two-hop paths, top ``k`` per source.

    ``edges`` are distinct ``(src, dst)`` pairs.  Each path ``src -> u -> dst``
    adds ``1 / ln(1 + degree(u))`` (total degree of ``u``), so hubs count
    little; existing links and self-links are not suggested.  The top-k runs
    in two steps (per source and hash bucket, then per source) so a source with
    many candidates never sorts them in one task.  Columns: src, dst, score, rank.
    """
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    deg = (
        e.select(F.col("src").alias("u"))
        .unionAll(e.select(F.col("dst").alias("u")))
        .groupBy("u")
        .agg(F.count("*").alias("deg"))
    )
    first = e.select(F.col("src").alias("s"), F.col("dst").alias("u"))
    second = e.select(F.col("src").alias("u"), F.col("dst").alias("d"))
    paths = first.join(second, "u").where(F.col("s") != F.col("d")).join(deg, "u")
    scores = paths.groupBy("s", "d").agg(F.sum(F.lit(1.0) / F.log1p(F.col("deg"))).alias("score"))
    scores = scores.join(e.select(F.col("src").alias("s"), F.col("dst").alias("d")), ["s", "d"], "left_anti")
    order = [F.col("score").desc(), F.col("d").asc()]
    salted = scores.withColumn("b", F.pmod(F.xxhash64("d"), F.lit(salt_buckets)))
    step = salted.withColumn("r", F.row_number().over(Window.partitionBy("s", "b").orderBy(*order))).where(F.col("r") <= k)
    top = step.withColumn("rank", F.row_number().over(Window.partitionBy("s").orderBy(*order))).where(F.col("rank") <= k)
    return top.select(F.col("s").alias("src"), F.col("d").alias("dst"), "score", F.col("rank").cast("int"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_sketches_within_bounds(spark, folder):
    adj = R.load_adjacency(os.path.join(folder, "adjacency_lines.parquet"))
    occ = collections.Counter(x for _, links in adj for x in links)
    total = sum(occ.values())
    est = S.approx_distinct_targets(spark, folder).first()["distinct_targets"]
    assert abs(est - len(occ)) <= 0.02 * len(occ)
    hh = {r["dst"]: r["occurrences"] for r in S.heavy_hitter_targets(spark, folder).collect()}
    for x, c in occ.items():
        if c >= 0.001 * total:
            assert x in hh
        if c < 0.0005 * total:
            assert x not in hh
    assert all(abs(hh[x] - occ[x]) <= 0.0005 * total for x in hh)
    indeg = collections.defaultdict(set)
    for t, links in adj:
        for x in links:
            indeg[x].add(t)
    xs = sorted(len(v) for v in indeg.values())
    for r in S.approx_in_degree_quantiles(spark, folder).collect():
        below = sum(1 for x in xs if x < r["value"]) / len(xs)
        at_most = sum(1 for x in xs if x <= r["value"]) / len(xs)
        assert below <= r["quantile"] + 0.01 and at_most >= r["quantile"] - 0.01


def test_edge_sample_is_a_sub_multiset(spark, folder):
    adj = R.load_adjacency(os.path.join(folder, "adjacency_lines.parquet"))
    occ = collections.Counter((t, x) for t, links in adj for x in links)
    total = sum(occ.values())
    a = rows_of(S.edge_sample(spark, folder))
    assert a == rows_of(S.edge_sample(spark, folder))
    got = collections.Counter(a)
    assert all(got[k] <= occ[k] for k in got)
    assert abs(len(a) - 0.01 * total) <= 4 * math.sqrt(total * 0.01 * 0.99)


def test_approx_similar_pages_recall_and_precision(spark, folder):
    exact = {(r["a"], r["b"]): r["jaccard"] for r in S.similar_pages_jaccard(spark, folder).collect()}
    approx = {(r["a"], r["b"]): r["jaccard"] for r in S.approx_similar_pages(spark, folder).collect()}
    assert len(approx) == len(rows_of(S.approx_similar_pages(spark, folder)))
    assert all(k in exact and abs(approx[k] - exact[k]) <= 0.1 for k in approx)
    if exact:
        assert sum(1 for k in exact if k in approx) >= 0.9 * len(exact)


def test_incremental_graph_equals_batch_after_restart(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    chunks = spark.read.parquet(os.path.join(base, "dump_chunks.parquet"))
    text = "".join(r["body"] for r in chunks.orderBy("seq").collect())
    # Made-up split of the dump into three dump files, delivered in reverse order, one of them twice.
    cut1, cut2 = text.index("<page>", len(text) // 3), text.index("<page>", 2 * len(text) // 3)
    parts = {"a.xml": text[:cut1], "b.xml": text[cut1:cut2] + "</mediawiki>", "c.xml": "<mediawiki>" + text[cut2:]}
    arrivals = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/arrivals"
    for i, name in enumerate(["c.xml", "b.xml", "a.xml", "b.xml"]):
        body = parts[name]
        rows = [(name, k, body[j : j + 5000]) for k, j in enumerate(range(0, len(body), 5000))]
        spark.createDataFrame(rows, "file string, seq int, body string").coalesce(1).write.parquet(f"{arrivals}/drop-{i}")
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_incremental_link_graph(spark, arrivals + "/*", f"{store}/g", f"{store}/ckpt", max_files_per_trigger=1)
    # Restarting after everything is processed changes nothing.
    run_incremental_link_graph(spark, arrivals + "/*", f"{store}/g", f"{store}/ckpt", max_files_per_trigger=1)
    whole = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(
        [(n, k, parts[n][j : j + 5000]) for n in parts for k, j in enumerate(range(0, len(parts[n]), 5000))],
        "file string, seq int, body string",
    ).write.parquet(f"{whole}/dump_chunks.parquet")
    assert rows_of(stored_link_graph(spark, f"{store}/g")) == rows_of(D.dump_link_graph(spark, whole))
