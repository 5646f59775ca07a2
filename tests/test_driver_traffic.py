"""Tables that grow with the input are shuffled to their joins; none is broadcast through the driver."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkforge.operators.rank_updates import update_ranks
from linkforge.plans import feed_jobs as FJ
from linkforge.plans import search_jobs as SJ
from linkforge.sources.dump import scan_records

GRAPH = "title string, links array<string>"


@pytest.fixture
def no_broadcast(spark):
    """Every broadcast of more than one byte fails."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def chunks(spark):
    body = F.concat(F.lit("<page><title>P"), "id", F.lit("</title><revision><text>a [[P1]]</text></revision></page>"))
    return spark.range(5).select(F.lit("w/dump.xml").alias("file"), F.col("id").alias("seq"), body.alias("body"))


def test_dump_scan(spark, no_broadcast):
    assert scan_records(chunks(spark)).count() == 5


def test_merged_graph(spark, no_broadcast):
    edges = spark.createDataFrame([("a", "b"), ("c", "a")], "src string, dst string")
    merged = FJ._with_updates(edges, spark.createDataFrame([("a", ["c"])], GRAPH))
    assert sorted((r["title"], r["links"]) for r in merged.collect()) == [("a", ["c"]), ("c", ["a"])]


def test_search_index(spark, no_broadcast, tmp_path):
    chunks(spark).write.parquet(f"{tmp_path}/dump_chunks.parquet")
    index = SJ.search_index(spark, str(tmp_path))
    assert {r["title"] for r in index.where("word = 'p1'").collect()} == {f"P{i}" for i in range(5)}


def test_updated_ranks(spark, no_broadcast):
    before, after = (spark.createDataFrame([("a", [to]), ("b", ["a"]), ("c", ["a"])], GRAPH) for to in "bc")
    ranks = spark.createDataFrame([("a", 0.4), ("b", 0.4), ("c", 0.2)], "node string, rank double")
    rows = update_ranks(ranks, before, after, spark.createDataFrame([("a",)], "title string")).collect()
    assert {r["node"] for r in rows} == {"a", "b", "c"}
