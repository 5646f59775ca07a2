"""Plan shape: no Python in the data path, one XML parse per record, pruned scans, no single-task windows."""

from __future__ import annotations

from linkforge.plans import dump_jobs as D
from linkforge.plans import stored_graph as S


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_stage_a_runs_in_the_jvm_with_one_parse(spark, sf001):
    plan = _plan(D.link_graph_of(spark, sf001))  # what the job stores and writes
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("from_xml") == 1
    # No window or aggregate over the whole table in one task.
    assert "SinglePartition" not in plan


def test_stored_graph_scans_read_only_the_line_column(spark, sf001):
    plan = _plan(S.target_in_degree(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan
    assert "EvalPython" not in plan


def test_stage_b_has_no_single_reducer(spark, sf001):
    plan = _plan(S.adjacency_matrix_index(spark, sf001))
    assert "SinglePartition" not in plan
    assert "EvalPython" not in plan


def test_pagerank_edges_are_not_shuffled_again(spark, sf001):
    from pyspark.sql import functions as F

    from linkforge.operators import algorithms as A

    graph = A.index_graph(S.adjacency_read(spark, sf001))
    edges = A.kept_by(graph.edges, "src")
    ranks = graph.nodes.select(F.col("id").alias("src"), F.lit(1.0).alias("rank"))
    joined = edges.hint("merge").join(ranks, "src")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_jobs_that_use_pages_twice_parse_them_once(spark, sf001):
    for job in (D.dump_dead_links, D.orphan_pages, D.dump_scan_report):
        assert "from_xml" not in _plan(job(spark, sf001))  # the stored table was parsed before
