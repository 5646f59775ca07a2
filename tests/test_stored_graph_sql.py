"""Stored-graph and feed jobs against their reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from linkforge.plans import feed_jobs as FJ
from linkforge.plans import stored_graph as S
from linkforge.plans import stored_graph_sql as Q
from tests.conftest import norm, rows_of

CASES = {
    "adjacency_read": (S.adjacency_read, Q.ADJACENCY_READ_SQL),
    "indexed_read": (S.indexed_read, Q.INDEXED_READ_SQL),
    "linking_page_count": (S.linking_page_count, Q.LINKING_PAGE_COUNT_SQL),
    "adjacency_matrix_index": (S.adjacency_matrix_index, Q.ADJACENCY_MATRIX_INDEX_SQL),
    "indexed_transition_matrix": (S.indexed_transition_matrix, Q.INDEXED_TRANSITION_MATRIX_SQL),
    "vocabulary_positions": (S.vocabulary_positions_job, Q.VOCABULARY_POSITIONS_SQL),
    "vocabulary_link_join": (S.vocabulary_link_join, Q.VOCABULARY_LINK_JOIN_SQL),
    "index_consistency_check": (S.index_consistency_check, Q.INDEX_CONSISTENCY_CHECK_SQL),
    "duplicate_title_lines": (S.duplicate_title_lines, Q.DUPLICATE_TITLE_LINES_SQL),
    "target_in_degree": (S.target_in_degree, Q.TARGET_IN_DEGREE_SQL),
    "top_linked_targets": (S.top_linked_targets, Q.TOP_LINKED_TARGETS_SQL),
    "out_degree_histogram": (S.out_degree_histogram, Q.OUT_DEGREE_HISTOGRAM_SQL),
    "dangling_targets": (S.dangling_targets, Q.DANGLING_TARGETS_SQL),
    "reciprocal_links": (S.reciprocal_links, Q.RECIPROCAL_LINKS_SQL),
    "self_links": (S.self_links, Q.SELF_LINKS_SQL),
    "two_hop_reach": (S.two_hop_reach, Q.TWO_HOP_REACH_SQL),
    "cocited_pairs": (S.cocited_pairs, Q.COCITED_PAIRS_SQL),
    "similar_pages_jaccard": (S.similar_pages_jaccard, Q.SIMILAR_PAGES_JACCARD_SQL),
    "triangle_counts": (S.triangle_counts, Q.TRIANGLE_COUNTS_SQL),
    "integer_edge_list": (S.integer_edge_list, Q.INTEGER_EDGE_LIST_SQL),
    "feed_dedup_batch": (lambda spark, folder: __import__("linkforge.operators.feed", fromlist=["x"]).distinct_events(FJ.feed_of(spark, folder)), Q.FEED_DEDUP_SQL),
    "feed_late_events": (FJ.feed_late_events, Q.FEED_LATE_EVENTS_SQL),
    "feed_hourly_edits": (FJ.feed_hourly_edits, Q.FEED_HOURLY_EDITS_SQL),
    "feed_top_edited_daily": (FJ.feed_top_edited_daily, Q.FEED_TOP_EDITED_DAILY_SQL),
}

TABLES = ["adjacency_lines", "indexed_lines", "keyed_lines", "revision_feed"]


def duck_rows(folder: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return sorted((norm(tuple(r)) for r in cur.fetchall()), key=repr)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    job, sql = CASES[name]
    assert rows_of(job(spark, folder)) == duck_rows(folder, sql)
