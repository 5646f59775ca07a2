"""Change-feed jobs against plain Python, and the streams against batch results across restarts."""

from __future__ import annotations

import collections
import datetime as dt
import os
import tempfile
import time
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from linkforge.operators import feed as FD
from linkforge.plans import feed_jobs as FJ
from linkforge.streaming import feed_streams as FS
from tests import bruteforce as B
from tests.conftest import rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _first_deliveries(folder):
    t = pq.read_table(os.path.join(folder, "revision_feed.parquet")).to_pandas()
    t = t.sort_values(["arrival_time", "wiki", "page_id", "rev_id", "event_time"], na_position="first")
    return t.groupby("event_id", sort=False).head(1)


def _reason(payload):
    if payload is None:
        return "missing"
    try:
        root = ET.fromstring(payload)
    except ET.ParseError:
        return "malformed"
    return None if root.tag == "page" else "no_page"


def test_quarantine_and_valid_events(spark, folder):
    events = _first_deliveries(folder)
    want = sorted(
        ((int(e.event_id), e.wiki, int(e.page_id), int(e.rev_id), e.event_time.to_pydatetime().replace(tzinfo=None), _reason(e.payload))
         for e in events.itertuples() if _reason(e.payload)),
        key=repr,
    )
    assert rows_of(FJ.feed_quarantine(spark, folder)) == want


def _valid_targets(folder):
    out = []
    for e in _first_deliveries(folder).itertuples():
        if _reason(e.payload):
            continue
        raw, text = B.parse(e.payload)
        out.append((e, B.normalize(raw), sorted(set(B.targets(text)), key=lambda s: s.encode()), raw))
    return out


def test_current_links(spark, folder):
    latest = {}
    for e, title, targets, _ in _valid_targets(folder):
        key = (e.wiki, int(e.page_id))
        rank = (e.event_time, int(e.rev_id))
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, (e.wiki, int(e.page_id), int(e.rev_id), e.event_time.to_pydatetime().replace(tzinfo=None), title, tuple(targets)))
    want = sorted((v for _, v in latest.values()), key=repr)
    assert rows_of(FJ.feed_current_links(spark, folder)) == want
    assert rows_of(FD.latest_revisions(FJ.valid_of(spark, folder))) == want


def test_link_changes(spark, folder):
    per_page = collections.defaultdict(list)
    for e, _, targets, _ in _valid_targets(folder):
        per_page[(e.wiki, int(e.page_id))].append(((e.event_time, int(e.rev_id), int(e.event_id)), e, targets))
    want = []
    for revs in per_page.values():
        prev = []
        for _, e, cur in sorted(revs, key=lambda x: x[0]):
            added = sorted(set(cur) - set(prev), key=lambda s: s.encode())
            removed = sorted(set(prev) - set(cur), key=lambda s: s.encode())
            want.append((int(e.event_id), e.wiki, int(e.page_id), int(e.rev_id), e.event_time.to_pydatetime().replace(tzinfo=None), tuple(added), tuple(removed)))
            prev = cur
    assert rows_of(FJ.feed_link_changes(spark, folder)) == sorted(want, key=repr)


def test_all_revisions_graph(spark, folder):
    adj = collections.defaultdict(list)
    for _, title, targets, raw in _valid_targets(folder):
        if not raw.startswith("Wikipedia:"):
            adj[title].extend(targets)
    want = sorted(((t, len(v), tuple(sorted(v, key=lambda s: s.encode()))) for t, v in adj.items() if v), key=repr)
    assert rows_of(FJ.feed_link_graph_all_revisions(spark, folder)) == want


def test_streams_survive_restarts_and_batching(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "revision_feed.parquet"))
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/feed"
    # Deliver the feed as eight files in arrival order, so later files hold redeliveries and late events.
    ordered = feed.orderBy("arrival_time").coalesce(1).collect()
    step = len(ordered) // 8 + 1
    for i in range(0, len(ordered), step):
        spark.createDataFrame(ordered[i : i + step], feed.schema).write.parquet(f"{src}/part-{i:08d}")
    src_files = src + "/*"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ckpt, table = f"{out}/ckpt", f"{out}/dedup"
    # Two files per batch, stopped after a few batches, then resumed to the end.
    q = FS.run_dedup(spark, src_files, table, ckpt, max_files_per_trigger=2, available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and (q.lastProgress is None or q.lastProgress.get("batchId", -1) < 1):
        time.sleep(1)
    q.stop()
    FS.run_dedup(spark, src_files, table, ckpt, max_files_per_trigger=2)
    assert rows_of(FS.read_dedup(spark, table)) == rows_of(FD.distinct_events(feed))

    cur_table, cur_ckpt = f"{out}/current", f"{out}/current-ckpt"
    FS.run_current_links(spark, src_files, cur_table, cur_ckpt, max_files_per_trigger=3)
    assert rows_of(FS.read_current_links(spark, cur_table)) == rows_of(FD.latest_revisions(FD.valid_events(FD.distinct_events(feed))))


def test_the_first_delivery_counts_in_whatever_batch_it_comes(spark, sf001):
    # Deliveries made up for the test: event 1 comes again for another page, event 2 first came broken.
    at = lambda second: dt.datetime(2026, 9, 1, 0, 0, second)
    page = "<page><title>{}</title><revision><text>[[{}]]</text></revision></page>"
    rows = [
        (1, "w", 11, 5, at(0), at(20), page.format("B", "late")),
        (2, "w", 12, 6, at(1), at(30), page.format("C", "mended")),
        (1, "w", 10, 5, at(0), at(10), page.format("A", "first")),
        (2, "w", 12, 6, at(1), at(3), "<page>"),
        (3, "w", 10, 4, at(0), at(40), page.format("A", "older")),
    ]
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, row in enumerate(rows):
        spark.createDataFrame([row], FS.FEED_SCHEMA).coalesce(1).write.parquet(f"{base}/feed/part-{i}")
    feed = spark.createDataFrame(rows, FS.FEED_SCHEMA)
    valid = FD.valid_events(FD.distinct_events(feed))
    FS.run_current_links(spark, f"{base}/feed/*", f"{base}/current", f"{base}/c1", max_files_per_trigger=1)
    got = rows_of(FS.read_current_links(spark, f"{base}/current"))
    assert got == rows_of(FD.latest_revisions(valid)) and [r[4:] for r in got] == [("A", ("first",))]
    FS.run_dedup(spark, f"{base}/feed/*", f"{base}/dedup", f"{base}/c2", max_files_per_trigger=1)
    assert rows_of(FS.read_dedup(spark, f"{base}/dedup")) == rows_of(FD.distinct_events(feed))
    tables = f"{base}/clean", f"{base}/quarantine"
    FS.run_quarantine(spark, f"{base}/feed/*", *tables, f"{base}/c3", max_files_per_trigger=1)
    assert [(r["event_id"], r["reason"]) for r in FS.read_quarantine(spark, *tables).collect()] == [(2, "malformed")]
    assert rows_of(FS.read_clean(spark, *tables)) == rows_of(valid.select(*FD.EVENT_COLS))


def test_merged_graph_upserts_into_store(spark, sf001):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/graph"
    # Version 0: the dump's own graph; version 1: merged with the feed's latest revisions.
    from linkforge.plans.dump_jobs import dump_link_graph
    from linkforge.streaming.log_table import append_batch

    append_batch(dump_link_graph(spark, sf001), store, 0)
    merged = FJ.dump_feed_merged_graph(spark, sf001, store=store, version=1)
    assert rows_of(FJ.stored_graph(spark, store)) == rows_of(merged)


def test_days_and_hours_do_not_follow_the_session_time_zone(spark, sf001):
    utc = rows_of(FJ.feed_top_edited_daily(spark, sf001)), rows_of(FJ.feed_hourly_edits(spark, sf001))
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = rows_of(FJ.feed_top_edited_daily(spark, sf001)), rows_of(FJ.feed_hourly_edits(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert other == utc


def test_streamed_hourly_page_estimates_within_bounds(spark, folder):
    exact = {(r["wiki"], r["window_start"]): r["pages"] for r in FJ.feed_hourly_edits(spark, folder).collect()}
    est = {(r["wiki"], r["window_start"]): r["pages"] for r in FJ.approx_hourly_distinct_pages(spark, folder).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= (1 if n < 20 else 0.05 * n), (k, n, est[k])


def test_jobs_built_on_current_links_and_changes(spark, folder):
    from tests import graph_reference as R

    current = FJ.current_links_of(spark, folder).collect()
    indeg = collections.Counter(d for r in current for d in r["links"])
    assert rows_of(FJ.feed_current_in_degree(spark, folder)) == sorted(indeg.items(), key=repr)
    ranks = {r["node"]: r["rank"] for r in FJ.feed_current_pagerank(spark, folder).collect()}
    want = R.pagerank([(r["title"], list(r["links"])) for r in current if r["links"]] + [(r["title"], []) for r in current if not r["links"]])
    assert set(ranks) == set(want)
    for n, v in want.items():
        assert abs(ranks[n] - v) <= 1e-3 * v, n
    churn = collections.defaultdict(lambda: [0, set(), 0, 0])
    for r in FJ.feed_link_changes(spark, folder).collect():
        c = churn[(r["wiki"], r["event_time"].date())]
        c[0] += 1
        c[1].add(r["page_id"])
        c[2] += len(r["added"])
        c[3] += len(r["removed"])
    want_churn = sorted(((w, d, v[0], len(v[1]), v[2], v[3]) for (w, d), v in churn.items()), key=repr)
    assert rows_of(FJ.feed_daily_link_churn(spark, folder)) == want_churn
