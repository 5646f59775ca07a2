"""Popularity by day, reverted links and line authors from the change feed, against plain-Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import os
import tempfile
import xml.etree.ElementTree as ET

import pytest

from linkforge.operators import history
from linkforge.operators.history import line_authors, link_reverts
from linkforge.plans import feed_jobs as FJ
from linkforge.streaming import feed_streams as FS
from tests import bruteforce as B
from tests.conftest import rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def histories(spark, folder):
    """The valid events of each page in order, with their targets."""
    pages = collections.defaultdict(list)
    for r in FJ.valid_of(spark, folder).collect():
        pages[r["wiki"], r["page_id"]].append(r)
    return {p: sorted(rows, key=lambda r: (r["event_time"], r["rev_id"], r["event_id"])) for p, rows in pages.items()}


def plain_reverts(histories, links):
    out = []
    for rows in histories.values():
        sets = [links(r) for r in rows]
        for i in range(1, len(rows)):
            if sets[i] != sets[i - 1] and sets[i] in sets[:i]:
                j = max(k for k in range(i) if sets[k] == sets[i])
                r = rows[i]
                out.append((r["event_id"], r["wiki"], r["page_id"], r["rev_id"], r["event_time"], rows[j]["event_id"], i - j - 1))
    return sorted(out, key=repr)


def test_link_reverts(spark, folder, histories):
    assert rows_of(FJ.feed_link_reverts(spark, folder)) == plain_reverts(histories, lambda r: frozenset(B.targets(r["text"])))


def test_link_reverts_of_an_edit_war_over_many_batches(spark):
    # Edits made up for the test: sets come and go, one event is late, a page has no links at times.
    texts = ["[[A]]", "[[B]]", "[[A]] [[A]]", "[[A]]", "", "[[B]] [[A]]", "", "[[A]] [[B]]", "[[A]]"]
    page = "<page><title>T</title><revision><text>{}</text></revision></page>"
    at = lambda i: dt.datetime(2026, 9, 1, 0, i)
    rows = [(i, "w", i % 2, i, at(i // 4), at(30 + i), page.format(texts[i // 2])) for i in range(18)]
    rows = [*rows[:5], *rows[7:], *rows[5:7], rows[3]]
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(0, len(rows), 5):
        spark.createDataFrame(rows[i : i + 5], FS.FEED_SCHEMA).coalesce(1).write.parquet(f"{base}/feed/part-{i}")
    for _ in range(2):  # the second run finds nothing new
        FS.run_link_events(spark, f"{base}/feed/*", f"{base}/table", f"{base}/ckpt", max_files_per_trigger=1)
    events = FS.read_link_events(spark, f"{base}/table")
    pages = collections.defaultdict(list)
    for r in sorted(events.collect(), key=lambda r: (r["event_time"], r["rev_id"])):
        pages[r["page_id"]].append(r)
    expected = plain_reverts(pages, lambda r: tuple(r["links"]))
    assert rows_of(link_reverts(events)) == expected and len(expected) >= 8


def test_daily_in_degree(spark, folder, histories):
    every = [r["event_time"].date() for rows in histories.values() for r in rows]
    count, day = collections.Counter(), min(every)
    while day <= max(every):
        end = dt.datetime.combine(day + dt.timedelta(1), dt.time())
        for rows in histories.values():
            before = [r for r in rows if r["event_time"].replace(tzinfo=None) < end]
            for target in set(B.targets(before[-1]["text"])) if before else ():
                count[day, target] += 1
        day += dt.timedelta(1)
    assert rows_of(FJ.feed_daily_in_degree(spark, folder)) == sorted(((d, t, n) for (d, t), n in count.items()), key=repr)


def plain_authors(rows, author):
    texts = [collections.Counter(r["text"].split("\n")) for r in rows]
    seen = collections.Counter()
    for no, line in enumerate(rows[-1]["text"].split("\n")):
        seen[line] += 1
        first = len(rows) - 1
        while first and texts[first - 1][line] >= seen[line]:
            first -= 1
        r = rows[first]
        yield (r["wiki"], r["page_id"], no, line, r["event_id"], r["rev_id"], r["event_time"], author(r))


def test_line_authors(spark, folder, histories):
    def author(r):
        by = ET.fromstring(r["payload"]).find("revision/contributor")
        return None if by is None else by.findtext("username") or by.findtext("ip") or None

    expected = sorted((row for rows in histories.values() for row in plain_authors(rows, author)), key=repr)
    assert rows_of(FJ.feed_line_authors(spark, folder)) == expected
    assert any(row[7] for row in expected)


REVISIONS = "event_id bigint, wiki string, page_id bigint, rev_id bigint, event_time timestamp, author string, text string"


def test_authors_with_missing_texts_and_pages_and_a_repeated_event(spark):
    at = dt.datetime(2026, 9, 1)
    edits = [(1, "w", 1, "a"), (2, "w", 1, None), (3, "w", 1, "a\nb"), (4, "w", 2, "a"), (5, "w", 2, None), (6, None, 3, "a"), (7, "w", None, "a"), (8, "w", 4, "x"), (8, "w", 4, "x")]
    df = spark.createDataFrame([(i, wiki, page, i, at, f"u{i}", text) for i, wiki, page, text in edits], REVISIONS)
    assert rows_of(line_authors(df)) == [("w", 1, 0, "a", 3, 3, at, "u3"), ("w", 1, 1, "b", 3, 3, at, "u3"), ("w", 4, 0, "x", 8, 8, at, "u8")]


def test_texts_are_stored_once_and_stay_out_of_the_sorting(spark, monkeypatch):
    seen = {"materialize": [], "gap_free_index": []}
    for name, tables in seen.items():
        monkeypatch.setattr(history, name, lambda df, *args, step=getattr(history, name), tables=tables: tables.append(df.columns) or step(df, *args))
    df = spark.createDataFrame([(1, "w", 1, 1, dt.datetime(2026, 9, 1), "u", "a")], REVISIONS)
    assert line_authors(df).count() == 1
    assert sum("text" in columns for columns in seen["materialize"]) == 1
    assert not any("text" in columns for columns in seen["gap_free_index"])


def test_moved_copied_and_restored_lines_keep_or_change_authors(spark):
    # Texts made up for the test.
    texts = ["a\nb\n", "b\na\n", "b\na\na\n\n", "a\nb", "a\na\nb\nc", ""]
    rows = [(i, "w", p, i, dt.datetime(2026, 9, 1), None if i % 3 else f"u{i}", t) for p, n in ((1, 5), (2, 6), (3, 1)) for i, t in enumerate(texts[:n], 10 * p)]
    df = spark.createDataFrame(rows, REVISIONS)
    pages = collections.defaultdict(list)
    for r in df.orderBy("event_id").collect():
        pages[r["page_id"]].append(r)
    assert rows_of(line_authors(df)) == sorted((row for p in pages.values() for row in plain_authors(p, lambda r: r["author"])), key=repr)
