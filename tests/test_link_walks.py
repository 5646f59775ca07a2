"""Redirects, link wording, link history, index joins from files and closeness, against plain-Python versions."""

from __future__ import annotations

import collections
import os
import tempfile

import pytest

from linkforge.operators.links import follow_redirects
from linkforge.plans import dump_jobs as D
from linkforge.plans import feed_jobs as FJ
from linkforge.plans import stored_graph as S
from tests import bruteforce as B
from tests import graph_reference as R
from tests.conftest import norm, rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def pages(folder):
    return B.pages(B.files_of(os.path.join(folder, "dump_chunks.parquet")))


def test_redirect_chains_and_circles(spark):
    hops = {f"r{i}": f"r{i + 1}" for i in range(11)} | {"a": "b", "b": "a", "into": "a", "self": "self", "one": "End"}
    got = dict(rows_of(follow_redirects(spark.createDataFrame(list(hops.items()), "title string, to string"))))
    assert got == {f"r{i}": "r11" for i in range(11)} | {"one": "End"}


def test_resolved_link_graph(spark, folder, pages):
    first = collections.defaultdict(list)
    for _, _, title, text, _ in pages:
        found = [t for t in (B.target_of(c)[0] for c in B.candidates(text)) if t is not None]
        first[title].append(found[0] if found and text.lstrip(B.BLANKS).upper().startswith("#REDIRECT") else None)
    hops = {t: min(v, key=str.encode) for t, v in first.items() if None not in v}
    want = collections.defaultdict(list)
    for _, _, title, text, _ in pages:
        if title in hops:
            continue
        ends = set()
        for at in B.targets(text):
            seen = set()
            while at in hops and at not in seen:
                seen.add(at)
                at = hops[at]
            if at in first and at not in hops:
                ends.add(at)
        want[title] += ends
    expected = [(t, len(v), tuple(sorted(v, key=str.encode))) for t, v in want.items() if v]
    assert rows_of(D.resolved_link_graph(spark, folder)) == sorted(expected, key=repr)


def test_anchor_dictionary(spark, folder, pages):
    count, on = collections.Counter(), collections.defaultdict(set)
    for file, no, _, text, _ in pages:
        for c in B.candidates(text):
            dst = B.target_of(c)[0]
            shown = c[:-1].split("|", 1)[1] if "|" in c else c[:-1][2 if c.startswith("[[") else 1 :]
            if dst is not None and shown:
                count[shown, dst] += 1
                on[shown, dst].add((file, no))
    total = collections.Counter()
    for (shown, _), n in count.items():
        total[shown] += n
    want = [norm((a, d, n, len(on[a, d]), n / total[a])) for (a, d), n in count.items()]
    assert rows_of(D.anchor_dictionary(spark, folder)) == sorted(want, key=repr)


def test_link_history(spark, folder):
    from linkforge.operators.feed import with_targets

    per_page = collections.defaultdict(dict)
    for r in sorted(with_targets(FJ.valid_of(spark, folder)).collect(), key=lambda r: (r["event_time"], r["rev_id"], r["event_id"])):
        per_page[r["wiki"], r["page_id"]][r["event_time"]] = set(r["links"])
    want = []
    for page, moments in per_page.items():
        since = {}
        for at, links in moments.items():
            want += [(*page, dst, since.pop(dst), at) for dst in set(since) - links]
            since |= {dst: at for dst in links - set(since)}
        want += [(*page, dst, start, None) for dst, start in since.items()]
    assert rows_of(FJ.feed_link_history(spark, folder)) == sorted(map(norm, want), key=repr)


def test_merged_graph_and_its_ranks(spark, folder, pages):
    current = FJ.current_links_of(spark, folder).collect()
    updated = {r["title"] for r in current}
    before = B.link_graph(pages)
    merged = {t: list(v) for t, v in before.items() if t not in updated}
    for r in current:
        if r["links"]:
            merged.setdefault(r["title"], []).extend(r["links"])
    want = [(t, len(v), tuple(sorted(v, key=str.encode))) for t, v in merged.items()]
    assert rows_of(FJ.dump_feed_merged_graph(spark, folder)) == sorted(want, key=repr)
    old, new = R.pagerank(list(before.items())), R.pagerank(list(merged.items()))
    got = {r["node"]: r for r in FJ.feed_rank_shift(spark, folder).collect()}
    assert set(got) == set(old) | set(new)
    for node, r in got.items():
        for have, exact in ((r["rank_before"], old.get(node)), (r["rank_after"], new.get(node))):
            assert (have is None) == (exact is None) and (have is None or abs(have - exact) <= 1e-3 * exact), node


def test_index_join_of_text_files(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{out}/lines.txt", "w", encoding="utf-8") as fh:
        fh.write("!_all-links_\tA,B,A\nA\tx,y,x\nA\tx\nC\tz\tq\nno tab\n")
    rows = rows_of(S.keyed_files_index_join(spark, f"{out}/lines.txt", f"{out}/joined"))
    assert rows == sorted([("A", 2, ("x", "y", "x")), ("B", 1, None), ("C", None, ("z\tq",)), ("no tab", None, ("",))], key=repr)
    lines = [r["value"] for r in spark.read.text(f"{out}/joined").collect()]
    assert sorted(lines) == ["A\t2:x,y,x", "B\t1:null", "C\tnull:z\tq", "no tab\tnull:"]


def test_harmonic_centrality_within_bounds(spark, folder):
    into = collections.defaultdict(set)
    nodes = set()
    for r in S.adjacency_read(spark, folder).collect():
        nodes |= {r["title"], *r["links"]}
        for dst in r["links"]:
            into[dst].add(r["title"])
    got = dict(rows_of(S.approx_harmonic_centrality(spark, folder)))
    assert set(got) == nodes
    close = 0
    for node in nodes:
        seen, edge, far, exact = {node}, {node}, 0, 0.0
        while edge:
            edge, far = {s for d in edge for s in into[d]} - seen, far + 1
            seen |= edge
            exact += len(edge) / far
        off = abs(got[node] - exact)
        assert off <= max(1, 0.2 * exact), node
        close += off <= 0.1 * exact + 1e-9
    assert close >= 0.95 * len(nodes)
