"""Dump jobs at sf0.01 against plain-Python versions, plus a small hand-made dump end to end."""

from __future__ import annotations

import collections
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from linkforge.plans import dump_jobs as D
from linkforge.plans import page_file_jobs as PF
from tests import bruteforce as B
from tests.conftest import rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def plain(sf001):
    files = B.files_of(os.path.join(sf001, "dump_chunks.parquet"))
    return {"files": files, "pages": B.pages(files), "all": B.pages(files, keep_project=True)}


def test_pages(spark, sf001, plain):
    want = sorted((f, n, t, x) for f, n, t, x, _ in plain["pages"])
    assert rows_of(D.dump_pages(spark, sf001)) == sorted(want, key=repr)


def test_link_targets_and_graph(spark, sf001, plain):
    want = sorted(((f, n, t, d) for f, n, t, x, _ in plain["pages"] for d in B.targets(x)), key=repr)
    assert rows_of(D.page_link_targets_job(spark, sf001)) == want
    graph = B.link_graph(plain["pages"])
    want_adj = sorted(((t, len(v), tuple(v)) for t, v in graph.items()), key=repr)
    assert rows_of(D.dump_link_graph(spark, sf001)) == want_adj


def test_candidates_and_rejections(spark, sf001, plain):
    cands = [(f, n, i, c) for f, n, _, x, _ in plain["pages"] for i, c in enumerate(B.candidates(x))]
    assert rows_of(D.link_candidates(spark, sf001)) == sorted(cands, key=repr)
    per = collections.defaultdict(lambda: [0, set()])
    for f, n, _, c in cands:
        reason = B.target_of(c)[1]
        per[reason][0] += 1
        per[reason][1].add((f, n))
    want = sorted(((r, v[0], len(v[1])) for r, v in per.items()), key=repr)
    assert rows_of(D.link_rejections(spark, sf001)) == want


def test_piped_links_and_redirects(spark, sf001, plain):
    pat = re.compile(r"\[+([^\[\]|]*)\|[^\]]*\]")
    piped = [
        (f, n, i, m)
        for f, n, _, x, _ in plain["pages"]
        for i, m in enumerate(pat.findall("".join(ch for ch in x if ch not in B.BLANKS)))
    ]
    assert rows_of(D.piped_links(spark, sf001)) == sorted(piped, key=repr)
    red = []
    for f, n, t, x, _ in plain["pages"]:
        if x.lstrip(B.BLANKS).upper().startswith("#REDIRECT"):
            firsts = [B.target_of(c)[0] for c in B.candidates(x) if B.target_of(c)[0] is not None]
            if firsts:
                red.append((f, n, t, firsts[0]))
    assert rows_of(D.redirect_map(spark, sf001)) == sorted(red, key=repr)


def test_title_checks(spark, sf001, plain):
    by_title = collections.defaultdict(list)
    for f, n, t, _, raw in plain["pages"]:
        by_title[t].append((f, raw))
    coll = sorted(
        ((t, len(v), tuple(sorted({r for _, r in v}, key=lambda s: s.encode())), len({f for f, _ in v})) for t, v in by_title.items() if len(v) >= 2),
        key=repr,
    )
    assert rows_of(D.title_collisions(spark, sf001)) == coll
    ns = collections.defaultdict(lambda: [0, 0, 0])
    for _, _, _, x, raw in plain["all"]:
        key = raw.split(":", 1)[0] if ":" in raw else ""
        ns[key][0] += 1
        if not raw.startswith("Wikipedia:"):
            ns[key][1] += 1
            ns[key][2] += 1 if B.targets(x) else 0
    assert rows_of(D.namespace_page_counts(spark, sf001)) == sorted(((k, *v) for k, v in ns.items()), key=repr)


def test_dead_links_and_orphans(spark, sf001, plain):
    titles = {t for _, _, t, _, _ in plain["pages"]}
    edges = [(t, d) for _, _, t, x, _ in plain["pages"] for d in B.targets(x)]
    dead = collections.defaultdict(lambda: [set(), 0])
    for s, d in edges:
        if d not in titles:
            dead[d][0].add(s)
            dead[d][1] += 1
    assert rows_of(D.dump_dead_links(spark, sf001)) == sorted(((d, len(v[0]), v[1]) for d, v in dead.items()), key=repr)
    adopted = {d for s, d in edges if d != s}
    recs = collections.Counter(t for _, _, t, _, _ in plain["pages"])
    outs = collections.defaultdict(set)
    for s, d in edges:
        outs[s].add(d)
    want = sorted(((t, recs[t], len(outs[t])) for t in titles if t not in adopted), key=repr)
    assert rows_of(D.orphan_pages(spark, sf001)) == want


def test_offsets_and_scan_report(spark, sf001, plain):
    recs = B.records(plain["files"])
    assert rows_of(D.record_offsets(spark, sf001)) == sorted(((f, o, r) for f, _, r, o in recs), key=repr)
    rep = D.dump_scan_report(spark, sf001).collect()
    assert len(rep) == len(plain["files"])
    for r in rep:
        text = plain["files"][r["file"]]
        n = sum(1 for x in recs if x[0] == r["file"])
        assert r["records"] == n and r["bytes"] == len(text.encode())
        last_end = max((x[3] for x in recs if x[0] == r["file"]), default=0)
        assert r["cut_off"] == ("<page>" in text.encode()[last_end:].decode("utf-8", "ignore"))
        assert r["kept_pages"] == sum(1 for p in plain["pages"] if p[0] == r["file"])


def test_transition_matrix_weights_sum_to_one(spark, sf001, plain):
    cells = D.dump_transition_matrix(spark, sf001)
    graph = B.link_graph(plain["pages"])
    titles = sorted(graph, key=lambda s: s.encode())
    index = {t: i for i, t in enumerate(titles)}
    want = sorted(((d, index[t], 1.0 / len(v), len(titles)) for t, v in graph.items() for d in v), key=repr)
    assert rows_of(cells) == sorted((tuple(x if not isinstance(x, float) else round(x, 9) for x in w) for w in want), key=repr)
    sums = cells.groupBy("src_idx").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_page_files(spark, sf001):
    import pyarrow.parquet as pq

    t = pq.read_table(os.path.join(sf001, "page_files.parquet")).to_pandas()
    want = []
    for path, content in zip(t.path, t.content):
        body = re.sub(r"^\s*<\?xml[^>]*\?>", "", content)
        raw, text = B.parse(body.strip())
        if not raw.startswith("Wikipedia:"):
            want.append((path, B.normalize(raw), text))
    assert rows_of(PF.page_files_pages(spark, sf001)) == sorted(want, key=repr)
    graph = B.link_graph([(p, 0, t, x, None) for p, t, x in want])
    assert rows_of(PF.page_files_link_graph(spark, sf001)) == sorted(((k, len(v), tuple(v)) for k, v in graph.items()), key=repr)


# A small hand-made dump; the last record is cut off on purpose.
SMALL_DUMP = """<mediawiki>
<siteinfo><sitename>demo</sitename></siteinfo>
<page><title>Alpha</title><revision><text xml:space="preserve">[[Beta]] [[Beta|again]] [[Gamma ray]] [[Alpha]] [[Missing]]</text></revision></page>
<page><title>Beta</title><revision><text>[[Alpha]]</text></revision><revision><text>[[Leaf]] [[R &amp; D]]</text></revision></page>
<page><title>Gamma, ray</title><text>[[Alpha]]</text></page>
<page><title> Gamma ray </title><text>[[Alpha]] [[X;Y]] [[Beta#top]]</text></page>
<page><title>Leaf</title><text>no links</text></page>
<page><title>Wikipedia:About</title><text>[[Alpha]]</text></page>
<page><title>Talk:Alpha</title><text>[[Alpha]]</text></page>
<page><title>Cut</title><text>[[Alpha]]
"""


def _dump_folder(spark, text, size=37):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("dumps/demo.xml", i, text[k : k + size]) for i, k in enumerate(range(0, max(len(text), 1), size))]
    spark.createDataFrame(rows, "file string, seq int, body string").write.parquet(f"{folder}/dump_chunks.parquet")
    return folder


def test_small_dump_end_to_end(spark):
    folder = _dump_folder(spark, SMALL_DUMP)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    cells = D.dump_transition_matrix(spark, folder, out_dir=out)
    indexed = sorted(r["value"] for r in spark.read.text(f"{out}/indexed").collect())
    assert indexed == [
        "Alpha\t4;0;Alpha,Beta,Gamma_ray,Missing",
        "Beta\t4;1;Alpha,Leaf",
        "Gamma_ray\t4;2;Alpha,Alpha,Beta,X;Y",
        "Talk:Alpha\t4;3;Alpha",
    ]
    adjacency = [r["value"] for r in spark.read.text(f"{out}/adjacency").collect()]
    assert sorted(adjacency) == ["Alpha\tAlpha,Beta,Gamma_ray,Missing", "Beta\tAlpha,Leaf", "Gamma_ray\tAlpha,Alpha,Beta,X;Y", "Talk:Alpha\tAlpha"]
    got = collections.defaultdict(list)
    for r in cells.collect():
        got[r["dst"]].append((r["src_idx"], r["weight"]))
    assert {k: sorted(v) for k, v in got.items()} == {
        "Alpha": [(0, 0.25), (1, 0.5), (2, 0.25), (2, 0.25), (3, 1.0)],
        "Beta": [(0, 0.25), (2, 0.25)],
        "Gamma_ray": [(0, 0.25)],
        "Leaf": [(1, 0.5)],
        "Missing": [(0, 0.25)],
        "X;Y": [(2, 0.25)],
    }
    with pytest.raises(Exception):
        D.dump_link_graph(spark, folder, out_dir=out + "/adjacency")


def test_malformed_record_fails_and_empty_dump_is_empty(spark):
    # Made-up record with a bare ampersand, which is not well-formed XML.
    bad = _dump_folder(spark, "<mediawiki><page><title>A & B</title><text>[[X]]</text></page></mediawiki>")
    with pytest.raises(Exception):
        D.dump_link_graph(spark, bad).collect()
    empty = _dump_folder(spark, "")
    assert D.dump_link_graph(spark, empty).count() == 0
    assert D.dump_transition_matrix(spark, empty).count() == 0


def test_graph_rebuild_diff(spark, sf001, plain):
    from tests import graph_reference as R

    stored = collections.defaultdict(set)
    for t, links in R.load_adjacency(os.path.join(sf001, "adjacency_lines.parquet")):
        stored[t].update(links)
    rebuilt = {t: set(v) for t, v in B.link_graph(plain["pages"]).items()}
    key = lambda s: s.encode()
    want = []
    for t in set(stored) | set(rebuilt):
        added = sorted(rebuilt.get(t, set()) - stored.get(t, set()), key=key)
        removed = sorted(stored.get(t, set()) - rebuilt.get(t, set()), key=key)
        if added or removed:
            want.append((t, tuple(added), tuple(removed)))
    assert rows_of(D.graph_rebuild_diff(spark, sf001)) == sorted(want, key=repr)
