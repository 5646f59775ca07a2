"""The word index, moved pages and critical links against plain-Python versions."""

from __future__ import annotations

import collections
import os
import random
import tempfile
import unicodedata
import xml.etree.ElementTree as ET

import pytest

from linkforge.operators.algorithms import critical_links, index_graph
from linkforge.plans import dump_jobs as D
from linkforge.plans import feed_jobs as FJ
from linkforge.plans import graph_jobs as GJ
from linkforge.plans import search_jobs as SJ
from tests import bruteforce as B
from tests.conftest import rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def plain_critical(adjacency: dict[str, list[str]]) -> list[tuple]:
    near = collections.defaultdict(set)
    for a, targets in adjacency.items():
        for b in targets:
            if a != b:
                near[a].add(b)
                near[b].add(a)

    def part(start, a, b):
        seen, queue = {start}, [start]
        while queue:
            x = queue.pop()
            for y in near[x]:
                if y not in seen and {x, y} != {a, b}:
                    seen.add(y)
                    queue.append(y)
        return seen

    out = []
    for a in near:
        for b in near[a]:
            if a < b and b not in (one := part(a, a, b)):
                sizes = {a: len(one), b: len(part(b, a, b))}
                outer = min((a, b), key=lambda t: (sizes[t], [-x for x in t.encode()] + [1]))
                out.append((a if outer == b else b, outer, sizes[outer]))
    return sorted(out, key=repr)


def test_critical_links_of_the_dump(spark, folder):
    adjacency = {r["title"]: r["links"] for r in D.resolved_link_graph(spark, folder).collect()}
    assert rows_of(GJ.critical_links(spark, folder)) == plain_critical(adjacency)


def test_critical_links_of_made_up_graphs(spark):
    draw = random.Random(6)
    links = [(f"p{i:02}", f"p{i + 1:02}") for i in range(39)]  # a long chain, whose middle link leaves equal parts
    links += [("c0", "c1"), ("c1", "c2"), ("c2", "c0"), ("c2", "d0"), ("d0", "d1"), ("d1", "d2"), ("d2", "d0"), ("d0", "c2"), ("d1", "d1")]
    links += [(f"r{draw.randrange(60)}", f"r{draw.randrange(60)}") for _ in range(65)]
    adjacency = collections.defaultdict(list)
    for a, b in links:
        adjacency[a].append(b)
    got = critical_links(index_graph(spark.createDataFrame(list(adjacency.items()), "title string, links array<string>")))
    expected = plain_critical(adjacency)
    assert rows_of(got) == expected
    assert ("p19", "p20", 20) in expected and ("c2", "d0", 3) in expected
    assert critical_links(index_graph(spark.createDataFrame([], "title string, links array<string>"))).count() == 0


def lower_words(text: str) -> list[str]:
    return "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text).lower().split(" ")


def test_search_index(spark, folder):
    count, titled = collections.Counter(), set()
    for _, _, title, text, _ in B.pages(B.files_of(os.path.join(folder, "dump_chunks.parquet"))):
        count.update((w, title) for w in lower_words(text) if w)
        titled.update((w, title) for w in lower_words(title) if w)
    ranks = dict(rows_of(GJ.dump_pagerank(spark, folder)))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/index"
    got = {(r["word"], r["title"]): r for r in SJ.search_index(spark, folder, path).collect()}
    assert set(got) == set(count) | titled
    for key, r in got.items():
        assert (r["in_title"], r["occurrences"]) == (key in titled, count[key])
        assert r["rank"] == (pytest.approx(ranks[key[1]], rel=1e-3) if key[1] in ranks else None)
    word = max(count, key=count.get)[0]
    found = SJ.find_word(spark, path, word.upper())
    assert {r["title"] for r in found.collect()} == {t for w, t in got if w == word}
    assert "PushedFilters: [IsNotNull(word), EqualTo(word" in found._jdf.queryExecution().toString()


def test_moved_pages(spark, folder):
    files, old = B.files_of(os.path.join(folder, "dump_chunks.parquet")), set()
    linking = collections.defaultdict(set)
    for f, _, record, _ in B.records(files):
        raw, text = B.parse(record)
        if raw.startswith("Wikipedia:"):
            continue
        for t in B.targets(text):
            linking[t].add(B.normalize(raw))
        number = ET.fromstring(record).findtext("id")
        if number:
            old.add((f.split("/")[-2], int(number), B.normalize(raw)))
    new = {(r["wiki"], r["page_id"]): r["title"] for r in FJ.current_links_of(spark, folder).collect()}
    now = collections.defaultdict(set)
    for page, title in [*new.items(), *(((w, i), t) for w, i, t in old if (w, i) not in new)]:
        now[title].add(page)
    expected = [(w, i, t, new[w, i], len(linking[t]), bool(now[t] - {(w, i)})) for w, i, t in old if new.get((w, i), t) != t]
    assert rows_of(SJ.moved_pages(spark, folder)) == sorted(expected, key=repr)
