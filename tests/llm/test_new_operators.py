"""Fingerprint links, table manifests and hard negatives against plain-Python versions.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from linkforge.llm import hard_negatives, manifest, simhash

WORDS = "the ship sails over a calm blue sea while seven gulls cry and one old sailor mends his torn net by lamp light".split()
CLASH = "id bigint, text string, print string, place int, node string, tree string, path string"


def clashing(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "y", None, "z") for i, t in texts], CLASH).repartition(4)


def plain_fingerprint(text: str | None, words: int = 4) -> int:
    raw = (text or "").encode().lower().split()
    grams = [b" ".join(raw[k : k + words]) for k in range(max(1, len(raw) - words + 1))] if raw else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], differing: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= differing and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_fingerprint_of_a_text_read_in_segments(monkeypatch):
    text = " ".join(random.Random(1).choices([*WORDS, "É", "日本\t", "\n\nIT"], k=3000))
    whole = simhash.fingerprint(text.encode())
    assert int.from_bytes(whole) == plain_fingerprint(text)
    monkeypatch.setattr(simhash, "SEGMENT", 40)
    assert simhash.fingerprint(text.encode()) == whole


@pytest.mark.parametrize("block", [2000, 7])
def test_fingerprints_connect_what_few_bits_separate(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    draw = random.Random(3)
    texts = [" ".join(draw.choices(WORDS, k=120)) for _ in range(25)]
    for t in texts[:20]:
        for _ in range(3):  # near copies, which lie from no bit to many bits apart
            w = t.split()
            w[draw.randrange(120)] = "changed"
            texts.append(" ".join(w))
    texts += [texts[0], texts[0].upper(), None, "", " \n", "one", "ONE", "two words", "long " * 50_000]
    rows = dict(enumerate(texts, 10))
    prints = {i: plain_fingerprint(t) for i, t in rows.items()}
    expected = components(prints, 4)
    got = {r["id"]: r for r in simhash.near_duplicates(clashing(spark, rows.items()), key="id").collect()}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == expected
    assert len(set(expected.values())) < len(set(prints.values()))


def test_no_link_is_missed_among_dense_fingerprints():
    draw = np.random.default_rng(5)
    centre = draw.integers(0, 1 << 64, 12, np.uint64)
    prints = np.unique(np.concatenate([centre, *(centre ^ (np.uint64(1) << draw.integers(0, 64, 12, np.uint64)) for _ in range(40))]))
    for _ in range(3):
        prints = np.unique(np.append(prints, prints ^ (np.uint64(1) << draw.integers(0, 64, len(prints), np.uint64))))
    bands = simhash.choose_bands(1 << 40, 4)
    keys = simhash.band_keys(prints, bands, 4)
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints) <= 4)
    assert all((keys[a] == keys[b]).any() for a, b in near[:: max(1, len(near) // 20_000)])
    place = np.zeros(len(prints), np.int64)
    label = list(range(len(prints)))

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    links = simhash.near_links(place, place - 1, prints, 4)
    for a, b in links:
        label[max(top(a), top(b))] = min(top(a), top(b))
    assert len(links) < len(prints) and all(top(int(a)) == top(int(b)) for a, b in near)


def test_fingerprints_of_empty_and_repeated_rows(spark):
    assert simhash.near_duplicates(clashing(spark, []), key="id").count() == 0
    rows = simhash.near_duplicates(clashing(spark, [(1, "a b"), (1, "a b"), (None, "a b"), (None, "c")]), key="id").collect()
    assert [r["component_id"] for r in sorted(rows, key=repr) if r["fingerprint"] == f"{plain_fingerprint('a b'):016x}"] == [1, 1, 1]
    assert len(rows) == 4


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def plain_path(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    out = []
    for nodes in levels[:-1]:
        run = at // 16 * 16
        out.append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 16])))
        at //= 16
    return out


@pytest.mark.parametrize("sizes", [[1], [16], [17, 1], [5000, 256, 257, 16, 1, 0, 2, *[1] * 30]])
def test_manifest_proofs_and_tampering(spark, sizes):
    rows = [(1_000_000 * g + i, None if g == 1 else f"Source é{g}", None if i % 5 == 0 else f"Text {i}") for g, n in enumerate(sizes) for i in range(n)]
    df = spark.createDataFrame(rows, "node bigint, tree string, row string").repartition(6)
    built = manifest.build(df, "node", "tree", ["node", "row"])
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for i, source, body in rows:
        groups[source].append((i, digest(text(i), text(body))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_levels([leaf for _, leaf in sorted(groups[s])]) for s in names]
    above = plain_levels([t[-1][0] for t in trees])
    expected = {}
    for g, s in enumerate(names):
        for at, (i, leaf) in enumerate(sorted(groups[s])):
            expected[i] = (leaf, trees[g][-1][0], above[-1][0], plain_path(trees[g], at) + plain_path(above, g))
    got = {r["key"]: (r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["path"]]) for r in manifest.proofs(built).collect()}
    assert got == expected and built.root == above[-1][0]
    copy = df.where("node != 3").withColumn("row", F.when(F.col("node") == 2, "other").otherwise(F.col("row")))
    checked = {r["key"]: r for r in manifest.verify(built, copy, "node", ["node", "row"]).collect()}
    assert {i for i, r in checked.items() if not r["verified"]} == {2, 3} & set(expected)
    assert len(checked) == len(rows) and all(r["folded_root"] == r["root"] for r in checked.values() if r["verified"])


def test_manifest_of_empty_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "s", "a"), (1, "s", "b"), (1, "s", "a"), (None, None, None)], "id bigint, source string, text string")
    built = manifest.build(df, "id", "source", ["id", "text"])
    assert manifest.verify(built, df, "id", ["id", "text"]).where("verified").count() == 4
    empty = manifest.build(df.limit(0), "id", "source", ["id", "text"])
    assert empty.root is None and manifest.proofs(empty).count() == 0


def plain_negatives(rows, positives, negatives, percent):
    usable = [(i, label, v) for i, label, v in rows if label is not None and v is not None and all(c is not None and np.isfinite(c) for c in v)]
    whole = {i: (label, [int(np.floor(c * 256)) for c in v]) for i, label, v in usable}
    out = []
    for a, (label, v) in whole.items():
        if a % 10:
            continue
        order = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (_, w) in whole.items() if i != a)
        for p, i in [(s, i) for s, i in order if whole[i][0] == label][:positives]:
            hard = [(-s, j) for s, j in order if whole[j][0] != label and percent * -p <= 100 * -s <= 100 * -p][:negatives]
            out += [(a, i, rank, j, -p, s) for rank, (s, j) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 16])
def test_hard_negatives_with_ties_and_bad_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "DEPTH", 2)
    draw = np.random.default_rng(4)
    rows = [(i, int(draw.integers(0, 3)), [float(x) for x in draw.normal(size=4)]) for i in range(250)]
    rows += [(250 + i, i % 4, [0.5, 0.5, 0.5, 0.5]) for i in range(30)] + [(290, 1, [0.0] * 4), (300, 9, [1.0, 0.0, 0.0, 0.0])]
    rows += [(310, 1, None), (320, None, [1.0] * 4), (330, 1, [1.0, None, 1.0, 1.0]), (340, 1, [float("nan")] * 4), (350, 1, [float("-inf")] * 4)]
    table = spark.createDataFrame(rows, "id bigint, label int, v array<double>").withColumn("vector", hard_negatives.quantized(F.col("v")))
    table = table.withColumn("block", F.lit("clash")).withColumn("tops", F.lit(1))
    got = sorted(map(tuple, hard_negatives.mine(table, table.where("id % 10 = 0"), 3, 4, 70).collect()))
    assert got == plain_negatives(rows, 3, 4, 70) and got
    assert hard_negatives.mine(table.limit(0), table.limit(0)).count() == 0


def test_scores_too_large_for_floating_point():
    lists = hard_negatives.SortedLists(np.arange(3), np.array([[1 << 30, 1], [1 << 30, 2], [1 << 30, 3]]))
    (ids, scores), = lists.best(np.array([1 << 30, 1]), 0, [hard_negatives.EVERYTHING], 2)
    assert ids.tolist() == [2, 1] and scores.tolist() == [(1 << 60) + 3, (1 << 60) + 2]
