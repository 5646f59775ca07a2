"""The corpus operators against plain-Python versions, on small rows with odd ones among them.

All texts, vectors and pages are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkforge.llm import bpe, exact_dedup, language, line_dedup, mixing, near_dups, suffix_dedup, topk, toxicity, warc
from linkforge.llm.cuckoo import CuckooFilter
from linkforge.llm.shingles import choose_bands
from linkforge.session import work_path
from pyspark.sql import functions as F

WORDS = "the ship sails over a calm blue sea while seven gulls cry and one old sailor mends his torn net by lamp light".split()
SCHEMA = "doc_id bigint, text string, lang string, n_lines string"


def texts(n: int = 60) -> list[str | None]:
    draw = random.Random(5)
    body = [" ".join(draw.choices(WORDS, k=draw.randint(8, 60))) for _ in range(n)]
    shared = "This line stands in many documents, word for word."
    body += [body[0], body[0].replace(" ", "\t ", 1), body[1] + " more words here", *(f"{b}\n{shared}\n{b[::-1]}" for b in body[:5])]
    return [*body, None, "", " \n ", "é", "long " * 30_000, "\n".join([shared.upper()] * 3), "<|endoftext|> a  b 日本語😀\x00"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 9 == 0 else "en", "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def plain():
    return {i: t or "" for i, t in enumerate(texts())}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_bpe_equals_the_tokenizers_library(docs, plain, empty):
    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    vocabulary = bpe.read_vocabulary()
    encoded = bpe.encode_texts(docs, vocabulary)
    both = {r["doc_id"]: r for r in bpe.decode_ids(encoded, vocabulary).collect()}
    digests = {r["doc_id"]: r for r in bpe.round_trip_digests(docs, vocabulary).collect()}
    for i, text in plain.items():
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert both[i]["token_ids"] == ids and both[i]["decoded"] == theirs.decode(ids, skip_special_tokens=False)
        assert (digests[i]["n_tokens"], digests[i]["ids_sha256"], digests[i]["decoded_sha256"]) == (len(ids), sha(",".join(map(str, ids))), sha(text))
    assert bpe.encode_texts(empty, vocabulary).count() == 0


def test_bpe_random_words_and_segments(monkeypatch):
    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own, draw = bpe.BytePairCodec(bpe.read_vocabulary()), random.Random(1)
    pieces = ["a", "b", " ", "  ", "\n", "ing", "the", "'s", "é", "日", "1", "!!", "<|endoftext|>", " ", "_"]
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 30)))
        assert own.encode(text) == theirs.encode(text, add_special_tokens=False).ids, text
    many = ["".join(draw.choices(pieces, k=draw.randint(0, 9))) for _ in range(3000)] + [None, "", "x" * 300 + " y"]
    assert [ids for _, ids in own.encode_parts(filter(None, many))] == [theirs.encode(t, add_special_tokens=False).ids for t in many if t]
    monkeypatch.setattr(bpe, "SEGMENT_CHARS", 50)
    monkeypatch.setattr(bpe, "GROUP_CHARS", 200)
    monkeypatch.setattr(bpe, "CACHE_WORDS", 100)
    long = " ".join(filter(None, many))
    assert own.encode(long) == theirs.encode(long, add_special_tokens=False).ids
    own.forget()
    word = "".join(draw.choices("abcdefghij", k=5000))
    assert own.encode(word) == theirs.encode(word, add_special_tokens=False).ids


def test_toxicity_sees_through_spelling(spark, empty):
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices(WORDS, k=30)) + (" you blockhead" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    odd = ["one bl0ckhead here", "a b l o c k h e a d", "blockheeeead", "the calm sea", "", None]
    got = [r["score"] for r in toxicity.score_texts(spark.createDataFrame(list(enumerate(odd)), "i int, text string").coalesce(1), model).orderBy("i").collect()]
    assert min(got[:3]) > 0.5 > max(got[3:]) and all(0 <= s <= 1 for s in got)
    # Disguised spellings made up for the test.
    spelled = ["y o u b l o c k h e a d", "a b l o c k h e a d.", '"b l o c k h e a d"', "(y 0 u b l 0 c k h e a d!)"]
    assert min(map(model.score, spelled)) > 0.5
    long = ["bl" + "o" * 60 + "ckhead", "b l " + "o " * 60 + "c k h e a d"]
    assert min(map(model.score, long)) > 0.5
    none = toxicity.train(empty, empty.withColumn("toxic", F.lit(None).cast("int")))
    assert none.score("anything") == 0.5


def test_toxicity_classifier_has_tasks_by_number_of_examples(spark, monkeypatch):
    """Each task sends a number for every stem in every step, so there are only as many as the examples fill."""
    tasks = []
    fit = toxicity.LogisticRegression.fit
    monkeypatch.setattr(toxicity.LogisticRegression, "fit", lambda self, df: tasks.append(df.rdd.getNumPartitions()) or fit(self, df))
    rows = [(["idiot"], 1, 3.0), ([], 0, 9.0), (["sea"], 0, 4.0), (["idiot", "sea"], 1, 1.0), (["sea"], 1, 1.0), ([], 1, 1.0)]
    examples = spark.createDataFrame(rows, "found array<string>, label int, n double").repartition(6)
    one, bias = toxicity.fit_logistic(examples, ["idiot", "sea"])
    monkeypatch.setattr(toxicity, "EXAMPLES_PER_TASK", 2)
    more, same_bias = toxicity.fit_logistic(examples, ["idiot", "sea"])
    assert tasks == [1, 4]
    assert one == pytest.approx(more, rel=1e-4) and bias == pytest.approx(same_bias, rel=1e-4) and one["idiot"] > 1


def test_toxicity_learns_from_every_labelled_text(spark):
    # Made-up insults, each in only three of many labelled texts.
    insults = [f"zog{a}{b}" for a in "aeiou" for b in "kmp"]
    rare = F.when(F.col("id") < 3 * len(insults), F.element_at(F.array(*map(F.lit, insults)), (F.col("id") % len(insults) + 1).cast("int"))).otherwise("calm")
    labelled = spark.range(45_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("the sea "), rare).alias("text"), (F.col("id") < 3 * len(insults)).cast("int").alias("toxic"))
    model = toxicity.train(labelled, labelled)
    assert model.weights.keys() >= set(insults)
    assert min(model.score(f"the {word}") for word in insults) > model.score("the calm sea")


def test_exact_copies(docs, plain, empty):
    normal = {i: __import__("re").sub(r"[ \t-\r]+", " ", t) for i, t in plain.items()}
    groups = defaultdict(list)
    for i, t in normal.items():
        groups[t].append(i)
    expected = {(i, min(groups[t]), len(groups[t]), i == min(groups[t]), sha(t)) for i, t in normal.items()}
    assert {tuple(r) for r in exact_dedup.copy_groups(docs).collect()} == expected
    assert {tuple(r) for r in exact_dedup.copy_groups(docs, piece=100).collect()} == expected  # copies spread over many runs
    assert exact_dedup.copy_groups(empty).count() == 0


def test_ordinary_copies_meet_in_the_sorted_run(docs, plain):
    runs = exact_dedup.sorted_runs(docs).collect()
    sizes = Counter(bytes(r["digest"]) for r in runs)
    assert len(runs) == len(plain) and max(sizes.values()) > 1
    assert all(r["n"] == sizes[bytes(r["digest"])] and not r["split"] for r in runs)


def test_top_k_is_exact_with_ties_and_bad_vectors(spark):
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.normal(size=8)]) for i in range(300)] + [(300 + i, [0.5] * 8) for i in range(30)]
    rows += [(400, None), (401, [float("nan")] * 8), (402, [1.0, None]), (403, [float("inf")] * 8)]
    vectors = spark.createDataFrame(rows, "id bigint, v array<double>").select("id", topk.quantized(F.col("v")).alias("vector"))
    got = sorted(map(tuple, topk.top_k(vectors, vectors.where("id % 20 = 0"), 5).collect()))
    ids, x = np.arange(330), np.floor(64 * np.array([r[1] for r in rows[:330]])).astype(int)
    expected = []
    for q in range(0, 330, 20):
        score = x @ x[q]
        best = [j for j in np.lexsort((ids, -score)) if j != q][:5]
        expected += [(q, k + 1, int(j), int(score[j])) for k, j in enumerate(best)]
    assert got == expected


def test_top_k_never_sends_copied_queries_through_the_driver(spark):
    vectors = spark.range(300).select("id", F.array(F.col("id") % 7, F.lit(300), -F.col("id")).alias("vector"))
    found = topk.top_k(vectors, vectors.where("id % 50 = 0"), 2)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r["vec_id"] for r in found.where("query_id = 50 and rank = 1").collect()} == {299}


def plain_chances(texts: list[bytes], before: bytes, order: int) -> list[float]:
    """Chance of each byte after ``before`` by escape method C with exclusion."""
    if order < 0:
        return [1 / 256] * 256
    below = plain_chances(texts, before, order - 1)
    padded = [b"\0\0\0" + t for t in texts]
    seen = Counter(t[i] for t in padded for i in range(3, len(t)) if t[i - order : i] == before[3 - order :])
    if not seen:
        return below
    total, left = seen.total() + len(seen), sum(p for s, p in enumerate(below) if s not in seen)
    return [seen[s] / total if s in seen else below[s] * len(seen) / total / left for s in range(256)]


def test_code_lengths_equal_a_plain_version_for_many_languages():
    draw = random.Random(6)
    texts = {f"l{i:02}": [bytes(draw.choices(range(40 + i, 190 + i), k=400)), b"abcabcabd"] for i in range(50)}
    rows = [(name, int.from_bytes((b"\0\0\0" + t)[i : i + 4]), 1) for name, own in texts.items() for t in own for i in range(len(t))]
    counts = Counter((name, gram) for name, gram, _ in rows)
    table = pa.table({"lang": [k[0] for k in counts], "gram": [k[1] for k in counts], "n": list(counts.values())})
    model = language.compile_model(table)
    assert len(model.shown[3].keys) == len(counts)  # nothing seen is left out
    text = texts["l07"][0][:20] + b"abcabz\xff"
    got = model.code_lengths([text])[0]
    for i in (0, 7, 49):
        padded = b"\0\0\0" + text
        chances = [plain_chances(texts[f"l{i:02}"], padded[k - 3 : k], 3)[padded[k]] for k in range(3, len(padded))]
        assert got[i] == pytest.approx(-np.log2(chances).sum())
    assert got.argmin() == 7


def test_language_held_out(spark, empty):
    draw = random.Random(4)
    other = "el barco navega sobre un mar azul mientras siete gaviotas gritan".split()
    rows = [(i, " ".join(draw.choices((WORDS, other)[i % 2], k=12)), ("en", "es")[i % 2]) for i in range(300)]
    model = language.train(spark.createDataFrame(rows[:200], "doc_id bigint, text string, lang string"))
    test = spark.createDataFrame([*rows[200:], (900, None, "en"), (901, "12 + 3", "en"), (902, "", "en")], "doc_id bigint, text string, lang string")
    got = {r["doc_id"]: r for r in language.identify(test, model).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows[200:])
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (900, 901, 902))
    # Every text is coded with exact lengths, also when it is longer than a block.
    sample = [t.encode() for _, t, _ in rows[200:220]] + ["é".encode() * 700_000, b"x"]
    together = model.code_lengths(sample)
    assert np.array_equal(together[:20], np.array([model.code_lengths([t])[0] for t in sample[:20]]))
    assert together.shape == (22, 2) and np.isfinite(together).all()
    assert language.train(empty) is None and language.identify(test, None).where("lang_pred = 'und'").count() == test.count()


def without_repeated_lines(plain: dict[int, str]) -> dict[int, str]:
    held = defaultdict(set)
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower()
    long = lambda line: len(line.strip(" \t\n\v\f\r")) >= 20
    for i, t in plain.items():
        for line in filter(long, t.split("\n")):
            held[key(line)].add(i)
    gone = lambda i, line: long(line) and len(held[key(line)]) >= 3 and max(held[key(line)]) != i
    return {i: "\n".join(line for line in t.split("\n") if not gone(i, line)) for i, t in plain.items()}


@pytest.mark.parametrize("small", [False, True])
def test_repeated_lines_go_and_come_back_after_deletion(spark, docs, plain, empty, monkeypatch, small):
    if small:  # filters too large for every task, and more repeated lines than the shards take
        monkeypatch.setattr(line_dedup, "FILTER_BYTES", 0)
        monkeypatch.setattr(line_dedup, "SHARD_LINES", 1)
        monkeypatch.setattr(line_dedup, "SHARDS", 1)
    index = line_dedup.add_documents(line_dedup.new_index(spark), docs)
    got = line_dedup.drop_repeated_lines(index, docs)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == without_repeated_lines(plain)
    ends = [max(plain), max(plain) - 1, 63, 64, 65]
    index = line_dedup.delete_documents(index, docs.where(F.col("doc_id").isin(ends)))
    left = {i: t for i, t in plain.items() if i not in ends}
    got = line_dedup.drop_repeated_lines(index, docs.where(~F.col("doc_id").isin(ends)))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == without_repeated_lines(left)
    assert line_dedup.drop_repeated_lines(line_dedup.add_documents(line_dedup.new_index(spark), empty), empty).count() == 0


def test_cuckoo_filter_forgets_only_what_it_should():
    keys = [hashlib.blake2b(bytes([i % 256, i // 256]), digest_size=16).digest() for i in range(3000)]
    held = CuckooFilter(2000)
    assert all(map(held.add, keys[:2000])) and all(map(held.remove, keys[:500]))
    rows = np.frombuffer(b"".join(keys), np.uint8).reshape(-1, 16)
    assert held.may_hold(rows[500:2000]).all() and held.may_hold(rows[2000:]).mean() < 0.01


def all_heads(plain: dict[int, str]) -> np.ndarray:
    raw = [t.encode() for t in plain.values()]
    at, _, _, eight = suffix_dedup.suffixes(np.frombuffer(b"".join(raw), np.uint8), np.cumsum(list(map(len, raw))))
    return np.unique(suffix_dedup.head_hashes(eight[at]))


@pytest.mark.parametrize(("levels", "frequent"), [(0, ()), (2, (0, 0)), (2, (1, 0)), (2, (0, 1))])
def test_repeated_bytes(docs, plain, levels, frequent):
    seen, expected = set(), {}
    for i, t in sorted(plain.items()):
        raw, own = t.encode(), set()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 49):
            if raw[k : k + 50] in seen:
                gone[k : k + 50] = True
            own.add(raw[k : k + 50])
        seen |= own
        expected[i] = (np.frombuffer(raw, np.uint8)[~gone].tobytes(), int(gone.sum()))
    stored, batch = [], docs
    for low in range(levels):  # earlier documents come in batches of their own
        part = docs.where((F.col("doc_id") >= low * 20) & (F.col("doc_id") < low * 20 + 20))
        heads = all_heads(plain)[:: 3 - low] if frequent[low] else None  # levels made with different frequent heads
        stored = suffix_dedup.add_level(stored, part, 3, frequent=heads)
        batch = docs.where(F.col("doc_id") >= low * 20 + 20)
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_removed"]) for r in suffix_dedup.remove_repeats(batch, levels=stored).collect()}
    assert got == {i: e for i, e in expected.items() if i >= levels * 20}


def test_equal_hashes_of_different_strings_remove_nothing(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "window_hashes", lambda eight, at: np.full(len(at), 7, np.uint64))
    strings = [b"8 bytes!" + bytes([c]) * 42 for c in b"abab"]
    which, first, last = suffix_dedup.repeated_windows(np.arange(4), np.full(4, 50, np.uint8), np.zeros(4, np.uint8), np.frombuffer(b"".join(strings), np.uint8))
    assert (which.tolist(), first.tolist(), last.tolist()) == ([2, 3], [0, 0], [0, 0])


def test_windows_of_a_large_shard_are_compared_in_bounded_memory():
    rng = np.random.default_rng(5)
    once = rng.integers(97, 123, (60_000, 90), dtype=np.uint8)
    x = np.concatenate([once, once]).ravel()
    doc, size, place = np.repeat([1, 2], 60_000), np.full(120_000, 90, np.uint8), np.full(120_000, 41, np.uint8)
    tracemalloc.start()
    which, first, last = suffix_dedup.repeated_windows(doc, size, place, x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(which) == list(range(60_000, 120_000))
    assert set(first) == {0} and set(last) == {40}
    assert peak < 15 * len(x)


def test_mixing_reaches_its_targets(spark, empty):
    rows = [(i, "big" if i % 3 else f"s{i % 4}", None if i % 50 == 0 else ("en", "fr")[i % 7 == 0]) for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, lang string")
    targets = {"source": {"big": 0.4}, "lang": {"en": 0.6, "fr": 0.3}}
    mixed = mixing.mix_to_targets(df, targets, F.lit(10)).cache()
    whole = mixed.agg(F.sum("mix_weight")).first()[0]
    for column, value, share in (("source", "big", 0.4), ("lang", "en", 0.6), ("lang", "fr", 0.3)):
        assert mixed.where(F.col(column) == value).agg(F.sum("mix_weight")).first()[0] / whole == pytest.approx(share, abs=1e-6)
    kept = mixed.where("mix_kept")
    assert kept.where("source = 'big'").count() / kept.count() == pytest.approx(0.4, abs=0.05)
    assert mixing.mix_to_targets(empty, {"lang": {"en": 1.0}}, F.lit(1)).count() == 0


def test_one_rare_row_does_not_set_the_draw(spark):
    rows = [(i, "big" if i % 4 else "small", "en" if i % 3 else "fr", 50) for i in range(4000)]
    kept = []
    for more in ([], [(4000, "new", "en", 5)]):
        df = spark.createDataFrame(rows + more, "doc_id bigint, source string, lang string, n int")
        targets = mixing.tempered_targets(df, ["source", "lang"], F.col("n"))
        mixed = mixing.mix_to_targets(df, targets, F.col("n"), nearest=True)
        kept.append(mixed.agg(F.avg("mix_probability")).first()[0])
    assert kept[1] == pytest.approx(kept[0], abs=0.002)


@pytest.mark.parametrize("one_task", [0, 1_000_000])
def test_each_of_many_sources_is_mixed(spark, monkeypatch, one_task):
    monkeypatch.setattr(mixing, "ONE_TASK", one_task)
    rows = [(i, f"s{i % 300}", "en" if i % 7 else None, 10 + i % 300 // 100 * 5) for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n int")
    targets = mixing.tempered_targets(df, ["source", "lang"], F.col("n"), power=0.5)
    drawn = mixing.mix_to_targets(df, targets, F.col("n")).groupBy("source").agg(F.sum(F.col("n") * F.col("mix_weight")).alias("n")).collect()
    flat = {f"s{i}": (10 + i // 100 * 5) ** 0.5 for i in range(300)}
    whole = sum(r["n"] for r in drawn)
    assert {r["source"]: r["n"] / whole for r in drawn} == pytest.approx({s: x / sum(flat.values()) for s, x in flat.items()}, rel=1e-4)


def test_near_copies_against_all_pairs(spark, empty):
    draw = random.Random(8)
    body = [draw.choices(WORDS, k=80) for _ in range(40)]
    for i in range(40):  # one or more words changed in each copy
        copy = list(body[i % 10])
        for _ in range(i // 10):
            copy[draw.randrange(80)] = "changed"
        body.append(copy)
    rows = dict(enumerate([" ".join(b) for b in body] + ["short text", "short text", "", None]))
    grams = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for i, t in rows.items()}
    links = Counter()
    for i in rows:
        for j in rows:
            if i != j and grams[i] and len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j]):
                links[i] += 1
    got = near_dups.near_duplicates(spark.createDataFrame(list(rows.items()), "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["n_links"] for r in got} == {i: links[i] for i in rows}
    assert near_dups.near_duplicates(empty).count() == 0
    bands, size = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**size) ** bands >= 0.999


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 1000)
    big = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 200
    rows = {1: big, 2: big, 3: "tiny", 4: "tiny", 5: None, 6: "", 7: big + "x"}
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://example.com/{i} \n", h) for i, h in rows.items()], "page_id bigint, url string, html string")
    table = warc.read_archives(warc.write_archives(warc.payload_chunks(warc.archive_records(pages)), work_path(spark, "warc"))).collect()
    assert {r["record_id"]: r["refers_to"] for r in table if r["record_type"] == "revisit"} == {1: 2}
    for i, html in rows.items():
        raw, own = (html or "").encode(), sorted((r for r in table if r["record_id"] == i), key=lambda r: r["chunk"])
        assert own[-1]["last"] and (own[-1]["payload_bytes"], own[-1]["payload_digest"]) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert i == 1 or b"".join(bytes(r["data"]) for r in own) == raw

def test_rows_without_a_key_are_dropped_before_the_shuffle(spark):
    """Few marks make keys share bits; repeated and null keys behave as in a plain join."""
    from linkforge.llm.jobs import rows_with_keys

    docs = spark.range(-2000, 2000).select(F.when(F.col("id") != 7, F.col("id")).alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = spark.range(0, 900, 3).union(spark.range(3, 5)).select(F.when(F.col("id") != 9, F.col("id")).alias("doc_id"), (F.col("id") % 2).alias("toxic"))
    for marks in (64, 1 << 17):
        found = rows_with_keys(docs, labels, "doc_id", marks)
        assert sorted(found.collect()) == sorted(docs.join(labels, "doc_id").collect())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "bitmap_construct_agg" in plan


def test_triples_never_span_two_texts():
    pieces = [b" ab ", b"  ", b" ", b" 1d10t ", b"   "]
    expected = np.zeros(64**3, int)
    for piece in pieces:
        for a, b, c in zip(*(toxicity.CLASSES[list(piece[i:])] for i in range(3)), strict=False):
            expected[(a * 64 + b) * 64 + c] += 1
    assert (toxicity.count_triples(pieces) == expected).all()
    assert not toxicity.count_triples([b"  "]).any()
