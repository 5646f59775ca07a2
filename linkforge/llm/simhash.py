"""Near-duplicate texts by SimHash fingerprints, compared through pivot distance tables.

A text's fingerprint has 64 bits; two texts are linked if few bits differ.
Fingerprints meet where they agree on some bands of bits: however the differing
bits fall, enough bands stay equal, so no link is missed.  At the meeting place
each fingerprint gets a row of Hamming distances to fixed reference
fingerprints, the pivots.  Two fingerprints with ``d`` differing bits have rows
that differ by at most ``d`` in every coordinate, so most pairs go after a look
at their rows, and only the rest is compared bit by bit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.llm.groups import connected_groups
from linkforge.session import materialize

SEED = 42
PIVOTS = np.random.default_rng(11).integers(0, 1 << 64, 16, np.uint64)
#: Bytes of a text whose words are held at a time.
SEGMENT = 1 << 20
#: Fingerprints of one meeting place that are compared in one task, and of all places together.
BLOCK, PACK = 2000, 50_000
_BLANK = re.compile(rb"[\x20\x09-\x0D]")


def _segments(raw: bytes) -> Iterator[bytes]:
    at = 0
    while at < len(raw):
        cut = _BLANK.search(raw, at + SEGMENT)
        stop = cut.start() if cut else len(raw)
        yield raw[at:stop]
        at = stop


def fingerprint(text: bytes | None, words: int = 4) -> bytes:
    """The fingerprint of a UTF-8 text as 8 bytes, highest bit first.

    A bit is set if it is set in over half of the hashes of all ``words``-word
    shingles, repeats included.  A text with fewer words is one shingle; one
    without words has fingerprint zero.
    """
    count, n, held = np.zeros(64, np.int64), 0, []

    def add(found: list[bytes], width: int) -> int:
        joined = b" ".join(found)
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
        starts = np.append(0, ends[:-1] + 1)[: len(found) - width + 1].tolist()
        grams = map(joined.__getitem__, map(slice, starts, ends[width - 1 :].tolist()))
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, grams, repeat(SEED))), np.uint8)
        count[:] += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        return len(starts)

    for segment in _segments((text or b"").lower()):  # on bytes, this changes A-Z alone
        held += segment.split()
        if len(held) >= words:
            n += add(held, words)
            held = held[len(held) - words + 1 :]
    if not n and held:
        n = add(held, len(held))
    return np.packbits(count * 2 > n).tobytes()


def choose_bands(fingerprints: int, differing: int, together: int = 32) -> int:
    """How many bands of bits to cut, so that about ``together`` unrelated fingerprints meet at most."""
    bands = differing + 2
    while bands < 16 and fingerprints > together * 2 ** (64 * (bands - differing) / bands):
        bands += 1
    return bands


def band_keys(prints: np.ndarray, bands: int, differing: int) -> np.ndarray:
    """For each fingerprint the meeting places: a hash for every choice of ``bands - differing`` bands."""
    edges = np.linspace(0, 64, bands + 1).astype(int)
    masks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    out = []
    for number, chosen in enumerate(combinations(masks, bands - differing)):
        x = (prints & np.uint64(sum(chosen))) + np.uint64(number)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15 + 2 * number)
        out.append(x ^ (x >> np.uint64(29)))
    return np.stack(out, axis=1)


def near_links(place: np.ndarray, side: np.ndarray, prints: np.ndarray, differing: int) -> list[tuple[int, int]]:
    """Row pairs that connect all rows of equal ``place`` and other ``side`` with at most ``differing`` bits between them.

    ``side`` is -1 where all rows of a place are compared.  Pairs that others
    already connect are left out, so there are fewer pairs than rows.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int16)
    order = np.lexsort((table[:, 0], place))
    place, side, prints, table = place[order], side[order], prints[order], table[order]
    group, links = np.arange(len(order)), []

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return int(i)

    left, step = np.arange(len(order)), 1
    while len(left := left[left + step < len(order)]):
        right = left + step
        # Rows are sorted by the first pivot's distance: once it differs too much, it does so for all later rows.
        left = left[(place[left] == place[right]) & (table[right, 0] - table[left, 0] <= differing)]
        a = left[(side[left] < 0) | (side[left] != side[left + step])]
        a = a[group[a] != group[a + step]]
        a = a[np.abs(table[a] - table[a + step]).max(axis=1, initial=0) <= differing]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= differing]
        for i in a.tolist():
            one, two = top(i), top(i + step)
            if one != two:
                group[max(one, two)] = min(one, two)
                links.append((int(order[i]), int(order[i + step])))
        if len(a):
            while not np.array_equal(up := group[group], group):
                group = up
        step += 1
    return links


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", differing: int = 4, words: int = 4) -> DataFrame:
    """Fingerprint every text and connect those whose fingerprints differ in at most ``differing`` bits.

    Returns one row per row of ``df``: the integer ``key``, ``fingerprint`` (16
    lowercase hex digits) and ``component_id``, the smallest key reached over
    links, its own included.  Null, empty and blank texts have fingerprint zero
    and are linked like any other.  Repeated keys keep a row each; rows with a null
    key link others but never name a component, unless all its keys are null.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column(1).cast(pa.large_binary())
            prints = np.frombuffer(b"".join(fingerprint(t.as_py(), words) for t in raw), ">u8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], names=["id", "print"])

    source = df.select(F.col(f"`{key}`").cast("bigint").alias("id"), F.col(f"`{text}`").alias("text"))
    described = materialize(source.mapInArrow(describe, "id bigint, print bigint"), "fingerprints")
    classes = materialize(described.groupBy("print").agg(F.min("id").alias("first")), "fingerprint-classes")
    total = classes.count()
    bands = choose_bands(total, differing)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.asarray(batch.column(0))
            places = band_keys(prints.view(np.uint64), bands, differing).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(prints, places.shape[1])), pa.array(places.ravel())], names=["print", "place"])

    met = materialize(classes.select("print").mapInArrow(meet, "print bigint, place bigint"), "meeting-places")
    sizes = met.groupBy("place").agg(F.count("*").alias("n")).where("n > 1")
    # A crowded place is cut into chunks, and every two chunks meet in a task of their own.
    chunks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = met.join(sizes, "place").select("print", "place", chunks.alias("chunks"), F.pmod(F.xxhash64("print"), chunks).cast("int").alias("chunk"))
    placed = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
    one, two = F.least("chunk", "other"), F.greatest("chunk", "other")
    packs = total * len(list(combinations(range(bands), differing))) // PACK + 1
    placed = placed.select(
        "print",
        F.when(F.col("chunks") > 1, F.xxhash64("place", one, two)).otherwise(F.col("place")).alias("place"),
        F.when(one == two, F.lit(-1)).otherwise(F.col("chunk")).alias("side"),
        F.when(F.col("chunks") > 1, F.xxhash64("place", one, two)).otherwise(F.pmod(F.xxhash64("place"), F.lit(packs))).alias("pack"),
    )

    def compare(table: pa.Table) -> pa.Table:
        prints = np.asarray(table["print"])
        found = near_links(np.asarray(table["place"]), np.asarray(table["side"]), prints.view(np.uint64), differing)
        rows = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": prints[rows[:, 0]], "b": prints[rows[:, 1]]})

    links = materialize(placed.groupBy("pack").applyInArrow(compare, "a bigint, b bigint"), "fingerprint-links")
    groups = connected_groups(links.distinct()).withColumnRenamed("id", "print")
    joined = materialize(classes.join(groups, "print", "left").select("print", "first", F.coalesce("label", "print").alias("label")), "labelled")
    named = joined.join(joined.groupBy("label").agg(F.min("first").alias("component_id")), "label").select("print", "component_id")
    return described.join(named, "print").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
