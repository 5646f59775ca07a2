"""Removal of byte strings that an earlier document already holds.

A batch of documents is turned into sparse suffix arrays.  Every window of
``LENGTH`` bytes belongs to the suffix at its least-hashed short string, the
window's head, so equal windows always belong to suffixes with equal heads.
Each suffix keeps the stretch of text that its windows cover.  The arrays are
split into shards by head; a shard is scanned together with the shards of
earlier batches, and windows are compared only among suffixes whose heads meet.

The arrays of earlier batches form levels.  Levels of about equal size are
merged, so their number grows with the logarithm of the number of batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.llm.shingles import mix
from linkforge.session import materialize

LENGTH = 50
HEAD = 8
#: Source text of one step of a task, and about that of one shard.
STEP = 4 << 20
SHARD = 4 << 20
#: Windows that are compared at once, unless one head has more.
WINDOWS = 1 << 19
#: Bytes that a suffix takes in a shard, on average; documents in the sample that hold a frequent head, at least.
STRETCH = 75
HITS = 25
#: Stands for the place of the head in a stretch that is one window of a frequent head.
ALONE = 255
SHARDS_SCHEMA = "shard int, kind int, data binary"
#: Rows of a level: suffixes of a shard, and one row with the number of shards and the frequent heads it was made with.
SUFFIXES, SETTINGS = 0, 2
#: Where eight-byte words begin that together cover a window.
WORDS = (*range(0, LENGTH - 8, 8), LENGTH - 8)


def eights(x: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the end."""
    x = np.concatenate([x, np.zeros(LENGTH + 8, np.uint8)]).astype(np.uint64)
    for k in (1, 2, 4):
        x = x[:-k] | x[k:] << np.uint64(8 * k)
    return x


def window_hashes(eight: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the windows that start at ``at``."""
    out = np.zeros(len(at), np.uint64)
    for k in WORDS:
        out = mix(out + eight[at + k])
    return out


def differ(eight: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the windows at ``one`` and at ``other`` differ in any byte."""
    out = np.zeros(len(one), bool)
    for k in WORDS:
        out |= eight[one + k] != eight[other + k]
    return out


def dealt(doc: np.ndarray, parts: int) -> np.ndarray:
    """The part that handles a document; ids at even distances spread too."""
    return (mix(doc.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def head_hashes(eight: np.ndarray) -> np.ndarray:
    """Hashes of heads, which are eight bytes long."""
    return mix(eight * np.uint64(0x9E3779B97F4A7C15))


def joined(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions of stretches, one after another."""
    return np.repeat(start - np.append(0, np.cumsum(size)[:-1])[: len(size)], size) + np.arange(int(size.sum()))


def suffixes(x: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes of joined texts: where they begin, and start of the first and of the last window they own.

    ``ends`` are the ends of the texts; no window crosses one.  Also returns :func:`eights`.
    """
    eight = eights(x)
    none = np.zeros(0, np.int64)
    if len(x) < LENGTH:
        return none, none, none, eight
    head = head_hashes(eight[: len(x) - HEAD + 1])
    low = np.uint64((1 << 24) - 1)
    least = head & ~low | np.arange(len(head), dtype=np.uint64)
    wide, heads = 1, LENGTH - HEAD + 1
    while 2 * wide <= heads:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    if wide < heads:
        least = np.minimum(least[: len(least) - (heads - wide)], least[heads - wide :])
    allowed = np.ones(len(least), bool)
    for k in range(1, LENGTH):
        cut = ends - k
        allowed[cut[(cut >= 0) & (cut < len(allowed))]] = False
    start = np.flatnonzero(allowed)
    if not len(start):
        return none, none, none, eight
    owner = (least[start] & low).astype(np.int64)
    new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(start, prepend=-9) != 1))
    return owner[new], start[new], start[np.append(new[1:], len(start)) - 1], eight


def pack(*columns: np.ndarray) -> bytes:
    sizes = np.array([len(c) * c.itemsize for c in columns], np.int64)
    return zstandard.ZstdCompressor(level=3).compress(b"".join([sizes.tobytes(), *(c.tobytes() for c in columns)]))


def unpack(data: bytes, *kinds: type) -> list[np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompress(data)
    sizes = np.frombuffer(raw, np.int64, len(kinds))
    at = len(kinds) * 8 + np.concatenate([[0], np.cumsum(sizes)])
    return [np.frombuffer(raw[a:b], kind) for a, b, kind in zip(at, at[1:], kinds)]


def split(owner: np.ndarray, kind: int, *columns: np.ndarray, text: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> Iterator[tuple[int, int, bytes]]:
    """Pack rows by their shard; ``text`` adds stretches, given by the joined texts, their starts and lengths."""
    order = np.argsort(owner, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
        if len(part):
            more = []
            if text is not None:
                x, start, size = text
                more = [x[joined(start[part], size[part])]]
            yield int(owner[part[0]]), kind, pack(*(c[part] for c in columns), *more)


def _steps(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Join texts to steps of bounded size: bytes, ends, documents, and where each piece begins in its document.

    A longer text is cut into pieces that overlap so that every window lies in one.
    """
    parts, docs, begins, held = [], [], [], 0
    for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
        raw = (value.as_py() or "").encode("utf-8", "surrogatepass")
        for at in range(0, max(1, len(raw) - LENGTH + 1), STEP):
            piece = raw[at : at + STEP + LENGTH - 1]
            parts.append(piece)
            docs.append(doc)
            begins.append(at)
            held += len(piece)
            if held >= STEP:
                yield np.frombuffer(b"".join(parts), np.uint8), np.cumsum(list(map(len, parts))), np.array(docs, np.int64), np.array(begins, np.int64)
                parts, docs, begins, held = [], [], [], 0
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), np.cumsum(list(map(len, parts))), np.array(docs, np.int64), np.array(begins, np.int64)


def _texts(df: DataFrame, key: str, text: str) -> DataFrame:
    return df.where(F.col(f"`{key}`").isNotNull()).select(F.col(f"`{key}`").cast("bigint").alias("doc"), F.col(f"`{text}`").alias("text"))


def frequent_heads(df: DataFrame, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """Heads whose suffixes alone would fill a shard, by a sample of documents.

    Their windows are dealt out one by one.  This decides how work is spread,
    not what is found.  The sample grows with the table, and there is none
    while no head can be that frequent.
    """
    texts = _texts(df, key, text)
    rows = texts.select("doc").count()
    share = 3 * SHARD / (STRETCH * max(1, rows))
    if share >= 1:
        return np.zeros(0, np.uint64)
    picked = texts.where(F.pmod(F.xxhash64("doc", F.lit(7)), F.lit(1 << 40)) < int(min(1.0, 2 * HITS / share / rows) * (1 << 40)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, ends, docs, _ in _steps(batch):
                at, first, _, eight = suffixes(x, ends)
                pairs = np.unique(np.stack([head_hashes(eight[at]), docs[np.searchsorted(ends, first, "right")].view(np.uint64)]), axis=1)
                found, n = np.unique(pairs[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1])], names=["head", "n"])

    counts = picked.mapInArrow(run, "head bigint, n bigint").groupBy("head").agg(F.sum("n").alias("n"))
    return np.sort(np.array([r["head"] for r in counts.where(F.col("n") >= HITS).collect()], np.int64).view(np.uint64))


def suffix_arrays(df: DataFrame, shards: int, frequent: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Sparse suffix arrays of a batch, split into shards.

    Inside a step, a stretch that several documents share is sent on for the
    smallest one only; for the others it is already known to be repeated.
    """
    shared = df.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value
        for batch in batches:
            for x, ends, docs, begins in _steps(batch):
                at, first, last, eight = suffixes(x, ends)
                if not len(at):
                    continue
                head = head_hashes(eight[at])
                hot = np.isin(head, often)
                each = joined(first[hot], last[hot] - first[hot] + 1)
                head = np.concatenate([head[~hot], window_hashes(eight, each)])
                place = np.concatenate([(at - first)[~hot], np.full(len(each), ALONE)]).astype(np.uint8)
                first, last = np.concatenate([first[~hot], each]), np.concatenate([last[~hot], each])
                piece = np.searchsorted(ends, first, "right")
                doc, begin = docs[piece], begins[piece] + first - np.where(piece > 0, ends[piece - 1], 0)
                size = last - first + LENGTH
                # A stretch is shorter than two windows, so its first and last window and its size determine it.
                same = mix(window_hashes(eight, first) + mix(window_hashes(eight, last) + size.astype(np.uint64)))
                order = np.lexsort((doc, same))
                new = np.diff(same[order], prepend=~same[order[:1]]) != 0
                again = np.flatnonzero(~new)  # equal by hash; only equal bytes count
                here, back = order[again], order[again - 1]
                new[again] = (size[here] != size[back]) | differ(eight, first[here], first[back]) | differ(eight, last[here], last[back])
                start = np.flatnonzero(new)
                smallest = np.empty(len(doc), np.int64)
                smallest[order] = np.repeat(doc[order[start]], np.diff(np.append(start, len(order))))
                send, known = np.flatnonzero(doc == smallest), np.flatnonzero(doc > smallest)
                rows = [
                    *split((head[send] % np.uint64(shards)).astype(np.int64), 0, doc[send], begin[send], size[send].astype(np.uint8), place[send], text=(x, first[send], size[send])),
                    *split(dealt(doc[known], shards), 1, doc[known], begin[known], begin[known] + size[known]),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.binary()), strict=True)], names=["shard", "kind", "data"])

    return _texts(df, key, text).mapInArrow(run, SHARDS_SCHEMA)


def heads_of(x: np.ndarray, start: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Head hashes of packed stretches."""
    alone = np.flatnonzero(place == ALONE)
    at = start + np.where(place == ALONE, 0, place)
    out = head_hashes(sum(x[at + k].astype(np.uint64) << np.uint64(8 * k) for k in range(HEAD)))
    for low in range(0, len(alone), WINDOWS // LENGTH):
        some = alone[low : low + WINDOWS // LENGTH]
        windows = eights(x[joined(start[some], np.full(len(some), LENGTH))])
        out[some] = window_hashes(windows, np.arange(len(some)) * LENGTH)
    return out


def repeated_windows(doc: np.ndarray, size: np.ndarray, place: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that a smaller document also holds: suffix number, first and last window in its stretch.

    Equal windows have equal heads, so heads are taken some at a time, which
    bounds the memory for their windows.
    """
    size = size.astype(np.int64)
    start = np.append(0, np.cumsum(size)[:-1])
    head = heads_of(x, start, place)
    order = np.lexsort((doc, head))
    group = np.cumsum(np.diff(head[order], prepend=~head[order[:1]]) != 0) - 1
    low = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(order))
    meets = doc[order[low[:-1]]] != doc[order[low[1:] - 1]]
    order, group = order[meets[group]], group[meets[group]]
    ends = np.append(np.flatnonzero(np.diff(group)) + 1, len(group))
    windows = np.cumsum(size[order] - LENGTH + 1)
    found, at = [[np.zeros(0, np.int64)] * 3], 0
    while at < len(order):
        most = (windows[at - 1] if at else 0) + WINDOWS
        fits = np.searchsorted(windows[ends - 1], most, "right")
        stop = int(ends[max(fits - 1, np.searchsorted(ends, at, "right"))])
        found.append(_repeated_among(np.sort(order[at:stop]), doc, start, size, x))
        at = stop
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _repeated_among(chosen: np.ndarray, doc: np.ndarray, start: np.ndarray, size: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`repeated_windows` of the ``chosen`` suffixes."""
    x, count = x[joined(start[chosen], size[chosen])], size[chosen] - LENGTH + 1
    start = np.append(0, np.cumsum(size[chosen])[:-1])[: len(chosen)]
    owner = np.repeat(np.arange(len(chosen)), count)
    place = np.arange(len(owner)) - np.repeat(np.append(0, np.cumsum(count)[:-1])[: len(count)], count)
    eight, at = eights(x), start[owner] + place
    window = window_hashes(eight, at)
    order = np.argsort(window)
    again = np.flatnonzero(np.diff(window[order]) == 0)
    if differ(eight, at[order[again]], at[order[again + 1]]).any():  # different strings share a hash, so sort by bytes
        order = np.lexsort([eight[at + k] for k in WORDS])
        window[order] = np.append(0, np.cumsum(differ(eight, at[order[1:]], at[order[:-1]])))
    begin = np.flatnonzero(np.diff(window[order], prepend=~window[order[:1]]) != 0) if len(order) else order
    docs = doc[chosen][owner]
    earlier = np.zeros(len(owner), bool)
    if len(order):
        earlier[order] = docs[order] > np.repeat(np.minimum.reduceat(docs[order], begin), np.diff(np.append(begin, len(order))))
    hit = np.flatnonzero(earlier)
    first = np.flatnonzero((np.diff(hit, prepend=-9) != 1) | (np.diff(owner[hit], prepend=-1) != 0))
    end = np.append(first[1:], len(hit))[: len(first)] - 1
    return chosen[owner[hit[first]]], place[hit[first]], place[hit[end]]


def repeated_ranges(batch: DataFrame, levels: list[DataFrame], parts: int) -> DataFrame:
    """Byte ranges of a batch's documents that smaller documents of the batch or of any level hold: ``(shard, data)`` by document."""

    def scan(table: pa.Table) -> pa.Table:
        suffix, known = [], []
        for new, kind, data in zip(table["new"].to_pylist(), table["kind"].to_pylist(), table["data"], strict=True):
            if kind:
                known.append(unpack(data.as_py(), np.int64, np.int64, np.int64))
            else:
                columns = unpack(data.as_py(), np.int64, np.int64, np.uint8, np.uint8, np.uint8)
                suffix.append((*columns, np.full(len(columns[0]), new)))
        if suffix:
            doc, begin, size, place, x, new = map(np.concatenate, zip(*suffix, strict=True))
            which, first, last = repeated_windows(doc, size, place, x)
            which, first, last = which[new[which]], first[new[which]], last[new[which]]
            known.append([doc[which], begin[which] + first, begin[which] + last + LENGTH])
        doc, low, high = map(np.concatenate, zip(*known, strict=True))
        rows = list(split(dealt(doc, parts), 0, doc, low, high))
        return pa.table({"part": pa.array([r[0] for r in rows], pa.int32()), "data": pa.array([r[2] for r in rows], pa.binary())})

    new = batch.withColumn("new", F.lit(True))
    old = [level.where(F.col("kind") == SUFFIXES).withColumn("new", F.lit(False)) for level in levels]
    return reduce(DataFrame.union, old, new).groupBy("shard").applyInArrow(scan, "part int, data binary")


def settings(level: DataFrame) -> tuple[int, np.ndarray]:
    """The number of shards and the frequent heads that a level was made with."""
    row = level.where(F.col("kind") == SETTINGS).first()
    return row["shard"], unpack(bytes(row["data"]), np.uint64)[0]


def aligned(level: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Suffixes of a level as if it had been made with the ``frequent`` heads, which include its own.

    Windows of heads that have become frequent since are dealt out one by one, so
    they lie where equal windows of later batches are looked for.
    """
    shards, own = settings(level)
    fresh = np.setdiff1d(frequent, own)
    rows = level.where(F.col("kind") == SUFFIXES)
    if not len(fresh):
        return rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, data in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
                doc, begin, size, place, x = unpack(data.as_py(), np.int64, np.int64, np.uint8, np.uint8, np.uint8)
                length = size.astype(np.int64)
                start = np.append(0, np.cumsum(length)[:-1])
                hot = np.isin(heads_of(x, start, place), fresh) & (place != ALONE)
                out = [(shard, SUFFIXES, data.as_py())]
                if hot.any():
                    count = length[hot] - LENGTH + 1
                    each, owner = joined(start[hot], count), np.repeat(np.flatnonzero(hot), count)
                    target = (window_hashes(eights(x), each) % np.uint64(shards)).astype(np.int64)
                    one = np.full(len(each), LENGTH)
                    cold = ~hot
                    out = [
                        *split(np.full(int(cold.sum()), shard), SUFFIXES, doc[cold], begin[cold], size[cold], place[cold], text=(x, start[cold], length[cold])),
                        *split(target, SUFFIXES, doc[owner], begin[owner] + each - start[owner], one.astype(np.uint8), np.full(len(each), ALONE, np.uint8), text=(x, each, one)),
                    ]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), (pa.int32(), pa.int32(), pa.binary()), strict=True)], names=["shard", "kind", "data"])

    return rows.mapInArrow(run, SHARDS_SCHEMA)


def add_level(levels: list[DataFrame], df: DataFrame, shards: int, key: str = "doc_id", text: str = "text", frequent: np.ndarray | None = None) -> list[DataFrame]:
    """Store the suffix arrays of a batch of documents as a new level and merge levels of about equal size.

    All levels need the same number of ``shards``.  Each keeps the frequent heads
    it was made with (by default those of its batch), so batches with different
    ones still meet.
    """
    size = lambda level: level.agg(F.coalesce(F.sum(F.length("data")), F.lit(0))).first()[0]

    def stored(rows: DataFrame, heads: np.ndarray) -> DataFrame:
        return materialize(rows.union(df.sparkSession.createDataFrame([(shards, SETTINGS, bytearray(pack(heads)))], SHARDS_SCHEMA)), "level")

    heads = frequent_heads(df, key, text) if frequent is None else frequent
    now, levels = stored(suffix_arrays(df, shards, heads, key, text).where(F.col("kind") == SUFFIXES), heads), list(levels)
    while levels and size(levels[-1]) < 2 * size(now):
        last = levels.pop()
        heads = np.union1d(heads, settings(last)[1])
        now = stored(aligned(last, heads).union(aligned(now, heads)).repartition("shard").sortWithinPartitions("shard"), heads)
    return [*levels, now]


def total_bytes(df: DataFrame, text: str = "text") -> int:
    return df.agg(F.coalesce(F.sum(F.octet_length(F.col(f"`{text}`"))), F.lit(0))).first()[0]


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", levels: list[DataFrame] = ()) -> DataFrame:
    """Remove every byte covered by a ``LENGTH``-byte string that also starts in a document with a smaller key.

    Earlier documents are those of ``df`` and of ``levels``, which
    :func:`add_level` keeps.  Strings are compared byte by byte, and judged on the texts as given.  Returns ``key``, ``kept`` (the
    remaining bytes, which need not be whole characters), ``n_bytes``,
    ``n_removed`` and ``n_spans``.  Null texts are empty; keys are unique
    non-negative integers, and rows with a null key are left out.
    """
    whole = total_bytes(df, text)
    parts = whole // SHARD + 1
    made = [settings(level) for level in levels]
    heads = reduce(np.union1d, [own for _, own in made], frequent_heads(df, key, text))
    batch = suffix_arrays(df, made[0][0] if made else parts, heads, key, text)
    ranges = repeated_ranges(batch, [aligned(level, heads) for level in levels], parts)

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            packed = [tool.compress((t.as_py() or "").encode("utf-8", "surrogatepass")) for t in batch.column(1)]
            part = pa.array(dealt(np.asarray(batch.column(0)), parts), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary()), part], names=["doc", "text", "part"])

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        tool, out = zstandard.ZstdDecompressor(), []
        pieces = [unpack(d.as_py(), np.int64, np.int64, np.int64) for d in found["data"]]
        doc, low, high = map(np.concatenate, zip(*pieces, strict=True)) if pieces else [np.zeros(0, np.int64)] * 3
        order = np.lexsort((low, doc))
        doc, low, high = doc[order], low[order], high[order]
        for number, packed in zip(texts["doc"].to_pylist(), texts["text"], strict=True):
            raw = tool.decompress(packed.as_py())
            a, b = np.searchsorted(doc, [number, number + 1])
            depth = np.zeros(len(raw) + 1, np.int64)
            np.add.at(depth, low[a:b], 1)
            np.add.at(depth, high[a:b], -1)
            gone = np.cumsum(depth)[:-1] > 0
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes() if a < b else raw
            out.append((number, kept, len(raw), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        return pa.table({n: pa.array([o[i] for o in out], k) for i, (n, k) in enumerate(zip(("doc", "kept", "n_bytes", "n_removed", "n_spans"), kinds, strict=True))})

    texts = _texts(df, key, text).mapInArrow(shrink, "doc bigint, text binary, part int")
    done = texts.groupBy("part").cogroup(ranges.groupBy("part")).applyInArrow(cut, "doc bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    return done.withColumnRenamed("doc", key)
