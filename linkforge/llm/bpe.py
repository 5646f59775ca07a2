"""Byte-level BPE encoding and decoding of whole texts.

Each word is first cut greedily into the longest vocabulary entries.  A cut is
the true BPE result exactly when every pair of neighbouring tokens survives
merging, so all neighbouring pairs of many words are tested together with
numpy, and only words with a failing pair are merged step by step.

The vocabulary is the content of a ``tokenizers`` JSON file with a byte-level
BPE model.  It is read once where the job starts and sent to the tasks, so the
executors need no copy of the file.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of byte-level BPE vocabularies.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A single blank between two other characters always starts a new word.
CUT = re.compile(r"(?<=\S) (?=\S)")
SEGMENT_CHARS = 1 << 20
#: Characters of short texts or of segments that are encoded together.
GROUP_CHARS = 1 << 20
#: Words kept from one group to the next, about 30 MB of them at most.
CACHE_WORDS = 100_000
#: Bytes up to which words are handled together; longer ones go one by one.
SHORT = 100
NEVER_RANK = 1 << 40
NEVER = np.int64(NEVER_RANK)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encodes and decodes with the vocabulary and merges of one tokenizer file."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model, symbols = data["model"], byte_symbols()
        raw = {t: bytes(symbols[c] for c in t) for t in model["vocab"] if all(c in symbols for c in t)}
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        size = max([*model["vocab"].values(), *self.special.values()]) + 1
        self.token_bytes: list[bytes] = [b""] * size
        for token, i in model["vocab"].items():
            self.token_bytes[i] = raw.get(token, token.encode())
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.byte_id = [0] * 256
        for token, b in raw.items():
            if len(b) == 1:
                self.byte_id[b[0]] = model["vocab"][token]

        vocab = model["vocab"]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        several_ways = set()
        for r, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            i, j, made = vocab[a], vocab[b], vocab[a + b]
            self.merges.setdefault((i, j), (r, made))
            if self.rank[made] >= 0:
                several_ways.add(made)
            else:
                self.rank[made], self.left[made], self.right[made] = r, i, j
        keys = np.array([i * size + j for i, j in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        ranks, made = np.array(list(self.merges.values()), np.int64).reshape(-1, 2).T
        self.pair_ranks, self.pair_made = np.append(ranks[order], NEVER), np.append(made[order], 0)
        self.size = size
        # A token that merging would not produce from its own bytes, or that has
        # more than one derivation, is never proposed.
        own = {raw[t]: i for t, i in vocab.items() if t in raw and i not in several_ways and t not in self.special}
        self.proposals = {b: i for b, i in own.items() if len(b) == 1 or self.merge(b) == [i]}
        #: The length of the longest token by its first three bytes.
        self.reach: dict[bytes, int] = {}
        for b in self.proposals:
            self.reach[b[:3]] = max(len(b), self.reach.get(b[:3], 0))
        self._index_prefixes()
        self.numerals = list(map(str, range(size)))
        self.words: dict[str, tuple[int, ...]] = {}
        self.forget()

    def forget(self) -> None:
        """Drop the words kept for reuse."""
        self.words = {token: (i,) for token, i in self.special.items()}

    def _index_prefixes(self) -> None:
        """Number all prefixes of tokens: ``steps`` leads from a prefix and a byte to the next prefix, ``ends`` holds its token or -1."""
        number = {b"": 0}
        for token in self.proposals:
            for stop in range(1, len(token) + 1):
                number.setdefault(token[:stop], len(number))
        ends, keys = np.full(len(number), -1), np.zeros(len(number), np.int64)
        for prefix, i in number.items():
            ends[i] = self.proposals.get(prefix, -1)
            keys[i] = number[prefix[:-1]] * 256 + prefix[-1] if prefix else np.iinfo(np.int64).max
        order = np.argsort(keys)
        self.steps, self.next_prefix, self.ends = keys[order], order, ends

    # -- words ---------------------------------------------------------------

    def propose_all(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Cut many short words greedily into the longest tokens: all tokens, and how many each word has."""
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        stop = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        at = np.append(0, stop[:-1])
        open_words, owners, tokens = np.flatnonzero(at < stop), [], []
        while len(open_words):  # one token of every word that has bytes left
            place, end = at[open_words], stop[open_words]
            token, after, prefix = np.full(len(place), -1), place + 1, np.zeros(len(place), np.int64)
            live = np.arange(len(place))
            while len(live):
                key = prefix[live] * 256 + data[place[live]]
                found = np.searchsorted(self.steps, key)
                known = self.steps[found] == key
                live, reached = live[known], self.next_prefix[found[known]]
                prefix[live] = reached
                place[live] += 1
                whole = self.ends[reached] >= 0
                token[live[whole]], after[live[whole]] = self.ends[reached[whole]], place[live[whole]]
                live = live[place[live] < end[live]]
            owners.append(open_words)
            tokens.append(token)
            at[open_words] = after
            open_words = open_words[after < end]
        owner = np.concatenate(owners or [stop[:0]])
        return np.concatenate(tokens or [stop[:0]])[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def propose(self, word: bytes) -> list[int]:
        """Cut a word greedily into the longest tokens."""
        known, reach, out, at, end = self.proposals, self.reach, [], 0, len(word)
        if word in known:
            return [known[word]]
        while at < end:
            stop = min(end, at + reach.get(word[at : at + 3], 2))
            while stop > at + 1 and word[at:stop] not in known:
                stop -= 1
            out.append(known.get(word[at:stop], self.byte_id[word[at]]))
            at = stop
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each token of ``a`` followed by that of ``b`` stays as it is.

        Both tokens are taken apart at their common border, latest merge first.
        The pair fails if a merge across the border would have come before the
        merges that closed the pieces on either side; of equal merges the
        leftmost comes first.
        """
        a, b = a.copy(), b.copy()
        until_a, until_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        good, live = np.ones(len(a), bool), np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            key = x * self.size + y
            at = np.searchsorted(self.pair_keys, key)
            across = np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)
            fails = (across < NEVER) & (across < until_a[live]) & (across <= until_b[live])
            good[live[fails]] = False
            made_x, made_y = self.rank[x], self.rank[y]
            on = ~fails & (np.maximum(made_x, made_y) >= 0)
            first = on & (made_x > made_y)
            second = on & ~first
            i, j = live[first], live[second]
            until_a[i], a[i] = made_x[first], self.right[x[first]]
            until_b[j], b[j] = made_y[second], self.left[y[second]]
            live = live[on]
        return good

    def merge(self, word: bytes) -> list[int]:
        """Merge a word's bytes step by step, lowest rank first, leftmost first."""
        if len(word) > SHORT:
            return self.merge_long(word)
        ids, merges, none = [self.byte_id[b] for b in word], self.merges, (NEVER_RANK, 0)
        ranks = [merges.get(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks))[0] < NEVER_RANK:
            i = ranks.index(best)
            ids[i : i + 2] = [best[1]]
            del ranks[i]
            if i:
                ranks[i - 1] = merges.get((ids[i - 1], best[1]), none)
            if i < len(ranks):
                ranks[i] = merges.get((best[1], ids[i + 1]), none)
        return ids

    def merge_long(self, word: bytes) -> list[int]:
        """The same with a queue, for words so long that scanning them for every merge would be slow."""
        ids = [self.byte_id[b] for b in word]
        merges, end = self.merges, len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(m[0], i, ids[i], ids[i + 1], m[1]) for i in range(end - 1) if (m := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, i, x, y, made = heapq.heappop(queue)
            j = after[i]
            if ids[i] != x or j >= end or ids[j] != y:
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[i] < end:
                before[after[i]] = i
                if m := merges.get((made, ids[after[i]])):
                    heapq.heappush(queue, (m[0], i, made, ids[after[i]], m[1]))
            if before[i] >= 0 and (m := merges.get((ids[before[i]], made))):
                heapq.heappush(queue, (m[0], before[i], ids[before[i]], made, m[1]))
        return [i for i in ids if i >= 0]

    def merge_all(self, words: list[bytes]) -> list[list[int]]:
        """The same for many words at once: each round joins the first pair of every word that can still merge."""
        ids = np.array(self.byte_id, np.int64)[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), list(map(len, words)))
        done = [(owner[:0], ids[:0])]

        def look(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Rank and result of the merge of each token with the next one of its word."""
            after = np.minimum(at + 1, len(ids) - 1)
            key = ids[at] * self.size + ids[after]
            found = np.searchsorted(self.pair_keys, key)
            known = (self.pair_keys[found] == key) & (owner[after] == owner[at]) & (after > at)
            return np.where(known, self.pair_ranks[found], NEVER), self.pair_made[found]

        rank, made = look(np.arange(len(ids)))
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            live = lowest < NEVER
            done.append((owner[~live], ids[~live]))
            hit = np.flatnonzero(live & (rank == lowest))
            hit = hit[np.diff(owner[hit], prepend=-1) > 0]
            ids[hit] = made[hit]
            live[hit + 1] = False
            place = (np.cumsum(live) - 1)[hit]
            ids, owner, rank, made = ids[live], owner[live], rank[live], made[live]
            near = np.zeros(len(ids), bool)  # only pairs next to a merge have changed
            near[place] = near[np.maximum(place - 1, 0)] = True
            changed = np.flatnonzero(near)
            rank[changed], made[changed] = look(changed)
        owner, ids = (np.concatenate(d) for d in zip(*done, strict=True))
        ids = ids[np.argsort(owner, kind="stable")].tolist()
        ends = np.cumsum(np.bincount(owner, minlength=len(words))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """Encode words of the split pattern: propose, test all pairs at once, merge what fails."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        long = {i: self.propose(w) for i, w in enumerate(raw) if len(w) > SHORT}
        flat, lengths = self.propose_all([b"" if i in long else w for i, w in enumerate(raw)] if long else raw)
        if long:
            lengths[list(long)] = list(map(len, long.values()))
            every = np.zeros(int(lengths.sum()), np.int64)
            is_long = np.zeros(len(raw), bool)
            is_long[list(long)] = True
            is_long = np.repeat(is_long, lengths)
            every[is_long], every[~is_long] = list(chain.from_iterable(long.values())), flat
            flat = every
        owner = np.repeat(np.arange(len(raw)), lengths)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        bad = inner[~self.compatible(flat[inner], flat[inner + 1])]
        ends, ids = np.cumsum(lengths).tolist(), flat.tolist()
        cuts = [ids[a:b] for a, b in zip([0, *ends], ends)]
        failing = np.unique(owner[bad]).tolist()
        together = [i for i in failing if i not in long] if len(failing) > 20 else []
        for i, merged in zip(together, self.merge_all([raw[i] for i in together]), strict=True):
            cuts[i] = merged
        for i in set(failing).difference(together):
            cuts[i] = self.merge(raw[i])
        return list(map(tuple, cuts))  # the garbage collector passes over tuples of numbers

    # -- texts ---------------------------------------------------------------

    def split(self, text: str) -> list[str]:
        """The words of a text; special tokens are words of their own, which the pattern alone never gives."""
        if self.special_split and self.special_split.search(text):
            parts = self.special_split.split(text)
            return [w for k, p in enumerate(parts) for w in ([p] if k % 2 else WORD.findall(p))]
        return WORD.findall(text)

    def encode_group(self, segments: list[str]) -> list[list[int]]:
        """Encode segments together, so that their new words are handled at once."""
        split = list(map(self.split, segments))
        if len(self.words) > CACHE_WORDS:
            self.forget()
        new = list(set().union(*split).difference(self.words))
        self.words.update(zip(new, self.encode_words(new), strict=True))
        return [list(chain.from_iterable(map(self.words.__getitem__, words))) for words in split]

    def encode_parts(self, texts: Iterable[str | None]) -> Iterator[tuple[int, list[int]]]:
        """Number of the text and token ids of its next segment, for all segments of all texts in order."""
        owners, group, held = [], [], 0
        for i, text in enumerate(texts):
            for segment in self.segments(text) if text else ():
                owners.append(i)
                group.append(segment)
                held += len(segment)
                if held >= GROUP_CHARS:
                    yield from zip(owners, self.encode_group(group), strict=True)
                    owners, group, held = [], [], 0
        yield from zip(owners, self.encode_group(group), strict=True)

    def segments(self, text: str) -> Iterator[str]:
        """Cut a long text where a new word is sure to start, so memory stays bounded."""
        at = 0
        while len(text) - at > SEGMENT_CHARS and (cut := CUT.search(text, at + SEGMENT_CHARS)):
            if self.special_split:
                edge = text[max(at, cut.start() - 64) : cut.start() + 64]
                if self.special_split.search(edge):
                    break
            yield text[at : cut.start()]
            at = cut.start()
        yield text[at:]

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a whole text; null counts as empty."""
        return list(chain.from_iterable(ids for _, ids in self.encode_parts([text])))

    def decode_bytes(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))

    def decode(self, ids: Iterable[int] | None) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        return self.decode_bytes(ids or ()).decode("utf-8", "replace")

    def digests(self, texts: list[str | None]) -> list[tuple[int, str, str]]:
        """For each text its token count, SHA-256 of the comma-joined ids, and SHA-256 of the decoded text."""
        state = [[0, hashlib.sha256(), hashlib.sha256()] for _ in texts]
        for i, ids in self.encode_parts(texts):
            n, of_ids, of_text = state[i]
            if ids:
                of_ids.update(("," * bool(n) + ",".join(map(self.numerals.__getitem__, ids))).encode())
                of_text.update(self.decode(ids).encode())
                state[i][0] = n + len(ids)
        return [(n, of_ids.hexdigest(), of_text.hexdigest()) for n, of_ids, of_text in state]


@lru_cache(maxsize=2)
def codec(spec: str) -> BytePairCodec:
    """One codec per Python worker and vocabulary."""
    return BytePairCodec(spec)


def read_vocabulary(path: str | None = None) -> str:
    """Content of a tokenizer file; by default byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _with_columns(df: DataFrame, text: str, vocabulary: str, made: dict[str, str], function) -> DataFrame:
    """Replace or add the columns ``made`` from one column, batch by batch."""
    keep = [c for c in df.columns if c not in made]
    source = "__source"
    frame = df.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias(source))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema[:-1]), *(f"`{c}` {t}" for c, t in made.items())])
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                columns = function(own, part.column(part.num_columns - 1))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], names=[*keep, *made])
        own.forget()  # the worker lives on and serves other stages

    return frame.mapInArrow(run, schema)


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as an array column.

    Null and empty texts give an empty array.  A column that already has the
    name ``ids`` is replaced; all other columns and repeated rows stay.
    """

    def encode(c: BytePairCodec, col: pa.Array) -> list[pa.Array]:
        ids = [array("i") for _ in range(len(col))]
        for i, found in c.encode_parts(t.as_py() for t in col):
            ids[i].extend(found)
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))]

    return _with_columns(df, text, vocabulary, {ids: "array<int>"}, encode)


def decode_ids(df: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of every row's token ids; null ids give an empty text."""
    return _with_columns(df, ids, vocabulary, {text: "string"}, lambda c, col: [pa.array([c.decode(i.as_py()) for i in col], pa.string())])


def round_trip_digests(df: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Encode and decode every whole text and keep digests of both results.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256``.  Long texts pass through in segments, so neither their
    ids nor their decoded text is held as a whole.
    """

    def digest(c: BytePairCodec, col: pa.Array) -> list[pa.Array]:
        rows = c.digests(col.to_pylist())
        return [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string()))]

    return _with_columns(df, text, vocabulary, {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}, digest)
