"""Hashed word n-grams of a text and their MinHash signatures."""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_random = np.random.default_rng(20)
_AT = _random.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_OF = _random.integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each word of the lower-cased text, words being what ASCII white space separates."""
    raw, found, at = text.lower().encode("utf-8", "surrogatepass"), [], 0
    while at < len(raw):
        stop = len(raw)
        if stop - at > BLOCK:  # cut at white space; a longer word is read whole
            cuts = [c for c in (raw.find(b, at + BLOCK) for b in (b" ", b"\n")) if c >= 0]
            stop = min(cuts, default=stop)
        x = np.frombuffer(raw, np.uint8, stop - at, at)
        inside = np.concatenate([[False], ~_SPACE[x], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        if len(start):
            place = np.arange(len(x)) - np.repeat(np.append(0, start), np.diff(np.concatenate([[0], start, [len(x)]])))
            values = np.where(_SPACE[x], 0, x + 1).astype(np.uint64) * _AT[place & 255]
            values *= ((place >> 8) + 1).astype(np.uint64)
            found.append(mix(np.add.reduceat(values, start) + (end - start).astype(np.uint64)))
        at = stop
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """The sorted set of hashed word n-grams; a shorter text has one n-gram, an empty one none."""
    w = word_hashes(text or "")
    if not len(w):
        return w
    n = min(words, len(w))
    out = np.zeros(len(w) - n + 1, np.uint64)
    for k in range(n):
        out += w[k : len(w) - n + 1 + k] * _OF[k]
    return np.unique(mix(out))


class MinHash:
    """Signatures of ``bands`` times ``rows`` minima; two sets share a band with probability J ** rows."""

    def __init__(self, bands: int, rows: int):
        draw = np.random.default_rng(bands * 1000 + rows)
        self.bands, self.rows = bands, rows
        self.factor = draw.integers(1, 1 << 63, bands * rows, np.uint64) | np.uint64(1)
        self.shift = draw.integers(1, 1 << 63, bands * rows, np.uint64)

    def band_hashes(self, grams: np.ndarray) -> np.ndarray:
        least = np.full(self.bands * self.rows, np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(grams), 512):
            x = grams[at : at + 512, None] * self.factor + self.shift
            least = np.minimum(least, (x ^ (x >> np.uint64(32))).min(axis=0))
        of = _OF[: self.rows] if self.rows <= 64 else np.resize(_OF, self.rows)
        return mix((least.reshape(self.bands, self.rows) * of).sum(axis=1, dtype=np.uint64) + np.arange(self.bands, dtype=np.uint64))


def choose_bands(similarity: float, recall: float, most: int = 128) -> tuple[int, int]:
    """The longest bands, and how many, that find a pair of this similarity with this probability.

    Longer bands let fewer dissimilar pairs through; ``most`` bounds the minima per text.
    """
    best = (1, 1)
    for rows in range(1, most + 1):
        chance = similarity**rows
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - chance))) if chance < 1 else 1
        if bands * rows > most:
            break
        best = (bands, rows)
    return best
