"""A cuckoo filter over 16-byte keys."""

from __future__ import annotations

import hashlib
from array import array

import numpy as np

SLOTS = 4
LOAD = 0.84
KICKS = 500


class CuckooFilter:
    """Says of a key "perhaps held" or "surely not held", and can forget keys again.

    A 16-bit mark of each key lies in one of two buckets of four slots.  A key
    may be removed only if it was added.
    """

    def __init__(self, slots: bytes | int):
        """``slots``: the bytes of a stored filter, or how many keys to make room for."""
        if isinstance(slots, int):
            buckets = 1 << max(0, int(np.ceil(np.log2(max(1, slots) / LOAD / SLOTS))))
            self.slots = array("H", bytes(2 * SLOTS * buckets))
        else:
            self.slots = array("H", slots)
        self.mask = len(self.slots) // SLOTS - 1

    def __bytes__(self) -> bytes:
        return self.slots.tobytes()

    def _other(self, bucket, mark):
        return (bucket ^ (mark * 0x5BD1)) & self.mask

    def _place(self, key: bytes) -> tuple[int, int]:
        return int.from_bytes(key[8:14], "little") & self.mask, int.from_bytes(key[14:16], "little") or 1

    def add(self, key: bytes) -> bool:
        """False if the filter is too full; it then has to be rebuilt from the exact table."""
        bucket, mark = self._place(key)
        for step in range(KICKS):
            for b in (bucket, self._other(bucket, mark)):
                for i in range(b * SLOTS, b * SLOTS + SLOTS):
                    if not self.slots[i]:
                        self.slots[i] = mark
                        return True
            i = self._other(bucket, mark) * SLOTS + step % SLOTS
            mark, self.slots[i] = self.slots[i], mark
            bucket = self._other(i // SLOTS, mark)
        return False

    def remove(self, key: bytes) -> bool:
        bucket, mark = self._place(key)
        for b in (bucket, self._other(bucket, mark)):
            for i in range(b * SLOTS, b * SLOTS + SLOTS):
                if self.slots[i] == mark:
                    self.slots[i] = 0
                    return True
        return False

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """For keys as rows of 16 bytes: whether each is perhaps held."""
        table = np.frombuffer(self.slots, np.uint16).reshape(-1, SLOTS)
        words = np.ascontiguousarray(keys).view(np.uint64)[:, 1]
        bucket = (words & np.uint64((1 << 48) - 1)).astype(np.int64) & self.mask
        mark = (words >> np.uint64(48)).astype(np.int64)
        mark[mark == 0] = 1
        return ((table[bucket] == mark[:, None]) | (table[self._other(bucket, mark)] == mark[:, None])).any(axis=1)


def line_key(line: str, least: int) -> bytes | None:
    """The key of a line: white space at its ends and ASCII case do not count; None if it is too short."""
    bare = line.strip(" \t\n\v\f\r")
    return hashlib.blake2b(bare.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest() if len(bare) >= least else None
