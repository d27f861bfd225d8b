"""Minimal perfect hashes: n keys get the places 0 to n - 1, for about three bits a key.

Each level is a row of places. Keys that are alone on theirs stay, and the others
go on to the next level. A key's place is the number of taken ones before it.
"""

from __future__ import annotations

import numpy as np

from tracefold.llm.text import mix

ROOM = 1.5


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """The levels for distinct 64-bit keys, as packed bits."""
    if len(np.unique(keys)) < len(keys):
        raise ValueError("keys must be distinct")
    levels = []
    while len(keys):
        size = (int(ROOM * len(keys)) | 7) + 1
        at = _place(keys, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(np.packbits(alone))
        keys = keys[~alone[at]]
    return levels


class PerfectHash:
    """Looks keys up, and compares them with the stored ones, so that others are told apart."""

    def __init__(self, levels: list[np.ndarray], keys: np.ndarray):
        self.taken = [np.unpackbits(x).astype(bool) for x in levels]
        counts = np.cumsum([0] + [int(x.sum()) for x in self.taken])
        self.before = [np.cumsum(x, dtype=np.int32) - 1 + np.int32(c) for x, c in zip(self.taken, counts)]
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self._find(keys)] = keys

    def _find(self, keys: np.ndarray) -> np.ndarray:
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (taken, before) in enumerate(zip(self.taken, self.before)):
            at = _place(keys[left], level, len(taken))
            hit = taken[at]
            found[left[hit]] = before[at[hit]]
            left = left[~hit]
        return found

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for keys that the hash wasn't built from."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int64)
        found = self._find(keys)
        return np.where((found >= 0) & (self.keys[found] == keys), found, -1)
