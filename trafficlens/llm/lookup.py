"""A hash index from integer keys to their rows in arrays, looked up for many keys at once."""

from __future__ import annotations

import numpy as np


class KeyIndex:
    """Finds the place of each key among distinct ``keys``."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(np.asarray(keys, np.int64), 0)
        bits = max(4, (2 * len(keys)).bit_length() + 1)
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.table = np.full(1 << bits, -1, np.int32)
        left, at = np.arange(len(keys)), self._start(self.keys[:-1])
        while len(left):  # each free place takes one key; the others try the next place
            free = self.table[at] < 0
            self.table[at[free]] = left[free]
            rest = self.table[at] != left
            left, at = left[rest], (at[rest] + 1) & self.mask

    def _start(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 where there is none."""
        at = self._start(keys)
        found = self.table[at]
        open_ = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(open_):
            at[open_] = (at[open_] + 1) & self.mask
            found[open_] = self.table[at[open_]]
            open_ = open_[(found[open_] >= 0) & (self.keys[found[open_]] != keys[open_])]
        return found
