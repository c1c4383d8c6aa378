"""A hash table from integers to their places, looked up for whole arrays at once."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class KeyIndex:
    """Integer keys to their places, by open addressing."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), np.uint64((1 << bits) - 1)
        # An open slot has place -1, which is the key behind the last one.
        self.keys = np.append(keys, np.uint64(0))
        self.places = np.full(1 << bits, -1, np.int32)
        left, slots = np.arange(len(keys), dtype=np.int32), self._slots(keys)
        while len(left):
            free = self.places[slots] < 0
            self.places[slots[free]] = left[free]
            moves = self.places[slots] != left
            left, slots = left[moves], (slots[moves] + np.uint64(1)) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * _MULTIPLIER) >> self.shift

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place, or -1."""
        slots = self._slots(keys)
        found = self.places[slots]
        open_ = np.flatnonzero((self.keys[found] != keys) & (found >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + np.uint64(1)) & self.mask
            found[open_] = self.places[slots[open_]]
            open_ = open_[(self.keys[found[open_]] != keys[open_]) & (found[open_] >= 0)]
        return found
