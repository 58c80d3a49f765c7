"""Look up many numbers or texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from larkspur.llm.words import mix


class Lookup:
    """Values of whole numbers, found for an array of keys at once; -1 for a key without one.

    Keys, all different, and values are 0 or more.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.last = (4 << len(keys).bit_length()) - 1
        self.keys, self.values = np.full(self.last + 1, -1), np.full(self.last + 1, -1, np.int32)
        at = self._home(keys)
        while len(keys):  # a key whose place is taken goes to the next free one
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]
            placed = self.keys[at] == keys
            self.values[at[placed]] = values[placed]
            keys, values, at = keys[~placed], values[~placed], at[~placed] + 1 & self.last

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) & np.uint64(self.last)).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = self._home(keys)
        there, found = self.keys[at], self.values[at]
        other = np.nonzero((there != keys) & (there >= 0))
        found[there != keys] = -1
        while len(other[0]):
            at[other] = at[other] + 1 & self.last
            there = self.keys[at[other]]
            same = there == keys[other]
            found[tuple(x[same] for x in other)] = self.values[at[other]][same]
            other = tuple(x[~same & (there >= 0)] for x in other)
        return found


def distinct(words: list[str]) -> tuple[list[str], np.ndarray]:
    """The different words, and for each word its index among them."""
    coded = pa.array(words, pa.string()).dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().copy()
