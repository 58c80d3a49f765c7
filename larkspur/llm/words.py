"""Find and hash the words of many texts at once, on their UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np

_M1, _M2, _ODD = (np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15))
_MASKS = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_LONG = 1024


def _table(separators: bytes, fold: bool) -> np.ndarray:
    """What each byte counts as inside a word; 0 separates words."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 0xFF  # a byte that UTF-8 never uses stands for the character NUL
    if fold:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words between ASCII white space, as written and with A-Z lower-cased.
SPACED = _table(b" \t\n\v\f\r", fold=False)
SPACED_FOLDED = _table(b" \t\n\v\f\r", fold=True)
#: Words of ASCII letters and digits and of all characters beyond ASCII, A-Z lower-cased.
ALNUM_FOLDED = _table(bytes(b for b in range(128) if not chr(b).isalnum()), fold=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    starts: np.ndarray  # byte position of each word
    ends: np.ndarray    # byte position after it
    first: np.ndarray   # index of each text's first word, then the number of words
    hashes: np.ndarray  # 64-bit hash of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``; none reaches over a text's end."""
    n = len(data)
    mapped = np.zeros(n + 8, np.uint8)
    np.take(table, data, out=mapped[:n])
    inside = mapped[:n] != 0
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < n]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets), _hash(mapped, starts, ends))


def _hash(mapped: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words eight bytes at a time, very long ones by a library hash."""
    eight = np.ndarray((len(mapped) - 7,), "<u8", mapped, strides=(1,))
    length = ends - starts
    hashes = mix((eight[starts] & _MASKS[np.minimum(length, 8)]) + length.astype(np.uint64) * _ODD)
    rest, done = np.flatnonzero((length > 8) & (length <= _LONG)), 8
    while len(rest):
        piece = eight[starts[rest] + done] & _MASKS[np.minimum(length[rest] - done, 8)]
        hashes[rest] = mix(hashes[rest] * _ODD + piece)
        done += 8
        rest = rest[length[rest] > done]
    for i in np.flatnonzero(length > _LONG):
        digest = blake2b(mapped[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words in one text, and the index of its first word."""
    at = np.arange(len(words.hashes))
    last = np.repeat(words.first[1:], words.counts)
    at = at[at + size <= last]
    return run_hash(words.hashes, at, size), at


def run_hash(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each index in ``at``."""
    out = hashes[at]
    for k in range(1, size):
        out = out * _ODD + hashes[at + k]
    return mix(out)
