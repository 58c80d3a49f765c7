"""Find runs of words that repeat periodically, and collapse them to one period.

Squares (a stretch of words twice in a row) are caught by blocks of 1, 2, 4, ...
words.  A completed block of b words sets catchers for every period from b to
2 b - 1: each waits for the block to come again at its distance.  When it does,
comparing the words before and after the block shows how far the period
reaches, and so the squares that one catcher after the other reports merge into
one run.  All catchers of a block length take in their words together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larkspur.llm.batches import annotate, text_bytes
from larkspur.llm.words import SPACED, find_words, mix

#: A run has at least this many words and repeats its period at least so often.
LEAST_WORDS, LEAST_REPEATS = 6, 4
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _agree(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words from each place on, forwards or backwards, equal those a period later (up to ``most``)."""
    count, open_, width = np.zeros(len(at), np.int64), np.arange(len(at)), 16
    while len(open_) and most > 0:
        width = min(width, most)
        places = (at[open_] + step * count[open_])[:, None] + step * np.arange(width)
        equal = (words.take(places, mode="wrap") == words.take(places + period[open_][:, None], mode="wrap"))
        whole = equal.all(axis=1)
        count[open_] += np.where(whole, width, equal.argmin(axis=1))
        open_, most, width = open_[whole], most - width, 2 * width
    return count


def find_runs(words: np.ndarray, longest: int, least: int = LEAST_WORDS,
              repeats: int = LEAST_REPEATS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of each maximal run in a sequence of word numbers, by start and period.

    The last word must be unlike all others.  No text in the sequence has more
    than ``longest`` words.
    """
    if repeats < 4:
        raise ValueError("runs of fewer than four periods can be missed")
    names, found = words, [np.zeros((3, 0), np.int64)]
    covered = np.zeros(len(words), np.int64)  # end of the furthest known run that starts here or before
    block = 1
    while repeats * block <= longest:
        # names[i] stands for the block at i; one row holds the places of a block's catchers.
        rows = len(names) // block
        grid = names[:rows * block].reshape(rows, block)
        caught = grid[:-1, :1] == grid[1:]
        twice = np.zeros((rows + 1, block), bool)  # both this block and the next come again
        twice[1:-1][:len(caught) - 1] = caught[:-1] & caught[1:]
        column, first = np.nonzero((twice[1:] & ~twice[:-1]).T)
        last = np.nonzero((twice[:-1] & ~twice[1:]).T)[1] - 1
        start, end, period = first * block, (last + 2) * block, block + column
        new = covered[start] < end + period  # else it repeats a known run's period
        start, end, period = start[new], end[new], period[new]
        if len(start):
            start = start - _agree(words, start - 1, period, -1, block)
            end = end + _agree(words, end, period, 1, 2 * block) + period
            found.append(np.stack([start, end, period]))
            np.maximum.at(covered, start, end)
            covered = np.maximum.accumulate(covered)
        names = mix(names[:-block] * _ODD + names[block:])
        block *= 2
    start, end, period = np.concatenate(found, axis=1)
    long = end - start >= np.maximum(least, repeats * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def collapse(documents: DataFrame, text: str = "text", least: int = LEAST_WORDS,
             repeats: int = LEAST_REPEATS) -> DataFrame:
    """Replace the text by ``runs`` (start, length, period, in words) and ``collapsed``.

    Words are what stands between ASCII white space.  A run is as long as its
    smallest period allows, has ``least`` words or more and at least ``repeats``
    periods.  ``collapsed`` has the words that no run repeats, joined by single
    spaces.  A null or blank text has no runs and collapses to an empty one.
    """
    def start():
        def work(texts: pa.Array) -> list[pa.Array]:
            words = find_words(*text_bytes(texts), SPACED)
            # A word of its own ends each text, so that no run reaches into the next.
            place = np.arange(len(words.hashes)) + words.owner
            ends = words.first[1:] + np.arange(len(texts))
            sequence = np.zeros(len(place) + len(texts), np.uint64)
            sequence[place] = words.hashes
            sequence[ends] = mix(~np.arange(len(texts), dtype=np.uint64))
            first, stop, period = find_runs(sequence, int(words.counts.max(initial=0)), least, repeats)
            owner = np.searchsorted(ends, first)
            begins = words.first[:-1] + np.arange(len(texts))

            dropped = np.zeros(len(sequence) + 1, np.int64)
            np.add.at(dropped, first + period, 1)
            np.add.at(dropped, stop, -1)
            kept = np.cumsum(dropped) == 0
            collapsed = []
            for value, a, b, runs in zip(texts.to_pylist(), begins.tolist(), ends.tolist(),
                                         np.bincount(owner, minlength=len(texts)).tolist()):
                parts = (value or "").encode("utf-8", "replace").split()
                if runs:
                    parts = [parts[i] for i in np.flatnonzero(kept[a:b]).tolist()]
                collapsed.append(b" ".join(parts))
            runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (
                first - begins[owner], stop - first, period)], ["start", "length", "period"])
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(bounds), runs), pa.array(collapsed, pa.binary()).cast(pa.string())]

        return work

    return annotate(documents, text, "runs array<struct<start:int,length:int,period:int>>, collapsed string",
                    start, keep_text=False)
