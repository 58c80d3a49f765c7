"""Run per-text Python code over a DataFrame in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Text handled at once in a task, in bytes.  A longer text makes a batch of its own.
PIECE_BYTES = 2 << 20
# Bytes that a dictionary needs for an entry besides key and value, and the largest entry that is remembered.
_ENTRY, _LONGEST = 100, 2000


class Memo(dict):
    """A dictionary that computes missing values and starts afresh when it takes ``limit`` bytes.

    Word frequencies are so uneven that a bounded memory of recent words
    answers nearly every look-up, whatever the size of the corpus.  Very long
    words aren't remembered.  One made in a task ends with it; a cached one
    stays in the worker.
    """

    def __init__(self, compute: Callable, limit: int = 64 << 20):
        super().__init__()
        self.compute, self.limit, self.used = compute, limit, 0

    def __missing__(self, key):
        value = self.compute(key)
        size = getsizeof(key) + getsizeof(value) + _ENTRY
        if size < _LONGEST:
            self.used += size
            if self.used > self.limit:
                self.clear()
                self.used = size
            self[key] = value
        return value


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts (plus the end); null is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(ends, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``PIECE_BYTES`` of text, one row at least."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + PIECE_BYTES, side="right")) - 1
        stop = max(start + 1, stop)
        yield batch.slice(start, stop - start)
        start = stop


def annotate(df: DataFrame, column: str, added: str,
             start: Callable[[], Callable[[pa.Array], list]], keep_text: bool = True) -> DataFrame:
    """Append columns computed from the text in ``column``.

    ``added`` declares the new columns as DDL.  ``start`` runs once per task
    and returns the function that turns an array of texts into one array per
    new column.  A column of ``df`` with a new column's name is replaced.
    Without ``keep_text`` the texts themselves don't return from the tasks.
    """
    new = T.StructType.fromDDL(added)
    kept = [f for f in df.schema.fields if f.name not in new.names and f.name != column]
    passed = kept + [df.schema[column]] * (keep_text and column not in new.names)
    schema = T.StructType(passed + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in pieces(batch, len(kept)):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(passed)], *work(part.column(len(kept)))], schema.names)

    return df.select(*[df[f"`{f.name}`"] for f in kept], column).mapInArrow(run, schema)
