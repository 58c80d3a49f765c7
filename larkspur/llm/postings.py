"""Find benchmark passages in a corpus with a distributed positional inverted index.

The index is split by document: each row holds the postings of a run of
documents, i.e. for every word the ascending places where it stands.  It is
stored once and can then be searched for any test set.  A search starts from
the places of a phrase's rarest word and keeps those where the next rarest
words stand at the right distance too, so frequent words cost little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from larkspur.llm.batches import pieces, text_bytes
from larkspur.llm.words import ALNUM_FOLDED, find_words

#: Unused places between two documents, so that no phrase reaches from one into the next.
GAP = 1000
#: Test text sent to the executors at once; a larger test set is searched in several passes.
SEARCH_BYTES = 4 << 20



def build_index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings of all words of the texts, a row for each run of documents.

    Words are runs of ASCII letters and digits and of other characters, with
    A-Z lower-cased.  A null text has no words.  Every row of ``documents``
    counts as a document of its own, whether its key is null or repeated.
    Store the result before searching it.
    """
    kind = documents.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in pieces(batch, 1):
                words = find_words(*text_bytes(part.column(1)), ALNUM_FOLDED)
                place = np.arange(len(words.hashes)) + words.owner * GAP
                order = np.argsort(words.hashes, kind="stable")
                ordered = words.hashes[order]
                first = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
                sizes = np.diff(first, append=len(ordered)).astype(np.int32)
                steps = np.diff(place[order], prepend=0).astype(np.int32)
                bounds = pa.array([0, part.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.ListArray.from_arrays(bounds, part.column(0)),
                     pa.ListArray.from_arrays(bounds, pa.array(words.counts, pa.int32())),
                     *(pa.array([x.tobytes()], pa.binary()) for x in (ordered[first], sizes, steps))],
                    ["number", "keys", "counts", "terms", "sizes", "steps"])
                number += part.num_rows

    return documents.select(key, text).mapInArrow(
        run, f"number bigint, keys array<{kind}>, counts array<int>, terms binary, sizes binary, steps binary")


class _Postings:
    """The postings of one index row, sorted by word and place."""

    def __init__(self, terms: bytes, sizes: bytes, steps: bytes):
        self.terms = np.frombuffer(terms, np.uint64)
        self.sizes = np.frombuffer(sizes, np.int32).astype(np.int64)
        self.places = np.cumsum(np.frombuffer(steps, np.int32), dtype=np.int64)
        self.ends = np.cumsum(self.sizes)
        self.keys = np.repeat(np.arange(len(self.terms)) << 40, self.sizes) + self.places

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in this index row, or -1."""
        if not len(self.terms):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)

    def has(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each word stands somewhere from ``low`` to ``high``."""
        at = np.searchsorted(self.keys, (term << 40) + np.maximum(low, 0))
        found = self.keys[np.minimum(at, len(self.keys) - 1)]
        return (at < len(self.keys)) & (found <= (term << 40) + high)


def _intersect(postings: _Postings, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
               reach: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Which phrase ``hashes[start:start + length]`` stands where in this index row.

    Without ``reach`` the words must follow each other, and the place is that of
    the first; with it they must all stand within ``reach`` words of the
    phrase's rarest word, whose place is given.
    """
    known = postings.find(hashes)
    width = int(lengths.max(initial=1))
    offset = np.arange(width)
    inside = offset < lengths[:, None]
    term = np.where(inside, known[np.minimum(starts[:, None] + offset, len(known) - 1)], -1)
    phrase = np.flatnonzero((term >= 0).sum(axis=1) == lengths)
    term, inside = term[phrase], inside[phrase]
    count = np.where(inside, postings.sizes[term], np.iinfo(np.int64).max)
    rank = np.argsort(count, axis=1, kind="stable")
    row, rarest = np.arange(len(phrase)), rank[:, :1].ravel()
    many = count[row, rarest]
    begin = postings.ends[term[row, rarest]] - many
    row = np.repeat(row, many)
    at = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(begin, many)
    place = postings.places[at]
    if reach is None:
        place = place - rarest[row]
    for k in range(1, width):
        nth = rank[row, k]
        low, high = (place + nth,) * 2 if reach is None else (place - reach, place + reach)
        keep = ~inside[row, nth] | postings.has(term[row, nth], low, high)
        row, place = row[keep], place[keep]
    return phrase[row], place


def search(index: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text",
           window: int = 10, reach: int | None = None) -> DataFrame:
    """Occurrences of the items' phrases: (number, item, start, length), in words.

    ``number`` is the document's number in the index.  A phrase is any ``window`` consecutive words of an item, or a whole item of
    fewer words; an item without words has none.  Phrases of an item that
    follow each other in a document make one row.  With ``reach`` (below 1,000)
    the words may stand in any order within that distance of the rarest one:
    a proximity match, placed at that word and one word long.
    Items with equal ids count as one; an item whose id is null is left out.
    """
    if reach is not None and not 0 <= reach < GAP or not 0 < window < GAP:
        raise ValueError(f"window and reach must be below {GAP}")
    items = items.select(F.col(item).alias("item"), F.col(text).alias("text")).where("item IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + total // SEARCH_BYTES
    found = None
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        part = _search_block(index, [r["item"] for r in block], [r["text"] for r in block],
                             items.schema["item"].dataType.simpleString(), window, reach)
        found = part if found is None else found.unionByName(part)
    return found


def _search_block(index, names, texts, kind, window, reach) -> DataFrame:
    words = find_words(*text_bytes(pa.array(texts, pa.string())), ALNUM_FOLDED)
    size = np.minimum(words.counts, window)
    phrases = np.where(size > 0, words.counts - size + 1, 0)
    owner = np.repeat(np.arange(len(texts)), phrases)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(phrases) - phrases, phrases)
    starts, lengths, hashes = words.first[:-1][owner] + within, size[owner], words.hashes

    schema = StructType.fromDDL(f"number bigint, item {kind}, start int, length int")
    batch_type = to_arrow_type(schema["item"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, counts, *binary in zip(*(batch.column(i).to_pylist() for i in range(5))):
                postings = _Postings(*binary)
                if not len(starts) or not len(postings.keys):
                    continue
                phrase, place = _intersect(postings, hashes, starts, lengths, reach)
                # A run of phrases on one diagonal of an item and a document is one occurrence.
                shift = place - within[phrase] if reach is None else place
                order = np.lexsort((place, shift, owner[phrase]))
                phrase, place, shift = phrase[order], place[order], shift[order]
                new = np.ones(len(place), bool)
                new[1:] = ((np.diff(owner[phrase]) != 0) | (np.diff(shift) != 0)
                           | (np.diff(place) > (1 if reach is None else 0)))
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(new))[:len(first)] - 1
                begins = np.cumsum([0, *counts]) + np.arange(len(counts) + 1) * GAP
                document = np.searchsorted(begins, place[first], side="right") - 1
                length = place[last] - place[first] + (lengths[phrase[last]] if reach is None else 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number + document),
                     pa.array([names[i] for i in owner[phrase[first]]], batch_type),
                     pa.array((place[first] - begins[document]).astype(np.int32)),
                     pa.array(length.astype(np.int32))], ["number", "item", "start", "length"])

    return index.drop("keys").mapInArrow(run, schema)


def contamination(index: DataFrame, found: DataFrame) -> DataFrame:
    """Per document of the index: its words, those inside any occurrence, and the items found.

    Columns: key, n_words, n_hit, items (their ids as sorted strings).
    """
    ordered = Window.partitionBy("number").orderBy("start", "length")
    end = F.col("start") + F.col("length")
    reached = F.coalesce(F.max(end).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hits = (found.withColumn("new", F.greatest(F.lit(0), end - F.greatest(F.col("start"), reached)))
            .groupBy("number").agg(F.sum("new").alias("n_hit"),
                                   F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items")))
    documents = (index.select("number", F.posexplode(F.arrays_zip("keys", "counts")))
                 .select((F.col("number") + F.col("pos")).alias("number"), F.col("col.keys").alias("key"),
                         F.col("col.counts").cast("bigint").alias("n_words")))
    return documents.join(hits, "number", "left").select(
        "key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
