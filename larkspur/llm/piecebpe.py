"""Encode and decode text by the BPE of a sentencepiece vocabulary, all words at once.

The words of many texts lie behind each other in one array of symbols.  In each
round every word joins its pair of lowest rank, from left to right where it
occurs several times, and the array is compacted; words without a pair left are
done.  This gives what joining one pair after the other gives: a join can only
change the turn of others through a new pair right beside it, and where that
one's rank is no higher, the later ones wait.  In very long words joins are independent of all
that is further away than the longest piece, so many go on side by side.
"""

from __future__ import annotations

import codecs
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from larkspur.llm.batches import annotate, text_bytes

#: The vocabulary writes spaces like this.
SPACE = "▁"
#: Symbols from which a word counts as very long.
LONG = 64
_NONE = np.int32(2 ** 31 - 1)


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices of all runs that begin at ``starts`` and have ``sizes`` elements, in a row."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Vocabulary:
    """Pieces with their ranks, and the piece that any two symbols join to.

    A symbol is a piece's id, or a code point above all ids for a character that is no piece.
    """

    def __init__(self, model: str):
        library = sentencepiece.SentencePieceProcessor(model_file=model)
        self.size = library.get_piece_size()
        pieces = {library.id_to_piece(i): i for i in range(self.size)
                  if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        sample = "  ﬁ \t Ａ "
        if (library.decode(library.encode(sample)) != sample or any(SPACE in p.lstrip(SPACE) for p in pieces)
                or any(library.is_unused(i) for i in range(self.size))):
            raise ValueError("the vocabulary changes characters, joins words or has unused pieces")
        self.longest = max(map(len, pieces))
        # Long runs of spaces become pieces of this many, from the left.
        blank = max((len(p) for p in pieces if not p.strip(SPACE)), default=1)
        self.blank = blank if library.encode(" " * (3 * blank - 1)) == [pieces.get(SPACE * blank)] * 3 else None
        self.symbol_of = np.arange(self.size, self.size + 0x110000)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        score = np.full(self.size, -np.inf)
        score[list(pieces.values())] = [library.get_score(i) for i in pieces.values()]
        self.rank = np.unique(-score, return_inverse=True)[1].astype(np.int32)

        pairs = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                ends = [pieces.get(x, self.size + ord(x) if len(x) == 1 else None)
                        for x in (piece[:cut], piece[cut:])]
                if None not in ends:
                    pairs[self._key(*ends)] = i
        self.keys = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[k] for k in self.keys.tolist()])
        left, right = np.divmod(self.keys, 1 << 21)
        self.eager = np.zeros(self.size + 0x110000, bool)  # may join on before its own rank's turn ends
        for end in (left, right):
            earlier = self.rank[self.joined] <= self.rank[np.minimum(end, self.size - 1)]
            self.eager[end[earlier & (end < self.size)]] = True

        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        text_of = {i: piece.replace(SPACE, " ").encode() for piece, i in pieces.items()}
        text_of |= {i: bytes([b]) for b, i in enumerate(self.byte_ids.tolist())}
        written = [text_of.get(i, b"") for i in range(self.size)]
        self.lengths = np.array([len(w) for w in written])
        self.spaced = np.zeros(self.size, bool)
        self.spaced[[i for piece, i in pieces.items() if piece[0] == SPACE]] = True
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(written), np.uint8)

    @staticmethod
    def _key(left, right):
        return (left << 21) + right

    def join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece of each pair and its rank, the highest number where there is none."""
        key = self._key(left, right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        piece = self.joined[at]
        return piece, np.where(self.keys[at] == key, self.rank[piece], _NONE)

    def merge(self, symbols: np.ndarray, word: np.ndarray, far: bool) -> tuple[np.ndarray, np.ndarray]:
        """Join the symbols of each word; ``word`` numbers the words in ascending order."""
        done = []
        rank = np.full(len(symbols), _NONE)
        rank[:-1] = np.where(word[:-1] == word[1:], self.join(symbols[:-1], symbols[1:])[1], _NONE)
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(word)))
            ended = least == _NONE
            if ended.any():
                done.append((symbols[ended], word[ended]))
                symbols, word, rank, least = (x[~ended] for x in (symbols, word, rank, least))
                if not len(symbols):
                    break
            at = self._turns(symbols, word, rank, _least_around(rank, self.longest) if far else least)
            symbols[at] = self.join(symbols[at], symbols[at + 1])[0]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            at -= np.arange(len(at))
            changed = np.unique(np.concatenate([at, np.maximum(at - 1, 0)]))
            after = np.minimum(changed + 1, len(word) - 1)
            rank[changed] = np.where((word[changed] == word[after]) & (after > changed),
                                     self.join(symbols[changed], symbols[after])[1], _NONE)
        if not done:
            return symbols, word
        symbols, word = map(np.concatenate, zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _turns(self, symbols, word, rank, least) -> np.ndarray:
        """Places of the pairs that are joined in this round."""
        same = np.zeros(len(rank), bool)  # overlaps a pair of equal rank before it
        same[1:] = (rank[1:] == rank[:-1]) & (rank[1:] != _NONE)
        start = np.maximum.accumulate(np.where(same, 0, np.arange(len(rank))))
        lowest = (rank == least) & (rank != _NONE)
        at = np.flatnonzero(lowest & lowest[start])
        at = at[(at - start[at]) % 2 == 0]
        piece = self.join(symbols[at], symbols[at + 1])[0]
        if not self.eager[piece].any():
            return at
        # A join that makes a pair of no higher rank lets that one go first; those near to its right wait.
        before = symbols[at - 1]
        touching = np.flatnonzero(np.diff(at) == 2) + 1
        before[touching] = piece[touching - 1]
        after = np.minimum(at + 2, len(word) - 1)
        own = rank[at]
        sooner = ((self.join(before, piece)[1] <= own) & (word[at - 1] == word[at])
                  | (self.join(piece, symbols[after])[1] <= own) & (word[after] == word[at]))
        last = np.maximum.accumulate(np.where(sooner, np.arange(len(at)), -1))
        last = np.concatenate([[-1], last[:-1]]).astype(np.int64)
        waits = (last >= 0) & (word[at[last]] == word[at]) & (at - at[last] <= 2 * self.longest)
        return at[~waits]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin (plus the end)."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        space = data == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        if self.blank:
            place = np.arange(len(data))
            place -= np.maximum.accumulate(np.where(begins, place, 0))
            begins |= space & (place % self.blank == 0)
        begins = np.flatnonzero(begins)
        bounds = np.append(begins, len(data)).astype(np.int64)
        words = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        ids, first, sizes = self._word_ids(words.dictionary)
        which = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        return ids[_ragged(first[which], sizes[which])], ends[np.searchsorted(begins, offsets)]

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different words in a row, with the start and size of each word's."""
        data, offsets = text_bytes(words)
        points = np.frombuffer(data.tobytes().decode().replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        lead = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
        sizes = np.diff(lead[offsets])
        symbols, word = self.symbol_of[points], np.repeat(np.arange(len(words)), sizes)
        long = (sizes > LONG)[word]
        parts = [self.merge(symbols[chosen], word[chosen], far) for chosen, far in ((~long, False), (long, True))]
        symbols, word = map(np.concatenate, zip(*parts))
        if long.any():
            order = np.argsort(word, kind="stable")
            symbols, word = symbols[order], word[order]
        # A character that is no piece is written as its bytes.
        other = np.flatnonzero(symbols >= self.size)
        if len(other):
            code, place = np.unique(symbols[other], return_inverse=True)
            raw = [chr(c - self.size).encode() for c in code.tolist()]
            length = np.array([len(r) for r in raw])
            counts = np.ones(len(symbols), np.int64)
            counts[other] = length[place]
            at = np.cumsum(counts) - counts
            symbols, word = np.repeat(symbols, counts), np.repeat(word, counts)
            table = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
            symbols[_ragged(at[other], counts[other])] = table[_ragged((np.cumsum(length) - length)[place], length[place])]
        counts = np.bincount(word, minlength=len(words))
        return symbols.astype(np.int32), np.cumsum(counts) - counts, counts


def _least_around(rank: np.ndarray, reach: int) -> np.ndarray:
    """The lowest rank within ``reach`` places on both sides."""
    size = 2 * reach + 1
    edge = np.full(reach, _NONE)
    least, span = np.concatenate([edge, rank, edge]), 1
    while 2 * span <= size:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    return np.minimum(least[:len(rank)], least[size - span:][:len(rank)])


@cache
def vocabulary(model: str) -> Vocabulary:
    return Vocabulary(model)


def encode(df: DataFrame, model: str, text: str = "text", ids: str = "ids", keep_text: bool = True) -> DataFrame:
    """Add the token ids of each text as ``ids``, without begin or end ids; a null or empty text has none.

    ``model`` is a sentencepiece BPE vocabulary with single bytes that every
    executor can open.  All rows are kept, repeated ones too, and all columns (the
    text if ``keep_text``); one that is already named ``ids`` is replaced.
    """
    def start():
        to_ids = vocabulary(model).encode

        def work(texts: pa.Array) -> list[pa.Array]:
            flat, offsets = to_ids(texts)
            return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))]

        return work

    return annotate(df, text, f"`{ids}` array<int>", start, keep_text)


def _replace_each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


def decode(df: DataFrame, model: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Replace ``ids`` by ``decoded``, the text that they stand for.

    No ids give an empty text, null gives null.  Control ids stand for nothing, and
    bytes that make no character for the replacement character.
    """
    kept = [f for f in df.schema.fields if f.name not in (ids, decoded)]
    schema = T.StructType([*kept, T.StructField(decoded, T.StringType())])

    def run(batches):
        codecs.register_error("each-byte", _replace_each_byte)
        known = vocabulary(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                column = part.column(0)
                tokens = column.flatten().to_numpy(zero_copy_only=False)
                sizes = known.lengths[tokens]
                data = known.bytes[_ragged(known.starts[tokens], sizes)].tobytes()
                ends = np.concatenate([[0], np.cumsum(sizes)])
                counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                bounds = ends[np.concatenate([[0], np.cumsum(counts)])]
                # The space before the first word isn't part of the text, unless it is written as a byte.
                extra = np.diff(bounds) > 0
                begins = np.searchsorted(ends, bounds[:-1][extra], side="right") - 1
                extra[extra] = known.spaced[tokens[begins]]
                values = [None if null else data[a:b].decode("utf-8", "each-byte") for a, b, null
                          in zip((bounds[:-1] + extra).tolist(), bounds[1:].tolist(), column.is_null().to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(values, pa.string())], schema.names)

    return df.select(ids, *[df[f"`{f.name}`"] for f in kept]).mapInArrow(run, schema)
