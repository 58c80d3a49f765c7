"""Byte-level BPE encoding and decoding that reproduces the exact merges.

Texts are cut into words, and the different words of a batch into parts.  All
short parts are merged side by side: each round joins every part's adjacent
pair of lowest rank, until no part has a pair that is a token.

Long parts would take many rounds.  A token sequence is what BPE makes of a
text exactly when every two adjacent tokens are what BPE makes of their own
bytes.  So a long part takes the longest token at each place, found by an
Aho-Corasick automaton over bytes written as Latin-1 characters, and steps back
to a shorter one where two neighbours don't go together.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from larkspur.llm.batches import Memo, annotate, text_bytes
from larkspur.llm.lookup import Lookup, distinct

#: Splits a text into the parts that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space after anything but white space always begins a part.
_CUT = re.compile(r" (?<=\S )")
#: Bytes of the longest part that is merged beside others, and how many are merged at once.
WIDEST, TOGETHER = 64, 4096
_NO_PAIR = np.iinfo(np.int64).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a file of base64 tokens with their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def automaton(path: str) -> tuple[dict[str, int], ahocorasick.Automaton]:
    """Ids of a vocabulary's tokens, written as Latin-1, and the automaton that finds them."""
    ranks = {token.decode("latin-1"): rank for token, rank in read_ranks(path).items()}
    found = ahocorasick.Automaton()
    for token in ranks:
        if len(token) > 1:
            found.add_word(token, len(token) - 1)
    found.make_automaton()
    return ranks, found


def _joined(lists: pa.ListArray, codes: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """For each i one list, made of ``lists`` at ``codes[bounds[i]:bounds[i + 1]]``."""
    taken = lists.take(pa.array(codes))
    return pa.ListArray.from_arrays(taken.offsets.take(pa.array(bounds)), taken.values)


class Encoder:
    """Encodes many texts at once."""

    def __init__(self, path: str):
        self.ranks, self.automaton = automaton(path)
        self.parts = regex.compile(SPLIT).findall
        self.fits = Memo(self._fits)
        ranks = self.ranks
        self.single = np.array([ranks[chr(byte)] for byte in range(256)])
        self.none = max(ranks.values()) + 1  # stands where no token is
        pairs = np.array([(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                          for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks])
        self.pairs = Lookup(pairs[:, 0] << 32 | pairs[:, 1], pairs[:, 2])
        self.of_bytes = self._order(self.single[:, None], self.single, 0)

    def merge(self, part: str) -> list[str]:
        """Plain BPE: join the adjacent pair of lowest rank until none is a token."""
        tokens = list(part)
        while len(tokens) > 1:
            rank, i = min((self.ranks.get(a + b, 1 << 60), i)
                          for i, (a, b) in enumerate(zip(tokens, tokens[1:])))
            if rank == 1 << 60:
                break
            tokens[i:i + 2] = [tokens[i] + tokens[i + 1]]
        return tokens

    def _fits(self, pair: tuple[str, str]) -> bool:
        return self.merge(pair[0] + pair[1]) == [*pair]

    def _long(self, text: str) -> list[int]:
        """Ids of one part, written as Latin-1, in time that grows with its length alone."""
        reach = [1] * len(text)  # length of the longest token from each place; later matches are longer
        for end, more in self.automaton.iter(text):
            reach[end - more] = more + 1
        ranks, fits, dead, chosen, last, at = self.ranks, self.fits, set(), [], "", 0
        length = reach[0]
        while at < len(text):
            while length:
                token = text[at:at + length]
                if token in ranks and (not last or fits[last, token]) and at + length not in dead:
                    break
                length -= 1
            if length:
                chosen.append(token)
                last, at = token, at + length
                length = reach[at] if at < len(text) else 0
            else:  # no token goes on from here: take a shorter one before
                dead.add(at)
                length = len(chosen.pop())
                at -= length
                length -= 1
                last = chosen[-1] if chosen else ""
        return [ranks[token] for token in chosen]

    def _order(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Number by which pairs of tokens are joined: the rank of both together, then the place."""
        rank = self.pairs[left << 32 | right].astype(np.int64)
        return np.where(rank < 0, _NO_PAIR, rank * WIDEST + place)

    def _merged(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Plain BPE on many short parts side by side, one in each column: all ids, and their number in each part."""
        width = int(sizes.max())
        rows = np.arange(width + 1)[:, None]
        letters = data[np.minimum(starts + rows, len(data) - 1)]
        tokens = np.where(rows < sizes, self.single[letters], self.none)
        after, before = (np.repeat(x, len(starts), axis=1) for x in (rows + 1, rows - 1))
        before[0] = width  # the last row holds no token
        order = np.full(tokens.shape, _NO_PAIR)
        order[:-1] = np.where(rows[1:] < sizes, self.of_bytes[letters[:-1], letters[1:]], _NO_PAIR)
        np.add(order, rows, out=order, where=order < _NO_PAIR)
        while True:
            least = order.min(axis=0)
            part = np.flatnonzero(least < _NO_PAIR)
            if not len(part):
                break
            token, place = np.divmod(least[part], WIDEST)
            gone, left = after[place, part], before[place, part]
            right = after[gone, part]
            tokens[place, part], tokens[gone, part], order[gone, part] = token, self.none, _NO_PAIR
            after[place, part], before[right, part] = right, place
            order[place, part] = self._order(token, tokens[right, part], place)
            order[left, part] = self._order(tokens[left, part], token, left)
        tokens = tokens.T
        there = tokens != self.none
        return tokens[there], there.sum(axis=1)

    def _part_ids(self, parts: pa.Array) -> pa.ListArray:
        """Ids of each part; one that is a token as a whole stays whole."""
        data, offsets = text_bytes(parts)
        sizes = np.diff(offsets)
        text = data.tobytes().decode("latin-1")
        ends = offsets.tolist()
        whole = np.array([self.ranks.get(text[a:b], -1) for a, b in zip(ends, ends[1:])], np.int64)
        known, wide = np.flatnonzero(whole >= 0), np.flatnonzero((whole < 0) & (sizes > WIDEST))
        rest = np.flatnonzero((whole < 0) & (sizes <= WIDEST))
        rest = rest[np.argsort(sizes[rest], kind="stable")]
        ids, counts = [whole[known]], [np.ones(len(known), np.int64)]
        for i in wide:
            ids.append(np.array(self._long(text[ends[i]:ends[i + 1]])))
            counts.append([len(ids[-1])])
        for at in range(0, len(rest), TOGETHER):
            some = rest[at:at + TOGETHER]
            for out, found in zip((ids, counts), self._merged(data, offsets[some], sizes[some])):
                out.append(found)
        bounds = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
        return lists.take(pa.array(np.argsort(np.concatenate([known, wide, rest]))))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text; different words, and different parts of them, are encoded once."""
        words, ends = [], [0]
        for value in texts.to_pylist():
            if value:
                words += _CUT.split(value)
            ends.append(len(words))
        bounds = np.array(ends)
        first = bounds[:-1][np.diff(bounds) > 0]  # these words follow no space
        different, codes = distinct(words)
        codes[first] = len(different) + np.arange(len(first))
        parts, ends = [], [0]
        for word in different:
            if word.isalpha():
                parts.append(" " + word)
            else:
                parts += self.parts(" " + word)
            ends.append(len(parts))
        for i in first:
            parts += self.parts(words[i])
            ends.append(len(parts))
        different, of_words = distinct(parts)
        return _joined(_joined(self._part_ids(pa.array(different, pa.string())), of_words, np.array(ends)), codes, bounds)


@cache
def encoder(path: str) -> Encoder:
    """A worker's encoder, which serves the next tasks too."""
    return Encoder(path)


@cache
def token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in a row, and the start and length of each id's."""
    ranks = read_ranks(path)
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    ordered = sorted(ranks, key=ranks.get)
    lengths[[ranks[t] for t in ordered]] = [len(t) for t in ordered]
    return np.frombuffer(b"".join(ordered), np.uint8), np.cumsum(lengths) - lengths, lengths


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids",
           keep_text: bool = True) -> DataFrame:
    """Add the token ids of each text as ``ids``; a null or empty text has none.

    ``vocabulary`` is a file of base64 tokens with ranks that every executor can
    open.  Strings of special tokens are ordinary text.  All rows are kept,
    repeated ones too, and all columns (the text if ``keep_text``); one that is
    already named ``ids`` is replaced.
    """
    def start():
        to_ids = encoder(vocabulary).encode
        return lambda texts: [to_ids(texts)]

    return annotate(df, text, f"`{ids}` array<int>", start, keep_text)


def decode(df: DataFrame, vocabulary: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the tokens in ``ids`` stand for as binary ``decoded``.

    No ids give empty bytes, null gives null.  The ids themselves are dropped.
    """
    kept = [f for f in df.schema.fields if f.name not in (ids, decoded)]
    schema = T.StructType([*kept, T.StructField(decoded, T.BinaryType())])

    def run(batches):
        data, starts, lengths = token_bytes(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                column = part.column(0)
                tokens = column.flatten().to_numpy(zero_copy_only=False)
                sizes = lengths[tokens]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                shift = np.repeat(starts[tokens] - ends[:-1], sizes)
                out = data[shift + np.arange(ends[-1])].tobytes()
                counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                bounds = ends[np.concatenate([[0], np.cumsum(counts)])]
                values = [None if null else out[a:b] for a, b, null
                          in zip(bounds, bounds[1:], column.is_null().to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(values, pa.binary())],
                                                 schema.names)

    return df.select(ids, *[df[f"`{f.name}`"] for f in kept]).mapInArrow(run, schema)
