"""Quality rules from how well a public tokeniser fits a text.

Prose of a language takes a narrow range of letters per token; symbols,
shouting, tables and broken encodings take fewer, or fall back to single bytes,
and repetition lowers the entropy of the tokens.  What is usual is measured for
each language over the whole corpus, and texts far from it are rejected.

The entropy grows with a text's length, so it is compared at equal lengths: a
text of 100 tokens with the first 100 tokens of all texts that have as many.
Texts without a language are compared with those of the language that they seem
to be in, if they are also in the same script.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from collections import Counter
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm import langid
from larkspur.llm.batches import Memo, annotate, text_bytes
from larkspur.llm.storage import stored
from larkspur.llm.words import SPACED, find_words, mix, shingles

#: Shares of a language's median letters per token and token entropy that a text must reach,
#: and how far its share of single-byte tokens may lie above the language's median.
LEAST_FERTILITY, LEAST_ENTROPY, MORE_FALLBACK = 0.84, 0.78, 0.2
#: Token counts, each about 1.4 times the last, at which the entropies of texts are compared.  A count's
#: median is used when so many texts of a language reach it, or half of them if they are few.
LENGTHS = tuple(round(50 * 2 ** (k / 2)) for k in range(40))
LEAST_TEXTS = 20

MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
            "n_repeat_words bigint, letters_per_token double, fallback_share double, token_entropy double, "
            "__entropies array<double>, __seems struct<language:string,script:string>")
_SEEMS = pa.struct([("language", pa.string()), ("script", pa.string())])


def _bytes_of(chars: str) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(chars.encode())] = 1
    return table


_SYMBOL = _bytes_of("#*$%&|<>")
_CHARACTER = np.array([b & 0xC0 != 0x80 for b in range(256)], np.uint8)  # not a continuation byte
_LETTER = np.array([b >= 0xC0 or chr(b).isalnum() and b < 128 for b in range(256)], np.uint8)


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _repeated_words(words) -> np.ndarray:
    """Words of each text inside three-word windows that it holds twice or more."""
    window, at = shingles(words, 3)
    window = mix(window + words.owner[at].astype(np.uint64))
    order = np.argsort(window)
    same = np.diff(window[order]) == 0
    twice = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(order) else order
    covered = np.zeros(len(words.hashes), bool)
    for k in range(3):
        covered[at[order[twice]] + k] = True
    return _per_text(covered, words.first)


def _repeated_lines(text: str | None) -> int:
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _entropy(ids: np.ndarray) -> float:
    counts = np.bincount(ids)
    share = counts[counts > 0] / len(ids)
    return float(-(share * np.log2(share)).sum())


@cache
def _script_of(letter: str) -> str:
    """First word of the character's Unicode name, such as LATIN, CYRILLIC or CJK."""
    return unicodedata.name(letter, "").partition(" ")[0] if letter.isalpha() else ""


def script(text: str) -> str:
    """The script that most letters of a text belong to."""
    found: Counter = Counter()
    for letter, n in Counter(text).items():
        found[_script_of(letter)] += n
    del found[""]
    return max(sorted(found), key=found.get, default="")


@cache
def _pieces(model: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    """A vocabulary, and which of its ids stand for single bytes."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
    single = np.array([vocabulary.is_byte(i) for i in range(vocabulary.get_piece_size())])
    return vocabulary, single


def measure(documents: DataFrame, model: str, text: str = "text", keep_text: bool = True,
            language: str = "lang") -> DataFrame:
    """Add word, line and symbol counts and the token measures of each text.

    ``model`` is a sentencepiece file that every executor can open.  A null or
    blank text has counts of 0 and null token measures.  ``__entropies`` holds
    the entropy of the first tokens at each of ``LENGTHS`` that the text reaches, and
    ``__seems`` the language and script of a text whose ``language`` is null.
    """
    def start(languages: dict[str, str] | None = None):
        vocabulary, single = _pieces(model)
        ids_of = Memo(lambda word: tuple(vocabulary.encode(word)))
        guess = langid.labeller(languages) if languages else None

        def work(texts: pa.Array) -> list[pa.Array]:
            data, offsets = text_bytes(texts)
            words = find_words(data, offsets, SPACED)
            letters = _per_text(_LETTER[data], offsets)
            inside = (SPACED[data] != 0) & (_CHARACTER[data] != 0)
            values, tokens, entropies = texts.to_pylist(), [], []
            for value, n in zip(values, letters.tolist()):
                ids = np.fromiter(chain.from_iterable(map(ids_of.__getitem__, (value or "").split())), np.int32)
                if not len(ids):
                    tokens.append((None, None, None))
                    entropies.append([])
                    continue
                places = np.unique(ids, return_inverse=True)[1]
                tokens.append((n / len(ids), float(single[ids].mean()), _entropy(places)))
                entropies.append([_entropy(places[:size]) for size in LENGTHS[:bisect_right(LENGTHS, len(ids))]])
            seems = ([{"language": name, "script": script(v or "")} for v, (name, _) in zip(values, guess(values))]
                     if guess else [None] * len(values))
            return [*(pa.array(x, pa.int64()) for x in (
                        words.counts, _per_text(inside, offsets), _per_text(_SYMBOL[data], offsets),
                        [_repeated_lines(v) for v in values], _repeated_words(words))),
                    *(pa.array(x, pa.float64()) for x in zip(*tokens)),
                    pa.array(entropies, pa.list_(pa.float64())), pa.array(seems, _SEEMS)]

        return work

    unlabelled = documents.where(F.col(language).isNull())
    if unlabelled.isEmpty():
        return annotate(documents, text, MEASURES, start, keep_text)
    languages = langid.EVERYDAY | langid.learn(documents, language, text)
    return (annotate(documents.where(F.col(language).isNotNull()), text, MEASURES, start, keep_text)
            .unionByName(annotate(unlabelled, text, MEASURES, lambda: start(languages), keep_text)))


def base_failed() -> Column:
    """Texts of under 50 words, or with over half of their words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(measured: DataFrame, language: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with their measures.

    Medians are taken over the texts that pass the base rules: per value of
    ``language``, and for texts without one per language and script that they seem
    to have.  ``measured`` is read several times, so store it.
    """
    group = F.struct(F.coalesce(language, "__seems.language").alias("language"),
                     F.coalesce("__seems.script", F.lit("")).alias("script"))
    rows = measured.withColumn("__group", group)
    passed = rows.where(~base_failed())
    usual = passed.groupBy("__group").agg(*(F.percentile_approx(c, 0.5).alias(f"__{c}")
                                            for c in ("letters_per_token", "fallback_share")))
    at_lengths = (passed.select("__group", F.posexplode("__entropies").alias("length", "entropy"))
                  .groupBy("__group", "length")
                  .agg(F.percentile_approx("entropy", 0.5).alias("entropy"), F.count("*").alias("n"))
                  .groupBy("__group")
                  .agg(F.array_sort(F.collect_list(F.struct("length", "entropy", "n"))).alias("__usual")))
    enough = F.least(F.lit(LEAST_TEXTS), F.get("__usual", F.lit(0))["n"] / 2)
    at_lengths = at_lengths.withColumn("__usual", F.filter("__usual", lambda x: x["n"] >= enough))
    # The longest length that the text and enough others reach; the first one for texts below it.
    reached = F.greatest(F.size("__entropies"), F.lit(1))
    entropy = F.element_at("__usual", F.least(reached, F.size("__usual")))["entropy"]
    fits = ((F.col("letters_per_token") >= LEAST_FERTILITY * F.col("__letters_per_token"))
            & (F.col("token_entropy") >= LEAST_ENTROPY * entropy)
            & (F.col("fallback_share") <= MORE_FALLBACK + F.col("__fallback_share")))
    own = ("base_failed", "kept", "__entropies", "__seems")
    # A row for each language and script: stored, its size tells the planner to broadcast it.
    return (rows.join(stored(usual.join(at_lengths, "__group", "left"), "usual"), "__group", "left")
            .select(*[F.col(f"`{c}`") for c in measured.columns if c not in own],
                    base_failed().alias("base_failed"),
                    (~base_failed() & F.coalesce(fits, F.lit(False))).alias("kept")))
