"""Identify languages by cross-parsing entropy.

For every language a suffix automaton holds the commonest words of its labelled
texts.  A text is cut greedily into the longest pieces that the automaton knows;
the better a language fits, the fewer pieces are needed.  The language with the
lowest code length, pieces times the logarithm of the automaton's text, wins.
The different words of a batch go through an automaton side by side.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.llm.batches import annotate
from larkspur.llm.lookup import Lookup, distinct

#: Characters of each language's commonest words that make its model.
MODEL_CHARS = 30_000
UNKNOWN = "und"
#: Everyday words of common languages, for corpora that have no labelled texts in them.
EVERYDAY = {
    "de": "der die das und ist nicht ich du er sie es wir ihr ein eine einen einem einer in im zu den dem des mit von "
          "auf für sich auch als an nach wie aus bei oder aber wenn nur noch war werden wird sind haben hat kann über "
          "so zum zur durch man sein seine ihre diese dieser dieses mehr sehr schon immer wurde zwischen unter gegen",
    "en": "the of and to in a is that it was for on are as with his they at be this from have or by one had not but "
          "what all were when we there can an your which their said if do will each about how up out them then she "
          "many some so these would other into has more her two like him see time could no make than first been its",
    "es": "el la los las de que y a en un una ser se no haber por con su para como estar tener le lo todo pero más "
          "hacer o poder este esta estos ir otro ese si me ya ver porque dar cuando él muy sin vez mucho saber sobre "
          "también hasta hay donde quien desde todos durante uno ni contra ellos fue son era entre años está del al",
    "fr": "le la les de des du un une et est être avoir que qui dans en pour pas au aux ce cette ces il elle ils elles "
          "nous vous je ne se sur avec plus par mais ou où son sa ses leur leurs tout tous comme faire sont était "
          "fait peut même aussi bien sans deux très entre après avant encore cela ont été sous depuis chez donc",
    "it": "il lo la i gli le di a da in con su per tra fra un uno una e è che non sono ha ho hanno si ma come anche "
          "più questo questa questi quello della delle dello degli dei del nel nella alla alle dal dalla sul essere "
          "stato molto tutto tutti quando dove perché ci se suo sua loro ancora dopo prima senza così già fatto anni",
    "nl": "de het een en van ik te dat die in je is niet op aan met als voor er maar om hem dan zijn haar wij zij ze "
          "was of door over bij ook tot uit naar heb heeft hebben worden wordt werd kan meer geen nog wat deze dit "
          "veel al zo onder tegen na moet zal toen mijn hun waar omdat tussen andere jaar twee ons goed wel hier",
    "pl": "w i na z do się nie to że jest o jak po co ale od za by był była było są tym tego ten ta te przez dla tak "
          "tylko już jego jej ich może przy można oraz bardzo jeszcze gdy kiedy które który która być ma mają też "
          "między przed pod lub czy nad bez więc jako lat roku wszystko gdzie sobie nawet tu pan mnie mi my wy oni",
    "pt": "o a os as de que e do da dos das em um uma para com não por mais se na no nas nos como mas foi ao ele ela "
          "tem à seu sua ou ser quando muito há já está eu também só pelo pela até isso entre era depois sem mesmo "
          "aos ter seus quem me esse eles estão você tinha foram essa num nem suas meu às minha têm são anos então",
}
#: Characters of the longest word that is cut beside others, and how many are cut at once.
WIDEST, TOGETHER = 64, 8192


def _word(token: str) -> str:
    token = token.lower()
    return token if token.isalpha() else "".join(filter(str.isalpha, token))


class SuffixAutomaton:
    """All substrings of a text; ``edges`` leads from state << 21 | character to the next state."""

    def __init__(self, text: str):
        moves, link, length, last = [{}], [-1], [0], 0
        for c in map(ord, text):
            new, p = len(moves), last
            moves.append({})
            length.append(length[last] + 1)
            link.append(0)
            while p >= 0 and c not in moves[p]:
                moves[p][c] = new
                p = link[p]
            if p >= 0:
                q = moves[p][c]
                if length[q] != length[p] + 1:
                    copy = len(moves)
                    moves.append(dict(moves[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    while p >= 0 and moves[p].get(c) == q:
                        moves[p][c] = copy
                        p = link[p]
                    link[q] = q = copy
                link[new] = q
            last = new
        self.edges = {state << 21 | c: to for state, out in enumerate(moves) for c, to in out.items()}
        self.steps = Lookup(*(np.fromiter(x, np.int64) for x in (self.edges.keys(), self.edges.values())))

    def pieces(self, word: str) -> int:
        """Longest known pieces that the word is cut into; an unknown character is one of its own."""
        edges, state, count = self.edges, 0, 1
        for c in map(ord, word):
            state = edges.get(state << 21 | c, -1)
            if state < 0:
                count += 1
                state = edges.get(c, 0)
        return count

    def all_pieces(self, chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """``pieces`` of the words ``chars[start:start + size]``, which are ordered from long to short."""
        counts, state = np.ones(len(starts), np.int64), np.zeros(len(starts), np.int64)
        for k in range(int(sizes.max(initial=0))):
            longer = int(np.searchsorted(-sizes, -k))
            c = chars[starts[:longer] + k]
            state = self.steps[state[:longer] << 21 | c].astype(np.int64)
            new = np.flatnonzero(state < 0)
            counts[new] += 1
            state[new] = np.maximum(self.steps[c[new]], 0)
        return counts


def _commonest(labelled: DataFrame, language: str, text: str, size: int) -> DataFrame:
    """The ``size`` commonest words of each language as (language, word, n), counted over all texts."""
    # Spark's expression for what _word does to each token.
    letters = F.regexp_replace(F.lower(text), r"(?U)[^\p{L}\s]+", "")
    counted = (labelled.where(F.col(language).isNotNull())
               .select(F.col(language).alias("language"), F.explode(F.split(letters, r"(?U)\s+")).alias("word"))
               .where("word != ''").groupBy("language", "word").agg(F.count("*").alias("n")))
    # Rank within slices first, so that no task gets all words of a language.
    for part in (["language", F.pmod(F.xxhash64("word"), F.lit(64))], ["language"]):
        rank = F.row_number().over(Window.partitionBy(*part).orderBy(F.desc("n"), "word"))
        counted = counted.withColumn("rank", rank).where(F.col("rank") <= size).drop("rank")
    return counted


def learn(labelled: DataFrame, language: str = "lang", text: str = "text") -> dict[str, str]:
    """The commonest words of each language over all labelled texts, which Spark counts."""
    words: dict[str, list] = {}
    for name, word, n in _commonest(labelled, language, text, MODEL_CHARS // 4).collect():
        words.setdefault(name, []).append((-n, word))
    model = {}
    for name in sorted(words):
        kept, size = [], 0
        for _, word in sorted(words[name]):
            if size + len(word) < MODEL_CHARS:
                kept.append(word)
                size += len(word) + 3
        model[name] = "\n".join(f" {word} " for word in kept)
    return model


@lru_cache(maxsize=1)
def _automata(samples: tuple[str, ...]) -> list[SuffixAutomaton]:
    """Automata of all samples, kept for a worker's next tasks."""
    return [SuffixAutomaton(sample) for sample in samples]


def _piece_counts(automata: list[SuffixAutomaton], words: list[str]) -> np.ndarray:
    """How many pieces each automaton (row) cuts each word (column) into; an empty word has none."""
    counts = np.zeros((len(automata), len(words)), np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    chars = np.frombuffer(f" {'  '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    for i in np.flatnonzero(sizes > WIDEST):
        counts[:, i] = [a.pieces(f" {words[i]} ") for a in automata]
    short = np.flatnonzero((sizes > 2) & (sizes <= WIDEST))
    short = short[np.argsort(-sizes[short], kind="stable")]
    for at in range(0, len(short), TOGETHER):
        some = short[at:at + TOGETHER]
        for row, automaton in zip(counts, automata):
            row[some] = automaton.all_pieces(chars, starts[some], sizes[some])
    return counts


def labeller(model: dict[str, str]) -> Callable[[list[str | None]], list[tuple[str, float]]]:
    """The function that gives each text's language and the language's share among all."""
    names = sorted(model)
    weights = [math.log(len(model[name]) + 2) for name in names]
    automata = _automata(tuple(model[name] for name in names))

    def label(total: list[int]) -> tuple[str, float]:
        if not any(total):
            return UNKNOWN, 0.0
        costs = [n * w for n, w in zip(total, weights)]
        least = min(costs)
        return names[costs.index(least)], 1 / sum(math.exp(max(least - c, -700)) for c in costs)

    def work(values: list[str | None]) -> list[tuple[str, float]]:
        tokens, ends = [], [0]
        for value in values:
            tokens += (value or "").split()
            ends.append(len(tokens))
        different, of_tokens = distinct(tokens)
        words, of_different = distinct(list(map(_word, different)))
        codes = of_different[of_tokens]
        totals = np.zeros((len(values), len(names)), np.int64)
        for i, counts in enumerate(_piece_counts(automata, words)):
            totals[:, i] = np.diff(np.concatenate([[0], np.cumsum(counts[codes])])[ends])
        return list(map(label, totals.tolist()))

    return work


def identify(documents: DataFrame, model: dict[str, str], text: str = "text") -> DataFrame:
    """Replace the text by ``lang_pred`` and ``score``, the winner's share among all languages.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text when the model is empty.  Ties go to the first language by name.
    """
    def start():
        label = labeller(model)

        def work(texts: pa.Array) -> list[pa.Array]:
            found = label(texts.to_pylist())
            return [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]

        return work

    return annotate(documents, text, "lang_pred string, score double", start, keep_text=False)
