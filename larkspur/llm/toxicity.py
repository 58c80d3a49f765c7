"""Score the toxicity of text after undoing its disguises.

Writers hide words behind look-alike characters, spaces between letters and
repeated letters.  Each disguised word becomes a lattice of the letters that it
may stand for; a Viterbi search under a character model of ordinary text finds
the likeliest reading.  The restored words are then scored by weights that are
learnt from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.batches import Memo, annotate
from larkspur.llm.storage import stored

#: Letters that a character may stand for besides itself.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l"}
#: Lengths of the word beginnings that are features besides the whole word.
PREFIXES = (4, 5, 6, 7)
_SPACED = re.compile(r"(?<!\S)(?:[^\s.,;:_*-][ .,;:_*-]{1,2}){3,}[^\s.,;:_*-](?![^\s.,;:!?])")
_EDGE = ".,;:!?\"'()[]{}<>*&%#$-_~|"
_PLAIN = re.compile(r"([^\W\d_])(?!\1\1)(?:([^\W\d_])(?!\2\2))*")


@dataclass
class Model:
    letters: dict[str, float]   # log-probability of each pair of characters
    weights: dict[str, float]   # of whole words (begun by "=") and word beginnings
    slope: float
    offset: float


def restore(word: str, letters: dict[str, float]) -> str:
    """The likeliest reading of a lower-case word; a plain one is returned as it is."""
    paths = {" ": (0.0, "")}
    for run in re.finditer(r"(.)\1*", word, re.S):
        shown, size = run[1], len(run[0])
        readings = [c for c in shown + LOOKALIKES.get(shown, "") if c.isalpha()] or [""]
        lengths = (1, 2) if size > 2 else (size,)
        following: dict[str, tuple[float, str]] = {}
        for before, (score, text) in paths.items():
            for letter in readings:
                for n in lengths if letter else (0,):
                    total, last = score, before
                    for _ in range(n):
                        total += letters.get(last + letter, -12.0)
                        last = letter
                    if last not in following or total > following[last][0]:
                        following[last] = total, text + letter * n
        paths = following
    return max((score + letters.get(last + " ", -12.0), text) for last, (score, text) in paths.items())[1]


def _words(text: str) -> list[str]:
    """Lower-case tokens, with letters that stand apart joined to words."""
    text = text.lower()
    words = text.split()
    if len(words) > 3 and min(map(len, words)) < 3:
        for run in _SPACED.finditer(text):
            joined = re.sub(r"[\s.,;:_*-]", "", run[0])
            words += [joined, joined[1:]]  # a word of one letter may stand before it
    return words


def _reading(token: str, letters: dict[str, float]) -> str:
    word = token.strip(_EDGE)
    return word if _PLAIN.fullmatch(word) else restore(token.strip(".,;:?\"'()[]{}<>*&%#-_~"), letters)


def _features(word: str) -> list[str]:
    return ["=" + word, *(word[:n] for n in PREFIXES if len(word) >= n)] if len(word) > 2 else []


def _distinct_words(texts: DataFrame, text: str) -> DataFrame:
    """Replace each text by its different words, parted by spaces."""
    return annotate(texts, text, "__words string", lambda: lambda values: [
        pa.array([" ".join(set(_words(value or ""))) for value in values.to_pylist()], pa.string())], keep_text=False)


def _likeness(texts: DataFrame, text: str) -> DataFrame:
    """Replace each text by a number that its near copies share: the least hash of three words in a row."""
    def least(value: str | None) -> int:
        words = (value or "").lower().split()
        return min(map(hash, zip(words, words[1:], words[2:])), default=hash(tuple(words)))

    return annotate(texts, text, "__like bigint", lambda: lambda values: [
        pa.array(list(map(least, values.to_pylist())), pa.int64())], keep_text=False)


def _letter_model(tokens: DataFrame) -> dict[str, float]:
    """Log-probability of each letter after another, from all words of letters only."""
    padded = F.concat(F.lit(" "), "token", F.lit(" "))
    places = F.sequence(F.lit(1), F.length("token") + 1)
    pairs = (tokens.where(F.col("token").rlike(r"^\p{L}+$"))
             .select((F.col("good") + F.col("bad")).alias("n"),
                     F.explode(F.transform(places, lambda i: padded.substr(i, F.lit(2)))).alias("pair"))
             .groupBy("pair").agg(F.sum("n").alias("n")).collect())
    firsts: Counter = Counter()
    for pair, n in pairs:
        firsts[pair[0]] += n
    return {pair: math.log(n / firsts[pair[0]]) for pair, n in pairs}


def _feature_rows(tokens: DataFrame, letters: dict[str, float]) -> DataFrame:
    """(feature, good, bad) for the restored form of each token."""
    def start():
        return lambda values: [pa.array([_reading(token, letters) for token in values.to_pylist()], pa.string())]

    word = F.col("word")
    features = F.array(F.concat(F.lit("="), word), *(F.when(F.length(word) >= n, F.substring(word, 1, n)) for n in PREFIXES))
    return (annotate(tokens, "token", "word string", start, keep_text=False).where(F.length(word) > 2)
            .select("good", "bad", F.explode(F.array_compact(features)).alias("feature")))


def fit(texts: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id") -> Model:
    """Learn letters and weights from every text that ``labels`` marks as 0 or 1; the curve is left to ``calibrate``.

    Copies of a text mustn't vote for each of its words, so texts of one label
    that share a rare phrase have one vote together.  Words are counted by
    Spark; only letter pairs and telling features come to the driver.
    """
    marks = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("__label"))
    marked = stored(_likeness(texts.select(key, text), text).join(marks, key)
                    .groupBy(key, "__label").agg(F.min("__like").alias("__like")), "likeness")
    alike = marked.groupBy("__label", "__like").agg(F.count("*").alias("__n"))
    total = {0: 1, 1: 1} | {c: n + 1 for c, n in alike.groupBy("__label").count().collect()}
    votes = marked.join(alike, ["__label", "__like"]).select(key, "__label", (1 / F.col("__n")).alias("__vote"))
    tokens = stored(
        _distinct_words(texts.select(key, text), text).join(votes.hint("merge"), key)  # as many as texts
        .select("__label", "__vote", F.explode(F.split("__words", " ")).alias("token")).groupBy("token")
        .agg(*(F.sum(F.when(F.col("__label") == c, F.col("__vote")).otherwise(0.0)).alias(name)
               for c, name in enumerate(("good", "bad")))), "tokens")
    letters = _letter_model(tokens)

    prior = total[1] / (total[0] + total[1])
    seen = stored(_feature_rows(tokens.where("bad > 0"), letters).groupBy("feature").agg(F.sum("bad").alias("bad")),
                  "features")
    chance = math.log(seen.count() + 1) + 3  # what the luckiest of so many features may reach
    # Without any harmless text a feature's evidence is greatest, so no other one can be telling.
    able = stored(seen.where(F.col("bad") * -math.log(prior) > chance).select("feature"), "features")
    bad, good = F.col("bad"), F.col("good")
    share = bad / (bad + good)
    evidence = bad * F.log(share / prior) + F.when(good > 0, good * F.log((1 - share) / (1 - prior))).otherwise(0.0)
    odds = F.log((bad + 0.1) / total[1]) - F.log((good + 0.1) / total[0])
    telling = (_feature_rows(tokens, letters).join(able, "feature", "left_semi")
               .groupBy("feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
               .where((odds > 3) & (evidence > chance))
               .select("feature", F.round(F.least(odds, F.lit(5.0)), 2)))
    return Model(letters, dict(map(tuple, telling.collect())), 0.0, -20.0)


def learn(labelled: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id") -> Model:
    """Fit the whole model on all texts labelled 0 or 1."""
    model = fit(labelled, labelled, label, text, key)
    return calibrate(model, rate(labelled.select(label, text), model, text), label)


def _weight(word: str, weights: dict[str, float]) -> float:
    return max((weights.get(f, 0.0) for f in _features(word)), default=0.0)


def calibrate(model: Model, rated: DataFrame, label: str = "toxic") -> Model:
    """The model with the logistic curve through the cut that has the fewest errors over all rated texts."""
    toxic = F.col(label).cast("int")
    counts = sorted(map(tuple, rated.where(toxic.isNotNull()).groupBy("weight")
                        .agg(F.count_if(toxic == 0), F.count_if(toxic == 1)).collect()))
    if not any(bad for _, _, bad in counts):
        return replace(model, slope=0.0, offset=-20.0)
    errors = best = sum(good for _, good, _ in counts)
    cut = counts[0][0] - 1.0
    for (value, good, bad), (after, *_) in zip(counts, [*counts[1:], (counts[-1][0] + 2.0,)]):
        errors += bad - good
        if errors < best:
            best, cut = errors, (value + after) / 2
    return replace(model, slope=1.0, offset=-cut)


def rate(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replace the text by ``weight``, the sum of its words' weights; null and empty texts have 0."""
    def start():
        weigh = Memo(lambda token: _weight(_reading(token, model.letters), model.weights))
        return lambda texts: [pa.array([round(sum(map(weigh.__getitem__, _words(value or ""))), 2)
                                        for value in texts.to_pylist()], pa.float64())]

    return annotate(documents, text, "weight double", start, keep_text=False)


def probability(model: Model) -> Column:
    """The chance, from 0 to 1, that a text of some ``weight`` is toxic."""
    power = F.greatest(F.least(model.slope * F.col("weight") + model.offset, F.lit(30.0)), F.lit(-30.0))
    return 1 / (1 + F.exp(-power))


def score(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replace the text by ``score``, from 0 to 1; null and empty texts are scored like harmless ones."""
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in (text, "score", "weight")]
    return rate(documents, model, text).select(*kept, probability(model).alias("score"))
