"""Find secrets in text: fixed patterns, and strings that look random to a Markov model.

Two character Markov models, one of random strings and one of ordinary
words, are trained from labelled samples.  A long run of key-like
characters is taken for a secret when its log-likelihood ratio says that it is
random.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans at the same place are listed: pattern, the group that holds
#: the secret, its least length, and substrings of which the lower-cased text has one if it matches.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
               ("password", "passwd", "secret", "token", "apikey", "api_key")),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, ("akia",)),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24, ()),
}
#: Runs of characters that keys are written in, judged by the models.  Shorter runs without a letter are
#: plain numbers.
LEAST_RUN, LEAST_NUMBER = 16, 20
RUN, RUN_KIND = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{LEAST_RUN},}}", "random"
KINDS = [*PATTERNS, RUN_KIND]
#: Log-likelihood ratio (natural logarithm) from which a run counts as random, in all and a character.
LEAST_RATIO, LEAST_RATE = 15.0, 0.5
#: Alphabets that keys are written in, and how many random strings of each are learnt from.
_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ALPHABETS = [_UPPER + _LOWER + _DIGITS, _UPPER + _LOWER + _DIGITS + "+/", _UPPER + _LOWER + _DIGITS + "-_",
             _LOWER + _DIGITS, _UPPER + _DIGITS, _UPPER + "234567", _UPPER + _LOWER, _LOWER, _UPPER,
             _DIGITS + "abcdef", _DIGITS + "ABCDEF"]
SAMPLE_STRINGS = 400
#: Ordinary words are learnt from the words of at most this many documents.
SAMPLE_DOCUMENTS = 1000

_SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"
#: Matches walked through at once.  Every step copies what the walk has gathered, so long lists are walked in blocks.
_BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body's own lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _blocks(items: Column) -> Column:
    """An array cut into arrays of at most ``_BLOCK`` elements; an empty one is a single empty block."""
    return _let(items, lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.size(all_) - 1, F.lit(0)) / _BLOCK).cast("int"), F.lit(1)),
        lambda b: F.slice(all_, b * _BLOCK + 1, F.lit(_BLOCK))))


def _spans(text: Column, kind: str, pattern: str, group: int, least: int, present: Column) -> Column:
    """Matches of a pattern with their places in characters; those with too short a secret are dropped."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    between = F.split(text, pattern, -1)
    # The text after the last match has no match beside it.
    zipped = F.filter(F.arrays_zip(whole.alias("whole"), value.alias("value"), between.alias("before")),
                      lambda m: m["whole"].isNotNull())
    matches = F.transform(zipped, lambda m: F.struct(
        F.length(m["before"]).alias("gap"), F.length(m["whole"]).alias("size"), m["value"].alias("value")))

    def add(done: Column, match: Column) -> Column:
        start = done["at"] + match["gap"]
        end = start + match["size"]
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        match["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(_SPAN)

    def place(done: Column, block: Column) -> Column:
        return _let(F.aggregate(block, F.struct(done["at"].alias("at"), none.alias("spans")), add), lambda walked: F.struct(
            walked["at"].alias("at"), F.concat(done["blocks"], F.array(walked["spans"])).alias("blocks")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("blocks"))
    walked = F.flatten(F.aggregate(_blocks(matches), start, place)["blocks"])
    return F.when(present, F.filter(walked, lambda s: F.length(s["value"]) >= least)).otherwise(none)


def scan(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base``, the spans of the fixed patterns, and ``runs``, the strings left to judge.

    A null text counts as empty and has neither.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    small = F.lower(value)
    found = []
    for kind, (pattern, group, least, hints) in PATTERNS.items():
        present = value.rlike(pattern)
        if hints:
            present = F.lit(False)
            for hint in hints:
                present = present | F.contains(small, F.lit(hint))
        found.append(_spans(value, kind, pattern, group, least, present))
    # Runs of hexadecimal digits alone are found already; lists of checksums have thousands of them.
    runs = F.filter(_spans(value, RUN_KIND, RUN, 0, LEAST_RUN, value.rlike(RUN)), lambda s: ~s["value"].rlike("^[0-9a-f]{24,}$") & (
        s["value"].rlike("[A-Za-z]") | s["value"].rlike("[0-9]") & (F.length(s["value"]) >= LEAST_NUMBER)))
    return documents.withColumns({"base": F.array_sort(F.concat(*found)), "runs": runs})


def samples(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Labelled strings (value, random) to train on: random ones, and words of a bounded number of documents.

    Words also count in capitals and joined in pairs, as identifiers are written.
    """
    order = F.xxhash64(key)
    last = (documents.select(order.alias("o")).orderBy("o").limit(SAMPLE_DOCUMENTS).agg(F.max("o")).first()[0])
    word = F.col("word")
    words = (documents.where(order <= F.lit(last)).select(F.explode(F.split(text, r"\s+")).alias("word"))
             .where(word.rlike("^[A-Za-z0-9+/_=-]{4,19}$"))
             .select(F.explode(F.array(word, F.upper(word), F.concat(word, F.initcap(word)))).alias("value")))
    alphabet = F.get(F.array(*map(F.lit, ALPHABETS)), F.pmod("id", F.lit(len(ALPHABETS))).cast("int"))
    letters = F.transform(F.sequence(F.lit(1), F.lit(32)), lambda i: F.substring(
        alphabet, (F.pmod(F.xxhash64("id", i), F.length(alphabet)) + 1).cast("int"), F.lit(1)))
    strings = (documents.sparkSession.range(SAMPLE_STRINGS * len(ALPHABETS))
               .select(F.array_join(letters, "").alias("value")))
    return (words.withColumn("random", F.lit(False))
            .unionByName(strings.withColumn("random", F.lit(True))))


def train(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of ASCII characters, at index 128 * first + second.

    Only the counts of pairs, at most 2 x 128 x 128 rows, come to the driver.  Pairs
    seldom seen follow the frequency of their second character; without samples of a
    kind, all its pairs are equal.  Pairs with a sign in them, which joins words as well
    as it occurs in keys, say nothing.
    """
    place = F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("i")
    pairs = (labelled.where((F.length("value") > 1) & F.col("value").rlike(r"^[\x00-\x7F]+$"))
             .select("random", "value", place)
             .groupBy("random", F.expr("ascii(substring(value, i, 1))").alias("a"),
                      F.expr("ascii(substring(value, i + 1, 1))").alias("b")).count().collect())
    count, first, second = (defaultdict(int) for _ in range(3))
    for r in pairs:
        count[r["random"], r["a"], r["b"]] += r["count"]
        first[r["random"], r["a"]] += r["count"]
        second[r["random"], r["b"]] += r["count"]
        second[r["random"], None] += r["count"]

    def log_p(random: bool, a: int, b: int) -> float:
        alone = (second[random, b] + 0.5) / (second[random, None] + 64)
        return math.log((count[random, a, b] + 4 * alone) / (first[random, a] + 4))

    return [round(log_p(True, a, b) - log_p(False, a, b), 4) if chr(a).isalnum() and chr(b).isalnum() else 0.0
            for a in range(128) for b in range(128)]


def judge(scanned: DataFrame, model: list[float]) -> DataFrame:
    """Replace ``base`` and ``runs`` by ``secrets``: the base spans, and random runs that overlap none."""
    ratios = F.from_json(F.lit(json.dumps(model)), "array<double>")

    def ratio(value: Column) -> Column:
        # Characters come one by one, each with the one before; a sign says nothing, so the first has one before it.
        return F.aggregate(F.transform(F.split(value, ""), F.ascii), F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum")),
                           lambda done, code: F.struct(code.alias("last"), (done["sum"] + F.coalesce(F.get(
                               ratios, done["last"] * 128 + code), F.lit(0.0))).alias("sum")), lambda done: done["sum"])

    def apart(run: Column) -> Column:
        return ~F.exists("base", lambda s: (s["start"] < run["end"]) & (run["start"] < s["end"]))

    random = F.filter("runs", lambda s: apart(s) & (
        ratio(s["value"]) >= F.greatest(F.lit(LEAST_RATIO), LEAST_RATE * F.length(s["value"]))))
    return scanned.withColumn("secrets", F.array_sort(F.concat("base", random))).drop("runs", "base")


def mask(found: DataFrame, text: str = "text", mark: str = "<secret>") -> DataFrame:
    """Replace every secret in the text by ``mark`` (overlapping ones by a single one) and drop ``secrets``."""
    value = F.col(text)

    def cut_block(done: Column, block: Column) -> Column:
        """Add the text up to the end of a block's last secret, taken from a copy of that part alone."""
        end = F.greatest(done["at"], F.array_max(F.transform(block, lambda s: s["end"])))

        def cut(part: Column) -> Column:
            def add(text: Column, span: Column) -> Column:
                piece = F.when(span["start"] >= text["at"], F.concat(F.substring(
                    part, text["at"] - done["at"] + 1, span["start"] - text["at"]), F.lit(mark))).otherwise(F.lit(""))
                return F.struct(F.greatest(text["at"], span["end"]).alias("at"), F.concat(text["text"], piece).alias("text"))

            return F.aggregate(block, F.struct(done["at"].alias("at"), F.lit("").alias("text")), add)

        return _let(_let(F.substring(value, done["at"] + 1, end - done["at"]), cut), lambda text: F.struct(
            text["at"].alias("at"), F.concat(done["parts"], F.array(text["text"])).alias("parts")))

    masked = F.aggregate(_blocks(F.col("secrets")), F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
                         cut_block, lambda done: F.concat(F.array_join(done["parts"], ""),
                                                          F.substring(value, done["at"] + 1, F.length(value))))
    return found.withColumn(text, F.when(F.size("secrets") > 0, masked).otherwise(value)).drop("secrets")


def listed(spans: Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
