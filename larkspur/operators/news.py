"""News text: word counts, article counts and entity sentiment.

Bodies are split into words with one regular-expression expression on the
executors; every count is an aggregate with map-side partial aggregation, so
a source holding a large share of the articles never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.text import words, year_month
from larkspur.sources.files import WORD_FILES

# Mentions look this many word positions to each side for sentiment words.
SENTIMENT_RADIUS = 5
# Groups need at least this many sentiment yields to be reported.
MIN_SUPPORT = 5
# Lexicons up to this many words are broadcast to the token scan.
LEXICON_BROADCAST_ROWS = 2_000_000


# -- word lists ----------------------------------------------------------------
def clean_word_lists(lines: DataFrame) -> DataFrame:
    """(file_name, line) → distinct (list, word).

    A line whose first non-blank character is ';' is a comment.  Other lines
    split on white space; words are lower-cased and otherwise kept as they are.
    """
    names = F.create_map(*[F.lit(x) for kv in WORD_FILES.items() for x in kv])
    return (lines
            .where(~F.col("line").rlike(r"^\s*;"))
            .select(F.try_element_at(names, F.col("file_name")).alias("list"),
                    F.explode(F.split(F.col("line"), r"\s+")).alias("word"))
            .where(F.col("list").isNotNull() & (F.col("word") != ""))
            .select("list", F.lower("word").alias("word"))
            .distinct())


def lexicon(word_sets: DataFrame) -> DataFrame:
    """(list, word) → one row per word that can equal a token, with its kind flags.

    Words holding anything but a-z can never equal a token and are dropped.
    """
    return (word_sets
            .where(F.col("word").rlike("^[a-z]+$"))
            .groupBy("word")
            .agg(F.max(F.col("list") == "entity").alias("is_entity"),
                 F.max(F.col("list") == "positive").alias("is_positive"),
                 F.max(F.col("list") == "negative").alias("is_negative")))


def _bounded_broadcast(small: DataFrame, limit: int) -> DataFrame:
    return F.broadcast(small) if small.count() <= limit else small


# -- word counts ---------------------------------------------------------------
def article_words(articles: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence: ``keep`` columns plus ``word``."""
    return articles.select(*keep, F.explode(words("article_body")).alias("word"))


def word_count(articles: DataFrame) -> DataFrame:
    """(word, n) over all bodies."""
    return article_words(articles).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by_source(articles: DataFrame) -> DataFrame:
    """(source_name, word, n); sources are grouped exactly as stored, null included."""
    return (article_words(articles, "source_name")
            .groupBy("source_name", "word").agg(F.count(F.lit(1)).alias("n")))


def distinctive_words_by_source(counts: DataFrame, k: int = 20) -> DataFrame:
    """(source_name, word, n, score, rank): the words that a source uses far more than the others do.

    ``counts`` is the result of :func:`word_count_by_source`; it is read three
    times, so store it.  Words are ranked by the log-likelihood ratio of their
    count against the count expected from the whole corpus.  Only words used more than
    expected qualify, so a corpus with a single source gives no rows.
    """
    per_source = counts.groupBy(F.col("source_name").alias("__source")).agg(F.sum("n").alias("T"))
    per_word = counts.groupBy("word").agg(F.sum("n").alias("c"))
    corpus = counts.agg(F.sum("n")).first()[0] or 0

    def whole(column) -> Column:  # products of two counts may exceed 64 bits
        return column.cast("decimal(19,0)")

    n, c = F.col("n"), F.col("c")
    expected = F.col("T").cast("double") * c / F.lit(float(corpus))
    others = F.when(c > n, (c - n) * F.ln((c - n) / (c - expected))).otherwise(0.0)
    best = Window.partitionBy("source_name").orderBy(F.desc("score"), "word")
    return (counts.join(per_word, "word")
            .join(F.broadcast(per_source) if per_source.count() <= LEXICON_BROADCAST_ROWS else per_source,
                  F.col("source_name").eqNullSafe(F.col("__source")))
            .where(whole(n) * whole(F.lit(corpus)) > whole(F.col("T")) * whole(c))
            .select("source_name", "word", "n", (2 * (n * F.ln(n / expected) + others)).alias("score"))
            .withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k))


def articles_per_month(articles: DataFrame) -> DataFrame:
    """(year_month, n): article count per first-seven-character date prefix."""
    return (articles.select(year_month("date_published").alias("year_month"))
            .groupBy("year_month").agg(F.count(F.lit(1)).alias("n")))


def approx_distinct_words_by_source(articles: DataFrame, lg_k: int = 14) -> DataFrame:
    """(source_name, distinct_words) from an HLL sketch per source.

    With ``lg_k`` = 14 the relative standard error is about 0.8%; small
    vocabularies are counted exactly by the sketch's list mode.  The estimate
    is capped by the source's word count.
    """
    w = article_words(articles, "source_name")
    return (w.groupBy("source_name")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).alias("est"),
                 F.count(F.lit(1)).alias("total"))
            .select("source_name", F.least("est", "total").cast("bigint").alias("distinct_words")))


def approx_top_words_by_source(articles: DataFrame, k: int = 20,
                               tracked: int = 20_000) -> DataFrame:
    """(source_name, word, est_n, rank): frequent-items sketch per source.

    The sketch keeps ``tracked`` counters per source, so counts are off by a
    small fraction of the source's word count at most; re-ranking by
    (est_n desc, word) happens inside each row.  In a source whose words are all
    about equally rare the sketch may name fewer than ``k``; words of its
    longest article, counted as one, then fill the list, for no word there is
    noticeably more frequent.
    """
    w = article_words(articles, "source_name")
    top = w.groupBy("source_name").agg(
        F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    longest = (articles.groupBy(F.col("source_name").alias("__source"))
               .agg(F.max_by("article_body", F.length("article_body")).alias("__body"))
               .select("__source", F.array_distinct(words("__body")).alias("__words")))
    top = top.join(longest, top["source_name"].eqNullSafe(longest["__source"]), "left")
    named = F.transform("top", lambda s: F.struct((-s["count"]).alias("neg"), s["item"].alias("word")))
    unnamed = F.array_except("__words", F.transform("top", lambda s: s["item"]))
    fill = F.transform(F.slice(unnamed, F.lit(1), F.lit(int(k)) - F.size("top")),
                       lambda word: F.struct(F.lit(-1).cast("bigint").alias("neg"), word.alias("word")))
    keyed = F.concat(named, fill)
    return (top.select("source_name", F.posexplode(F.sort_array(keyed)).alias("i", "t"))
            .select("source_name", F.col("t.word").alias("word"),
                    (-F.col("t.neg")).cast("bigint").alias("est_n"),
                    (F.col("i") + 1).cast("int").alias("rank")))


# -- entity sentiment ----------------------------------------------------------
def _lexicon_hits(articles: DataFrame, lex: DataFrame) -> DataFrame:
    """Positions of lexicon words in each article, with their kind."""
    tokens = articles.select(
        "article_id", "source_name",
        year_month("date_published").alias("year_month"),
        F.posexplode(words("article_body")).alias("pos", "word"))
    hits = tokens.join(_bounded_broadcast(lex, LEXICON_BROADCAST_ROWS), "word")
    sentiment = (F.when(F.col("is_positive"), F.lit(1))
                 .when(F.col("is_negative"), F.lit(-1)))
    return hits.select("article_id", "source_name", "year_month", "pos", "word",
                       "is_entity", sentiment.alias("sentiment"))


def _near(radius: int):
    return (Window.partitionBy("article_id").orderBy("pos")
            .rangeBetween(-radius, radius))


def entity_mentions(articles: DataFrame, lex: DataFrame,
                    radius: int = SENTIMENT_RADIUS) -> DataFrame:
    """One row per (entity mention, sentiment word within ``radius`` positions).

    The mention itself counts when it is a sentiment word.  A mention without
    any yields one row with sentiment 0 and word_pos null.  Only lexicon words
    reach the window, which is partitioned by article: one task never holds
    more than one article's hits per partition key.
    """
    hits = _lexicon_hits(articles, lex)
    nearby = F.collect_list(
        F.when(F.col("sentiment").isNotNull(),
               F.struct(F.col("pos").alias("word_pos"), F.col("sentiment")))
    ).over(_near(radius))
    mentions = (hits.select("*", nearby.alias("nearby"))
                .where(F.col("is_entity")))
    yields = F.when(F.size("nearby") > 0, F.col("nearby")).otherwise(
        F.array(F.struct(F.lit(None).cast("int").alias("word_pos"),
                         F.lit(0).alias("sentiment"))))
    return (mentions
            .select("article_id", "source_name", "year_month",
                    F.col("word").alias("entity"), F.col("pos").cast("int").alias("mention_pos"),
                    F.explode(yields).alias("y"))
            .select("article_id", "source_name", "year_month", "entity", "mention_pos",
                    F.col("y.word_pos").cast("int").alias("word_pos"),
                    F.col("y.sentiment").cast("int").alias("sentiment")))


def mention_tallies(articles: DataFrame, lex: DataFrame,
                    radius: int = SENTIMENT_RADIUS) -> DataFrame:
    """Per mention: counts of positive (p) and negative-only (n) words nearby.

    The same yields as :func:`entity_mentions`, counted instead of listed.
    """
    hits = _lexicon_hits(articles, lex)
    w = _near(radius)
    return (hits.select("*",
                        F.count_if(F.col("sentiment") == 1).over(w).alias("p"),
                        F.count_if(F.col("sentiment") == -1).over(w).alias("n"))
            .where(F.col("is_entity"))
            .select("source_name", "year_month", F.col("word").alias("entity"), "p", "n"))


def article_mention_tallies(articles: DataFrame, lex: DataFrame,
                            radius: int = SENTIMENT_RADIUS) -> DataFrame:
    """Like :func:`mention_tallies`, keeping the article id of every mention."""
    hits = _lexicon_hits(articles, lex)
    w = _near(radius)
    return (hits.select("*",
                        F.count_if(F.col("sentiment") == 1).over(w).alias("p"),
                        F.count_if(F.col("sentiment") == -1).over(w).alias("n"))
            .where(F.col("is_entity"))
            .select("article_id", "source_name", "year_month", F.col("word").alias("entity"),
                    "p", "n"))


def sentiment_by_article(articles: DataFrame, lex: DataFrame) -> DataFrame:
    """Per article and entity: net sentiment, support and number of mentions.

    The drill-down behind a ranked group: summing an article's rows over a
    (source, month, entity) group gives the group's totals.
    """
    t = article_mention_tallies(articles, lex)
    return (t.groupBy("article_id", "source_name", "year_month", "entity")
            .agg(F.sum(F.col("p") - F.col("n")).cast("bigint").alias("sentiment"),
                 F.sum(F.greatest(F.col("p") + F.col("n"), F.lit(1))).cast("bigint").alias("support"),
                 F.count(F.lit(1)).cast("bigint").alias("mentions")))


def sentiment_counts(tallies: DataFrame) -> DataFrame:
    """(source_name, year_month, entity, sentiment, n): yields per sentiment value."""
    keys = ["source_name", "year_month", "entity"]
    per_group = tallies.groupBy(*keys).agg(
        F.sum("p").alias("pos"), F.sum("n").alias("neg"),
        F.count_if((F.col("p") + F.col("n")) == 0).alias("zero"))
    stacked = per_group.select(*keys, F.explode(F.array(
        F.struct(F.lit(1).alias("sentiment"), F.col("pos").alias("n")),
        F.struct(F.lit(-1).alias("sentiment"), F.col("neg").alias("n")),
        F.struct(F.lit(0).alias("sentiment"), F.col("zero").alias("n")))).alias("s"))
    return (stacked.where(F.col("s.n") > 0)
            .select(*keys, F.col("s.sentiment").cast("int").alias("sentiment"),
                    F.col("s.n").cast("bigint").alias("n")))


def sentiment_totals(tallies: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """(source_name, year_month, entity, overall_sentiment, overall_support),
    keeping groups whose support reaches ``min_support``."""
    support = F.greatest(F.col("p") + F.col("n"), F.lit(1))
    return (tallies.groupBy("source_name", "year_month", "entity")
            .agg(F.sum(F.col("p") - F.col("n")).cast("bigint").alias("overall_sentiment"),
                 F.sum(support).cast("bigint").alias("overall_support"))
            .where(F.col("overall_support") >= min_support))


def source_stance(tallies: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Net sentiment per yield of each source towards each entity, and that of all other sources.

    ``other_tone`` is null for an entity that no other source mentions.  Sources
    below ``min_support`` count among the others but have no row of their own.
    """
    own = (sentiment_totals(tallies, min_support=0).groupBy("source_name", "entity")
           .agg(*(F.sum(c).alias(c) for c in ("overall_sentiment", "overall_support"))))
    everyone = own.groupBy("entity").agg(F.sum("overall_sentiment").alias("sentiment"), F.sum("overall_support").alias("support"))
    others = F.col("support") - F.col("overall_support")
    return (own.where(F.col("overall_support") >= min_support).join(everyone, "entity")
            .select("source_name", "entity", "overall_sentiment", "overall_support",
                    (F.col("overall_sentiment") / F.col("overall_support")).alias("tone"),
                    F.when(others > 0, (F.col("sentiment") - F.col("overall_sentiment")) / others).alias("other_tone")))


def sentiment_rank_order() -> list:
    """Ranking order: strongest feeling first, then the keys with nulls first."""
    return [F.abs(F.col("overall_sentiment")).desc(),
            F.col("source_name").asc_nulls_first(),
            F.col("year_month").asc_nulls_first(),
            F.col("entity").asc_nulls_first()]


def month_changes(totals: DataFrame) -> DataFrame:
    """Add previous_sentiment and change to monthly totals whose year_month is a valid YYYY-MM.

    The month before counts only when it has a row of its own; after a gap both
    columns are null.
    """
    number = F.substring("year_month", 1, 4).cast("int") * 12 + F.substring("year_month", 6, 2).cast("int")
    months = Window.partitionBy("source_name", "entity").orderBy("__month")
    previous = F.when(F.lag("__month").over(months) == F.col("__month") - 1,
                      F.lag("overall_sentiment").over(months))
    return (totals.withColumn("__month", number).withColumn("previous_sentiment", previous).drop("__month")
            .withColumn("change", F.col("overall_sentiment") - F.col("previous_sentiment")))
