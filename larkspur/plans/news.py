"""News jobs: word counts, articles per month and entity sentiment.

Each ``*(spark, data_dir)`` function reads the ``news_articles`` and
``word_lists`` tables from ``data_dir`` and returns its result.  The
``run_*`` functions are the standalone file-to-file jobs: they read a folder
of article JSON files (declared schema) and the three word files, and write
text lines to an output folder that must not exist yet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.text import year_month
from larkspur.operators import news as ops
from larkspur.operators.partitioning import spread
from larkspur.operators.positions import with_position
from larkspur.session import scratch_dir
from larkspur.sources.files import path_exists, read_articles, read_table, write_text
from larkspur.sources.files import read_word_lists as read_word_files


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "news_articles"))


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.lexicon(ops.clean_word_lists(read_table(spark, data_dir, "word_lists")))


def read_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean entity, positive and negative word sets from the raw word-file lines."""
    return ops.clean_word_lists(read_table(spark, data_dir, "word_lists"))


def plain_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_count(_articles(spark, data_dir))


def news_word_count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_count_by_source(_articles(spark, data_dir))


def news_articles_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.articles_per_month(_articles(spark, data_dir))


def approx_distinct_words_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_words_by_source(_articles(spark, data_dir))


def approx_top_words_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_top_words_by_source(_articles(spark, data_dir))


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.entity_mentions(_articles(spark, data_dir), _lexicon(spark, data_dir))


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tallies = ops.mention_tallies(_articles(spark, data_dir), _lexicon(spark, data_dir))
    return ops.sentiment_counts(tallies)


def source_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources write about an entity more kindly or more harshly than the others do."""
    return ops.source_stance(ops.mention_tallies(_articles(spark, data_dir), _lexicon(spark, data_dir)))


def sentiment_by_article(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sentiment_by_article(_articles(spark, data_dir), _lexicon(spark, data_dir))


def ranked_sentiment(articles: DataFrame, lex: DataFrame) -> DataFrame:
    """Entity sentiment totals with support of at least 5, ranked by strength."""
    totals = ops.sentiment_totals(ops.mention_tallies(articles, lex))
    return with_position(totals, ops.sentiment_rank_order(), name="rank")


def news_entity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_sentiment(_articles(spark, data_dir), _lexicon(spark, data_dir))


def entity_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sentiment per source and entity with its change since the month before, largest swings first."""
    dated = _articles(spark, data_dir).where(year_month("date_published").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"))
    totals = ops.sentiment_totals(ops.mention_tallies(dated, _lexicon(spark, data_dir)))
    order = [F.abs("change").desc_nulls_last(), F.col("source_name").asc_nulls_first(), "entity", "year_month"]
    return with_position(ops.month_changes(totals), order, name="__rank").select(
        "source_name", "entity", "year_month", "overall_sentiment", "overall_support", "previous_sentiment",
        "change", F.when(F.col("change").isNotNull(), F.col("__rank")).alias("swing_rank"))


def distinctive_words_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 words that set each news source apart from the rest of the corpus."""
    counts = ops.word_count_by_source(_articles(spark, data_dir))
    path = scratch_dir(spark, "source-words")
    counts.write.parquet(path)
    return ops.distinctive_words_by_source(spark.read.schema(counts.schema).parquet(path))


# -- standalone file jobs ------------------------------------------------------
def _refuse_existing(spark: SparkSession, out_dir: str) -> None:
    if path_exists(spark, out_dir):
        raise FileExistsError(f"output folder already exists: {out_dir}")


def run_word_count_by_source(spark: SparkSession, article_dir: str, out_dir: str) -> None:
    """Article JSON folder → text lines 'source_name<TAB>word<TAB>n'."""
    _refuse_existing(spark, out_dir)
    counts = ops.word_count_by_source(spread(read_articles(spark, article_dir)))
    write_text(counts, out_dir, ["source_name", "word", "n"])


def run_plain_word_count(spark: SparkSession, article_dir: str, out_dir: str) -> None:
    """Article JSON folder → text lines 'word<TAB>n'."""
    _refuse_existing(spark, out_dir)
    write_text(ops.word_count(spread(read_articles(spark, article_dir))), out_dir, ["word", "n"])


def run_entity_sentiment(spark: SparkSession, article_dir: str, word_dir: str,
                         out_dir: str) -> None:
    """Article JSON folder + word-file folder → ranked sentiment lines, in rank order."""
    _refuse_existing(spark, out_dir)
    lex = ops.lexicon(ops.clean_word_lists(read_word_files(spark, word_dir)))
    ranked = ranked_sentiment(spread(read_articles(spark, article_dir)), lex)
    cols = ["rank", "source_name", "year_month", "entity", "overall_sentiment",
            "overall_support"]
    # Positions are already in partition order; sortWithinPartitions keeps
    # every part file in rank order without another shuffle.
    write_text(ranked.sortWithinPartitions(F.col("rank")), out_dir, cols)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="News text jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    wc = sub.add_parser("word-count-by-source")
    wc.add_argument("articles")
    wc.add_argument("output")
    pc = sub.add_parser("word-count")
    pc.add_argument("articles")
    pc.add_argument("output")
    es = sub.add_parser("entity-sentiment")
    es.add_argument("articles")
    es.add_argument("words")
    es.add_argument("output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"larkspur-{args.job}").getOrCreate()
    if args.job == "word-count-by-source":
        run_word_count_by_source(spark, args.articles, args.output)
    elif args.job == "word-count":
        run_plain_word_count(spark, args.articles, args.output)
    else:
        run_entity_sentiment(spark, args.articles, args.words, args.output)


if __name__ == "__main__":
    main()
