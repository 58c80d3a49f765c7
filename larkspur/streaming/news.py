"""Streaming news jobs: word counts and entity sentiment kept current as files arrive.

Article files are read with a declared schema as they land in a folder; the
file source records which files each micro-batch took in the checkpoint, so
a restarted query neither skips nor re-reads a file.  Word counts live in the
streaming state store (also in the checkpoint); every micro-batch's changed
groups are written to an :class:`EpochLog`, whose newest row per group is
the current result.  Sentiment sums of each micro-batch are written to such a
log as they are and added up when read.  No watermark is used: a late article
for an old month still updates that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from larkspur.operators import news as ops
from larkspur.sources.files import parse_article_files
from larkspur.streaming.sinks import EpochLog, newest, sums

WORD_KEYS = ["source_name", "word"]
SENTIMENT_KEYS = ["source_name", "year_month", "entity"]


#: Size of the files that a micro-batch takes in.  Every micro-batch has fixed costs of seconds, and
#: article files are small, so a limit by number would make the time grow with the number of files.
BATCH_BYTES = 256 << 20


def _arriving_files(spark: SparkSession, folder: str, files_per_batch: int | None) -> DataFrame:
    """(path, value) of each file arriving in ``folder``, with the whole file text."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return (spark.readStream.option(*limit).text(folder, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), "value"))


def _finish(spark: SparkSession, stream: DataStreamWriter) -> None:
    """Run a stream over the files available now, listing those of a micro-batch in a few tasks for each core.

    Spark's default is a task for each file, up to 10,000, which takes longer
    than reading small files.  The session gets its own setting back at the end.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        stream.trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(name, before)


def article_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Readable articles from JSON files arriving in ``folder``.

    A micro-batch takes ``files_per_batch`` files, or ``BATCH_BYTES`` of them if
    that is None.  An article's id is the path of its file.
    """
    parsed = parse_article_files(_arriving_files(spark, folder, files_per_batch))
    return (parsed.where(F.col("problem").isNull())
            .select(F.col("path").alias("article_id"), "source_name", "date_published", "article_body"))


def record_unreadable_files(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                            files_per_batch: int | None = None) -> None:
    """Append path and reason of each arriving file that holds no article to a Parquet folder, once."""
    unreadable = (parse_article_files(_arriving_files(spark, folder, files_per_batch)).where(F.col("problem").isNotNull())
                  .select("path", F.col("problem").alias("reason")))
    _finish(spark, unreadable.writeStream.outputMode("append").format("parquet")
            .option("path", out_dir).option("checkpointLocation", checkpoint))


def _word_log(spark: SparkSession, out_root: str) -> EpochLog:
    return EpochLog(spark, out_root, newest(WORD_KEYS, ["n"]))


def _sentiment_log(spark: SparkSession, out_root: str) -> EpochLog:
    return EpochLog(spark, out_root, sums(SENTIMENT_KEYS, ["overall_sentiment", "overall_support"]))


def word_counts(articles: DataFrame) -> DataFrame:
    """Running (source_name, word, n) over an article stream."""
    return ops.word_count_by_source(articles)


def run_stream(rows: DataFrame, mode: str, write_batch, checkpoint: str) -> None:
    """Pass everything available now to ``write_batch``, one micro-batch after another, then stop."""
    _finish(rows.sparkSession, rows.writeStream.outputMode(mode)
            .foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint))


def current_word_counts(spark: SparkSession, out_root: str) -> DataFrame:
    rows = _word_log(spark, out_root).current()
    if rows is None:
        return spark.createDataFrame([], "source_name string, word string, n bigint")
    return rows.select(*WORD_KEYS, F.col("n").cast("bigint").alias("n"))


def current_sentiment(spark: SparkSession, out_root: str,
                      min_support: int = ops.MIN_SUPPORT) -> DataFrame:
    rows = _sentiment_log(spark, out_root).current()
    if rows is None:
        return spark.createDataFrame([], "source_name string, year_month string, entity string, "
                                         "overall_sentiment bigint, overall_support bigint")
    return rows.where(F.col("overall_support") >= min_support)


def stream_word_count_by_source(spark: SparkSession, article_dir: str, out_root: str,
                                checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Process the files available now into the running counts; return the current counts."""
    run_stream(word_counts(article_stream(spark, article_dir, files_per_batch)), "update",
               _word_log(spark, out_root).write_batch, checkpoint)
    return current_word_counts(spark, out_root)


def stream_entity_sentiment(spark: SparkSession, article_dir: str, lex: DataFrame,
                            out_root: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Process the files available now into the running sentiment; return the current groups."""
    log = _sentiment_log(spark, out_root)

    def write_batch(articles: DataFrame, epoch_id: int) -> None:
        log.write_batch(ops.sentiment_totals(ops.mention_tallies(articles, lex), min_support=0), epoch_id)

    run_stream(article_stream(spark, article_dir, files_per_batch), "append", write_batch, checkpoint)
    return current_sentiment(spark, out_root)
