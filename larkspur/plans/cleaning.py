"""Jobs that clean stored tables: clean rows go to one table, the rest to a quarantine with a reason.

Each takes (spark, data_dir) and optionally the folder to write to, stores all
its tables in one commit, and returns a report with a row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators import cleaning as ops
from larkspur.operators.academic import SECTION_KEY
from larkspur.session import scratch_dir
from larkspur.sources.files import read_table
from larkspur.sources.store import TableStore


def clean_enrolments(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Store one row per accepted enrolment key, and all rows of the other keys as they were."""
    store = TableStore(spark, store_root or scratch_dir(spark, "clean-enrolments"))
    enrolments = read_table(spark, data_dir, "enrolments")
    store.write("enrolment_report", ops.enrolment_status(
        enrolments, read_table(spark, data_dir, "students"), read_table(spark, data_dir, "courses")))
    report = store.read("enrolment_report")
    refused = report.where("status != 'accepted'").select(*SECTION_KEY, "status")
    store.commit(replace={"enrolments": report.where("status = 'accepted'").drop("status"),
                          "enrolments_quarantine": enrolments.join(refused, SECTION_KEY)})
    return report


def clean_news_articles(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Store accepted articles with one name per source and real dates, and the others as they were."""
    store = TableStore(spark, store_root or scratch_dir(spark, "clean-articles"))
    articles = read_table(spark, data_dir, "news_articles")
    store.write("article_report", ops.article_status(articles))
    report = store.read("article_report")
    accepted = report.where("status = 'accepted'").drop("status")
    refused = report.where("status != 'accepted'").select("article_id", "status")
    store.commit(replace={"news_articles": accepted.join(articles.select("article_id", "article_body"), "article_id"),
                          "news_articles_quarantine": articles.join(refused, "article_id")})
    return report


def merge_threads(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Store one thread per pair of users with the posts of all their threads; set aside threads that aren't sound."""
    store = TableStore(spark, store_root or scratch_dir(spark, "merge-threads"))
    checked = ops.sound_threads(read_table(spark, data_dir, "chat_threads"), read_table(spark, data_dir, "chat_users"))
    store.write("merged_threads", ops.merged_threads(checked.where("sound")))
    merged = store.read("merged_threads")
    store.commit(replace={
        "chat_threads": merged.select("uid1", "uid2", "thread_id", "lr1", "lr2"),
        "chat_threads_quarantine": checked.where("NOT sound").drop("sound"),
        "chat_posts": ops.moved_posts(read_table(spark, data_dir, "chat_posts"), merged)})
    posts = (store.read("chat_posts").select("thread_id", "post_id").distinct()
             .groupBy("thread_id").agg(F.count("*").alias("num_posts")))
    return merged.join(posts, "thread_id", "left").select(
        "uid1", "uid2", "thread_id", "lr1", "lr2", "num_threads", F.coalesce("num_posts", F.lit(0)).alias("num_posts"))
