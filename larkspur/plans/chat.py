"""Chat jobs over chat_users, chat_threads and chat_posts.

Read-only listings take (spark, data_dir).  Batched changes take the current
tables and a table of requests, publish the new tables through a
:class:`TableStore` and return the per-request outcomes they stored.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.sanitize import sanitize_html
from larkspur.operators import contacts
from larkspur.operators import messaging as ops
from larkspur.operators.maintenance import assign_ids, current_max
from larkspur.session import FileSystem, scratch_dir
from larkspur.sources.files import read_table
from larkspur.sources.render import rows_to_html, rows_to_json
from larkspur.sources.store import TableStore


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def store_for(spark: SparkSession, label: str, root: str | None = None) -> TableStore:
    return TableStore(spark, root or scratch_dir(spark, label))


# -- listings ------------------------------------------------------------------
def chat_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.inbox(_t(spark, data_dir, "chat_threads"), _t(spark, data_dir, "chat_posts"))


def chat_last_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.last_messages(_t(spark, data_dir, "chat_threads"),
                             _t(spark, data_dir, "chat_posts"), _t(spark, data_dir, "chat_users"))


def resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.resume_positions(_t(spark, data_dir, "chat_threads"),
                                _t(spark, data_dir, "chat_posts"))


def unread_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unread_counts(_t(spark, data_dir, "chat_threads"),
                             _t(spark, data_dir, "chat_posts"))


def thread_activity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.thread_activity_by_day(_t(spark, data_dir, "chat_posts"))


def suggest_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, up to ten people who share the most contacts with them and whom they haven't written to yet."""
    path = scratch_dir(spark, "contact-links")
    contacts.contact_links(_t(spark, data_dir, "chat_threads")).write.parquet(path)
    return contacts.suggest_contacts(spark.read.parquet(path), _t(spark, data_dir, "chat_users"))


def reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each user answers the other party, and the median time that takes."""
    answered = ops.replies(_t(spark, data_dir, "chat_threads"), _t(spark, data_dir, "chat_posts"))
    path = scratch_dir(spark, "replies")
    answered.write.parquet(path)
    return ops.reply_times(spark.read.schema(answered.schema).parquet(path))


def users_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.users_directory(_t(spark, data_dir, "chat_users"))


def assign_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New serial ids for every post in (ts, post_id) order, above the current maximum."""
    posts = ops.distinct_posts(_t(spark, data_dir, "chat_posts")).select("post_id", "ts")
    top = current_max(posts, "post_id")
    return assign_ids(posts, [F.col("ts").asc_nulls_first(), F.col("post_id").asc()], top) \
        .select("post_id", "new_id")


def sanitize_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, text, clean_text) for every post: text cleaned against the tag allow-list."""
    posts = ops.distinct_posts(_t(spark, data_dir, "chat_posts"))
    return posts.select("post_id", "text", sanitize_html(F.col("text")).alias("clean_text"))


def table_rows_to_json(spark: SparkSession, data_dir: str,
                       tables: tuple[str, ...] = ("instructors", "chat_posts")) -> DataFrame:
    """(table_name, json): every row of the listed tables as a JSON object."""
    parts = [rows_to_json(_t(spark, data_dir, t)).select(F.lit(t).alias("table_name"), "json")
             for t in tables]
    return reduce(DataFrame.unionByName, parts)


def post_rows_to_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """(is_header, html): the post table as escaped HTML table rows."""
    return rows_to_html(_t(spark, data_dir, "chat_posts"))


# -- validation ----------------------------------------------------------------
def validate_posts(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Check every distinct post; store accepted posts once and quarantine the rest."""
    posts = ops.distinct_posts(_t(spark, data_dir, "chat_posts"))
    checked = ops.post_status(posts, _t(spark, data_dir, "chat_threads"),
                              _t(spark, data_dir, "chat_users"))
    path = scratch_dir(spark, "checked-posts")
    checked.write.parquet(path)
    checked = spark.read.schema(checked.schema).parquet(path)
    store = store_for(spark, "validate-posts", store_root)
    store.commit(replace={
        "chat_posts": checked.where(F.col("status") == "accepted").drop("status"),
        "chat_posts_quarantine": checked.where(F.col("status") != "accepted"),
    })
    FileSystem(spark).delete_own(path)
    accepted = store.read("chat_posts").withColumn("status", F.lit("accepted"))
    cols = ["post_id", "thread_id", "uid", "ts", "status"]
    return accepted.select(*cols).unionByName(store.read("chat_posts_quarantine").select(*cols))


# -- batched changes -----------------------------------------------------------
def create_threads(store: TableStore, threads: DataFrame, users: DataFrame,
                   requests: DataFrame) -> DataFrame:
    """Create threads for (seq, uid, other_id) requests and publish the new thread table."""
    first = current_max(threads, "thread_id") + 1
    outcomes, new_rows = ops.create_threads(threads, users, requests, first)
    store.commit(replace={"chat_threads": threads.unionByName(new_rows),
                          "thread_requests": outcomes})
    return store.read("thread_requests")


def append_posts(store: TableStore, posts: DataFrame, threads: DataFrame, requests: DataFrame,
                 now: dt.datetime, sanitize: bool = True) -> DataFrame:
    """Validate and append (seq, thread_id, uid, text) messages to the post table.

    ``store`` must already hold the current chat_posts table; accepted posts
    are appended to it and the outcomes stored in the same commit.
    """
    first = current_max(posts, "post_id") + 1
    outcomes, new_posts = ops.append_posts(threads, requests, now, first, sanitize)
    store.commit(append={"chat_posts": new_posts.select(*posts.columns)},
                 replace={"post_requests": outcomes})
    return store.read("post_requests")


def send_messages(store: TableStore, posts: DataFrame, threads: DataFrame, requests: DataFrame,
                  now: dt.datetime) -> DataFrame:
    """Send (seq, sender, recipient, text) messages to the conversation of the two people.

    Sent messages are appended to the stored chat_posts table; the outcomes,
    also of pairs without a conversation, are stored in the same commit.
    """
    outcomes, new_posts = ops.send_messages(threads, requests, now, current_max(posts, "post_id") + 1)
    store.commit(append={"chat_posts": new_posts.select(*posts.columns)},
                 replace={"message_requests": outcomes})
    return store.read("message_requests")


def delete_posts(store: TableStore, posts: DataFrame, requests: DataFrame) -> DataFrame:
    """Delete (post_id, requester) posts the requester wrote; publish the rest."""
    outcomes, remaining = ops.delete_posts(posts, requests)
    store.commit(replace={"chat_posts": remaining, "delete_requests": outcomes})
    return store.read("delete_requests")


def mark_read(store: TableStore, threads: DataFrame, posts: DataFrame,
              views: DataFrame) -> DataFrame:
    """Move read markers for (uid, thread_id) views and publish the new thread table."""
    store.write("chat_threads", ops.mark_read(threads, posts, views))
    return store.read("chat_threads")
