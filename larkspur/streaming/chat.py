"""Streaming chat jobs: routing, de-duplication and inbox figures as posts arrive.

Posts arrive as Parquet files; the file source logs which files each
micro-batch took in the checkpoint, so a restart neither skips nor repeats a
file.  No watermark is used anywhere, so no post is dropped for lateness;
the price is that seen post ids stay in the state store (a RocksDB state
store is the setting for large streams).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.operators import messaging as ops
from larkspur.streaming.sinks import EpochLog, newest

POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("thread_id", T.LongType()),
    T.StructField("uid", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("text", T.StringType()),
])


def post_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Posts from Parquet files arriving in ``folder``, in file-name order."""
    return (spark.readStream.schema(POST_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


# -- de-duplication ------------------------------------------------------------
def stream_posts_dedup(posts: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append each post_id once to a Parquet folder; copies arriving later are dropped.

    The file sink's own log makes the output exactly-once across restarts.
    """
    query = (posts.dropDuplicates(["post_id"])
             .writeStream.outputMode("append").format("parquet")
             .option("path", out_dir).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# -- inbox figures -------------------------------------------------------------
def inbox_state(posts: DataFrame) -> DataFrame:
    """Running (thread_id, last_timestamp, num_msgs) over distinct posts."""
    return (posts.dropDuplicates(["post_id"])
            .where(F.col("thread_id").isNotNull())
            .groupBy("thread_id")
            .agg(F.max("ts").alias("last_timestamp"), F.count("text").alias("num_msgs")))


def stream_inbox(posts: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    spark = posts.sparkSession
    log = EpochLog(spark, out_root, newest(["thread_id"], ["last_timestamp", "num_msgs"]))
    query = (inbox_state(posts).writeStream.outputMode("update")
             .foreachBatch(log.write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    rows = log.current()
    if rows is None:
        return spark.createDataFrame([], "thread_id bigint, last_timestamp timestamp, "
                                         "num_msgs bigint")
    return rows.select("thread_id", "last_timestamp",
                       F.col("num_msgs").cast("bigint").alias("num_msgs"))


# -- routing -------------------------------------------------------------------
class PostRouter:
    """foreachBatch callback: accepted rows to the post table, the rest to a quarantine."""

    def __init__(self, spark: SparkSession, root: str, threads: DataFrame, users: DataFrame):
        self.accepted = EpochLog(spark, f"{root.rstrip('/')}/posts")
        self.rejected = EpochLog(spark, f"{root.rstrip('/')}/quarantine")
        self.threads = threads
        self.users = users

    def route(self, batch: DataFrame, epoch_id: int) -> None:
        checked = ops.post_status(batch, self.threads, self.users).persist()
        try:
            self.accepted.write_batch(checked.where(F.col("status") == "accepted"), epoch_id)
            self.rejected.write_batch(checked.where(F.col("status") != "accepted"), epoch_id)
        finally:
            checked.unpersist()


def stream_posts(posts: DataFrame, threads: DataFrame, users: DataFrame, out_root: str,
                 checkpoint: str) -> DataFrame:
    """Route every arriving row; return (post_id, thread_id, uid, ts, status) of all routed rows."""
    spark = posts.sparkSession
    router = PostRouter(spark, out_root, threads, users)
    query = (posts.writeStream.foreachBatch(router.route)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    cols = ["post_id", "thread_id", "uid", "ts", "status"]
    parts = [log.read_all() for log in (router.accepted, router.rejected)]
    parts = [p.select(*cols) for p in parts if p is not None]
    if not parts:
        return spark.createDataFrame([], "post_id bigint, thread_id bigint, uid string, "
                                         "ts timestamp, status string")
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0]
