import datetime as dt
import json
import os

from pyspark.sql import functions as F

from larkspur.operators import messaging as chat_ops
from larkspur.operators import news as news_ops
from larkspur.session import FileSystem
from larkspur.streaming import chat as chat_stream
from larkspur.streaming import news as news_stream
from larkspur.streaming.sinks import EpochLog, newest, sums

T0 = dt.datetime(2025, 1, 1)


def _land_posts(spark, rows, staging, inbox, name):
    df = spark.createDataFrame(rows, chat_stream.POST_SCHEMA)
    out = f"{staging}/{name}"
    df.coalesce(1).write.parquet(out)
    fs = FileSystem(spark)
    fs.mkdirs(inbox)
    part = [f for f in fs.list_files(out) if f.endswith(".parquet")][0]
    fs.move(f"{out}/{part}", f"{inbox}/{name}.parquet")


def test_post_streams_resume_and_equal_batch(spark, scratch):
    first = [(1, 1, "a", T0, "x"), (2, 1, "b", T0 + dt.timedelta(days=3), None),
             (3, 2, "a", T0, "y")]
    # A redelivered copy and a post two weeks late arrive in the second wave.
    second = [(2, 1, "b", T0 + dt.timedelta(days=3), None), (4, 1, "a", T0 - dt.timedelta(days=14), "z"),
              (5, None, "a", T0, "w")]
    inbox, ck = f"{scratch}/in", f"{scratch}/ck"
    _land_posts(spark, first, f"{scratch}/stage", inbox, "w1")
    chat_stream.stream_inbox(chat_stream.post_stream(spark, inbox), f"{scratch}/state", ck)
    _land_posts(spark, second, f"{scratch}/stage", inbox, "w2")
    got = chat_stream.stream_inbox(chat_stream.post_stream(spark, inbox), f"{scratch}/state", ck)
    figures = {r.thread_id: (r.last_timestamp, r.num_msgs) for r in got.collect()}
    assert figures == {1: (T0 + dt.timedelta(days=3), 2), 2: (T0, 1)}

    out, ck2 = f"{scratch}/dedup", f"{scratch}/ck2"
    chat_stream.stream_posts_dedup(chat_stream.post_stream(spark, inbox), out, ck2)
    chat_stream.stream_posts_dedup(chat_stream.post_stream(spark, inbox), out, ck2)
    ids = sorted(r.post_id for r in spark.read.parquet(out).collect())
    assert ids == [1, 2, 3, 4, 5]

    threads = spark.createDataFrame([("a", "b", 1, None, None)],
                                    "uid1 string, uid2 string, thread_id long, lr1 long, lr2 long")
    users = spark.createDataFrame([("a", "A", None), ("b", "B", None)],
                                  "uid string, name string, phone string")
    routed = chat_stream.stream_posts(chat_stream.post_stream(spark, inbox), threads, users,
                                      f"{scratch}/routed", f"{scratch}/ck3")
    statuses = sorted((r.post_id, r.status) for r in routed.collect())
    batch = sorted((r.post_id, r.status) for r in chat_ops.post_status(
        spark.createDataFrame(first + second, chat_stream.POST_SCHEMA), threads, users).collect())
    assert statuses == batch
    assert statuses.count((2, "accepted")) == 2


def test_article_streams_equal_batch(spark, scratch):
    local = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    staging, inbox = f"{local}/stage", f"{local}/in"
    os.makedirs(staging)
    # Made-up articles; one body has no letters, one source is null.
    bodies = ["acme good day", "ACME bad bad", "acme", "42!", "good acme good", "Acme."]
    for i, body in enumerate(bodies):
        doc = {"source_name": None if i == 4 else "S", "date_published": "2019-02-03",
               "article_body": body}
        with open(f"{staging}/{i}.json", "w") as f:
            json.dump(doc, f, indent=2)
    lines = spark.createDataFrame([("entities.txt", 1, "acme"), ("positive.txt", 1, "good"),
                                   ("negative.txt", 1, "bad")], "file_name string, line_no int, line string")
    # 150,000 more names that no article holds: a large lexicon gives the same result.
    letters = F.translate(F.lower(F.hex("id")), "0123456789", "ghijklmnop")
    more = spark.range(150_000).select(F.lit("entities.txt"), F.col("id").cast("int") + 2, F.concat(F.lit("zz"), letters))
    lex = news_ops.lexicon(news_ops.clean_word_lists(lines.union(more)))
    os.makedirs(inbox)
    for wave in ([0, 1], [2, 3, 4, 5]):
        for i in wave:
            os.rename(f"{staging}/{i}.json", f"{inbox}/{i}.json")
        counts = news_stream.stream_word_count_by_source(spark, inbox, f"{local}/wc", f"{local}/ck1",
                                                         files_per_batch=1)
        sentiment = news_stream.stream_entity_sentiment(spark, inbox, lex, f"{local}/se",
                                                        f"{local}/ck2", files_per_batch=1)
    arts = spark.createDataFrame([(i, None if i == 4 else "S", "2019-02-03", b)
                                  for i, b in enumerate(bodies)],
                                 "article_id long, source_name string, date_published string, "
                                 "article_body string")
    assert sorted(map(tuple, counts.collect()), key=str) == \
        sorted(map(tuple, news_ops.word_count_by_source(arts).collect()), key=str)
    batch = news_ops.sentiment_totals(news_ops.mention_tallies(arts, lex))
    assert sorted(map(tuple, sentiment.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    assert sorted(map(tuple, sentiment.collect()), key=str) == [("S", "2019-02", "acme", -1, 5)]
    assert news_stream.current_sentiment(spark, f"{local}/se", min_support=1) \
        .where(F.col("source_name").isNull()).first().overall_support == 2


def test_epochs_need_no_success_file_and_half_written_ones_are_replaced(spark, scratch):
    conf, name = spark.sparkContext._jsc.hadoopConfiguration(), "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf.set(name, "false")
    try:
        log = EpochLog(spark, scratch)
        log.write_batch(spark.range(3), 0)
        spark.range(5).write.parquet(log.epoch_path(1))  # stopped before its end
        assert log.read_all().count() == 3
        log.write_batch(spark.range(7), 1)
        log.write_batch(spark.range(7), 1)
        assert log.read_all().count() == 10
    finally:
        conf.unset(name)


def test_old_epochs_are_folded_into_snapshots(spark, scratch):
    """Removing what a snapshot has taken in changes nothing, and neither does a retried epoch."""
    fs = FileSystem(spark)
    for name, fold, expected in (("newest", newest(["k"], ["v"]), {0: 9, 1: 10, 2: 11}),
                                 ("sums", sums(["k"], ["v"]), {0: 18, 1: 22, 2: 26})):
        log = EpochLog(spark, f"{scratch}/{name}", fold, fold_every=3)
        assert log.current() is None
        for epoch in [0, 1, 2, 2, 3, 4, 5, 5, 6, 7, 8, 9, 10, 11]:
            log.write_batch(spark.createDataFrame([(epoch % 3, epoch)], "k int, v int"), epoch)
        assert {r.k: r.v for r in log.current().collect()} == expected
        fs.mkdirs(f"{scratch}/gone-{name}")
        for epoch in range(11):
            fs.move(log.epoch_path(epoch), f"{scratch}/gone-{name}/{epoch}")
        assert {r.k: r.v for r in log.current().collect()} == expected


def test_unreadable_article_files_are_recorded_once(spark, scratch):
    files = {"1.json": '{"source_name": "S"}', "2.json": "{broken", "3.json": "[1]"}
    for name, text in files.items():
        FileSystem(spark).touch(f"{scratch}/in/{name}", text)
    for _ in range(2):
        news_stream.record_unreadable_files(spark, f"{scratch}/in", f"{scratch}/bad", f"{scratch}/ck")
    found = {r.path.rpartition("/")[2]: r.reason for r in spark.read.parquet(f"{scratch}/bad").collect()}
    assert found == {"2.json": "malformed_json", "3.json": "not_an_object"}


def _many_small_articles(scratch):
    """A folder with 60 made-up articles of a few words."""
    local = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    os.makedirs(f"{local}/in")
    for i in range(60):
        with open(f"{local}/in/{i}.json", "w") as f:
            json.dump({"source_name": "S", "date_published": "2019-02-03", "article_body": "acme good"}, f)
    return local


def test_sentiment_takes_many_small_files_at_once(spark, scratch):
    local = _many_small_articles(scratch)
    lex = spark.createDataFrame([("acme", True, False, False), ("good", False, True, False)],
                                "word string, is_entity boolean, is_positive boolean, is_negative boolean")
    found = news_stream.stream_entity_sentiment(spark, f"{local}/in", lex, f"{local}/out", f"{local}/ck")
    assert [tuple(r) for r in found.collect()] == [("S", "2019-02", "acme", 60, 60)]
    assert len([n for n in os.listdir(f"{local}/out") if n.startswith("epoch=")]) == 1


def test_word_counts_take_many_small_files_at_once(spark, scratch):
    local = _many_small_articles(scratch)
    found = news_stream.stream_word_count_by_source(spark, f"{local}/in", f"{local}/out", f"{local}/ck")
    assert sorted(map(tuple, found.collect())) == [("S", "acme", 60), ("S", "good", 60)]
    assert len([n for n in os.listdir(f"{local}/out") if n.startswith("epoch=")]) == 1
