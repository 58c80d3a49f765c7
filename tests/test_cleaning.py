"""What the cleaning jobs store besides their reports, on small made-up tables."""

import datetime as dt

from larkspur.plans import cleaning
from larkspur.sources.store import TableStore

SECTION = "id string, course_id string, sec_id string, semester string, year int"


def _write(spark, folder, tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_clean_enrolments_keep_their_status_when_cleaned_again(spark, scratch):
    key = ("CS-1", "1", "Fall", 2020)
    rows = [("1", *key, " a "), ("1", *key, None), ("1", *key, "A"), ("2", *key, "B"), ("2", *key, "C"), ("3", *key, " "),
            ("9", *key, "A"), ("1", "XX", "1", "Fall", 2020, "A")]
    _write(spark, scratch, {"enrolments": (rows, f"{SECTION}, grade string"), "students": ([("1",), ("2",), ("3",)], "id string"),
                            "courses": ([("CS-1",)], "course_id string")})
    report = {(r.id, r.course_id): (r.grade, r.status) for r in
              cleaning.clean_enrolments(spark, scratch, f"{scratch}/store").collect()}
    assert report == {("1", "CS-1"): ("A", "accepted"), ("2", "CS-1"): (None, "conflict"), ("3", "CS-1"): (None, "accepted"),
                      ("9", "CS-1"): ("A", "unknown_student"), ("1", "XX"): ("A", "unknown_course")}
    store = TableStore(spark, f"{scratch}/store")
    refused = sorted((r.id, r.grade, r.status) for r in store.read("enrolments_quarantine").collect())
    assert refused == [("1", "A", "unknown_course"), ("2", "B", "conflict"), ("2", "C", "conflict"), ("9", "A", "unknown_student")]
    accepted = store.read("enrolments")
    again = cleaning.ops.enrolment_status(accepted, spark.read.parquet(f"{scratch}/students.parquet"),
                                          spark.read.parquet(f"{scratch}/courses.parquet"))
    assert {*again.drop("status").collect()} == {*accepted.collect()} and again.where("status != 'accepted'").isEmpty()


def test_clean_articles(spark, scratch):
    body = "Some words"
    rows = [(1, "Post ", "2018-02-03T10:00:00.000+05:30", body), (2, "POST", "03/02/2018", body), (3, "Post", "2018-02-30", body),
            (4, " ", "2018-02-03", body), (5, "Post", "2018-02-03", "42"), (6, None, None, None), (7, "post", "2018-02-03 ", body)]
    _write(spark, scratch, {"news_articles": (rows, "article_id bigint, source_name string, date_published string, article_body string")})
    day = dt.date(2018, 2, 3)
    report = sorted(map(tuple, cleaning.clean_news_articles(spark, scratch, f"{scratch}/store").collect()))
    assert report == [(1, "Post", day, "accepted"), (2, "Post", day, "copy"), (3, "Post", None, "no_date"),
                      (4, None, day, "no_source"), (5, "Post", day, "no_text"), (6, None, None, "no_text"),
                      (7, "Post", None, "no_date")]
    store = TableStore(spark, f"{scratch}/store")
    assert [tuple(r) for r in store.read("news_articles").collect()] == [(1, "Post", day, body)]
    assert store.read("news_articles_quarantine").where("article_id = 2").first().source_name == "POST"


def test_merged_threads_take_their_posts_along(spark, scratch):
    threads = [(5, "b", "a", 1, 9), (3, "a", "b", 4, None), (6, "a", "a", None, None), (7, "a", "x", None, None)]
    posts = [(1, 5, "a", "hi"), (1, 5, "a", "hi"), (2, 3, "b", "ho"), (3, 7, "a", "hm"), (4, None, "a", "?")]
    _write(spark, scratch, {
        "chat_threads": (threads, "thread_id bigint, uid1 string, uid2 string, lr1 bigint, lr2 bigint"),
        "chat_posts": (posts, "post_id bigint, thread_id bigint, uid string, text string"),
        "chat_users": ([("a",), ("b",)], "uid string")})
    report = cleaning.merge_threads(spark, scratch, f"{scratch}/store").collect()
    assert [tuple(r) for r in report] == [("a", "b", 3, 9, 1, 2, 2)]
    store = TableStore(spark, f"{scratch}/store")
    moved = {(r.post_id, r.thread_id) for r in store.read("chat_posts").collect()}
    assert moved == {(1, 3), (2, 3), (3, 7), (4, None)} and store.read("chat_posts").count() == 5
    assert sorted(r.thread_id for r in store.read("chat_threads_quarantine").collect()) == [6, 7]
