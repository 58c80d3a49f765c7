"""Estimates without a frequent value, lines with odd characters, stored views, reports, hot threads."""

import datetime as dt

from larkspur.operators import academic, maintenance, messaging, news
from larkspur.plans import university
from larkspur.sources.files import write_text
from larkspur.sources.store import TableStore


def test_most_common_of_all_unique_values_is_one_of_them(spark):
    rows = spark.range(200_000).selectExpr("id", "CAST(NULL AS STRING) AS nothing")
    found = {r.column_name: r for r in maintenance.column_statistics_approx({"t": rows}).collect()}
    assert 0 <= int(found["id"].most_common) < 200_000 and found["id"].most_common_freq < 0.01
    assert found["nothing"].most_common is None and found["nothing"].most_common_freq == 0


def test_a_source_of_equally_rare_words_gets_its_words(spark):
    words = [f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676 % 26)}{chr(97 + i // 17576)}" for i in range(60_000)]
    rows = [("flat", " ".join(words)), ("small", "one two two"), (None, None), (None, "x")]
    found = news.approx_top_words_by_source(spark.createDataFrame(rows, "source_name string, article_body string"))
    by_source = {}
    for r in found.collect():
        by_source.setdefault(r.source_name, []).append((r.rank, r.word, r.est_n))
    assert len(by_source["flat"]) == 20 and len({w for _, w, _ in by_source["flat"]}) == 20
    assert sorted(by_source["small"]) == [(1, "two", 2), (2, "one", 1)] and by_source[None] == [(1, "x", 1)]


def test_every_row_is_one_readable_line(spark, scratch):
    rows = [("a\tb", 1), ("line\nbreak\r", 2), ("null", 3), (None, 4), ("back\\slash", 5)]
    write_text(spark.createDataFrame(rows, "name string, n int"), scratch)
    lines = sorted(r.value for r in spark.read.text(scratch).collect())
    assert lines == sorted(["a\\tb\t1", "line\\nbreak\\r\t2", "null\t3", "\\N\t4", "back\\\\slash\t5"])


def test_stored_views_answer_from_the_stored_copy(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("view", spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "a")], "id string, course_id string"))
    assert university.view_row_count(store, "view").first()[0] == 3
    assert university.rows_for_id(store, "view", "1").first()[0] == 2
    assert university.rows_for_id(store, "view", "1' OR '1'='1").first()[0] == 0


def test_course_load_counts_a_section_once(spark):
    section = "id string, course_id string, sec_id string, semester string, year int"
    enrolments = spark.createDataFrame([("s", "c", "1", "Fall", 2020)] * 2 + [("s", "?", "1", "Fall", 2020)], section)
    teaching = spark.createDataFrame([("i", "c", "1", "Fall", 2020), ("j", "c", "1", "Fall", 2020), ("i", "c", "2", "Fall", 2020)], section)
    courses = spark.createDataFrame([("c", "D", 4)], "course_id string, dept_name string, credits bigint")
    assert {tuple(r) for r in academic.course_load(courses, enrolments, teaching).collect()} == {
        ("D", 2020, "Fall", 2, 1, 8), (None, 2020, "Fall", 1, 1, 0)}


def test_unread_posts_of_a_thread_that_holds_most_posts(spark):
    threads = spark.createDataFrame([(1, "a", "b", 500, None), (2, "a", "c", None, None)],
                                    "thread_id bigint, uid1 string, uid2 string, lr1 bigint, lr2 bigint")
    posts = spark.range(1, 2001).selectExpr("id AS post_id", "1L AS thread_id", "if(id % 2 = 0, 'a', 'b') AS uid",
                                            "timestamp_seconds(id) AS ts", "'x' AS text")
    found = {(r.thread_id, r.owner): r.unread for r in messaging.unread_counts(threads, posts).collect()}
    assert found == {(1, "a"): 750, (1, "b"): 1000, (2, "a"): 0, (2, "c"): 0}


def test_messages_find_the_conversation_in_either_order(spark):
    threads = spark.createDataFrame([(7, "b", "a", None, None), (5, "a", "b", None, None)],
                                    "thread_id bigint, uid1 string, uid2 string, lr1 bigint, lr2 bigint")
    requests = spark.createDataFrame([(1, "a", "b", "<b>hi</b><script>x</script>"), (2, "b", "a", None), (3, "a", "c", "no"), (4, None, "a", "no")],
                                     "seq bigint, sender string, recipient string, text string")
    outcomes, new_posts = messaging.send_messages(threads, requests, dt.datetime(2026, 1, 1), 10)
    assert sorted(tuple(r)[0:1] + tuple(r)[3:] for r in outcomes.collect()) == [
        (1, "sent", 5, 10), (2, "sent", 5, 11), (3, "no_conversation", None, None), (4, "no_conversation", None, None)]
    assert {r.post_id: r.text for r in new_posts.collect()} == {10: "<b>hi</b>", 11: None}


def test_texts_stay_behind_while_messages_are_addressed(spark):
    # The messages are made up for the test.
    threads = spark.createDataFrame([(7, "b", "a", None, None)], "thread_id bigint, uid1 string, uid2 string, lr1 bigint, lr2 bigint")
    requests = spark.range(1, 3).selectExpr("id AS seq", "'a' AS sender", "'b' AS recipient", "concat('hi ', id) AS text")
    outcomes, _ = messaging.send_messages(threads, requests, dt.datetime(2026, 1, 1), 10)
    assert "text#" not in outcomes._jdf.queryExecution().optimizedPlan().toString()
