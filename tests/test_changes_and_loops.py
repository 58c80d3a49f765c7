"""Worked examples: monthly changes, distinctive words, reply times, loops of parts, SQL requests."""

import datetime as dt
import json
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st

from larkspur.operators import hierarchy, messaging, news
from larkspur.plans.requests import answer_requests

TOTALS = "source_name string, entity string, year_month string, overall_sentiment long"


def test_changes_need_the_month_before(spark):
    rows = [(None, "x", "2018-12", 3), (None, "x", "2019-01", -4), (None, "x", "2019-03", 1), ("a", "x", "2019-02", 9)]
    found = news.month_changes(spark.createDataFrame(rows, TOTALS)).collect()
    assert {(r.source_name, r.year_month): (r.previous_sentiment, r.change) for r in found} == {
        (None, "2018-12"): (None, None), (None, "2019-01"): (3, -7), (None, "2019-03"): (None, None),
        ("a", "2019-02"): (None, None)}


def test_distinctive_words(spark):
    schema = "source_name string, word string, n long"
    rows = [("a", "the", 50), (None, "the", 50), ("a", "ship", 9), ("a", "boat", 9), (None, "ship", 1), (None, "train", 19)]
    found = news.distinctive_words_by_source(spark.createDataFrame(rows, schema)).collect()
    assert {(r.source_name, r["rank"]): r.word for r in found} == {
        ("a", 1): "boat", ("a", 2): "ship", (None, 1): "train", ("a", 3): "the"}
    assert news.distinctive_words_by_source(spark.createDataFrame(rows[:1], schema)).isEmpty()
    assert news.distinctive_words_by_source(spark.createDataFrame([], schema)).isEmpty()


def test_reply_times_pass_over_outsiders_and_cross_hours(spark):
    start = dt.datetime(2025, 5, 1, 10, 59, 30)
    # Chat turns are made up for this test: (post, sender, seconds after the start).
    turns = [(1, "ann", 0), (2, "ann", 5), (3, "eve", 6), (4, "bob", 45), (5, "ann", 45), (6, "bob", 9000), (6, "bob", 9000)]
    posts = [(i, 1, who, start + dt.timedelta(seconds=s), "hi") for i, who, s in turns] + [(9, 1, "bob", None, "hi")]
    threads = spark.createDataFrame([("ann", "bob", 1, None, None)],
                                    "uid1 string, uid2 string, thread_id long, lr1 long, lr2 long")
    posts = spark.createDataFrame(posts, "post_id long, thread_id long, uid string, ts timestamp, text string")
    found = messaging.reply_times(messaging.replies(threads, posts)).collect()
    assert {tuple(r) for r in found} == {("bob", 2, (40 + 8955) / 2), ("ann", 1, 0.0)}


def test_median_of_many_replies_by_one_user(spark):
    times = [(i * 7919) % 1001 / 4 for i in range(500)]
    answered = spark.createDataFrame([("ann", s) for s in times] + [("bob", 3.5)], "uid string, seconds double")
    assert {tuple(r) for r in messaging.reply_times(answered).collect()} == {
        ("ann", 500, statistics.median(times)), ("bob", 1, 3.5)}


def _loops(edges):
    reach = set(edges)
    while more := {(a, d) for a, b in reach for c, d in edges if b == c} - reach:
        reach |= more
    loops = {a: sorted(b for c, b in reach if c == a and (b, a) in reach) for a, b in reach if a == b}
    return {(a, loop[0], len(loop)) for a, loop in loops.items()}


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abcdefgh"), st.sampled_from("abcdefgh")), max_size=12))
def test_loops_match_brute_force(spark, edges):
    found = hierarchy.part_loops(spark.createDataFrame(edges, "pid string, spid string"))
    assert {tuple(r) for r in found.collect()} == _loops(edges)


def test_linked_loops_stay_apart(spark):
    edges = [("a", "b"), ("b", "a"), ("b", "m"), ("m", "c"), ("c", "d"), ("d", "c"), ("c", "e"), ("e", "e"), ("z", "a")]
    found = hierarchy.part_loops(spark.createDataFrame(edges + edges[:2], "pid string, spid string"))
    assert sorted(map(tuple, found.collect())) == [("a", "a", 2), ("b", "a", 2), ("c", "c", 2), ("d", "c", 2), ("e", "e", 1)]


def test_requests_bind_values_and_report_errors(spark, scratch):
    spark.createDataFrame([("x", 1), ("y", None)], "id string, n int").write.parquet(f"{scratch}/t.parquet")
    found = answer_requests(spark, scratch, ["t"], {
        1: ("select * from t where id = ? or n is null order by id", ["x"]),
        2: ("select * from t where id = ?", ["x' or '1'='1"]),
        3: ("select nothing from t", []),
        4: ("select cast(id as int) as n from t", []),
        5: ("select count(*) as n from t where n < ?", [5])}).collect()
    good = [(r.request, json.loads(r.json)) for r in found if r.status]
    assert good == [(1, {"id": "x", "n": 1}), (1, {"id": "y", "n": None}), (5, {"n": 1})]
    bad = {r.request: r.error for r in found if not r.status}
    assert set(bad) == {3, 4} and "nothing" in bad[3] and all(r.json is None for r in found if not r.status)
