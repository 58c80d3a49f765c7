import datetime as dt

from larkspur.operators import messaging as ops

T0 = dt.datetime(2025, 1, 1)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _chat(spark):
    # A made-up chat: p1 and p3 share a name; thread 2 is empty.
    users = spark.createDataFrame(
        [(f"p{i}", "Same" if i in (1, 3) else f"User {i}", None if i == 4 else f"55500{i}")
         for i in range(1, 9)], "uid string, name string, phone string")
    threads = spark.createDataFrame(
        [("p1", "p2", 1, None, None), ("p1", "p3", 2, None, 0), ("p2", "p4", 3, 5, None)],
        "uid1 string, uid2 string, thread_id long, lr1 long, lr2 long")
    posts = spark.createDataFrame(
        [(1, 1, "p1", _t(1), "hi"), (2, 1, "p2", _t(2), "hello"), (3, 1, "p1", _t(3), None),
         (4, 1, "p2", _t(4), "bye"), (4, 1, "p2", _t(4), "bye"), (5, 3, "p4", _t(5), "yo")],
        "post_id long, thread_id long, uid string, ts timestamp, text string")
    return users, threads, posts


def test_a_large_inbox_is_numbered_in_slices(spark):
    # Made-up threads of one user: some with messages on several days, some with a post without text, most empty.
    threads = spark.createDataFrame([("p0", f"q{i}", i, None, None) for i in range(3000)],
                                    "uid1 string, uid2 string, thread_id long, lr1 long, lr2 long")
    posts = spark.createDataFrame([(i, i, "p0", _t(i * 700 % 9000), None if i % 3 == 0 else "hi") for i in range(1, 90)],
                                  "post_id long, thread_id long, uid string, ts timestamp, text string")
    inbox = ops.inbox(threads, posts).where("owner = 'p0'")
    rows = sorted(inbox.collect(), key=lambda r: (
        r.num_msgs == 0, r.last_timestamp is not None, -(r.last_timestamp or T0).timestamp(), r.thread_id))
    assert [r.position for r in rows] == list(range(1, 3001))
    plan = inbox._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number() windowspecdefinition(owner#" in plan and "__slice" in plan


def test_inbox_order_and_figures(spark):
    users, threads, posts = _chat(spark)
    rows = {(r.owner, r.position): (r.uid, r.thread_id, r.num_msgs)
            for r in ops.inbox(threads, posts).collect()}
    assert rows[("p1", 1)] == ("p2", 1, 3) and rows[("p1", 2)] == ("p3", 2, 0)
    assert rows[("p2", 1)] == ("p4", 3, 1) and rows[("p2", 2)] == ("p1", 1, 3)


def test_history_unread_resume_and_marks(spark):
    users, threads, posts = _chat(spark)
    req = spark.createDataFrame([("p1", 1), ("p4", 1)], "uid string, thread_id long")
    hist = ops.thread_history(req, threads, posts).collect()
    assert {r.viewer for r in hist} == {"p1"}
    assert [r.post_id for r in sorted(hist, key=lambda r: r.position)] == [4, 3, 2, 1]
    unread = {(r.thread_id, r.owner): r.unread for r in ops.unread_counts(threads, posts).collect()}
    assert unread == {(1, "p1"): 2, (1, "p2"): 2, (2, "p1"): 0, (2, "p3"): 0,
                      (3, "p2"): 0, (3, "p4"): 0}
    resume = {(r.thread_id, r.owner): (r.resume_at, r.post_id)
              for r in ops.resume_positions(threads, posts).collect()}
    assert resume[(1, "p2")] == ("newest", 4) and resume[(1, "p1")] == ("oldest", 1)
    assert resume[(2, "p1")] == ("newest", None) and resume[(3, "p2")] == ("marker", 5)
    views = spark.createDataFrame([("p1", 1), ("p9", 3), ("p3", 2)], "uid string, thread_id long")
    marks = {r.thread_id: (r.lr1, r.lr2) for r in ops.mark_read(threads, posts, views).collect()}
    assert marks == {1: (4, None), 2: (None, 0), 3: (5, None)}


def test_create_threads_outcomes(spark):
    users, threads, _ = _chat(spark)
    reqs = spark.createDataFrame(
        [(1, "p2", "p1"), (2, "p1", "p1"), (3, "p1", "p9"), (4, "p5", "p1"), (5, "p1", "p5")],
        "seq long, uid string, other_id string")
    out, new = ops.create_threads(threads, users, reqs, 4)
    got = {r.seq: (r.outcome, r.thread_id) for r in out.collect()}
    assert got == {1: ("exists", 1), 2: ("self", None), 3: ("no_such_user", None),
                   4: ("created", 4), 5: ("exists", 4)}
    assert [(r.uid1, r.uid2, r.thread_id) for r in new.collect()] == [("p1", "p5", 4)]


def test_append_and_delete_posts(spark):
    users, threads, posts = _chat(spark)
    # Made-up messages, one with a script tag.
    reqs = spark.createDataFrame(
        [(2, 1, "p1", "<script>x</script>ok"), (1, 1, "p2", "first"), (3, 1, "p3", "no"),
         (4, 9, "p1", "nothread"), (5, None, "p1", "null")],
        "seq long, thread_id long, uid string, text string")
    out, new = ops.append_posts(threads, reqs, T0, 10)
    got = {r.seq: (r.outcome, r.post_id) for r in out.collect()}
    assert got == {1: ("accepted", 10), 2: ("accepted", 11), 3: ("not_member", None),
                   4: ("no_such_thread", None), 5: ("no_such_thread", None)}
    assert {r.post_id: r.text for r in new.collect()} == {10: "first", 11: "ok"}
    dels = spark.createDataFrame([(4, "p2"), (1, "p2"), (4, "p2")], "post_id long, requester string")
    outcome, remaining = ops.delete_posts(posts, dels)
    assert {(r.post_id, r.deleted) for r in outcome.collect()} == {(4, True), (1, False)}
    assert sorted(r.post_id for r in remaining.collect()) == [1, 2, 3, 5]


def test_user_search_and_inbox_search(spark):
    users, threads, posts = _chat(spark)
    terms = spark.createDataFrame([("Sa",), ("p",), ("5550",), ("%",), ("User 2",)], "term string")
    got = {(r.term, r.value) for r in ops.search_users(users, terms).collect()}
    assert ("Sa", "p1") in got and ("Sa", "p3") in got and ("%", "p1") not in got
    assert len([1 for t, _ in got if t == "p"]) == 8
    assert len([1 for t, _ in got if t == "5550"]) == 7
    label = [r.label for r in ops.search_users(users, terms).collect() if r.value == "p4"][0]
    assert label == "uid: p4, name: User 4"
    req = spark.createDataFrame([("p1", "Sa"), ("p2", "4")], "owner string, term string")
    hits = {(r.owner, r.uid) for r in ops.search_inbox(ops.inbox(threads, posts), users, req).collect()}
    assert hits == {("p1", "p3"), ("p2", "p4")}


def test_post_status_order_of_checks(spark):
    users, threads, _ = _chat(spark)
    rows = spark.createDataFrame(
        [(1, None, "p1", "x"), (2, 9, "p1", "x"), (3, 1, "zz", "x"), (4, 1, None, "x"),
         (5, 1, "p3", "x"), (6, 1, "p1", "y" * 257), (7, 1, "p1", None), (8, 1, "p1", "é" * 256)],
        "post_id long, thread_id long, uid string, text string")
    got = {r.post_id: r.status for r in ops.post_status(rows, threads, users).collect()}
    assert got == {1: "unknown_thread", 2: "unknown_thread", 3: "unknown_user", 4: "unknown_user",
                   5: "not_member", 6: "too_long", 7: "accepted", 8: "accepted"}


def test_post_status_joins_messages_twice(spark):
    """Each join of large tables moves every text, so there is one for the thread and one for the writer."""
    users, threads, _ = _chat(spark)
    rows = spark.createDataFrame([(1, 1, "p1", "x")], "post_id long, thread_id long, uid string, text string")
    plan = ops.post_status(rows, threads, users)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 2


def test_membership_pairs_and_labels(spark):
    users, threads, _ = _chat(spark)
    req = spark.createDataFrame([(1, "p2"), (1, "p3"), (9, "p1")], "thread_id long, uid string")
    got = {(r.thread_id, r.uid): r.is_member for r in ops.check_membership(req, threads).collect()}
    assert got == {(1, "p2"): True, (1, "p3"): False, (9, "p1"): False}
    pairs = spark.createDataFrame([("p2", "p1"), ("p4", "p2"), ("p1", "p9")], "uid string, other_id string")
    got = {(r.uid, r.other_id): r.thread_id for r in ops.resolve_threads(pairs, threads).collect()}
    assert got == {("p2", "p1"): 1, ("p4", "p2"): 3, ("p1", "p9"): None}
    plain = users.where("uid = 'p4'").select(
        ops.user_label(users.uid, users.name, users.phone, "plain")).first()[0]
    assert plain == "p4 User 4"


def test_search_finds_whole_words_in_own_conversations(spark):
    # Made up for the test.
    threads = spark.createDataFrame([(1, "a", "b", None, None), (2, "c", "a", None, None), (3, "b", "c", None, None)],
                                    "thread_id long, uid1 string, uid2 string, lr1 long, lr2 long")
    day = dt.datetime(2025, 1, 1)
    said = [(1, 1, "a", day, "See the red boat"), (2, 1, "b", day, "Boat: RED!"), (3, 1, "b", None, "red-boat, red"),
            (4, 1, "a", day, "redder boats"), (5, 2, "c", day + dt.timedelta(days=2), "the boat is red"), (6, 3, "b", day, "red boat"),
            (7, 2, None, day, None), (2, 1, "b", day, "Boat: RED!")]
    posts = spark.createDataFrame(said, "post_id long, thread_id long, uid string, ts timestamp, text string")
    searches = spark.createDataFrame([("a", ["red", "boat"]), ("a", ["the", "boat", "red"]), ("b", ["boats"]), ("c", []),
                                      ("x", ["red"]), (None, ["red"]), ("a", None)], "searcher string, words array<string>")
    for slice_posts in (2, 1000):
        found = {}
        for r in ops.search_messages(searches, threads, posts, slice_posts).orderBy("position").collect():
            found.setdefault((r.searcher, *r.words), []).append((r.position, r.post_id))
        assert found == {("a", "red", "boat"): [(1, 5), (2, 2), (3, 1), (4, 3)], ("a", "the", "boat", "red"): [(1, 5), (2, 1)],
                         ("b", "boats"): [(1, 4)], ("c",): [(1, 5), (2, 7), (3, 6)]}


def test_search_takes_texts_apart_once(spark):
    """Found posts are numbered without another search, and copies, posts without a thread and odd rows change nothing."""
    # Made up for the test.
    threads = spark.createDataFrame([(1, "a", "a", None, None), (2, "a", "b", None, None), (2, "a", "b", None, None)],
                                    "thread_id long, uid1 string, uid2 string, lr1 long, lr2 long")
    said = [(1, 1, "a", None, "red"), (1, 1, "a", None, "red"), (2, 2, None, T0, "Red!"), (2, 2, None, T0, "Red!"),
            (3, None, "a", T0, "red"), (4, 9, "a", T0, "red"), (5, 2, "b", T0, None), (6, 2, "b", T0, "")]
    posts = spark.createDataFrame(said, "post_id long, thread_id long, uid string, ts timestamp, text string")
    searches = spark.createDataFrame([("a", ["red"]), ("a", ["red"]), ("b", ["red"])], "searcher string, words array<string>")
    for slice_posts in (1, 1000):
        found = ops.search_messages(searches, threads, posts, slice_posts)
        assert sorted((r.searcher, r.position, r.post_id) for r in found.collect()) == [("a", 1, 2), ("a", 2, 1), ("b", 1, 2)]
        assert "regexp_extract_all" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert ops.search_messages(searches, threads, posts.limit(0)).count() == 0


def test_long_threads_are_looked_up_without_moving_posts(spark):
    _, threads, posts = _chat(spark)
    for side in ops._dealt(posts, threads, 2):
        assert "rightHint=(strategy=broadcast)" in side._jdf.queryExecution().optimizedPlan().toString()


def test_pair_messages_over_all_threads_of_a_pair(spark):
    # Made up for the test: a pair with two threads, one of them stored twice, a user's notes to themselves, and odd posts.
    threads = spark.createDataFrame(
        [("a", "b", 1, None, None), ("b", "a", 2, None, None), ("b", "a", 2, None, None), ("c", "c", 3, None, None), ("a", "c", 4, None, None)],
        "uid1 string, uid2 string, thread_id long, lr1 long, lr2 long")
    day = 24 * 60
    said = [(5, 1, "a", _t(0), "hi"), (4, 2, "b", _t(0), None), (4, 2, "b", _t(0), None), (1, 1, "b", _t(2 * day), ""),
            (9, 2, None, None, "no time"), (3, 1, "a", _t(day), "x"), (3, 1, "a", _t(day), "x"), (6, 3, "c", _t(1), "note"),
            (7, None, "a", _t(1), "no thread"), (8, 99, "a", _t(1), "no such thread")]
    posts = spark.createDataFrame(said, "post_id long, thread_id long, uid string, ts timestamp, text string")
    requests = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "a"), ("c", "c"), ("a", "c"), ("a", "nobody"), (None, "a"), ("a", None)],
                                     "uid string, other_id string")
    both = [(1, 9, 2, None, "no time"), (2, 4, 2, "b", None), (3, 5, 1, "a", "hi"), (4, 3, 1, "a", "x"), (5, 1, 1, "b", "")]
    for task_posts in (1, 1000):
        found = {}
        for r in ops.pair_messages(requests, threads, posts, task_posts).orderBy("position").collect():
            found.setdefault((r.uid, r.other_id), []).append((r.position, r.post_id, r.thread_id, r.sender, r.text))
        assert found == {("a", "b"): both, ("b", "a"): both, ("c", "c"): [(1, 6, 3, "c", "note")]}
    assert ops.pair_messages(requests, threads, posts.limit(0)).count() == 0


def test_texts_stay_behind_while_pair_messages_are_numbered(spark):
    # The messages are made up for the test.
    _, threads, _ = _chat(spark)
    posts = spark.range(1, 9).selectExpr("id AS post_id", "1L AS thread_id", "'p1' AS uid", "timestamp_seconds(id) AS ts",
                                         "concat('hi ', id) AS text")
    requests = spark.createDataFrame([("p2", "p1")], "uid string, other_id string")
    lines = ops.pair_messages(requests, threads, posts)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    windows = [i for i, line in enumerate(lines) if line[depths[i]:].startswith("Window")]
    for i in windows:
        below = next((k for k in range(i + 1, len(lines)) if depths[k] <= depths[i]), len(lines))
        assert "text#" not in "".join(lines[i:below])
    assert windows


def test_user_search_broadcasts_no_user_table(spark):
    users = spark.createDataFrame([("u1", "Ann", None)], "uid string, name string, phone string")
    found = ops.search_users(users, users.selectExpr("name AS term"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("Ann", "u1", "uid: u1, name: Ann")]
