"""Two-party chat: inboxes, histories, read markers, searches and validated changes.

Tables: chat_users(uid, name, phone), chat_threads(uid1, uid2, thread_id,
lr1, lr2) and chat_posts(post_id, thread_id, uid, ts, text).  A post is a
distinct post_id: redelivered copies are one post.  Per-thread figures are
aggregates with map-side partial aggregation, so a thread holding a large
share of all posts is folded in many tasks; joins back to posts use
(thread_id, ts) where they can, which spreads a hot thread over many keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.sanitize import sanitize_html
from larkspur.functions.text import is_utc, words
from larkspur.operators.maintenance import assign_ids
from larkspur.operators.positions import with_position, with_sliced_position
from larkspur.session import scratch_dir

# Longest accepted message text, in characters.
MAX_TEXT_CHARS = 256


def _c(name: str) -> Column:
    return F.col(name)


def distinct_posts(posts: DataFrame, *within: str) -> DataFrame:
    """One row per post_id (copies of a post are identical), or per post_id and value of the columns ``within``."""
    return posts.dropDuplicates([*within, "post_id"])


def distinct_threads(threads: DataFrame) -> DataFrame:
    """One row per thread_id (rows equal in thread_id are copies)."""
    return threads.dropDuplicates(["thread_id"])


def canonical_pair(a: Column, b: Column) -> tuple[Column, Column]:
    """The smaller id first, in binary order; callers reject null ids first."""
    return F.least(a, b), F.greatest(a, b)


def thread_owners(threads: DataFrame) -> DataFrame:
    """(thread_id, owner, other, marker): each party of each thread once.

    A self pair has one owner, whose other party is itself and whose marker is lr1.
    """
    t = distinct_threads(threads)
    one = F.struct(_c("uid1").alias("owner"), _c("uid2").alias("other"), _c("lr1").alias("marker"))
    two = F.struct(_c("uid2").alias("owner"), _c("uid1").alias("other"), _c("lr2").alias("marker"))
    parties = F.when(_c("uid1") == _c("uid2"), F.array(one)).otherwise(F.array(one, two))
    return t.select("thread_id", F.inline(parties))


def thread_stats(posts: DataFrame) -> DataFrame:
    """Per thread: last_timestamp, num_msgs (posts with text), and the newest
    and oldest post ids in (ts, post_id) order."""
    key = F.struct(_c("ts"), _c("post_id"))
    return (distinct_posts(posts).where(_c("thread_id").isNotNull())
            .groupBy("thread_id")
            .agg(F.max("ts").alias("last_timestamp"),
                 F.count("text").alias("num_msgs"),
                 F.count(F.lit(1)).alias("n_posts"),
                 F.max_by("post_id", key).alias("newest_id"),
                 F.min_by("post_id", key).alias("oldest_id")))


def newest_posts(posts: DataFrame, stats: DataFrame) -> DataFrame:
    """Every post whose ts equals its thread's latest ts (tied newest posts all kept)."""
    latest = stats.select("thread_id", _c("last_timestamp").alias("ts"))
    return distinct_posts(posts).join(latest, ["thread_id", "ts"])


# Posts of one thread that meet its members in one task; a longer thread is dealt over several.
SLICE_POSTS = 100_000


def _dealt(posts: DataFrame, by_thread: DataFrame, slice_posts: int = SLICE_POSTS) -> tuple[DataFrame, DataFrame]:
    """Both tables with a ``__slice`` to join on beside thread_id: posts dealt over slices, thread rows in every slice.

    The number of slices grows with the thread.  Only threads that need more
    than one are looked up: less than one for every ``slice_posts`` posts, so
    that table can be broadcast at any size and no post is shuffled to meet it.
    """
    long = F.broadcast(posts.groupBy("thread_id").agg(F.ceil(F.count(F.lit(1)) / slice_posts).alias("__slices"))
                       .where(_c("__slices") > 1))
    slices = F.coalesce(_c("__slices"), F.lit(1))
    dealt = posts.join(long, "thread_id", "left").withColumn("__slice", F.pmod(F.xxhash64("post_id"), slices))
    repeated = (by_thread.join(long, "thread_id", "left")
                .withColumn("__slice", F.explode(F.sequence(F.lit(0).cast("bigint"), slices - 1))))
    return dealt.drop("__slices"), repeated.drop("__slices")


# -- inbox ---------------------------------------------------------------------
def inbox_order() -> list[Column]:
    """Threads with messages first, then the latest first (empty ones on top), then by id."""
    return [(F.coalesce(_c("num_msgs"), F.lit(0)) > 0).desc(),
            _c("last_timestamp").desc_nulls_first(),
            _c("thread_id").asc()]


def inbox(threads: DataFrame, posts: DataFrame) -> DataFrame:
    """Every owner's conversation list with figures, in inbox order (position)."""
    stats = thread_stats(posts)
    rows = (thread_owners(threads).join(stats, "thread_id", "left")
            .select("owner", _c("other").alias("uid"), "thread_id", "last_timestamp",
                    F.coalesce(_c("num_msgs"), F.lit(0)).cast("bigint").alias("num_msgs")))
    # Slices follow the inbox order: by day, and by ranges of ids where there is no time.
    day = F.floor(F.unix_micros(_c("last_timestamp").cast("timestamp")) / 86_400_000_000)
    part = F.struct((_c("num_msgs") == 0).alias("empty"), F.coalesce(-day, F.lit(-_NO_DAY)).alias("day"),
                    F.when(day.isNull(), F.floor(_c("thread_id") / 1000)).otherwise(0).alias("ids"))
    return with_sliced_position(rows, part, inbox_order(), group=["owner"])


def last_messages(threads: DataFrame, posts: DataFrame, users: DataFrame) -> DataFrame:
    """Home listing: per owner and thread, the newest post(s) and the other party's name."""
    stats = thread_stats(posts)
    newest = newest_posts(posts, stats).select("thread_id", "ts", "text")
    names = users.select(_c("uid").alias("other"), "name")
    rows = (thread_owners(threads).join(newest, "thread_id", "left")
            .join(names, "other", "left"))
    return rows.select("owner", "name", "ts", "text", "thread_id").distinct()


def search_inbox(inbox_rows: DataFrame, users: DataFrame, requests: DataFrame) -> DataFrame:
    """Inbox rows of each request's owner whose other party's uid or name contains the term.

    Matching is literal and case-sensitive; a null or unknown name never matches.
    """
    names = users.select(_c("uid"), "name")
    rows = inbox_rows.join(names, "uid", "left")
    req = requests.select("owner", "term").distinct()
    hit = F.contains(_c("uid"), _c("term")) | F.coalesce(F.contains(_c("name"), _c("term")),
                                                         F.lit(False))
    return (rows.join(req, "owner").where(hit)
            .select("owner", "term", "uid", "name", "thread_id", "position"))


def thread_activity_by_day(posts: DataFrame) -> DataFrame:
    """Per thread and UTC day: posts, posts with text and distinct senders (late rows included)."""
    tz = posts.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    day = F.to_date(_c("ts")) if is_utc(tz) else F.to_date(F.to_utc_timestamp(_c("ts"), tz))
    return (distinct_posts(posts).where(_c("thread_id").isNotNull() & _c("ts").isNotNull())
            .groupBy("thread_id", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"), F.count("text").alias("with_text"),
                 F.countDistinct("uid").alias("senders")))


def replies(threads: DataFrame, posts: DataFrame) -> DataFrame:
    """(uid, seconds) for every post that follows one by the other party of its thread.

    Posts without a time and posts of outsiders are passed over.  Threads are
    cut into hours, so a busy one spreads over many tasks; the first post of an
    hour follows the last one of the thread's hour before it.
    """
    said = (distinct_posts(posts.select("post_id", "thread_id", "uid", "ts")).where(_c("ts").isNotNull())
            .join(members(threads), ["thread_id", "uid"], "left_semi")
            .select("thread_id", F.floor(F.unix_seconds("ts") / 3600).alias("hour"),
                    F.struct(F.unix_micros("ts").alias("at"), "post_id", "uid").alias("post")))
    hours = Window.partitionBy("thread_id").orderBy("hour")
    before = (said.groupBy("thread_id", "hour").agg(F.max("post").alias("last"))
              .select("thread_id", "hour", F.lag("last").over(hours).alias("earlier")))
    inside = Window.partitionBy("thread_id", "hour").orderBy("post")
    return (said.withColumn("previous", F.lag("post").over(inside)).join(before, ["thread_id", "hour"])
            .withColumn("previous", F.coalesce("previous", "earlier"))
            .where(_c("previous.uid") != _c("post.uid"))
            .select("post.uid", ((_c("post.at") - _c("previous.at")) / 1e6).alias("seconds")))


def reply_times(answered: DataFrame) -> DataFrame:
    """(uid, replies, median_seconds) from the result of :func:`replies`, which is read three times.

    The median is exact: replies are numbered per user, and the middle one or
    two are averaged, so no user's replies need to fit into one task.
    """
    counts = answered.groupBy("uid").agg(F.count(F.lit(1)).alias("replies"))
    placed = with_sliced_position(answered, F.floor(_c("seconds") / 60), [_c("seconds").asc()], group=["uid"])
    middle = F.abs(2 * _c("position") - _c("replies") - 1) <= 1
    return (placed.join(counts, "uid").where(middle)
            .groupBy("uid").agg(F.max("replies").alias("replies"), F.avg("seconds").alias("median_seconds")))


# -- membership and history ----------------------------------------------------
def members(threads: DataFrame) -> DataFrame:
    """(thread_id, uid) for every party of every thread."""
    return thread_owners(threads).select("thread_id", _c("owner").alias("uid")).distinct()


def check_membership(requests: DataFrame, threads: DataFrame) -> DataFrame:
    """(thread_id, uid, is_member) per request: whether the user is a party of the thread."""
    member = members(threads).withColumn("__m", F.lit(True))
    return (requests.select("thread_id", "uid").join(member, ["thread_id", "uid"], "left")
            .select("thread_id", "uid", F.col("__m").isNotNull().alias("is_member")))


def resolve_threads(pairs: DataFrame, threads: DataFrame) -> DataFrame:
    """(uid, other_id, thread_id) per requested pair, in either order; null when none.

    A pair held by several threads gives one row per thread.  Both sides are
    put in canonical order first, so the match is an equi-join, not an OR.
    """
    a, b = canonical_pair(_c("uid1"), _c("uid2"))
    held = distinct_threads(threads).select(a.alias("a"), b.alias("b"), "thread_id")
    ra, rb = canonical_pair(_c("uid"), _c("other_id"))
    req = pairs.select("uid", "other_id", ra.alias("a"), rb.alias("b"))
    return req.join(held, ["a", "b"], "left").select("uid", "other_id", "thread_id")


# Stands for the day of a post without a time, beyond all others.
_NO_DAY = 1 << 40


def _day() -> Column:
    """Whole days since 1970 at a post's time, the same in every time zone."""
    return F.floor(F.unix_seconds("ts") / 86400)


def history_order() -> list[Column]:
    """Newest first: ts descending (null times last), then post_id descending."""
    return [_c("ts").desc_nulls_last(), _c("post_id").desc()]


def thread_history(requests: DataFrame, threads: DataFrame, posts: DataFrame) -> DataFrame:
    """Posts of each requested thread for member viewers, newest first, flagged own/other.

    All viewers of a thread see the same order, so posts are numbered once for
    each thread and given to its viewers, two at most, afterwards.
    """
    viewers = (requests.select(_c("uid").alias("viewer"), "thread_id").distinct()
               .join(members(threads).withColumnRenamed("uid", "viewer"),
                     ["viewer", "thread_id"], "left_semi")
               .groupBy("thread_id").agg(F.collect_list("viewer").alias("__viewers")))
    said = distinct_posts(posts).where(_c("thread_id").isNotNull()).select("thread_id", "post_id", "uid", "ts", "text")
    numbered = with_sliced_position(said, F.coalesce(-_day(), F.lit(_NO_DAY)), history_order(),
                                    group=["thread_id"], only=viewers)
    return (numbered.withColumn("viewer", F.explode("__viewers"))
            .select("viewer", "thread_id", "post_id", "uid", "ts", "text",
                    F.coalesce(_c("uid") == _c("viewer"), F.lit(False)).alias("is_own"), "position"))


def search_messages(searches: DataFrame, threads: DataFrame, posts: DataFrame,
                    slice_posts: int = SLICE_POSTS) -> DataFrame:
    """Posts that hold all words of a search, in any order, from all conversations of the user who asks.

    ``searches`` has (searcher, words), with any number of lower-case words; a
    search for no words finds every post.  Returns searcher, words, post_id,
    thread_id, uid, ts, text and the position within the search, newest first.
    A post meets only the searches of its thread's two members, whatever the
    number of searches, and its words are taken apart once for each.  Copies
    are dropped among the posts found, which are stored: numbering reads them
    twice, and would otherwise search all texts twice.
    """
    asked = (searches.where(_c("searcher").isNotNull() & _c("words").isNotNull())
             .select("searcher", F.array_sort(F.array_distinct("words")).alias("__wanted"), "words").distinct()
             .join(members(threads).withColumnRenamed("uid", "searcher"), "searcher"))
    said = posts.select("thread_id", "post_id", "uid", "ts", "text")
    dealt, repeated = _dealt(said, asked, slice_posts)
    absent = F.array_except("__wanted", F.coalesce(words("text"), F.array().cast("array<string>")))
    found = (dealt.join(repeated, ["thread_id", "__slice"]).where(F.size(absent) == 0)
             .select("searcher", "words", "post_id", "thread_id", "uid", "ts", "text"))
    path = scratch_dir(posts.sparkSession, "found-posts")
    distinct_posts(found, "searcher", "words").write.parquet(path)
    found = posts.sparkSession.read.schema(found.schema).parquet(path)
    return with_sliced_position(found, F.coalesce(-_day(), F.lit(_NO_DAY)), history_order(), group=["searcher", "words"])


def pair_messages(requests: DataFrame, threads: DataFrame, posts: DataFrame, task_posts: int = 10_000) -> DataFrame:
    """All posts between each requested pair of users, oldest first, over all their threads.

    Pairs are compared unordered: both requests and threads are put in
    canonical order, which turns the "either order" match into an equi-join.
    Texts stay behind while posts are numbered, and join by post_id at the end.
    Pairs with more than ``task_posts`` posts are numbered day by day, so they
    spread over many tasks; for most pairs that would only add rows to shuffle.
    """
    a, b = canonical_pair(_c("uid1"), _c("uid2"))
    pairs = distinct_threads(threads).select(a.alias("a"), b.alias("b"), "thread_id")
    ra, rb = canonical_pair(_c("uid"), _c("other_id"))
    req = (requests.select("uid", "other_id").distinct()
           .where(_c("uid").isNotNull() & _c("other_id").isNotNull())
           .select("uid", "other_id", ra.alias("a"), rb.alias("b")))
    lengths = posts.groupBy("thread_id").agg(F.count(F.lit(1)).alias("__posts"))
    long = pairs.join(lengths, "thread_id").groupBy("a", "b").agg((F.sum("__posts") > task_posts).alias("__long"))
    asked = req.join(long, ["a", "b"]).join(pairs, ["a", "b"]).drop("a", "b")
    times = distinct_posts(posts.select("thread_id", "post_id", "ts"))
    numbered = with_sliced_position(asked.join(times, "thread_id"),
                                    F.when(_c("__long"), F.coalesce(_day(), F.lit(-_NO_DAY))).otherwise(0),
                                    [_c("ts").asc_nulls_first(), _c("post_id").asc()],
                                    group=["uid", "other_id"])
    said = distinct_posts(posts).select("post_id", _c("uid").alias("sender"), "text")
    return (numbered.join(said, "post_id")
            .select("uid", "other_id", "thread_id", "post_id", "sender", "ts", "text", "position"))


# -- read markers --------------------------------------------------------------
def resume_positions(threads: DataFrame, posts: DataFrame) -> DataFrame:
    """Where each owner's view of each thread opens: 'newest', 'marker' or 'oldest'.

    'newest' when the thread has no posts or the owner wrote one of its newest
    posts; else 'marker' when the owner has a read marker; else 'oldest'.
    """
    stats = thread_stats(posts)
    wrote_newest = (newest_posts(posts, stats)
                    .select("thread_id", _c("uid").alias("owner")).distinct()
                    .withColumn("__wrote", F.lit(True)))
    rows = (thread_owners(threads).join(stats, "thread_id", "left")
            .join(wrote_newest, ["thread_id", "owner"], "left"))
    empty = _c("n_posts").isNull()
    newest = empty | _c("__wrote").isNotNull()
    at = (F.when(newest, F.lit("newest")).when(_c("marker").isNotNull(), F.lit("marker"))
          .otherwise(F.lit("oldest")))
    post = (F.when(newest, _c("newest_id")).when(_c("marker").isNotNull(), _c("marker"))
            .otherwise(_c("oldest_id")))
    return rows.select("thread_id", "owner", at.alias("resume_at"), post.alias("post_id"))


def unread_counts(threads: DataFrame, posts: DataFrame) -> DataFrame:
    """Per owner and thread: posts from others after the owner's marker in (ts, post_id) order.

    A null, 0 or foreign marker counts every post from others.
    """
    owners = thread_owners(threads)
    dp = distinct_posts(posts).select("thread_id", "post_id", "uid", "ts")
    marks = dp.select("thread_id", _c("post_id").alias("marker"),
                      F.struct(_c("ts"), _c("post_id")).alias("__mk"))
    owners = owners.join(marks, ["thread_id", "marker"], "left").select("thread_id", "owner", "__mk")
    key = F.struct(_c("ts"), _c("post_id"))
    dealt, repeated = _dealt(dp, owners)
    counted = (dealt.join(repeated, ["thread_id", "__slice"])
               .where(~_c("uid").eqNullSafe(_c("owner"))
                      & (_c("__mk").isNull() | (key > _c("__mk"))))
               .groupBy("thread_id", "owner").agg(F.count(F.lit(1)).alias("__n")))
    return (owners.join(counted, ["thread_id", "owner"], "left")
            .select("thread_id", "owner",
                    F.coalesce(_c("__n"), F.lit(0)).cast("bigint").alias("unread")))


def mark_read(threads: DataFrame, posts: DataFrame, views: DataFrame) -> DataFrame:
    """New chat_threads: a viewer's marker moves to the thread's newest post (0 if none).

    A view counts only when the viewer is uid1 or uid2 of the thread; other
    markers keep their stored value.
    """
    stats = thread_stats(posts).select("thread_id", "newest_id")
    seen = views.select("uid", "thread_id").distinct()
    t = distinct_threads(threads).select("thread_id", "uid1", "uid2")
    flags = (seen.join(t, "thread_id")
             .groupBy("thread_id")
             .agg(F.max(_c("uid") == _c("uid1")).alias("__v1"),
                  F.max(_c("uid") == _c("uid2")).alias("__v2")))
    j = threads.join(flags, "thread_id", "left").join(stats, "thread_id", "left")
    newest = F.coalesce(_c("newest_id"), F.lit(0))
    return j.select("uid1", "uid2", "thread_id",
                    F.when(F.coalesce(_c("__v1"), F.lit(False)), newest)
                    .otherwise(_c("lr1")).alias("lr1"),
                    F.when(F.coalesce(_c("__v2"), F.lit(False)), newest)
                    .otherwise(_c("lr2")).alias("lr2"))


# -- validation ----------------------------------------------------------------
def post_status(rows: DataFrame, threads: DataFrame, users: DataFrame,
                max_chars: int = MAX_TEXT_CHARS) -> DataFrame:
    """Add ``status`` to message rows: the first failing check, else 'accepted'.

    Checks in order: unknown_thread, unknown_user, not_member, too_long.
    A thread brings its parties along, so each message is joined only with its
    thread and its writer.
    """
    parties = F.array_union(F.collect_set("uid1"), F.collect_set("uid2"))
    known_threads = threads.groupBy("thread_id").agg(parties.alias("__parties"))
    known_users = users.select("uid").distinct().withColumn("__u", F.lit(True))
    j = (rows.join(known_threads, "thread_id", "left")
         .select(*rows.columns, _c("__parties").isNotNull().alias("__t"),
                 F.array_contains("__parties", _c("uid")).alias("__m"))
         .join(known_users, "uid", "left"))
    status = (F.when(~_c("__t"), F.lit("unknown_thread"))
              .when(_c("uid").isNull() | _c("__u").isNull(), F.lit("unknown_user"))
              .when(~_c("__m"), F.lit("not_member"))
              .when(F.coalesce(F.char_length("text") > max_chars, F.lit(False)),
                    F.lit("too_long"))
              .otherwise(F.lit("accepted")))
    return j.select(*rows.columns, status.alias("status"))


# -- users ---------------------------------------------------------------------
def user_label(uid: Column, name: Column, phone: Column, style: str = "tagged") -> Column:
    """A readable user label, leaving out null parts and their separators.

    'tagged' gives 'uid: …, name: …, phone: …'; 'plain' gives 'uid name phone'.
    """
    if style == "plain":
        return F.concat_ws(" ", uid, name, phone)
    if style != "tagged":
        raise ValueError(f"unknown label style {style}")
    return F.concat_ws(", ",
                       F.concat(F.lit("uid: "), uid),
                       F.concat(F.lit("name: "), name),
                       F.concat(F.lit("phone: "), phone))


def search_users(users: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, value, label) for every user whose uid, name or phone starts with the term.

    Matching is a literal, case-sensitive prefix.  Every prefix of every
    field becomes an equi-join key, so no pair of term and user is compared
    unless the term is one of the user's prefixes.  Both joins are merge joins:
    user tables compress so well that Spark takes even millions of users for a
    small table and would collect them on the driver to broadcast them.
    """
    wanted = terms.select("term").where(_c("term").isNotNull()).distinct()
    # Only prefixes as long as some term can match; the lengths are few
    # (bounded by the longest term), so they travel as a literal array.
    lengths = sorted(r[0] for r in wanted.select(F.char_length("term")).distinct().collect())
    fields = F.array(_c("uid"), _c("name"), _c("phone"))
    sizes = F.array(*[F.lit(n) for n in lengths]) if lengths else F.array().cast("array<int>")
    prefixes = (users.select("uid", F.explode(fields).alias("__f"))
                .where(_c("__f").isNotNull())
                .select("uid", "__f", F.explode(sizes).alias("__n"))
                .where(_c("__n") <= F.char_length("__f"))
                .select("uid", F.substring(_c("__f"), 1, _c("__n")).alias("term")))
    hits = prefixes.join(wanted.hint("merge"), "term").distinct()
    labels = users.select("uid", user_label(_c("uid"), _c("name"), _c("phone")).alias("label"))
    return (hits.join(labels.hint("merge"), "uid")
            .select("term", _c("uid").alias("value"), "label"))


def users_directory(users: DataFrame) -> DataFrame:
    """All users with their position in binary uid order."""
    return with_position(users.select("uid", "name", "phone"), [_c("uid").asc()])


# -- batched changes -----------------------------------------------------------
def create_threads(threads: DataFrame, users: DataFrame, requests: DataFrame,
                   first_new_id: int) -> tuple[DataFrame, DataFrame]:
    """Create conversations for (seq, uid, other_id) requests, once per unordered pair.

    Returns (outcomes, new thread rows).  An outcome is 'no_such_user' when
    either uid is unknown, 'self' for equal uids, 'exists' when a thread or an
    earlier request of the batch holds the pair in either order, else
    'created'.  New threads store the smaller uid first, have null markers and
    get ids from ``first_new_id`` upwards, in order of their first request.
    """
    known = users.select("uid").distinct()
    k1 = known.select(_c("uid").alias("uid"), F.lit(True).alias("__k1"))
    k2 = known.select(_c("uid").alias("other_id"), F.lit(True).alias("__k2"))
    a, b = canonical_pair(_c("uid"), _c("other_id"))
    req = (requests.select("seq", "uid", "other_id")
           .join(k1, "uid", "left").join(k2, "other_id", "left")
           .select("seq", "uid", "other_id", a.alias("a"), b.alias("b"),
                   (_c("__k1").isNotNull() & _c("__k2").isNotNull()).alias("__known")))
    ta, tb = canonical_pair(_c("uid1"), _c("uid2"))
    existing = (distinct_threads(threads).groupBy(ta.alias("a"), tb.alias("b"))
                .agg(F.min("thread_id").alias("__existing")))
    candidates = req.where(_c("__known") & (_c("uid") != _c("other_id")))
    first = candidates.groupBy("a", "b").agg(F.min("seq").alias("__first"))
    fresh = (first.join(existing, ["a", "b"], "left_anti"))
    fresh = assign_ids(fresh, [_c("__first").asc()], first_new_id - 1, name="__new_id")
    j = (req.join(existing, ["a", "b"], "left")
         .join(fresh, ["a", "b"], "left"))
    outcome = (F.when(~_c("__known"), F.lit("no_such_user"))
               .when(_c("uid") == _c("other_id"), F.lit("self"))
               .when(_c("__existing").isNull() & (_c("seq") == _c("__first")), F.lit("created"))
               .otherwise(F.lit("exists")))
    thread_id = (F.when(~_c("__known") | (_c("uid") == _c("other_id")), F.lit(None))
                 .otherwise(F.coalesce(_c("__existing"), _c("__new_id"))))
    outcomes = j.select(_c("seq").cast("bigint").alias("seq"), "uid", "other_id",
                        outcome.alias("outcome"), thread_id.cast("bigint").alias("thread_id"))
    new_rows = fresh.select(_c("a").alias("uid1"), _c("b").alias("uid2"),
                            _c("__new_id").alias("thread_id"),
                            F.lit(None).cast("bigint").alias("lr1"),
                            F.lit(None).cast("bigint").alias("lr2"))
    return outcomes, new_rows


def _numbered(threads: DataFrame, requests: DataFrame, first_new_id: int) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected messages of a batch (seq, thread_id, uid, ...), with ``outcome`` and ``post_id``."""
    known = distinct_threads(threads).select("thread_id").withColumn("__t", F.lit(True))
    member = members(threads).withColumn("__m", F.lit(True))
    j = (requests.join(known, "thread_id", "left")
         .join(member, ["thread_id", "uid"], "left"))
    outcome = (F.when(_c("thread_id").isNull() | _c("__t").isNull(), F.lit("no_such_thread"))
               .when(_c("uid").isNull() | _c("__m").isNull(), F.lit("not_member"))
               .otherwise(F.lit("accepted")))
    checked = j.select(*requests.columns, outcome.alias("outcome"))
    accepted = assign_ids(checked.where(_c("outcome") == "accepted"), [_c("seq").asc()],
                          first_new_id - 1, name="post_id")
    rejected = (checked.where(_c("outcome") != "accepted")
                .withColumn("post_id", F.lit(None).cast("bigint")))
    return accepted, rejected


def _stamped(accepted: DataFrame, now, sanitize: bool = True) -> DataFrame:
    """Post rows of accepted messages, with the time ``now`` and cleaned text."""
    text = sanitize_html(_c("text")) if sanitize else _c("text")
    return accepted.select("post_id", "thread_id", "uid",
                           F.lit(now).cast("timestamp").alias("ts"), text.alias("text"))


def append_posts(threads: DataFrame, requests: DataFrame, now, first_new_id: int,
                 sanitize: bool = True) -> tuple[DataFrame, DataFrame]:
    """Validate, stamp and number a batch of (seq, thread_id, uid, text) messages.

    Returns (outcomes, new post rows).  Outcome 'no_such_thread' when the
    thread is null or unknown, 'not_member' when the sender is not a party of
    it, else 'accepted'.  Accepted messages get ts = ``now``, cleaned text
    (unless ``sanitize`` is off) and post ids from ``first_new_id`` upwards
    in seq order; rejected ones get a null post_id.
    """
    accepted, rejected = _numbered(threads, requests.select("seq", "thread_id", "uid", "text"), first_new_id)
    outcomes = (accepted.select("seq", "thread_id", "uid", "outcome", "post_id")
                .unionByName(rejected.select("seq", "thread_id", "uid", "outcome", "post_id"))
                .select(_c("seq").cast("bigint").alias("seq"), "thread_id", "uid", "outcome",
                        _c("post_id").cast("bigint").alias("post_id")))
    return outcomes, _stamped(accepted, now, sanitize)


def send_messages(threads: DataFrame, requests: DataFrame, now,
                  first_new_id: int) -> tuple[DataFrame, DataFrame]:
    """Send (seq, sender, recipient, text) messages to the conversation of the two people.

    Returns (outcomes, new post rows).  The thread is the one that holds both
    in either order, the one with the smallest id if there are several.
    Outcome 'no_conversation' when there is none, else 'sent'; sent messages
    get ts = ``now``, cleaned text and ids from ``first_new_id`` in seq order.
    ``seq`` tells the messages apart: texts stay behind while conversations are
    looked up and ids given out, and join the sent messages by it at the end.
    """
    pairs = requests.select(_c("sender").alias("uid"), _c("recipient").alias("other_id")).distinct()
    found = (resolve_threads(pairs, threads).groupBy("uid", "other_id")
             .agg(F.min("thread_id").alias("thread_id"))
             .select(_c("uid").alias("sender"), _c("other_id").alias("recipient"), "thread_id"))
    addressed = (requests.select("seq", "sender", "recipient").join(found, ["sender", "recipient"], "left")
                 .select("seq", "thread_id", _c("sender").alias("uid"), "recipient"))
    accepted, rejected = _numbered(threads, addressed, first_new_id)
    reported = accepted.unionByName(rejected).select(
        _c("seq").cast("bigint").alias("seq"), _c("uid").alias("sender"), "recipient",
        F.when(_c("outcome") == "accepted", "sent").otherwise("no_conversation").alias("outcome"), "thread_id", "post_id")
    return reported, _stamped(accepted.join(requests.select("seq", "text"), "seq"), now)


def delete_posts(posts: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete posts on (post_id, requester) requests, only when the requester wrote them.

    Returns (outcomes, remaining posts); every copy of a deleted post goes.
    """
    req = requests.select("post_id", "requester").distinct()
    authored = (distinct_posts(posts).select("post_id", _c("uid").alias("requester"))
                .withColumn("__own", F.lit(True)))
    outcomes = (req.join(authored, ["post_id", "requester"], "left")
                .select("post_id", "requester",
                        _c("__own").isNotNull().alias("deleted")))
    doomed = outcomes.where(_c("deleted")).select("post_id").distinct()
    remaining = posts.join(doomed, "post_id", "left_anti")
    return outcomes, remaining
