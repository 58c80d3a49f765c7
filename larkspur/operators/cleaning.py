"""Cleaning of stored tables: one row per key, tidy values, and a reason for every row that stays out.

Each operator returns statuses or repaired rows; the jobs in ``plans.cleaning``
write clean tables and quarantines from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.operators.academic import SECTION_KEY


def trimmed(text: str) -> Column:
    """A text without white space around it; null if nothing is left."""
    return F.nullif(F.regexp_replace(text, r"^\s+|\s+$", ""), F.lit(""))


def enrolment_status(enrolments: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """One row per enrolment key with its one grade and a status.

    Grades are compared without white space around them and in capitals.  A row
    without a grade contradicts none, but several different grades are a
    ``conflict`` and give null.  Keys of unknown students or courses come first.
    """
    grade = F.upper(trimmed("grade"))
    keys = enrolments.groupBy(*SECTION_KEY).agg(F.min(grade).alias("least"), F.max(grade).alias("most"))
    student = students.select("id", F.lit(True).alias("student")).distinct()
    course = courses.select("course_id", F.lit(True).alias("course")).distinct()
    status = (F.when(F.col("student").isNull(), "unknown_student").when(F.col("course").isNull(), "unknown_course")
              .when(F.col("least") != F.col("most"), "conflict").otherwise("accepted"))
    return (keys.join(student, "id", "left").join(course, "course_id", "left")
            .select(*SECTION_KEY, F.when(F.col("least") == F.col("most"), F.col("least")).alias("grade"),
                    status.alias("status")))


def published_day(text: str) -> Column:
    """The day written as YYYY-MM-DD, alone or before a time, or as DD/MM/YYYY; null for anything else."""
    value = F.col(text)
    iso = F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[\s\S]+)?\z"), F.substring(value, 1, 10))
    slashed = F.when(value.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.concat_ws(
        "-", F.substring(value, 7, 4), F.substring(value, 4, 2), F.substring(value, 1, 2)))
    return F.coalesce(iso, slashed).try_cast("date")


def article_status(articles: DataFrame) -> DataFrame:
    """(article_id, source_name, published, status) of every article.

    Source names that differ in letter case or white space around them are one
    source, named by its most frequent spelling.  Of articles with the same
    source, day and body only the one with the smallest id is accepted; bodies
    are compared by checksum, so they are never shuffled.
    """
    name = trimmed("source_name")
    rows = articles.select(
        "article_id", name.alias("spelling"), F.lower(name).alias("source"), published_day("date_published").alias("published"),
        F.when(F.col("article_body").rlike("[a-zA-Z]"), F.sha2("article_body", 256)).alias("body"))
    names = (articles.select(name.alias("spelling")).where("spelling IS NOT NULL").groupBy("spelling").count()
             .groupBy(F.lower("spelling").alias("source"))
             .agg(F.min_by("spelling", F.struct(-F.col("count"), "spelling")).alias("source_name")))
    rows = rows.join(names, "source", "left")
    first = (rows.where("body IS NOT NULL AND source IS NOT NULL AND published IS NOT NULL")
             .groupBy("source", "published", "body").agg(F.min("article_id").alias("article_id"))
             .select("article_id", F.lit(True).alias("first")))
    status = (F.when(F.col("body").isNull(), "no_text").when(F.col("source_name").isNull(), "no_source")
              .when(F.col("published").isNull(), "no_date").when(F.col("first").isNull(), "copy").otherwise("accepted"))
    return (rows.join(first, "article_id", "left")
            .select("article_id", "source_name", "published", status.alias("status")))


def sound_threads(threads: DataFrame, users: DataFrame) -> DataFrame:
    """Every thread with ``sound``: it is between two different known users."""
    for end in ("uid1", "uid2"):
        known = users.select(F.col("uid").alias(end), F.lit(True).alias(f"__{end}")).distinct()
        threads = threads.join(known, end, "left")
    sound = F.coalesce((F.col("uid1") != F.col("uid2")) & F.col("__uid1") & F.col("__uid2"), F.lit(False))
    return threads.select("thread_id", "uid1", "uid2", "lr1", "lr2", sound.alias("sound"))


def merged_threads(sound: DataFrame) -> DataFrame:
    """One thread per pair of users, the smaller uid first, with the smallest id and the furthest read markers.

    ``old_ids`` lists the threads it is made of.
    """
    turned = F.col("uid1") > F.col("uid2")
    first, second = F.when(turned, F.col("lr2")).otherwise(F.col("lr1")), F.when(turned, F.col("lr1")).otherwise(F.col("lr2"))
    return (sound.groupBy(F.least("uid1", "uid2").alias("uid1"), F.greatest("uid1", "uid2").alias("uid2"))
            .agg(F.min("thread_id").alias("thread_id"), F.max(first).alias("lr1"), F.max(second).alias("lr2"),
                 F.count("*").alias("num_threads"), F.collect_set("thread_id").alias("old_ids")))


def moved_posts(posts: DataFrame, merged: DataFrame) -> DataFrame:
    """The posts, those of merged threads under the thread that was kept."""
    kept = merged.select(F.explode("old_ids").alias("thread_id"), F.col("thread_id").alias("__kept"))
    return (posts.join(kept, "thread_id", "left").withColumn("thread_id", F.coalesce("__kept", "thread_id"))
            .select(posts.columns))
