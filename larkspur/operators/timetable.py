"""Exam slots: courses that share a student never get the same one.

Courses are taken in order, those that clash with most others first, and each
gets the first slot that no clashing course before it has.  This happens in
blocks of courses: what earlier blocks decided arrives by a join, and only the
clashes inside one block of one semester meet in a task.
"""

from __future__ import annotations

from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.operators.positions import with_position
from larkspur.session import scratch_dir

TERM = ["year", "semester"]
# Courses of one semester that get their slots in one task; a block has at most half the square of it in clashes.
BLOCK_COURSES = 1000


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clashes(enrolments: DataFrame) -> DataFrame:
    """(year, semester, course_id, other): every two courses of a semester that share a student, in both directions."""
    taken = enrolments.select(*TERM, "id", "course_id").dropna().distinct()
    return (taken.join(taken.withColumnRenamed("course_id", "other"), [*TERM, "id"])
            .where("course_id != other").select(*TERM, "course_id", "other").distinct())


def _first_free(courses: pd.DataFrame) -> pd.DataFrame:
    """Slots of one block of a semester: each course, by position, takes the first that no clashing one before it has."""
    courses = courses.sort_values("position")
    slots: dict[int, int] = {}
    for position, barred, before in zip(courses["position"], courses["barred"], courses["before"]):
        full = {*barred, *(slots[p] for p in before)}
        slots[position] = next(slot for slot in count(1) if slot not in full)
    return courses[[*TERM, "position"]].assign(slot=list(slots.values()))


def exam_slots(enrolments: DataFrame, block_courses: int = BLOCK_COURSES) -> DataFrame:
    """(year, semester, course_id, students, clashes, slot) for every course that somebody takes in a semester.

    ``clashes`` counts the courses with a student in common.  Slots start at 1;
    a course in a later slot clashes with one in each slot before.  Rows that
    lack a student, a course or a semester are passed over.
    """
    spark = enrolments.sparkSession
    pairs = _stored(clashes(enrolments), "exam-clashes")
    students = (enrolments.select(*TERM, "course_id", "id").dropna().distinct()
                .groupBy(*TERM, "course_id").agg(F.count(F.lit(1)).alias("students")))
    counted = pairs.groupBy(*TERM, "course_id").agg(F.count(F.lit(1)).alias("clashes"))
    courses = students.join(counted, [*TERM, "course_id"], "left").fillna(0, ["clashes"])
    courses = _stored(with_position(courses, [F.desc("clashes"), "course_id"], group=TERM)
                      .withColumn("block", F.floor((F.col("position") - 1) / block_courses)), "exam-courses")
    places = courses.select(*TERM, "course_id", "position", "block")
    earlier = places.toDF(*TERM, "other", "other_position", "other_block")
    pairs = _stored(pairs.join(places, [*TERM, "course_id"]).join(earlier, [*TERM, "other"])
                    .where("other_position < position").drop("course_id", "other"), "exam-order")

    root, key = scratch_dir(spark, "exam-slots"), [*TERM, "position"]
    schema = places.select(*key, F.lit(1).alias("slot")).schema
    for block in range((courses.agg(F.max("block")).first()[0] or 0) + 1):
        here = pairs.where(F.col("block") == block)
        before = (here.where(F.col("other_block") == block).groupBy(*key)
                  .agg(F.collect_list("other_position").alias("before")))
        todo = places.where(F.col("block") == block).select(key).join(before, key, "left")
        if block:
            given = spark.read.schema(schema).parquet(f"{root}/*").withColumnRenamed("position", "other_position")
            barred = (here.where(F.col("other_block") < block).join(given, [*TERM, "other_position"])
                      .groupBy(*key).agg(F.collect_set("slot").alias("barred")))
            todo = todo.join(barred, key, "left")
        else:
            todo = todo.withColumn("barred", F.lit(None).cast("array<int>"))
        (todo.withColumns({"before": F.coalesce("before", F.array().cast("array<bigint>")),
                           "barred": F.coalesce("barred", F.array().cast("array<int>"))})
         .groupBy(*TERM).applyInPandas(_first_free, schema).write.parquet(f"{root}/{block}"))
    slots = spark.read.schema(schema).parquet(f"{root}/*")
    return courses.join(slots, key).select(*TERM, "course_id", "students", "clashes", "slot")
