"""Exam slots keep their two rules, and the counts beside them are right, whatever the size of a block."""

import os
import random
from collections import defaultdict

import pytest

from larkspur.operators.timetable import exam_slots
from larkspur.plans import university

SCHEMA = "id string, course_id string, sec_id string, semester string, year int"


def _check(enrolments, rows):
    students = defaultdict(set)
    for r in enrolments:
        if None not in (r[0], r[1], r[3], r[4]):
            students[r[4], r[3], r[1]].add(r[0])
    assert len(rows) == len(students)
    slot = {(r.year, r.semester, r.course_id): r.slot for r in rows}
    assert slot.keys() == students.keys()
    for r in rows:
        me = (r.year, r.semester, r.course_id)
        others = [c for c in students if c[:2] == me[:2] and c != me and students[c] & students[me]]
        assert (r.students, r.clashes) == (len(students[me]), len(others))
        taken = {slot[c] for c in others}
        assert r.slot not in taken and taken >= set(range(1, r.slot))


@pytest.mark.parametrize("block_courses", [1, 4, 1000])
def test_random_enrolments(spark, block_courses):
    rng = random.Random(block_courses)
    rows = [(f"s{rng.randrange(12)}", f"c{rng.randrange(9)}", "1", rng.choice(["Fall", "Spring"]), 2020) for _ in range(50)]
    rows += rows[:3] + [("alone", "c99", "1", "Fall", 2021), (None, "c1", "1", "Fall", 2020), ("s1", None, "1", "Fall", 2020)]
    _check(rows, exam_slots(spark.createDataFrame(rows, SCHEMA), block_courses).collect())


def test_no_enrolments(spark):
    assert exam_slots(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_whole_table(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    enrolments = spark.read.parquet(f"{data_dir}/enrolments.parquet").select("id", "course_id", "sec_id", "semester", "year")
    _check(enrolments.collect(), university.exam_timetable(spark, data_dir).collect())
