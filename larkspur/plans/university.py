"""University jobs over students, instructors, courses, enrolments and teaching.

Read-only reports take (spark, data_dir).  Jobs that change tables take the
current tables plus their requests, write the new tables as one complete
version through a :class:`TableStore`, and return what they stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators import academic as ops
from larkspur.operators import timetable
from larkspur.operators.maintenance import without_keys
from larkspur.session import scratch_dir
from larkspur.sources.files import read_table
from larkspur.sources.store import TableStore


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def store_for(spark: SparkSession, label: str, root: str | None = None) -> TableStore:
    """The store a job writes to: ``root`` if given, else a new folder under the checkpoint dir."""
    return TableStore(spark, root or scratch_dir(spark, label))


# -- reports -------------------------------------------------------------------
def student_instructor_same_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.same_id_people(_t(spark, data_dir, "students"), _t(spark, data_dir, "instructors"))


def student_instructor_id_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.id_ignore_case_people(_t(spark, data_dir, "students"),
                                     _t(spark, data_dir, "instructors"))


def courses_with_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.count_rows(ops.courses_taken(_t(spark, data_dir, "courses"),
                                            _t(spark, data_dir, "enrolments")))


def courses_without_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.count_rows(ops.courses_not_taken(_t(spark, data_dir, "courses"),
                                                _t(spark, data_dir, "enrolments")))


def credits_match_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.credits_match_correlated(_t(spark, data_dir, "students"),
                                        _t(spark, data_dir, "enrolments"))


def credits_match_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.credits_match_joined(_t(spark, data_dir, "students"),
                                    _t(spark, data_dir, "enrolments"))


def student_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.transcripts(_t(spark, data_dir, "enrolments"), _t(spark, data_dir, "courses"))


def teaches_takes_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a teaching row and an enrolment of the same course, numbered in course order."""
    return ops.numbered_pairs(_t(spark, data_dir, "teaching"), _t(spark, data_dir, "enrolments"))


def teaches_takes_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.teaching_enrolment_top(_t(spark, data_dir, "teaching"),
                                      _t(spark, data_dir, "enrolments"), 10)


def course_load_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolments, distinct students and credits taught per department and semester."""
    return ops.course_load(*(_t(spark, data_dir, t) for t in ("courses", "enrolments", "teaching")))


def exam_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """An exam slot for every course of a semester, such that no student has two exams at the same time."""
    return timetable.exam_slots(_t(spark, data_dir, "enrolments"))


def credit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student's recorded credits against the courses they passed."""
    return ops.credit_audit(*(_t(spark, data_dir, t) for t in ("students", "enrolments", "courses")))


# -- stored views --------------------------------------------------------------
def enrolment_count_view(spark: SparkSession, data_dir: str,
                         store_root: str | None = None) -> DataFrame:
    """Store per-course enrolment counts as a view; serve its rows from the stored copy."""
    store = store_for(spark, "enrolment-count-view", store_root)
    view = ops.enrolment_counts(_t(spark, data_dir, "courses"), _t(spark, data_dir, "enrolments"))
    store.write("enrolment_counts", view)
    return store.read("enrolment_counts")


def view_row_count(store: TableStore, view: str) -> DataFrame:
    """Row count of a stored view, read from the stored table only."""
    return ops.count_rows(store.read(view))


def enrolment_join_view(spark: SparkSession, data_dir: str,
                        store_root: str | None = None) -> DataFrame:
    """Store enrolments joined with students as a view; serve rows from the stored copy."""
    store = store_for(spark, "enrolment-join-view", store_root)
    view = ops.enrolments_with_students(_t(spark, data_dir, "enrolments"),
                                        _t(spark, data_dir, "students"))
    store.write("enrolment_students", view)
    return store.read("enrolment_students")


def rows_for_id(store: TableStore, view: str, student_id: str) -> DataFrame:
    """Count of a stored join view's rows for one id, bound as a value."""
    return ops.count_rows(ops.rows_with_value(store.read(view), "id", student_id))


def refresh_counts_view(store: TableStore, courses: DataFrame, enrolments: DataFrame,
                        view: str = "enrolment_counts") -> DataFrame:
    """Full refresh: recompute the view and publish it as a new complete version."""
    store.write(view, ops.enrolment_counts(courses, enrolments))
    return store.read(view)


def enrolment_copy_doubling(spark: SparkSession, data_dir: str, appends: int = 4,
                            store_root: str | None = None) -> DataFrame:
    """Copy enrolments into a new table, append the table onto itself ``appends`` times, count it."""
    store = store_for(spark, "enrolment-copy", store_root)
    store.write("enrolments_copy", _t(spark, data_dir, "enrolments"))
    for _ in range(appends):
        # Each append reads only the committed folders listed right now.
        store.append("enrolments_copy", store.read("enrolments_copy"))
    return ops.count_rows(store.read("enrolments_copy"))


# -- table changes -------------------------------------------------------------
def publish_students(store: TableStore, students: DataFrame) -> DataFrame:
    store.write("students", students)
    return store.read("students")


def publish_instructors(store: TableStore, instructors: DataFrame) -> DataFrame:
    store.write("instructors", instructors)
    return store.read("instructors")


def publish_enrolments(store: TableStore, enrolments: DataFrame) -> DataFrame:
    store.write("enrolments", enrolments)
    return store.read("enrolments")


def grade_entry(store: TableStore, enrolments: DataFrame, students: DataFrame,
                courses: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply grade requests and the matching credit changes in one commit.

    The new enrolments and students are written together (both or neither);
    the result reports every request with its matched row count and whether
    it was applied, so unmatched requests are visible.
    """
    # The requests feed all three outputs; keep them until the commit is written.
    requests = requests.persist()
    try:
        new_enrolments = ops.update_grades(enrolments, requests)
        new_students = ops.adjust_credits(students, enrolments, courses, requests)
        outcomes = ops.grade_request_outcomes(enrolments, requests)
        store.commit(replace={"enrolments": new_enrolments, "students": new_students,
                              "grade_requests": outcomes})
    finally:
        requests.unpersist()
    return store.read("grade_requests")


def cascade_delete(store: TableStore, parent_name: str, parent: DataFrame, parent_key: str,
                   children: dict[str, tuple[DataFrame, str]], doomed: DataFrame) -> DataFrame:
    """Delete parent rows whose key is in ``doomed`` (column ``key``), and, through
    each child's foreign key column, every child row that refers to them.

    The children are published first (one commit), then the parent, so no
    reader ever sees the new parent table while child rows still point at
    deleted keys.  Returns (table_name, deleted, remaining) per table.
    """
    tallies = {}
    kept_children = {}
    for name, (table, fk) in children.items():
        kept_children[name], tallies[name] = without_keys(table, fk, doomed)
    kept_parent, tallies[parent_name] = without_keys(parent, parent_key, doomed)
    if kept_children:
        store.commit(replace=kept_children)
    store.commit(replace={parent_name: kept_parent})
    parts = [t.select(F.lit(name).alias("table_name"), "deleted", "remaining")
             for name, t in [(parent_name, tallies[parent_name])]
             + [(n, tallies[n]) for n in children]]
    return reduce(DataFrame.unionByName, parts)


def cascade_delete_courses(store: TableStore, courses: DataFrame, enrolments: DataFrame,
                           teaching: DataFrame, doomed: DataFrame) -> DataFrame:
    """Delete courses and, through course_id, their enrolments and teaching rows."""
    return cascade_delete(store, "courses", courses, "course_id",
                          {"enrolments": (enrolments, "course_id"),
                           "teaching": (teaching, "course_id")}, doomed)
