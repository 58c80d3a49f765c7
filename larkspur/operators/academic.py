"""University records: lookups, joins, subqueries, top-k and grade upkeep.

Tables: students(id, name, dept_name, tot_cred), instructors(id, name,
dept_name, salary), courses(course_id, title, dept_name, credits),
enrolments(id, course_id, sec_id, semester, year, grade) and
teaching(id, course_id, sec_id, semester, year).  Ids compare exactly unless
a function says otherwise.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.positions import running_total, with_position

SECTION_KEY = ["id", "course_id", "sec_id", "semester", "year"]


# -- filters and joins ---------------------------------------------------------
def rows_with_value(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value``; the value is bound as a literal, never as SQL text."""
    return df.where(F.col(column) == F.lit(value))


def rows_with_value_in(df: DataFrame, column: str, values: DataFrame,
                       values_column: str = "value") -> DataFrame:
    """Rows whose ``column`` is in a (possibly large) table of values: a semi join."""
    wanted = values.select(F.col(values_column).alias(column)).distinct()
    return df.join(wanted, column, "left_semi")


def same_id_people(students: DataFrame, instructors: DataFrame) -> DataFrame:
    """Pairs of a student and an instructor with exactly the same id."""
    s = students.select("id", F.col("name").alias("student_name"),
                        F.col("dept_name").alias("student_dept"), "tot_cred")
    i = instructors.select("id", F.col("name").alias("instructor_name"),
                           F.col("dept_name").alias("instructor_dept"), "salary")
    return s.join(i, "id")


def id_ignore_case_people(students: DataFrame, instructors: DataFrame) -> DataFrame:
    """Pairs of a student and an instructor whose ids match after upper-casing both."""
    s = students.select(F.col("id").alias("student_id"), F.col("name").alias("student_name"),
                        F.upper("id").alias("__k"))
    i = instructors.select(F.col("id").alias("instructor_id"),
                           F.col("name").alias("instructor_name"), "salary",
                           F.upper("id").alias("__k2"))
    return (s.join(i, s["__k"] == i["__k2"])
            .select("student_id", "instructor_id", "student_name", "instructor_name", "salary"))


def count_rows(df: DataFrame) -> DataFrame:
    """One row, n: the number of rows."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def courses_taken(courses: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Courses with at least one enrolment (EXISTS, a semi join)."""
    return courses.join(enrolments.select("course_id"), "course_id", "left_semi")


def courses_not_taken(courses: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Courses with no enrolment (NOT EXISTS, an anti join)."""
    return courses.join(enrolments.select("course_id"), "course_id", "left_anti")


def credits_match_correlated(students: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Students whose tot_cred equals the correlated count of their enrolments.

    The grouped subquery gives null, not 0, for a student without enrolments,
    so such a student never matches.  Catalyst decorrelates the subquery into
    one aggregate and a join.
    """
    spark = students.sparkSession
    return spark.sql(
        """SELECT s.id, s.name, s.dept_name, s.tot_cred FROM {students} AS s
           WHERE s.tot_cred = (SELECT count(*) FROM {enrolments} AS e
                               WHERE e.id = s.id GROUP BY e.id)""",
        students=students, enrolments=enrolments)


def enrolment_counts_by_student(enrolments: DataFrame) -> DataFrame:
    return enrolments.groupBy("id").agg(F.count(F.lit(1)).alias("n"))


def credits_match_joined(students: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Students whose tot_cred equals their enrolment count, with that count n."""
    counts = enrolment_counts_by_student(enrolments)
    return (students.join(counts, "id")
            .where(F.col("tot_cred") == F.col("n"))
            .select("id", "name", "dept_name", "tot_cred", "n"))


def transcripts(enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """Every enrolment of a known course with the course title."""
    return (enrolments.join(courses.select("course_id", "title"), "course_id")
            .select("id", "course_id", "title", "sec_id", "semester", "year", "grade"))


def teaching_enrolment_pairs(teaching: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Every pair of a teaching row and an enrolment of the same course.

    A many-to-many join on course_id alone: a popular course multiplies its
    rows, which adaptive execution splits across tasks when skewed.
    """
    t = teaching.select("course_id", F.col("id").alias("instructor_id"),
                        F.col("sec_id").alias("teach_sec_id"),
                        F.col("semester").alias("teach_semester"),
                        F.col("year").alias("teach_year"))
    e = enrolments.select("course_id", F.col("id").alias("student_id"), "sec_id",
                          "semester", "year", "grade")
    return t.join(e, "course_id")


def numbered_pairs(teaching: DataFrame, enrolments: DataFrame) -> DataFrame:
    """:func:`teaching_enrolment_pairs` with ``position`` 1, 2, ... in course order.

    The pairs, far more than the rows they come from, are never sorted: both
    inputs are numbered, and a pair's position follows from its two numbers and
    the number of pairs of earlier courses.
    """
    def numbered(df: DataFrame, name: str) -> DataFrame:
        rest = [F.col(c).asc_nulls_first() for c in df.columns if c != "course_id"]
        return with_position(df.where("course_id IS NOT NULL"), ["course_id", *rest], name=name)

    t = numbered(teaching.select("course_id", "id", "sec_id", "semester", "year"), "__t")
    e = numbered(enrolments.select("course_id", "id", "sec_id", "semester", "year", "grade"), "__e")
    sizes = (t.groupBy("course_id").agg(F.min("__t").alias("__t0"), F.count(F.lit(1)).alias("__tn"))
             .join(e.groupBy("course_id").agg(F.min("__e").alias("__e0"), F.count(F.lit(1)).alias("__en")), "course_id"))
    before = running_total(sizes, "course_id", F.col("__tn") * F.col("__en"), "__before")
    position = (F.col("__before") + (F.col("__t") - F.col("__t0")) * F.col("__en") + F.col("__e") - F.col("__e0") + 1)
    pairs = t.select("course_id", F.col("id").alias("instructor_id"), F.col("sec_id").alias("teach_sec_id"),
                     F.col("semester").alias("teach_semester"), F.col("year").alias("teach_year"), "__t")
    return (pairs.join(before, "course_id").join(e.withColumnRenamed("id", "student_id"), "course_id")
            .select(*PAIR_ORDER, position.alias("position")))


PAIR_ORDER = ["course_id", "instructor_id", "teach_sec_id", "teach_semester", "teach_year",
              "student_id", "sec_id", "semester", "year", "grade"]


def teaching_enrolment_top(teaching: DataFrame, enrolments: DataFrame, k: int = 10) -> DataFrame:
    """First ``k`` teaching-enrolment pairs in full column order, with positions 1..k.

    Every course present on both sides gives at least one pair, so the first
    ``k`` rows come from the first ``k`` such courses.  Those few course ids
    are found from the distinct course ids alone, and only their rows are
    joined; the full join is never built.
    """
    both = (teaching.select("course_id").distinct()
            .join(enrolments.select("course_id"), "course_id", "left_semi"))
    first = [r["course_id"] for r in both.orderBy("course_id").limit(k).collect()]
    t = teaching.where(F.col("course_id").isin(first))
    e = enrolments.where(F.col("course_id").isin(first))
    top = (teaching_enrolment_pairs(t, e)
           .orderBy(*[F.col(c).asc_nulls_first() for c in PAIR_ORDER]).limit(k))
    order = Window.orderBy(*[F.col(c).asc_nulls_first() for c in PAIR_ORDER])
    return top.select(F.row_number().over(order).cast("int").alias("position"), *PAIR_ORDER)


def resolve_people(ids: DataFrame, students: DataFrame, instructors: DataFrame) -> DataFrame:
    """For each requested id: its student if any, else its instructor, else nulls."""
    req = ids.select("id").distinct()
    s = students.select("id", F.col("name").alias("s_name"), F.col("dept_name").alias("s_dept"),
                        F.lit(True).alias("is_s"))
    i = instructors.select("id", F.col("name").alias("i_name"),
                           F.col("dept_name").alias("i_dept"), F.lit(True).alias("is_i"))
    j = req.join(s, "id", "left").join(i, "id", "left")
    is_s = F.col("is_s").isNotNull()
    is_i = F.col("is_i").isNotNull()
    return j.select(
        "id",
        F.when(is_s, F.lit("student")).when(is_i, F.lit("instructor")).alias("role"),
        F.when(is_s, F.col("s_name")).when(is_i, F.col("i_name")).alias("name"),
        F.when(is_s, F.col("s_dept")).when(is_i, F.col("i_dept")).alias("dept_name"))


# -- grade and credit upkeep ---------------------------------------------------
def passes(grade) -> F.Column:
    """1 when a grade passes, 0 when it fails: null and 'F' (trimmed, any case) fail."""
    g = F.upper(F.trim(grade))
    return F.when(grade.isNull() | (g == "F"), F.lit(0)).otherwise(F.lit(1))


def winning_grades(requests: DataFrame) -> DataFrame:
    """Per section key, the new_grade of the request with the highest seq."""
    return requests.groupBy(*SECTION_KEY).agg(F.max_by("new_grade", "seq").alias("new_grade"))


def update_grades(enrolments: DataFrame, requests: DataFrame) -> DataFrame:
    """New enrolments: every row whose key has a request takes the winning grade.

    No row is added or removed; all rows of a repeated key change.
    """
    win = winning_grades(requests)
    j = enrolments.join(win, SECTION_KEY, "left")
    return j.select(*SECTION_KEY,
                    F.when(F.col("new_grade").isNotNull(), F.col("new_grade"))
                    .otherwise(F.col("grade")).alias("grade"))


def unmatched_requests(enrolments: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests whose key matches no enrolment row."""
    return requests.join(enrolments.select(*SECTION_KEY), SECTION_KEY, "left_anti")


def credit_deltas(enrolments: DataFrame, courses: DataFrame, requests: DataFrame) -> DataFrame:
    """(id, delta): credits gained or lost per student by the winning grade changes."""
    win = winning_grades(requests)
    changed = enrolments.join(win, SECTION_KEY)
    credits = courses.select("course_id", "credits")
    delta = F.col("credits") * (passes(F.col("new_grade")) - passes(F.col("grade")))
    return (changed.join(credits, "course_id", "left")
            .groupBy("id").agg(F.sum(F.coalesce(delta, F.lit(0))).alias("delta")))


def adjust_credits(students: DataFrame, enrolments: DataFrame, courses: DataFrame,
                   requests: DataFrame) -> DataFrame:
    """New students: tot_cred moved by the credits of fail-to-pass and pass-to-fail changes.

    A grade fails when null or 'F'.  Deltas telescope, so applying the
    winning request per key equals applying the requests one at a time.
    """
    deltas = credit_deltas(enrolments, courses, requests)
    j = students.join(deltas, "id", "left")
    return j.select("id", "name", "dept_name",
                    (F.col("tot_cred") + F.coalesce(F.col("delta"), F.lit(0)))
                    .cast("bigint").alias("tot_cred"))


def grade_request_outcomes(enrolments: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: matched_rows (enrolment rows with its key) and whether it is applied."""
    matched = enrolments.groupBy(*SECTION_KEY).agg(F.count(F.lit(1)).alias("matched_rows"))
    top = requests.groupBy(*SECTION_KEY).agg(F.max("seq").alias("__top"))
    j = requests.join(matched, SECTION_KEY, "left").join(top, SECTION_KEY)
    m = F.coalesce(F.col("matched_rows"), F.lit(0)).cast("bigint")
    return j.select(*SECTION_KEY, "new_grade", F.col("seq").cast("int").alias("seq"),
                    m.alias("matched_rows"),
                    ((m > 0) & (F.col("seq") == F.col("__top"))).alias("applied"))


def set_credits_by_name(students: DataFrame, name: str, credits: int) -> DataFrame:
    """New students: tot_cred set to ``credits`` where name equals ``name`` exactly."""
    hit = F.col("name") == F.lit(name)
    return students.select("id", "name", "dept_name",
                           F.when(hit, F.lit(credits)).otherwise(F.col("tot_cred"))
                           .cast("bigint").alias("tot_cred"))


# -- salaries ------------------------------------------------------------------
RAISE_FACTOR = Decimal("1.10")


def raise_salaries(instructors: DataFrame, ids: DataFrame,
                   factor: Decimal = RAISE_FACTOR) -> DataFrame:
    """New instructors: salary times ``factor``, rounded half up to two decimals,
    for every id in ``ids`` (a table of values, so ids stay data)."""
    hits = ids.select("id").distinct().withColumn("__hit", F.lit(True))
    j = instructors.join(hits, "id", "left")
    raised = (F.col("salary") * F.lit(factor)).cast("decimal(8,2)")
    return j.select("id", "name", "dept_name",
                    F.when(F.col("__hit").isNotNull(), raised)
                    .otherwise(F.col("salary")).alias("salary"))


def copy_salaries(instructors: DataFrame, assignments: DataFrame) -> DataFrame:
    """New instructors: each target_id takes the old salary of its source_id.

    Every source salary is read from the same input version, so pairs of
    opposite assignments swap.  A missing source or null salary gives null.
    """
    old = instructors.select(F.col("id").alias("source_id"), F.col("salary").alias("__new"))
    new = (assignments.join(old, "source_id", "left")
           .groupBy("target_id").agg(F.any_value("__new").alias("__new"))
           .withColumn("__is_target", F.lit(True))
           .withColumnRenamed("target_id", "id"))
    j = instructors.join(new, "id", "left")
    return j.select("id", "name", "dept_name",
                    F.when(F.col("__is_target").isNotNull(), F.col("__new"))
                    .otherwise(F.col("salary")).cast("decimal(8,2)").alias("salary"))


# -- materialized views --------------------------------------------------------
def enrolment_counts(courses: DataFrame, enrolments: DataFrame) -> DataFrame:
    """(course_id, n) for known courses somebody takes; repeated rows count."""
    return (enrolments.join(courses.select("course_id"), "course_id", "left_semi")
            .groupBy("course_id").agg(F.count(F.lit(1)).alias("n")))


def enrolments_with_students(enrolments: DataFrame, students: DataFrame) -> DataFrame:
    """Enrolments joined with their students on id (a natural join)."""
    return (enrolments.join(students, "id")
            .select(*SECTION_KEY, "grade", "name", "dept_name", "tot_cred"))


# -- reports -------------------------------------------------------------------
SECTION = ["course_id", "sec_id", "semester", "year"]


def course_load(courses: DataFrame, enrolments: DataFrame, teaching: DataFrame) -> DataFrame:
    """Enrolments, distinct students and credits taught per department, year and semester.

    A section counts its course's credits once, however many people teach or
    take it.  Rows of unknown courses go to the null department without credits.
    """
    course = courses.select("course_id", "dept_name", "credits")
    term = ["dept_name", "year", "semester"]
    taken = (enrolments.join(course, "course_id", "left").groupBy(*term)
             .agg(F.count(F.lit(1)).alias("enrolments"), F.countDistinct("id").alias("students"),
                  F.lit(0).cast("bigint").alias("credits_taught")))
    taught = (enrolments.select(*SECTION).unionByName(teaching.select(*SECTION)).distinct()
              .join(course, "course_id", "left").groupBy(*term)
              .agg(F.lit(0).cast("bigint").alias("enrolments"), F.lit(0).cast("bigint").alias("students"),
                   F.coalesce(F.sum("credits"), F.lit(0)).alias("credits_taught")))
    return (taken.unionByName(taught).groupBy(*term)
            .agg(*(F.sum(c).alias(c) for c in ("enrolments", "students", "credits_taught"))))


def credit_audit(students: DataFrame, enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """Recorded against earned credits of each student, and courses passed in several sections."""
    grade = F.upper(F.trim("grade"))
    passed = (enrolments.where(grade.isNotNull() & (grade != "F")).groupBy("id", "course_id")
              .agg(F.countDistinct("sec_id", "semester", "year").alias("sections")))
    earned = (passed.join(courses.select("course_id", "credits"), "course_id", "left").groupBy("id")
              .agg(F.sum("credits").alias("earned"), F.count_if(F.col("sections") > 1).alias("repeated")))
    total = F.coalesce("earned", F.lit(0)).cast("bigint")
    return students.select("id", "tot_cred").join(earned, "id", "left").select(
        "id", "tot_cred", total.alias("earned_cred"), (F.col("tot_cred") - total).alias("difference"),
        F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated_passes"))
