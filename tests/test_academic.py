from decimal import Decimal

from larkspur.operators import academic as ops

SECTION = "id string, course_id string, sec_id string, semester string, year int"


def _enrol(spark, rows):
    return spark.createDataFrame(rows, SECTION + ", grade string")


def _requests(spark, rows):
    return spark.createDataFrame(rows, SECTION + ", new_grade string, seq int")


def test_credit_changes_for_fail_and_pass(spark):
    courses = spark.createDataFrame([("c4", "T", "D", 4), ("cn", "T", "D", None)],
                                    "course_id string, title string, dept_name string, credits long")
    students = spark.createDataFrame([("s1", "A", "D", 10), ("s2", "B", "D", None), ("s3", "C", "D", 7)],
                                     "id string, name string, dept_name string, tot_cred long")
    enrol = _enrol(spark, [
        ("s1", "c4", "1", "Fall", 2020, None),   # null -> A: +4
        ("s1", "c4", "2", "Fall", 2020, "F"),    # F -> B: +4
        ("s1", "c4", "3", "Fall", 2020, "A"),    # A -> F: -4
        ("s1", "c4", "4", "Fall", 2020, "A"),    # A -> B: 0
        ("s1", "c4", "5", "Fall", 2020, None),   # null -> F: 0
        ("s2", "c4", "1", "Fall", 2020, None),   # null tot_cred stays null
        ("s3", "cn", "1", "Fall", 2020, None),   # unknown credits give 0
        ("s3", "zz", "1", "Fall", 2020, " f"),   # unknown course gives 0
    ])
    reqs = _requests(spark, [
        ("s1", "c4", "1", "Fall", 2020, "A", 1), ("s1", "c4", "2", "Fall", 2020, "B", 1),
        ("s1", "c4", "3", "Fall", 2020, "F", 1), ("s1", "c4", "4", "Fall", 2020, "B", 1),
        ("s1", "c4", "5", "Fall", 2020, "F", 1), ("s2", "c4", "1", "Fall", 2020, "A", 1),
        ("s3", "cn", "1", "Fall", 2020, "A", 1), ("s3", "zz", "1", "Fall", 2020, "A", 1),
    ])
    got = {r.id: r.tot_cred for r in ops.adjust_credits(students, enrol, courses, reqs).collect()}
    assert got == {"s1": 14, "s2": None, "s3": 7}


def test_highest_seq_wins_and_unmatched_requests_are_reported(spark):
    enrol = _enrol(spark, [("s", "c", "1", "Fall", 2020, None), ("s", "c", "1", "Fall", 2020, "F"),
                           ("t", "c", "1", "Fall", 2020, "A")])
    reqs = _requests(spark, [("s", "c", "1", "Fall", 2020, "B", 1), ("s", "c", "1", "Fall", 2020, "C", 2),
                             ("x", "c", "1", "Fall", 2020, "A", 1)])
    new = ops.update_grades(enrol, reqs).collect()
    assert sorted((r.id, r.grade) for r in new) == [("s", "C"), ("s", "C"), ("t", "A")]
    assert [r.id for r in ops.unmatched_requests(enrol, reqs).collect()] == ["x"]
    out = {(r.id, r.seq): (r.matched_rows, r.applied)
           for r in ops.grade_request_outcomes(enrol, reqs).collect()}
    assert out == {("s", 1): (2, False), ("s", 2): (2, True), ("x", 1): (0, False)}


def test_raise_binds_ids_as_data(spark):
    inst = spark.createDataFrame(
        [("10101", "Srini", "CS", Decimal("65000.00")), ("12121", "Wu", "FIN", Decimal("90000.00")),
         ("x", "N", "D", None)],
        "id string, name string, dept_name string, salary decimal(8,2)")
    # Made-up hostile ids: they must match no row.
    ids = spark.createDataFrame([("10101",), ("10101",), ("x' OR '1'='1",),
                                 ("0'; DROP TABLE instructors; --",), ("x",)], "id string")
    got = {r.id: r.salary for r in ops.raise_salaries(inst, ids).collect()}
    assert got == {"10101": Decimal("71500.00"), "12121": Decimal("90000.00"), "x": None}
    half = spark.createDataFrame([("a", "N", "D", Decimal("0.05"))],
                                 "id string, name string, dept_name string, salary decimal(8,2)")
    assert ops.raise_salaries(half, spark.createDataFrame([("a",)], "id string")).first().salary \
        == Decimal("0.06")


def test_copy_salaries_reads_one_snapshot(spark):
    inst = spark.createDataFrame(
        [("63395", "A", "D", Decimal("94333.99")), ("78699", "B", "D", Decimal("59303.62")),
         ("1", "C", "D", Decimal("1.00"))],
        "id string, name string, dept_name string, salary decimal(8,2)")
    one = spark.createDataFrame([("78699", "63395")], "target_id string, source_id string")
    got = {r.id: r.salary for r in ops.copy_salaries(inst, one).collect()}
    assert got["78699"] == got["63395"] == Decimal("94333.99")
    both = spark.createDataFrame([("78699", "63395"), ("63395", "78699"), ("1", "nobody")],
                                 "target_id string, source_id string")
    got = {r.id: r.salary for r in ops.copy_salaries(inst, both).collect()}
    assert got == {"63395": Decimal("59303.62"), "78699": Decimal("94333.99"), "1": None}


def test_correlated_and_joined_credit_checks_agree(spark):
    students = spark.createDataFrame(
        [("a", "A", "D", 2), ("b", "B", "D", 0), ("c", "C", "D", None), ("d", "D", "D", 1)],
        "id string, name string, dept_name string, tot_cred long")
    enrol = _enrol(spark, [("a", "c1", "1", "F", 2020, None), ("a", "c1", "1", "F", 2020, None),
                           ("c", "c1", "1", "F", 2020, "A"), ("d", "c1", "1", "F", 2020, "A"),
                           ("d", "c2", "1", "F", 2020, "A")])
    corr = {r.id for r in ops.credits_match_correlated(students, enrol).collect()}
    joined = {(r.id, r.n) for r in ops.credits_match_joined(students, enrol).collect()}
    assert corr == {"a"} and joined == {("a", 2)}


def test_people_lookups(spark):
    students = spark.createDataFrame([("v1", "Ann", "D1", 1), ("2", "Bo", "D2", 2)],
                                     "id string, name string, dept_name string, tot_cred long")
    inst = spark.createDataFrame([("V1", "Cy", "D3", Decimal("1.00")), ("2", "Di", "D4", None),
                                  ("3", "Ed", "D5", None)],
                                 "id string, name string, dept_name string, salary decimal(8,2)")
    assert [r.id for r in ops.same_id_people(students, inst).collect()] == ["2"]
    pairs = {(r.student_id, r.instructor_id) for r in
             ops.id_ignore_case_people(students, inst).collect()}
    assert pairs == {("v1", "V1"), ("2", "2")}
    ids = spark.createDataFrame([("2",), ("3",), ("9",), ("2",)], "id string")
    got = {r.id: (r.role, r.name) for r in ops.resolve_people(ids, students, inst).collect()}
    assert got == {"2": ("student", "Bo"), "3": ("instructor", "Ed"), "9": (None, None)}
    # A made-up name that looks like SQL only matches itself.
    odd = students.unionByName(spark.createDataFrame([("4", "x' OR '1'='1", "D", 0)],
                                                     students.schema))
    assert [r.id for r in ops.rows_with_value(odd, "name", "x' OR '1'='1").collect()] == ["4"]


def test_top_pairs_never_build_the_full_join(spark):
    teaching = spark.createDataFrame([("i2", "b", "1", "F", 2020), ("i1", "a", "1", "F", 2020),
                                      ("i3", "z", "1", "F", 2020)], SECTION)
    enrol = _enrol(spark, [(f"s{k}", "a" if k < 3 else "b", "1", "F", 2020, None) for k in range(6)]
                   + [("s9", "q", "1", "F", 2020, None)])
    top = ops.teaching_enrolment_top(teaching, enrol, 4).collect()
    assert [(r.position, r.course_id, r.student_id) for r in top] == \
        [(1, "a", "s0"), (2, "a", "s1"), (3, "a", "s2"), (4, "b", "s3")]
    full = ops.teaching_enrolment_pairs(teaching, enrol)
    assert full.count() == 6
    assert ops.count_rows(ops.courses_taken(
        spark.createDataFrame([("a",), ("z",)], "course_id string"), enrol)).first().n == 1


def test_cascade_delete_publishes_children_then_parent(spark, scratch):
    from larkspur.plans.university import cascade_delete_courses
    from larkspur.sources.store import TableStore

    courses = spark.createDataFrame([("a", 1), ("b", None), ("c", 2)], "course_id string, credits long")
    enrol = _enrol(spark, [("s", "a", "1", "F", 2020, None), ("s", "b", "1", "F", 2020, None),
                           ("s", "zz", "1", "F", 2020, None)])
    teaching = spark.createDataFrame([("i", "a", "1", "F", 2020), ("i", "c", "1", "F", 2020)], SECTION)
    doomed = spark.createDataFrame([("a",), ("b",)], "key string")
    store = TableStore(spark, scratch)
    out = {r.table_name: (r.deleted, r.remaining) for r in
           cascade_delete_courses(store, courses, enrol, teaching, doomed).collect()}
    assert out == {"courses": (2, 1), "enrolments": (2, 1), "teaching": (1, 1)}
    assert store.version("enrolments") < store.version("courses")
    assert store.version("enrolments") == store.version("teaching")
    assert [r.course_id for r in store.read("enrolments").collect()] == ["zz"]
