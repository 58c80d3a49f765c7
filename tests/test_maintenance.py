from larkspur.operators.maintenance import (Rule, assign_ids, check_constraints,
                                            column_statistics, column_statistics_approx,
                                            current_max, without_keys)
from pyspark.sql import functions as F


def test_constraint_counts_include_zero_rows(spark):
    parent = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "id string")
    child = spark.createDataFrame([("a", "x"), ("z", "toolong"), (None, None)], "pid string, t string")
    rules = [Rule("parent", "pk", ("id",), "pk(id)"),
             Rule("child", "fk", ("pid",), "fk(pid)", parent="parent", parent_key="id"),
             Rule("child", "len", ("t",), "len(t)<=3", max_len=3),
             Rule("child", "check", ("pid", "t"), "check(pid<t)", predicate="pid < t"),
             Rule("parent", "unique", ("id",), "unique(id)")]
    got = {(r.table_name, r.rule): r.violations
           for r in check_constraints({"parent": parent, "child": child}, rules).collect()}
    assert got == {("parent", "pk(id)"): 3, ("child", "fk(pid)"): 1, ("child", "len(t)<=3"): 1,
                   ("child", "check(pid<t)"): 1, ("parent", "unique(id)"): 2}


def test_column_statistics_exact_and_estimated(spark):
    df = spark.createDataFrame([("x", 1), ("y", 1), ("y", None), (None, None)], "s string, n long")
    exact = {r.column_name: r for r in column_statistics({"t": df}).collect()}
    assert (exact["s"].null_frac, exact["s"].n_distinct, exact["s"].most_common,
            exact["s"].most_common_freq) == (0.25, 2, "y", 0.5)
    assert (exact["n"].null_frac, exact["n"].n_distinct, exact["n"].most_common) == (0.5, 1, "1")
    empty = spark.createDataFrame([(None,)], "e string")
    e = column_statistics({"t": empty}).first()
    assert (e.null_frac, e.n_distinct, e.most_common, e.most_common_freq) == (1.0, 0, None, 0.0)
    approx = {r.column_name: r for r in column_statistics_approx({"t": df}).collect()}
    assert approx["s"].n_distinct == 2 and approx["s"].most_common == "y"
    # Nulls are the most frequent "value" of n; the profile still names the top non-null value.
    assert (approx["n"].most_common, approx["n"].most_common_freq, approx["n"].null_frac) == \
        ("1", 0.5, 0.5)
    sparse = spark.createDataFrame([(None,), (None,), (None,), ("v",)], "s string")
    a = column_statistics_approx({"t": sparse}).first()
    assert (a.most_common, a.most_common_freq, a.n_distinct) == ("v", 0.25, 1)
    assert column_statistics_approx({"t": empty}).first().most_common is None


def test_ties_go_to_the_smallest_text(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",)], "s string")
    assert column_statistics({"t": df}).first().most_common == "a"


def test_delete_by_keys_and_new_ids(spark):
    table = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("a", 4)], "k string, v int")
    doomed = spark.createDataFrame([("a",), ("q",)], "key string")
    kept, tally = without_keys(table, "k", doomed)
    assert sorted(r.v for r in kept.collect()) == [2, 3]
    assert tuple(tally.first()) == (2, 2)
    rows = spark.createDataFrame([(5, "b"), (6, "a")], "x int, s string")
    assert current_max(rows, "x") == 6
    ids = {r.s: r.new_id for r in assign_ids(rows, [F.col("s")], 100).collect()}
    assert ids == {"a": 101, "b": 102}


def test_most_common_long_text_breaks_ties_by_the_smallest(spark):
    start = "x" * 64
    texts = [start + "b", start + "b", start + "a", start + "a", start + "0", "y", "y", None]
    found = column_statistics({"t": spark.createDataFrame([(t,) for t in texts], "s string")}).collect()
    assert [tuple(r) for r in found] == [("t", "s", 1 / 8, 4, start + "a", 2 / 8)]
    found = column_statistics({"t": spark.createDataFrame([(t,) for t in texts + [start] * 2], "s string")}).collect()
    assert found[0].most_common == start
