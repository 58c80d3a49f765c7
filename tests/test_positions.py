import random

from pyspark.sql import functions as F

from larkspur.operators.positions import running_total, with_position, with_sliced_position


def test_global_positions_follow_the_order(spark):
    rows = [(i, random.Random(i).randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v int").repartition(7)
    out = with_position(df, [F.col("v").asc(), F.col("id").asc()]).collect()
    want = {r[0]: k + 1 for k, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert {r["id"]: r["position"] for r in out} == want


def test_group_positions_with_a_hot_group_and_null_keys(spark):
    rng = random.Random(7)
    # One group holds most rows; another group key is null.
    rows = [(i, "hot" if i % 3 else rng.choice(["a", "b", None]), rng.randint(0, 1000))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, g string, v int").repartition(5)
    out = with_position(df, [F.col("v").desc(), F.col("id").asc()], group=["g"]).collect()
    want = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))
        want.update({r[0]: k + 1 for k, r in enumerate(members)})
    assert {r["id"]: r["position"] for r in out} == want


def test_positions_of_an_empty_frame(spark):
    df = spark.createDataFrame([], "id int")
    assert with_position(df, [F.col("id")]).count() == 0
    assert with_position(df.withColumn("g", F.lit("x")), [F.col("id")], group=["g"]).count() == 0


def test_slices_number_a_large_group_like_one_sort(spark):
    df = spark.range(5000).select(F.when(F.col("id") < 4500, "hot").otherwise("cold").alias("g"),
                                  (F.xxhash64("id") % 1000).alias("v"), "id")
    order = [F.col("v").asc(), F.col("id").asc()]
    sliced = with_sliced_position(df, F.floor(F.col("v") / 100), order, group=["g"])
    assert sorted(map(tuple, sliced.collect())) == sorted(map(tuple, with_position(df, order, group=["g"]).collect()))
    assert "rangepartitioning" not in sliced._jdf.queryExecution().toString()


def test_running_total_over_blocks(spark):
    rows = [(k, k % 7) for k in range(50)]
    found = running_total(spark.createDataFrame(rows, "k long, n long"), "k", F.col("n"), "before", block=8)
    assert {r.k: r.before for r in found.collect()} == {k: sum(n for _, n in rows[:k]) for k, _ in rows}


def test_wanted_groups_alone_are_numbered_and_get_their_columns(spark):
    df = spark.range(20).selectExpr("id % 4 AS g", "id AS v")
    only = spark.createDataFrame([(1, ["x", "y"]), (9, ["z"])], "g bigint, names array<string>")
    found = with_sliced_position(df, F.floor(F.col("v") / 7), [F.col("v").asc()], group=["g"], only=only)
    assert sorted(map(tuple, found.collect())) == [(1, 4 * k + 1, ["x", "y"], k + 1) for k in range(5)]
