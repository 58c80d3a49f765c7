import pytest

from larkspur.sources.store import TableStore


def test_versions_appends_and_joint_commits(spark, scratch):
    store = TableStore(spark, scratch)
    with pytest.raises(FileNotFoundError):
        store.read("t")
    store.write("t", spark.createDataFrame([(1,), (2,)], "x int"))
    store.append("t", spark.createDataFrame([(3,)], "x int"))
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2, 3]
    store.write("t", spark.createDataFrame([(9,)], "x int"))
    assert [r.x for r in store.read("t").collect()] == [9]
    txn = store.commit(replace={"a": spark.createDataFrame([(1,)], "x int"),
                                "b": spark.createDataFrame([(2,)], "x int")})
    assert store.version("a") == store.version("b") == txn


def test_uncommitted_folders_stay_invisible(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.createDataFrame([(1,)], "x int"))
    # A writer that died before its marker leaves a folder nobody reads.
    spark.createDataFrame([(5,)], "x int").write.parquet(f"{scratch}/t/{99:010d}-base")
    assert [r.x for r in store.read("t").collect()] == [1]


def test_append_needs_a_base_version(spark, scratch):
    store = TableStore(spark, scratch)
    with pytest.raises(ValueError):
        store.append("nothing", spark.createDataFrame([(1,)], "x int"))
