from larkspur.operators.partitioning import spread


def test_spread_only_under_partitioned_inputs(spark):
    one = spark.range(100).coalesce(1)
    spread_out = spread(one, 4)
    assert spread_out.rdd.getNumPartitions() == 4
    assert sorted(r.id for r in spread_out.collect()) == list(range(100))
    many = spark.range(100).repartition(6)
    assert spread(many, 4) is many
