"""Spread under-partitioned inputs before CPU-heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks (default: the cluster's cores).

    A small file, or one holding a single row group, is read by one task; text
    work on it (regular expressions, exploding words) would then use one core.
    Inputs that already have enough partitions, as any large input does, are
    returned unchanged, so no shuffle is added at scale.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
