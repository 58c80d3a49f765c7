"""Parallel reads of a table or query from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` (a name, or ``(SELECT ...) AS t``) in ``partitions`` ranges of ``column``.

    Each executor task opens its own connection and reads one stride of the
    numeric ``column`` between ``lower`` and ``upper``; rows outside the bounds
    still arrive (in the first and last ranges).  Bind values in a query as
    literals of the database, never from untrusted text.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    if upper < lower:
        raise ValueError("upper bound below lower bound")
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(properties or {}))


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple[int, int]:
    """(min, max) of ``column``, read with one small query, for choosing the ranges."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    return (int(row["lo"] or 0), int(row["hi"] or 0))
