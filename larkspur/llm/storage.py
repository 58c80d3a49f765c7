"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larkspur.session import scratch_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to a new folder under the checkpoint folder and read it back.

    Later steps start from the files, so a lost executor repeats no earlier work.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
