"""Answer batches of SQL requests over named tables, with their values bound as data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.session import scratch_dir
from larkspur.sources.render import rows_to_json


def answer_requests(spark: SparkSession, data_dir: str, tables: Sequence[str],
                    requests: Mapping[int, tuple[str, Sequence]]) -> DataFrame:
    """(request, status, json, error): the rows that each numbered request returns, as JSON objects.

    A request is an SQL text with ``?`` marks and their values in order; it sees
    ``tables`` of ``data_dir`` under their names, in a session of its own.  Each
    answer is stored before the next request runs.  A failing request gives one
    row with status false and its error message.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    for name in tables:
        session.read.parquet(f"{data_dir}/{name}.parquet").createOrReplaceTempView(name)
    root = scratch_dir(spark, "requests")
    answers = [spark.createDataFrame([], "request int, status boolean, json string, error string")]
    for number, (text, values) in requests.items():
        label = F.lit(number).cast("int").alias("request")
        try:
            rows_to_json(session.sql(text, args=list(values))).write.parquet(f"{root}/{number}")
            answers.append(spark.read.schema("json string").parquet(f"{root}/{number}").select(
                label, F.lit(True).alias("status"), "json", F.lit(None).cast("string").alias("error")))
        except PySparkException as problem:
            answers.append(spark.range(1).select(
                label, F.lit(False).alias("status"), F.lit(None).cast("string").alias("json"),
                F.lit(str(problem)).alias("error")))
    return reduce(DataFrame.unionByName, answers)
