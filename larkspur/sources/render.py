"""Render table rows as JSON objects or escaped HTML table rows, on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions.text import html_escape, utc_timestamp_text


def _session_tz(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")


def _json_value(df: DataFrame, field: T.StructField) -> Column:
    """Decimals, dates and timestamps become strings; everything else keeps its JSON type."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.DecimalType):
        return c.cast("string").alias(field.name)
    if isinstance(field.dataType, T.TimestampType):
        return utc_timestamp_text(c, _session_tz(df)).alias(field.name)
    if isinstance(field.dataType, (T.DateType, T.TimestampNTZType)):
        return c.cast("string").alias(field.name)
    return c.alias(field.name)


def rows_to_json(df: DataFrame) -> DataFrame:
    """One JSON object per row, one member per column, nulls written explicitly."""
    obj = F.struct(*[_json_value(df, f) for f in df.schema.fields])
    return df.select(F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def _cell_text(df: DataFrame, field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        text = utc_timestamp_text(c, _session_tz(df))
    else:
        text = c.cast("string")
    if isinstance(field.dataType, T.StringType):
        text = html_escape(text)
    return F.coalesce(text, F.lit("null"))


def rows_to_html(df: DataFrame) -> DataFrame:
    """(is_header, html): a header row of column names, then one escaped row per input row."""
    header = "<tr>" + "".join(f"<th>{name}</th>" for name in df.columns) + "</tr>"
    cells = [F.concat(F.lit("<td>"), _cell_text(df, f), F.lit("</td>")) for f in df.schema.fields]
    body = df.select(F.lit(False).alias("is_header"),
                     F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")).alias("html"))
    head = df.sparkSession.range(1).select(F.lit(True).alias("is_header"),
                                           F.lit(header).alias("html"))
    return head.unionByName(body)
