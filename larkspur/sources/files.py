"""File sources and sinks: Parquet tables, article JSON files, word files, text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.session import FileSystem

ARTICLE_SCHEMA = T.StructType([
    T.StructField("source_name", T.StringType()),
    T.StructField("date_published", T.StringType()),
    T.StructField("article_body", T.StringType()),
])

# The three word files of the sentiment lexicon and the list each one feeds.
WORD_FILES = {"entities.txt": "entity", "positive.txt": "positive", "negative.txt": "negative"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def parse_article_files(files: DataFrame) -> DataFrame:
    """(path, value) whole-file rows → article rows plus a ``problem`` column.

    A file is readable when it holds exactly one JSON object; its fields are
    taken with the declared schema (missing keys read as null, extra keys are
    ignored).  ``problem`` is null for readable files, else the reason.
    """
    value = F.col("value")
    is_json = F.try_parse_json(value).isNotNull()
    is_object = value.rlike(r"^\s*\{")
    problem = (F.when(~is_json, F.lit("malformed_json"))
               .when(~is_object, F.lit("not_an_object")))
    file_name = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    parsed = F.from_json(value, ARTICLE_SCHEMA)
    return files.select(
        "path",
        F.regexp_extract(file_name, r"^(\d+)", 1).cast("bigint").alias("article_id"),
        parsed["source_name"].alias("source_name"),
        parsed["date_published"].alias("date_published"),
        parsed["article_body"].alias("article_body"),
        problem.alias("problem"))


def article_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file of the folder: (path, value) with the whole file text."""
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), "value"))


def read_articles(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    """Read a folder of single-article JSON files with a declared schema.

    Each file holds one (possibly pretty-printed) JSON object; ``article_id``
    comes from the leading digits of the file name.  Files that are not one
    readable JSON object are left out; when ``quarantine`` is given, their
    paths and reasons are first written there as a Parquet table.
    """
    parsed = parse_article_files(article_files(spark, path))
    if quarantine is not None:
        (parsed.where(F.col("problem").isNotNull()).select("path", F.col("problem").alias("reason"))
         .write.mode("errorifexists").parquet(quarantine))
    return (parsed.where(F.col("problem").isNull())
            .select("article_id", "source_name", "date_published", "article_body"))


def read_word_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of the three word files in ``folder`` as (file_name, line)."""
    base = folder.rstrip("/")
    paths = [f"{base}/{name}" for name in WORD_FILES]
    return (spark.read.text(paths)
            .select(F.col("_metadata.file_name").alias("file_name"),
                    F.col("value").alias("line")))


def text_line(*cols: Column | str) -> Column:
    """One text line per row: the values joined by tabs.

    Backslashes, tabs and line breaks within a value are written as \\\\, \\t, \\n
    and \\r, and null as \\N, so every row is one line that can be read back.
    """
    def field(c: Column | str) -> Column:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        for plain, written in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
            value = F.replace(value, F.lit(plain), F.lit(written))
        return F.coalesce(value, F.lit("\\N"))

    return F.concat_ws("\t", *map(field, cols))


def write_text(df: DataFrame, path: str, cols: list[str] | None = None) -> None:
    """Write one text line per row; fails if ``path`` already exists."""
    cols = cols or df.columns
    df.select(text_line(*[F.col(c).cast("string") for c in cols]).alias("value")) \
        .write.mode("errorifexists").text(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    return FileSystem(spark).exists(path)
