"""Upkeep jobs over all tables: constraint checks and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larkspur.operators.maintenance import (Rule, check_constraints, column_statistics,
                                            column_statistics_approx)
from larkspur.sources.files import read_table

# Every table of the four workloads, in a fixed order.
ALL_TABLES = ("news_articles", "word_lists", "bom_parts", "bom_edges", "students", "instructors",
              "courses", "enrolments", "teaching", "chat_users", "chat_threads", "chat_posts")

SECTION = ("id", "course_id", "sec_id", "semester", "year")


def _pk(table: str, *cols: str) -> Rule:
    return Rule(table, "pk", cols, f"pk({','.join(cols)})")


def _fk(table: str, col: str, parent: str, key: str) -> Rule:
    return Rule(table, "fk", (col,), f"fk({col})", parent=parent, parent_key=key)


def _len(table: str, col: str, n: int) -> Rule:
    return Rule(table, "len", (col,), f"len({col})<={n}", max_len=n)


# The declared keys, references, checks and length limits of the tables.
DECLARED_RULES = (
    _pk("students", "id"),
    _pk("instructors", "id"),
    _pk("bom_parts", "id"),
    _pk("courses", "course_id"),
    _pk("chat_users", "uid"),
    _pk("chat_posts", "post_id"),
    _pk("chat_threads", "uid1", "uid2"),
    _pk("enrolments", *SECTION),
    _pk("teaching", *SECTION),
    Rule("chat_threads", "unique", ("thread_id",), "unique(thread_id)"),
    _fk("enrolments", "id", "students", "id"),
    _fk("enrolments", "course_id", "courses", "course_id"),
    _fk("teaching", "id", "instructors", "id"),
    _fk("teaching", "course_id", "courses", "course_id"),
    _fk("bom_edges", "pid", "bom_parts", "id"),
    _fk("bom_edges", "spid", "bom_parts", "id"),
    _fk("chat_threads", "uid1", "chat_users", "uid"),
    _fk("chat_threads", "uid2", "chat_users", "uid"),
    _fk("chat_posts", "uid", "chat_users", "uid"),
    _fk("chat_posts", "thread_id", "chat_threads", "thread_id"),
    Rule("chat_threads", "check", ("uid1", "uid2"), "check(uid1<uid2)", predicate="uid1 < uid2"),
    _len("chat_users", "uid", 10),
    _len("chat_users", "name", 20),
    _len("chat_users", "phone", 10),
    _len("chat_posts", "text", 256),
)


def _tables(spark: SparkSession, data_dir: str, names=ALL_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def check_declared_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table_name, rule, violations) for every declared rule, zero counts included."""
    needed = sorted({r.table for r in DECLARED_RULES} | {r.parent for r in DECLARED_RULES
                                                         if r.parent})
    return check_constraints(_tables(spark, data_dir, needed), DECLARED_RULES)


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_statistics(_tables(spark, data_dir))


def table_statistics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_statistics_approx(_tables(spark, data_dir))
