"""Run SQL over Parquet tables in DuckDB and compare result bags with Spark's."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["news_articles", "word_lists", "bom_parts", "bom_edges", "students", "instructors",
          "courses", "enrolments", "teaching", "chat_users", "chat_threads", "chat_posts"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_bag(df, sql: str, folder: str, ignore: tuple[str, ...] = ()) -> None:
    cols, expected = duck_rows(sql, folder)
    assert [c for c in cols] == df.columns, (cols, df.columns)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = bag([tuple(r[i] for i in keep) for r in spark_rows(df)])
    want = bag([tuple(r[i] for i in keep) for r in expected])
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{len(missing)} missing, e.g. {list(missing)[:3]}; {len(extra)} extra, e.g. {list(extra)[:3]}")
