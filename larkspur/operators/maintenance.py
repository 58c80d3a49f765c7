"""Table upkeep: cascading deletes, constraint checks, column profiles, new ids.

Parquet tables cannot be changed in place, so each change is a function from
the old tables to the new ones; the caller publishes the results through a
:class:`larkspur.sources.store.TableStore`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions.text import value_text
from larkspur.operators.positions import with_position
from larkspur.session import checkpoint_root


# -- cascading delete ----------------------------------------------------------
def without_keys(table: DataFrame, column: str, doomed: DataFrame,
                 doomed_column: str = "key") -> tuple[DataFrame, DataFrame]:
    """Split ``table`` by whether ``column`` is in ``doomed``: (kept rows, tally).

    The tally is one row (deleted, remaining).  Doomed keys are joined, not
    inlined, so the key set may be of any size.
    """
    keys = doomed.select(F.col(doomed_column).alias("__key")).distinct() \
        .withColumn("__doomed", F.lit(True))
    marked = table.join(keys, table[column] == keys["__key"], "left")
    gone = F.col("__doomed").isNotNull()
    kept = marked.where(~gone).select(*[table[c] for c in table.columns])
    tally = marked.agg(F.count_if(gone).cast("bigint").alias("deleted"),
                       F.count_if(~gone).cast("bigint").alias("remaining"))
    return kept, tally


# -- constraints ---------------------------------------------------------------
@dataclass(frozen=True)
class Rule:
    """One declared constraint.

    kind is 'pk', 'unique', 'fk', 'check' or 'len'.  ``columns`` are the
    checked columns; for 'fk' the parent table and key; for 'check' a SQL
    predicate that must hold (null passes); for 'len' the maximum length.
    """
    table: str
    kind: str
    columns: tuple[str, ...]
    name: str
    parent: str | None = None
    parent_key: str | None = None
    predicate: str | None = None
    max_len: int | None = None


def _violations(tables: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    df = tables[rule.table]
    cols = list(rule.columns)
    label = [F.lit(rule.table).alias("table_name"), F.lit(rule.name).alias("rule")]
    if rule.kind in ("pk", "unique"):
        # Rows sharing a key with another row break it; for pk a null key part too.
        counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        if rule.kind == "pk":
            bad = F.when(any_null | (F.col("__n") > 1), F.col("__n")).otherwise(F.lit(0))
        else:
            bad = F.when(~any_null & (F.col("__n") > 1), F.col("__n")).otherwise(F.lit(0))
        return counted.agg(*label, F.coalesce(F.sum(bad), F.lit(0)).cast("bigint")
                           .alias("violations"))
    if rule.kind == "fk":
        (col,) = cols
        parent = tables[rule.parent].select(F.col(rule.parent_key).alias("__pk")).distinct()
        orphans = (df.where(F.col(col).isNotNull())
                   .join(parent, F.col(col) == F.col("__pk"), "left_anti"))
        return orphans.agg(*label, F.count(F.lit(1)).cast("bigint").alias("violations"))
    if rule.kind == "check":
        broken = F.expr(f"NOT ({rule.predicate})")
        return df.agg(*label, F.count_if(F.coalesce(broken, F.lit(False)))
                      .cast("bigint").alias("violations"))
    if rule.kind == "len":
        (col,) = cols
        return df.agg(*label, F.count_if(F.char_length(F.col(col)) > rule.max_len)
                      .cast("bigint").alias("violations"))
    raise ValueError(f"unknown rule kind {rule.kind}")


def _row_rules(tables: Mapping[str, DataFrame], table: str, rules: Sequence[Rule]) -> DataFrame:
    """All 'check', 'len' and 'fk' rules of one table, counted in a single pass.

    Each reference rule adds one left join with the parent's distinct keys
    (broadcast when the parent is small) that flags the rows it finds.
    """
    df = tables[table]
    counts = []
    for i, r in enumerate(rules):
        if r.kind == "fk":
            (col,) = r.columns
            flag = f"__fk{i}"
            parent = (tables[r.parent].select(F.col(r.parent_key).alias(f"__pk{i}")).distinct()
                      .withColumn(flag, F.lit(True)))
            df = df.join(parent, df[col] == parent[f"__pk{i}"], "left")
            bad = F.col(col).isNotNull() & F.col(flag).isNull()
        elif r.kind == "check":
            bad = F.coalesce(F.expr(f"NOT ({r.predicate})"), F.lit(False))
        else:
            bad = F.coalesce(F.char_length(F.col(r.columns[0])) > r.max_len, F.lit(False))
        counts.append(F.struct(F.lit(r.name).alias("rule"),
                               F.count_if(bad).cast("bigint").alias("violations")))
    return df.agg(F.array(*counts).alias("r")).select(
        F.lit(table).alias("table_name"), F.inline("r"))


def check_constraints(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """(table_name, rule, violations) for every rule, zero counts included.

    Key rules aggregate on their key; the row-level and reference rules of a
    table share one pass over it.
    """
    parts = [_violations(tables, r) for r in rules if r.kind in ("pk", "unique")]
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.kind not in ("pk", "unique"):
            by_table.setdefault(r.table, []).append(r)
    parts += [_row_rules(tables, t, rs) for t, rs in by_table.items()]
    return reduce(DataFrame.unionByName, parts)


# -- column profiles -----------------------------------------------------------
def _as_text(df: DataFrame) -> DataFrame:
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    return df.select(*[value_text(F.col(f.name), f.dataType, tz).alias(f.name)
                       for f in df.schema.fields])


def _long_form(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value) for every cell, values rendered as text."""
    parts = []
    for name, df in tables.items():
        text = _as_text(df)
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                          for c in text.columns])
        parts.append(text.select(F.lit(name).alias("table_name"),
                                 F.inline(pairs)))
    return reduce(DataFrame.unionByName, parts)


# Characters of a text that stand for it while values are counted; a digest tells longer texts apart.
SHOWN_CHARS = 64


def column_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact profile of every column: null_frac, n_distinct, most_common, most_common_freq.

    Values are counted per (table, column, value) with partial aggregation,
    then folded per column; the most common value breaks ties on the
    smallest text.  Long texts are counted by their beginning and a digest, so
    bodies are never shuffled as keys.  A second pass reads only the columns whose
    most common value is such a text, and there only texts that begin like it.
    """
    column = ["table_name", "column_name"]
    long_text = F.char_length("value") > SHOWN_CHARS
    cells = _long_form(tables).withColumn("digest", F.when(long_text, F.sha2("value", 256)))
    per_value = cells.groupBy(*column, F.substring("value", 1, SHOWN_CHARS).alias("shown"), "digest").agg(
        F.count(F.lit(1)).alias("cnt"))
    nonnull = F.col("shown").isNotNull()
    folded = per_value.groupBy(*column).agg(
        F.sum("cnt").alias("rows"),
        F.sum(F.when(~nonnull, F.col("cnt")).otherwise(F.lit(0))).alias("nulls"),
        F.count("shown").alias("n_distinct"),
        # A text no longer than its beginning comes before all that go on, as its digest is null.
        F.min(F.when(nonnull, F.struct((-F.col("cnt")).alias("c"), "shown", "digest"))).alias("top"))
    checkpoint_root(folded.sparkSession)
    folded = folded.checkpoint()
    # One row per column of the tables, whatever their size.
    texts = folded.sparkSession.createDataFrame([], "table_name string, column_name string, text string")
    for row in folded.where("top.digest IS NOT NULL").collect():
        value = _as_text(tables[row.table_name].select(f"`{row.column_name}`")).toDF("value")
        counted = (value.where((F.substring("value", 1, SHOWN_CHARS) == row.top.shown) & long_text)
                   .groupBy(F.sha2("value", 256)).agg(F.min("value").alias("text"), F.count("*").alias("cnt")))
        texts = texts.unionByName(counted.where(F.col("cnt") == -row.top.c).agg(F.min("text").alias("text")).select(
            F.lit(row.table_name).alias("table_name"), F.lit(row.column_name).alias("column_name"), "text"))
    return folded.join(texts, column, "left").select(
        *column,
        (F.col("nulls") / F.col("rows")).cast("double").alias("null_frac"),
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
        F.coalesce("text", "top.shown").alias("most_common"),
        (F.coalesce(-F.col("top.c"), F.lit(0)) / F.col("rows")).cast("double")
        .alias("most_common_freq"))


def column_statistics_approx(tables: Mapping[str, DataFrame], lg_k: int = 14,
                             tracked: int = 10_000) -> DataFrame:
    """Estimated profile in one pass per table, no shuffle of values.

    null share is counted; distinct values come from an HLL sketch (exact for
    small counts); the most common value and its share from a frequent-items
    sketch of ``tracked`` counters.  When so many values are about equally rare
    that the sketch names none, any value is as good as the most common one.
    """
    cells = _long_form(tables)
    folded = cells.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.hll_sketch_estimate(F.hll_sketch_agg("value", lg_k)).alias("nd"),
        F.expr(f"approx_top_k(value, 1, {int(tracked)}) FILTER (WHERE value IS NOT NULL)")
        .alias("top"),
        F.any_value("value", True).alias("any"))
    top = F.try_element_at(F.col("top"), F.lit(1))
    return folded.select(
        "table_name", "column_name",
        (F.col("nulls") / F.col("rows")).cast("double").alias("null_frac"),
        F.least(F.col("nd"), F.col("rows") - F.col("nulls")).cast("bigint").alias("n_distinct"),
        F.coalesce(top["item"], F.col("any")).alias("most_common"),
        (F.coalesce(top["count"], F.when(F.col("any").isNotNull(), 1), F.lit(0)) / F.col("rows")).cast("double")
        .alias("most_common_freq"))


# -- new ids -------------------------------------------------------------------
def assign_ids(rows: DataFrame, order: Sequence, start_after: int,
               name: str = "new_id") -> DataFrame:
    """Give ``rows`` consecutive ids ``start_after + 1, + 2, ...`` in ``order``, without gaps."""
    ranked = with_position(rows, order, name="__k")
    return ranked.select(*rows.columns, (F.lit(int(start_after)) + F.col("__k"))
                         .cast("bigint").alias(name))


def current_max(df: DataFrame, column: str) -> int:
    """Largest value of an integer column, 0 for an empty table (one scalar aggregate)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def table_types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}
