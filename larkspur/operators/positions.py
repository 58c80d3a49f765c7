"""Consecutive positions (1, 2, 3, ...) in a sort order, globally or per group.

A window ``row_number()`` needs every row of a group in one task, and one
without ``partitionBy`` needs the whole table in one task.  Here the rows are
range-partitioned on (group, order) instead, so a hot group spreads over many
tasks, and each row's position is its index inside its task plus the number of
rows of its group in earlier tasks:

1. sort with range partitioning and checkpoint, so partition contents are
   fixed even if a task is re-run after an executor is lost;
2. per (task, group): row count and the index of the group's first row in the
   task, read from ``monotonically_increasing_id`` (task number in the upper
   bits, index within the task in the lower 33 bits);
3. a running sum of those counts over tasks, per group, gives the offset.

Only step 2's small table (one row per group per task) is shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.session import checkpoint_root

_LOCAL_BITS = 33
_PID = "__pid"
_IDX = "__idx"

# Offsets tables up to this many rows are broadcast; larger ones are joined
# with a shuffle.  Two longs and the group key per row keep this in the tens of MB.
BROADCAST_OFFSET_ROWS = 1_000_000


def _sorted_and_fixed(df: DataFrame, sort_cols: Sequence[Column]) -> DataFrame:
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*sort_cols)
    fixed = ordered.checkpoint(eager=True)
    local = F.monotonically_increasing_id()
    return fixed.select(
        "*",
        F.spark_partition_id().alias(_PID),
        local.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias(_IDX),
    )


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                  group: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` within its ``group``.

    ``order`` should make the order total (ties are broken arbitrarily but
    consistently).  With no ``group`` the position is global.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    group = list(group)
    fixed = _sorted_and_fixed(df, [*(F.col(g).asc_nulls_first() for g in group), *order_cols])
    counts = fixed.groupBy(_PID, *group).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_IDX).alias("__first"))
    if not group:
        # One row per task: collect the counts and add the offsets as a literal
        # array indexed by task number, so the sorted rows are never shuffled again.
        rows = sorted((r[_PID], r["__n"], r["__first"]) for r in counts.collect())
        shift = [0] * ((rows[-1][0] + 1) if rows else 1)
        running = 0
        for pid, n, first in rows:
            shift[pid] = running - first
            running += n
        table = F.array(*[F.lit(v).cast("bigint") for v in shift])
        pos = F.element_at(table, F.col(_PID) + 1) + F.col(_IDX) + 1
        return fixed.withColumn(name, pos.cast("bigint")).drop(_PID, _IDX)
    before = Window.partitionBy(*group).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1)
    renamed = {k: f"__o{i}" for i, k in enumerate([_PID, *group])}
    offsets = counts.select(
        *(F.col(k).alias(v) for k, v in renamed.items()),
        (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first")).alias("__shift"))
    # The offsets are used by the size check and the join: compute them once.
    offsets = offsets.checkpoint(eager=True)
    if offsets.count() <= BROADCAST_OFFSET_ROWS:
        offsets = F.broadcast(offsets)
    cond = [F.col(k).eqNullSafe(F.col(v)) for k, v in renamed.items()]
    joined = fixed.join(offsets, cond, "inner")
    pos = (F.col("__shift") + F.col(_IDX) + 1).cast("bigint")
    return joined.select(*[F.col(c) for c in df.columns], pos.alias(name))


def with_sliced_position(df: DataFrame, slice_by: Column, order: Sequence[Column], group: Sequence[str],
                         name: str = "position", only: DataFrame | None = None) -> DataFrame:
    """Like :func:`with_position` per group, but without a sort of the whole table.

    ``slice_by`` cuts each group into slices, such as days, and must never
    decrease along ``order``.  Rows are numbered inside their slice and moved
    up by the number of rows in earlier slices, so a large group spreads over
    many tasks.  Neither ``slice_by`` nor the group's columns may be null.

    ``only`` has one row for each group that is wanted; its other columns are
    added to the group's rows.  They travel with the slices, so no group has to
    meet its row of ``only`` in one task.
    """
    sliced = df.withColumn("__slice", slice_by)
    keys = [*group, "__slice"]
    earlier = Window.partitionBy(*group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (sliced.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
              .select(*keys, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")))
    added = []
    if only is not None:
        added = [c for c in only.columns if c not in group]
        before = before.join(only, group)
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (sliced.withColumn("__inside", inside).join(before, keys)
            .select(*df.columns, *added, (F.col("__before") + F.col("__inside")).cast("bigint").alias(name)))


def running_total(df: DataFrame, key: str, amount: Column, name: str, block: int = 10_000) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows with a smaller ``key`` (unique, not null).

    Rows are summed in blocks of ``block`` neighbours, so only one row per
    block meets in a single task.
    """
    rows = (with_position(df.withColumn("__amount", amount), [key], name="__at")
            .withColumn("__block", F.floor(F.col("__at") / block)))
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("__block").agg(F.sum("__amount").alias("__sum"))
              .select("__block", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__base")))
    inside = Window.partitionBy("__block").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("__base") + F.coalesce(F.col("__inside"), F.lit(0))
    return (rows.withColumn("__inside", F.sum("__amount").over(inside)).join(blocks, "__block")
            .select(*df.columns, total.cast("bigint").alias(name)))
