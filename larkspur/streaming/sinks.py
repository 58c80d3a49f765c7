"""Exactly-once micro-batch sinks for update-mode streams.

Spark re-runs a micro-batch with the same epoch id after a failure, so each
epoch is written to its own folder with ``overwrite``: a retried epoch
replaces its partial output instead of adding to it.  Readers only take epoch
folders that were finished: those with a mark that is written last, or with
Spark's own ``_SUCCESS``, which clusters can switch off.

:class:`EpochLog` keeps every epoch's rows.  A log with a ``fold`` (the newest
row or the sums per key) also folds them into a snapshot now and then, so
reading its current state takes one snapshot and a bounded number of epochs,
however long the stream has run.  Epochs up to the newest snapshot are never
read again and can be removed by the cluster's own retention rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.session import FileSystem

_PREFIX = "epoch="
_COMPLETE = "_complete"
#: A snapshot is written after every so many epochs.
FOLD_EVERY = 50


def newest(keys: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Fold for update-mode streams: the values of the last epoch that has the key."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.max_by(v, "epoch").alias(v) for v in values])


def sums(keys: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Fold for epochs that hold figures of their own rows only."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


class EpochLog:
    def __init__(self, spark: SparkSession, root: str, fold: Callable[[DataFrame], DataFrame] | None = None,
                 fold_every: int = FOLD_EVERY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)
        self.fold, self.fold_every = fold, fold_every

    def epoch_path(self, epoch_id: int) -> str:
        return f"{self.root}/{_PREFIX}{epoch_id:012d}"

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """foreachBatch callback: store one micro-batch idempotently."""
        self._store(batch, self.epoch_path(epoch_id))
        if self.fold and (epoch_id + 1) % self.fold_every == 0:
            # A retried epoch writes its snapshot anew, from the one before.
            self._store(self.fold(self._rows(before=epoch_id)), f"{self.root}/snapshots/{_PREFIX}{epoch_id:012d}")

    def _store(self, rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").parquet(path)
        self.fs.touch(f"{path}/{_COMPLETE}")

    def _finished(self, root: str, names: list[str]) -> list[str]:
        return [f"{root}/{name}" for name in names
                if {_COMPLETE, "_SUCCESS"} & {*self.fs.list_files(f"{root}/{name}")}]

    def _read(self, root: str, paths: list[str]) -> DataFrame:
        return (self.spark.read.option("basePath", root).parquet(*paths)
                .withColumn("epoch", F.col("epoch").cast("long")))

    def _rows(self, before: int | None = None) -> DataFrame | None:
        """The newest snapshot (of an epoch under ``before``) and all finished epochs after it."""
        root = f"{self.root}/snapshots"
        limit = f"{_PREFIX}{before:012d}" if before is not None else "~"
        snapshot = next((found for name in reversed(self.fs.list_dirs(root)) if name < limit
                         for found in self._finished(root, [name])), None)
        names = [n for n in self.fs.list_dirs(self.root)
                 if n.startswith(_PREFIX) and (not snapshot or n > snapshot.rpartition("/")[2])]
        epochs = self._finished(self.root, names)
        parts = ([self._read(root, [snapshot])] if snapshot else []) + ([self._read(self.root, epochs)] if epochs else [])
        return parts[0].unionByName(parts[-1]) if len(parts) == 2 else parts[0] if parts else None

    def read_all(self) -> DataFrame | None:
        """The rows of all finished epochs, or None before the first one."""
        epochs = self._finished(self.root, [n for n in self.fs.list_dirs(self.root) if n.startswith(_PREFIX)])
        return self._read(self.root, epochs) if epochs else None

    def current(self) -> DataFrame | None:
        """The folded state after all finished epochs, or None before the first one."""
        rows = self._rows()
        return None if rows is None else self.fold(rows)
