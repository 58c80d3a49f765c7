"""Versioned Parquet tables with all-or-nothing publication.

Parquet files cannot be updated in place, so every table change is written as
a new folder and published by one small commit marker:

    <root>/<table>/<txn>-base/     a complete new version of the table
    <root>/<table>/<txn>-append/   rows appended to the version before it
    <root>/_log/<txn>              the commit marker; its text names the tables

A reader sees a folder only once its marker exists, so readers keep the
previous complete version while a new one is being written, and several
tables written in one commit become visible together or not at all.  One
writer per store is assumed; readers may be many.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from larkspur.session import FileSystem

_LOG = "_log"


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    # -- commits -------------------------------------------------------------
    def _committed(self) -> set[int]:
        return {int(n) for n in self.fs.list_files(f"{self.root}/{_LOG}") if n.isdigit()}

    def _next_txn(self) -> int:
        taken = set(self._committed())
        for table in self.fs.list_dirs(self.root):
            if table == _LOG:
                continue
            for entry in self.fs.list_dirs(f"{self.root}/{table}"):
                head = entry.split("-", 1)[0]
                if head.isdigit():
                    taken.add(int(head))
        return max(taken, default=0) + 1

    def commit(self, replace: Mapping[str, DataFrame] | None = None,
               append: Mapping[str, DataFrame] | None = None) -> int:
        """Write new versions (``replace``) and appends in one commit; return its number.

        The data folders are written first, side by side; the marker that makes
        them visible is written last, only after every folder is complete.
        """
        replace = dict(replace or {})
        append = dict(append or {})
        overlap = set(replace) & set(append)
        if overlap:
            raise ValueError(f"a table cannot be replaced and appended at once: {overlap}")
        for name in append:
            if self.version(name) is None:
                raise ValueError(f"cannot append to {name}: it has no committed version")
        txn = self._next_txn()
        writes = [(df, self._dir(name, txn, "base")) for name, df in replace.items()]
        writes += [(df, self._dir(name, txn, "append")) for name, df in append.items()]
        # The folders are independent Spark jobs: run them side by side.
        with ThreadPoolExecutor(max_workers=max(len(writes), 1)) as pool:
            for done in [pool.submit(_write, df, path) for df, path in writes]:
                done.result()
        self.fs.mkdirs(f"{self.root}/{_LOG}")
        self.fs.touch(f"{self.root}/{_LOG}/{txn:010d}", "\n".join([*replace, *append]))
        return txn

    def write(self, name: str, df: DataFrame) -> int:
        return self.commit(replace={name: df})

    def append(self, name: str, df: DataFrame) -> int:
        return self.commit(append={name: df})

    # -- reads ---------------------------------------------------------------
    def _dir(self, name: str, txn: int, kind: str) -> str:
        return f"{self.root}/{name}/{txn:010d}-{kind}"

    def _visible(self, name: str) -> list[tuple[int, str]]:
        committed = self._committed()
        out = []
        for entry in self.fs.list_dirs(f"{self.root}/{name}"):
            head, _, kind = entry.partition("-")
            if head.isdigit() and int(head) in committed and kind in ("base", "append"):
                out.append((int(head), kind))
        return sorted(out)

    def version(self, name: str) -> int | None:
        """Number of the newest commit that changed ``name``, or None."""
        visible = self._visible(name)
        return visible[-1][0] if visible else None

    def paths(self, name: str) -> list[str]:
        """Folders that make up the current version: its base and later appends."""
        visible = self._visible(name)
        bases = [i for i, (_, kind) in enumerate(visible) if kind == "base"]
        if not bases:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return [self._dir(name, txn, kind) for txn, kind in visible[bases[-1]:]]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*self.paths(name))
