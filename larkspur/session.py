"""Session helpers: the shared checkpoint folder and Hadoop file-system access.

Jobs that cut lineage or write intermediate tables put them under the folder
the cluster names in ``spark.checkpoint.dir``, so executors on any node can
read them back.  Only a local-mode session without that setting gets a fresh
temporary folder; a cluster session without it is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, registering it if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
        # A local session has one machine, so a fresh local folder is shared by all tasks.
        configured = tempfile.mkdtemp(prefix="larkspur-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


# Folders handed out by scratch_dir in this process; only these may be deleted again.
_OWN_FOLDERS: set[str] = set()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for a job's own tables."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/larkspur-{label}-{uuid.uuid4().hex[:12]}"
    _OWN_FOLDERS.add(path)
    return path


class FileSystem:
    """Thin access to the Hadoop FileSystem of a path (HDFS, S3A, local...)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(
            st.getPath().getName()
            for st in self._fs(path).listStatus(self._path(path))
            if st.isDirectory()
        )

    def list_files(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(
            st.getPath().getName()
            for st in self._fs(path).listStatus(self._path(path))
            if st.isFile()
        )

    def touch(self, path: str, content: str = "") -> None:
        """Create a small file atomically: write a hidden temp file, then rename it."""
        fs = self._fs(path)
        final = self._path(path)
        tmp = self._path(f"{path}.tmp-{uuid.uuid4().hex[:8]}")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(content.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, final):
            raise RuntimeError(f"could not publish {path}")

    def move(self, src: str, dst: str) -> None:
        """Rename ``src`` to ``dst`` (atomic on HDFS and local file systems)."""
        if not self._fs(src).rename(self._path(src), self._path(dst)):
            raise RuntimeError(f"could not move {src} to {dst}")

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def delete_own(self, path: str) -> None:
        """Delete a scratch folder of this process, or a folder inside one, once nothing reads it."""
        if not any(path == own or path.startswith(f"{own}/") for own in _OWN_FOLDERS):
            raise ValueError(f"{path} was not made by this process")
        self._fs(path).delete(self._path(path), True)
