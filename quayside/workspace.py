"""Shared work folders for jobs that write intermediate or final datasets.

Every job that writes gets its own folder under the cluster's shared
checkpoint location (``spark.checkpoint.dir``), never a machine-local
temporary folder.  A :class:`Workspace` remembers which paths it created, and
it only ever deletes those: a path handed in by a caller, a setting or the
data is never removed.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class WorkspaceError(RuntimeError):
    """Raised when a work folder cannot be resolved or a removal is refused."""


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master or ""
        if not re.fullmatch(r"local(\[[^]]*\])?", master):
            raise WorkspaceError(
                "spark.checkpoint.dir is not set; jobs that write need a folder shared by the cluster"
            )
        # Local mode runs on one machine, so a local folder is shared by every task.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return root.rstrip("/")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Give the session some settings for the time of a block."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files directly or recursively under ``path``, skipping markers."""
    fs, hpath = _hadoop_path(spark, path)
    out = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        name = it.next().getPath().toString()
        base = name.rsplit("/", 1)[-1]
        if not base.startswith(("_", ".")):
            out.append(name)
    return sorted(out)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it doesn't exist."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def write_small_text(spark: SparkSession, path: str, text: str) -> str:
    """Write a small text file (a count, a marker) straight to the file system.

    For a few bytes a Spark job costs more than the write; use this only
    for values the driver already holds.
    """
    fs, hpath = _hadoop_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return path


class Workspace:
    """A run's own folder; tracks and may remove only what it created."""

    def __init__(self, spark: SparkSession, label: str, root: str | None = None):
        self.spark = spark
        base = (root or shared_root(spark)).rstrip("/")
        self.tag = uuid.uuid4().hex[:12]
        self.root = f"{base}/quayside-{label}-{self.tag}"
        self._owned: set[str] = set()

    def path(self, name: str) -> str:
        """A fresh path inside this workspace, recorded as owned."""
        p = f"{self.root}/{name}"
        self._owned.add(p)
        return p

    def fresh(self, name: str) -> str:
        """A path like :meth:`path` that no earlier call has returned."""
        return self.path(f"{name}-{len(self._owned)}")

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet into this workspace and read it back, which cuts its lineage.

        The shuffle files of the write are deleted at once, as nothing reads them again.
        """
        path = self.fresh(name)
        with settings(self.spark, {SHUFFLE_CLEANUP: "true"}):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_parts(self, df: DataFrame, name: str, column: str) -> DataFrame:
        """:meth:`save` with a folder for each of the few values of ``column``, which :meth:`discard` can delete on its own."""
        path = self.fresh(name)
        # With a writer for each folder, a task needn't sort its rows.
        with settings(self.spark, {SHUFFLE_CLEANUP: "true", "spark.sql.maxConcurrentOutputFileWriters": "32"}):
            df.write.partitionBy(column).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self, *names: str, folder: str = "") -> None:
        """Delete what :meth:`save` wrote under ``names``, or one ``folder`` of it, once nothing reads it any more."""
        for path in [p for p in self._owned if p.rsplit("/", 1)[-1].rsplit("-", 1)[0] in names]:
            self.remove(f"{path}/{folder}".rstrip("/"))

    def view(self, name: str) -> str:
        """A session view name unique to this run."""
        return f"{name}_{self.tag}"

    def owns(self, path: str) -> bool:
        path = path.rstrip("/")
        return any(path == p or path.startswith(p + "/") for p in self._owned)

    def remove(self, path: str) -> None:
        """Delete ``path`` recursively, only if this workspace created it."""
        if not self.owns(path):
            raise WorkspaceError(f"refusing to delete a path this run did not create: {path}")
        fs, hpath = _hadoop_path(self.spark, path)
        if fs.exists(hpath):
            fs.delete(hpath, True)

    def close(self) -> None:
        """Delete this run's whole folder once its results have been consumed.

        DataFrames returned by a job read from this folder lazily, so call
        this only after they have been written elsewhere or collected.
        """
        fs, hpath = _hadoop_path(self.spark, self.root)
        if fs.exists(hpath):
            fs.delete(hpath, True)
        self._owned.clear()
