"""A table kept as a sequence of complete versions in one folder.

Each update writes a whole new version directory; Spark's committer marks it
complete with ``_SUCCESS`` only after every task has committed.  Readers take
the newest complete version, so they never see a partial write, and an update
that is retried after a failure simply writes another complete copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Files that a task writes at once when a table is dealt into folders.
OPEN_FILES = 32


class VersionedTable:
    """Versions ``v<sequence>-<id>`` under ``path``; the greatest complete sequence is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def folders(self) -> list[str]:
        """Names of the folders under ``path``."""
        hpath, fs = self._fs()
        return sorted(f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()) if fs.exists(hpath) else []

    def versions(self) -> list[tuple[int, str]]:
        """Complete versions as ``(sequence, path)``, oldest first."""
        hpath, fs = self._fs()
        if not fs.exists(hpath):
            return []
        out = []
        jvm = self.spark.sparkContext._jvm
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith("v")):
                continue
            full = f"{self.path}/{name}"
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{full}/_SUCCESS")):
                out.append((int(name[1:].split("-")[0]), full))
        return sorted(out)

    def current(self) -> str | None:
        found = self.versions()
        return found[-1][1] if found else None

    def current_sequence(self) -> int | None:
        found = self.versions()
        return found[-1][0] if found else None

    def read(self) -> DataFrame | None:
        path = self.current()
        return self.spark.read.parquet(path) if path else None

    def write(self, df: DataFrame, sequence: int, *partition_by: str) -> str:
        """Write ``df`` as a new complete version with the given sequence number."""
        path = f"{self.path}/v{sequence:012d}-{uuid.uuid4().hex[:12]}"
        setting = "spark.sql.maxConcurrentOutputFileWriters"
        before = self.spark.conf.get(setting, None)
        if partition_by:  # a task keeps a file open for each of a few folders, else it would sort its whole rows by folder
            self.spark.conf.set(setting, OPEN_FILES)
        try:
            df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        finally:
            if partition_by:
                self.spark.conf.unset(setting) if before is None else self.spark.conf.set(setting, before)
        return path


class EpochTable:
    """An append-only table written one micro-batch (epoch) at a time.

    Each write of an epoch goes to a fresh attempt directory under
    ``epoch=<n>``; a replayed epoch writes another complete attempt with the
    same rows.  Readers take exactly one complete attempt per epoch, so a
    replay neither loses nor repeats rows, and nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, epoch: int) -> str:
        path = f"{self.path}/epoch={epoch:012d}/attempt-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def attempts(self) -> list[str]:
        """One complete attempt per written epoch, in epoch order."""
        return [path for _, path in self.epochs()]

    def epochs(self) -> list[tuple[int, str]]:
        """``(epoch, path)`` of one complete attempt per written epoch, in epoch order."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        chosen = []
        for epoch in sorted(s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()):
            if not epoch.startswith("epoch="):
                continue
            done = sorted(
                s.getPath().getName()
                for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{epoch}"))
                if s.isDirectory()
                and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{epoch}/{s.getPath().getName()}/_SUCCESS"))
            )
            if done:
                chosen.append((int(epoch.split("=")[1]), f"{self.path}/{epoch}/{done[0]}"))
        return chosen

    def read(self, schema) -> DataFrame:
        paths = self.attempts()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
