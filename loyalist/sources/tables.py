"""Reading the delivered tables and writing versioned output tables.

Every output table is written into a fresh version directory under the
session's shared checkpoint folder (``spark.checkpoint.dir``), and only handed
to readers once the write has committed.  A reader therefore sees either the
previous complete table or the new complete table, never a half-written one,
and a lost executor only re-runs its own tasks.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


SCAN_BYTES = "16m"


def table_path(data_dir: str, name: str) -> str:
    """Path of a delivered table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered Parquet table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def table_stamp(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str, int, int]:
    """What tells one state of a delivered table from another: application, path, bytes and time of the newest file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    newest = max([files.getFileStatus(path).getModificationTime(), *(f.getModificationTime() for f in files.listStatus(path))])
    return spark.sparkContext.applicationId, str(path), files.getContentSummary(path).getLength(), newest


def workspace(spark: SparkSession) -> str:
    """The shared folder this session writes its tables to.

    Taken from the session's checkpoint directory; a cluster names it through
    ``spark.checkpoint.dir``.  Only a session that runs all in one process on
    this machine gets a temporary folder of its own where none is named.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not conf_dir and re.fullmatch(r"local(\[.*\])?", sc.master):
            conf_dir = tempfile.mkdtemp(prefix="run-")
        if not conf_dir:
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) before running table jobs"
            )
        sc.setCheckpointDir(conf_dir)
        path = sc.getCheckpointDir()
    return path.rstrip("/")


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Let tasks read pieces of ``SCAN_BYTES`` of a table whose whole rows they sort.

    Rows take ten to twenty times as much memory as in a file, so the sort of a
    piece of the usual size goes to disk.
    """
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, SCAN_BYTES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def new_version(base: str, name: str) -> str:
    """A fresh, never-used version directory for table ``name`` under ``base``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base}/tables/{name}/v{stamp}-{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, base: str, name: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new complete version of table ``name`` and return its path."""
    path = new_version(base, name)
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)
    return path


def publish(spark: SparkSession, path: str, view: str, fmt: str = "parquet") -> DataFrame:
    """Point the session view ``view`` at a committed table version and return it."""
    df = spark.read.format(fmt).load(path)
    df.createOrReplaceTempView(view)
    return df
