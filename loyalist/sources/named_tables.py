"""Tables under lasting names: complete versions in a folder, and a view that is switched in one step.

``<base>/named/<name>`` holds a table's versions.  A reader resolves the name
through the catalogue's view, which points at one complete version; a new
version is written first and then the view is replaced, so no reader sees half
a table.  With a persistent metastore the name lasts by itself; a session whose
catalogue is empty finds all names again with :func:`attach_tables`.

``spark.loyalist.tables.dir`` names the folder that outlives applications.
Without it, tables last as long as the application's own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loyalist.sources.tables import workspace
from loyalist.sources.versioned import VersionedTable

TABLES_SETTING = "spark.loyalist.tables.dir"


def lasting_folder(spark: SparkSession) -> str:
    """The folder for named tables."""
    return (spark.conf.get(TABLES_SETTING, None) or workspace(spark)).rstrip("/")


def name_files(spark: SparkSession, name: str, path: str, columns: list[str] | None = None) -> None:
    """Let a name in the catalogue stand for a written table, for all sessions that share it.

    Without ``columns``, it shows all whose names don't begin with an underscore.
    """
    columns = columns or [c for c in spark.read.parquet(path).columns if not c.startswith("_")]
    chosen = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {chosen} FROM parquet.`{path}`")


class NamedTable:
    """A table that is replaced as a whole under a lasting name."""

    def __init__(self, spark: SparkSession, base: str, name: str):
        self.spark, self.name = spark, name
        self.stored = VersionedTable(spark, f"{base}/named/{name}")

    def read(self) -> DataFrame | None:
        """The current version; None before the first."""
        return self.stored.read()

    def replace(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write a new version, switch the name to it and return it."""
        path = self.stored.write(df, (self.stored.current_sequence() or 0) + 1, *partition_by)
        name_files(self.spark, self.name, path)
        return self.spark.read.parquet(path)


def attach_tables(spark: SparkSession, base: str | None = None) -> list[str]:
    """Name the current version of every stored table in this session's catalogue; the names."""
    root = VersionedTable(spark, f"{base or lasting_folder(spark)}/named")
    found = []
    for name in root.folders():
        path = VersionedTable(spark, f"{root.path}/{name}").current()
        if path:
            name_files(spark, name, path)
            found.append(name)
    return found
