"""One customer base from loaded rows, the change feed and delivered files.

Each of them is an event of a customer, and the latest one decides.  The winning
events are kept, deletes included, so merging new ones into them gives the same
base as merging everything at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalist.plans.features import feature_ctes
from loyalist.plans.snapshot import change_events, latest_per_key, snapshot_events
from loyalist.plans.sql_text import with_ctes
from loyalist.schema import ATTRIBUTES, SNAPSHOT_COLUMNS
from loyalist.sources.named_tables import NamedTable
from loyalist.sources.snapshot_files import SNAPSHOT_FILES_SQL

# What decides between events of a customer, the greatest first; delivered lines have the lowest ``is_change``.
BASE_ORDER = ["event_time", "is_change", "is_delete", "delivered_at", "source_file", "file_name", "line_no", *ATTRIBUTES]


def file_instant(name: str) -> Column:
    """Midnight UTC of the day in a file's name, ``snapshot_<yyyymmdd>``; null without a valid one."""
    digits = F.regexp_extract(name, r"snapshot_(\d{8})", 1)
    return F.try_to_timestamp(F.concat(digits, F.lit(" +0000")), F.lit("yyyyMMdd Z"))


def undated_lines(lines: DataFrame) -> DataFrame:
    """The data lines of files without a date, with that as the reason."""
    return lines.where("line_no > 1").select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), "line", F.lit("no date in file name").alias("reason"))


def base_events(rows: DataFrame, changes: DataFrame, accepted: DataFrame) -> DataFrame:
    """Loaded rows, changes and accepted lines as events; lines count from the day in their file's name."""
    lines = accepted.select(
        "customer_id", file_instant("file_name").alias("event_time"), F.lit(-1).alias("is_change"), F.lit(0).alias("is_delete"),
        F.lit(None).cast("timestamp").alias("delivered_at"), "file_name", "line_no", *ATTRIBUTES)
    loaded = rows.select("customer_id", "loaded_at", "source_file", *ATTRIBUTES)
    loaded = snapshot_events(loaded, "source_file")
    every = loaded.unionByName(change_events(changes), allowMissingColumns=True).unionByName(lines, allowMissingColumns=True)
    return every.select("customer_id", *BASE_ORDER)


def merge_base(table: NamedTable, events: DataFrame) -> DataFrame:
    """Merge events into the stored ones and switch to the new version; the customers whose latest event isn't a delete."""
    stored = table.read()
    if stored is not None:
        events = events.unionByName(stored)
    return table.replace(latest_per_key(events, "customer_id", BASE_ORDER)).where("is_delete = 0").select(*SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------- reference SQL

_LIST = ", ".join(ATTRIBUTES)
_PUBLISHED_SNAPSHOT = f"""
accepted AS ({SNAPSHOT_FILES_SQL["ingest_snapshot_files"]}),
events AS (
  SELECT customer_id, loaded_at AS t, 0 AS is_change, 0 AS is_delete, loaded_at AS delivered, source_file, NULL AS file_name, NULL AS line_no, {_LIST}
  FROM shopper_rows
  UNION ALL
  SELECT customer_id, changed_at, 1, CAST(change_type = 'delete' AS INTEGER), delivered_at, NULL, NULL, NULL, {_LIST} FROM shopper_changes
  UNION ALL
  SELECT customer_id, CAST(try_strptime(regexp_extract(file_name, 'snapshot_(\\d{{8}})', 1), '%Y%m%d') AS TIMESTAMPTZ), -1, 0, NULL, NULL,
    file_name, line_no, {_LIST} FROM accepted),
winners AS (
  SELECT * FROM events WHERE t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY t DESC, is_change DESC, is_delete DESC, delivered DESC NULLS LAST,
    source_file DESC NULLS LAST, file_name DESC NULLS LAST, line_no DESC NULLS LAST, {", ".join(f"{a} DESC NULLS LAST" for a in ATTRIBUTES)}) = 1),
snapshot AS (SELECT customer_id, {_LIST} FROM winners WHERE is_delete = 0)"""

PUBLISHED_FEATURES_SQL = with_ctes(feature_ctes(_PUBLISHED_SNAPSHOT), "SELECT * FROM f")
