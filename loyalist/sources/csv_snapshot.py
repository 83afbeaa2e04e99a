"""Reading a snapshot delivered as CSV files with a header row.

Columns are bound by header name (trimmed, case ignored), never by position,
and cast to the declared types by name; headers the snapshot does not know
pass through as strings under a snake_case name.  A ``NaN`` rating becomes
null.  Values that do not parse as their type become null rather than failing
the read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalist import schema as S

_KNOWN = {k.lower(): v for k, v in {**S.SOURCE_HEADERS, **S.EXTRA_HEADERS}.items()}
_KNOWN.update({v: v for v in S.SNAPSHOT_COLUMNS})


def column_name(header: str) -> str:
    """The column a header binds to: a known source name, else its snake_case form."""
    key = header.strip().lower()
    return _KNOWN.get(key) or re.sub(r"[^0-9a-z]+", "_", key).strip("_")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV snapshot files (with a header) into typed snapshot columns plus any extras."""
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    cols = []
    for header in raw.columns:
        name = column_name(header)
        value = F.col(f"`{header}`")
        dtype = S.ATTRIBUTE_TYPES.get(name)
        if dtype is not None and dtype.simpleString() != "string":
            value = F.expr(f"try_cast(`{header}` AS {dtype.simpleString()})")
            if name == "review_rating":
                value = F.nanvl(value, F.lit(None).cast("double"))
        cols.append(value.alias(name))
    return raw.select(*cols)


def write_export(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header, replacing nothing (the path must be new)."""
    df.write.mode("errorifexists").option("header", "true").csv(path)
