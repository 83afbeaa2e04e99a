"""Generic DataFrame operators: label completion, shares, fixed-list unpivots, top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def labels_frame(df: DataFrame, col: str, labels: list[str], order_col: str | None = None) -> DataFrame:
    """A small literal table of listed labels (and their 1-based order)."""
    fields = [T.StructField(col, T.StringType())]
    rows = [(label,) for label in labels]
    if order_col:
        fields = [T.StructField(order_col, T.IntegerType()), *fields]
        rows = [(i + 1, label) for i, label in enumerate(labels)]
    return df.sparkSession.createDataFrame(rows, T.StructType(fields))


def complete_labels(summary: DataFrame, col: str, labels: list[str], order_col: str | None = None) -> DataFrame:
    """Align a summary to a fixed label list.

    Listed labels that the summary lacks get null metrics; unlisted ones are
    dropped.  The label list has a known, small size, so it is broadcast and
    the summary is never shuffled for the join.
    """
    listed = labels_frame(summary, col, labels, order_col)
    return F.broadcast(listed).join(summary, col, "left")


def share_of_total(value: str | Column, within: list[str] | None = None, scale: float = 100.0) -> Column:
    """``scale * value / sum(value)`` over the whole (aggregated) table or per group."""
    v = F.col(value) if isinstance(value, str) else value
    window = Window.partitionBy(*(within or []))
    return F.lit(scale) * v / F.sum(v).over(window)


def unpivot_fixed(columns: list[tuple[dict, ...]]) -> Column:
    """``inline`` of literal structs: one output row per entry of ``columns``.

    Each entry is a dict of output column name to a Column or literal value;
    used to turn one aggregated row into a fixed list of labelled rows.
    """
    structs = []
    for entry in columns:
        fields = []
        for name, value in entry.items():
            v = value if isinstance(value, Column) else F.lit(value)
            fields.append(v.alias(name))
        structs.append(F.struct(*fields))
    return F.inline(F.array(*structs))


def rank_top(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank (a top-k report)."""
    w = Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def preview(df: DataFrame, n: int = 5, key: str = "customer_id") -> DataFrame:
    """The first ``n`` rows in key order (file order is not stable across runs)."""
    return df.orderBy(key).limit(n)
