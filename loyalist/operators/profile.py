"""Profiling and data-quality operators over any table.

Each profile is one aggregation pass: per-column statistics are computed side
by side in a single ``agg`` and the resulting row is unpivoted, so profiling
thirty columns costs one scan, not thirty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loyalist.functions.numeric import exact_ratio, is_missing, round_half_even
from loyalist.operators.transforms import unpivot_fixed


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ("customer_id",)) -> list[str]:
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    ]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in exclude
    ]


def table_overview(df: DataFrame) -> DataFrame:
    """Rows, columns and missing cells (null, or NaN in floating columns)."""
    missing = [
        F.count_if(is_missing(f.name, _is_float(f.dataType))) for f in df.schema.fields
    ]
    total = missing[0]
    for m in missing[1:]:
        total = total + m
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        total.cast("bigint").alias("missing_cells"),
    )


def column_roles(df: DataFrame, id_columns: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Columns with their position, SQL type and role (id, numeric, categorical)."""
    rows = []
    for i, f in enumerate(df.schema.fields):
        if f.name in id_columns:
            role = "id"
        elif isinstance(f.dataType, T.NumericType):
            role = "numeric"
        else:
            role = "categorical"
        rows.append((i + 1, f.name, f.dataType.simpleString().lower(), role))
    schema = T.StructType([
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("role", T.StringType()),
    ])
    return df.sparkSession.createDataFrame(rows, schema)


def numeric_summary(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per numeric column."""
    cols = cols if cols is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.percentile(x, [0.25, 0.5, 0.75]).alias(f"q{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    rows = unpivot_fixed([
        {
            "column_name": c,
            "n": F.col(f"n{i}"),
            "mean": F.col(f"mean{i}"),
            "std": F.col(f"std{i}"),
            "min": F.col(f"min{i}"),
            "q25": F.col(f"q{i}")[0],
            "q50": F.col(f"q{i}")[1],
            "q75": F.col(f"q{i}")[2],
            "max": F.col(f"max{i}"),
        }
        for i, c in enumerate(cols)
    ])
    return df.agg(*aggs).select(rows)


def value_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count and share (2dp, half to even) of each non-null value of each string column.

    Values are unpivoted to ``(column_name, value)`` and counted with partial
    aggregation, so each task ships only its distinct labels to the shuffle.
    """
    cols = cols if cols is not None else string_columns(df)
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("kv")
    ).select("kv.column_name", "kv.value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("column_name"))
    return counts.withColumn(
        "pct", round_half_even(exact_ratio(F.col("customers"), total, 100), 2)
    )


def missing_per_column(df: DataFrame) -> DataFrame:
    """``(column_name, missing)`` for every column: nulls, and NaN in floating columns."""
    row = df.agg(*[
        F.count_if(is_missing(f.name, _is_float(f.dataType))).alias(f"m{i}")
        for i, f in enumerate(df.schema.fields)
    ])
    return row.select(unpivot_fixed([
        {"column_name": f.name, "missing": F.col(f"m{i}")} for i, f in enumerate(df.schema.fields)
    ]))


def null_counts(raw: DataFrame, features: DataFrame) -> DataFrame:
    """Missing values per column before (raw) and after (features) feature building."""
    before = missing_per_column(raw).withColumnRenamed("missing", "raw_nulls")
    after = missing_per_column(features).withColumnRenamed("missing", "feature_nulls")
    return before.join(after, "column_name", "full_outer").select(
        "column_name", F.col("raw_nulls").cast("bigint"), F.col("feature_nulls").cast("bigint")
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows and rows that repeat an earlier row exactly (nulls and NaN compare equal)."""
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct.agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
    ).select(F.coalesce("rows", F.lit(0)).alias("rows"),
             F.coalesce("duplicate_rows", F.lit(0)).alias("duplicate_rows"))


def duplicate_keys(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Distinct keys, repeated key rows, and keys that occur more than once."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(
        F.count(F.lit(1)).alias("distinct_customers"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("bigint").alias("duplicate_keys"),
        F.count_if(F.col("_rows") > 1).alias("customers_repeated"),
    ).select(
        "distinct_customers",
        F.coalesce("duplicate_keys", F.lit(0)).cast("bigint").alias("duplicate_keys"),
        "customers_repeated",
    )


def distinct_labels(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sorted distinct non-null labels and their number, per column."""
    row = df.agg(*[F.array_sort(F.collect_set(c)).alias(f"l{i}") for i, c in enumerate(cols)])
    out = row.select(unpivot_fixed([
        {"column_name": c, "labels": F.col(f"l{i}")} for i, c in enumerate(cols)
    ]))
    return out.select("column_name", F.size("labels").cast("int").alias("n_labels"), "labels")


def crosstab_margins(df: DataFrame, a: str, b: str, total: str = "Total") -> DataFrame:
    """Zero-filled contingency table of two label columns, with row, column and grand totals.

    Labels stay values, whatever their text: the pairs are counted, then every
    label of ``a`` gets a cell for each label of ``b``.  The margins are a cube
    over the completed cells.
    """
    kept = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.col(a).cast("string").alias(a), F.col(b).cast("string").alias(b)
    )
    counted = kept.groupBy(a, b).count().groupBy(a).agg(F.map_from_entries(F.collect_list(F.struct(b, "count"))).alias("_cells"))
    labels = F.array_distinct(F.flatten(F.collect_list(F.map_keys("_cells")).over(Window.partitionBy())))
    cells = counted.withColumn("_labels", labels).select(a, "_cells", F.explode("_labels").alias(b)).select(
        a, b, F.coalesce(F.try_element_at("_cells", F.col(b)), F.lit(0)).alias("customers"))
    cubed = cells.cube(a, b).agg(
        F.sum("customers").alias("customers"), F.grouping(a).alias("_ga"), F.grouping(b).alias("_gb")
    )
    return cubed.select(
        F.when(F.col("_ga") == 1, F.lit(total)).otherwise(F.col(a)).alias(a),
        F.when(F.col("_gb") == 1, F.lit(total)).otherwise(F.col(b)).alias(b),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
    )


def binary_crosstab(df: DataFrame, a: str, b: str, total: str = "Total") -> DataFrame:
    """Contingency table of two 0/1 flags as strings, all four cells and margins, one pass."""
    cells = {(x, y): F.count_if((F.col(a) == x) & (F.col(b) == y)) for x in (0, 1) for y in (0, 1)}
    row = df.agg(*[c.alias(f"c{x}{y}") for (x, y), c in cells.items()])
    c = {k: F.col(f"c{k[0]}{k[1]}") for k in cells}
    entries: list[dict[str, Column | str]] = []
    for (x, y) in cells:
        entries.append({a: str(x), b: str(y), "customers": c[(x, y)]})
    for x in (0, 1):
        entries.append({a: str(x), b: total, "customers": c[(x, 0)] + c[(x, 1)]})
    for y in (0, 1):
        entries.append({a: total, b: str(y), "customers": c[(0, y)] + c[(1, y)]})
    entries.append({a: total, b: total, "customers": c[(0, 0)] + c[(0, 1)] + c[(1, 0)] + c[(1, 1)]})
    return row.select(unpivot_fixed(entries)).select(a, b, F.col("customers").cast("bigint"))
