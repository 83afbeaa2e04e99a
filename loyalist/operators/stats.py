"""Statistical operators, each a fixed number of aggregation passes over any table.

Densities are evaluated from value counts: the column is first reduced to its
distinct values with their multiplicities (partial aggregation on every task),
and each distinct value adds its kernel term to the grid points it reaches.
The work grows with the number of distinct values, not with the number of
rows, and no pair of input rows is ever formed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalist.operators.running import running_totals
from loyalist.operators.transforms import unpivot_fixed

SQRT_2PI = math.sqrt(2.0 * math.pi)
# Distance, in bandwidths, beyond which a Gaussian kernel term is exactly zero in
# double precision (exp(-z*z/2) underflows to 0 from z of about 38.6).
KERNEL_REACH = 40.0



def quantiles(
    df: DataFrame,
    cols: list[str],
    probs: list[float],
    approx_accuracy: int | None = None,
    by: list[str] | None = None,
) -> DataFrame:
    """``(*by, column_name, p, value)``: interpolated quantiles of each column's non-null values.

    With ``approx_accuracy`` the quantiles come from ``percentile_approx``,
    whose rank error is at most ``n / approx_accuracy`` and whose memory does
    not grow with the number of distinct values.  ``by`` computes them per group
    in the same single aggregation.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        if approx_accuracy:
            aggs.append(F.percentile_approx(x, probs, approx_accuracy).alias(f"q{i}"))
        else:
            aggs.append(F.percentile(x, probs).alias(f"q{i}"))
    rows = unpivot_fixed([
        {"column_name": c, "p": F.lit(float(p)), "value": F.col(f"q{i}")[j]}
        for i, c in enumerate(cols) for j, p in enumerate(probs)
    ])
    keys = by or []
    grouped = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    return grouped.select(*keys, rows)


def distribution_shape(df: DataFrame, col: str) -> DataFrame:
    """Mean, median, bias-corrected skewness and excess kurtosis, quartiles and IQR."""
    x = F.col(col).cast("double")
    row = df.agg(
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.percentile(x, [0.25, 0.5, 0.75]).alias("_q"),
        F.var_pop(x).alias("_m2"),
        F.skewness(x).alias("_g1"),
        F.kurtosis(x).alias("_g2"),
    )
    n = F.col("n").cast("double")
    flat = F.col("_m2") == 0
    skew = F.when((F.col("n") >= 3) & ~flat, F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(
        (F.col("n") >= 4) & ~flat,
        ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3)),
    )
    return row.select(
        "n", "mean", F.col("_q")[1].alias("median"), skew.alias("skewness"), kurt.alias("kurtosis"),
        F.col("_q")[0].alias("q25"), F.col("_q")[2].alias("q75"),
        (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"),
    )


def histogram_edges(lo: float, hi: float, bins: int) -> tuple[float, float, float]:
    """Equal-width range: ``(lo, hi, width)``, widened by 0.5 each side when lo == hi."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, hi, (hi - lo) / bins


def bin_index(x: Column, lo: float, width: float, bins: int) -> Column:
    """1-based equal-width bin ``[lo+(i-1)w, lo+iw)``, last bin closed, by explicit edges."""
    idx = F.lit(1)
    for j in range(1, bins):
        idx = idx + F.when(x >= F.lit(lo + j * width), 1).otherwise(0)
    return idx


def column_ranges(df: DataFrame, cols: list[str]) -> dict[str, dict]:
    """Minimum, maximum and non-null count of several columns in one aggregation."""
    row = df.agg(*[
        agg for i, c in enumerate(cols)
        for agg in (F.min(F.col(c).cast("double")).alias(f"lo{i}"),
                    F.max(F.col(c).cast("double")).alias(f"hi{i}"),
                    F.count(c).alias(f"n{i}"))
    ]).first()
    return {c: {"lo": row[f"lo{i}"], "hi": row[f"hi{i}"], "n": row[f"n{i}"]} for i, c in enumerate(cols)}


HISTOGRAM_SCHEMA = "series string, bin int, lower double, upper double, customers bigint, density double"


def histograms(df: DataFrame, specs: dict[str, tuple[str, int]], ranges: dict | None = None) -> DataFrame:
    """``(series, bin, lower, upper, customers, density)`` for several series, empty bins included.

    ``specs`` maps a series name to ``(column, bins)``.  The ranges take one
    aggregation (or come from :func:`column_ranges` through ``ranges``, keyed
    by column); all bin counts then take one more: every row is expanded into
    its bin of each series and counted by ``(series, bin)``.  A series whose
    column has no values gives no rows.
    """
    spark = df.sparkSession
    cols = sorted({c for c, _ in specs.values()})
    ranges = ranges or column_ranges(df, cols)
    live = {name: (c, k) for name, (c, k) in specs.items() if ranges[c]["n"] > 0}
    if not live:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    edges = {name: histogram_edges(ranges[c]["lo"], ranges[c]["hi"], k) for name, (c, k) in live.items()}
    entries = []
    for name, (c, k) in live.items():
        x = F.col(c).cast("double")
        lo, _, width = edges[name]
        entries.append(F.struct(F.lit(name).alias("series"), F.when(x.isNotNull(), bin_index(x, lo, width, k)).alias("bin")))
    counts = (
        df.select(F.inline(F.array(*entries)))
        .where(F.col("bin").isNotNull())
        .groupBy("series", "bin")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    grid = None
    for name, (c, k) in live.items():
        lo, _, width = edges[name]
        i = F.col("id").cast("double")
        part = spark.range(1, k + 1).select(
            F.lit(name).alias("series"),
            F.col("id").cast("int").alias("bin"),
            (F.lit(lo) + (i - 1) * F.lit(width)).alias("lower"),
            (F.lit(lo) + i * F.lit(width)).alias("upper"),
            F.lit(float(ranges[c]["n"]) * width).alias("_scale"),
        )
        grid = part if grid is None else grid.unionByName(part)
    out = F.broadcast(grid).join(counts, ["series", "bin"], "left")
    n = F.coalesce("customers", F.lit(0))
    return out.select(
        "series", "bin", "lower", "upper",
        n.cast("bigint").alias("customers"),
        (n / F.col("_scale")).alias("density"),
    )


def histogram(df: DataFrame, col: str, bins: int, series: str | None = None, rng: dict | None = None) -> DataFrame:
    """One equal-width histogram; ``rng`` passes a range already computed by :func:`column_ranges`."""
    return histograms(df, {series or col: (col, bins)}, {col: rng} if rng else None)


def gaussian_kde(
    df: DataFrame,
    value: str,
    keys: list[str],
    points: int,
    pad: str = "half_range",
) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    Bandwidth ``h = s * n^(-1/5)`` (Scott).  ``pad='half_range'`` spans
    ``[lo - range/2, hi + range/2]``; ``pad='two_h'`` spans ``[lo - 2h, hi + 2h]``.
    Groups with fewer than two values or zero spread give no rows.

    The column is reduced to distinct values with their counts; each distinct
    value then adds its kernel term to the grid points within
    ``KERNEL_REACH`` bandwidths of it, and the terms are summed per group and
    point with partial aggregation.  Beyond that reach a term is exactly zero
    in double precision, so the sums are exact; nothing is collected per
    group, and a large group is spread over as many tasks as its values.
    """
    if points < 2:
        raise ValueError("a density grid needs at least two points")
    x = F.col(value).cast("double")
    base = df.where(x.isNotNull()).select(*keys, x.alias("_v"))
    counts = base.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    groups = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_v").alias("_lo"),
        F.max("_v").alias("_hi"),
        F.stddev_samp("_v").alias("_s"),
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    n = F.col("_n").cast("double")
    h = F.col("_s") * F.pow(n, F.lit(-0.2))
    if pad == "half_range":
        start = F.col("_lo") - (F.col("_hi") - F.col("_lo")) / 2
        stop = F.col("_hi") + (F.col("_hi") - F.col("_lo")) / 2
    else:
        start = F.col("_lo") - 2 * h
        stop = F.col("_hi") + 2 * h
    fitted = groups.select(
        *keys, n.alias("_nd"), h.alias("_h"), start.alias("_start"), stop.alias("_stop"),
    )

    def grid_x(point: Column) -> Column:
        return F.col("_start") + (point - 1) * (F.col("_stop") - F.col("_start")) / F.lit(points - 1)

    step = (F.col("_stop") - F.col("_start")) / F.lit(points - 1)
    reach = F.lit(KERNEL_REACH) * F.col("_h")
    first = F.greatest(F.lit(1), (F.ceil((F.col("_v") - reach - F.col("_start")) / step) + 1).cast("int"))
    last = F.least(F.lit(points), (F.floor((F.col("_v") + reach - F.col("_start")) / step) + 1).cast("int"))
    # One small row per group: adaptive execution broadcasts it to the value counts.
    near = counts.join(fitted, keys).select(
        *keys, "_v", "_c", "_h", "_start", "_stop", first.alias("_first"), last.alias("_last"),
    ).where(F.col("_first") <= F.col("_last"))
    # Each distinct value expands into up to ``points`` terms: spread the
    # values (one row each) evenly over the tasks before expanding them.
    near = near.repartition(df.sparkSession.sparkContext.defaultParallelism)
    terms = near.select(
        *keys, "_v", "_c", "_h", "_start", "_stop",
        F.explode(F.sequence(F.col("_first"), F.col("_last"))).alias("point"),
    )
    z = (grid_x(F.col("point")) - F.col("_v")) / F.col("_h")
    sums = terms.groupBy(*keys, "point").agg(
        F.sum(F.col("_c") * F.exp(-F.pow(z, 2) / 2)).alias("_total")
    )
    grid = fitted.select(
        *keys, "_nd", "_h", "_start", "_stop",
        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"),
    )
    out = grid.join(sums, [*keys, "point"], "left")
    density = F.coalesce("_total", F.lit(0.0)) / (F.col("_nd") * F.col("_h") * F.lit(SQRT_2PI))
    return out.select(
        *keys, F.col("point").cast("int").alias("point"), grid_x(F.col("point")).alias("x"),
        density.alias("density"),
    )


def box_stats(df: DataFrame, combinations: list[tuple[str, str | None]]) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier count per group.

    ``combinations`` lists ``(value column, group column or None)``.  Each row
    is expanded into one ``(column, grouping, group value, value)`` entry per
    combination, and equal entries are counted before the shuffle.  Quartiles,
    whiskers and outliers all come from these counts, so a group costs as much
    as it has distinct values, however many rows it holds.
    """
    entries = [
        F.struct(
            F.lit(value).alias("column_name"),
            F.lit(group or "all").alias("group_by"),
            (F.col(group).cast("string") if group else F.lit("all")).alias("group_value"),
            F.col(value).cast("double").alias("_v"),
        )
        for value, group in combinations
    ]
    keys = ["column_name", "group_by", "group_value"]
    counts = df.select(F.inline(F.array(*entries))).where(
        F.col("group_value").isNotNull() & F.col("_v").isNotNull()
    ).groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_rows"))
    quart = counts.groupBy(*keys).agg(
        F.sum("_rows").alias("n"), F.percentile("_v", [0.25, 0.5, 0.75], F.col("_rows")).alias("_q")
    ).select(
        *keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - 1.5 * iqr
    high_fence = F.col("q3") + 1.5 * iqr
    joined = counts.join(quart, keys)
    whiskers = joined.groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("_v") >= low_fence, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= high_fence, F.col("_v"))).alias("upper_whisker"),
        F.sum(
            F.when((F.col("_v") < low_fence) | (F.col("_v") > high_fence), F.col("_rows")).otherwise(0)
        ).alias("outliers"),
    )
    return whiskers.select(
        *keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers",
    )


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t: the regularised incomplete beta ``I_x(dof/2, 1/2)``.

    Evaluated on the JVM with Apache Commons Math, which Spark ships.
    """
    x = dof / (dof + t * t)
    beta = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        (dof / 2.0).cast("double"),
        F.lit(0.5),
    )
    return beta.cast("double")


def pooled_ttest(df: DataFrame, value: str, group: str) -> DataFrame:
    """Student's pooled-variance two-sample test of group 0 against group 1, one pass."""
    v = F.col(value).cast("double")
    g0 = F.when(F.col(group) == 0, v)
    g1 = F.when(F.col(group) == 1, v)
    row = df.agg(
        F.count(g0).alias("n0"), F.count(g1).alias("n1"),
        F.avg(g0).alias("mean_no_promo"), F.avg(g1).alias("mean_promo"),
        F.median(g0).alias("median_no_promo"), F.median(g1).alias("median_promo"),
        F.var_samp(g0).alias("_v0"), F.var_samp(g1).alias("_v1"),
    )
    dof = F.col("n0") + F.col("n1") - 2
    sp2 = ((F.col("n0") - 1) * F.coalesce("_v0", F.lit(0.0)) + (F.col("n1") - 1) * F.coalesce("_v1", F.lit(0.0))) / dof
    ok = (dof >= 1) & (F.col("n0") > 0) & (F.col("n1") > 0)
    sp2 = F.when(ok, sp2)
    valid = ok & (sp2 > 0)
    t = F.when(valid, (F.col("mean_no_promo") - F.col("mean_promo")) / F.sqrt(sp2 * (1.0 / F.col("n0") + 1.0 / F.col("n1"))))
    out = row.select("*", t.alias("t"), dof.cast("bigint").alias("dof"))
    p = F.when(F.col("t").isNotNull(), student_t_two_sided_p(F.col("t"), F.col("dof").cast("double")))
    return out.select(
        "n0", "n1", "mean_no_promo", "mean_promo", "median_no_promo", "median_promo", "t", "dof",
        p.alias("p"),
    )


def correlation_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every pair (later column, earlier column), pairwise complete.

    Two passes over ``df``: the column means, then per task the centred
    pairwise sums over rows where both columns are present (counts, sums,
    sums of squares and cross products, and exact minima and maxima), computed
    as small matrices with NumPy.  Each task emits one row per pair with the
    sums of both columns, and Spark merges these by a ``groupBy`` on the pair,
    so the data never leaves its task.  ``r`` is null when fewer than two
    rows hold both values or either column is constant over them.
    """
    k = len(cols)
    x = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    means_row = x.agg(*[F.avg(f"c{i}").alias(f"m{i}") for i in range(k)]).first()
    means = [means_row[f"m{i}"] if means_row[f"m{i}"] is not None else 0.0 for i in range(k)]
    sums, extremes = ["n", "sab", "sa", "sb", "saa", "sbb"], ["mina", "minb", "maxa", "maxb"]

    def partial(batches):
        import numpy as np
        import pandas as pd

        acc = None
        for pdf in batches:
            v = pdf.to_numpy(dtype="float64", na_value=np.nan)
            present = ~np.isnan(v)
            d = np.where(present, v - np.asarray(means), 0.0)
            m = present.astype("float64")
            n = m.T @ m                        # n[a, b]: rows with both a and b
            sa = d.T @ m                       # sum of d_a over rows where b present
            saa = (d * d).T @ m
            sab = d.T @ d
            mina = np.full((k, k), np.inf)
            maxa = np.full((k, k), -np.inf)
            for b in range(k):
                both = present & present[:, [b]]
                if both.any():
                    mina[:, b] = np.where(both, v, np.inf).min(axis=0)
                    maxa[:, b] = np.where(both, v, -np.inf).max(axis=0)
            part = [n, sa, saa, sab, mina, maxa]
            if acc is None:
                acc = part
            else:
                acc = [acc[0] + n, acc[1] + sa, acc[2] + saa, acc[3] + sab,
                       np.minimum(acc[4], mina), np.maximum(acc[5], maxa)]
        if acc is None:
            return
        a, b = np.tril_indices(k, -1)
        n, sa, saa, sab, mina, maxa = acc
        yield pd.DataFrame({
            "a": a, "b": b, "n": n[a, b], "sab": sab[a, b],
            "sa": sa[a, b], "sb": sa[b, a], "saa": saa[a, b], "sbb": saa[b, a],
            "mina": mina[a, b], "minb": mina[b, a], "maxa": maxa[a, b], "maxb": maxa[b, a],
        })

    schema = "a int, b int, " + ", ".join(f"{s} double" for s in sums + extremes)
    pairs = x.mapInPandas(partial, schema).groupBy("a", "b").agg(
        *[F.sum(s).alias(s) for s in sums],
        *[(F.min if s.startswith("min") else F.max)(s).alias(s) for s in extremes],
    )
    n = F.col("n")
    sxy = F.col("sab") - F.col("sa") * F.col("sb") / n
    sxx = F.col("saa") - F.col("sa") * F.col("sa") / n
    syy = F.col("sbb") - F.col("sb") * F.col("sb") / n
    varies = (F.col("mina") < F.col("maxa")) & (F.col("minb") < F.col("maxb"))
    r = F.when((n >= 2) & varies, sxy / F.sqrt(sxx * syy))
    names = F.array(*[F.lit(c) for c in cols])
    return pairs.select(
        F.element_at(names, F.col("a") + 1).alias("col_a"),
        F.element_at(names, F.col("b") + 1).alias("col_b"),
        r.alias("r"),
    )


def ecdf(df: DataFrame, col: str) -> DataFrame:
    """Customers per distinct value and the cumulative share up to it.

    The running sum goes over the value counts, never over customer rows, and
    is spread over many tasks.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("customers"))
    return running_totals(counts, [], col, "customers").select(
        col, "customers", (F.col("upto") / F.col("whole")).alias("cumulative_share"))
