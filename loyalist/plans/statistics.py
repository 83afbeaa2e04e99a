"""Statistical summaries of the feature table behind the distribution charts and tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalist.functions.numeric import nan_to_null
from loyalist.operators import stats
from loyalist.operators.profile import numeric_columns

VALUE_COLUMNS = ["purchase_amount", "previous_purchases", "review_rating", "ltv_score", "commitment_score"]
VALUE_PROBS = [0.25, 0.33, 0.5, 0.67, 0.75]
CORE_MEASURES = [
    "age", "purchase_amount", "review_rating", "previous_purchases", "freq_score", "promo_flag",
    "subscription_flag",
]
# Series and bin counts of the distribution histograms.
HISTOGRAM_BINS = {
    "review_rating": 10,
    "purchase_amount": 30,
    "previous_purchases": 25,
    "ltv_score": 30,
    "commitment_score": 15,
}
RAW_RATING_BINS = 10
# Rank error allowed to the approximate quantiles, as a share of n.
APPROX_RANK_ERROR = 0.01


def value_quantiles(f: DataFrame) -> DataFrame:
    return stats.quantiles(f, VALUE_COLUMNS, VALUE_PROBS)


def approx_value_quantiles(f: DataFrame, rank_error: float = APPROX_RANK_ERROR) -> DataFrame:
    """The value quantiles from bounded-memory sketches: rank error below ``rank_error * n``."""
    accuracy = int(round(10.0 / rank_error))
    return stats.quantiles(f, VALUE_COLUMNS, VALUE_PROBS, approx_accuracy=accuracy)


def spend_distribution_shape(f: DataFrame) -> DataFrame:
    return stats.distribution_shape(f, "purchase_amount")


def value_histograms(f: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Equal-width histograms of the raw and imputed rating, spend, history, value and commitment."""
    raw = snapshot.select(nan_to_null("review_rating").alias("review_rating"))
    raw_part = stats.histograms(raw, {"review_rating_raw": ("review_rating", RAW_RATING_BINS)})
    feature_part = stats.histograms(f, {c: (c, k) for c, k in HISTOGRAM_BINS.items()})
    return raw_part.unionByName(feature_part)


# Density curves: (series, value column, group column or None).
KDE_SERIES = [
    ("purchase_amount", "purchase_amount", None),
    ("purchase_amount", "purchase_amount", "promo_flag"),
    ("review_rating", "review_rating", None),
    ("ltv_score", "ltv_score", None),
]


def kde_density(f: DataFrame, points: int = 1000) -> DataFrame:
    """Density curves of spend (overall and by promo use), rating and value score.

    All curves come from one expansion of the feature rows into
    ``(series, group, value)`` entries, so the table is read once per pass.
    """
    entries = [
        F.struct(
            F.lit(name).alias("series"),
            (F.col(group).cast("string") if group else F.lit("all")).alias("group"),
            F.col(value).cast("double").alias("value"),
        )
        for name, value, group in KDE_SERIES
    ]
    keyed = f.select(F.inline(F.array(*entries))).where(F.col("group").isNotNull())
    return stats.gaussian_kde(keyed, "value", ["series", "group"], points)


BOX_COMBINATIONS = [
    ("purchase_amount", None),
    ("purchase_amount", "promo_flag"),
    ("purchase_amount", "ltv_tier"),
    ("purchase_amount", "subscription_status"),
    ("previous_purchases", "subscription_status"),
    ("review_rating", "subscription_status"),
]


def box_stats(f: DataFrame) -> DataFrame:
    return stats.box_stats(f, BOX_COMBINATIONS)


def history_violin_by_promo(f: DataFrame, points: int = 100) -> DataFrame:
    """Range, median and a 100-point density of purchase history per promo group."""
    base = f.where(F.col("promo_flag").isNotNull() & F.col("previous_purchases").isNotNull())
    curve = stats.gaussian_kde(base, "previous_purchases", ["promo_flag"], points, pad="two_h")
    summary = base.groupBy("promo_flag").agg(
        F.min("previous_purchases").cast("double").alias("min"),
        F.median("previous_purchases").alias("median"),
        F.max("previous_purchases").cast("double").alias("max"),
    )
    return curve.join(summary, "promo_flag").select(
        F.col("promo_flag").cast("int"), "point", "x", "density", "min", "median", "max"
    )


def promo_spend_ttest(f: DataFrame) -> DataFrame:
    return stats.pooled_ttest(f, "purchase_amount", "promo_flag")


def core_correlations(f: DataFrame) -> DataFrame:
    return stats.correlation_pairs(f, CORE_MEASURES)


def feature_correlations(f: DataFrame) -> DataFrame:
    return stats.correlation_pairs(f, numeric_columns(f))


def history_ecdf(f: DataFrame) -> DataFrame:
    return stats.ecdf(f, "previous_purchases")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the feature CTE chain (``f`` and ``snapshot``).

def _statements() -> dict[str, str]:
    from loyalist import schema as S

    numeric = [c for c in S.FEATURE_COLUMNS if c in _NUMERIC_FEATURES]
    quant = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {p}::DOUBLE AS p, quantile_cont({c}::DOUBLE, {p}) AS value FROM f"
        for c in VALUE_COLUMNS for p in VALUE_PROBS
    )

    def hist(series: str, col: str, k: int, source: str) -> str:
        return f"""
SELECT '{series}' AS series, CAST(b.i AS INTEGER) AS bin, lo + (b.i - 1) * w AS lower, lo + b.i * w AS upper,
  CAST(count(v) AS BIGINT) AS customers, count(v) / (n * w) AS density
FROM (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             (CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END - CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END) / {k} AS w,
             n
      FROM (SELECT min({col})::DOUBLE AS mn, max({col})::DOUBLE AS mx, count({col}) AS n FROM {source}))
CROSS JOIN range(1, {k + 1}) b(i)
LEFT JOIN (SELECT {col}::DOUBLE AS v FROM {source} WHERE {col} IS NOT NULL) d
  ON (b.i = 1 OR d.v >= lo + (b.i - 1) * w) AND (b.i = {k} OR d.v < lo + b.i * w)
WHERE n > 0
GROUP BY b.i, lo, w, n"""

    raw_rating = "(SELECT CASE WHEN isnan(review_rating) THEN NULL ELSE review_rating END AS review_rating FROM snapshot)"
    histograms = " UNION ALL ".join(
        [hist("review_rating_raw", "review_rating", RAW_RATING_BINS, raw_rating)]
        + [hist(c, c, k, "f") for c, k in HISTOGRAM_BINS.items()]
    )

    def kde(series: str, group_expr: str, value: str, where: str, points: int, pad: str) -> str:
        start = "lo - (hi - lo) / 2" if pad == "half_range" else "lo - 2 * h"
        stop = "hi + (hi - lo) / 2" if pad == "half_range" else "hi + 2 * h"
        return f"""
SELECT '{series}' AS series, g AS "group", CAST(j AS INTEGER) AS point, x,
  sum(exp(-(((x - v) / h) ^ 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM (
  SELECT g, n, h, j, {start} + (j - 1) * ({stop} - ({start})) / {points - 1} AS x
  FROM (SELECT g, count(*) AS n, min(v) AS lo, max(v) AS hi,
               stddev_samp(v) * pow(count(*), -0.2) AS h, stddev_samp(v) AS s
        FROM (SELECT {group_expr} AS g, {value}::DOUBLE AS v FROM f WHERE {value} IS NOT NULL {where})
        GROUP BY g)
  CROSS JOIN range(1, {points + 1}) t(j)
  WHERE n >= 2 AND s > 0) grid
JOIN (SELECT {group_expr} AS g, {value}::DOUBLE AS v FROM f WHERE {value} IS NOT NULL {where}) d USING (g)
GROUP BY g, j, x, n, h"""

    kdes = " UNION ALL ".join([
        kde("purchase_amount", "'all'", "purchase_amount", "", 1000, "half_range"),
        kde("purchase_amount", "CAST(promo_flag AS VARCHAR)", "purchase_amount", "AND promo_flag IS NOT NULL", 1000, "half_range"),
        kde("review_rating", "'all'", "review_rating", "", 1000, "half_range"),
        kde("ltv_score", "'all'", "ltv_score", "", 1000, "half_range"),
    ])
    violin = kde("previous_purchases", "promo_flag", "previous_purchases", "AND promo_flag IS NOT NULL", 100, "two_h")
    violin = f"""
WITH curve AS ({violin}),
summary AS (SELECT promo_flag AS g, min(previous_purchases)::DOUBLE AS min, median(previous_purchases) AS median,
                   max(previous_purchases)::DOUBLE AS max
            FROM f WHERE promo_flag IS NOT NULL AND previous_purchases IS NOT NULL GROUP BY promo_flag)
SELECT CAST("group" AS INTEGER) AS promo_flag, point, x, density, min, median, max
FROM curve JOIN summary ON curve."group" = summary.g"""

    def box(value: str, group: str | None) -> str:
        key = f"CAST({group} AS VARCHAR)" if group else "'all'"
        return f"""
SELECT '{value}' AS column_name, '{group or 'all'}' AS group_by, g AS group_value, n, q1, median, q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT {key} AS g, {value}::DOUBLE AS v FROM f WHERE {value} IS NOT NULL AND {key} IS NOT NULL) d
JOIN (SELECT {key} AS g, count(*) AS n, quantile_cont({value}::DOUBLE, 0.25) AS q1,
             quantile_cont({value}::DOUBLE, 0.5) AS median, quantile_cont({value}::DOUBLE, 0.75) AS q3
      FROM f WHERE {value} IS NOT NULL AND {key} IS NOT NULL GROUP BY 1) q USING (g)
GROUP BY ALL"""

    boxes = " UNION ALL ".join(box(v, g) for v, g in BOX_COMBINATIONS)

    def corr(cols: list[str]) -> str:
        return " UNION ALL ".join(
            f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
            f"CASE WHEN regr_sxx({a}::DOUBLE, {b}::DOUBLE) * regr_syy({a}::DOUBLE, {b}::DOUBLE) > 0 "
            f"THEN regr_sxy({a}::DOUBLE, {b}::DOUBLE) / sqrt(regr_sxx({a}::DOUBLE, {b}::DOUBLE) * regr_syy({a}::DOUBLE, {b}::DOUBLE)) END AS r FROM f"
            for i, a in enumerate(cols) for b in cols[:i]
        )

    return {
        "value_quantiles": quant,
        "spend_distribution_shape": """
SELECT count(purchase_amount) AS n, avg(purchase_amount) AS mean, median(purchase_amount) AS median,
  CASE WHEN count(purchase_amount) >= 3 AND var_pop(purchase_amount) > 0 THEN skewness(purchase_amount) END AS skewness,
  CASE WHEN count(purchase_amount) >= 4 AND var_pop(purchase_amount) > 0 THEN kurtosis(purchase_amount) END AS kurtosis,
  quantile_cont(purchase_amount, 0.25) AS q25, quantile_cont(purchase_amount, 0.75) AS q75,
  quantile_cont(purchase_amount, 0.75) - quantile_cont(purchase_amount, 0.25) AS iqr
FROM f""",
        "value_histograms": histograms,
        "kde_density": kdes,
        "history_violin_by_promo": violin,
        "box_stats": boxes,
        "core_correlations": corr(CORE_MEASURES),
        "feature_correlations": corr(numeric),
        "history_ecdf": """
SELECT previous_purchases, count(*) AS customers,
  sum(count(*)) OVER (ORDER BY previous_purchases) / sum(count(*)) OVER () AS cumulative_share
FROM f WHERE previous_purchases IS NOT NULL GROUP BY previous_purchases""",
    }


_NUMERIC_FEATURES = {
    "age", "purchase_amount", "review_rating", "previous_purchases", "discount_flag",
    "promo_flag", "subscription_flag", "freq_score", "prev_norm", "spend_norm", "rating_norm",
    "freq_norm", "ltv_score", "satisfaction_flag", "urgency_score", "is_loyal_behavioral",
    "is_loyal_commercial", "commitment_score",
}

STATISTICS_SQL = _statements()
