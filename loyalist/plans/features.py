"""The customer feature job: cleaning, value scoring, loyalty and segmentation.

The job has two levels of fitted statistics.  Round one (min/max of four
measures, the median and quartiles of purchase history) is taken over the
cleaned snapshot; round two (quartiles of the value score, quantiles of the
loyalty flag) over the scored rows.  Each round is one global aggregation that
Spark computes with partial aggregation on every task and returns as a single
row; the fitted numbers then enter the plan as literals, so scoring every
customer is a narrow projection with no further shuffle or join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalist import schema as S
from loyalist.functions.labels import (
    classify,
    lookup,
    merge_synonyms,
    standardize_label,
    yes_no_flag,
)
from loyalist.functions.numeric import (
    bin_by_edges,
    bin_right_closed,
    check_distinct_edges,
    minmax_scale,
    nan_to_null,
    rint_round,
)

# Weights of the lifetime value proxy, added in this order.
LTV_WEIGHTS = {"prev_norm": 0.40, "freq_norm": 0.35, "spend_norm": 0.25}
# Weights of the brand commitment score.
COMMITMENT_WEIGHTS = {"subscription": 0.3, "organic": 0.4, "urgency": 0.3}
# Minimum purchases a year for behavioural loyalty.
LOYAL_MIN_FREQ = 12

QUARTILES = [0.25, 0.5, 0.75]


# ---------------------------------------------------------------- cleaning


def impute_group_median(df: DataFrame, col: str, by: str | list[str]) -> DataFrame:
    """Fill a missing value with the median of its group's non-null values.

    A null group key, or a group with no values, leaves the value missing.
    Only the rows that miss a value are joined to the medians, so a table that
    is nearly complete is never shuffled by its groups.
    """
    by = [by] if isinstance(by, str) else by
    grouped = reduce(and_, [F.col(c).isNotNull() for c in by])
    medians = df.where(grouped).groupBy(*by).agg(F.median(col).alias("_group_median"))
    fillable = F.col(col).isNull() & grouped
    filled = df.where(fillable).join(medians, by, "left").withColumn(col, F.col("_group_median"))
    return df.where(~fillable).unionByName(filled.select(*df.columns))


def clean_snapshot(snapshot: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Impute ratings, standardise labels, merge cadence synonyms, encode flags.

    The rating median is taken per raw (uncleaned) category, before labels are
    standardised, so differently typed categories keep separate medians.  It is
    taken anew for each value of the columns ``within``, which are kept.
    """
    base = snapshot.select(*within, *S.SNAPSHOT_COLUMNS).withColumn(
        "review_rating", nan_to_null("review_rating")
    )
    return clean_labels(impute_group_median(base, "review_rating", [*within, "category"]))


def clean_labels(imputed: DataFrame) -> DataFrame:
    """Standardise labels, merge cadence synonyms and encode the yes/no fields as flags."""
    cleaned = imputed.withColumns({c: standardize_label(c) for c in S.LABEL_COLUMNS})
    cleaned = cleaned.withColumn(
        "purchase_frequency", merge_synonyms("purchase_frequency", S.FREQUENCY_SYNONYMS)
    )
    return cleaned.withColumns(
        {
            "discount_flag": yes_no_flag("discount_applied"),
            "promo_flag": yes_no_flag("promo_code_used"),
            "subscription_flag": yes_no_flag("subscription_status"),
        }
    )


# ---------------------------------------------------------------- scalar features


def frequency_score(c: str | Column = "purchase_frequency") -> Column:
    """Purchases a year for the cleaned cadence; unknown labels give null."""
    return lookup(c, S.FREQUENCY_SCORES, "int")


def age_band(c: str | Column = "age") -> Column:
    """Right-closed age band; ages outside 18..70 and null give null."""
    return bin_right_closed(c, S.AGE_EDGES, S.AGE_LABELS)


def urgency_score(c: str | Column = "shipping_type") -> Column:
    """Delivery urgency of the cleaned shipping type; unknown labels give null."""
    return lookup(c, S.URGENCY_SCORES, "int")


def satisfaction_flag(rating: str | Column = "review_rating") -> Column:
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.when(r >= 4.0, 1).when(r >= 3.0, 0).otherwise(-1).cast("int")


def satisfaction_label(rating: str | Column = "review_rating") -> Column:
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.when(r >= 4.0, "Satisfied").when(r >= 3.0, "Neutral").otherwise("Dissatisfied")


def behavior_profile(sub: str = "subscription_flag", promo: str = "promo_flag") -> Column:
    rules = [
        ((F.col(sub) == s) & (F.col(promo) == p), label)
        for (s, p), label in S.PROFILE_LABELS.items()
    ]
    return classify(rules, "Unclassified")


def commitment_score(weights: dict = COMMITMENT_WEIGHTS) -> Column:
    """``sub * 0.3 + (1 - promo) * 0.4 + urgency / 4 * 0.3``; not clamped."""
    return (
        F.col("subscription_flag") * F.lit(weights["subscription"])
        + (F.lit(1) - F.col("promo_flag")) * F.lit(weights["organic"])
        + F.col("urgency_score") / F.lit(4.0) * F.lit(weights["urgency"])
    )


def ltv_score(weights: dict = LTV_WEIGHTS) -> Column:
    """Weighted sum of the norms, rounded half to even to 4 decimals."""
    total = None
    for name, w in weights.items():
        term = F.lit(w) * F.col(name)
        total = term if total is None else total + term
    return rint_round(total, 4)


def segment_from_score(score: str | Column, q50, q75, promo: str = "promo_flag") -> Column:
    """Five-way marketing segment from a score's q50/q75 and promo use."""
    s = F.col(score) if isinstance(score, str) else score
    if q50 is None or q75 is None:
        return F.lit(S.SEGMENT_LABELS[4])
    top = s >= F.lit(q75)
    mid = (s >= F.lit(q50)) & (s < F.lit(q75))
    return classify(
        [
            (top & (F.col(promo) == 0), S.SEGMENT_LABELS[0]),
            (top & (F.col(promo) == 1), S.SEGMENT_LABELS[1]),
            (mid & (F.col(promo) == 0), S.SEGMENT_LABELS[2]),
            (mid & (F.col(promo) == 1), S.SEGMENT_LABELS[3]),
        ],
        S.SEGMENT_LABELS[4],
    )


# ---------------------------------------------------------------- fitted statistics


@dataclass(frozen=True)
class ValueFit:
    """Round-one statistics over the cleaned snapshot, as numbers or as columns that hold them."""

    ranges: dict  # column -> (min, max) over non-null values
    history_median: float | None
    history_quartiles: list | None


@dataclass(frozen=True)
class SegmentFit:
    """Round-two statistics over the scored rows, as numbers or as columns that hold them."""

    ltv_quartiles: list | None
    loyalty_q50: float | None
    loyalty_q75: float | None


SCALED = {
    "prev_norm": "previous_purchases",
    "spend_norm": "purchase_amount",
    "rating_norm": "review_rating",
    "freq_norm": "freq_score",
}


def value_statistics() -> list[Column]:
    """Aggregates of the cleaned snapshot: ranges, history median and quartiles."""
    sources = {src: frequency_score() if src == "freq_score" else F.col(src) for src in SCALED.values()}
    aggs = []
    for src, value in sources.items():
        known = F.nanvl(value.cast("double"), F.lit(None).cast("double"))
        aggs += [F.min(known).alias(f"min_{src}"), F.max(known).alias(f"max_{src}")]
    return aggs + [
        F.median("previous_purchases").alias("history_median"),
        F.percentile("previous_purchases", QUARTILES).alias("history_quartiles"),
    ]


def segment_statistics() -> list[Column]:
    """Aggregates of the scored rows: value-score quartiles and the loyalty flag's q50/q75."""
    return [
        F.percentile("ltv_score", QUARTILES).alias("ltv_q"),
        F.percentile("is_loyal_behavioral", [0.5, 0.75]).alias("loyal_q"),
    ]


def fit_values(cleaned: DataFrame) -> ValueFit:
    """One aggregation over all customers: ranges, history median and quartiles."""
    row = cleaned.agg(*value_statistics()).first()
    ranges = {src: (row[f"min_{src}"], row[f"max_{src}"]) for src in SCALED.values()}
    return ValueFit(ranges, row["history_median"], row["history_quartiles"])


def quartile_labels(c: str | Column, edges: list | None, labels: list[str], what: str) -> Column:
    """Quartile of a value; repeated edges fail, or give null where the edges are columns."""
    if edges is None:
        return F.lit(None).cast("string")
    if isinstance(edges[0], Column):
        return F.when((edges[0] < edges[1]) & (edges[1] < edges[2]), bin_by_edges(c, edges, labels))
    check_distinct_edges(edges, what)
    return bin_by_edges(c, edges, labels)


def score_customers(cleaned: DataFrame, fit: ValueFit) -> DataFrame:
    """Add every feature that needs only round-one statistics."""
    m = fit.history_median
    prev = F.col("previous_purchases")
    longer = (prev > F.lit(m)) if m is not None else F.lit(False)
    scored = cleaned.withColumns(
        {"freq_score": frequency_score(), "age_band": age_band()}
    )
    scored = scored.withColumns(
        {norm: minmax_scale(src, *fit.ranges[src]) for norm, src in SCALED.items()}
    )
    scored = scored.withColumn("ltv_score", ltv_score())
    scored = scored.withColumns(
        {
            "satisfaction_flag": satisfaction_flag(),
            "satisfaction_label": satisfaction_label(),
            "behavior_profile": behavior_profile(),
            "urgency_score": urgency_score(),
            "is_loyal_behavioral": F.when(
                longer & (F.col("freq_score") >= LOYAL_MIN_FREQ), 1
            ).otherwise(0).cast("int"),
            "is_loyal_commercial": F.when(
                longer & (F.col("discount_flag") == 0), 1
            ).otherwise(0).cast("int"),
        }
    )
    scored = scored.withColumn("commitment_score", commitment_score())
    tenure = quartile_labels(prev, fit.history_quartiles, S.TENURE_LABELS, "previous_purchases")
    return scored.withColumn("tenure_quartile", tenure)


def fit_segments(scored: DataFrame) -> SegmentFit:
    """One aggregation: value-score quartiles and the loyalty flag's q50/q75."""
    row = scored.agg(*segment_statistics()).first()
    lq = row["loyal_q"]
    return SegmentFit(
        row["ltv_q"], lq[0] if lq else None, lq[1] if lq else None
    )


def assign_tiers(scored: DataFrame, fit: SegmentFit, within: tuple[str, ...] = ()) -> DataFrame:
    """Add the value tier and the marketing segment; the columns ``within`` are kept."""
    tier = quartile_labels("ltv_score", fit.ltv_quartiles, S.TIER_LABELS, "ltv_score")
    out = scored.withColumns(
        {
            "ltv_tier": tier,
            "segment": segment_from_score(
                "is_loyal_behavioral", fit.loyalty_q50, fit.loyalty_q75
            ),
        }
    )
    return out.select(*within, *S.FEATURE_COLUMNS)


def build_features(cleaned: DataFrame) -> DataFrame:
    """The feature table from cleaned snapshot rows (fits run as two small jobs)."""
    scored = score_customers(cleaned, fit_values(cleaned))
    return assign_tiers(scored, fit_segments(scored))


def build_features_within(cleaned: DataFrame, key: str, also: tuple[str, ...] = ()) -> DataFrame:
    """The feature table of each value of ``key``, every statistic fitted over its rows alone; columns in ``also`` are kept.

    ``key`` has few values (months, say): the fits are one row for each and are
    sent to all tasks.  Where quartile edges coincide, their label is null.
    """
    values = cleaned.groupBy(key).agg(*value_statistics())
    value_fit = ValueFit(
        {src: (F.col(f"min_{src}"), F.col(f"max_{src}")) for src in SCALED.values()},
        F.col("history_median"), [F.col("history_quartiles")[k] for k in range(3)])
    scored = score_customers(cleaned.join(F.broadcast(values), key), value_fit)
    segments = scored.groupBy(key).agg(*segment_statistics())
    segment_fit = SegmentFit([F.col("ltv_q")[k] for k in range(3)], F.col("loyal_q")[0], F.col("loyal_q")[1])
    return assign_tiers(scored.join(F.broadcast(segments), key), segment_fit, (key, *also))


def ltv_segments(f: DataFrame) -> DataFrame:
    """Five-way segmentation driven by the continuous value score."""
    row = f.agg(F.percentile("ltv_score", [0.5, 0.75]).alias("q")).first()
    q = row["q"]
    seg = segment_from_score("ltv_score", *(q if q else (None, None)))
    return f.select("customer_id", seg.alias("segment"))


# ---------------------------------------------------------------- reference SQL

# Order of deliveries of one customer, latest first: loaded_at, then source_file,
# then the remaining values (null lowest, NaN highest), as the Spark job breaks ties.
SNAPSHOT_TIE_ORDER = ", ".join(
    ["loaded_at DESC", "source_file DESC"]
    + [f"{c} DESC NULLS LAST" for c in [*S.ATTRIBUTES, "remarks"]]
)


def feature_ctes(snapshot_cte: str | None = None) -> str:
    """The feature pipeline as DuckDB CTEs ending in ``f``.

    ``snapshot_cte`` replaces the default definition of ``snapshot`` (the
    latest delivery per customer of ``shopper_rows``) with other CTEs that end
    in a ``snapshot`` of the same columns.
    """
    from loyalist.plans.sql_text import case_map, standardized

    attrs = ", ".join(S.ATTRIBUTES)
    std_cols = ", ".join(
        f"{standardized(c)} AS {c}" if c in S.LABEL_COLUMNS else c
        for c in S.SNAPSHOT_COLUMNS
    )
    freq = case_map("purchase_frequency", S.FREQUENCY_SCORES, "INTEGER")
    urgency = case_map("shipping_type", S.URGENCY_SCORES, "INTEGER")
    age_cases = " ".join(
        f"WHEN age > {lo} AND age <= {hi} THEN '{label}'"
        for lo, hi, label in zip(S.AGE_EDGES[:-1], S.AGE_EDGES[1:], S.AGE_LABELS)
    )
    profile_cases = " ".join(
        f"WHEN subscription_flag = {s} AND promo_flag = {p} THEN '{label}'"
        for (s, p), label in S.PROFILE_LABELS.items()
    )

    def norm(src: str, tag: str) -> str:
        return f"CAST({src} AS DOUBLE) * s_{tag} - CAST(lo_{tag} AS DOUBLE) * s_{tag}"

    def scale(tag: str) -> str:
        return (
            f"CASE WHEN hi_{tag} = lo_{tag} THEN 1.0::DOUBLE "
            f"ELSE 1.0::DOUBLE / (CAST(hi_{tag} AS DOUBLE) - CAST(lo_{tag} AS DOUBLE)) END AS s_{tag}"
        )
    seg = S.SEGMENT_LABELS
    default_snapshot = f"""
snapshot AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY {SNAPSHOT_TIE_ORDER}) AS _rn
    FROM shopper_rows) WHERE _rn = 1
)"""
    return f"""{snapshot_cte or default_snapshot},
base AS (
  SELECT * REPLACE (CASE WHEN isnan(review_rating) THEN NULL ELSE review_rating END AS review_rating)
  FROM (SELECT customer_id, {attrs} FROM snapshot)
),
category_medians AS (
  SELECT category, median(review_rating) AS m FROM base WHERE category IS NOT NULL GROUP BY category
),
imputed AS (
  SELECT b.* REPLACE (coalesce(b.review_rating, cm.m) AS review_rating)
  FROM base b LEFT JOIN category_medians cm ON b.category = cm.category
),
standardized AS (SELECT {std_cols} FROM imputed),
cleaned AS (
  SELECT * REPLACE (CASE purchase_frequency WHEN 'Bi-Weekly' THEN 'Fortnightly'
                    WHEN 'Every 3 Months' THEN 'Quarterly' ELSE purchase_frequency END AS purchase_frequency),
    CAST(CASE WHEN discount_applied = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS discount_flag,
    CAST(CASE WHEN promo_code_used = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS promo_flag,
    CAST(CASE WHEN subscription_status = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS subscription_flag
  FROM standardized
),
banded AS (
  SELECT *, {freq} AS freq_score, CASE {age_cases} END AS age_band FROM cleaned
),
value_fit AS (
  SELECT min(previous_purchases) AS lo_p, max(previous_purchases) AS hi_p,
         min(purchase_amount) AS lo_s, max(purchase_amount) AS hi_s,
         min(review_rating) AS lo_r, max(review_rating) AS hi_r,
         min(freq_score) AS lo_f, max(freq_score) AS hi_f,
         median(previous_purchases) AS med_p,
         quantile_cont(previous_purchases, [0.25, 0.5, 0.75]) AS q_p
  FROM banded
),
value_scales AS (SELECT *, {scale('p')}, {scale('s')}, {scale('r')}, {scale('f')} FROM value_fit),
normed AS (
  SELECT b.*,
    {norm('previous_purchases', 'p')} AS prev_norm,
    {norm('purchase_amount', 's')} AS spend_norm,
    {norm('review_rating', 'r')} AS rating_norm,
    {norm('freq_score', 'f')} AS freq_norm,
    v.med_p, v.q_p
  FROM banded b CROSS JOIN value_scales v
),
scored AS (
  SELECT *,
    round_even((0.40::DOUBLE * prev_norm + 0.35::DOUBLE * freq_norm + 0.25::DOUBLE * spend_norm)
               * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS ltv_score,
    CAST(CASE WHEN review_rating >= 4.0 THEN 1 WHEN review_rating >= 3.0 THEN 0 ELSE -1 END AS INTEGER)
      AS satisfaction_flag,
    CASE WHEN review_rating >= 4.0 THEN 'Satisfied' WHEN review_rating >= 3.0 THEN 'Neutral'
         ELSE 'Dissatisfied' END AS satisfaction_label,
    CASE {profile_cases} ELSE 'Unclassified' END AS behavior_profile,
    {urgency} AS urgency_score,
    CAST(CASE WHEN previous_purchases > med_p AND freq_score >= 12 THEN 1 ELSE 0 END AS INTEGER)
      AS is_loyal_behavioral,
    CAST(CASE WHEN previous_purchases > med_p AND discount_flag = 0 THEN 1 ELSE 0 END AS INTEGER)
      AS is_loyal_commercial,
    CASE WHEN previous_purchases <= q_p[1] THEN 'Q1 (Newest)' WHEN previous_purchases <= q_p[2] THEN 'Q2'
         WHEN previous_purchases <= q_p[3] THEN 'Q3' WHEN previous_purchases IS NOT NULL THEN 'Q4 (Oldest)'
    END AS tenure_quartile
  FROM normed
),
committed AS (
  SELECT *, CAST(subscription_flag AS DOUBLE) * 0.3::DOUBLE + CAST(1 - promo_flag AS DOUBLE) * 0.4::DOUBLE
            + CAST(urgency_score AS DOUBLE) / 4.0::DOUBLE * 0.3::DOUBLE AS commitment_score
  FROM scored
),
segment_fit AS (
  SELECT quantile_cont(ltv_score, [0.25, 0.5, 0.75]) AS q_l,
         quantile_cont(is_loyal_behavioral, [0.5, 0.75]) AS q_b
  FROM committed
),
f AS (
  SELECT {", ".join(S.FEATURE_COLUMNS).replace("ltv_tier", "CASE WHEN ltv_score <= q_l[1] THEN 'Risk' WHEN ltv_score <= q_l[2] THEN 'Low' WHEN ltv_score <= q_l[3] THEN 'Normal' WHEN ltv_score IS NOT NULL THEN 'High' END AS ltv_tier").replace("segment,", f"CASE WHEN is_loyal_behavioral >= q_b[2] AND promo_flag = 0 THEN '{seg[0]}' WHEN is_loyal_behavioral >= q_b[2] AND promo_flag = 1 THEN '{seg[1]}' WHEN is_loyal_behavioral >= q_b[1] AND is_loyal_behavioral < q_b[2] AND promo_flag = 0 THEN '{seg[2]}' WHEN is_loyal_behavioral >= q_b[1] AND is_loyal_behavioral < q_b[2] AND promo_flag = 1 THEN '{seg[3]}' ELSE '{seg[4]}' END AS segment,")}
  FROM committed CROSS JOIN segment_fit
)"""


# The feature pipeline over ``shopper_rows`` as a chain of DuckDB CTEs ending in ``f``.
CUSTOMER_FEATURES_CTES = feature_ctes()


def _feature_view_statements() -> dict[str, str]:
    seg = S.SEGMENT_LABELS
    views = {
        "frequency_age_features": ["freq_score", "age_band"],
        "ltv_scores": ["prev_norm", "spend_norm", "rating_norm", "freq_norm", "ltv_score", "ltv_tier"],
        "satisfaction_labels": ["satisfaction_flag", "satisfaction_label"],
        "behavior_profiles": ["behavior_profile", "urgency_score", "commitment_score"],
        "loyalty_flags": ["is_loyal_behavioral", "is_loyal_commercial"],
        "loyalty_segments": ["segment"],
        "tenure_quartiles": ["tenure_quartile"],
    }
    out = {name: f"SELECT customer_id, {', '.join(cols)} FROM f" for name, cols in views.items()}
    out["build_customer_features"] = "SELECT * FROM f"
    out["clean_snapshot"] = (
        f"SELECT {', '.join(S.SNAPSHOT_COLUMNS)}, discount_flag, promo_flag, subscription_flag FROM f"
    )
    out["current_snapshot"] = "SELECT * FROM snapshot"
    out["ltv_segments"] = f"""
WITH q AS (SELECT quantile_cont(ltv_score, [0.5, 0.75]) AS q FROM f)
SELECT customer_id,
  CASE WHEN ltv_score >= q[2] AND promo_flag = 0 THEN '{seg[0]}'
       WHEN ltv_score >= q[2] AND promo_flag = 1 THEN '{seg[1]}'
       WHEN ltv_score >= q[1] AND ltv_score < q[2] AND promo_flag = 0 THEN '{seg[2]}'
       WHEN ltv_score >= q[1] AND ltv_score < q[2] AND promo_flag = 1 THEN '{seg[3]}'
       ELSE '{seg[4]}' END AS segment
FROM f CROSS JOIN q"""
    return out


# Reference statements for the feature columns, over the CTE ``f`` (and ``snapshot``).
FEATURE_VIEWS_SQL = _feature_view_statements()
