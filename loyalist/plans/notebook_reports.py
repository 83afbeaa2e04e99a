"""Exploratory analyses over the feature table, measured with promo code use.

Where a report lists a fixed set of labels (bands, cadences, shipping types,
tiers, quartiles), the whole report is one aggregation: each label becomes a
conditional aggregate, and the single result row is unpivoted into one row per
label.  Empty labels therefore appear without a join.  Per-location reports
aggregate once, and the across-location benchmarks are windows over that
small aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalist import schema as S
from loyalist.functions.numeric import exact_mean, exact_ratio, round_half_even
from loyalist.operators.transforms import complete_labels, rank_top, unpivot_fixed

RATING_BANDS = [
    (2.4, 3.0, "Dissatisfied (2.5–3.0)"),
    (3.0, 4.0, "Neutral (3.1–4.0)"),
    (4.0, 5.0, "Satisfied (4.1–5.0)"),
]


def _n() -> Column:
    return F.count(F.lit(1))


def _pct(num: Column, den: Column) -> Column:
    return F.try_divide(F.lit(100.0) * num, den)


def _mean_even(c: str | Column, digits: int) -> Column:
    return round_half_even(exact_mean(c), digits)


def rating_bands(f: DataFrame) -> DataFrame:
    """Customers in three right-closed rating bands and their share of all customers."""
    r = F.col("review_rating")
    counts = {label: F.count_if((r > lo) & (r <= hi)) for lo, hi, label in RATING_BANDS}
    agg = f.agg(_n().alias("_total"), *[c.alias(f"_b{i}") for i, c in enumerate(counts.values())])
    rows = unpivot_fixed(
        [{"band": label, "customers": F.col(f"_b{i}")} for i, label in enumerate(counts)]
    )
    return agg.select(rows, "_total").select(
        "band", "customers", _pct(F.col("customers"), F.col("_total")).alias("pct")
    )


def promo_by_subscription(f: DataFrame) -> DataFrame:
    """Promo code usage overall ('All') and per subscription status."""
    out = f.rollup("subscription_status").agg(
        _n().alias("customers"),
        F.count_if(F.col("promo_flag") == 1).alias("promo_users"),
        F.grouping("subscription_status").alias("_all"),
    )
    out = out.where((F.col("_all") == 1) | F.col("subscription_status").isNotNull())
    return out.select(
        F.when(F.col("_all") == 1, F.lit("All")).otherwise(F.col("subscription_status")).alias(
            "subscription_status"
        ),
        "customers",
        "promo_users",
        round_half_even(exact_ratio("promo_users", "customers", 100), 1).alias("promo_rate_pct"),
    )


def frequency_distribution(f: DataFrame) -> DataFrame:
    """Customers per merged cadence in annual-to-weekly order; null when unseen."""
    pf = F.col("purchase_frequency")
    agg = f.agg(
        _n().alias("_total"),
        *[F.count_if(pf == label).alias(f"_c{i}") for i, label in enumerate(S.FREQUENCY_ORDER)],
    )
    rows = unpivot_fixed(
        [
            {"sort_order": i + 1, "purchase_frequency": label, "_c": F.col(f"_c{i}")}
            for i, label in enumerate(S.FREQUENCY_ORDER)
        ]
    )
    out = agg.select(rows, "_total")
    seen = F.col("_c") > 0
    return out.select(
        F.col("sort_order").cast("int"),
        "purchase_frequency",
        F.when(seen, F.col("_c")).alias("customers"),
        F.when(seen, _pct(F.col("_c"), F.col("_total"))).alias("pct"),
    )


def high_frequency_share(f: DataFrame, min_score: int = 5) -> DataFrame:
    """Customers buying at least ``min_score`` times a year, and their share."""
    return f.agg(
        _n().alias("customers"), F.count_if(F.col("freq_score") >= min_score).alias("high_frequency")
    ).select("customers", "high_frequency", _pct(F.col("high_frequency"), F.col("customers")).alias("pct"))


def history_by_promo(f: DataFrame) -> DataFrame:
    """Mean history per (subscription, promo use), and per promo use alone (2dp)."""
    out = f.rollup("promo_code_used", "subscription_status").agg(
        F.avg("previous_purchases").alias("_mean"),
        _mean_even("previous_purchases", 2).alias("_rounded"),
        F.grouping("subscription_status").alias("_g_sub"),
        F.grouping("promo_code_used").alias("_g_promo"),
    )
    detail = (F.col("_g_sub") == 0) & F.col("subscription_status").isNotNull()
    by_promo = (F.col("_g_sub") == 1) & (F.col("_g_promo") == 0)
    out = out.where(F.col("promo_code_used").isNotNull() & (detail | by_promo))
    return out.select(
        F.when(detail, F.col("subscription_status")).otherwise(F.lit("All")).alias(
            "subscription_status"
        ),
        "promo_code_used",
        F.when(detail, F.col("_mean")).otherwise(F.col("_rounded")).alias("avg_prev_purchases"),
    )


def category_profile(f: DataFrame) -> DataFrame:
    return (
        f.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            _n().alias("customers"),
            F.avg("purchase_amount").alias("avg_spend"),
            F.avg("previous_purchases").alias("avg_prev_purchases"),
            (F.lit(100.0) * F.avg("promo_flag")).alias("promo_rate_pct"),
        )
        .orderBy(F.desc("avg_spend"), "category")
    )


def subscription_value(f: DataFrame) -> DataFrame:
    return (
        f.where(F.col("subscription_status").isNotNull())
        .groupBy("subscription_status")
        .agg(
            _mean_even("purchase_amount", 2).alias("avg_spend"),
            _mean_even("previous_purchases", 2).alias("avg_prev_purchases"),
            _mean_even("review_rating", 2).alias("avg_rating"),
        )
    )


def geo_profile(f: DataFrame) -> DataFrame:
    """Per cleaned location: mean spend, promo rate, mean history and size."""
    return (
        f.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            # exact, so that equal locations tie whatever the order of their rows
            exact_mean("purchase_amount").cast("double").alias("avg_spend"),
            F.avg("promo_flag").alias("promo_rate"),
            F.avg("previous_purchases").alias("avg_prev_purchases"),
            _n().alias("customer_count"),
        )
        .withColumn("promo_rate_pct", F.lit(100.0) * F.col("promo_rate"))
    )


def geo_spend_extremes(f: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` highest- and ``k`` lowest-spending locations with their rank."""
    geo = geo_profile(f).select("location", "avg_spend", "promo_rate_pct", "customer_count")
    top = rank_top(geo, [F.desc("avg_spend"), F.asc("location")], k).withColumn("side", F.lit("top"))
    bottom = rank_top(geo, [F.asc_nulls_last("avg_spend"), F.asc("location")], k).withColumn(
        "side", F.lit("bottom")
    )
    cols = ["side", F.col("rank").cast("int").alias("rank"), "location", "avg_spend",
            "promo_rate_pct", "customer_count"]
    return top.select(*cols).unionByName(bottom.select(*cols))


def geo_organic(f: DataFrame, spend_q: float = 0.67, promo_q: float = 0.33) -> DataFrame:
    """Locations above the spend tercile and below the promo tercile across locations."""
    geo = geo_profile(f)
    everywhere = Window.partitionBy()
    geo = geo.withColumns(
        {
            "_s": F.percentile("avg_spend", spend_q).over(everywhere),
            "_p": F.percentile("promo_rate", promo_q).over(everywhere),
        }
    )
    return (
        geo.where((F.col("avg_spend") > F.col("_s")) & (F.col("promo_rate") < F.col("_p")))
        .select("location", "avg_spend", "promo_rate_pct", "customer_count")
        .orderBy(F.desc("avg_spend"), "location")
    )


def age_band_profile(f: DataFrame) -> DataFrame:
    return (
        f.where(F.col("age_band").isNotNull())
        .groupBy("age_band")
        .agg(
            _n().alias("customers"),
            F.avg("purchase_amount").alias("avg_spend"),
            (F.lit(100.0) * F.avg("promo_flag")).alias("promo_rate_pct"),
        )
    )


def history_spend_grid(f: DataFrame) -> DataFrame:
    """Customers per (history, spend, cadence score), nulls as their own value."""
    return f.groupBy("previous_purchases", "purchase_amount", "freq_score").agg(
        _n().alias("customers")
    )


def satisfaction_summary(f: DataFrame) -> DataFrame:
    out = f.groupBy("satisfaction_label").agg(
        _n().alias("count"),
        F.avg("previous_purchases").alias("mean_prev_purchases"),
        F.avg("ltv_score").alias("mean_ltv"),
    )
    total = F.sum("count").over(Window.partitionBy())
    return out.withColumn("pct", _pct(F.col("count"), total))


def dissatisfaction_matrix(f: DataFrame) -> DataFrame:
    """Percent dissatisfied per category (rows) and value tier (columns)."""
    unhappy = F.when(F.col("satisfaction_flag") == -1, 1).otherwise(0)
    out = (
        f.where(F.col("category").isNotNull())
        .withColumn("_unhappy", unhappy)
        .groupBy("category")
        .pivot("ltv_tier", S.TIER_DISPLAY_ORDER)
        .agg(F.lit(100.0) * F.avg("_unhappy"))
    )
    return out.select("category", *[F.col(t).alias(t.lower()) for t in S.TIER_DISPLAY_ORDER])


def behavior_profile_summary(f: DataFrame) -> DataFrame:
    """The four behaviour profiles, empty ones included with null metrics."""
    out = f.groupBy("behavior_profile").agg(
        _n().alias("customer_count"),
        _mean_even("ltv_score", 2).alias("avg_ltv_proxy"),
        _mean_even("purchase_amount", 2).alias("avg_purchase_amount"),
        _mean_even("previous_purchases", 2).alias("avg_previous_purchases"),
        _mean_even("review_rating", 2).alias("avg_review_rating"),
    )
    return complete_labels(out, "behavior_profile", S.PROFILE_ORDER)


def shipping_distribution(f: DataFrame) -> DataFrame:
    """Customers per listed shipping type, most urgent first (zero counts kept)."""
    st = F.col("shipping_type")
    labels = list(S.URGENCY_SCORES.items())
    agg = f.agg(*[F.count_if(st == label).alias(f"_c{i}") for i, (label, _) in enumerate(labels)])
    rows = unpivot_fixed(
        [
            {"shipping_type": label, "urgency_score": F.lit(score).cast("int"), "customers": F.col(f"_c{i}")}
            for i, (label, score) in enumerate(labels)
        ]
    )
    return agg.select(rows)


def urgency_by_tier(f: DataFrame) -> DataFrame:
    tier = F.col("ltv_tier")
    agg = f.agg(
        *[
            F.avg(F.when(tier == t, F.col("urgency_score"))).alias(f"_u{i}")
            for i, t in enumerate(S.TIER_DISPLAY_ORDER)
        ]
    )
    rows = unpivot_fixed(
        [
            {"sort_order": F.lit(i + 1).cast("int"), "ltv_tier": t, "avg_urgency": F.col(f"_u{i}")}
            for i, t in enumerate(S.TIER_DISPLAY_ORDER)
        ]
    )
    return agg.select(rows)


LOYALTY_GROUP_LABELS = {(0, 0): "Neither", (0, 1): "Margin Only", (1, 0): "Behavioral Only", (1, 1): "Both"}


def loyalty_comparison(f: DataFrame) -> DataFrame:
    out = f.groupBy("is_loyal_behavioral", "is_loyal_commercial").agg(
        _n().alias("count"),
        F.avg("ltv_score").alias("mean_ltv"),
        F.avg("purchase_amount").alias("mean_purchase"),
        F.avg("review_rating").alias("mean_rating"),
        F.avg("subscription_flag").alias("mean_sub"),
    )
    label = None
    for (b, c), name in LOYALTY_GROUP_LABELS.items():
        cond = (F.col("is_loyal_behavioral") == b) & (F.col("is_loyal_commercial") == c)
        label = F.when(cond, name) if label is None else label.when(cond, name)
    return out.select(
        "is_loyal_behavioral", "is_loyal_commercial", label.alias("group_label"),
        "count", "mean_ltv", "mean_purchase", "mean_rating", "mean_sub",
    )


def _segment_revenue_base(f: DataFrame) -> DataFrame:
    """Per observed segment: size and mean spend rounded to 3 decimals (exact decimals)."""
    return f.groupBy("segment").agg(
        _n().alias("n_customers"),
        F.bround(exact_mean("purchase_amount"), 3).alias("_avg_purchase"),
    )


def segment_profile(f: DataFrame) -> DataFrame:
    """Segment profile with revenue share from size times rounded mean spend."""
    out = f.groupBy("segment").agg(
        _n().alias("n_customers"),
        F.bround(exact_mean("purchase_amount"), 3).alias("_avg_purchase"),
        _mean_even("previous_purchases", 3).alias("avg_prev_purchases"),
        _mean_even("is_loyal_behavioral", 3).alias("avg_loyalty_a"),
        _mean_even("promo_flag", 3).alias("promo_rate"),
        _mean_even("subscription_flag", 3).alias("sub_rate"),
        _mean_even("review_rating", 3).alias("avg_rating"),
    )
    revenue = (F.col("n_customers").cast("decimal(20,0)") * F.col("_avg_purchase")).cast("decimal(30,3)")
    total = F.sum(revenue).over(Window.partitionBy())
    share = F.try_divide((revenue * F.lit(100).cast("decimal(3,0)")).cast("decimal(34,3)"), total.cast("decimal(34,3)"))
    return out.select(
        "segment",
        "n_customers",
        F.col("_avg_purchase").cast("double").alias("avg_purchase"),
        "avg_prev_purchases",
        "avg_loyalty_a",
        "promo_rate",
        "sub_rate",
        "avg_rating",
        F.bround(share, 1).cast("double").alias("revenue_share_pct"),
    ).orderBy(F.desc_nulls_last("avg_loyalty_a"), "segment")


def segment_category_mix(f: DataFrame) -> DataFrame:
    """Category percentages inside each of the five segments.

    One aggregation per category counts every segment; the segment totals are
    a window over that small aggregate, so no grid of segments and categories
    is ever joined.
    """
    seg = F.col("segment")
    per_cat = f.where(F.col("category").isNotNull()).groupBy("category").agg(
        *[F.count_if(seg == s).alias(f"_c{i}") for i, s in enumerate(S.SEGMENT_LABELS)]
    )
    everywhere = Window.partitionBy()
    per_cat = per_cat.withColumns(
        {f"_t{i}": F.sum(f"_c{i}").over(everywhere) for i in range(len(S.SEGMENT_LABELS))}
    )
    rows = unpivot_fixed(
        [
            {"segment": s, "_c": F.col(f"_c{i}"), "_t": F.col(f"_t{i}")}
            for i, s in enumerate(S.SEGMENT_LABELS)
        ]
    )
    out = per_cat.select("category", rows)
    return out.select(
        "segment", "category",
        F.when(F.col("_t") > 0, _pct(F.col("_c"), F.col("_t"))).alias("pct"),
    )


def segment_revenue(f: DataFrame) -> DataFrame:
    """Revenue proxy (size times rounded mean spend) for all five segments."""
    base = _segment_revenue_base(f)
    revenue = (F.col("n_customers").cast("decimal(20,0)") * F.col("_avg_purchase")).cast("decimal(30,3)")
    base = base.select("segment", revenue.alias("_revenue"))
    full = complete_labels(base, "segment", S.SEGMENT_LABELS)
    total = F.sum("_revenue").over(Window.partitionBy())
    share = F.try_divide(F.col("_revenue").cast("double") * F.lit(100.0), total.cast("double"))
    return full.select(
        "segment", F.col("_revenue").cast("double").alias("revenue"), share.alias("share_pct")
    ).orderBy(F.desc_nulls_last("revenue"), "segment")


def commitment_ltv_grid(f: DataFrame) -> DataFrame:
    return f.groupBy("behavior_profile", "commitment_score", "ltv_score").agg(
        _n().alias("customers")
    )


def promo_by_tenure(f: DataFrame) -> DataFrame:
    tq = F.col("tenure_quartile")
    agg = f.agg(
        *[F.count_if(tq == q).alias(f"_n{i}") for i, q in enumerate(S.TENURE_LABELS)],
        *[F.avg(F.when(tq == q, F.col("promo_flag"))).alias(f"_p{i}") for i, q in enumerate(S.TENURE_LABELS)],
    )
    rows = unpivot_fixed(
        [
            {"tenure_quartile": q, "customers": F.col(f"_n{i}"), "promo_rate": F.col(f"_p{i}")}
            for i, q in enumerate(S.TENURE_LABELS)
        ]
    )
    return agg.select(rows)


def promo_diagnostic(f: DataFrame) -> DataFrame:
    """One row on promo dependency.

    The median ``q`` of the 0/1 loyalty flag is fixed by the share of loyal
    customers (0 below half, 0.5 at exactly half, 1 above), so ``loyalty >= q``
    is decided from counts taken in the same single pass.
    """
    promo = F.col("promo_flag") == 1
    loyal = F.col("is_loyal_behavioral")
    agg = f.agg(
        _n().alias("total_customers"),
        F.count_if(promo).alias("promo_users"),
        F.count_if(loyal == 1).alias("_loyal"),
        F.count_if(promo & (loyal == 1)).alias("strict_loyal_promo_users"),
        F.count_if(promo & (loyal >= 0)).alias("_promo_any"),
        F.count_if(F.col("segment") == S.SEGMENT_LABELS[0]).alias("premium_loyalists"),
    )
    median_is_zero = F.col("_loyal") * 2 < F.col("total_customers")
    loyal_promo = F.when(median_is_zero, F.col("_promo_any")).otherwise(F.col("strict_loyal_promo_users"))
    total = F.col("total_customers")
    return agg.select(
        "total_customers",
        "promo_users",
        _pct(F.col("promo_users"), total).alias("promo_pct"),
        loyal_promo.alias("loyal_promo_users"),
        _pct(loyal_promo, total).alias("loyal_promo_pct"),
        "strict_loyal_promo_users",
        "premium_loyalists",
        _pct(F.col("premium_loyalists"), total).alias("premium_pct"),
    )


def geo_quadrants(f: DataFrame) -> DataFrame:
    """Every location in a spend-versus-promo quadrant against the average location."""
    geo = f.where(F.col("location").isNotNull()).groupBy("location").agg(
        exact_mean("purchase_amount").alias("_spend"),
        F.avg("promo_flag").alias("promo_rate"),
        F.avg("previous_purchases").alias("avg_prev"),
        _n().alias("n_customers"),
    )
    everywhere = Window.partitionBy()
    ms = F.avg("_spend").over(everywhere)
    mp = F.avg("promo_rate").over(everywhere)
    geo = geo.withColumns({"_ms": ms, "_mp": mp, "avg_spend": F.col("_spend").cast("double")})
    s, p = F.col("_spend"), F.col("promo_rate")
    quadrant = (
        F.when((s > F.col("_ms")) & (p < F.col("_mp")), "Organic High-Value")
        .when((s > F.col("_ms")) & (p >= F.col("_mp")), "High Spend, Promo-Conditioned")
        .when((s <= F.col("_ms")) & (p < F.col("_mp")), "Low Spend, Organic")
        .when((s <= F.col("_ms")) & (p >= F.col("_mp")), "Low Spend, Promo-Dependent")
        .otherwise("Other")
    )
    return geo.select("location", "avg_spend", "promo_rate", "avg_prev", "n_customers",
                      quadrant.alias("quadrant"))


def geo_priority_markets(f: DataFrame, k: int = 6) -> DataFrame:
    organic = geo_quadrants(f).where(F.col("quadrant") == "Organic High-Value")
    top = rank_top(organic, [F.desc("avg_spend"), F.asc("location")], k)
    return top.select(F.col("rank").cast("int"), "location", "avg_spend", "promo_rate", "n_customers")


def feature_summary(f: DataFrame) -> DataFrame:
    """Nine engineered features as one long table of (feature, statistic, value)."""
    entries: list[tuple[str, str, Column]] = []

    def share(feature: str, statistic: str, cond: Column) -> None:
        entries.append((feature, statistic, F.count_if(cond)))

    share("promo_flag", "pct_0", F.col("promo_flag") == 0)
    share("promo_flag", "pct_1", F.col("promo_flag") == 1)
    for t in S.TIER_LABELS:
        share("ltv_tier", f"pct_{t}", F.col("ltv_tier") == t)
    for label in ["Satisfied", "Neutral", "Dissatisfied"]:
        share("satisfaction_label", f"pct_{label}", F.col("satisfaction_label") == label)
    for flag in ["is_loyal_behavioral", "is_loyal_commercial"]:
        share(flag, "pct_1", F.col(flag) == 1)
        share(flag, "pct_0", F.col(flag) == 0)
    for label in S.PROFILE_ORDER:
        share("behavior_profile", f"pct_{label}", F.col("behavior_profile") == label)

    aggs = [c.alias(f"_s{i}") for i, (_, _, c) in enumerate(entries)]
    aggs += [
        _n().alias("_total"),
        F.median("ltv_score").alias("_ltv_median"),
        F.avg("urgency_score").alias("_urgency_mean"),
        F.avg("commitment_score").alias("_commitment_mean"),
    ]
    agg = f.agg(*aggs)
    rows = [
        {"feature": feat, "statistic": stat, "value": _pct(F.col(f"_s{i}"), F.col("_total"))}
        for i, (feat, stat, _) in enumerate(entries)
    ]
    rows += [
        {"feature": "ltv_score", "statistic": "median", "value": F.col("_ltv_median")},
        {"feature": "urgency_score", "statistic": "mean", "value": F.col("_urgency_mean")},
        {"feature": "commitment_score", "statistic": "mean", "value": F.col("_commitment_mean")},
    ]
    for r in rows:
        r["value"] = r["value"].cast("double")
    return agg.select(unpivot_fixed(rows))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the feature CTE ``f``.

def _statements() -> dict[str, str]:
    from loyalist.plans.sql_text import mean_rounded, round_ratio, rounded_units, scaled_sum

    def me(x: str, d: int) -> str:
        return mean_rounded(x, d, "half_even")

    bands = " UNION ALL ".join(
        f"SELECT '{label}' AS band, count(*) FILTER (WHERE review_rating > {lo} AND review_rating <= {hi}) AS customers, "
        f"100.0::DOUBLE * count(*) FILTER (WHERE review_rating > {lo} AND review_rating <= {hi}) / count(*) AS pct FROM f"
        for lo, hi, label in RATING_BANDS
    )
    cadences = " UNION ALL ".join(
        f"SELECT {i + 1} AS sort_order, '{c}' AS purchase_frequency, "
        f"count(*) FILTER (WHERE purchase_frequency = '{c}') AS c, count(*) AS n FROM f"
        for i, c in enumerate(S.FREQUENCY_ORDER)
    )
    shipping = " UNION ALL ".join(
        f"SELECT '{label}' AS shipping_type, CAST({score} AS INTEGER) AS urgency_score, "
        f"count(*) FILTER (WHERE shipping_type = '{label}') AS customers FROM f"
        for label, score in S.URGENCY_SCORES.items()
    )
    tiers = " UNION ALL ".join(
        f"SELECT CAST({i + 1} AS INTEGER) AS sort_order, '{t}' AS ltv_tier, "
        f"avg(urgency_score) FILTER (WHERE ltv_tier = '{t}') AS avg_urgency FROM f"
        for i, t in enumerate(S.TIER_DISPLAY_ORDER)
    )
    tenure = " UNION ALL ".join(
        f"SELECT '{q}' AS tenure_quartile, count(*) FILTER (WHERE tenure_quartile = '{q}') AS customers, "
        f"avg(promo_flag) FILTER (WHERE tenure_quartile = '{q}') AS promo_rate FROM f"
        for q in S.TENURE_LABELS
    )
    profiles = ", ".join(f"('{p}')" for p in S.PROFILE_ORDER)
    segments = ", ".join(f"('{s}')" for s in S.SEGMENT_LABELS)
    avg_k = rounded_units(scaled_sum("purchase_amount"), "count(purchase_amount) * 10000000000", 3, "half_even")

    summary_parts = []

    def share(feature: str, stat: str, cond: str) -> None:
        summary_parts.append(
            f"SELECT '{feature}' AS feature, '{stat}' AS statistic, "
            f"100.0::DOUBLE * count(*) FILTER (WHERE {cond}) / count(*) AS value FROM f"
        )

    share("promo_flag", "pct_0", "promo_flag = 0")
    share("promo_flag", "pct_1", "promo_flag = 1")
    for t in S.TIER_LABELS:
        share("ltv_tier", f"pct_{t}", f"ltv_tier = '{t}'")
    for label in ["Satisfied", "Neutral", "Dissatisfied"]:
        share("satisfaction_label", f"pct_{label}", f"satisfaction_label = '{label}'")
    for flag in ["is_loyal_behavioral", "is_loyal_commercial"]:
        share(flag, "pct_1", f"{flag} = 1")
        share(flag, "pct_0", f"{flag} = 0")
    for label in S.PROFILE_ORDER:
        share("behavior_profile", f"pct_{label}", f"behavior_profile = '{label}'")
    summary_parts += [
        "SELECT 'ltv_score', 'median', median(ltv_score) FROM f",
        "SELECT 'urgency_score', 'mean', avg(urgency_score) FROM f",
        "SELECT 'commitment_score', 'mean', avg(commitment_score) FROM f",
    ]
    geo = """geo AS (
  SELECT location, avg(purchase_amount) AS avg_spend, avg(promo_flag) AS promo_rate,
    avg(previous_purchases) AS avg_prev_purchases, count(*) AS customer_count,
    100.0::DOUBLE * avg(promo_flag) AS promo_rate_pct
  FROM f WHERE location IS NOT NULL GROUP BY location)"""
    quadrants = """quad AS (
  SELECT location, avg(purchase_amount) AS avg_spend, avg(promo_flag) AS promo_rate,
    avg(previous_purchases) AS avg_prev, count(*) AS n_customers
  FROM f WHERE location IS NOT NULL GROUP BY location),
bench AS (SELECT avg(avg_spend) AS ms, avg(promo_rate) AS mp FROM quad),
quadrants AS (
  SELECT location, avg_spend, promo_rate, avg_prev, n_customers,
    CASE WHEN avg_spend > ms AND promo_rate < mp THEN 'Organic High-Value'
         WHEN avg_spend > ms AND promo_rate >= mp THEN 'High Spend, Promo-Conditioned'
         WHEN avg_spend <= ms AND promo_rate < mp THEN 'Low Spend, Organic'
         WHEN avg_spend <= ms AND promo_rate >= mp THEN 'Low Spend, Promo-Dependent'
         ELSE 'Other' END AS quadrant
  FROM quad CROSS JOIN bench)"""
    return {
        "rating_bands": bands,
        "promo_by_subscription": f"""
SELECT 'All' AS subscription_status, count(*) AS customers, count(*) FILTER (WHERE promo_flag = 1) AS promo_users,
  {round_ratio("100 * count(*) FILTER (WHERE promo_flag = 1)", "count(*)", 1, "half_even")} AS promo_rate_pct FROM f
UNION ALL
SELECT subscription_status, count(*), count(*) FILTER (WHERE promo_flag = 1),
  {round_ratio("100 * count(*) FILTER (WHERE promo_flag = 1)", "count(*)", 1, "half_even")}
FROM f WHERE subscription_status IS NOT NULL GROUP BY subscription_status""",
        "frequency_distribution": f"""
SELECT CAST(sort_order AS INTEGER) AS sort_order, purchase_frequency,
  CASE WHEN c > 0 THEN c END AS customers, CASE WHEN c > 0 THEN 100.0::DOUBLE * c / n END AS pct
FROM ({cadences})""",
        "high_frequency_share": """
SELECT count(*) AS customers, count(*) FILTER (WHERE freq_score >= 5) AS high_frequency,
  100.0::DOUBLE * count(*) FILTER (WHERE freq_score >= 5) / count(*) AS pct FROM f""",
        "history_by_promo": f"""
SELECT subscription_status, promo_code_used, avg(previous_purchases) AS avg_prev_purchases
FROM f WHERE subscription_status IS NOT NULL AND promo_code_used IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'All', promo_code_used, {me('previous_purchases', 2)}
FROM f WHERE promo_code_used IS NOT NULL GROUP BY promo_code_used""",
        "category_profile": """
SELECT category, count(*) AS customers, avg(purchase_amount) AS avg_spend,
  avg(previous_purchases) AS avg_prev_purchases, 100.0::DOUBLE * avg(promo_flag) AS promo_rate_pct
FROM f WHERE category IS NOT NULL GROUP BY category""",
        "subscription_value": f"""
SELECT subscription_status, {me('purchase_amount', 2)} AS avg_spend,
  {me('previous_purchases', 2)} AS avg_prev_purchases, {me('review_rating', 2)} AS avg_rating
FROM f WHERE subscription_status IS NOT NULL GROUP BY subscription_status""",
        "geo_profile": f"WITH {geo} SELECT * FROM geo",
        "geo_spend_extremes": f"""
WITH {geo},
ranked AS (
  SELECT *, row_number() OVER (ORDER BY avg_spend DESC, location) AS top_rank,
            row_number() OVER (ORDER BY avg_spend, location) AS bottom_rank FROM geo)
SELECT 'top' AS side, CAST(top_rank AS INTEGER) AS rank, location, avg_spend, promo_rate_pct, customer_count
FROM ranked WHERE top_rank <= 15
UNION ALL
SELECT 'bottom', CAST(bottom_rank AS INTEGER), location, avg_spend, promo_rate_pct, customer_count
FROM ranked WHERE bottom_rank <= 15""",
        "geo_organic": f"""
WITH {geo},
q AS (SELECT quantile_cont(avg_spend, 0.67) AS s, quantile_cont(promo_rate, 0.33) AS p FROM geo)
SELECT location, avg_spend, promo_rate_pct, customer_count FROM geo CROSS JOIN q
WHERE avg_spend > s AND promo_rate < p""",
        "age_band_profile": """
SELECT age_band, count(*) AS customers, avg(purchase_amount) AS avg_spend,
  100.0::DOUBLE * avg(promo_flag) AS promo_rate_pct
FROM f WHERE age_band IS NOT NULL GROUP BY age_band""",
        "history_spend_grid": """
SELECT previous_purchases, purchase_amount, freq_score, count(*) AS customers FROM f GROUP BY ALL""",
        "satisfaction_summary": """
SELECT satisfaction_label, count(*) AS count, avg(previous_purchases) AS mean_prev_purchases,
  avg(ltv_score) AS mean_ltv, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM f GROUP BY satisfaction_label""",
        "dissatisfaction_matrix": """
SELECT category,
  100.0::DOUBLE * avg(CASE WHEN satisfaction_flag = -1 THEN 1 ELSE 0 END) FILTER (WHERE ltv_tier = 'High') AS high,
  100.0::DOUBLE * avg(CASE WHEN satisfaction_flag = -1 THEN 1 ELSE 0 END) FILTER (WHERE ltv_tier = 'Normal') AS normal,
  100.0::DOUBLE * avg(CASE WHEN satisfaction_flag = -1 THEN 1 ELSE 0 END) FILTER (WHERE ltv_tier = 'Low') AS low,
  100.0::DOUBLE * avg(CASE WHEN satisfaction_flag = -1 THEN 1 ELSE 0 END) FILTER (WHERE ltv_tier = 'Risk') AS risk
FROM f WHERE category IS NOT NULL GROUP BY category""",
        "behavior_profile_summary": f"""
WITH s AS (
  SELECT behavior_profile, count(*) AS customer_count, {me('ltv_score', 2)} AS avg_ltv_proxy,
    {me('purchase_amount', 2)} AS avg_purchase_amount, {me('previous_purchases', 2)} AS avg_previous_purchases,
    {me('review_rating', 2)} AS avg_review_rating
  FROM f GROUP BY behavior_profile),
labels AS (SELECT * FROM (VALUES {profiles}) t(behavior_profile))
SELECT labels.behavior_profile, customer_count, avg_ltv_proxy, avg_purchase_amount, avg_previous_purchases,
  avg_review_rating
FROM labels LEFT JOIN s USING (behavior_profile)""",
        "shipping_distribution": shipping,
        "urgency_by_tier": tiers,
        "loyalty_comparison": """
SELECT is_loyal_behavioral, is_loyal_commercial,
  CASE WHEN is_loyal_behavioral = 0 AND is_loyal_commercial = 0 THEN 'Neither'
       WHEN is_loyal_behavioral = 0 AND is_loyal_commercial = 1 THEN 'Margin Only'
       WHEN is_loyal_behavioral = 1 AND is_loyal_commercial = 0 THEN 'Behavioral Only'
       WHEN is_loyal_behavioral = 1 AND is_loyal_commercial = 1 THEN 'Both' END AS group_label,
  count(*) AS count, avg(ltv_score) AS mean_ltv, avg(purchase_amount) AS mean_purchase,
  avg(review_rating) AS mean_rating, avg(subscription_flag) AS mean_sub
FROM f GROUP BY is_loyal_behavioral, is_loyal_commercial""",
        "segment_profile": f"""
WITH s AS (
  SELECT segment, count(*) AS n_customers, {avg_k} AS k,
    {me('previous_purchases', 3)} AS avg_prev_purchases, {me('is_loyal_behavioral', 3)} AS avg_loyalty_a,
    {me('promo_flag', 3)} AS promo_rate, {me('subscription_flag', 3)} AS sub_rate,
    {me('review_rating', 3)} AS avg_rating
  FROM f GROUP BY segment)
SELECT segment, n_customers, CAST(k AS DOUBLE) / 1000 AS avg_purchase, avg_prev_purchases, avg_loyalty_a,
  promo_rate, sub_rate, avg_rating,
  {round_ratio("100 * n_customers * k", "(SELECT sum(n_customers * k) FROM s)", 1, "half_even")} AS revenue_share_pct
FROM s""",
        "segment_category_mix": f"""
WITH labels AS (SELECT * FROM (VALUES {segments}) t(segment)),
cats AS (SELECT DISTINCT category FROM f WHERE category IS NOT NULL),
counts AS (SELECT segment, category, count(*) AS c FROM f WHERE category IS NOT NULL GROUP BY ALL),
totals AS (SELECT segment, sum(c) AS t FROM counts GROUP BY segment)
SELECT labels.segment, cats.category,
  CASE WHEN t > 0 THEN 100.0::DOUBLE * coalesce(c, 0) / t END AS pct
FROM labels CROSS JOIN cats LEFT JOIN counts USING (segment, category) LEFT JOIN totals USING (segment)""",
        "segment_revenue": f"""
WITH s AS (SELECT segment, count(*) * {avg_k} AS rk FROM f GROUP BY segment),
labels AS (SELECT * FROM (VALUES {segments}) t(segment))
SELECT labels.segment, CAST(rk AS DOUBLE) / 1000 AS revenue,
  100.0::DOUBLE * CAST(rk AS DOUBLE) / (SELECT CAST(sum(rk) AS DOUBLE) FROM s) AS share_pct
FROM labels LEFT JOIN s USING (segment)""",
        "commitment_ltv_grid": """
SELECT behavior_profile, commitment_score, ltv_score, count(*) AS customers FROM f GROUP BY ALL""",
        "promo_by_tenure": tenure,
        "promo_diagnostic": f"""
WITH q AS (SELECT median(is_loyal_behavioral) AS m FROM f)
SELECT count(*) AS total_customers, count(*) FILTER (WHERE promo_flag = 1) AS promo_users,
  100.0::DOUBLE * count(*) FILTER (WHERE promo_flag = 1) / count(*) AS promo_pct,
  count(*) FILTER (WHERE is_loyal_behavioral >= m AND promo_flag = 1) AS loyal_promo_users,
  100.0::DOUBLE * count(*) FILTER (WHERE is_loyal_behavioral >= m AND promo_flag = 1) / count(*) AS loyal_promo_pct,
  count(*) FILTER (WHERE is_loyal_behavioral = 1 AND promo_flag = 1) AS strict_loyal_promo_users,
  count(*) FILTER (WHERE segment = '{S.SEGMENT_LABELS[0]}') AS premium_loyalists,
  100.0::DOUBLE * count(*) FILTER (WHERE segment = '{S.SEGMENT_LABELS[0]}') / count(*) AS premium_pct
FROM f CROSS JOIN q""",
        "geo_quadrants": f"WITH {quadrants} SELECT * FROM quadrants",
        "geo_priority_markets": f"""
WITH {quadrants},
ranked AS (SELECT *, row_number() OVER (ORDER BY avg_spend DESC, location) AS r
           FROM quadrants WHERE quadrant = 'Organic High-Value')
SELECT CAST(r AS INTEGER) AS rank, location, avg_spend, promo_rate, n_customers FROM ranked WHERE r <= 6""",
        "feature_summary": " UNION ALL ".join(summary_parts),
    }


NOTEBOOK_REPORTS_SQL = _statements()


# ---------------------------------------------------------------- segment movement

def label_migration(before: DataFrame, after: DataFrame, column: str) -> DataFrame:
    """Customers per (label before, label after) of one column between two feature tables.

    A customer present on one side only has a null label on the other: new
    customers come from null, deleted ones go to null.  ``in_before`` and
    ``in_after`` tell them from customers without a label.  One full outer join on
    ``customer_id`` pairs the tables; the counts are a grouped aggregation of
    the joined pairs.
    """
    b = before.select("customer_id", F.col(column).alias(f"{column}_before"), F.lit(True).alias("in_before"))
    a = after.select("customer_id", F.col(column).alias(f"{column}_after"), F.lit(True).alias("in_after"))
    pairs = b.join(a, "customer_id", "full_outer")
    sides = [F.coalesce(side, F.lit(False)).alias(side) for side in ("in_before", "in_after")]
    out = pairs.groupBy(f"{column}_before", f"{column}_after", *sides).agg(_n().alias("customers"))
    return out.withColumn("share_pct", _pct(F.col("customers"), F.sum("customers").over(Window.partitionBy())))


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """How customers move between marketing segments."""
    return label_migration(before, after, "segment")


def tier_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """How customers move between value tiers."""
    return label_migration(before, after, "ltv_tier")


def migration_sql(before_ctes: str, after_ctes: str, column: str) -> str:
    """Reference statement from two feature CTE chains, each ending in ``f``."""
    from loyalist.plans.sql_text import with_ctes

    before = with_ctes(before_ctes, f"SELECT customer_id, {column} AS label FROM f")
    after = with_ctes(after_ctes, f"SELECT customer_id, {column} AS label FROM f")
    return f"""
SELECT b.label AS {column}_before, a.label AS {column}_after,
  b.customer_id IS NOT NULL AS in_before, a.customer_id IS NOT NULL AS in_after, count(*) AS customers,
  100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS share_pct
FROM ({before}) b FULL OUTER JOIN ({after}) a ON b.customer_id = a.customer_id
GROUP BY b.label, a.label, b.customer_id IS NOT NULL, a.customer_id IS NOT NULL"""
