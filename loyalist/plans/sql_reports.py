"""Business reports over the feature table, the SQL-style report suite.

Every report is one grouped aggregation over ``f``.  Group keys keep nulls as
their own group.  Means ignore nulls and are rounded half away from zero from
the exact mean; promotion is measured with ``discount_flag``.  Each report
also returns rows in its display order, with the group key as final tie-break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalist import schema as S
from loyalist.functions.labels import classify, label_position
from loyalist.functions.numeric import (
    exact_mean,
    exact_quotient,
    exact_ratio,
    round_half_up,
)


def mean_r(c: str, digits: int = 2) -> Column:
    """Aggregate: exact mean of ``c`` rounded half away from zero."""
    return round_half_up(exact_mean(c), digits)


def rows() -> Column:
    return F.count(F.lit(1))


def dimension_counts(f: DataFrame) -> DataFrame:
    """Customers and the numbers of distinct segments, value tiers and profiles."""
    return f.agg(
        rows().alias("total_customers"),
        F.count_distinct("segment").alias("segments"),
        F.count_distinct("ltv_tier").alias("value_tiers"),
        F.count_distinct("behavior_profile").alias("behavior_profiles"),
    )


def loyalty_by_segment(f: DataFrame) -> DataFrame:
    return (
        f.groupBy("segment")
        .agg(
            rows().alias("customers"),
            mean_r("purchase_amount").alias("avg_spend"),
            mean_r("previous_purchases").alias("avg_prev_purchases"),
            mean_r("ltv_score").alias("avg_ltv"),
            mean_r("commitment_score").alias("avg_commitment"),
            mean_r("discount_flag").alias("discount_dependency"),
            mean_r("review_rating").alias("avg_rating"),
        )
        .orderBy(F.desc_nulls_last("avg_ltv"), "segment")
    )


def loyalty_by_profile(f: DataFrame) -> DataFrame:
    return (
        f.groupBy("behavior_profile")
        .agg(
            rows().alias("customers"),
            mean_r("previous_purchases").alias("avg_prev_purchases"),
            mean_r("ltv_score").alias("avg_ltv"),
            mean_r("discount_flag").alias("discount_dependency"),
        )
        .orderBy(F.desc_nulls_last("avg_prev_purchases"), "behavior_profile")
    )


def value_drivers_by_tier(f: DataFrame) -> DataFrame:
    """Tier drivers, ordered by the unrounded mean value score, which is not returned."""
    return (
        f.groupBy("ltv_tier")
        .agg(
            rows().alias("customers"),
            mean_r("previous_purchases").alias("avg_prev_purchases"),
            mean_r("freq_score").alias("avg_frequency"),
            mean_r("purchase_amount").alias("avg_spend"),
            mean_r("commitment_score").alias("avg_commitment"),
            mean_r("review_rating").alias("avg_rating"),
            mean_r("subscription_flag").alias("subscription_rate"),
            F.avg("ltv_score").alias("_order"),
        )
        .orderBy(F.desc_nulls_last("_order"), "ltv_tier")
        .drop("_order")
    )


def value_drivers_by_segment(f: DataFrame) -> DataFrame:
    return (
        f.groupBy("segment")
        .agg(
            mean_r("ltv_score").alias("avg_ltv"),
            mean_r("previous_purchases").alias("avg_prev_purchases"),
            mean_r("freq_score").alias("avg_frequency"),
            mean_r("purchase_amount").alias("avg_spend"),
        )
        .orderBy(F.desc_nulls_last("avg_ltv"), "segment")
    )


def geo_opportunity(f: DataFrame) -> DataFrame:
    """States by organic opportunity: unrounded mean spend times (1 - mean discount)."""
    spend = exact_mean("purchase_amount")
    discount = exact_mean("discount_flag")
    organic = F.lit(1).cast("decimal(1,0)") - discount
    score = spend.cast("decimal(25,12)") * organic.cast("decimal(12,11)")
    return (
        f.groupBy(F.col("location").alias("state"))
        .agg(
            rows().alias("total_customers"),
            round_half_up(spend, 2).alias("avg_spend"),
            round_half_up(discount, 2).alias("promo_rate"),
            mean_r("ltv_score").alias("avg_ltv"),
            mean_r("review_rating").alias("avg_rating"),
            round_half_up(score, 2).alias("organic_opportunity_score"),
        )
        .orderBy(F.desc_nulls_last("organic_opportunity_score"), "state")
    )


def territory_flags(f: DataFrame, risk_margin: float = 10) -> DataFrame:
    """Locations flagged against the unweighted means of their rounded figures.

    The benchmarks are one row over the per-location aggregate (one row per
    location), computed by a window over that small aggregate, so the
    customer rows are scanned once.
    """
    geo = f.groupBy("location").agg(
        rows().alias("customer_count"),
        mean_r("purchase_amount").alias("avg_spend"),
        mean_r("discount_flag").alias("promo_rate"),
        mean_r("ltv_score").alias("avg_ltv"),
    )
    everywhere = Window.partitionBy()
    bench = geo.withColumns(
        {
            "_count": F.avg("customer_count").over(everywhere),
            "_spend": F.avg("avg_spend").over(everywhere),
            "_rate": F.avg("promo_rate").over(everywhere),
        }
    )
    above = F.col("avg_spend") > F.col("_spend")
    below = F.col("promo_rate") < F.col("_rate")
    flag = classify(
        [
            (above & below & (F.col("customer_count") < F.col("_count")),
             "UNDERLEVERED — High Potential"),
            (above & below, "Strong Organic Market"),
            (F.col("promo_rate") > F.col("_rate") + F.lit(float(risk_margin)),
             "Discount-Driven — Risky"),
        ],
        "Baseline",
    )
    return (
        bench.withColumn("territory_flag", flag)
        .select("location", "customer_count", "avg_spend", "promo_rate", "avg_ltv", "territory_flag")
        .orderBy(F.desc_nulls_last("avg_spend"), F.asc_nulls_last("promo_rate"), "location")
    )


def promo_by_segment(f: DataFrame) -> DataFrame:
    return (
        f.groupBy("segment")
        .agg(
            rows().alias("customers"),
            mean_r("discount_flag").alias("promo_dependency"),
            mean_r("purchase_amount").alias("avg_spend"),
            mean_r("previous_purchases").alias("avg_previous_purchases"),
            mean_r("ltv_score").alias("avg_ltv"),
        )
        .orderBy(F.desc_nulls_last("promo_dependency"), "segment")
    )


def promo_by_category(f: DataFrame) -> DataFrame:
    return (
        f.groupBy("category")
        .agg(
            rows().alias("customers"),
            mean_r("discount_flag").alias("promo_dependency"),
            mean_r("previous_purchases").alias("avg_previous_purchases"),
            mean_r("ltv_score").alias("avg_ltv"),
        )
        .orderBy(F.desc_nulls_last("promo_dependency"), "category")
    )


# Display order of the revenue-at-risk report; tiers not in the list come first.
REVENUE_AT_RISK_ORDER = ["Low", "Mid", "High", "Premium"]


def revenue_at_risk(f: DataFrame) -> DataFrame:
    """Per tier: discounted revenue, all revenue and the discounted share."""
    discounted = F.when(F.col("discount_flag") == 1, F.col("purchase_amount")).otherwise(0)
    at_risk = F.sum(discounted.cast("decimal(30,10)"))
    total = F.sum(F.col("purchase_amount").cast("decimal(30,10)"))
    share = exact_quotient(at_risk, total, 100)
    return (
        f.groupBy("ltv_tier")
        .agg(
            rows().alias("total_customers"),
            F.count_if(F.col("discount_flag") == 1).alias("promo_dependent_count"),
            round_half_up(at_risk, 2).alias("revenue_at_risk_usd"),
            round_half_up(total, 2).alias("total_segment_revenue"),
            round_half_up(share, 1).alias("promo_revenue_pct"),
        )
        .orderBy(label_position("ltv_tier", REVENUE_AT_RISK_ORDER), F.asc_nulls_first("ltv_tier"))
    )


def promo_by_season(f: DataFrame) -> DataFrame:
    with_promo = F.when(F.col("discount_flag") == 1, F.col("purchase_amount"))
    no_promo = F.when(F.col("discount_flag") == 0, F.col("purchase_amount"))
    return (
        f.groupBy("season")
        .agg(
            rows().alias("total_orders"),
            F.sum("discount_flag").cast("bigint").alias("promo_orders"),
            round_half_up(exact_mean("discount_flag") * F.lit(100).cast("decimal(3,0)"), 1).alias(
                "promo_rate_pct"
            ),
            mean_r("purchase_amount").alias("avg_spend"),
            round_half_up(exact_mean(no_promo), 2).alias("avg_spend_no_promo"),
            round_half_up(exact_mean(with_promo), 2).alias("avg_spend_with_promo"),
        )
        .orderBy(F.desc_nulls_last("promo_rate_pct"), "season")
    )


def _ideal_cohort(f: DataFrame) -> DataFrame:
    return f.where((F.col("ltv_tier") == "High") & (F.col("is_loyal_behavioral") == 1))


def ideal_customer(f: DataFrame) -> DataFrame:
    """One row describing high-tier, behaviourally loyal customers.

    Modes take the lowest of tied values, so the result is deterministic.
    """
    cohort = _ideal_cohort(f)
    n = rows()
    return cohort.agg(
        F.lit("IDEAL CUSTOMER PROFILE").alias("segment_label"),
        mean_r("age", 1).alias("avg_age"),
        round_half_up(exact_ratio(F.count_if(F.col("gender") == "Male"), n, 100), 1).alias(
            "male_pct"
        ),
        round_half_up(exact_ratio(F.count_if(F.col("gender") == "Female"), n, 100), 1).alias(
            "female_pct"
        ),
        mean_r("purchase_amount").alias("avg_spend"),
        mean_r("previous_purchases", 1).alias("avg_prev_purchases"),
        mean_r("review_rating").alias("avg_rating"),
        mean_r("freq_score", 1).alias("avg_annual_freq"),
        mean_r("ltv_score", 4).alias("avg_value_score"),
        F.mode("payment_method", True).alias("top_payment_method"),
        F.mode("season", True).alias("top_season"),
        F.mode("category", True).alias("top_category"),
        F.mode("purchase_frequency", True).alias("top_frequency"),
    )


def ideal_customer_locations(f: DataFrame) -> DataFrame:
    return (
        _ideal_cohort(f)
        .groupBy("location")
        .agg(
            rows().alias("premium_loyal_count"),
            mean_r("purchase_amount").alias("avg_spend"),
            mean_r("review_rating").alias("avg_rating"),
        )
        .orderBy(F.desc("premium_loyal_count"), "location")
    )


def revenue_by_tier(f: DataFrame) -> DataFrame:
    """Per tier: revenue and its share of all revenue, in High-to-Risk order."""
    tiers = f.groupBy("ltv_tier").agg(
        rows().alias("customers"),
        F.sum(F.col("purchase_amount").cast("decimal(30,10)")).alias("_revenue"),
        exact_mean("purchase_amount").alias("_mean"),
        F.sum("is_loyal_behavioral").cast("bigint").alias("loyal_customers"),
        F.sum("discount_flag").cast("bigint").alias("promo_customers"),
    )
    grand = F.sum("_revenue").over(Window.partitionBy())
    share = exact_quotient(F.col("_revenue"), grand, 100)
    return (
        tiers.select(
            "ltv_tier",
            "customers",
            round_half_up(F.col("_revenue"), 2).alias("total_revenue"),
            round_half_up(share, 1).alias("revenue_share_pct"),
            round_half_up(F.col("_mean"), 2).alias("avg_revenue_per_customer"),
            "loyal_customers",
            "promo_customers",
        )
        .orderBy(label_position("ltv_tier", S.TIER_DISPLAY_ORDER), F.asc_nulls_first("ltv_tier"))
    )


def category_entry_retention(f: DataFrame, low: int = 10, high: int = 35) -> DataFrame:
    prev = F.col("previous_purchases")
    n = rows()
    entry = F.count_if(prev <= low)
    kept = F.count_if(prev >= high)
    return (
        f.groupBy("category")
        .agg(
            mean_r("previous_purchases").alias("avg_prev_purchases"),
            n.alias("total"),
            entry.alias("low_history_customers"),
            kept.alias("high_history_customers"),
            round_half_up(exact_ratio(entry, n, 100), 1).alias("entry_customer_pct"),
            round_half_up(exact_ratio(kept, n, 100), 1).alias("retention_customer_pct"),
        )
        .orderBy(F.desc_nulls_last("avg_prev_purchases"), "category")
    )


def tier_comparison(f: DataFrame) -> DataFrame:
    return (
        f.groupBy("ltv_tier")
        .agg(
            rows().alias("customers"),
            mean_r("purchase_amount").alias("avg_spend"),
            mean_r("previous_purchases").alias("avg_prev_purchases"),
            mean_r("ltv_score").alias("avg_ltv"),
            mean_r("commitment_score").alias("avg_commitment"),
            mean_r("review_rating").alias("avg_rating"),
        )
        .orderBy(F.desc_nulls_last("avg_ltv"), "ltv_tier")
    )


def repeat_purchase_profiles(f: DataFrame) -> DataFrame:
    return (
        f.groupBy("behavior_profile")
        .agg(
            rows().alias("customers"),
            mean_r("previous_purchases").alias("avg_prev_purchases"),
            mean_r("purchase_amount").alias("avg_spend"),
            mean_r("commitment_score").alias("avg_commitment"),
        )
        .orderBy(F.desc_nulls_last("avg_prev_purchases"), "behavior_profile")
    )


def category_season_retention(f: DataFrame) -> DataFrame:
    return (
        f.groupBy("category", "season")
        .agg(
            rows().alias("customers"),
            mean_r("previous_purchases").alias("avg_prev_purchases"),
            mean_r("ltv_score").alias("avg_ltv"),
            mean_r("commitment_score").alias("avg_commitment"),
        )
        .orderBy(F.desc_nulls_last("avg_prev_purchases"), "category", "season")
    )


def market_type(spend: Column, rate: Column, spend_cut: float = 60, rate_cut: float = 0.5) -> Column:
    """Market type from rounded spend and discount rate against fixed cut-offs."""
    return classify(
        [
            ((spend >= spend_cut) & (rate < rate_cut), "Organic Demand"),
            ((spend >= spend_cut) & (rate >= rate_cut), "Discount Driven Volume"),
            ((spend < spend_cut) & (rate < rate_cut), "Low Spend Organic"),
        ],
        "Low Spend Promo Driven",
    )


def market_types(f: DataFrame, spend: float = 60, rate: float = 0.5) -> DataFrame:
    geo = f.groupBy("location").agg(
        rows().alias("customers"),
        mean_r("purchase_amount").alias("avg_spend"),
        mean_r("discount_flag").alias("discount_rate"),
    )
    return geo.withColumn(
        "market_type", market_type(F.col("avg_spend"), F.col("discount_rate"), spend, rate)
    ).orderBy(F.desc_nulls_last("avg_spend"), "location")


# ---------------------------------------------------------------- reference SQL
# Each constant is a DuckDB statement over the feature CTE ``f`` (see
# ``loyalist.plans.features.CUSTOMER_FEATURES_CTES``).

def _m(x: str, d: int = 2) -> str:
    from loyalist.plans.sql_text import mean_rounded

    return mean_rounded(x, d)


def _p(num: str, den: str, d: int = 1) -> str:
    from loyalist.plans.sql_text import pct_rounded

    return pct_rounded(num, den, d)


def _ratio(num: str, den: str, d: int) -> str:
    from loyalist.plans.sql_text import round_ratio

    return round_ratio(num, den, d)


def _sum(x: str, d: int = 2) -> str:
    from loyalist.plans.sql_text import sum_rounded

    return sum_rounded(x, d)


def _scaled(x: str) -> str:
    from loyalist.plans.sql_text import scaled_sum

    return scaled_sum(x)


DIMENSION_COUNTS_SQL = """
SELECT count(*) AS total_customers, count(DISTINCT segment) AS segments,
       count(DISTINCT ltv_tier) AS value_tiers, count(DISTINCT behavior_profile) AS behavior_profiles
FROM f"""

LOYALTY_BY_SEGMENT_SQL = f"""
SELECT segment, count(*) AS customers, {_m('purchase_amount')} AS avg_spend,
  {_m('previous_purchases')} AS avg_prev_purchases, {_m('ltv_score')} AS avg_ltv,
  {_m('commitment_score')} AS avg_commitment, {_m('discount_flag')} AS discount_dependency,
  {_m('review_rating')} AS avg_rating
FROM f GROUP BY segment"""

LOYALTY_BY_PROFILE_SQL = f"""
SELECT behavior_profile, count(*) AS customers, {_m('previous_purchases')} AS avg_prev_purchases,
  {_m('ltv_score')} AS avg_ltv, {_m('discount_flag')} AS discount_dependency
FROM f GROUP BY behavior_profile"""

VALUE_DRIVERS_BY_TIER_SQL = f"""
SELECT ltv_tier, count(*) AS customers, {_m('previous_purchases')} AS avg_prev_purchases,
  {_m('freq_score')} AS avg_frequency, {_m('purchase_amount')} AS avg_spend,
  {_m('commitment_score')} AS avg_commitment, {_m('review_rating')} AS avg_rating,
  {_m('subscription_flag')} AS subscription_rate
FROM f GROUP BY ltv_tier"""

VALUE_DRIVERS_BY_SEGMENT_SQL = f"""
SELECT segment, {_m('ltv_score')} AS avg_ltv, {_m('previous_purchases')} AS avg_prev_purchases,
  {_m('freq_score')} AS avg_frequency, {_m('purchase_amount')} AS avg_spend
FROM f GROUP BY segment"""

GEO_OPPORTUNITY_SQL = f"""
SELECT location AS state, count(*) AS total_customers, {_m('purchase_amount')} AS avg_spend,
  {_m('discount_flag')} AS promo_rate, {_m('ltv_score')} AS avg_ltv, {_m('review_rating')} AS avg_rating,
  {_ratio(f"{_scaled('purchase_amount')} * (count(discount_flag) - sum(discount_flag))",
          "count(purchase_amount) * count(discount_flag) * 10000000000", 2)} AS organic_opportunity_score
FROM f GROUP BY location"""

TERRITORY_FLAGS_SQL = f"""
WITH geo AS (
  SELECT location, count(*) AS customer_count, {_m('purchase_amount')} AS avg_spend,
    {_m('discount_flag')} AS promo_rate, {_m('ltv_score')} AS avg_ltv
  FROM f GROUP BY location),
bench AS (SELECT avg(customer_count) AS c, avg(avg_spend) AS s, avg(promo_rate) AS r FROM geo)
SELECT location, customer_count, avg_spend, promo_rate, avg_ltv,
  CASE WHEN avg_spend > s AND promo_rate < r AND customer_count < c THEN 'UNDERLEVERED — High Potential'
       WHEN avg_spend > s AND promo_rate < r THEN 'Strong Organic Market'
       WHEN promo_rate > r + 10 THEN 'Discount-Driven — Risky'
       ELSE 'Baseline' END AS territory_flag
FROM geo CROSS JOIN bench"""

PROMO_BY_SEGMENT_SQL = f"""
SELECT segment, count(*) AS customers, {_m('discount_flag')} AS promo_dependency,
  {_m('purchase_amount')} AS avg_spend, {_m('previous_purchases')} AS avg_previous_purchases,
  {_m('ltv_score')} AS avg_ltv
FROM f GROUP BY segment"""

PROMO_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS customers, {_m('discount_flag')} AS promo_dependency,
  {_m('previous_purchases')} AS avg_previous_purchases, {_m('ltv_score')} AS avg_ltv
FROM f GROUP BY category"""

REVENUE_AT_RISK_SQL = f"""
SELECT ltv_tier, count(*) AS total_customers,
  count(*) FILTER (WHERE discount_flag = 1) AS promo_dependent_count,
  {_sum('CASE WHEN discount_flag = 1 THEN purchase_amount ELSE 0 END')} AS revenue_at_risk_usd,
  {_sum('purchase_amount')} AS total_segment_revenue,
  {_ratio(f"100 * {_scaled('CASE WHEN discount_flag = 1 THEN purchase_amount ELSE 0 END')}",
          _scaled('purchase_amount'), 1)} AS promo_revenue_pct
FROM f GROUP BY ltv_tier"""

PROMO_BY_SEASON_SQL = f"""
SELECT season, count(*) AS total_orders, CAST(sum(discount_flag) AS BIGINT) AS promo_orders,
  {_p('sum(discount_flag)', 'count(discount_flag)')} AS promo_rate_pct,
  {_m('purchase_amount')} AS avg_spend,
  {_m('CASE WHEN discount_flag = 0 THEN purchase_amount END')} AS avg_spend_no_promo,
  {_m('CASE WHEN discount_flag = 1 THEN purchase_amount END')} AS avg_spend_with_promo
FROM f GROUP BY season"""

IDEAL_CUSTOMER_SQL = f"""
SELECT 'IDEAL CUSTOMER PROFILE' AS segment_label, {_m('age', 1)} AS avg_age,
  {_p("count(*) FILTER (WHERE gender = 'Male')", 'count(*)')} AS male_pct,
  {_p("count(*) FILTER (WHERE gender = 'Female')", 'count(*)')} AS female_pct,
  {_m('purchase_amount')} AS avg_spend, {_m('previous_purchases', 1)} AS avg_prev_purchases,
  {_m('review_rating')} AS avg_rating, {_m('freq_score', 1)} AS avg_annual_freq,
  {_m('ltv_score', 4)} AS avg_value_score,
  (SELECT payment_method FROM f WHERE ltv_tier = 'High' AND is_loyal_behavioral = 1 AND payment_method IS NOT NULL
   GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_payment_method,
  (SELECT season FROM f WHERE ltv_tier = 'High' AND is_loyal_behavioral = 1 AND season IS NOT NULL
   GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_season,
  (SELECT category FROM f WHERE ltv_tier = 'High' AND is_loyal_behavioral = 1 AND category IS NOT NULL
   GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_category,
  (SELECT purchase_frequency FROM f WHERE ltv_tier = 'High' AND is_loyal_behavioral = 1
   AND purchase_frequency IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_frequency
FROM f WHERE ltv_tier = 'High' AND is_loyal_behavioral = 1"""

IDEAL_CUSTOMER_LOCATIONS_SQL = f"""
SELECT location, count(*) AS premium_loyal_count, {_m('purchase_amount')} AS avg_spend,
  {_m('review_rating')} AS avg_rating
FROM f WHERE ltv_tier = 'High' AND is_loyal_behavioral = 1 GROUP BY location"""

REVENUE_BY_TIER_SQL = f"""
WITH t AS (
  SELECT ltv_tier, count(*) AS customers, {_scaled('purchase_amount')} AS rev,
    {_sum('purchase_amount')} AS total_revenue, {_m('purchase_amount')} AS avg_revenue_per_customer,
    CAST(sum(is_loyal_behavioral) AS BIGINT) AS loyal_customers,
    CAST(sum(discount_flag) AS BIGINT) AS promo_customers
  FROM f GROUP BY ltv_tier)
SELECT ltv_tier, customers, total_revenue,
  {_ratio('100 * rev', '(SELECT sum(rev) FROM t)', 1)} AS revenue_share_pct,
  avg_revenue_per_customer, loyal_customers, promo_customers
FROM t"""

CATEGORY_ENTRY_RETENTION_SQL = f"""
SELECT category, {_m('previous_purchases')} AS avg_prev_purchases, count(*) AS total,
  count(*) FILTER (WHERE previous_purchases <= 10) AS low_history_customers,
  count(*) FILTER (WHERE previous_purchases >= 35) AS high_history_customers,
  {_p('count(*) FILTER (WHERE previous_purchases <= 10)', 'count(*)')} AS entry_customer_pct,
  {_p('count(*) FILTER (WHERE previous_purchases >= 35)', 'count(*)')} AS retention_customer_pct
FROM f GROUP BY category"""

TIER_COMPARISON_SQL = f"""
SELECT ltv_tier, count(*) AS customers, {_m('purchase_amount')} AS avg_spend,
  {_m('previous_purchases')} AS avg_prev_purchases, {_m('ltv_score')} AS avg_ltv,
  {_m('commitment_score')} AS avg_commitment, {_m('review_rating')} AS avg_rating
FROM f GROUP BY ltv_tier"""

REPEAT_PURCHASE_PROFILES_SQL = f"""
SELECT behavior_profile, count(*) AS customers, {_m('previous_purchases')} AS avg_prev_purchases,
  {_m('purchase_amount')} AS avg_spend, {_m('commitment_score')} AS avg_commitment
FROM f GROUP BY behavior_profile"""

CATEGORY_SEASON_RETENTION_SQL = f"""
SELECT category, season, count(*) AS customers, {_m('previous_purchases')} AS avg_prev_purchases,
  {_m('ltv_score')} AS avg_ltv, {_m('commitment_score')} AS avg_commitment
FROM f GROUP BY category, season"""

MARKET_TYPES_SQL = f"""
WITH geo AS (
  SELECT location, count(*) AS customers, {_m('purchase_amount')} AS avg_spend,
    {_m('discount_flag')} AS discount_rate
  FROM f GROUP BY location)
SELECT *, CASE WHEN avg_spend >= 60 AND discount_rate < 0.5 THEN 'Organic Demand'
               WHEN avg_spend >= 60 AND discount_rate >= 0.5 THEN 'Discount Driven Volume'
               WHEN avg_spend < 60 AND discount_rate < 0.5 THEN 'Low Spend Organic'
               ELSE 'Low Spend Promo Driven' END AS market_type
FROM geo"""
