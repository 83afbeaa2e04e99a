"""Datasets behind the retention dashboard: headline KPIs and its four panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalist.functions.numeric import exact_mean, round_half_up
from loyalist.operators.transforms import unpivot_fixed
from loyalist.plans.sql_reports import market_type

FUNNEL_STAGES = ["entry", "middle", "retained"]


def _pct(num, den):
    return F.try_divide(F.lit(100.0) * num, den)


def dashboard_kpis(f: DataFrame) -> DataFrame:
    """Customers, mean spend and the discount, loyal and high-tier shares."""
    n = F.count(F.lit(1))
    return f.agg(
        n.alias("total_customers"),
        exact_mean("purchase_amount").cast("double").alias("avg_spend"),
        F.count_if(F.col("discount_flag") == 1).alias("_d"),
        F.count_if(F.col("is_loyal_behavioral") == 1).alias("_l"),
        F.count_if(F.col("ltv_tier") == "High").alias("_h"),
    ).select(
        "total_customers",
        "avg_spend",
        _pct(F.col("_d"), F.col("total_customers")).alias("discount_pct"),
        _pct(F.col("_l"), F.col("total_customers")).alias("loyal_pct"),
        _pct(F.col("_h"), F.col("total_customers")).alias("high_tier_pct"),
    )


def customer_distribution(f: DataFrame) -> DataFrame:
    """Customers and share per (value tier, loyalty status)."""
    out = f.groupBy("ltv_tier", "is_loyal_behavioral").agg(F.count(F.lit(1)).alias("customers"))
    return out.withColumn(
        "share_pct", _pct(F.col("customers"), F.sum("customers").over(Window.partitionBy()))
    )


def promo_vs_loyalty(f: DataFrame) -> DataFrame:
    """Discount rate against loyalty rate per value tier."""
    return f.groupBy("ltv_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("discount_flag").alias("discount_rate"),
        F.avg("is_loyal_behavioral").alias("loyalty_rate"),
    )


def geo_opportunity_panel(f: DataFrame) -> DataFrame:
    """Per location: spend, discount rate, organic opportunity score and market type."""
    spend = exact_mean("purchase_amount")
    discount = exact_mean("discount_flag")
    organic = F.lit(1).cast("decimal(1,0)") - discount
    score = spend.cast("decimal(25,12)") * organic.cast("decimal(12,11)")
    geo = f.groupBy("location").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_up(spend, 2).alias("avg_spend"),
        round_half_up(discount, 2).alias("discount_rate"),
        round_half_up(score, 2).alias("organic_opportunity_score"),
    )
    return geo.withColumn("market_type", market_type(F.col("avg_spend"), F.col("discount_rate")))


def category_funnel(f: DataFrame, low: int = 10, high: int = 35) -> DataFrame:
    """Customers per category at the entry, middle and retained history stages."""
    prev = F.col("previous_purchases")
    stages = {
        "entry": prev <= low,
        "middle": (prev > low) & (prev < high),
        "retained": prev >= high,
    }
    agg = f.where(F.col("category").isNotNull()).groupBy("category").agg(
        *[F.count_if(cond).alias(f"_{name}") for name, cond in stages.items()]
    )
    staged = sum((F.col(f"_{name}") for name in stages), F.lit(0))
    rows = unpivot_fixed([{"stage": name, "customers": F.col(f"_{name}")} for name in stages])
    out = agg.select("category", rows, staged.alias("_staged"))
    return out.select(
        "category", "stage", "customers",
        F.when(F.col("_staged") > 0, _pct(F.col("customers"), F.col("_staged"))).alias("share_pct"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the feature CTE ``f``.

def _sql():
    from loyalist.plans.sql_text import mean_rounded, round_ratio, scaled_sum

    m = mean_rounded
    score = round_ratio(
        f"{scaled_sum('purchase_amount')} * (count(discount_flag) - sum(discount_flag))",
        "count(purchase_amount) * count(discount_flag) * 10000000000", 2,
    )
    return {
        "kpis": """
SELECT count(*) AS total_customers, avg(purchase_amount) AS avg_spend,
  100.0::DOUBLE * count(*) FILTER (WHERE discount_flag = 1) / count(*) AS discount_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE is_loyal_behavioral = 1) / count(*) AS loyal_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE ltv_tier = 'High') / count(*) AS high_tier_pct
FROM f""",
        "distribution": """
SELECT ltv_tier, is_loyal_behavioral, count(*) AS customers,
  100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS share_pct
FROM f GROUP BY ltv_tier, is_loyal_behavioral""",
        "promo_loyalty": """
SELECT ltv_tier, count(*) AS customers, avg(discount_flag) AS discount_rate,
  avg(is_loyal_behavioral) AS loyalty_rate
FROM f GROUP BY ltv_tier""",
        "geo_panel": f"""
WITH geo AS (
  SELECT location, count(*) AS customers, {m('purchase_amount')} AS avg_spend,
    {m('discount_flag')} AS discount_rate, {score} AS organic_opportunity_score
  FROM f GROUP BY location)
SELECT *, CASE WHEN avg_spend >= 60 AND discount_rate < 0.5 THEN 'Organic Demand'
               WHEN avg_spend >= 60 AND discount_rate >= 0.5 THEN 'Discount Driven Volume'
               WHEN avg_spend < 60 AND discount_rate < 0.5 THEN 'Low Spend Organic'
               ELSE 'Low Spend Promo Driven' END AS market_type
FROM geo""",
        "funnel": """
WITH staged AS (
  SELECT category, CASE WHEN previous_purchases <= 10 THEN 'entry'
                        WHEN previous_purchases < 35 THEN 'middle'
                        WHEN previous_purchases >= 35 THEN 'retained' END AS stage
  FROM f WHERE category IS NOT NULL),
cats AS (SELECT DISTINCT category FROM staged),
stages AS (SELECT * FROM (VALUES ('entry'), ('middle'), ('retained')) t(stage)),
counts AS (SELECT category, stage, count(*) AS c FROM staged WHERE stage IS NOT NULL GROUP BY ALL)
SELECT cats.category, stages.stage, coalesce(c, 0) AS customers,
  CASE WHEN sum(coalesce(c, 0)) OVER (PARTITION BY cats.category) > 0
       THEN 100.0::DOUBLE * coalesce(c, 0) / sum(coalesce(c, 0)) OVER (PARTITION BY cats.category) END
    AS share_pct
FROM cats CROSS JOIN stages LEFT JOIN counts USING (category, stage)""",
    }


_STATEMENTS = _sql()
DASHBOARD_KPIS_SQL = _STATEMENTS["kpis"]
CUSTOMER_DISTRIBUTION_SQL = _STATEMENTS["distribution"]
PROMO_VS_LOYALTY_SQL = _STATEMENTS["promo_loyalty"]
GEO_OPPORTUNITY_PANEL_SQL = _STATEMENTS["geo_panel"]
CATEGORY_FUNNEL_SQL = _STATEMENTS["funnel"]
