"""Which combinations of customer traits depend most on promo codes."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalist.sources.tables import workspace, write_version

TRAITS = [
    "gender", "age_band", "category", "location", "season", "subscription_status", "shipping_type", "payment_method",
    "purchase_frequency", "ltv_tier",
]
MOST_TRAITS = 3
MIN_SHARE = 0.01


def _key(traits: list[str]) -> Column:
    """The values that a profile fixes, as text; traits left open aren't named in it."""
    return F.to_json(F.struct(*traits), {"ignoreNullFields": "true"})


def promo_dependent_profiles(f: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Promo rate of every profile of one to three traits that holds at least ``min_share`` of all customers.

    ``gain`` tells what a combination adds: its rate less the highest among the
    profiles left when one trait is dropped.  Those hold at least as many
    customers, so each of them is among the profiles kept.  Customers are first
    counted for each distinct combination of all traits, and only these counts
    are expanded into profiles.
    """
    spark, total = f.sparkSession, f.count()
    counted = f.groupBy(*TRAITS).agg(F.count("*").alias("n"), F.sum("promo_flag").alias("promo"))
    fixed = [list(c) for k in range(MOST_TRAITS + 1) for c in combinations(TRAITS, k)]
    grouped = counted.groupingSets(fixed, *TRAITS).agg(
        F.sum("n").alias("customers"), F.sum("promo").alias("promo"), F.grouping_id(*TRAITS).alias("open"))
    filled = sum((F.col(t).isNotNull().cast("int") for t in TRAITS), F.lit(0))
    kept = grouped.where((F.col("customers") / F.lit(total) >= min_share) & (filled + F.bit_count("open") == len(TRAITS)))
    profiles = spark.read.parquet(write_version(
        kept.select(*TRAITS, "customers", (F.col("promo") / F.col("customers")).alias("promo_rate"), _key(TRAITS).alias("key")),
        workspace(spark), "frequent_profiles"))
    wider = F.array_compact(F.array(*[F.when(F.col(t).isNotNull(), _key([u for u in TRAITS if u != t])) for t in TRAITS]))
    rates = profiles.select(F.col("key").alias("wider"), F.col("promo_rate").alias("wider_rate"))
    highest = profiles.select("key", F.explode(wider).alias("wider")).join(rates, "wider").groupBy("key").agg(F.max("wider_rate").alias("highest"))
    return profiles.join(highest, "key").select(
        *TRAITS, "customers", "promo_rate", (F.col("promo_rate") - F.col("highest")).alias("gain")).orderBy(F.desc("promo_rate"))


# ---------------------------------------------------------------- reference SQL


def _statement() -> str:
    sets = ", ".join(f"({', '.join(c)})" for k in range(MOST_TRAITS + 1) for c in combinations(TRAITS, k))
    filled = " AND ".join(f"({t} IS NOT NULL OR grouping({t}) = 1)" for t in TRAITS)
    fixed = " + ".join(f"({t} IS NOT NULL)::INT" for t in TRAITS)
    within = " AND ".join(f"(w.{t} IS NULL OR w.{t} = p.{t})" for t in TRAITS)
    own = ", ".join(f"p.{t}" for t in TRAITS)
    return f"""
WITH profiles AS (
  SELECT {", ".join(TRAITS)}, count(*) AS customers, avg(promo_flag) AS promo_rate FROM f
  GROUP BY GROUPING SETS ({sets}) HAVING {filled} AND count(*) >= {MIN_SHARE} * (SELECT count(*) FROM f)),
sized AS (SELECT *, {fixed} AS fixed FROM profiles)
SELECT {own}, p.customers, p.promo_rate, p.promo_rate - max(w.promo_rate) AS gain
FROM sized p JOIN sized w ON w.fixed = p.fixed - 1 AND {within}
GROUP BY {own}, p.customers, p.promo_rate"""


# Over the feature table ``f``.
PROMO_DEPENDENT_PROFILES_SQL = _statement()
