"""SQL-style reports against their DuckDB reference statements."""

from __future__ import annotations

import pytest

from loyalist import jobs
from loyalist.plans import sql_reports as q
from loyalist.plans.features import CUSTOMER_FEATURES_CTES
from loyalist.plans.sql_text import with_ctes
from tests.compare import assert_same

CASES = {
    "dimension_counts": (jobs.dimension_counts, q.DIMENSION_COUNTS_SQL),
    "loyalty_by_segment": (jobs.loyalty_by_segment, q.LOYALTY_BY_SEGMENT_SQL),
    "loyalty_by_profile": (jobs.loyalty_by_profile, q.LOYALTY_BY_PROFILE_SQL),
    "value_drivers_by_tier": (jobs.value_drivers_by_tier, q.VALUE_DRIVERS_BY_TIER_SQL),
    "value_drivers_by_segment": (jobs.value_drivers_by_segment, q.VALUE_DRIVERS_BY_SEGMENT_SQL),
    "geo_opportunity": (jobs.geo_opportunity, q.GEO_OPPORTUNITY_SQL),
    "territory_flags": (jobs.territory_flags, q.TERRITORY_FLAGS_SQL),
    "promo_by_segment": (jobs.promo_by_segment, q.PROMO_BY_SEGMENT_SQL),
    "promo_by_category": (jobs.promo_by_category, q.PROMO_BY_CATEGORY_SQL),
    "revenue_at_risk": (jobs.revenue_at_risk, q.REVENUE_AT_RISK_SQL),
    "promo_by_season": (jobs.promo_by_season, q.PROMO_BY_SEASON_SQL),
    "ideal_customer": (jobs.ideal_customer, q.IDEAL_CUSTOMER_SQL),
    "ideal_customer_locations": (jobs.ideal_customer_locations, q.IDEAL_CUSTOMER_LOCATIONS_SQL),
    "revenue_by_tier": (jobs.revenue_by_tier, q.REVENUE_BY_TIER_SQL),
    "category_entry_retention": (jobs.category_entry_retention, q.CATEGORY_ENTRY_RETENTION_SQL),
    "tier_comparison": (jobs.tier_comparison, q.TIER_COMPARISON_SQL),
    "repeat_purchase_profiles": (jobs.repeat_purchase_profiles, q.REPEAT_PURCHASE_PROFILES_SQL),
    "category_season_retention": (jobs.category_season_retention, q.CATEGORY_SEASON_RETENTION_SQL),
    "market_types": (jobs.market_types, q.MARKET_TYPES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, medium_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, medium_dir), medium_dir, with_ctes(CUSTOMER_FEATURES_CTES, sql))


def test_flagship_order(spark, medium_dir):
    out = jobs.loyalty_by_segment(spark, medium_dir).collect()
    ltv = [r["avg_ltv"] for r in out]
    assert ltv == sorted(ltv, reverse=True)
    assert {r["segment"] for r in out} <= {
        "Premium Loyalists", "Growth Customers", "Organic High-Value", "Promo-Driven Buyers",
        "At-Risk / Low Engagement",
    }


def test_revenue_by_tier_order(spark, medium_dir):
    tiers = [r["ltv_tier"] for r in jobs.revenue_by_tier(spark, medium_dir).collect()]
    listed = [t for t in tiers if t in ("High", "Normal", "Low", "Risk")]
    assert listed == [t for t in ["High", "Normal", "Low", "Risk"] if t in listed]
    assert tiers.index(listed[0]) >= len(tiers) - len(listed)
