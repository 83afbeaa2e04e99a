"""Exploratory analyses and dashboard datasets against their DuckDB reference statements."""

from __future__ import annotations

import pytest

from loyalist import jobs
from loyalist.plans import dashboard
from loyalist.plans.features import CUSTOMER_FEATURES_CTES
from loyalist.plans.notebook_reports import NOTEBOOK_REPORTS_SQL
from loyalist.plans.sql_text import with_ctes
from loyalist.plans import notebook_reports
from tests.compare import assert_same

DASHBOARD = {
    "dashboard_kpis": dashboard.DASHBOARD_KPIS_SQL,
    "customer_distribution": dashboard.CUSTOMER_DISTRIBUTION_SQL,
    "promo_vs_loyalty": dashboard.PROMO_VS_LOYALTY_SQL,
    "geo_opportunity_panel": dashboard.GEO_OPPORTUNITY_PANEL_SQL,
    "category_funnel": dashboard.CATEGORY_FUNNEL_SQL,
}
CASES = {**NOTEBOOK_REPORTS_SQL, **DASHBOARD}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, medium_dir, name):
    job = getattr(jobs, name)
    assert_same(job(spark, medium_dir), medium_dir, with_ctes(CUSTOMER_FEATURES_CTES, CASES[name]))


def test_shares_sum_to_100(spark, medium_dir):
    rows = jobs.customer_distribution(spark, medium_dir).collect()
    assert abs(sum(r["share_pct"] for r in rows) - 100.0) < 1e-9
    for r in jobs.category_funnel(spark, medium_dir).groupBy("category").sum("share_pct").collect():
        assert abs(r[1] - 100.0) < 1e-9


def test_fixed_label_lists_are_complete(spark, medium_dir):
    assert jobs.behavior_profile_summary(spark, medium_dir).count() == 4
    assert jobs.segment_revenue(spark, medium_dir).count() == 5
    assert jobs.shipping_distribution(spark, medium_dir).count() == 6
    assert jobs.frequency_distribution(spark, medium_dir).count() == 5
    assert jobs.promo_by_tenure(spark, medium_dir).count() == 4


def test_equal_locations_tie_in_any_order_of_rows(spark):
    # made-up amounts whose double sums depend on their order
    amounts = {"a": [0.1, 0.2, 0.3], "b": [0.3, 0.2, 0.1], "c": [0.2, 0.3, 0.1]}
    rows = [(place, x, 0, 1) for place, xs in amounts.items() for x in xs]
    f = spark.createDataFrame(rows, "location string, purchase_amount double, promo_flag int, previous_purchases int").coalesce(1)
    ranked = notebook_reports.geo_spend_extremes(f).where("side = 'top'").orderBy("rank").collect()
    assert [r["location"] for r in ranked] == ["a", "b", "c"]
    assert {r["quadrant"] for r in notebook_reports.geo_quadrants(f).collect()} == {"Low Spend, Promo-Dependent"}
