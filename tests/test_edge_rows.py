"""Reports over made-up rows that the delivered tables don't hold."""

from pyspark.sql import functions as F

from loyalist import jobs
from loyalist.functions.numeric import minmax_scale
from loyalist.operators.profile import crosstab_margins
from loyalist.plans import dashboard, notebook_reports, sql_reports
from loyalist.sources.snapshot_files import strip_carriage_return

COLUMNS = ("customer_id long, location string, ltv_tier string, purchase_amount double, discount_flag int, "
           "promo_flag int, ltv_score double, review_rating double, is_loyal_behavioral int")


def features(spark, rows):
    return spark.createDataFrame([(k, *row, 0, 0.5, 4.0, 1) for k, row in enumerate(rows)], COLUMNS)


def test_revenue_at_risk_is_zero_without_discounts_and_holds_large_totals(spark):
    f = features(spark, [("Ohio", "Low", 40.0, 0), ("Ohio", "High", 3e14, 1), ("Ohio", "High", 1e14, 0), ("Ohio", None, None, 0)])
    found = {r["ltv_tier"]: r for r in sql_reports.revenue_at_risk(f).collect()}
    assert (found["Low"]["revenue_at_risk_usd"], found["Low"]["promo_revenue_pct"]) == (0.0, 0.0)
    assert (found["High"]["revenue_at_risk_usd"], found["High"]["promo_revenue_pct"]) == (3e14, 75.0)
    assert found[None]["promo_revenue_pct"] is None


def test_opportunity_of_a_location_with_a_large_mean(spark):
    f = features(spark, [("Ohio", "Low", 150_000.0, 0), ("Ohio", "Low", 150_000.0, 1)])
    assert sql_reports.geo_opportunity(f).first()["organic_opportunity_score"] == 75_000.0
    assert dashboard.geo_opportunity_panel(f).first()["organic_opportunity_score"] == 75_000.0


def test_dashboard_of_no_customers(spark):
    row = dashboard.dashboard_kpis(features(spark, [("Ohio", "Low", 1.0, 0)]).limit(0)).first()
    assert row["total_customers"] == 0 and row["discount_pct"] is None


def test_crosstab_takes_any_label(spark):
    df = spark.createDataFrame([("N.A.", "x`y"), ("N.A.", "b"), ("a", "b"), (None, "b")], "p string, q string")
    cells = {(r["p"], r["q"]): r["customers"] for r in crosstab_margins(df, "p", "q").collect()}
    assert cells == {("N.A.", "x`y"): 1, ("N.A.", "b"): 1, ("a", "b"): 1, ("a", "x`y"): 0, ("N.A.", "Total"): 2,
                     ("a", "Total"): 1, ("Total", "b"): 2, ("Total", "x`y"): 1, ("Total", "Total"): 3}


def test_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("a\r\r",), ("a\r\n",), ("a\r",)], "line string").select(strip_carriage_return(F.col("line")))
    assert [r[0] for r in lines.collect()] == ["a\r", "a\r\n", "a"]


def test_nan_is_missing_when_scaled(spark):
    rows = spark.createDataFrame([(float("nan"),), (5.0,)], "x double").select(minmax_scale("x", 0.0, 10.0)).collect()
    assert [r[0] for r in rows] == [None, 0.5]


def test_migration_tells_absent_from_unlabelled(spark):
    table = lambda rows: spark.createDataFrame(rows, "customer_id long, ltv_tier string")
    moved = notebook_reports.tier_migration(table([(1, None), (2, "Low")]), table([(1, None), (3, None)])).collect()
    assert {(r["ltv_tier_before"], r["ltv_tier_after"], r["in_before"], r["in_after"]) for r in moved} == {
        (None, None, True, True), ("Low", None, True, False), (None, None, False, True)}


def test_the_registered_name_follows_the_last_build(spark, small_dir, medium_dir):
    for folder in (small_dir, medium_dir, small_dir):
        expected = jobs.build_customer_features(spark, folder).count()
        assert spark.table("customer_features").count() == expected
