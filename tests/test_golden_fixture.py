"""An eight-row snapshot built on the rule boundaries, with every feature stated by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loyalist import schema as S
from loyalist.plans.features import build_features, clean_snapshot
from loyalist.plans.sql_reports import ideal_customer

# made-up customers chosen to sit on band, tier and imputation boundaries
ROWS = [
    (1, 18, "Male", "Clothing", 20.0, "Ohio", "Winter", 2.5, "No", "Store Pickup", "Yes", "Yes", 1, "Cash", "Annually"),
    (2, 29, " female ", "Clothing", 40.0, "Ohio", "Spring", 3.0, "No", "Free Shipping", "No", "No", 10, "Cash", "Every 3 Months"),
    (3, 30, "Male", "Clothing", 60.0, "Ohio", "Summer", None, "Yes", "Standard", "Yes", "Yes", 11, "Credit Card", "Monthly"),
    (4, 39, "Female", "Clothing", 80.0, "Utah", "Fall", 4.0, "No", "2-day shipping", "Yes", "No", 25, "Cash", "Fortnightly"),
    (5, 49, "Male", "Footwear", 30.0, "Utah", "Winter", 3.9, "No", "Express", "No", "No", 34, "Debit Card", "Quarterly"),
    (6, 59, "Male", "Footwear", 70.0, "Utah", "Spring", None, "yes", "Standard", "Yes", "Yes", 35, "Cash", "Monthly"),
    (7, 60, "Female", "Footwear", 90.0, "Iowa", "Summer", 5.0, "No", "Express", "Yes", "Yes", 40, "Credit Card", "bi-weekly"),
    (8, 70, "Male", "Outerwear", 100.0, "Iowa", "Fall", 4.1, "Yes", "Next Day Air", "No", "No", 50, "Cash", "Weekly"),
]

# id: rating, freq, band, ltv, tier, satisfaction, profile, urgency, (behavioural, commercial), segment, commitment, tenure
EXPECTED = {
    1: (2.5, 1, "18-29", 0.0, "Risk", -1, "Discount NonSubsribers", -1, (0, 0), "Promo-Driven Buyers", -0.075, "Q1 (Newest)"),
    2: (3.0, 4, "18-29", 0.1566, "Risk", 0, "Loyal NonSubscribers", 0, (0, 0), "Organic High-Value", 0.4, "Q1 (Newest)"),
    3: (3.0, 12, "30-39", 0.2821, "Low", 0, "Discount Subscriber", 1, (0, 0), "Promo-Driven Buyers", 0.375, "Q2"),
    4: (4.0, 26, "30-39", 0.555, "Normal", 1, "Loyal NonSubscribers", 2, (0, 0), "Organic High-Value", 0.55, "Q2"),
    5: (3.9, 4, "40-49", 0.3212, "Low", 0, "Loyal NonSubscribers", 3, (0, 1), "Organic High-Value", 0.625, "Q3"),
    6: (4.45, 12, "50-59", 0.5093, "Normal", 1, "Discount Subscriber", 1, (1, 0), "Growth Customers", 0.375, "Q3"),
    7: (5.0, 26, "60-70", 0.7087, "High", 1, "Discount NonSubsribers", 3, (1, 0), "Growth Customers", 0.225, "Q4 (Oldest)"),
    8: (4.1, 52, "60-70", 1.0, "High", 1, "Loyal Subscribers", 4, (1, 1), "Premium Loyalists", 1.0, "Q4 (Oldest)"),
}


@pytest.fixture(scope="module")
def features(spark):
    snapshot = spark.createDataFrame(ROWS, S.SNAPSHOT_SCHEMA)
    return {r["customer_id"]: r for r in build_features(clean_snapshot(snapshot)).collect()}


@pytest.mark.parametrize("cid", sorted(EXPECTED))
def test_features_on_boundaries(features, cid):
    r = features[cid]
    rating, freq, band, ltv, tier, sat, profile, urgency, loyal, segment, commitment, tenure = EXPECTED[cid]
    assert r["review_rating"] == pytest.approx(rating)
    assert (r["freq_score"], r["age_band"], r["ltv_tier"]) == (freq, band, tier)
    assert r["ltv_score"] == pytest.approx(ltv, abs=1e-12)
    assert (r["satisfaction_flag"], r["behavior_profile"], r["urgency_score"]) == (sat, profile, urgency)
    assert (r["is_loyal_behavioral"], r["is_loyal_commercial"]) == loyal
    assert r["segment"] == segment and r["tenure_quartile"] == tenure
    assert r["commitment_score"] == pytest.approx(commitment, abs=1e-12)


def test_labels_are_standardised(features):
    assert features[2]["gender"] == "Female"
    assert features[4]["shipping_type"] == "2-Day Shipping"
    assert features[7]["purchase_frequency"] == "Fortnightly"
    assert features[6]["subscription_status"] == "Yes" and features[6]["subscription_flag"] == 1


def test_unknown_labels_and_out_of_range_ages(spark):
    # made-up customers with labels outside every list and ages outside the bands
    rows = [
        (1, 17, "Male", "Clothing", 20.0, "Ohio", "Winter", 3.0, "No", "Drone", "No", "No", 5, "Cash", "Daily"),
        (2, 71, "Male", "Clothing", 30.0, "Ohio", "Winter", 4.0, "No", "Express", "No", "No", 6, "Cash", "Weekly"),
        (3, 40, "Male", "Clothing", 40.0, "Ohio", "Winter", 4.5, "No", "Express", "No", "No", 7, "Cash", "Monthly"),
        (4, 41, "Male", "Clothing", 50.0, "Ohio", "Winter", 2.0, "No", "Express", "No", "No", 8, "Cash", "Annually"),
        (5, 42, "Male", "Clothing", 60.0, "Ohio", "Winter", 3.5, "No", "Express", "No", "No", 9, "Cash", "Quarterly"),
    ]
    f = {r["customer_id"]: r for r in build_features(clean_snapshot(spark.createDataFrame(rows, S.SNAPSHOT_SCHEMA))).collect()}
    assert f[1]["freq_score"] is None and f[1]["ltv_score"] is None and f[1]["ltv_tier"] is None
    assert f[1]["urgency_score"] is None and f[1]["commitment_score"] is None
    assert f[1]["is_loyal_behavioral"] == 0
    assert f[1]["age_band"] is None and f[2]["age_band"] is None


def test_all_null_category_keeps_rating_null(spark):
    # made-up customers: one category has no rating at all
    rows = [
        (1, 30, "Male", "Outerwear", 20.0, "Ohio", "Winter", None, "No", "Express", "No", "No", 5, "Cash", "Weekly"),
        (2, 30, "Male", "Clothing", 30.0, "Ohio", "Winter", 4.0, "No", "Express", "No", "No", 15, "Cash", "Weekly"),
        (3, 30, "Male", None, 30.0, "Ohio", "Winter", None, "No", "Express", "No", "No", 25, "Cash", "Weekly"),
    ]
    f = clean_snapshot(spark.createDataFrame(rows, S.SNAPSHOT_SCHEMA))
    got = {r["customer_id"]: r["review_rating"] for r in f.collect()}
    assert got == {1: None, 2: 4.0, 3: None}


def test_repeated_quartile_edges_fail(spark):
    # made-up customers whose purchase history has repeated quartile edges
    rows = [(i, 30, "Male", "Clothing", 20.0 + i, "Ohio", "Winter", 4.0, "No", "Express", "No", "No", p, "Cash", "Weekly")
            for i, p in enumerate([1, 1, 1, 1, 2])]
    with pytest.raises(ValueError, match="repeated quantile edges"):
        build_features(clean_snapshot(spark.createDataFrame(rows, S.SNAPSHOT_SCHEMA)))


def test_quartile_bins_share_ties(spark):
    from loyalist.functions.numeric import bin_by_edges

    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 2, 3, 5, 8, 20]], "v double")
    q = df.agg(F.percentile("v", [0.25, 0.5, 0.75])).first()[0]
    assert q == [2.0, 2.5, 5.75]
    bins = [r[0] for r in df.select(bin_by_edges("v", q, ["1", "2", "3", "4"])).collect()]
    assert bins == ["1", "1", "1", "1", "3", "3", "4", "4"]


@pytest.mark.parametrize("loyal,expected", [(20, (0.0, 0.0)), (30, (0.0, 1.0)), (50, (0.5, 1.0))])
def test_loyalty_quantiles(spark, loyal, expected):
    df = spark.createDataFrame([(1 if i < loyal else 0,) for i in range(100)], "flag int")
    assert tuple(df.agg(F.percentile("flag", [0.5, 0.75])).first()[0]) == expected


def test_empty_ideal_cohort_gives_one_null_row(spark, small_dir):
    from loyalist import jobs

    f = jobs.build_customer_features(spark, small_dir).where(F.lit(False))
    rows = ideal_customer(f).collect()
    assert len(rows) == 1 and rows[0]["segment_label"] == "IDEAL CUSTOMER PROFILE"
    assert rows[0]["avg_spend"] is None and rows[0]["top_season"] is None
