"""Properties of the feature table and shares that hold whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from loyalist import jobs
from loyalist.plans.features import build_features, clean_snapshot
from loyalist.plans.snapshot import current_snapshot
from loyalist.schema import TIER_LABELS
from loyalist.sources.tables import read_table


def test_one_feature_row_per_current_customer(spark, medium_dir):
    f = jobs.build_customer_features(spark, medium_dir)
    snap = jobs.current_snapshot(spark, medium_dir)
    assert f.count() == snap.count() == f.select("customer_id").distinct().count()


def test_tier_is_monotone_in_score(spark, medium_dir):
    f = jobs.build_customer_features(spark, medium_dir).where(F.col("ltv_score").isNotNull())
    ranges = {r["ltv_tier"]: (r["lo"], r["hi"]) for r in
              f.groupBy("ltv_tier").agg(F.min("ltv_score").alias("lo"), F.max("ltv_score").alias("hi")).collect()}
    for lower, upper in zip(TIER_LABELS[:-1], TIER_LABELS[1:]):
        assert ranges[lower][1] < ranges[upper][0]


def test_shares_sum_to_100(spark, medium_dir):
    for job, col in [(jobs.segment_revenue, "share_pct"), (jobs.satisfaction_summary, "pct"),
                     (jobs.segment_migration, "share_pct")]:
        total = job(spark, medium_dir).agg(F.sum(col)).first()[0]
        assert abs(total - 100.0) < 1e-9
    mix = jobs.segment_category_mix(spark, medium_dir).groupBy("segment").agg(F.sum("pct").alias("s"))
    for row in mix.where(F.col("s").isNotNull()).collect():
        assert abs(row["s"] - 100.0) < 1e-9


def test_features_do_not_depend_on_partitioning(spark, small_dir):
    rows = read_table(spark, small_dir, "shopper_rows")
    a = build_features(clean_snapshot(current_snapshot(rows.repartition(1))))
    b = build_features(clean_snapshot(current_snapshot(rows.repartition(7, "location"))))
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
