"""Growth, the effect of promo codes, promo-dependent profiles and running totals."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loyalist import jobs
from loyalist.operators.running import running_totals
from loyalist.plans import promo_profiles
from loyalist.plans.features import CUSTOMER_FEATURES_CTES
from loyalist.plans.sql_text import with_ctes
from tests.compare import assert_same

EDITION_DDL = ("month date, customer_id long, promo_flag int, purchase_amount double, subscription_flag int, category string, "
               "purchase_frequency string, tenure_quartile string")


def editions(spark, rows):
    """Made-up monthly rows from ``(month, customer_id, promo_flag, purchase_amount, category)``."""
    return spark.createDataFrame([(dt.date(2026, m, 1), c, p, a, 1, k, None, None) for m, c, p, a, k in rows], EDITION_DDL)


def test_profiles_by_hand(spark):
    # made-up customers with two known traits
    rows = [("Female", "West", 1)] * 3 + [("Female", "East", 0)] * 3 + [("Male", "West", 0)] * 2 + [("Male", None, 1)] * 2
    known = spark.createDataFrame(rows, "gender string, location string, promo_flag int")
    f = known.withColumns({t: F.lit(None).cast("string") for t in promo_profiles.TRAITS if t not in known.columns})
    found = promo_profiles.promo_dependent_profiles(f, min_share=0.3)
    assert {(r["gender"], r["location"]): (r["customers"], round(r["promo_rate"], 6), round(r["gain"], 6)) for r in found.collect()} == {
        ("Female", None): (6, 0.5, 0.0), ("Male", None): (4, 0.5, 0.0), (None, "West"): (5, 0.6, 0.1), (None, "East"): (3, 0.0, -0.5),
        ("Female", "West"): (3, 1.0, 0.4), ("Female", "East"): (3, 0.0, -0.5)}
    assert promo_profiles.promo_dependent_profiles(f.limit(0)).count() == 0


def test_profiles_match_sql(spark, small_dir):
    sql = with_ctes(CUSTOMER_FEATURES_CTES, promo_profiles.PROMO_DEPENDENT_PROFILES_SQL)
    assert_same(jobs.promo_dependent_profiles(spark, small_dir), small_dir, sql)


def test_running_totals_use_many_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(5000).select((F.col("id") % 2).alias("g"), F.col("id").alias("v"), (F.col("id") % 7).alias("w"))
        found = running_totals(rows, ["g"], "v", "w").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sums = [0, 0]
    for r in sorted(found, key=lambda r: r["v"]):
        sums[r["g"]] += r["w"]
        assert r["upto"] == sums[r["g"]]
    assert len(found) == 5000 and {(r["g"], r["whole"]) for r in found} == {(0, sums[0]), (1, sums[1])}
