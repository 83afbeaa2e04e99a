"""Customer versions, monthly editions of the feature table, and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loyalist import jobs
from loyalist.plans.features import build_features, clean_snapshot
from loyalist.schema import ATTRIBUTES, ATTRIBUTE_TYPES, FEATURE_COLUMNS
from loyalist.sources.named_tables import NamedTable, attach_tables

ATTRIBUTE_DDL = ", ".join(f"{c} {ATTRIBUTE_TYPES[c].simpleString()}" for c in ATTRIBUTES)


def day(month, d):
    return dt.datetime(2026, month, d)


def loaded(spark, rows):
    """Loaded rows from ``(customer_id, loaded_at, {attribute: value})``."""
    return spark.createDataFrame(
        [(c, t, v.get("source_file", "a"), *(v.get(a) for a in ATTRIBUTES)) for c, t, v in rows],
        f"customer_id long, loaded_at timestamp, source_file string, {ATTRIBUTE_DDL}")


def changed(spark, rows):
    """Changes from ``(customer_id, changed_at, {attribute: value} or None for a delete)``, each delivered a day later."""
    return spark.createDataFrame(
        [(c, "delete" if v is None else "upsert", t, t + dt.timedelta(days=(v or {}).get("late", 1)), *((v or {}).get(a) for a in ATTRIBUTES))
         for c, t, v in rows],
        f"customer_id long, change_type string, changed_at timestamp, delivered_at timestamp, {ATTRIBUTE_DDL}")


def short(found):
    return sorted((r["customer_id"], r["age"], r["valid_from"], r["valid_to"]) for r in found.collect())


# made-up customers: 1 changes and repeats a version, 2 leaves and comes back, 3 has several events at one instant
ROWS = [(1, day(1, 5), {"age": 30, "review_rating": float("nan")}), (1, day(1, 5), {"age": 30, "review_rating": float("nan")}),
        (1, day(3, 5), {"age": 30, "review_rating": float("nan")}), (2, day(1, 9), {"age": 40}),
        (3, day(2, 1), {"age": 50, "source_file": "a"}), (3, day(2, 1), {"age": 51, "source_file": "b"})]
CHANGES = [(2, day(2, 3), None), (2, day(4, 2), {"age": 41}), (3, day(4, 1), {"age": 60}), (3, day(4, 1), {"age": 59, "late": 3}),
           (4, day(1, 1), None)]
LATE = [(1, day(2, 10), {"age": 31})]


def test_editions_equal_the_feature_job_over_each_month(spark, medium_dir):
    editions = jobs.customer_feature_history(spark, medium_dir)
    assert editions.columns == ["month", *FEATURE_COLUMNS]
    history = jobs.customer_history(spark, medium_dir)
    months = sorted(r[0] for r in editions.select("month").distinct().collect())
    assert months == [dt.date(2026, m, 1) for m in range(months[0].month, months[-1].month + 1)]
    for month in (months[1], months[-1]):
        end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
        then = history.where((F.col("valid_from") < end) & (F.col("valid_to").isNull() | (F.col("valid_to") >= end)))
        expected = build_features(clean_snapshot(then))
        found = editions.where(F.col("month") == month).drop("month")
        assert found.count() == expected.count() > 100
        assert found.exceptAll(expected).count() == 0


def test_names_last_for_later_sessions_and_are_switched_whole(spark, tmp_path):
    table = NamedTable(spark, f"file://{tmp_path}", "kept_for_later")
    table.replace(spark.range(3))
    reading = spark.newSession().table("kept_for_later")
    table.replace(spark.range(5))
    assert reading.count() == 3 and spark.newSession().table("kept_for_later").count() == 5
    spark.sql("DROP VIEW kept_for_later")  # as in a session with an empty catalogue
    assert attach_tables(spark, f"file://{tmp_path}") == ["kept_for_later"]
    assert spark.table("kept_for_later").count() == 5


def test_presence_adds_up_to_the_editions(spark, medium_dir):
    retained = jobs.promo_retention(spark, medium_dir).groupBy("month").agg(F.sum("retained").alias("n"))
    editions = jobs.customer_feature_history(spark, medium_dir).groupBy("month").agg(F.count("*").alias("n"))
    assert sorted(retained.collect()) == sorted(editions.collect())
