"""The regular run over rows, changes and files, and the drift of delivered files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loyalist import jobs
from loyalist.plans import deliveries, drift
from loyalist.plans.features import CUSTOMER_FEATURES_CTES
from loyalist.plans.sql_text import with_ctes
from loyalist.schema import ATTRIBUTES, ATTRIBUTE_TYPES, FEATURE_COLUMNS
from loyalist.sources.named_tables import NamedTable
from tests.compare import assert_same
from tests.test_history import ATTRIBUTE_DDL, changed, day, loaded


def delivered(spark, rows):
    """Made-up accepted lines from ``(file_name, line_no, customer_id, {attribute: value})``."""
    return spark.createDataFrame(
        [(f, n, c, *(v.get(a) for a in ATTRIBUTES)) for f, n, c, v in rows],
        f"file_name string, line_no int, customer_id long, {ATTRIBUTE_DDL}")


ROWS = [(1, day(1, 5), {"age": 30}), (2, day(1, 5), {"age": 40, "source_file": "a"}), (2, day(1, 5), {"age": 39, "source_file": "b"})]
CHANGES = [(3, day(2, 1), None), (4, day(2, 1), {"age": 60})]
LINES = [("snapshot_20260105_a", 2, 1, {"age": 31}), ("snapshot_20260106_a", 9, 2, {"age": 41}), ("snapshot_20260106_b", 2, 2, {"age": 42}),
         ("snapshot_20260106_b", 3, 2, {"age": 43}), ("snapshot_20260131_a", 2, 3, {"age": 50}), ("snapshot_20260202_a", 2, 5, {"age": 70})]


def test_latest_event_of_any_source_counts_in_any_order(spark, tmp_path):
    runs = [[(ROWS, CHANGES, LINES)], [([], [], LINES[3:]), ([], CHANGES, []), (ROWS[:2], [], LINES[:3]), (ROWS[2:], [], [])]]
    for k, parts in enumerate(runs):
        table = NamedTable(spark, f"file://{tmp_path}/{k}", "some_events")
        for rows, changes, lines in parts:
            live = deliveries.merge_base(table, deliveries.base_events(loaded(spark, rows), changed(spark, changes), delivered(spark, lines)))
        assert sorted((r["customer_id"], r["age"]) for r in live.collect()) == [(1, 30), (2, 43), (4, 60), (5, 70)]


def test_day_of_a_file_whatever_the_time_zone(spark):
    names = spark.createDataFrame([("snapshot_20260214_x.csv",), ("snapshot_20261399.csv",), ("other.csv",)], "n string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = [r[0] for r in names.select(F.unix_timestamp(deliveries.file_instant("n"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == [int(dt.datetime(2026, 2, 14, tzinfo=dt.timezone.utc).timestamp()), None, None]


def test_published_features_match_sql_and_last(spark, small_dir):
    found = jobs.publish_customer_features(spark, small_dir)
    assert found.columns == FEATURE_COLUMNS
    assert_same(found, small_dir, deliveries.PUBLISHED_FEATURES_SQL, rel=1e-7)
    again = jobs.publish_customer_features(spark, small_dir)
    assert again.inputFiles() == found.inputFiles()  # nothing new, nothing written
    assert spark.newSession().table("published_customer_features").count() == found.count()
    assert spark.table("set_aside_lines").columns == ["file_name", "line_no", "line", "reason"]


def test_drift_by_hand(spark):
    base = loaded(spark, [(k, day(1, 1), {"age": a, "gender": g}) for k, (a, g) in enumerate([(20, "Male"), (30, " male"), (40, "Female"), (50, None)])])
    lines = delivered(spark, [("a", 2, 1, {"age": 25, "gender": "MALE"}), ("a", 3, 1, {"age": 60, "gender": "Other"}), ("a", 4, 1, {})])
    files = spark.createDataFrame([("a", 3, 1), ("b", 0, 2)], "file_name string, accepted long, rejected long")
    found = {(r["file_name"], r["attribute"]): tuple(r)[2:] for r in drift.delivery_drift(base, lines, files).collect()}
    assert len(found) == 2 * len(ATTRIBUTE_TYPES) - 2
    rounded = lambda row: tuple(None if v is None else round(v, 6) for v in row)
    assert rounded(found["a", "gender"]) == (3, 1, 0.333333, 0.25, 0.5)
    assert rounded(found["a", "age"]) == (3, 1, 0.333333, 0.0, 0.5)  # at 50, all of the base and half of the file
    assert rounded(found["a", "season"]) == (3, 1, 1.0, 1.0, None) and rounded(found["b", "age"]) == (0, 2, None, 0.0, None)


def test_drift_matches_sql(spark, small_dir):
    assert_same(jobs.delivery_drift(spark, small_dir), small_dir, with_ctes(CUSTOMER_FEATURES_CTES, drift.DELIVERY_DRIFT_SQL))


def test_drift_standardises_distinct_labels_only(spark, monkeypatch):
    plans, write = [], drift.write_version

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, *args)

    monkeypatch.setattr(drift, "write_version", noted)
    base = loaded(spark, [(k, day(1, 1), {"gender": g, "purchase_frequency": f}) for k, (g, f) in enumerate([("Male", "Fortnightly"), (" male", "bi-weekly")])])
    counts = drift._value_counts(base).where("attribute in ('gender', 'purchase_frequency')").collect()
    assert sorted((r["attribute"], r["n"]) for r in counts) == [("gender", 2), ("purchase_frequency", 2)]
    assert "regexp_replace" not in plans[0].rsplit("Exchange hashpartitioning", 1)[1]
