"""Change-feed merge, refreshed features and feed audit."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loyalist import jobs
from loyalist.plans import snapshot as snap
from loyalist.plans.snapshot import SNAPSHOT_SQL
from loyalist.schema import ATTRIBUTES
from tests.compare import assert_same


@pytest.mark.parametrize("name", sorted(SNAPSHOT_SQL))
def test_matches_reference_sql(spark, medium_dir, name):
    assert_same(getattr(jobs, name)(spark, medium_dir), medium_dir, SNAPSHOT_SQL[name])


def _changes(spark, rows):
    cols = ", ".join(f"{c} {t}" for c, t in [
        ("customer_id", "long"), ("change_type", "string"), ("changed_at", "timestamp"),
        ("delivered_at", "timestamp"), ("batch_id", "long"), ("age", "int")])
    df = spark.createDataFrame(rows, cols)
    for c in ATTRIBUTES:
        if c != "age":
            df = df.withColumn(c, F.lit(None).cast("string" if c not in (
                "purchase_amount", "review_rating", "previous_purchases") else (
                "int" if c == "previous_purchases" else "double")))
    return df


def test_late_and_repeated_changes(spark):
    t = [dt.datetime(2026, 1, d) for d in range(1, 8)]
    # made-up feed: customer 1 changes late and out of order; customer 2 is deleted, then a stale upsert arrives
    rows = [
        (1, "upsert", t[3], t[3], 0, 40),
        (1, "upsert", t[3], t[3], 0, 40),
        (1, "upsert", t[1], t[5], 1, 20),
        (2, "delete", t[4], t[4], 0, None),
        (2, "upsert", t[2], t[6], 2, 33),
    ]
    changes = _changes(spark, rows)
    base = changes.select("customer_id", F.lit(t[0]).alias("loaded_at"), *ATTRIBUTES).limit(0)
    out = {r["customer_id"]: r for r in snap.refresh_snapshot_from_changes(base, changes).collect()}
    assert set(out) == {1} and out[1]["age"] == 40 and out[1]["updated_at"] == t[3]
    audit = {r["batch_id"]: r.asDict() for r in snap.change_feed_audit(changes).collect()}
    assert audit[0] == {"batch_id": 0, "changes": 3, "repeats": 1, "late": 0, "deletes": 1}
    assert audit[1]["late"] == 1 and audit[2]["late"] == 1


def test_merge_is_idempotent(spark, scratch_dir):
    from loyalist.sources.versioned import VersionedTable

    t = dt.datetime(2026, 2, 1)
    changes = _changes(spark, [(5, "upsert", t, t, 0, 50), (6, "delete", t, t, 0, None)])
    table = VersionedTable(spark, f"{scratch_dir}/state")
    snap.merge_into_state(spark, table, snap.change_events(changes), 1)
    once = sorted(map(tuple, snap.live_rows(table.read()).collect()))
    snap.merge_into_state(spark, table, snap.change_events(changes), 2)
    assert sorted(map(tuple, snap.live_rows(table.read()).collect())) == once
    assert table.current_sequence() == 2


def test_audit_shuffles_whole_rows_once(spark, small_dir):
    plan = jobs.change_feed_audit(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Aggregate [" in line and "purchase_amount" in line for line in plan.splitlines()) == 1
    assert not any("Window" in line and "purchase_amount" in line for line in plan.splitlines())
