"""Plan checks: reports stay in the JVM, read only their columns, and combine map-side."""

from __future__ import annotations

import re

import pytest

from loyalist import jobs
from loyalist.plans.snapshot import change_events, current_snapshot, latest_events, merge_events, merge_repeated, snapshot_events
from loyalist.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    "loyalty_by_segment", "territory_flags", "revenue_by_tier", "segment_profile", "geo_quadrants",
    "dashboard_kpis", "category_funnel", "value_counts", "kde_density", "box_stats", "history_ecdf",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_report_plans(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.loyalty_by_segment(spark, small_dir))
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    read = {part.split("#")[0] for part in columns.split(",")}
    assert read == {
        "segment", "purchase_amount", "previous_purchases", "ltv_score", "commitment_score",
        "discount_flag", "review_rating",
    }


def test_filter_reaches_scan(spark, small_dir):
    plan = _plan(jobs.ideal_customer_locations(spark, small_dir))
    pushed = plan.split("PushedFilters: [", 1)[1]
    assert pushed.startswith("IsNotNull(ltv_tier), IsNotNull(is_loyal_behavioral), EqualTo(ltv_tier,High)")


def test_dedup_limits_each_customer_before_the_shuffle(spark, small_dir):
    rows = read_table(spark, small_dir, "shopper_rows")
    plan = _plan(current_snapshot(rows))
    below_shuffle = plan.split("Exchange hashpartitioning(customer_id", 1)[1]
    assert "WindowGroupLimit" in below_shuffle
    # the merge over the snapshot reuses its partitioning by customer
    plan = _plan(latest_events(snapshot_events(current_snapshot(rows))))
    assert plan.count("Exchange hashpartitioning(customer_id") == 1


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    rows = read_table(spark, small_dir, "shopper_rows")
    one = sorted(map(tuple, current_snapshot(rows.repartition(1)).collect()), key=lambda r: r[0])
    many = sorted(map(tuple, current_snapshot(rows.repartition(13)).collect()), key=lambda r: r[0])
    assert len(one) == len(many)
    assert [r[0] for r in one] == [r[0] for r in many]


def test_statistics_read_the_feature_table_once_per_pass(spark, small_dir):
    # all six box-plot combinations share the quartile pass and the whisker pass
    assert 1 <= _plan(jobs.box_stats(spark, small_dir)).count("FileScan parquet") <= 2
    kde = _plan(jobs.kde_density(spark, small_dir))
    assert 1 <= kde.count("FileScan parquet") <= 3
    # no group's values are gathered into one row
    assert "collect_list" not in kde


@pytest.mark.parametrize("most_sent", [0, 10])
def test_merging_repeated_customers_keeps_one_row_of_each(spark, small_dir, most_sent):
    kept = read_table(spark, small_dir, "shopper_rows").limit(40).localCheckpoint()
    unknown = kept.limit(3).selectExpr("cast(null AS bigint) AS customer_id", *[f"`{c}`" for c in kept.columns[1:]])
    rows = kept.unionByName(kept.limit(5).localCheckpoint()).unionByName(unknown.localCheckpoint())
    found, expected = merge_repeated(rows, most_sent), current_snapshot(rows)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_merging_events_moves_only_those_of_changed_customers(spark, small_dir):
    rows, changes = (read_table(spark, small_dir, t) for t in ("shopper_rows", "shopper_changes"))
    events = snapshot_events(current_snapshot(rows).localCheckpoint()).unionByName(change_events(changes))
    found, expected = merge_events(events), latest_events(events)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    moved = _plan(found).split("Exchange hashpartitioning(customer_id")[1:]
    assert len(moved) == 1 and "LeftSemi" in moved[0]
