"""The change-feed stream with delayed compaction and a restart ends at the batch merge."""

from __future__ import annotations

import os
import tempfile

from loyalist.plans import snapshot as merging
from loyalist.plans.snapshot import refresh_snapshot_from_changes
from loyalist.sources.tables import read_table
from loyalist.streaming import snapshot_changes


def test_reading_the_state_moves_only_changed_customers(spark, small_dir, scratch_dir):
    table = f"{scratch_dir}/state-with-delta"
    base = merging.snapshot_events(merging.current_snapshot(read_table(spark, small_dir, "shopper_rows")))
    changes = merging.change_events(read_table(spark, small_dir, "shopper_changes"))
    merging.merge_into_state(spark, snapshot_changes.state_table(spark, table), base, 0)
    snapshot_changes.delta_table(spark, table).write(merging.latest_events(changes), 0)
    found, expected = snapshot_changes.current_state(spark, table), merging.latest_events(base.unionByName(changes))
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    moved = found._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(customer_id")[1:]
    assert len(moved) == 1 and "LeftSemi" in moved[0]
