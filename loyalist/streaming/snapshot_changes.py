"""Continuous maintenance of the customer snapshot from the change feed.

The feed is read with Spark's file source, one or more delivery batches per
micro-batch.  Each micro-batch is reduced to one winning event per customer
and written as a delta (work in proportion to the batch); every
``compact_every``-th micro-batch is instead merged, with the pending deltas,
into the next complete state version (one winning event per customer,
deletes kept as tombstones), so the whole state is rewritten only that often.
Readers merge the newest state with any deltas written after it.

Because the merge keeps the greatest event per customer, late deliveries
never overwrite newer changes, repeated deliveries change nothing, and a
micro-batch replayed after a restart writes the same delta again and leaves
the state as it was.  Optionally each micro-batch also refits the features
and publishes the dashboard headline figures; as the fits read every customer
several times, such a stream merges every micro-batch into the state first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loyalist import schema as S
from loyalist.plans.dashboard import dashboard_kpis
from loyalist.plans.features import build_features, clean_snapshot
from loyalist.plans.snapshot import (
    change_events,
    latest_events,
    live_rows,
    merge_events,
    merge_into_state,
    snapshot_events,
)
from loyalist.sources.versioned import EpochTable, VersionedTable

COMPACT_EVERY = 16

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
    + [T.StructField(c, S.ATTRIBUTE_TYPES[c]) for c in S.ATTRIBUTES]
)


def state_table(spark: SparkSession, table_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{table_dir}/snapshot_state")


def kpi_table(spark: SparkSession, table_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{table_dir}/dashboard_kpis")


def delta_table(spark: SparkSession, table_dir: str) -> EpochTable:
    return EpochTable(spark, f"{table_dir}/snapshot_deltas")


def pending_deltas(spark: SparkSession, table_dir: str) -> list[str]:
    """Paths of the deltas written after the newest state version."""
    covered = state_table(spark, table_dir).current_sequence()
    return [path for epoch, path in delta_table(spark, table_dir).epochs() if epoch + 1 > covered]


def current_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Winning event per customer: the newest state version merged with later deltas."""
    base, pending = state_table(spark, table_dir).read(), pending_deltas(spark, table_dir)
    return merge_events(base.unionByName(spark.read.parquet(*pending))) if pending else base


def current_snapshot_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained snapshot: live customers with their latest values and ``updated_at``."""
    return live_rows(current_state(spark, table_dir))


def published_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    return kpi_table(spark, table_dir).read()


def start(
    spark: SparkSession,
    snapshot: DataFrame,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    publish_kpis: bool = False,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the change-feed stream over a snapshot; the first run seeds the state from it."""
    state = state_table(spark, table_dir)
    deltas = delta_table(spark, table_dir)
    kpis = kpi_table(spark, table_dir)
    if state.current() is None:
        merge_into_state(spark, state, snapshot_events(snapshot), 0)
        if publish_kpis:
            _publish(spark, table_dir, kpis, 0)

    def apply_batch(batch: DataFrame, epoch: int) -> None:
        events = change_events(batch)
        if publish_kpis or (epoch + 1) % compact_every == 0:
            # Merged straight into the next state version, with any pending deltas.
            pending = pending_deltas(spark, table_dir)
            if pending:
                events = events.unionByName(spark.read.parquet(*pending))
            merge_into_state(spark, state, events, epoch + 1)
        else:
            deltas.write(latest_events(events), epoch)
        if publish_kpis:
            _publish(spark, table_dir, kpis, epoch + 1)

    stream = (
        spark.readStream.schema(CHANGE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _publish(spark: SparkSession, table_dir: str, kpis: VersionedTable, sequence: int) -> None:
    """Refit the features over the current state and publish the headline figures."""
    live = live_rows(current_state(spark, table_dir))
    figures = dashboard_kpis(build_features(clean_snapshot(live)))
    kpis.write(figures, sequence)
