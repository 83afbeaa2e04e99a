"""Snapshot maintenance: current rows per customer, change-feed merge and audit.

The current row and the merge pick one winning row per ``customer_id`` with
``row_number() = 1`` over a window ordered on every column.  Spark plans this
as a group limit applied on each task before the shuffle and again after it,
so a customer that is delivered millions of times still sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalist.schema import ATTRIBUTES
from loyalist.sources.tables import small_scans, workspace, write_version

SNAPSHOT_ORDER_KEYS = ["loaded_at", "source_file"]
# Marks that are sent to all tasks (some 200 MB in each executor); with more repeated customers than that, several share one.
MOST_SENT = 4_000_000


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order``, compared column by column.

    Each column compares null lowest and NaN highest; rows equal in every
    ordering column are interchangeable.
    """
    by = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(by)).where(F.col("_rank") == 1).drop("_rank")


def current_snapshot(rows: DataFrame) -> DataFrame:
    """One row per customer: the delivery with the greatest ``loaded_at``.

    Ties on ``loaded_at`` go to the greatest ``source_file``; any remaining tie
    is broken by the row's other values so the result is deterministic.  Values
    are returned untouched.
    """
    rest = [c for c in rows.columns if c not in ("customer_id", *SNAPSHOT_ORDER_KEYS)]
    return latest_per_key(rows, "customer_id", [*SNAPSHOT_ORDER_KEYS, *rest]).select(*rows.columns)


def apart_by_repetition(rows: DataFrame, most_sent: int = MOST_SENT) -> tuple[DataFrame, DataFrame]:
    """Rows of customers who have one row each, and the rows of all others.

    Repeated customers are found from their identifiers alone.  Each sets three
    of the 64 bits of a mark chosen by its hash, and every task tests its rows
    against these marks.  So no whole row is moved to tell them apart, however many
    customers are repeated.  A few customers with one row find their bits set by
    others; they are among the second rows, which are therefore to be compared as usual.
    """
    place = F.pmod(F.xxhash64("customer_id"), F.lit(max(1, most_sent)).cast("long"))
    own = F.expr(" | ".join(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(customer_id), {k}) & 63 AS int))" for k in (40, 46, 52)))
    several = rows.groupBy("customer_id").agg(F.count("*").alias("n")).where("n > 1")
    marks = several.groupBy(place.alias("_place")).agg(F.bit_or(own).alias("_mark"))
    sent = F.broadcast(rows.sparkSession.read.parquet(write_version(marks, workspace(rows.sparkSession), "repeated_customers")))
    marked = (place == F.col("_place")) & (F.col("_mark").bitwiseAND(own) == own)
    return rows.join(sent, marked, "left_anti"), rows.join(sent, marked, "left_semi")


def merge_repeated(rows: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """The rows of :func:`current_snapshot`, for tables in which most customers have one row.

    Only customers with several rows have anything to compare; everyone else's
    row stays with the task that reads it, so most whole rows are neither sorted
    nor moved.
    """
    single, several = apart_by_repetition(rows, most_sent)
    return single.unionByName(current_snapshot(several))


def _event_key(time: str, is_change: int | str, is_delete, delivered: str) -> list:
    return [
        F.col(time).alias("event_time"),
        (F.lit(is_change) if isinstance(is_change, int) else F.col(is_change)).alias(
            "is_change"
        ),
        is_delete.alias("is_delete"),
        F.col(delivered).alias("delivered_at"),
    ]


def snapshot_events(snapshot: DataFrame, *also: str) -> DataFrame:
    """The current snapshot as merge events: each row an upsert at ``loaded_at``; columns in ``also`` are kept."""
    return snapshot.select(
        "customer_id",
        *_event_key("loaded_at", 0, F.lit(0), "loaded_at"),
        *also,
        *ATTRIBUTES,
    )


def change_events(changes: DataFrame) -> DataFrame:
    """Change-feed rows as merge events at ``changed_at``; exact repeats collapse."""
    return changes.select(
        "customer_id",
        *_event_key(
            "changed_at",
            1,
            F.when(F.col("change_type") == "delete", 1).otherwise(0),
            "delivered_at",
        ),
        *ATTRIBUTES,
    )


def latest_events(events: DataFrame) -> DataFrame:
    """Per customer, the winning event.

    The greatest event time wins; on a tie a change beats a snapshot row, a
    delete beats an upsert, then the later delivery wins.  The result does not
    depend on the order or grouping in which events arrive, and applying the
    same events twice changes nothing.
    """
    key = ["event_time", "is_change", "is_delete", "delivered_at", *ATTRIBUTES]
    return latest_per_key(events, "customer_id", key).select("customer_id", *key)


def merge_events(events: DataFrame) -> DataFrame:
    """The rows of :func:`latest_events`; the event of a customer who has no other stays where it is read."""
    single, several = apart_by_repetition(events)
    latest = latest_events(several)
    return single.select(*latest.columns).unionByName(latest)


def live_rows(state: DataFrame) -> DataFrame:
    """Snapshot rows of the customers whose winning event is an upsert."""
    return state.where(F.col("is_delete") == 0).select(
        "customer_id", *ATTRIBUTES, F.col("event_time").alias("updated_at")
    )


def refresh_snapshot_from_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change feed to the current snapshot as upserts and deletes."""
    state = latest_events(snapshot_events(snapshot).unionByName(change_events(changes)))
    return live_rows(state)


def change_feed_audit(changes: DataFrame) -> DataFrame:
    """Per delivery batch: changes, repeated deliveries, late changes and deletes.

    A row repeats when every column but ``batch_id`` equals a row of an earlier
    batch, or of the same batch earlier on; the first copy is not a repeat.  A
    non-repeated change is late when an earlier batch already held a newer
    change for the same customer.
    """
    content = [c for c in changes.columns if c != "batch_id"]
    # the one shuffle of whole rows; all else moves a few narrow columns
    firsts = changes.groupBy(*content).agg(F.min("batch_id").alias("batch_id")).select(
        "customer_id", "batch_id", "changed_at", "change_type"
    )
    per_batch_newest = changes.groupBy("customer_id", "batch_id").agg(
        F.max("changed_at").alias("batch_newest"), F.count(F.lit(1)).alias("changes")
    )
    earlier = Window.partitionBy("customer_id").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior = per_batch_newest.select(
        "customer_id", "batch_id", "changes", F.max("batch_newest").over(earlier).alias("prior_newest")
    )
    first_counts = firsts.join(prior, ["customer_id", "batch_id"], "left").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("firsts"),
        F.count_if(F.col("changed_at") < F.col("prior_newest")).alias("late"),
        F.count_if(F.col("change_type") == "delete").alias("deletes"),
    )
    totals = prior.groupBy("batch_id").agg(F.sum("changes").alias("changes"))
    return totals.join(first_counts, "batch_id", "left").select(
        F.col("batch_id").cast("bigint"),
        F.col("changes").cast("bigint"),
        (F.col("changes") - F.coalesce("firsts", F.lit(0))).cast("bigint").alias("repeats"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
        F.coalesce("deletes", F.lit(0)).cast("bigint").alias("deletes"),
    )


# ---------------------------------------------------------------- maintained snapshot


def merge_into_state(spark, table, events: DataFrame, sequence: int) -> str:
    """Merge events into the newest complete state version and write the next one.

    The state keeps one winning event per customer, deletes included, so a
    late change older than a delete cannot bring the customer back.  Merging
    the same events twice gives the same state.
    """
    current = table.read()
    merged = events if current is None else current.unionByName(events)
    with small_scans(spark):
        return table.write(merge_events(merged), sequence)


def _statements() -> dict[str, str]:
    attrs = ", ".join(ATTRIBUTES)
    attr_order = ", ".join(f"{c} DESC NULLS LAST" for c in ATTRIBUTES)
    events = f"""
events AS (
  SELECT customer_id, loaded_at AS event_time, 0 AS is_change, 0 AS is_delete, loaded_at AS delivered_at, {attrs}
  FROM current_rows
  UNION ALL
  SELECT DISTINCT customer_id, changed_at, 1, CASE WHEN change_type = 'delete' THEN 1 ELSE 0 END, delivered_at, {attrs}
  FROM shopper_changes),
winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY event_time DESC, is_change DESC, is_delete DESC, delivered_at DESC, {attr_order}) AS _rn
    FROM events)
  WHERE _rn = 1),
refreshed AS (SELECT customer_id, {attrs}, event_time AS updated_at FROM winners WHERE is_delete = 0)"""
    content = "customer_id, change_type, changed_at, delivered_at, " + attrs
    audit = f"""
WITH copies AS (
  SELECT {content}, batch_id, count(*) AS copies FROM shopper_changes GROUP BY ALL),
ranked AS (
  SELECT *, batch_id = min(batch_id) OVER (PARTITION BY {content}) AS is_first FROM copies),
newest AS (SELECT customer_id, batch_id, max(changed_at) AS m FROM shopper_changes GROUP BY ALL),
prior AS (
  SELECT customer_id, batch_id,
         max(m) OVER (PARTITION BY customer_id ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM newest)
SELECT batch_id, CAST(sum(copies) AS BIGINT) AS changes,
  CAST(sum(CASE WHEN is_first THEN copies - 1 ELSE copies END) AS BIGINT) AS repeats,
  CAST(count(*) FILTER (WHERE is_first AND changed_at < p) AS BIGINT) AS late,
  CAST(count(*) FILTER (WHERE is_first AND change_type = 'delete') AS BIGINT) AS deletes
FROM ranked LEFT JOIN prior USING (customer_id, batch_id)
GROUP BY batch_id"""
    return {
        "events": events,
        "refresh_snapshot_from_changes": "SELECT * FROM refreshed",
        "change_feed_audit": audit,
    }


def _complete_statements() -> dict[str, str]:
    from loyalist.plans.features import feature_ctes
    from loyalist.plans.notebook_reports import migration_sql
    from loyalist.plans.sql_text import with_ctes

    sql = _statements()
    from loyalist.plans.features import SNAPSHOT_TIE_ORDER

    current = f"""
current_rows AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY {SNAPSHOT_TIE_ORDER}) AS _rn
    FROM shopper_rows) WHERE _rn = 1)"""
    chain = f"{current},{sql['events']}"
    refreshed_snapshot = f"{chain},\nsnapshot AS (SELECT customer_id, {', '.join(ATTRIBUTES)} FROM refreshed)"
    return {
        "_refreshed_feature_ctes": feature_ctes(refreshed_snapshot),
        "refresh_snapshot_from_changes": with_ctes(chain, sql["refresh_snapshot_from_changes"]),
        "refresh_customer_features": with_ctes(feature_ctes(refreshed_snapshot), "SELECT * FROM f"),
        "change_feed_audit": sql["change_feed_audit"],
        "segment_migration": migration_sql(feature_ctes(), feature_ctes(refreshed_snapshot), "segment"),
        "tier_migration": migration_sql(feature_ctes(), feature_ctes(refreshed_snapshot), "ltv_tier"),
    }


# Complete DuckDB statements over the delivered tables (no further CTEs needed).
_COMPLETE = _complete_statements()
# The feature pipeline over the refreshed snapshot, as DuckDB CTEs ending in ``f``.
REFRESHED_FEATURE_CTES = _COMPLETE.pop("_refreshed_feature_ctes")
SNAPSHOT_SQL = _COMPLETE
