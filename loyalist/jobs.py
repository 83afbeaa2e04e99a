"""Runnable jobs: every named query as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the delivered Parquet tables
(``shopper_rows``, ``shopper_changes``, ``snapshot_lines``).  Jobs over the
feature table share one run of the feature job per Spark application (see
:func:`loyalist.plans.pipeline.feature_tables`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loyalist import schema as S
from loyalist.plans import dashboard as d
from loyalist.plans import features as feat
from loyalist.operators import profile as prof
from loyalist.plans import notebook_reports as r
from loyalist.plans import quality
from loyalist.plans import sql_reports as q
from loyalist.plans import statistics as st
from loyalist.plans import snapshot as snap
from loyalist.plans import delivered, drift, growth, promo_profiles
from loyalist.plans import history as hist
from loyalist.plans.pipeline import (
    base_statistics,
    customer_clusters,
    customer_events,
    feature_editions,
    register_features,
    feature_tables,
    features,
    publish_features,
    refreshed_features,
    refreshed_state,
    scored_leavers,
    snapshot,
)
from loyalist.sources import snapshot_files
from loyalist.sources.tables import read_table

Job = Callable[[SparkSession, str], DataFrame]


def on_features(report: Callable[[DataFrame], DataFrame]) -> Job:
    """Turn a report over the feature table into a job over a data folder."""

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(features(spark, data_dir))

    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


def _columns(*cols: str) -> Callable[[DataFrame], DataFrame]:
    def select(f: DataFrame) -> DataFrame:
        return f.select("customer_id", *cols)

    return select


# ---------------------------------------------------------------- feature job


def build_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table: written, exported with a header and registered as a view on every call."""
    tables = feature_tables(spark, data_dir)
    tables.export_path  # written with the first call
    register_features(spark, tables.features_path)
    return features(spark, data_dir)


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per customer, written as a table."""
    return snapshot(spark, data_dir)


def clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current snapshot cleaned: imputed ratings, standard labels, yes/no flags."""
    return features(spark, data_dir).select(
        *S.SNAPSHOT_COLUMNS, "discount_flag", "promo_flag", "subscription_flag"
    )


frequency_age_features = on_features(_columns("freq_score", "age_band"))
ltv_scores = on_features(
    _columns("prev_norm", "spend_norm", "rating_norm", "freq_norm", "ltv_score", "ltv_tier")
)
satisfaction_labels = on_features(_columns("satisfaction_flag", "satisfaction_label"))
behavior_profiles = on_features(_columns("behavior_profile", "urgency_score", "commitment_score"))
loyalty_flags = on_features(_columns("is_loyal_behavioral", "is_loyal_commercial"))
loyalty_segments = on_features(_columns("segment"))
tenure_quartiles = on_features(_columns("tenure_quartile"))
ltv_segments = on_features(feat.ltv_segments)

# ---------------------------------------------------------------- SQL-style reports

dimension_counts = on_features(q.dimension_counts)
loyalty_by_segment = on_features(q.loyalty_by_segment)
loyalty_by_profile = on_features(q.loyalty_by_profile)
value_drivers_by_tier = on_features(q.value_drivers_by_tier)
value_drivers_by_segment = on_features(q.value_drivers_by_segment)
geo_opportunity = on_features(q.geo_opportunity)
territory_flags = on_features(q.territory_flags)
promo_by_segment = on_features(q.promo_by_segment)
promo_by_category = on_features(q.promo_by_category)
revenue_at_risk = on_features(q.revenue_at_risk)
promo_by_season = on_features(q.promo_by_season)
ideal_customer = on_features(q.ideal_customer)
ideal_customer_locations = on_features(q.ideal_customer_locations)
revenue_by_tier = on_features(q.revenue_by_tier)
category_entry_retention = on_features(q.category_entry_retention)
tier_comparison = on_features(q.tier_comparison)
repeat_purchase_profiles = on_features(q.repeat_purchase_profiles)
category_season_retention = on_features(q.category_season_retention)
market_types = on_features(q.market_types)

# ---------------------------------------------------------------- exploratory analyses

rating_bands = on_features(r.rating_bands)
promo_by_subscription = on_features(r.promo_by_subscription)
frequency_distribution = on_features(r.frequency_distribution)
high_frequency_share = on_features(r.high_frequency_share)
history_by_promo = on_features(r.history_by_promo)
category_profile = on_features(r.category_profile)
subscription_value = on_features(r.subscription_value)
geo_profile = on_features(r.geo_profile)
geo_spend_extremes = on_features(r.geo_spend_extremes)
geo_organic = on_features(r.geo_organic)
age_band_profile = on_features(r.age_band_profile)
history_spend_grid = on_features(r.history_spend_grid)
satisfaction_summary = on_features(r.satisfaction_summary)
dissatisfaction_matrix = on_features(r.dissatisfaction_matrix)
behavior_profile_summary = on_features(r.behavior_profile_summary)
shipping_distribution = on_features(r.shipping_distribution)
urgency_by_tier = on_features(r.urgency_by_tier)
loyalty_comparison = on_features(r.loyalty_comparison)
segment_profile = on_features(r.segment_profile)
segment_category_mix = on_features(r.segment_category_mix)
segment_revenue = on_features(r.segment_revenue)
commitment_ltv_grid = on_features(r.commitment_ltv_grid)
promo_by_tenure = on_features(r.promo_by_tenure)
promo_diagnostic = on_features(r.promo_diagnostic)
geo_quadrants = on_features(r.geo_quadrants)
geo_priority_markets = on_features(r.geo_priority_markets)
feature_summary = on_features(r.feature_summary)

# ---------------------------------------------------------------- dashboard datasets

dashboard_kpis = on_features(d.dashboard_kpis)
customer_distribution = on_features(d.customer_distribution)
promo_vs_loyalty = on_features(d.promo_vs_loyalty)
geo_opportunity_panel = on_features(d.geo_opportunity_panel)
category_funnel = on_features(d.category_funnel)

# ---------------------------------------------------------------- profiling and data quality


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and missing cells of the current snapshot."""
    return prof.table_overview(snapshot(spark, data_dir))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table's columns with type and numeric/categorical role."""
    return prof.column_roles(features(spark, data_dir))


numeric_summary = on_features(prof.numeric_summary)
value_counts = on_features(prof.value_counts)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column before and after feature building."""
    return prof.null_counts(snapshot(spark, data_dir), features(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded snapshot rows that repeat an earlier row exactly."""
    return prof.duplicate_rows(read_table(spark, data_dir, "shopper_rows"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated customer identifiers in the loaded snapshot."""
    return prof.duplicate_keys(read_table(spark, data_dir, "shopper_rows"))


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned labels of every label column but location."""
    f = features(spark, data_dir)
    return prof.distinct_labels(f, quality.label_columns_after_cleaning(f))


promo_discount_crosstab = on_features(quality.promo_discount_crosstab)
loyalty_crosstab = on_features(quality.loyalty_crosstab)


def validate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers breaking a stated domain, quarantined with their reasons.

    Writes the quarantine and the passing customers as two tables and returns
    the quarantine.
    """
    cleaned = clean_snapshot(spark, data_dir)
    tables = quality.write_validation(spark, cleaned)
    return spark.read.parquet(tables.quarantine_path)

# ---------------------------------------------------------------- statistics

value_quantiles = on_features(st.value_quantiles)
approx_value_quantiles = on_features(st.approx_value_quantiles)
spend_distribution_shape = on_features(st.spend_distribution_shape)


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms behind the distribution charts."""
    return st.value_histograms(features(spark, data_dir), snapshot(spark, data_dir))


kde_density = on_features(st.kde_density)
box_stats = on_features(st.box_stats)
history_violin_by_promo = on_features(st.history_violin_by_promo)
promo_spend_ttest = on_features(st.promo_spend_ttest)
core_correlations = on_features(st.core_correlations)
feature_correlations = on_features(st.feature_correlations)
history_ecdf = on_features(st.history_ecdf)

# ---------------------------------------------------------------- delivered files


def ingest_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the delivered CSV files; rejected lines go to a quarantine table.

    Writes the typed snapshot and the quarantine and returns the typed rows.
    """
    tables = snapshot_files.write_ingest(spark, read_table(spark, data_dir, "snapshot_lines"))
    return spark.read.parquet(tables.snapshot_path)

# ---------------------------------------------------------------- change feed


def refresh_snapshot_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot after merging the change feed: deletes applied, latest change winning."""
    return snap.live_rows(spark.read.parquet(refreshed_state(spark, data_dir)))


def refresh_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table rebuilt and refitted over the refreshed snapshot."""
    tables = refreshed_features(spark, data_dir)
    tables.export_path  # written with the first call
    register_features(spark, tables.features_path)
    return spark.read.parquet(tables.features_path)


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: changes, repeats, late changes and deletes."""
    return snap.change_feed_audit(read_table(spark, data_dir, "shopper_changes"))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers move between segments once the change feed is applied."""
    return r.segment_migration(features(spark, data_dir), spark.read.parquet(refreshed_features(spark, data_dir).features_path))


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers move between value tiers once the change feed is applied and features refitted."""
    return r.tier_migration(features(spark, data_dir), spark.read.parquet(refreshed_features(spark, data_dir).features_path))

# ---------------------------------------------------------------- history


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every customer with the time it was valid."""
    return hist.versions(customer_events(spark, data_dir))


def customer_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as of every month end, kept under its own name."""
    return feature_editions(spark, data_dir)


def promo_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of customers by joining month and promo use."""
    return hist.promo_retention(customer_events(spark, data_dir))


def growth_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue won and lost through joining, returning, leaving and changed spending."""
    return growth.growth_sources(feature_editions(spark, data_dir, outcomes=True))


def promo_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether promo users stay and what they spend next, beside similar customers without a code."""
    return growth.promo_effect(feature_editions(spark, data_dir, outcomes=True))


# ---------------------------------------------------------------- scoring and clustering


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every present customer's chance of leaving within the next month."""
    return scored_leavers(spark, data_dir, "churn_risk")


def promo_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every present customer's chance of leaving with and without promo codes."""
    return scored_leavers(spark, data_dir, "promo_sensitivity")


def score_delivered_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every accepted line of the delivered files, under the customer base's statistics."""
    accepted = ingest_snapshot_files(spark, data_dir)
    return delivered.score_delivered(accepted, *base_statistics(spark, data_dir))


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in five groups by history, cadence, spend and rating."""
    return customer_clusters(spark, data_dir)


promo_dependent_profiles = on_features(promo_profiles.promo_dependent_profiles)


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each attribute of each delivered file differs from the customer base."""
    lines = read_table(spark, data_dir, "snapshot_lines")
    tables = snapshot_files.write_ingest(spark, lines)
    accepted, rejected = spark.read.parquet(tables.snapshot_path), spark.read.parquet(tables.quarantine_path)
    return drift.delivery_drift(snapshot(spark, data_dir), accepted, drift.line_counts(lines, accepted, rejected))


def publish_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table after all rows, changes and delivered files, known as ``published_customer_features``."""
    return publish_features(spark, data_dir)
