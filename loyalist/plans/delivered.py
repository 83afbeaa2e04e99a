"""Scores customers in delivered files against the existing customer base.

Every statistic behind the features is fitted over the base once and stored;
scoring only reads it.  So a row's result depends on its own line and the base,
and files scored singly or together give the same rows.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalist.functions.numeric import nan_to_null
from loyalist.plans.features import SegmentFit, ValueFit, assign_tiers, clean_labels, fit_segments, fit_values, score_customers

SCORE_COLUMNS = [
    "file_name", "line_no", "customer_id", "review_rating", "ltv_score", "ltv_tier", "satisfaction_label", "behavior_profile",
    "commitment_score", "is_loyal_behavioral", "segment",
]


def category_medians(snapshot: DataFrame) -> DataFrame:
    """Median rating of each raw category of the base, without categories that have none."""
    rated = snapshot.withColumn("review_rating", nan_to_null("review_rating")).where("category is not null and review_rating is not null")
    return rated.groupBy("category").agg(F.median("review_rating").alias("median_rating"))


def fitted_statistics(features: DataFrame) -> str:
    """Ranges, medians and quantiles behind the feature table, as JSON."""
    return json.dumps({"values": asdict(fit_values(features)), "segments": asdict(fit_segments(features))})


def score_delivered(accepted: DataFrame, medians: DataFrame, statistics: str) -> DataFrame:
    """Features of delivered rows under stored statistics; norms beyond the base's range aren't clipped."""
    stored = json.loads(statistics)
    rows = accepted.withColumn("review_rating", nan_to_null("review_rating")).join(medians, "category", "left")
    imputed = rows.withColumn("review_rating", F.coalesce("review_rating", "median_rating")).drop("median_rating")
    scored = score_customers(clean_labels(imputed), ValueFit(**stored["values"]))
    return assign_tiers(scored, SegmentFit(**stored["segments"]), ("file_name", "line_no")).select(*SCORE_COLUMNS)
