"""Leaving models, scores of delivered files, and customer groups."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from loyalist import jobs
from loyalist.plans import clusters, delivered
from loyalist.schema import FEATURE_COLUMNS


def editions(spark, leaves, months=4, n=300):
    """Made-up monthly rows of customers with one feature, who leave where ``leaves(rng, category)`` says so."""
    rng, rows = random.Random(1), []
    present = {k: rng.choice(["Clothing", "Footwear"]) for k in range(n)}
    for m in range(1, months + 1):
        rows += [(dt.date(2026, m, 1), k, c) for k, c in present.items()]
        present = {k: c for k, c in present.items() if not leaves(rng, c)}
    table = spark.createDataFrame(rows, "month date, customer_id long, category string")
    kinds = {c: "double" if c.endswith(("norm", "score", "amount", "rating")) else "int" if c.endswith(("flag", "purchases", "age")) else "string" for c in FEATURE_COLUMNS}
    return table.select("month", "customer_id", *[
        F.col("category") if c == "category" else F.lit(None).cast(kinds[c]).alias(c) for c in FEATURE_COLUMNS if c != "customer_id"])


def test_groups_are_nearest_and_none_is_empty(spark, medium_dir):
    f = jobs.build_customer_features(spark, medium_dir)
    rows = jobs.cluster_customers(spark, medium_dir).join(f.select("customer_id", "ltv_score", *clusters.AXES), "customer_id").toPandas()
    assert len(rows) == f.count()
    known = rows.dropna(subset=clusters.AXES)
    assert rows["cluster"].notna().sum() == len(known) and set(known["cluster"]) == {1, 2, 3, 4, 5}
    points, own = known[clusters.AXES].to_numpy(), known["cluster"].to_numpy().astype(int) - 1
    centres = np.array([points[own == k].mean(0) for k in range(5)])
    far = np.sqrt(((points[:, None] - centres[None]) ** 2).sum(2))
    assert (far.argmin(1) != own).mean() <= 0.01
    assert np.abs(far[np.arange(len(own)), own] - known["distance"]).max() < 0.01
    values = known.groupby("cluster")["ltv_score"].mean()
    assert values.is_monotonic_decreasing


def test_few_distinct_points_are_groups_of_their_own(spark):
    rows = [(1, 0.0, 0.5, 0.5, 0.5, 0.2), (2, 0.0, 0.5, 0.5, 0.5, 0.2), (3, 1.0, 0.5, 0.5, 0.5, 0.9), (4, None, 0.5, 0.5, 0.5, None)]
    f = spark.createDataFrame(rows, "customer_id long, prev_norm double, freq_norm double, spend_norm double, rating_norm double, ltv_score double")
    found = clusters.assign_clusters(f, clusters.fit_centres(spark, f)).collect()
    assert [tuple(r) for r in sorted(found)] == [(1, 2, 0.0), (2, 2, 0.0), (3, 1, 0.0), (4, None, None)]
    none = f.limit(0)
    assert clusters.assign_clusters(none, clusters.fit_centres(spark, none)).count() == 0
