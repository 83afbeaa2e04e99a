"""Spark settings the jobs are designed around, and a session builder that applies them.

* Adaptive execution re-plans at stage boundaries: it coalesces small shuffle
  partitions, turns a join against a small aggregate (category medians, file
  headers, quartile tables) into a broadcast once its real size is known, and
  splits a skewed join key (a hot customer, file or location) into several tasks.
* Shuffle partitions are sized for the data, not fixed: ``shuffle_partitions``
  should give partitions of roughly 100-200 MB at the largest shuffle (the
  snapshot deduplication); adaptive execution shrinks them where stages are small.
* Reports read the written feature table, so the file split size bounds the
  memory of each scan task.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def build_session(app_name: str = "loyalist", master: str | None = None,
                  shuffle_partitions: int = 200, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (``extra`` overrides them)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**recommended_conf(shuffle_partitions), **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
