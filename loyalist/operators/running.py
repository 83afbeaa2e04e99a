"""Running totals over columns with very many distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalist.sources.tables import workspace, write_version


def running_totals(values: DataFrame, by: list[str], order: str, weight: str) -> DataFrame:
    """Add ``upto``, the sum of ``weight`` over its group's rows up to this one, and ``whole``, the sum over the group.

    ``order`` is distinct within each group, and neither it nor ``by`` is null.
    Rows are cut into ranges, one for each task, so no task holds a whole group;
    only the sums of the ranges meet.  The ranges are written once, as their
    borders come from a sample and must not move between two readings.
    """
    spark = values.sparkSession
    ranged = values.repartitionByRange(*by, order).withColumn("_range", F.spark_partition_id())
    kept = spark.read.parquet(write_version(ranged, workspace(spark), "ranged_values"))
    sums = kept.groupBy(*by, "_range").agg(F.sum(weight).alias("_sum"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sums.select(
        *by, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_sum").over(Window.partitionBy(*by)).alias("whole"))
    within = Window.partitionBy(*by, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return kept.join(ranges, [*by, "_range"]).withColumn("upto", F.col("_before") + F.sum(weight).over(within)).drop("_range", "_before")
