"""Connected components of a link table by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalist.sources.tables import workspace, write_version


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the least node of its component.

    Each step points the neighbours of a node at the least of them, first the
    larger neighbours, then the smaller ones, until every component is a star.
    Minima are combined before the shuffle, so a node with very many links is
    no burden, and each step is written, so a lost executor repeats one step.
    """
    base = workspace(spark)
    keep = lambda df: spark.read.parquet(write_version(df, base, "links"))
    edges = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        large = keep(large.distinct())
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("root").alias("b")), F.struct("a", F.col("root").alias("b")))).alias("e")
        ).select("e.*").where("a <> b").distinct()
        after = keep(small)
        # a star forest: no node has two roots, and no root has one
        tangled = after.groupBy("a").count().where("count > 1").select("a").unionByName(
            after.select("a").join(after.select(F.col("b").alias("a")), "a", "left_semi"))
        edges = after
        if tangled.isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
