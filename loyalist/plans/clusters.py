"""Groups of customers by how they buy: weighted k-means over distinct points.

A customer's point is their four norms.  Equal points are merged into one with
a weight, so a pass over the points costs what the distinct values cost, not
the customers.  Spark's k-means places the centres; further passes over the
points then move them to their members' means until hardly any weight changes
its group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalist.sources.tables import workspace, write_version

AXES = ["prev_norm", "freq_norm", "spend_norm", "rating_norm"]
CLUSTERS = 5
MOST_MOVED = 0.002  # share of the weight that may still be nearer to another centre
MOST_PASSES = 100
SEED = 11


def _distance(centre: list[float]) -> Column:
    return F.sqrt(reduce(lambda a, b: a + b, [(F.col(axis) - F.lit(x)) * (F.col(axis) - F.lit(x)) for axis, x in zip(AXES, centre)]))


def nearest(centres: list[list[float]]) -> Column:
    """``struct<distance, place>`` of the nearest centre, the first of equally near ones."""
    return F.array_min(F.array(*[F.struct(_distance(c).alias("distance"), F.lit(k).alias("place")) for k, c in enumerate(centres)]))


def fit_centres(spark: SparkSession, f: DataFrame, k: int = CLUSTERS) -> list[list[float]]:
    """Centres of up to ``k`` groups, numbered by descending mean value score; empty without points."""
    sums = f.dropna(subset=AXES).groupBy(*AXES).agg(F.count("*").cast("double").alias("weight"), F.sum("ltv_score").alias("value"))
    points = spark.read.parquet(write_version(sums, workspace(spark), "customer_points"))
    first = [list(r) for r in points.select(AXES).limit(k).collect()]
    if len(first) < k:
        centres = first  # every distinct point is a group
    else:
        placed = points.select("weight", array_to_vector(F.array(*[F.col(a).cast("double") for a in AXES])).alias("features"))
        model = KMeans(k=k, weightCol="weight", seed=SEED, maxIter=60, tol=1e-5).fit(placed)
        centres = [[float(x) for x in c] for c in model.clusterCenters()]
    total = points.agg(F.sum("weight")).first()[0] or 0.0
    for _ in range(MOST_PASSES):
        if not centres:
            return []
        means = [(F.sum(F.col(a) * F.col("weight")) / F.sum("weight")).alias(a) for a in AXES]
        found = points.withColumn("place", nearest(centres)["place"]).groupBy("place").agg(
            *means, F.sum("weight").alias("weight"), (F.sum("value") / F.sum("weight")).alias("value"),
            F.max_by(F.struct(*AXES), nearest(centres)["distance"]).alias("furthest")).collect()
        moved = {r["place"]: [r[a] for a in AXES] for r in found}
        if len(found) < len(centres):  # an empty group starts again at the point furthest from its centre
            spare = sorted(found, key=lambda r: (-r["weight"], r["place"]))
            empty = [p for p in range(len(centres)) if p not in moved]
            centres = [moved.get(p) or list(spare[empty.index(p) % len(spare)]["furthest"]) for p in range(len(centres))]
            continue
        after = [moved[p] for p in range(len(centres))]
        changed = points.where(nearest(centres)["place"] != nearest(after)["place"]).agg(F.sum("weight")).first()[0] or 0.0
        value = {r["place"]: r["value"] for r in found}
        centres = [c for _, c in sorted(zip([-value[p] for p in range(len(centres))], after))]
        if changed <= MOST_MOVED * total:
            break
    return centres


def assign_clusters(f: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Each customer's group from 1 and the distance to its centre; null where a norm is missing."""
    known = reduce(lambda a, b: a & b, [F.col(a).isNotNull() for a in AXES])
    place = F.when(known, nearest(centres)) if centres else F.lit(None).cast("struct<distance:double,place:int>")
    return f.select("customer_id", place.alias("near")).select(
        "customer_id", (F.col("near.place") + 1).cast("int").alias("cluster"), F.col("near.distance").alias("distance"))


def centre_table(spark: SparkSession, centres: list[list[float]]) -> DataFrame:
    """Centres as a table, for scoring customers later."""
    return spark.createDataFrame([(k + 1, *c) for k, c in enumerate(centres)], "cluster int, " + ", ".join(f"{a} double" for a in AXES))


def read_centres(table: DataFrame) -> list[list[float]]:
    return [[r[a] for a in AXES] for r in table.orderBy("cluster").collect()]
