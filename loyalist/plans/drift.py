"""How far the customers in delivered files differ from the customer base."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalist.functions.labels import merge_synonyms, standardize_label
from loyalist.functions.numeric import nan_to_null
from loyalist.operators.running import running_totals
from loyalist.plans.sql_text import case_map, standardized
from loyalist.schema import ATTRIBUTE_TYPES, ATTRIBUTES, FREQUENCY_SYNONYMS, LABEL_COLUMNS
from loyalist.sources.snapshot_files import SNAPSHOT_FILES_SQL
from loyalist.sources.tables import workspace, write_version


def _value_counts(rows: DataFrame, *by: str) -> DataFrame:
    """Rows for each attribute and value: ``(*by, attribute, label, number, n)``; both are null for a missing value.

    Labels are counted as they were delivered, and only the distinct ones are standardised.
    """

    def entry(name: str):
        label = F.col(name) if name in LABEL_COLUMNS else F.lit(None).cast("string")
        number = F.lit(None).cast("double") if name in LABEL_COLUMNS else nan_to_null(F.col(name).cast("double"))
        return F.struct(F.lit(name).alias("attribute"), label.alias("label"), number.alias("number"))

    spark, key = rows.sparkSession, [*by, "attribute", "label", "number"]
    entries = rows.select(*by, F.explode(F.array(*map(entry, ATTRIBUTES))).alias("e")).select(*by, "e.*")
    delivered = entries.groupBy(*key).agg(F.count("*").alias("n"))
    label = standardize_label("label")
    merged = F.when(F.col("attribute") == "purchase_frequency", merge_synonyms(label, FREQUENCY_SYNONYMS)).otherwise(label)
    counted = delivered.withColumn("label", merged).groupBy(*key).agg(F.sum("n").alias("n"))
    return spark.read.parquet(write_version(counted, workspace(spark), "attribute_counts"))


def _totals(counts: DataFrame, *by: str) -> DataFrame:
    """All and non-null rows for each attribute."""
    known = F.col("label").isNotNull() | F.col("number").isNotNull()
    return counts.groupBy(*by, "attribute").agg(F.sum("n").alias("rows"), F.sum(F.when(known, F.col("n")).otherwise(0)).alias("known"))


def delivery_drift(base: DataFrame, accepted: DataFrame, files: DataFrame) -> DataFrame:
    """Missing values and distance from the base for each file and attribute.

    ``files`` lists every file with its ``accepted`` and ``rejected`` lines.  The
    distance of labels is half the sum of the differences between their shares,
    and that of numbers the greatest difference between the shares up to any
    value; it is null where a side has no values.
    """
    ours, theirs = _value_counts(base), _value_counts(accepted, "file_name")
    our_totals = _totals(ours).select("attribute", F.col("rows").alias("base_rows"), F.col("known").alias("base_known"))
    their_totals = _totals(theirs, "file_name")

    # shares that both sides have in common; what is left of 1 is the distance
    labels = theirs.where("label is not null").join(ours.select("attribute", "label", F.col("n").alias("base_n")), ["attribute", "label"])
    shared = labels.join(their_totals, ["file_name", "attribute"]).join(our_totals, "attribute")
    common = shared.groupBy("file_name", "attribute").agg(
        F.sum(F.least(F.col("n") / F.col("known"), F.col("base_n") / F.col("base_known"))).alias("common"))

    # between two values of a file only the base's share grows, so the ends of each gap decide
    numbers = theirs.where("number is not null")
    every = ours.where("number is not null").select("attribute", "number", "n").unionByName(
        numbers.select("attribute", "number", F.lit(0).cast("long").alias("n"))).groupBy("attribute", "number").agg(F.sum("n").alias("base_n"))
    steps = running_totals(every, ["attribute"], "number", "base_n").select(
        "attribute", "number", "base_n", F.col("upto").alias("base_upto"), F.col("whole").alias("base_whole"))
    own = running_totals(numbers.select("file_name", "attribute", "number", "n"), ["file_name", "attribute"], "number", "n")
    gap = lambda n, base_n: F.abs((F.col("upto") - n) / F.col("whole") - F.try_divide(F.col("base_upto") - base_n, F.col("base_whole")))
    widest = own.join(steps, ["attribute", "number"]).groupBy("file_name", "attribute").agg(
        F.max(F.greatest(gap(F.lit(0), F.lit(0)), gap(F.col("n"), F.col("base_n")))).alias("widest"))

    grid = files.select("file_name", "accepted", "rejected", F.explode(F.array(*map(F.lit, ATTRIBUTES))).alias("attribute"))
    found = (grid.join(their_totals, ["file_name", "attribute"], "left").join(our_totals, "attribute", "left")
             .join(common, ["file_name", "attribute"], "left").join(widest, ["file_name", "attribute"], "left"))
    distance = F.when(F.col("attribute").isin(LABEL_COLUMNS), F.greatest(F.lit(0.0), 1 - F.coalesce("common", F.lit(0.0)))).otherwise(F.col("widest"))
    return found.select(
        "file_name", "attribute", "accepted", "rejected", (1 - F.col("known") / F.col("rows")).alias("null_share"),
        (1 - F.col("base_known") / F.col("base_rows")).alias("base_null_share"),
        F.when((F.col("known") > 0) & (F.col("base_known") > 0), distance).alias("distance"))


def line_counts(lines: DataFrame, accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Every delivered file with the numbers of its accepted and rejected lines."""
    count = lambda rows, good, bad: rows.groupBy("file_name").agg(F.count("*").alias("n")).select(
        "file_name", (F.col("n") * good).alias("accepted"), (F.col("n") * bad).alias("rejected"))
    every = count(lines, 0, 0).unionByName(count(accepted, 1, 0)).unionByName(count(rejected, 0, 1))
    return every.groupBy("file_name").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))


# ---------------------------------------------------------------- reference SQL


def _statement() -> str:
    def value(c: str) -> tuple[str, str]:
        if c not in LABEL_COLUMNS:
            number = f"CAST({c} AS DOUBLE)"
            return "NULL::VARCHAR", f"CASE WHEN isnan({number}) THEN NULL ELSE {number} END"
        label = standardized(c)
        return (f"coalesce({case_map(f'({label})', FREQUENCY_SYNONYMS)}, {label})" if c == "purchase_frequency" else label), "NULL::DOUBLE"

    def long(table: str, file: str) -> str:
        return " UNION ALL ".join(f"SELECT {file} AS file_name, '{c}' AS attribute, {value(c)[0]} AS label, {value(c)[1]} AS number FROM {table}" for c in ATTRIBUTES)

    names = ", ".join(f"('{c}')" for c in ATTRIBUTES)
    return f"""
WITH accepted AS ({SNAPSHOT_FILES_SQL["ingest_snapshot_files"]}),
ours AS ({long("snapshot", "NULL")}),
theirs AS ({long("accepted", "file_name")}),
files AS (
  SELECT file_name, count(*) FILTER (line_no > 1 AND regexp_replace(line, '\\r$', '') <> '') AS data_lines,
    (SELECT count(*) FROM accepted a WHERE a.file_name = l.file_name) AS accepted
  FROM snapshot_lines l GROUP BY file_name),
grid AS (SELECT * FROM files CROSS JOIN (VALUES {names}) AS names(attribute)),
held AS (SELECT attribute, count(*) AS n, count(coalesce(label, number::VARCHAR)) AS known FROM ours GROUP BY ALL),
delivered AS (SELECT file_name, attribute, count(*) AS n, count(coalesce(label, number::VARCHAR)) AS known FROM theirs GROUP BY ALL),
points AS (
  SELECT DISTINCT file_name, attribute, label, number FROM theirs WHERE label IS NOT NULL OR number IS NOT NULL
  UNION
  SELECT f.file_name, attribute, label, number FROM (SELECT DISTINCT attribute, label, number FROM ours) CROSS JOIN files f
  WHERE label IS NOT NULL OR number IS NOT NULL),
counts AS (
  SELECT p.*, coalesce(t.n, 0) AS n, coalesce(o.n, 0) AS base_n
  FROM points p
  LEFT JOIN (SELECT *, count(*) AS n FROM theirs GROUP BY ALL) t
    ON t.file_name = p.file_name AND t.attribute = p.attribute AND t.label IS NOT DISTINCT FROM p.label AND t.number IS NOT DISTINCT FROM p.number
  LEFT JOIN (SELECT attribute, label, number, count(*) AS n FROM ours GROUP BY ALL) o
    ON o.attribute = p.attribute AND o.label IS NOT DISTINCT FROM p.label AND o.number IS NOT DISTINCT FROM p.number),
shares AS (
  SELECT c.*, c.n / d.known AS share, c.base_n / b.known AS base_share,
    sum(c.n) OVER up / d.known AS upto, sum(c.base_n) OVER up / b.known AS base_upto
  FROM counts c JOIN delivered d USING (file_name, attribute) JOIN held b USING (attribute) WHERE d.known > 0 AND b.known > 0
  WINDOW up AS (PARTITION BY c.file_name, c.attribute ORDER BY c.number ROWS UNBOUNDED PRECEDING)),
distances AS (
  SELECT file_name, attribute, CASE WHEN count(label) > 0 THEN sum(abs(share - base_share)) / 2 ELSE max(abs(upto - base_upto)) END AS distance
  FROM shares GROUP BY ALL)
SELECT g.file_name, g.attribute, g.accepted, g.data_lines - g.accepted AS rejected, 1 - d.known / d.n AS null_share,
  1 - b.known / b.n AS base_null_share, distance
FROM grid g LEFT JOIN delivered d USING (file_name, attribute) LEFT JOIN held b USING (attribute) LEFT JOIN distances USING (file_name, attribute)"""


# Over the current ``snapshot`` and the delivered lines.
DELIVERY_DRIFT_SQL = _statement()
