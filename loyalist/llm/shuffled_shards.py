"""A reproducible shuffle of rows into shards of equal size, computed row by row.

Every row gets a global row number; a Feistel network permutes the numbers, and
the permuted number gives the row's shard and its slot there.  The network
works on pairs of numbers ``(left, right)`` whose grid is slightly larger than
the table, so a number that falls outside is permuted again (cycle walking)
until it lands inside.  The same rows and seed give the same shards on any
cluster, and a shard's rows are those whose permuted numbers leave its
remainder, so counts differ by at most one.

Row numbers don't need one global sort: rows are dealt to about as many buckets
as a bucket has rows, numbered there, and moved on by the sizes of the buckets
before.

Defined results: a null text has no bytes and the checksum of an empty one;
rows with a null id are placed like others; rows equal in id and text are
interchangeable; a table without rows gives none.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loyalist.sources.tables import read_table, workspace, write_version

SHARDS = 40
ROW_BYTES = 16  # of a shard's index for each row, beside its text
ROUNDS = 4
SEED = 2026


def grid_of(n: int) -> tuple[int, int]:
    """Width and height of the smallest near-square grid with room for ``n`` numbers."""
    wide = isqrt(n - 1) + 1
    return wide, -(-n // wide)


def permuted(number: Column, grid: tuple[int, int], seed: int) -> Column:
    """A number below the grid's size, mapped one to one to another."""
    wide, high = (F.lit(size).cast("long") for size in grid)
    left, right = number % wide, F.call_function("div", number, wide)
    for step in range(ROUNDS):
        if step % 2:
            right = (right + F.pmod(F.xxhash64(F.lit(seed), F.lit(step), left), high)) % high
        else:
            left = (left + F.pmod(F.xxhash64(F.lit(seed), F.lit(step), right), wide)) % wide
    return right * wide + left


def longest_walk(spark: SparkSession, n: int, seed: int) -> int:
    """How often a number that falls outside ``n`` must be permuted again at most.

    Only the few numbers outside are followed: fewer than the grid is wide.
    """
    wide, high = grid_of(n)
    outside, steps = spark.range(n, wide * high), 0
    while steps < wide * high - n and not outside.isEmpty():
        outside = outside.select(permuted(F.col("id"), (wide, high), seed).alias("id")).where(F.col("id") >= n)
        steps += 1
    return steps


def row_numbers(rows: DataFrame, n: int, order: list[str]) -> DataFrame:
    """Add ``number``, from 0 without gaps; it depends on the columns in ``order`` alone."""
    buckets = isqrt(n - 1) + 1
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each bucket
    starts = dealt.groupBy("bucket").count().select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(*order)) - 1
    return dealt.withColumn("place", place).join(starts, "bucket").withColumn("number", F.col("start") + F.col("place")).drop("bucket", "place", "start")


def shuffled_shards(spark: SparkSession, rows: DataFrame, order: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 in each shard) to rows that the columns in ``order`` tell apart.

    Columns of these two names are replaced; all others stay.
    """
    n = rows.count()
    whole = rows.select(F.struct("*").alias("row"))  # apart from the columns used here, whatever their names
    placed = row_numbers(whole, max(n, 1), [f"row.`{c}`" for c in order])
    for step in range(1 + longest_walk(spark, n, seed) if n else 0):
        again = permuted(F.col("number"), grid_of(n), seed)
        placed = placed.withColumn("number", F.when(F.col("number") < n, F.col("number")).otherwise(again) if step else again)
    return placed.select(
        *[F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")],
        (F.col("number") % shards).cast("int").alias("shard"),
        F.call_function("div", F.col("number"), F.lit(shards).cast("long")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and the checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    narrow = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = spark.read.parquet(write_version(narrow, workspace(spark), "document_sizes"))
    return shuffled_shards(spark, rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
