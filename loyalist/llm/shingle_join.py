"""Similarity join of documents on their word shingles, with adaptive multi-match prefixes.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold; the result is every document's component of links.  All links
between different sets count; equal sets are one class from the start.

With shingles in one global order, two similar sets share at least ``l``
shingles among the first ``misses + l`` of each, for every ``l``, where
``misses`` is how many shingles a set can hold that a similar one lacks.

1. *Screen.*  Every document offers its first shingles in hash order.  Those
   whose offered shingles hardly occur in any other set can't link and go.
2. *Order.*  The few that are left have their shingles ordered from rare to
   frequent; those with too many unique shingles go.
3. *Adapt.*  Each document lengthens its prefix as far as that lowers its
   estimated cost: more postings to read, but as many more shared shingles
   asked for before a pair is verified.
4. *Join.*  Documents are first compared with one central document for each
   prefix shingle.  That joins groups of near copies with one comparison each,
   and only pairs of documents not yet in one component are compared after it.

Defined results: null and blank texts have an empty set and are alone; texts
with fewer words than a shingle are one shingle; a null id is linked by its
text but never names a component; repeated rows get the same result.  Shingles
are compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalist.llm.components import components
from loyalist.llm.key_filter import KeyFilter
from loyalist.llm.text_batches import split_words, starts_of, text_slices
from loyalist.sources.tables import read_table, workspace, write_version

SHINGLE_WORDS = 5
PERCENT = 80
SCREEN_PERCENT = 5  # share of a set by which screening lengthens the prefix
MAX_MATCHES = 6
VERIFY_COST = 0.1  # of one posting whose pair is verified, against reading it; most pairs that meet are alike


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words, counts = split_words(pc.ascii_lower(texts))
    coded = words.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    flat = np.append(hashes[coded.indices.to_numpy()], np.zeros(size, np.uint64))
    factors = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(size)], np.uint64)

    def mixed(runs: np.ndarray) -> np.ndarray:
        runs = (runs ^ (runs >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
        return (runs ^ (runs >> np.uint64(29))).view(np.int64)

    rolled = mixed(sum(flat[k:len(flat) - size + k] * f for k, f in enumerate(factors)))
    sets = []
    for start, count in zip(starts_of(counts), counts):
        if count >= size:
            sets.append(np.unique(rolled[start:start + count - size + 1]))
        else:
            whole = (flat[start:start + count] * factors[:count]).sum(keepdims=True) + np.uint64(count)
            sets.append(mixed(whole)[:count])
    return sets


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = starts_of(np.array([len(row) for row in rows], np.int64))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*rows, np.zeros(0, np.int64)]), pa.int64()))


def _misses(n, percent: int):
    """Most shingles that a set of ``n`` can hold beyond those of a similar one; for numbers and columns."""
    needed = (n * percent + 99) / 100 if not isinstance(n, Column) else F.floor((n * percent + 99) / 100)
    return n - (int(needed) if not isinstance(n, Column) else needed)


def _screen_matches(n):
    """Matches by which screening lengthens the prefix of a set of ``n``."""
    return 1 + (F.floor(n * SCREEN_PERCENT / 100) if isinstance(n, Column) else n * SCREEN_PERCENT // 100)


def offered(text: Column, size: int, percent: int) -> Column:
    """``struct<n, set_key, head>``: set size, a key of the whole set, and the first shingles in hash order."""

    @F.arrow_udf("struct<n bigint, set_key binary, head array<bigint>>")
    def offer(texts: pa.Array) -> pa.Array:
        sizes, keys, heads = [], [], [_lists([])]
        for part in text_slices(texts):
            rows = shingle_sets(part, size)
            sizes += map(len, rows)
            keys += [xxhash.xxh3_128_digest(row.tobytes()) for row in rows]
            heads.append(_lists([row[:_misses(len(row), percent) + _screen_matches(len(row))] for row in rows]))
            del rows  # before the slices end and memory is given back
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.concat_arrays(heads)], ["n", "set_key", "head"])

    return offer.asNondeterministic()(text)


def whole_sets(text: Column, size: int) -> Column:
    """The sorted shingle hashes of a text column as ``array<bigint>``."""

    @F.arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_lists([]), *(_lists(shingle_sets(part, size)) for part in text_slices(texts))])

    return shingles.asNondeterministic()(text)


def _row_key(id_: str, text: str) -> Column:
    parts = F.concat_ws("\n", F.coalesce(F.col(id_).cast("string"), F.lit("-")), F.coalesce(F.col(text), F.lit("")))
    return F.unhex(F.md5(parts))


def _screened(spark: SparkSession, offers: DataFrame, percent: int) -> DataFrame:
    """``(set_key, row_key)`` of one row for each set with enough offered shingles that other sets offer too."""
    base = workspace(spark)
    keep = lambda df, name: spark.read.parquet(write_version(df, base, name))
    tagged = offers.withColumn("tag", F.xxhash64("set_key"))
    shared = keep(tagged.select("tag", F.explode("head").alias("key")).groupBy("key").agg(
        F.min("tag").alias("low"), F.max("tag").alias("high")).where("low <> high").select("key"), "shared_shingles")
    held = KeyFilter(spark, shared, shared.count())
    met = tagged.select("tag", F.explode(held.held_of(F.col("head"))).alias("key")).join(shared, "key")
    found = met.groupBy("tag").agg(F.count("*").alias("found"))
    sets = tagged.groupBy("tag", "set_key").agg(F.min("row_key").alias("row_key"), F.first("n").alias("n"), F.count("*").alias("copies"))
    smallest_partner = F.floor((F.col("n") * percent + 99) / 100)
    return keep(sets.join(found, "tag").where(F.col("found") >= F.col("copies") * _screen_matches(smallest_partner))
                .select("set_key", "row_key"), "screened_sets")


def _ranked(sets: DataFrame, percent: int) -> DataFrame:
    """Sets with their shared shingles from rare to frequent, the prefix chosen for each, and its matches."""
    tokens = sets.select("set_key", "n", F.explode("tokens").alias("token"))
    often = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    ranked = tokens.join(often, "token").groupBy("set_key", "n").agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("ranked"))
    # unique shingles come first in the order, so a prefix reaches that much less far into the shared ones
    reach = (_misses(F.col("n"), percent) - F.col("n") + F.size("ranked")).cast("int")
    read = lambda matches: F.aggregate(
        F.slice("ranked", 1, F.col("reach") + matches), F.lit(0.0), lambda total, t: total + t["df"])
    costs = F.array(*[
        F.struct((read(m) * (1 + VERIFY_COST / m)).alias("cost"), F.lit(m).alias("matches")) for m in range(1, MAX_MATCHES + 1)])
    return (ranked.withColumn("reach", reach).where("reach >= 0")
            .withColumn("matches", F.least(F.array_min(costs)["matches"], F.greatest(F.col("n") - _misses(F.col("n"), percent), F.lit(1))).cast("int"))
            .select("set_key", "n", "reach", "matches", F.transform("ranked", lambda t: t["token"]).alias("tokens")))


def _similar(ranked: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of set keys that reach the threshold."""
    side = lambda name: ranked.select(F.col("set_key").alias(name), F.col("n").alias(f"n_{name}"), F.col("tokens").alias(f"tokens_{name}"))
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b"))


def _postings(ranked: DataFrame) -> DataFrame:
    """A row per prefix shingle: the shingles ``left`` from it on, and the least ``level`` of matches whose prefix holds it."""
    prefix = ranked.select(
        "set_key", "n", "reach", "matches", F.size("tokens").alias("shared"), F.posexplode(F.expr("slice(tokens, 1, reach + matches)")).alias("at", "token"))
    return prefix.select(
        "token", "set_key", "n", "matches", "shared", (F.col("n") - F.col("shared")).alias("alone"),
        (F.col("shared") - F.col("at")).alias("left"), F.greatest(F.col("at") + 1 - F.col("reach"), F.lit(1)).alias("level"))


def _possible(percent: int, n: str, other_n: str, left: str, other_left: str, matches: Column) -> Column:
    """Whether two sets that meet in a shingle can still reach the threshold."""
    needed = percent * (F.col(n) + F.col(other_n))
    return (100 * F.least(n, other_n) >= percent * F.greatest(n, other_n)) & (
        (100 + percent) * (F.least(left, other_left) + matches - 1) >= needed)


def similar_links(spark: SparkSession, ranked: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between sets that connect all components of similar sets."""
    base = workspace(spark)
    keep = lambda df, name: spark.read.parquet(write_version(df, base, name))
    postings = _postings(ranked)
    hubs = postings.groupBy("token").agg(F.min(F.struct("alone", "set_key", "n", "left")).alias("hub"))
    near = postings.join(hubs, "token").select("set_key", "n", "left", "matches", *[F.col(f"hub.{c}").alias(f"hub_{c}") for c in ("set_key", "n", "left")])
    near = near.where((F.col("set_key") != F.col("hub_set_key")) & _possible(percent, "n", "hub_n", "left", "hub_left", F.lit(MAX_MATCHES)))
    first = keep(_similar(ranked, near.select(F.col("set_key").alias("a"), F.col("hub_set_key").alias("b")).distinct(), percent), "hub_links")

    # sets that are linked to the same hub, or to hubs that share a set, are in one component already
    near_hub = first.select(F.col("a").alias("set_key"), F.col("b").alias("hub")).unionByName(
        first.select(F.col("b").alias("set_key"), F.col("b").alias("hub"))).distinct()
    least_hub = near_hub.groupBy("set_key").agg(F.min("hub").alias("root"))
    hub_roots = near_hub.join(least_hub, "set_key").groupBy("hub").agg(F.min("root").alias("root"))
    roots = near_hub.join(hub_roots, "hub").groupBy("set_key").agg(F.min("root").alias("root"))
    placed = postings.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    other = placed.select("token", *[F.col(c).alias(f"other_{c}") for c in placed.columns if c != "token"])
    matches = F.least("matches", "other_matches")
    pairs = placed.join(other, "token").where(
        (F.col("set_key") < F.col("other_set_key")) & (F.col("root") != F.col("other_root"))
        & (F.greatest("level", "other_level") <= matches)
        & _possible(percent, "n", "other_n", "shared", "other_shared", F.lit(1)) & _possible(percent, "n", "other_n", "left", "other_left", matches))
    met = pairs.groupBy(F.col("set_key").alias("a"), F.col("other_set_key").alias("b")).agg(
        F.count("*").alias("met"), F.first(matches).alias("asked")).where("met >= asked").select("a", "b")
    return first.unionByName(_similar(ranked, met, percent))


def similar_groups(spark: SparkSession, documents: DataFrame, id_: str = "doc_id", text: str = "text",
                   size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``(id, row_key, n, root)`` for each row; linked rows share a root, and ``n`` counts the shingles."""
    base = workspace(spark)
    keep = lambda df, name: spark.read.parquet(write_version(df, base, name))
    rows = documents.select(F.col(id_).alias("id"), F.col(text).alias("text"), _row_key(id_, text).alias("row_key"))
    offers = keep(rows.select("id", "row_key", offered(F.col("text"), size, percent).alias("o")).select("id", "row_key", "o.*"), "offers")
    filled = offers.where("n > 0")
    screened = _screened(spark, filled, percent)
    held = KeyFilter(spark, screened.select(F.xxhash64("row_key").alias("key")), screened.count())
    texts = rows.select("row_key", "text").where(held.may_hold(F.xxhash64("row_key")))
    chosen = texts.join(screened, "row_key").dropDuplicates(["row_key"])
    sets = keep(chosen.select("set_key", whole_sets(F.col("text"), size).alias("tokens")), "sets").withColumn("n", F.size("tokens").cast("long"))
    ranked = keep(_ranked(sets, percent), "ranked_sets")
    roots = components(spark, similar_links(spark, ranked, percent)).withColumnRenamed("node", "set_key")
    members = offers.select("id", "row_key", "n", "set_key").join(roots, "set_key", "left")
    return members.select("id", "row_key", "n", F.coalesce("root", "set_key").alias("root"))


def near_duplicates(spark: SparkSession, documents: DataFrame, id_: str = "doc_id", text: str = "text",
                    size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``(id, n_shingles, component_id)`` for each row: the least id that links lead to."""
    members = similar_groups(spark, documents, id_, text, size, percent)
    least = members.where("n > 0").groupBy("root").agg(F.min("id").alias("component_id"))
    return members.join(least, "root", "left").select(
        F.col("id").alias(id_), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def one_of_similar(spark: SparkSession, documents: DataFrame, id_: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row for each group of near duplicates: one with the least id, or without id if none has one.

    Rows are told apart by id and text together, so ids may be null or shared by
    different texts.  Of rows that agree in both, one stays.
    """
    base = workspace(spark)
    keep = lambda df, name: spark.read.parquet(write_version(df, base, name))
    rows = keep(similar_groups(spark, documents, id_, text), "similar_groups")
    filled = rows.where("n > 0")
    first = filled.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_key")).alias("first"))
    spare = filled.join(first, "root").where(F.col("row_key") != F.col("first.row_key")).select(F.col("row_key").alias("_row"))
    repeated = keep(rows.groupBy(F.col("row_key").alias("_row")).count().where("count > 1").select("_row"), "repeated_rows")
    left = documents.withColumn("_row", _row_key(id_, text)).join(spare, "_row", "left_anti")
    if not repeated.isEmpty():
        copies = left.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
        left = left.join(repeated, "_row", "left_anti").unionByName(copies)
    return left.select(documents.columns)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, by four-word shingles and a similarity of 0.85."""
    return near_duplicates(spark, read_table(spark, data_dir, "documents"), size=4, percent=85)
