"""Benchmark decontamination by winnowing, in built-in Spark expressions only.

Texts become lists of word hashes.  Of every six consecutive five-word grams
the one with the least hash is kept as a fingerprint, on both sides alike, so
any span of ten shared words has a fingerprint in common.  Fingerprints carry
the words around them; after the join on the fingerprint the hit is extended
to every ten-word window around it that both texts hold.  Items shorter than
a window are matched as a whole.

The training texts are never shuffled: fingerprints are joined where they are
made while the benchmark's are under Spark's broadcast threshold, and by a
shuffle of the fingerprints beyond it.

Defined results: null and empty texts have no words and no hits; an item
without words matches nothing; an item without an id counts towards hits but
isn't listed; repeated rows each get the same result.  Words are compared by
64-bit hashes.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalist.sources.tables import read_table

BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SPAN = 10
GRAM = 5
REACH = SPAN - GRAM  # words of a span that can lie on either side of a gram in it
GRAMS_IN_SPAN = REACH + 1


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, A to Z in lower case."""
    ascii_only = lambda w: F.octet_length(w) == F.length(w)
    lowered = lambda w: F.when(ascii_only(w), F.lower(w)).otherwise(
        F.translate(w, string.ascii_uppercase, string.ascii_lowercase))
    words = F.filter(F.split(F.coalesce(text, F.lit("")), BREAKS), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(lowered(w)))


def _grams(hashes: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words, by start."""
    last = F.size(hashes) - size
    run = lambda i: F.xxhash64(*[F.get(F.col(hashes), i + k) for k in range(size)])
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), run)).otherwise(F.array().cast("array<bigint>"))


def fingerprints(df: DataFrame, hashes: str) -> DataFrame:
    """One row per fingerprint of each row: ``gram``, its start ``at`` and the word hashes ``around`` it from ``first`` on.

    ``df`` must hold only narrow columns beside ``hashes``; they are repeated.
    """
    grams = df.withColumn("_grams", _grams(hashes, GRAM))
    least = grams.withColumn("_least", F.when(F.size(hashes) >= SPAN, F.transform(
        F.sequence(F.lit(0), F.size(hashes) - SPAN),
        lambda i: F.least(*[F.get(F.col("_grams"), i + k) for k in range(GRAMS_IN_SPAN)]))))
    # a gram is the least of a window around it exactly if it equals the greatest of those windows' minima
    chosen = F.filter(
        F.transform("_grams", lambda g, i: F.when(
            g == F.greatest(*[F.get(F.col("_least"), i - k) for k in range(GRAMS_IN_SPAN)]), i)),
        lambda i: i.isNotNull())
    packed = F.transform(chosen, lambda i: F.struct(
        F.get(F.col("_grams"), i).alias("gram"), i.alias("at"), F.greatest(i - REACH, F.lit(0)).alias("first"),
        F.slice(F.col(hashes), F.greatest(i - REACH, F.lit(0)) + 1, GRAM + 2 * REACH).alias("around")))
    others = [c for c in df.columns if c != hashes]
    return least.where(F.size(hashes) >= SPAN).select(*others, F.inline(packed))


def _matches(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Rows ``(key, item, start, words)``: spans of a document that equal a window of an item."""
    ours = fingerprints(documents, "hashes")
    theirs = fingerprints(items.where(F.size("hashes") >= SPAN), "hashes").select(
        "item", "gram", *[F.col(c).alias(f"item_{c}") for c in ("at", "first", "around")])
    hits = ours.join(theirs, "gram")
    window = lambda around, first, start: F.when(
        start >= 0, F.slice(F.col(around), F.greatest(start - F.col(first), F.lit(0)) + 1, SPAN))
    shared = lambda k: (
        window("around", "first", F.col("at") - k) == window("item_around", "item_first", F.col("item_at") - k)
    ) & (F.size(window("around", "first", F.col("at") - k)) == SPAN)
    starts = F.array_compact(F.array(*[F.when(shared(k), F.col("at") - k) for k in range(GRAMS_IN_SPAN)]))
    return hits.select("key", "item", F.explode(starts).alias("start"), F.lit(SPAN).alias("words"))


def _short_matches(documents: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """As :func:`_matches`, for items of exactly ``size`` words, fewer than a span."""
    whole = items.where(F.size("hashes") == size).select("item", _grams("hashes", size)[0].alias("gram"))
    runs = documents.select("key", F.posexplode(_grams("hashes", size)).alias("start", "gram"))
    return runs.join(whole, "gram").select("key", "item", "start", F.lit(size).alias("words"))


def contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Per distinct contaminated text: ``text_key``, ``n_hit`` words inside matches and the sorted ``items`` matched."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), word_hashes(F.col("text")).alias("hashes"))
    ours = documents.select(text_key(text).alias("key"), word_hashes(F.col(text)).alias("hashes"))
    found = _matches(ours, items)
    sizes = items.select(F.size("hashes").alias("n")).where(F.col("n").between(1, SPAN - 1)).distinct().collect()
    for row in sizes:  # at most nine lengths
        found = found.unionByName(_short_matches(ours, items, row["n"]))
    spans = found.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "words"))).alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
    begin = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
    covered = F.aggregate("spans", begin, lambda done, s: F.struct(
        (done["total"] + F.greatest(s["start"] + s["words"] - F.greatest(s["start"], done["end"]), F.lit(0))).alias("total"),
        F.greatest(done["end"], s["start"] + s["words"]).alias("end")), lambda done: done["total"])
    return spans.select(F.col("key").alias("text_key"), covered.cast("long").alias("n_hit"), "items")


def text_key(text: str = "text") -> Column:
    """Key by which equal texts share one result."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination(documents, read_table(spark, data_dir, "benchmark"))
    counted = documents.select("doc_id", F.size(word_hashes(F.col("text"))).cast("long").alias("n_words"), text_key().alias("text_key"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(found, "text_key", "left").select(
        "doc_id", "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark window, with their columns unchanged."""
    key = "_text_key"
    found = contamination(documents, benchmark, text).select(F.col("text_key").alias(key))
    return documents.withColumn(key, text_key(text)).join(found, key, "left_anti").drop(key)
