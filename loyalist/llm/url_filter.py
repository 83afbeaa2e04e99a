"""URL filtering: host rules first, then a classifier over segmented host and path words.

Names in hosts are often written together.  A Viterbi search splits them into
the likeliest words by unigram counts, taken from the text of all pages.  A
multinomial naive Bayes model over these words decides the urls that no rule
covers; it learns from all urls, those with a word of ``SEED_WORDS`` standing
for unwanted ones.

Only bounded tables reach the caller: the ``VOCABULARY`` commonest words, and
as many word weights.

Defined results: a url that is null or has no ``://`` has an empty host and
path, no rule and no words, and is allowed, as is every url that the model
finds no more likely unwanted than wanted.  Repeated rows are judged alike.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalist.sources.tables import read_table

VOCABULARY = 50_000
LONGEST_WORD = 24
SMOOTHING = 100.0  # words that each class of urls is taken to have had before any is counted
SEED_WORDS = ("adult", "betting", "casino", "escort", "gambling", "malware", "phishing", "pills", "porn", "sex", "spam", "viagra", "xxx")


@dataclass(frozen=True)
class HostRule:
    """Verdict for a host with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    HostRule("net", "/", "block"),
    HostRule("example.net", "/en/", "allow"),
    HostRule("example.com", "/de/", "block"),
    HostRule("org", "/fr/", "allow"),
)


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[HostRule, ...] = RULES) -> Column:
    """Name of the longest rule that fits; null if none does."""
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    longest_first = sorted(rules, key=lambda r: len(r.name), reverse=True)
    return F.coalesce(*[F.when(fits(r), F.lit(r.name)) for r in longest_first], F.lit(None).cast("string"))


def word_counts(pages: DataFrame, html: str = "html", limit: int = VOCABULARY) -> dict[str, int]:
    """The commonest ASCII words in the text of all pages, with their counts."""
    visible = F.regexp_replace(F.coalesce(F.col(html), F.lit("")), r"<[^>]*>", " ")
    words = pages.select(F.explode(F.split(F.lower(visible), "[^a-z]+")).alias("word"))
    rows = (words.where(F.length("word").between(2, LONGEST_WORD)).groupBy("word").count()
            .orderBy(F.desc("count"), "word").limit(limit).collect())
    return {r["word"]: r["count"] for r in rows}


class Segmenter:
    """Splits names into their likeliest words."""

    def __init__(self, counts: dict[str, int], seeds: tuple[str, ...] = SEED_WORDS):
        counts = counts | {word: max(counts.get(word, 0), 1) for word in seeds}
        total = sum(counts.values())
        self.cost = {word: math.log(total / n) for word, n in counts.items()}
        self.unknown = math.log(total) + 3.0  # of a letter outside any word: dearer than the rarest word
        self.split = lru_cache(maxsize=100_000)(self._split)

    def _split(self, name: str) -> tuple[str, ...]:
        if name.isdigit():
            return ("0",)
        best, came = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = [(best[end - 1] + self.unknown, end - 1)]
            for start in range(max(0, end - LONGEST_WORD), end):
                cost = self.cost.get(name[start:end])
                if cost is not None:
                    options.append((best[start] + cost, start))
            cost, start = min(options)
            best.append(cost)
            came.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[came[end]:end])
            end = came[end]
        return tuple(reversed(words))

    def words(self, host: str, path: str) -> list[str]:
        """Words of host and path; runs of digits count as one word."""
        return [word for name in re.findall(r"[a-z]+|[0-9]+|[^\W\d_a-z]+", f"{host} {path.lower()}") for word in self.split(name)]


def segmented(spark: SparkSession, counts: dict[str, int], host: Column, path: Column) -> Column:
    """The words of host and path columns as ``array<string>``."""
    shared = spark.sparkContext.broadcast(counts)

    @F.arrow_udf("array<string>")
    def words(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        segmenter = Segmenter(shared.value)
        for hosts, paths in batches:
            rows = [segmenter.words(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
            yield pa.array(rows, pa.list_(pa.string()))

    return words(host, path)


def word_weights(urls: DataFrame, seeds: tuple[str, ...] = SEED_WORDS, limit: int = VOCABULARY) -> tuple[float, dict[str, float]]:
    """Log odds of an unwanted url before any word, and by word, from a column ``words`` of all urls."""
    bad = F.arrays_overlap("words", F.array(*map(F.lit, seeds))).cast("long")
    marked = urls.select("words", bad.alias("bad"))
    totals = marked.agg(F.sum("bad"), F.sum(1 - F.col("bad")), F.sum(F.col("bad") * F.size("words")), F.sum((1 - F.col("bad")) * F.size("words"))).first()
    n_bad, n_good, words_bad, words_good = (x or 0 for x in totals)
    rows = (marked.select("bad", F.explode("words").alias("word")).groupBy("word")
            .agg(F.sum("bad").alias("bad"), F.count("*").alias("all")).orderBy(F.desc("all"), "word").limit(limit).collect())
    # each class starts from the words' shares among all urls, so a rare word by itself tells nothing against a url
    start = lambda bad, good: SMOOTHING * (bad + good) / (words_bad + words_good)
    odds = lambda bad, good: math.log((bad + start(bad, good)) / (words_bad + SMOOTHING)) - math.log(
        (good + start(bad, good)) / (words_good + SMOOTHING))
    return math.log((n_bad + 1) / (n_good + 1)), {r["word"]: odds(r["bad"], r["all"] - r["bad"]) for r in rows}


def unwanted_odds(spark: SparkSession, weights: tuple[float, dict[str, float]], words: Column) -> Column:
    """Log odds that a url with these words is unwanted; 0 without words."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def odds(rows: pa.Array) -> pa.Array:
        prior, of = shared.value
        return pa.array([prior + sum(of.get(w, 0.0) for w in row) if row else 0.0 for row in rows.to_pylist()], pa.float64())

    return odds(words)


def page_verdicts(spark: SparkSession, data_dir: str, rules: tuple[HostRule, ...] = RULES) -> DataFrame:
    """Rule and verdict for the url of every page."""
    pages = read_table(spark, data_dir, "pages")
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = parts.withColumn("words", segmented(spark, word_counts(pages), F.col("host"), F.col("path")))
    odds = unwanted_odds(spark, word_weights(urls), F.col("words"))
    judged = urls.select("page_id", "host", "path", "words", matching_rule(F.col("host"), F.col("path"), rules).alias("rule"), odds.alias("odds"))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r.name, F.lit(r.verdict)) for r in rules], F.lit(None).cast("string"))
    by_words = F.when(F.col("odds") > 0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_words).alias("verdict"), "words", "odds")
