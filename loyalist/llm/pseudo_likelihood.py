"""Masked pseudo-likelihood of texts under a bidirectional window network.

Every word of a text is predicted from the two words on either side of it; the
sum of the log probabilities scores the text.  The network predicts the
commonest words by themselves, and any other word as one of a few classes by
its ending, or as containing signs; such a word then has its share of all words
of its class in the corpus.

All words of the corpus are counted.  The number of those that the network
predicts by themselves grows as the square root of the number of distinct ones.
The counts of the others stay in a table that is joined on the word, as they
grow with the corpus.  Every task trains the network on its own texts, starting
from the same weights; the results are averaged in a tree, weighted by the
words trained on.

Defined results: null and blank texts have no words and a likelihood of 0, and
no mean; over an empty corpus the network keeps its starting weights.
Repeated rows are scored alike.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalist.llm.text_batches import split_words, starts_of, text_slices
from loyalist.sources.tables import read_table, workspace, write_version

LEAST_GROUPS = 32  # a word is predicted as its group, then as a member of it
ENDINGS = 63
EDGE = -1  # stands beyond the ends of a text
REACH = 2
HIDDEN = 24
BATCH = 8192
RATE = 0.1


def plain_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words in lower case without closing marks, dictionary encoded, and their number per text."""
    words, counts = split_words(texts)
    coded = words.dictionary_encode()
    plain = pc.utf8_rtrim(pc.utf8_lower(coded.dictionary), ".,;:!?").dictionary_encode()
    return pa.DictionaryArray.from_arrays(plain.indices.take(coded.indices), plain.dictionary), counts


def endings(words: pa.Array) -> np.ndarray:
    """Class of each word by its ending, or the last class if it holds signs."""
    tails = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
    classes = np.array([sum(map(ord, tail)) % ENDINGS for tail in tails.dictionary.to_pylist()], np.int32)
    letters = pc.match_substring_regex(words, r"^\p{L}+$").to_numpy(zero_copy_only=False)
    return np.where(letters, classes[tails.indices.to_numpy()], np.int32(ENDINGS))


def word_counts(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """A written table of every word in a column ``text``, with its class and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                words, _ = plain_words(part)
                times = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                columns = [words.dictionary, pa.array(endings(words.dictionary)), pa.array(times, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["word", "ending", "times"])

    counts = texts.select("text").mapInArrow(count, "word string, ending int, times bigint")
    total = counts.groupBy("word", "ending").agg(F.sum("times").alias("times"))
    return spark.read.parquet(write_version(total, workspace(spark), "word_counts"))


def group_count(distinct: int) -> int:
    """Groups of the network for so many distinct words; each has as many members."""
    return max(LEAST_GROUPS, math.ceil(distinct**0.25))


def common_words(counts: DataFrame, groups: int) -> DataFrame:
    """The commonest words, as many as a network of ``groups`` groups predicts by themselves."""
    return counts.orderBy(F.desc("times"), "word").limit(groups**2 - ENDINGS - 1).select("word")


def rare_shares(counts: DataFrame, common: DataFrame) -> DataFrame:
    """Log of the share that each word outside ``common`` has of its class."""
    rare = counts.join(F.broadcast(common), "word", "left_anti")
    classes = rare.groupBy("ending").agg(F.sum("times").alias("total"))
    return rare.join(F.broadcast(classes), "ending").select("word", F.log(F.col("times") / F.col("total")).alias("share"))


class WindowNetwork:
    """One hidden layer over the neighbours of a word, and a two-level softmax over the vocabulary."""

    def __init__(self, vocabulary: list[str], groups: int = LEAST_GROUPS, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.vocabulary = pa.array(vocabulary, pa.string())
        self.groups = groups
        self.common = groups**2 - ENDINGS - 1  # ids from here on are classes
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.weights = [draw(2 * REACH, groups**2 + 1, HIDDEN), draw(HIDDEN, groups), draw(groups, HIDDEN, groups)]

    def ids(self, words: pa.Array) -> np.ndarray:
        """Vocabulary ids of distinct words; those of other words are their classes'."""
        known = pc.fill_null(pc.index_in(words, self.vocabulary), -1).to_numpy(zero_copy_only=False)
        return np.where(known >= 0, known, self.common + endings(words)).astype(np.int64)

    @staticmethod
    def windows(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of the neighbours of every word, a row per side and distance."""
        text = np.repeat(np.arange(len(counts)), counts)
        around = np.full((2 * REACH, len(ids)), EDGE, np.int64)
        for row, shift in enumerate([*range(-REACH, 0), *range(1, REACH + 1)]):
            low, high = max(0, -shift), len(ids) - max(0, shift)
            if high > low:
                same = text[low:high] == text[low + shift:high + shift]
                around[row, low:high] = np.where(same, ids[low + shift:high + shift], EDGE)
        return around

    def run(self, ids: np.ndarray, around: np.ndarray, learn: list[np.ndarray] | None = None) -> np.ndarray:
        """Log probability of each word given its neighbours; with ``learn`` (squared slopes), also a training step."""
        order = np.argsort((ids // self.groups).astype(np.min_scalar_type(self.groups)), kind="stable")
        target, near = ids[order], around[:, order]
        group, member = target // self.groups, target % self.groups
        enter, to_group, to_member = self.weights
        hidden = enter[0].take(near[0], 0)
        for k in range(1, 2 * REACH):
            hidden += enter[k].take(near[k], 0)
        np.tanh(hidden, out=hidden)
        every = np.arange(len(target))

        def surprise(scores: np.ndarray, truth: np.ndarray) -> np.ndarray:
            """Log probability of the true row of each column; ``scores`` become the slopes if there is learning."""
            scores -= scores.max(0)
            chosen = scores[truth, every[:len(truth)]]
            np.exp(scores, out=scores)
            total = scores.sum(0)
            if learn is not None:
                scores /= total
                scores[truth, every[:len(truth)]] -= 1
            return chosen - np.log(total)

        scores = to_group.T @ hidden.T
        log_p = surprise(scores, group)
        bounds = np.searchsorted(group, np.arange(self.groups + 1))
        slopes = back = None
        if learn is not None:
            slopes = [np.zeros_like(enter), (scores @ hidden).T, np.zeros_like(to_member)]
            back = scores.T @ to_group.T
        for g in range(self.groups):
            a, b = bounds[g], bounds[g + 1]
            if b > a:
                scores = to_member[g].T @ hidden[a:b].T
                log_p[a:b] += surprise(scores, member[a:b])
                if learn is not None:
                    slopes[2][g] = (scores @ hidden[a:b]).T
                    back[a:b] += scores.T @ to_member[g].T
        if learn is not None:
            back *= 1 - hidden**2
            for k in range(2 * REACH):
                by_id = np.argsort(near[k].astype(np.min_scalar_type(-len(enter[k]))), kind="stable")
                seen, first = np.unique(near[k][by_id], return_index=True)
                slopes[0][k][seen] = np.add.reduceat(back[by_id], first)
            for weight, square, slope in zip(self.weights, learn, slopes):
                slope /= len(ids)
                square += slope**2
                weight -= RATE * slope / np.sqrt(square)
        result = np.empty(len(ids), np.float32)
        result[order] = log_p
        return result

    def train(self, texts: Iterator[pa.Array]) -> int:
        """Train on every word of the texts; the number of words trained on."""
        squares, seen = [np.full_like(w, 1e-8) for w in self.weights], 0
        rng = np.random.default_rng(0)
        for part in texts:
            words, counts = plain_words(part)
            ids = self.ids(words.dictionary)[words.indices.to_numpy()]
            around = self.windows(ids, counts)
            targets = rng.permutation(len(ids))
            for start in range(0, len(targets), BATCH):
                chosen = targets[start:start + BATCH]
                self.run(ids[chosen], around[:, chosen], squares)
                seen += len(chosen)
        return seen

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
        """Summed log probability and number of words of each text, with classes for rare words.

        Then the rare words, and for each the places of the texts that hold it,
        as 4-byte numbers, one for each time.
        """
        words, counts = plain_words(texts)
        known, index = self.ids(words.dictionary), words.indices.to_numpy()
        ids = known[index]
        around = self.windows(ids, counts)
        step = 1 << 16
        parts = [self.run(ids[k:k + step], around[:, k:k + step]) for k in range(0, len(ids), step)]
        log_p = np.concatenate([*parts, np.zeros(0, np.float32)]).astype(np.float64)
        text = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        rare, at = known >= self.common, np.flatnonzero(ids >= self.common)
        places = text[at[np.argsort(index[at], kind="stable")]]
        ends = starts_of(4 * np.bincount(index[at], minlength=len(known))[rare]).astype(np.int32)
        held = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(places)])
        return np.bincount(text, log_p, len(counts)), counts, words.dictionary.filter(pa.array(rare)), held


def learn(spark: SparkSession, texts: DataFrame, common: DataFrame, groups: int) -> WindowNetwork:
    """Train on a column ``text``: one network per task, averaged by the words each has seen."""
    network = WindowNetwork([row["word"] for row in common.collect()], groups)
    start = spark.sparkContext.broadcast(network)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pickle.loads(pickle.dumps(start.value))
        seen = own.train(part for batch in batches for part in text_slices(batch.column(0)))
        if seen:
            flat = np.concatenate([w.ravel() for w in own.weights]) * np.float32(seen)
            yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([flat.tobytes()], pa.binary())], ["seen", "total"])

    trained = texts.select("text").mapInArrow(train, "seen bigint, total binary").rdd.map(
        lambda row: (row[0], np.frombuffer(row[1], np.float32).astype(np.float64)))
    none = (0, np.zeros(sum(w.size for w in network.weights)))
    add = lambda a, b: (a[0] + b[0], a[1] + b[1])
    seen, total = trained.treeAggregate(none, add, add, depth=3)
    if seen:
        ends = np.cumsum([w.size for w in network.weights])[:-1]
        network.weights = [
            part.reshape(w.shape).astype(np.float32) for part, w in zip(np.split(total / seen, ends), network.weights)]
    return network


def likelihoods(spark: SparkSession, network: WindowNetwork, shares: DataFrame, documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``log_likelihood`` of each document.

    Documents are scored in blocks.  A block sends each of its rare words once to
    the table of shares, with the places of its documents that hold the word,
    and adds up what comes back.
    """
    shared = spark.sparkContext.broadcast(network)
    row = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words bigint, log_likelihood double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            start = 0
            for part in text_slices(batch.column("text")):
                ids, n = batch.column("doc_id").slice(start, len(part)), len(part)
                totals, counts, words, held = shared.value.score(part)
                own = pa.array(np.arange(n, dtype=np.int32)).view(pa.binary(4)).cast(pa.binary())
                # no word holds a blank: a document's own row meets no share, and these rows are spread over the tasks
                keys = pa.array([f"{block} {k}" for k in range(n)], pa.string())
                none = pa.nulls(len(words), pa.int64())
                for columns in (
                    [keys, own, ids, pa.array(counts, pa.int64()), pa.array(totals, pa.float64())],
                    [words, held, none.cast(ids.type), none, none.cast(pa.float64())],
                ):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(columns[0]), block)), *columns], ["block", "word", "places", "doc_id", "n_words", "log_likelihood"])
                start += n
                block += 1

    def add(block: pa.Table) -> pa.Table:
        places = np.frombuffer(b"".join(block["places"].to_pylist()), np.int32)
        times = pc.binary_length(block["places"]).to_numpy() // 4
        total = np.bincount(places, np.repeat(block["log_likelihood"].to_numpy(), times))
        own = pc.is_valid(block["n_words"])
        place = places[(np.cumsum(times) - times)[own.to_numpy()]]
        return block.filter(own).select(["doc_id", "n_words"]).append_column("log_likelihood", pa.array(total[place]))

    blocks = documents.select("doc_id", "text").mapInArrow(score, f"block bigint, word string, places binary, {row}")
    found = blocks.join(shares, "word", "left").select(
        "block", "places", "doc_id", "n_words", F.coalesce("share", "log_likelihood").alias("log_likelihood"))
    return found.groupBy("block").applyInArrow(add, row)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = word_counts(spark, documents)
    groups = group_count(counts.count())
    common = common_words(counts, groups)
    network = learn(spark, documents, common, groups)
    scored = likelihoods(spark, network, rare_shares(counts, common), documents)
    return scored.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))
