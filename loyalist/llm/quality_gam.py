"""Text quality classifier: a generalised additive model with pairwise interactions.

Each text becomes a row of measures of the whole text.  The model holds one
lookup table per measure and one per chosen pair of measures; boosting visits
them in turn and adds a shallow tree, fitted to the current error, to the
table.  A score is the sum of the entries a text falls into, taken for whole
batches at once, and its logistic function.

The model is fitted on the caller from the measures of at most
``SAMPLE_ROWS`` labelled texts, chosen by a hash of their id.

Defined results: null texts count as empty, and empty texts get the score of
their measures like any other; with no label, or a single one, every score is the
share of label 1 (one half without labels).  A text labelled both ways counts as 0.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalist.llm.text_batches import split_words, starts_of, text_slices
from loyalist.sources.tables import read_table, workspace, write_version

SAMPLE_ROWS = 20_000
BINS = 32
PAIRS = 10
ROUNDS = 150
RATE = 0.1

MEASURES = (
    "log_bytes", "upper", "digits", "symbols", "marks", "spaces", "line_ends", "non_ascii",
    "word_bytes", "distinct_words", "commonest_word", "repeated_lines", "words_per_line", "long_words",
)
SYMBOLS = b"#*$%&|<>@^~_=+{}[]\\/"
MARKS = b".,;:!?'\"()-"


def _byte_classes() -> np.ndarray:
    kind = np.zeros(256, np.uint8)
    kind[ord("A"):ord("Z") + 1] = 1
    kind[ord("0"):ord("9") + 1] = 2
    kind[list(SYMBOLS)] = 3
    kind[list(MARKS)] = 4
    kind[list(b" \t\r\v\f")] = 5
    kind[ord("\n")] = 6
    kind[0x80:] = 7
    return kind


CLASSES = _byte_classes()


def _group_sizes(rows: np.ndarray, codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct codes of each row, and the count of its commonest one."""
    distinct, commonest = np.zeros(n), np.zeros(n)
    if len(rows):
        pairs, times = np.unique(rows.astype(np.int64) << 32 | codes, return_counts=True)
        of = (pairs >> 32).astype(np.int64)
        distinct = np.bincount(of, minlength=n).astype(float)
        np.maximum.at(commonest, of, times)
    return distinct, commonest


def text_measures(texts: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` per text."""
    n = len(texts)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = starts_of(sizes)
    kinds = CLASSES[np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)]
    filled = sizes > 0
    counts = np.zeros((8, n))
    for k in range(1, 8):
        counts[k][filled] = np.add.reduceat((kinds == k).astype(np.int32), starts[:-1][filled]) if filled.any() else 0
    share = counts / np.maximum(sizes, 1)

    words, per_text = split_words(texts)
    rows = np.repeat(np.arange(n), per_text)
    distinct, commonest = _group_sizes(rows, words.dictionary_encode().indices.to_numpy(), n)
    n_words = np.maximum(per_text, 1)
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False)
    word_bytes, long_words = np.bincount(rows, lengths, n), np.bincount(rows, lengths > 15, n)

    lines = pc.split_pattern(texts, "\n")
    line = lines.flatten()
    full = pc.binary_length(line).to_numpy(zero_copy_only=False) > 0
    line_rows = np.repeat(np.arange(n), pc.list_value_length(lines).to_numpy(zero_copy_only=False))[full]
    n_lines = np.maximum(np.bincount(line_rows, minlength=n), 1)
    kinds_of_line, _ = _group_sizes(line_rows, line.filter(pa.array(full)).dictionary_encode().indices.to_numpy(), n)
    return np.stack([
        np.log1p(sizes), *share[1:], word_bytes / n_words, distinct / n_words, commonest / n_words,
        1 - kinds_of_line / n_lines, per_text / n_lines, long_words / n_words,
    ], 1).astype(np.float32)


def measured(text: Column) -> Column:
    """The measures of a text column as ``array<float>``."""

    @F.arrow_udf("array<float>")
    def measures(texts: pa.Array) -> pa.Array:
        rows = [text_measures(part) for part in text_slices(texts)]
        flat = np.concatenate(rows).ravel() if rows else np.zeros(0, np.float32)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(MEASURES)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

    return measures.asNondeterministic()(text)


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + 1.0)


def _cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Best gain of splitting consecutive bins in two, and the first bin of the right part."""
    if len(slope) < 2:
        return 0.0, 1
    s, w = np.cumsum(slope), np.cumsum(weight)
    gain = _gain(s[:-1], w[:-1]) + _gain(s[-1] - s[:-1], w[-1] - w[:-1]) - _gain(s[-1:], w[-1:])
    return float(gain.max()), int(gain.argmax()) + 1


def _tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf values, by bin, of a tree with two levels of cuts over one measure."""
    _, middle = _cut(slope, weight)
    values = np.zeros(len(slope))
    for low, high in ((0, middle), (middle, len(slope))):
        _, inner = _cut(slope[low:high], weight[low:high])
        for a, b in ((low, low + inner), (low + inner, high)):
            if b > a:
                values[a:b] = slope[a:b].sum() / (weight[a:b].sum() + 1.0)
    return values


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A cut over one measure, then one over the other on either side: its gain and its values by both bins."""
    _, middle = _cut(slope.sum(1), weight.sum(1))
    values, gain = np.zeros(slope.shape), -float(_gain(slope.sum(), weight.sum()))
    for rows in (slice(0, middle), slice(middle, len(slope))):
        s, w = slope[rows].sum(0), weight[rows].sum(0)
        _, inner = _cut(s, w)
        for columns in (slice(0, inner), slice(inner, len(s))):
            values[rows, columns] = s[columns].sum() / (w[columns].sum() + 1.0)
            gain += float(_gain(s[columns].sum(), w[columns].sum()))
    return gain, values


@dataclass
class AdditiveModel:
    """Base score, bin edges of each measure, and the lookup tables of measures and pairs."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, measures: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, measures[:, k], side="right") for k, e in enumerate(self.edges)]

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        total, bins = np.full(len(measures), self.base), self.bins(measures)
        for table, of in zip(self.tables, bins):
            total += table[of]
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def fit(measures: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost single measures in turn, then the pairs that explain most of what is left."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        if len(labels):
            model.base = 20.0 if labels[0] else -20.0
        return model
    model.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in measures.T]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    bins, total = model.bins(measures), np.full(len(labels), model.base)

    def error() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for table, of in zip(model.tables, bins):
            slope, weight = error()
            step = RATE * _tree(np.bincount(of, slope, len(table)), np.bincount(of, weight, len(table)))
            table += step
            total += step[of]

    def grid(a: int, b: int, values: np.ndarray) -> np.ndarray:
        shape = len(model.tables[a]), len(model.tables[b])
        return np.bincount(bins[a] * shape[1] + bins[b], values, shape[0] * shape[1]).reshape(shape)

    slope, weight = error()
    gains = {(a, b): _pair_tree(grid(a, b, slope), grid(a, b, weight))[0] for a, b in combinations(range(len(bins)), 2)}
    for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros((len(model.tables[pair[0]]), len(model.tables[pair[1]])))
    for _ in range(ROUNDS // 3):
        for (a, b), table in model.pairs.items():
            slope, weight = error()
            step = RATE * _pair_tree(grid(a, b, slope), grid(a, b, weight))[1]
            table += step
            total += step[bins[a], bins[b]]
    return model


def learn(measured_docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on at most ``sample`` documents of ``(doc_id, measures)`` that have a quality label."""
    marked = labels.where(F.col("quality").isin(0, 1))
    # rows whose hash lies below a bound: about twice the sample, so few rows leave each task
    bound = min(1.0, 2 * sample / max(1, measured_docs.join(marked, "doc_id", "left_semi").count()))
    chosen = lambda rows: rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < bound * float(1 << 32))
    marks = chosen(marked).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = (chosen(measured_docs).join(marks, "doc_id").select("measures", "quality", F.xxhash64("doc_id").alias("place"))
            .orderBy("place", "measures").limit(sample).collect())
    measures = np.array([r["measures"] for r in rows], np.float32).reshape(-1, len(MEASURES))
    return fit(measures, np.array([r["quality"] for r in rows], float))


def scored(spark: SparkSession, model: AdditiveModel, measures: Column) -> Column:
    """Probability of label 1 from a column of measures."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MEASURES))))

    return score.asNondeterministic()(measures)


def held_out() -> Column:
    """Documents whose labels are never learned from: a third of them, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out third."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", measured(F.col("text")).alias("measures"))
    # measures are used twice, to learn and to score, and are far smaller than the texts
    kept = spark.read.parquet(write_version(documents, workspace(spark), "document_measures"))
    model = learn(kept.where(~held_out()), read_table(spark, data_dir, "labels"))
    score = kept.select("doc_id", held_out().alias("held_out"), scored(spark, model, F.col("measures")).alias("score"))
    return score.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
