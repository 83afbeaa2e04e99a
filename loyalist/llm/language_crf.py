"""Language identification of code-switched text with a linear-chain conditional random field.

Every word of a text is labelled with a language.  A word's evidence is the sum
of learned weights of its character n-grams (those at its ends are its
affixes) and of its entry in a lexicon of frequent training words; learned
transition weights make neighbours agree.  Forward-backward gives the
probability of each language for each word, and a text gets the language with
the highest mean probability over its words.

The model is fitted on the caller from at most ``LANGUAGE_TEXTS`` labelled texts
of each language, chosen by a hash of their id; of a long text a piece is used.
Their words are rearranged into sequences that switch language, so transitions
are learned as well.  Tasks label whole texts.

Defined results: a null text, or one without a letter, is ``und`` with score 0;
so is every text if there is nothing to learn from.  Repeated rows are labelled alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loyalist.llm.text_batches import split_words, starts_of, text_slices
from loyalist.sources.tables import read_table

LANGUAGE_TEXTS = 250
PIECE_CHARS = 8_000  # longest piece of a text that is learned from
TABLE = 1 << 16  # weights of hashed n-grams
NGRAMS = (2, 3, 4)
LEXICON_COUNT = 5
SEQUENCE = 64
STEPS = 30
UNKNOWN = "und"


def letters_of(words: pa.Array) -> pa.Array:
    """Words in lower case without anything but letters."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}]+", "")


def word_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of non-empty words with end marks, the start of each word's run, and a hash of each word."""
    text = pc.binary_join_element_wise("^", words, "$", "").to_pylist()
    codes = np.frombuffer("".join(text).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, text), np.int64, len(text))
    starts = starts_of(lengths)
    place = np.arange(len(codes)) - np.repeat(starts[:-1], lengths)
    left = np.repeat(lengths, lengths) - place
    mixed = (codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    whole = np.add.reduceat(mixed * (2 * place.astype(np.uint64) + np.uint64(1)) ** np.uint64(3), starts[:-1])
    found = []
    for n in NGRAMS:
        gram = np.full(len(codes), n, np.uint64)
        for k in range(n):
            gram = (gram ^ np.roll(mixed, -k)) * np.uint64(0xC2B2AE3D27D4EB4F)
        # past a word's end the slot holds the neutral entry
        found.append(np.where(left >= n, (gram >> np.uint64(40)).astype(np.int64) % TABLE, TABLE))
    return np.stack(found, 1).ravel(), starts[:-1] * len(NGRAMS), whole


@dataclass
class LanguageCrf:
    """Languages, weights of hashed n-grams and lexicon words by language, and transitions."""

    languages: list[str]
    ngrams: np.ndarray
    lexicon: np.ndarray  # sorted word hashes
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def evidence(self, words: pa.Array) -> np.ndarray:
        """Log weight of each language for each word."""
        grams, starts, whole = word_ngrams(words)
        total = np.stack([np.add.reduceat(column[grams], starts) for column in self.ngrams.T], 1)
        return total + self.lexicon_weights[lexicon_rows(self.lexicon, whole)]

    def posteriors(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Mean probability of each language over the words of each text; zeros for texts without words."""
        coded = words.dictionary_encode()
        score = self.evidence(coded.dictionary)
        emit = np.exp(score - score.max(1, keepdims=True)).astype(np.float32)[coded.indices.to_numpy()]
        return forward_backward(emit, np.exp(self.transitions).astype(np.float32), counts)


def lexicon_rows(lexicon: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Row of each word hash in the lexicon; the row after the last for other words."""
    at = np.searchsorted(lexicon, whole)
    known = at < len(lexicon)
    known[known] = lexicon[at[known]] == whole[known]
    return np.where(known, at, len(lexicon))


def forward_backward(emit: np.ndarray, step: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean label probabilities of each sequence; ``emit`` holds the sequences' words one after another.

    All sequences advance together, longest first, so each position is one
    small matrix product over the sequences that reach it.
    """
    mean = np.zeros((len(counts), emit.shape[1]))
    order = np.argsort(-counts, kind="stable")
    order = order[counts[order] > 0]
    if not len(order):
        return mean
    lengths = counts[order]
    active = len(order) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
    begins = starts_of(active)
    rank = np.empty(len(counts), np.int64)
    rank[order] = np.arange(len(order))
    texts = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(emit)) - np.repeat(starts_of(counts)[:-1], counts)
    slot = begins[place] + rank[texts]
    timed = np.empty_like(emit)
    timed[slot] = emit
    ahead = np.empty_like(emit)
    now = timed[:active[0]]
    for t, n in enumerate(active):
        here = timed[begins[t]:begins[t + 1]]
        now = here if t == 0 else (now[:n] @ step) * here
        now = now / now.sum(1, keepdims=True)
        ahead[begins[t]:begins[t + 1]] = now
    back = np.ones((0, emit.shape[1]), np.float32)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        if len(back) < n:
            back = np.concatenate([back, np.ones((n - len(back), emit.shape[1]), np.float32)])
        ahead[begins[t]:begins[t + 1]] *= back
        back = (timed[begins[t]:begins[t + 1]] * back) @ step.T
        back = back / back.sum(1, keepdims=True)
    ahead /= ahead.sum(1, keepdims=True)
    by_word = ahead[slot].astype(np.float64)
    filled = counts > 0
    mean[filled] = np.add.reduceat(by_word, starts_of(counts)[:-1][filled]) / counts[filled, None]
    return mean


def fit(texts: list[str], labels: list[str], seed: int = 7) -> LanguageCrf | None:
    """Fit the field by gradient ascent on sequences that switch between texts."""
    words, counts = split_words(pa.array(texts, pa.string()))
    words = letters_of(words)
    filled = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    languages = sorted(set(labels))
    gold = np.repeat([languages.index(x) for x in labels], counts)[filled]
    coded = words.filter(pa.array(filled)).dictionary_encode()
    index = coded.indices.to_numpy()
    if not len(index):
        return None
    rng = np.random.default_rng(seed)
    # runs of words of one language, shuffled, then cut into sequences: they switch language here and there
    runs = np.array_split(np.arange(len(index)), max(1, len(index) // 24))
    mixed = np.concatenate([runs[k] for k in rng.permutation(len(runs))])
    mixed = np.resize(mixed, -(-len(mixed) // SEQUENCE) * SEQUENCE).reshape(-1, SEQUENCE)
    word, label = index[mixed.T], gold[mixed.T]  # a row per position: all sequences advance together

    grams, starts, whole = word_ngrams(coded.dictionary)
    often = np.bincount(index, minlength=len(whole)) >= LEXICON_COUNT
    lexicon = np.unique(whole[often])
    row = lexicon_rows(lexicon, whole)
    k, n = len(languages), word.size
    weights = [np.zeros((TABLE + 1, k)), np.zeros((len(lexicon) + 1, k)), np.zeros((k, k))]
    squares = [np.full_like(w, 1e-6) for w in weights]
    truth = np.eye(k)[label]
    pairs = np.zeros((k, k))
    np.add.at(pairs, (label[:-1], label[1:]), 1)
    per_word = np.diff(np.append(starts, len(grams)))
    for _ in range(STEPS):
        score = np.stack([np.add.reduceat(c[grams], starts) for c in weights[0].T], 1) + weights[1][row]
        emit = np.exp(score - score.max(1, keepdims=True))[word]
        step = np.exp(weights[2])
        ahead, back = np.empty_like(emit), np.ones_like(emit)
        ahead[0] = emit[0] / emit[0].sum(1, keepdims=True)
        for t in range(1, SEQUENCE):
            now = (ahead[t - 1] @ step) * emit[t]
            ahead[t] = now / now.sum(1, keepdims=True)
        both = np.zeros((k, k))
        for t in range(SEQUENCE - 2, -1, -1):
            after = emit[t + 1] * back[t + 1]
            now = after @ step.T
            both += step * ((ahead[t] / (ahead[t] * now).sum(1, keepdims=True)).T @ after)
            back[t] = now / now.sum(1, keepdims=True)
        likely = ahead * back
        wrong = truth - likely / likely.sum(2, keepdims=True)
        by_word = np.stack([np.bincount(word.ravel(), wrong[:, :, c].ravel(), len(whole)) for c in range(k)], 1)
        spread = np.repeat(by_word, per_word, 0)
        slopes = [
            np.stack([np.bincount(grams, spread[:, c], TABLE + 1) for c in range(k)], 1) / n,
            np.stack([np.bincount(row, by_word[:, c], len(lexicon) + 1) for c in range(k)], 1) / n,
            (pairs - both) / n,
        ]
        slopes[0][TABLE] = slopes[1][len(lexicon)] = 0  # neutral entries stay 0
        for w, s, g in zip(weights, squares, slopes):
            s += g * g
            w += 0.2 * g / np.sqrt(s)
    return LanguageCrf(languages, weights[0].astype(np.float32), lexicon, weights[1].astype(np.float32), weights[2])


def learn(documents: DataFrame, id_: str = "doc_id", text: str = "text", lang: str = "lang",
          sample: int = LANGUAGE_TEXTS) -> LanguageCrf | None:
    """Fit on at most ``sample`` labelled documents of each language; None if none has a label and letters."""
    labelled = documents.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    known = {r["lang"]: r["count"] for r in labelled.groupBy(F.col(lang).alias("lang")).count().collect()}
    if not known:
        return None
    # rows whose hash lies below their language's bound: about twice the sample, so few rows leave each task
    bound = F.create_map(*[F.lit(x) for name, n in known.items() for x in (name, min(1.0, 2 * sample / n))])[F.col(lang)]
    place = F.xxhash64(id_)
    chosen = labelled.where(F.pmod(place, F.lit(1 << 32)) < bound * float(1 << 32))
    start = F.pmod(place, F.greatest(F.length(text) - PIECE_CHARS, F.lit(0)) + 1).cast("int") + 1
    pieces = chosen.select(F.substr(F.col(text), start, F.lit(PIECE_CHARS)).alias("text"), F.col(lang).alias("lang"), place.alias("place"))
    first = Window.partitionBy("lang").orderBy("place", "text")
    rows = pieces.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= sample).orderBy("place", "lang", "text").collect()
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(spark: SparkSession, model: LanguageCrf | None, text: Column) -> Column:
    """``struct<lang, score>`` of a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang string, score double>")
    def labelled(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in text_slices(texts):
            field = shared.value
            if field is None:
                names += [UNKNOWN] * len(part)
                scores += [0.0] * len(part)
                continue
            words, counts = split_words(part)
            coded = words.dictionary_encode()
            letters = letters_of(coded.dictionary).take(coded.indices)
            filled = pc.binary_length(letters).to_numpy(zero_copy_only=False) > 0
            rows = np.repeat(np.arange(len(part)), counts)[filled]
            mean = field.posteriors(letters.filter(pa.array(filled)), np.bincount(rows, minlength=len(part)))
            best = mean.argmax(1)
            scores += np.minimum(mean.max(1), 1.0).tolist()
            names += [field.languages[b] if m > 0 else UNKNOWN for b, m in zip(best, mean.max(1))]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return labelled.asNondeterministic()(text)


def held_out() -> Column:
    """Documents that are never learned from: a fifth of them, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents outside the held-out fifth."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = learn(documents.where(~held_out()))
    return documents.select("doc_id", held_out().alias("held_out"), identify(spark, model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
