"""Groups words that differ by one letter, so that rare misspellings find their common form.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  That holds exactly if their common prefix and suffix together reach
the longer length less one.  Words are laid out as padded matrices of code
points, and whole blocks of words are compared with each other at once.

Blocks are only compared where a pair is possible.  Cut the longer word of a
near pair in its middle: the edit lies in one half, and the other half stands
unchanged at the same end of the other word.  So every word is filed under its
first and its last half, as the longer and as the shorter word of a pair.  A
file with very many words is split over several tasks, each of which compares
two of its parts.

Defined results: null texts and texts without letters hold no words; without
words the result is empty; ties between forms go to the first in code-point
order.  Letters are those up to U+00FF, so a code point is one byte.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalist.llm.text_batches import starts_of, text_slices
from loyalist.sources.tables import workspace, write_version

LETTERS = re.compile("[A-Za-z\u00C0-\u00FF]+")
HELD_WORDS = 200_000  # distinct words that a task counts before it passes them on
LEAST_LETTERS = 5
LEAST_COUNT = 3
FORM_RATIO = 2  # a form occurs at least this many times as often
BLOCK = 64
PART_WORDS = 16_000  # words of one file that a task compares at once
TILE_BYTES = 1 << 20
NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())])


def _matrices(words: list[bytes], width: int, right: bool) -> np.ndarray:
    """Code points of blocks of words by ``[letter, block, word]``, aligned left or right; 0 where a word has none."""
    padded = b"".join([w.rjust(width, b"\0") for w in words] if right else [w.ljust(width, b"\0") for w in words])
    return np.ascontiguousarray(np.frombuffer(padded, np.uint8).reshape(len(words), width).T).reshape(width, -1, BLOCK)


def _agreeing(a: np.ndarray, b: np.ndarray, columns: range) -> np.ndarray:
    """Length of the run of equal letters for every pair of words of each tile; padding never agrees."""
    run = np.ones((a.shape[1], BLOCK, BLOCK), bool)
    length = np.zeros(run.shape, np.int32 if len(columns) > 255 else np.uint8)
    b = np.where(b == 0, 1, b)  # a word's padding differs from the other's
    for c in columns:
        run &= a[c][:, :, None] == b[c][:, None, :]
        if not run.any():
            break
        length += run
    return length


def near_pairs(words: list[bytes], files: np.ndarray, longer: np.ndarray, last_half: np.ndarray, parts: np.ndarray, apart: np.ndarray):
    """Index pairs of near words within each file; rows are sorted by file.

    ``longer`` is the length of the longer word for which a row is filed, and
    ``last_half`` tells which half it is filed under.  Where ``apart`` is set,
    only words of different ``parts`` are compared.
    """
    n = len(words)
    sizes = np.fromiter(map(len, words), np.int64, n)
    blocks = -(-n // BLOCK)
    padded = blocks * BLOCK
    fill = lambda values, other: np.concatenate([values, np.full(padded - n, other, values.dtype)]).reshape(blocks, BLOCK)
    file_end = np.searchsorted(files, files, side="right") - 1
    # a block meets itself and those up to the end of its last word's file
    reach = file_end[np.minimum(np.arange(1, blocks + 1) * BLOCK, n) - 1] // BLOCK
    met = reach - np.arange(blocks) + 1
    here = np.repeat(np.arange(blocks), met)
    there = here + np.arange(len(here)) - np.repeat(starts_of(met)[:-1], met)
    size, file, part, split = fill(sizes, 0), fill(files, -1), fill(parts, 0), fill(apart, False)
    long, late = fill(longer, -1), fill(last_half, False)  # padding is never near
    widths = size.max(1)
    start = 0
    while start < len(here):
        width = int(max(widths[here[start]], widths[there[start]]))
        stop = start + max(1, TILE_BYTES // (BLOCK * (BLOCK + 2 * width)))
        x, y = here[start:stop], there[start:stop]
        width = int(max(widths[x].max(), widths[y].max()))
        used, place = np.unique(np.concatenate([x, y]), return_inverse=True)
        rows = [words[k] if k < n else b"" for b in used for k in range(b * BLOCK, (b + 1) * BLOCK)]
        left, right = (_matrices(rows, width, side) for side in (False, True))
        a, b = place[:len(x)], place[len(x):]
        prefix = _agreeing(left[:, a], left[:, b], range(width)).astype(np.int32)
        suffix = _agreeing(right[:, a], right[:, b], range(width - 1, -1, -1)).astype(np.int32)
        pair = lambda values, op: op(values[x][:, :, None], values[y][:, None, :])
        larger = pair(size, np.maximum)
        near = (prefix + suffix >= larger - 1) & pair(file, np.equal)
        near &= (larger == long[x][:, :, None]) & (larger - pair(size, np.minimum) <= 1)
        # a pair that agrees in both halves is taken where it is filed under the first one
        near &= ~(late[x][:, :, None] & (prefix >= larger // 2))
        near &= ~split[x][:, :, None] | pair(part, np.not_equal)
        t, i, j = np.nonzero(near)
        first, second = x[t] * BLOCK + i, y[t] * BLOCK + j
        once = first < second
        yield first[once], second[once]
        start = stop


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and best of the near words of each row, file by file; rows arrive sorted by file."""

    def compared(table: pa.Table) -> pa.RecordBatch | None:
        text = table.column("word").to_pylist()
        words = [w.encode("latin-1") for w in text]
        number = lambda name: table.column(name).to_numpy()
        n = number("n")
        found = list(near_pairs(words, number("file"), number("longer"), number("last_half"), number("part"), number("apart")))
        a, b = (np.concatenate([p[k] for p in found]) for k in (0, 1))
        if not len(a):
            return None
        word, other = np.concatenate([a, b]), np.concatenate([b, a])
        # bytes sort by code point, so the first of the largest counts is the best
        rank = np.empty(len(words), np.int64)
        rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        order = np.lexsort((rank[other], -n[other], word))
        word, other = word[order], other[order]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        counts = np.diff(np.append(first, len(word)))
        columns = [[text[k] for k in word[first]], counts, n[other[first]], [text[k] for k in other[first]]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, NEAR.types)], schema=NEAR)

    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < 4 * PART_WORDS:
            continue
        table = pa.Table.from_batches(held)
        files = table.column("file").to_numpy()
        whole = int(np.searchsorted(files, files[-1]))  # the last file may go on in the next batch
        if whole:
            result = compared(table.slice(0, whole))
            if result is not None:
                yield result
            held, rows = table.slice(whole).to_batches(), len(table) - whole
    if rows:
        result = compared(pa.Table.from_batches(held))
        if result is not None:
            yield result


def _filed(counts: DataFrame) -> DataFrame:
    """Each word under both halves, as the longer and the shorter word of a pair; large files are split into parts."""
    longer, size = F.col("longer"), F.length("word")
    half = F.call_function("div", longer, F.lit(2)).cast("int")
    rows = counts.select("word", "n", F.explode(F.array(size, size + 1)).alias("longer"))
    halves = F.array(F.struct(F.lit(False).alias("last_half"), F.left("word", half).alias("piece")),
                     F.struct(F.lit(True).alias("last_half"), F.right("word", longer - half).alias("piece")))
    rows = rows.select("word", "n", "longer", F.explode(halves).alias("h")).select(
        "word", "n", "longer", "h.last_half", F.xxhash64("longer", "h.last_half", "h.piece").alias("key"))
    sizes = rows.groupBy("key").agg(F.count("*").alias("words"), F.max((F.col("longer") == F.length("word"))).alias("paired"))
    sizes = sizes.where("words > 1 and paired").withColumn("parts", F.ceil(F.col("words") / PART_WORDS).cast("int"))
    rows = rows.join(sizes.select("key", "parts"), "key").withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    # with several parts, a word goes to one task for each part that its own is compared with
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return rows.select(
        "word", "n", "longer", "last_half", "part", (F.col("part") != F.col("other")).alias("apart"),
        F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("file"))


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last form that a word leads to; each pass doubles the steps taken."""
    base = workspace(spark)
    keep = lambda df: spark.read.parquet(write_version(df, base, "word_roots"))
    roots = keep(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = keep(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Near words, form and root of each word of ``counts(word, n)``.

    ``form`` is the commonest near word if it is at least ``FORM_RATIO`` times
    as common, and ``root`` the end of the chain of forms, or the word itself.
    """
    base = workspace(spark)
    keep = lambda df, name: spark.read.parquet(write_version(df, base, name))
    counts = keep(counts, "word_counts")
    filed = _filed(counts).repartition("file").sortWithinPartitions("file")
    near = filed.mapInArrow(_near_words, "word string, n_near bigint, best_n bigint, best string")
    best = near.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("order"), "best")).alias("top"))
    common = -F.col("top.order") >= FORM_RATIO * F.col("n")
    words = keep(counts.join(best, "word", "left").select(
        "word", F.when(common, F.col("top.best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("top.order")).alias("form_n")), "word_forms")
    roots = _roots(spark, words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: occurrences over all texts of words with enough letters, A to Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for part in text_slices(batch.column(0)):
                for content in pc.ascii_lower(part).to_pylist():
                    counts.update(LETTERS.findall(content))
                if len(counts) > HELD_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    found = documents.select(text).mapInArrow(count, "word string, n bigint").where(F.length("word") >= LEAST_LETTERS)
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
