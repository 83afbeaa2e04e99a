"""Arrow helpers for whole texts: bounded slices and word splitting without Python strings."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 8 << 20  # of rows handed to Python at once
SLICE_BYTES = 2 << 20  # the numbers made from a text can take ten to twenty times its size


def bound_batches(spark: SparkSession) -> None:
    """Let this session hand rows to Python by size too; by number alone, a batch of long texts has no bound."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def release_memory() -> None:
    """Give freed memory back; workers stay, and would keep it from others on the machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` with at most ``max_bytes`` of text each.

    A longer text forms a slice of its own, so memory follows the longest text
    and not the number of rows in a batch.  Nulls become empty texts.
    """
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
    release_memory()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space of all texts in order, and the number of words per text."""
    lists = pc.ascii_split_whitespace(texts)
    pieces = lists.flatten()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    filled = pc.binary_length(pieces).to_numpy(zero_copy_only=False) > 0
    rows = np.repeat(np.arange(len(texts)), lengths)[filled]
    return pieces.filter(pa.array(filled)), np.bincount(rows, minlength=len(texts))


def starts_of(counts: np.ndarray) -> np.ndarray:
    """Offsets of consecutive runs with the given lengths, the end included."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
