"""A Bloom filter over keys, to leave rows out of a join's shuffle that have no partner.

It lets a small share of other rows through and never stops a key it holds, so
the join after it stays right.  Its size follows the number of keys up to
``MOST_BITS``; beyond that it lets more rows through and the join does more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS_PER_KEY = 12
MOST_BITS = 1 << 28  # 32 MB
PROBES = 4
TESTED_KEYS = 1 << 16  # at once; a batch of documents can hold millions


def _places(keys: np.ndarray, bits: int) -> np.ndarray:
    """Bit numbers of each key, a row per probe; ``bits`` is a power of two."""
    mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    return np.stack([(mixed + np.uint64(k) * step * np.uint64(0xC2B2AE3D)) >> np.uint64(64 - (bits.bit_length() - 1)) for k in range(PROBES)])


class KeyFilter:
    """Built from a column ``key bigint``; tested in tasks."""

    def __init__(self, spark: SparkSession, keys: DataFrame, n_keys: int):
        bits = 1 << max(10, min(MOST_BITS.bit_length() - 1, (n_keys * BITS_PER_KEY).bit_length()))

        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = np.zeros(bits // 8, np.uint8)
            for batch in batches:
                for places in _places(batch.column(0).to_numpy(), bits):
                    np.bitwise_or.at(table, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))
            yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()], pa.binary())], ["bits"])

        either = lambda a, b: bytes(np.frombuffer(a, np.uint8) | np.frombuffer(b, np.uint8))
        parts = keys.select("key").mapInArrow(fill, "bits binary").rdd.map(lambda row: bytes(row[0]))
        self.table = spark.sparkContext.broadcast((bits, parts.treeReduce(either) if n_keys else bytes(bits // 8)))

    def may_hold(self, key: Column) -> Column:
        """Whether a ``bigint`` column may be among the keys."""
        shared = self.table

        @F.arrow_udf("boolean")
        def test(keys: pa.Array) -> pa.Array:
            return pa.array(_test(keys.to_numpy(zero_copy_only=False), *shared.value))

        return test(key)

    def held_of(self, keys: Column) -> Column:
        """The keys of an ``array<bigint>`` column that may be among the filter's."""
        shared = self.table

        @F.arrow_udf("array<bigint>")
        def choose(rows: pa.Array) -> pa.Array:
            flat = rows.flatten()
            held = _test(flat.to_numpy(zero_copy_only=False), *shared.value)
            ends = np.concatenate([[0], np.cumsum(held)])
            offsets = rows.offsets.to_numpy() - rows.offsets[0].as_py()
            return pa.ListArray.from_arrays(pa.array(ends[offsets], pa.int32()), flat.filter(pa.array(held)))

        return choose(keys)


def _test(keys: np.ndarray, bits: int, table: bytes) -> np.ndarray:
    filled, held = np.frombuffer(table, np.uint8), np.ones(len(keys), bool)
    for start in range(0, len(keys), TESTED_KEYS):
        part = slice(start, start + TESTED_KEYS)
        for places in _places(keys[part], bits):
            held[part] &= (filled[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return held
