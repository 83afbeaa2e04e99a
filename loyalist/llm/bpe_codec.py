"""Byte-level BPE encoding and decoding with a published vocabulary.

A text is split at the vocabulary's special strings and then into pieces
(contractions, letters, digits, other signs, white space).  Each piece starts
as a doubly linked list of byte symbols; a priority queue holds the merge rank
of every neighbouring pair, the lowest rank (leftmost first) is merged next,
and queue entries whose pair no longer exists are skipped.  Decoding joins the
vocabulary strings of the ids.

Defined results: a null text is encoded as an empty one (no ids, empty text);
ids outside the vocabulary fail; bytes that are no valid UTF-8 decode to the
replacement character.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalist.llm.text_batches import starts_of, text_slices
from loyalist.sources.tables import read_table

# Contractions, letters, digits, other signs and white space, as byte-level vocabularies split text.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space with the word after it: no piece reaches over the start of white space, so texts are
# looked up by these longer chunks.  U+001C to U+001F count as signs here, not as white space.
CHUNKS = r"""[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.json"
CACHE_BYTES = 128 << 20  # of a worker's memory, for the ids of chunks met before
ENTRY_BYTES = 220  # of one remembered chunk: its string, its ids and their place in the table
GONE = NO_MERGE = -1


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in byte order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class KnownIds(dict):
    """Encoded ids by chunk of text, computed on first use, in limited memory.

    Chunks are kept in two halves.  When the newer half is full it becomes the
    older one, whose chunks are forgotten unless they are met again.
    """

    def __init__(self, encode, most_bytes: int):
        super().__init__()
        self.encode, self.half, self.used, self.older = encode, most_bytes // 2, 0, {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            ids = self.encode(chunk)
        size = ENTRY_BYTES + len(chunk) + len(ids)
        if self.used + size > self.half:
            self.older, self.used = dict(self), 0
            self.clear()
        if size <= self.half:
            self.used += size
            self[chunk] = ids
        return ids


class BytePairCodec:
    """Encoder and decoder for one vocabulary, given as the JSON text of its file."""

    def __init__(self, vocabulary: str, cache_bytes: int = CACHE_BYTES):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        symbols = byte_symbols()
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.byte_ids = [ids[s] for s in symbols]
        none: dict[int, int] = {}
        self.ranks = [none] * (max(ids.values()) + 1)  # by left symbol: merge ranks by right symbol
        self.merged: list[int] = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if self.ranks[ids[left]] is none:
                self.ranks[ids[left]] = {}
            self.ranks[ids[left]].setdefault(ids[right], rank)
            self.merged.append(ids[left + right])
        strings = {i: bytes(byte_of[c] for c in s) for s, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        strings |= {i: s.encode() for s, i in self.special.items()}
        self.strings = pa.array([strings.get(i) for i in range(max(strings) + 1)], pa.binary())
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self.pieces = regex.compile(PIECES).findall
        self.chunks = re.compile(CHUNKS).findall
        self.known = KnownIds(self._encode_chunk, cache_bytes)

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = array("i")
        for piece in self.pieces(chunk):
            ids.extend(self.merge(piece.encode()))
        return ids.tobytes()

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece after all merges."""
        symbol = [self.byte_ids[b] for b in piece]
        n = len(symbol)
        ranks, merged = self.ranks, self.merged
        # rank of the pair that starts at each symbol; NO_MERGE where there is none
        pair = [ranks[left].get(right, NO_MERGE) for left, right in zip(symbol, symbol[1:])]
        pair.append(NO_MERGE)
        shift = n.bit_length()  # an entry holds the rank above the place, in as small a number as possible
        place = (1 << shift) - 1
        queue = [rank << shift | i for i, rank in enumerate(pair) if rank != NO_MERGE]
        if not queue:
            return symbol
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, i = entry >> shift, entry & place
            if pair[i] != rank:
                continue  # stale: one of the two symbols was merged since
            j = after[i]
            left = symbol[i] = merged[rank]
            symbol[j] = GONE
            pair[j] = NO_MERGE
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                rank = pair[i] = ranks[left].get(symbol[k], NO_MERGE)
                if rank != NO_MERGE:
                    heappush(queue, rank << shift | i)
            else:
                pair[i] = NO_MERGE
            h = before[i]
            if h >= 0:
                rank = pair[h] = ranks[symbol[h]].get(left, NO_MERGE)
                if rank != NO_MERGE:
                    heappush(queue, rank << shift | h)
        return [s for s in symbol if s != GONE]

    def encode(self, text: str) -> bytes:
        """The ids of a text as consecutive 32-bit integers."""
        look_up = self.known.__getitem__
        if self.special_split is None or not any(s in text for s in self.special):
            return b"".join(map(look_up, self.chunks(text)))
        parts = self.special_split.split(text)
        return b"".join(
            np.int32(self.special[part]).tobytes() if k % 2 else b"".join(map(look_up, self.chunks(part)))
            for k, part in enumerate(parts)
        )

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        rows = [self.encode(text) for text in texts.to_pylist()]
        offsets = starts_of(np.array([len(row) // 4 for row in rows], np.int64))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """Join the vocabulary strings of each row's ids."""
        flat = ids.flatten()
        known = pc.all(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self.strings)))).as_py()
        strings = self.strings.take(flat) if known is not False else None
        if strings is None or strings.null_count:
            raise ValueError("an id is not in the vocabulary")
        ends = starts_of(pc.binary_length(strings).to_numpy(zero_copy_only=False))
        rows = starts_of(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
        data = b"".join(strings.to_pylist()) if strings.offset else strings.buffers()[2]
        joined = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends[rows].astype(np.int32)), data])
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([row.decode("utf-8", "replace") for row in joined.to_pylist()], pa.string())


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text; tasks receive it as a broadcast, so only the caller needs the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """The token ids of a text column as ``array<int>``."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BytePairCodec(shared.value)  # lives as long as the task, so an idle worker holds no chunks
        for texts in batches:
            yield pa.concat_arrays([codec.encode_all(part) for part in text_slices(texts)] or [pa.array([], pa.list_(pa.int32()))])

    return token_ids.asNondeterministic()(text)


def decode(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """The text of a column of token ids."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec, step = BytePairCodec(shared.value), 2_000
        for rows in batches:
            parts = [codec.decode_all(rows.slice(k, step)) for k in range(0, len(rows), step)]
            yield pa.concat_arrays(parts or [pa.array([], pa.string())])

    return decoded.asNondeterministic()(ids)


def round_trip(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """``struct<ids, decoded>``: a text column's token ids and the text they decode to, in one pass through Python."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<ids array<int>, decoded string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BytePairCodec(shared.value)
        for texts in batches:
            ids, decoded = [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.string())]
            for part in text_slices(texts):
                ids.append(codec.encode_all(part))
                decoded.append(codec.decode_all(ids[-1]))
            yield pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(decoded)], ["ids", "decoded"])

    return both.asNondeterministic()(text)


def token_digests(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text.

    Equal digests across runs or engines show equal token streams without
    keeping the streams themselves.  The vocabulary's folder defaults to the
    one that TOKENIZER_DIR names.
    """
    vocabulary = read_vocabulary(os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    both = documents.select("doc_id", round_trip(spark, F.col("text"), vocabulary).alias("both"))
    return both.select("doc_id", "both.ids", "both.decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
