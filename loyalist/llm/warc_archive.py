"""WARC archives of crawled pages: a deterministic sharded writer and its reader.

Pages are sorted by id over ranges of equal size, whose borders follow from ids
and sizes alone; every range is written to files that roll at a compressed
size.  Record headers and digests are made anew from the
payload, dates are fixed, and gzip members carry no time, so the same pages
give the same bytes.  A file gets its name only when complete, and only files
listed in the committed manifest belong to an archive: a task that is lost and
repeated replaces its files by equal ones.

Tasks write through Arrow's file systems (local and shared folders, HDFS, S3).

Defined results: a null payload is empty; of payloads alike and of at least
``REVISIT_BYTES``, the page with the largest id keeps the payload and the
others refer to it; pages that repeat that id all keep theirs; a null url gives
a record without a target; a null id is kept as such.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loyalist.sources.tables import new_version, read_table, workspace, write_version

REVISIT_BYTES = 1000
FILE_BYTES = 32 << 20  # compressed
RANGE_BYTES = 64 << 20  # of payloads that one task writes
RECORD_BYTES = 500  # of a record beside its payload
DATE = "2026-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, bytes bigint, records bigint, sha1 string"
MANIFEST_SCHEMA = pa.schema([("file", pa.string()), ("bytes", pa.int64()), ("records", pa.int64()), ("sha1", pa.string())])
RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, target_uri string"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return gzip.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page_id: int | None, repeat: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A compressed response record, or a revisit record without payload if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = "none" if page_id is None else page_id
    return _record({
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{name}{f':{repeat}' if repeat else ''}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
    }, block)


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


class RollingFiles:
    """Writes records to files of limited size that appear under their names once complete."""

    def __init__(self, folder: str, prefix: str, most: int):
        self.store, self.folder = _open_folder(folder)
        self.store.create_dir(self.folder, recursive=True)
        self.prefix, self.most, self.done, self.out = prefix, most, [], None

    def write(self, record: bytes) -> None:
        if self.out is None:
            self.draft = f"{self.folder}/.{uuid.uuid4().hex}.part"
            self.out, self.size, self.records, self.sha1 = self.store.open_output_stream(self.draft, compression=None), 0, 0, hashlib.sha1()
        self.out.write(record)
        self.sha1.update(record)
        self.size += len(record)
        self.records += 1
        if self.size >= self.most:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            name = f"{self.prefix}-{len(self.done):05d}.warc.gz"
            self.store.move(self.draft, f"{self.folder}/{name}")
            self.done.append((name, self.size, self.records, self.sha1.hexdigest()))
            self.out = None

    def finished(self) -> list[tuple]:
        """Close the last file; a manifest row for each file."""
        self.close()
        return self.done


def range_borders(spark: SparkSession, sizes: DataFrame, range_bytes: int) -> np.ndarray:
    """The least id of each range of about ``range_bytes``, from exact sums over ``(page_id, bytes)``.

    Borders depend on ids and sizes alone.  Sums run within parts of the ids and
    are moved on by the parts before, however the ids were dealt.
    """
    by_id = sizes.where("page_id is not null").groupBy("page_id").agg(F.sum(F.col("bytes") + RECORD_BYTES).alias("bytes"))
    parts = by_id.repartitionByRange("page_id").withColumn("part", F.spark_partition_id())
    parts = spark.read.parquet(write_version(parts, workspace(spark), "page_sizes"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each part
    starts = parts.groupBy("part").agg(F.sum("bytes").alias("all")).select("part", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("start"))
    before = F.sum("bytes").over(Window.partitionBy("part").orderBy("page_id")) - F.col("bytes")
    placed = parts.withColumn("before", before).join(starts, "part")
    least = placed.groupBy(F.floor((F.col("start") + F.col("before")) / range_bytes).alias("range")).agg(F.min("page_id").alias("page_id"))
    return np.array(sorted(r["page_id"] for r in least.collect()), np.int64)


def write_archive(spark: SparkSession, pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Write ``(page_id, url, payload)`` as WARC files into ``folder``; the plan of their manifest.

    Payloads move once, to the task of their range.  Which pages refer to
    another is found from digests, and arrives there as rows of its own, ahead
    of the page it is for.
    """
    body = F.coalesce("payload", F.lit(""))
    digests = pages.select("page_id", F.octet_length(body).alias("bytes"), F.when(F.octet_length(body) >= REVISIT_BYTES, F.sha1(body)).alias("digest"))
    digests = spark.read.parquet(write_version(digests, workspace(spark), "page_digests"))
    borders = range_borders(spark, digests, range_bytes)

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.maximum(np.searchsorted(borders, pc.fill_null(ids, -(1 << 63)).to_numpy(), side="right") - 1, 0), pa.int32())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, here, last, done = None, None, object(), []
        for batch in batches:
            for number, page_id, url, payload, digest, keeper in zip(*(column for column in batch.columns)):
                number, page_id, digest = number.as_py(), page_id.as_py(), digest.as_py()
                if number != here:
                    done += files.finished() if files else []
                    files, here = RollingFiles(folder, f"pages-{number:06d}", file_bytes), number
                if page_id != last:
                    last, repeat, keepers = page_id, 0, {}
                if digest is not None:
                    keepers[digest] = keeper.as_py()
                    continue
                data = payload.as_py().encode()
                refers_to = keepers.get(hashlib.sha1(data).hexdigest()) if keepers else None
                files.write(page_record(page_id, repeat, url.as_py(), data, refers_to))
                repeat += 1
        done += files.finished() if files else []
        yield pa.RecordBatch.from_pylist([dict(zip(MANIFEST_SCHEMA.names, row)) for row in done], MANIFEST_SCHEMA)

    none = F.lit(None)
    rows = pages.select("page_id", "url", body.alias("payload"), none.cast("string").alias("digest"), none.cast("long").alias("keeper"))
    notes = references(digests).select("page_id", none.cast("string").alias("url"), none.cast("string").alias("payload"), "digest", "keeper")
    ranged = rows.unionByName(notes).select(range_of("page_id").alias("range"), "*")
    order = ["range", "page_id", F.col("digest").isNull(), "url", "payload"]
    return ranged.repartitionByRange(max(1, len(borders)), "range").sortWithinPartitions(*order).mapInArrow(write, MANIFEST)


def records_in(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each gzip member of a WARC file, read piece by piece."""
    rest = b""
    while True:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            piece = rest or stream.read(1 << 20)
            if not piece:
                if parts:
                    raise ValueError("the file ends inside a record")
                return
            parts.append(member.decompress(piece))
            rest = member.unused_data
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, body[:int(headers["Content-Length"])]


def _page_of(record_id: str | None) -> int | None:
    name = record_id and record_id.strip("<>").split(":")[2]
    return None if name in (None, "none") else int(name)


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the files in a manifest; blocks are checked against their digests."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("target_uri", pa.string())])

    def rows_of(store: fs.FileSystem, path: str) -> Iterator[dict]:
        with store.open_input_stream(path, compression=None) as stream:
            for headers, block in records_in(stream):
                http, _, payload = block.partition(b"\r\n\r\n")
                kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"]
                if _digest(block) != headers["WARC-Block-Digest"] or kind == "response" and _digest(payload) != digest:
                    raise ValueError(f"{path}: {headers['WARC-Record-ID']} doesn't match its digest")
                yield {
                    "page_id": _page_of(headers["WARC-Record-ID"]),
                    "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
                    "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
                    "record_type": kind,
                    "refers_to": _page_of(headers.get("WARC-Refers-To")),
                    "target_uri": headers.get("WARC-Target-URI"),
                }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open_folder(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = []
                for row in rows_of(store, f"{base}/{name}"):
                    rows.append(row)
                    if len(rows) == 5_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInArrow(read, RECORDS)


def references(digests: DataFrame) -> DataFrame:
    """``(page_id, digest, keeper)`` for pages whose equal payload is left out; ``keeper`` is the page that has it."""
    large = digests.where("digest is not null")
    keepers = large.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n")
    return large.join(keepers, "digest").where("keeper is not null and not (page_id <=> keeper)").select("page_id", "digest", "keeper").distinct()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared folder and read its records back."""
    base = workspace(spark)
    folder = new_version(base, "warc")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", F.col("html").alias("payload"))
    manifest = write_version(write_archive(spark, pages, folder), base, "warc_manifest")
    return read_archive(spark.read.parquet(manifest), folder)
