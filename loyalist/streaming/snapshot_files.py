"""Continuous ingest of delivered snapshot files.

Delivered files land as Parquet files of ``(file_name, line_no, line)`` rows,
each holding whole delivered files.  Spark's file source picks up new files
once each, records its progress in the checkpoint, and hands every
micro-batch whole files, so each header travels with its lines.  Every
micro-batch is parsed with the batch ingest rules and appended to the typed
snapshot and the quarantine as one epoch of each; a replayed epoch after a
restart is written again with the same rows and read once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loyalist import schema as S
from loyalist.sources import snapshot_files as parser
from loyalist.sources.versioned import EpochTable

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

ROW_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, S.ATTRIBUTE_TYPES[c]) for c in S.SNAPSHOT_COLUMNS]
    + [T.StructField("store_note", T.StringType()), T.StructField("channel", T.StringType())]
)
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


@dataclass(frozen=True)
class FileStreamTables:
    rows: EpochTable
    quarantine: EpochTable

    def typed_rows(self) -> DataFrame:
        return self.rows.read(ROW_SCHEMA)

    def rejected(self) -> DataFrame:
        return self.quarantine.read(QUARANTINE_SCHEMA)


def file_stream_tables(spark: SparkSession, table_dir: str) -> FileStreamTables:
    return FileStreamTables(
        EpochTable(spark, f"{table_dir}/typed_snapshot"), EpochTable(spark, f"{table_dir}/quarantine")
    )


def start(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops when the landing folder is drained."""
    tables = file_stream_tables(spark, table_dir)

    def ingest_batch(batch: DataFrame, epoch: int) -> None:
        parsed = parser.parse_lines(parser.spread_lines(batch)).persist()
        tables.rows.write(parser.accepted_rows(parsed), epoch)
        tables.quarantine.write(parser.rejected_lines(parsed), epoch)
        parsed.unpersist()

    stream = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    writer = stream.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
