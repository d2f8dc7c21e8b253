"""Extract records from in-progress file uploads whose blocks can arrive out of order.

Keeping state per upload would route an entire large file through a single task. Instead, each
micro-batch goes through the distributed ``align_blocks``. Blocks that follow a gap are written
once, as *early* blocks, and stay buffered in their batch's directory. Each upload also has a
*cursor* block that holds the bytes of its partial record and the preceding byte and record counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, isnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from cellmill.operators.joins import lookup_join
from cellmill.operators.records import PROGRESS_COLUMNS, split_records
from cellmill.runtime.session import empty_frame
from cellmill.runtime.workspace import scratch_tables
from cellmill.sources.blocks import align_blocks, blocks_per_segment
from cellmill.tables.journal import Journal

_RECORDS_SCHEMA = "source_id bigint, record_no bigint, end_offset bigint, record string"
_PENDING_SCHEMA = "source_id bigint, block_no bigint, payload binary, bytes_before bigint, records_before bigint"
_ENTRY_SCHEMA = "folder string, waiting array<string>"
_IS_CURSOR = "bytes_before IS NOT NULL"


class UploadRecordSink:
    """A streaming sink that writes uploaded records to a directory as soon as they are complete."""

    def __init__(self, spark: SparkSession, path: str, record_sep: str):
        self._spark = spark
        self._path = path
        self._record_sep = record_sep
        self._journal = Journal(spark, path)

    def writer(self, blocks: DataFrame, checkpoint_path: str) -> DataStreamWriter:
        """Return a writer for a stream of ``source_id``, ``block_no`` (0-based) and ``payload``."""
        stream = blocks.writeStream.option("checkpointLocation", checkpoint_path)
        return stream.foreachBatch(lambda batch_df, _: self.add(batch_df))

    def add(self, batch_df: DataFrame) -> None:
        """Write the records completed by this batch of blocks.

        Records, cursors and early blocks are committed atomically. Already processed blocks are
        ignored, so replaying a batch after a crash does not duplicate records.
        """
        if batch_df.isEmpty():
            return
        latest = self._journal.entries(_ENTRY_SCHEMA).orderBy(desc("entry_no")).take(1)
        cursors = self._read(
            [entry["folder"] for entry in latest], "cursors", _PENDING_SCHEMA
        )
        pending = self._read(
            latest[0]["waiting"] if latest else [], "early", _PENDING_SCHEMA
        )
        batch_id = uuid.uuid4().hex
        new_df = batch_df.select(
            "source_id", "block_no", "payload", lit(batch_id).alias("batch")
        )
        blocks = cursors.union(pending).unionByName(new_df, allowMissingColumns=True)
        metrics = Observation()
        observed = blocks.observe(
            metrics, blocks_per_segment(self._spark).alias("segment_blocks")
        )
        with scratch_tables(self._spark, "uploads") as persist:
            ranges = persist(_contiguous_block_ranges(observed, cursors))
            blocks = lookup_join(blocks, ranges, "source_id", "block_no")
            ready = blocks.filter(
                f"{_IS_CURSOR} OR (block_no >= first AND block_no < gap)"
            )
            chunks = align_blocks(
                ready, self._record_sep, metrics.get["segment_blocks"], persist
            )
            early_blocks = blocks.filter("block_no > gap")
            new_early_blocks = early_blocks.filter(col("batch") == batch_id).select(
                "source_id", "block_no", "payload", lit("early").alias("part")
            )
            output = _records_and_cursors(chunks, self._record_sep)
            output = output.unionByName(new_early_blocks, allowMissingColumns=True)
            output.write.partitionBy("part").parquet(f"{self._path}/batch={batch_id}")
            pending_batch_ids = early_blocks.agg(collect_set("batch")).first()[0]
        self._journal.append({"folder": batch_id, "waiting": sorted(pending_batch_ids)})

    def records(self) -> DataFrame:
        """Return all committed records with their per-upload ``record_no`` and ``end_offset``."""
        batch_ids = [
            entry["folder"]
            for entry in self._journal.entries("folder string").collect()
        ]
        return self._read(batch_ids, "records", _RECORDS_SCHEMA).drop("batch")

    def _read(self, batch_ids: list[str], part: str, schema: str) -> DataFrame:
        if not batch_ids:
            return empty_frame(self._spark, f"{schema}, batch string")
        reader = self._spark.read.schema(f"{schema}, batch string, part string")
        paths = (f"{self._path}/batch={batch_id}" for batch_id in batch_ids)
        batches = reader.option("basePath", self._path).parquet(*paths)
        return batches.filter(col("part") == part).drop("part")


def _records_and_cursors(chunks: DataFrame, record_sep: str) -> DataFrame:
    """Return one row per record in the closed chunks, and one cursor row per open chunk."""
    is_closed = col("closed")
    content = col("content")
    cursor = struct(
        col("last_block").alias("block_no"), content.alias("payload"), *PROGRESS_COLUMNS
    )
    with_cursors = chunks.withColumns(
        {
            "cursor": when(~is_closed, cursor),
            "content": when(is_closed, content.cast("string")),
        }
    )
    records = split_records(with_cursors, record_sep, offsets=True, outer=True)
    part = when(isnull("record"), "cursors").otherwise("records").alias("part")
    return records.select(
        "source_id", "record_no", "end_offset", "record", "cursor.*", part
    )


def _contiguous_block_ranges(blocks: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return each upload's ``first`` unprocessed block number and next missing one (``gap``)."""
    # Each block marks its own number as present, and the next number and 0 as candidate gaps.
    markers = (
        "stack(3, block_no, true, block_no + 1, false, 0L, false) AS (number, present)"
    )
    missing_blocks = (
        blocks.selectExpr("source_id", markers)
        .groupBy("source_id", "number")
        .agg(F.max("present").alias("present"))
        .filter("NOT present")
    )
    range_starts = cursors.selectExpr("source_id", "block_no + 1 AS first")
    return (
        missing_blocks.join(range_starts, "source_id", "left")
        .fillna(0, ["first"])
        .filter("number >= first")
        .groupBy("source_id", "first")
        .agg(F.min("number").alias("gap"))
    )
