"""Streaming jobs that replay a dataset in arrival order, restarting the query between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from cellmill.jobs.inputs import (
    FEEDS,
    QUEUE_OPTIONS,
    UPLOAD_OPTIONS,
    create_empty_table,
    with_filename_metadata,
    create_dataset_backed_table,
)
from cellmill.jobs.upkeep import REPLICATED_FAMILY
from cellmill.operators.records import split_fields
from cellmill.operators.validation import classify_records
from cellmill.plans.feeds import get_feed_files
from cellmill.runtime.workspace import new_folder_path, scratch_folder
from cellmill.sources.datasets import read_dataset
from cellmill.sources.files import limit_listing_parallelism
from cellmill.sources.frames import from_source
from cellmill.sources.landing import land_files
from cellmill.streaming.backfill import split_into_batches, backfill, run_available_now
from cellmill.streaming.error_rates import read_error_rates, track_error_rates
from cellmill.streaming.loading import stream_folder, stream_import, stream_into_table
from cellmill.streaming.uploads import UploadRecordSink


def stream_import_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the tagged feed's files as they land in a watched folder, and scan the table."""
    options = with_filename_metadata(FEEDS["tagged"])
    table = create_empty_table(spark, options)
    files = read_dataset(spark, data_dir, "drop_files").filter(col("feed") == "tagged")
    with scratch_folder(spark, "inbox") as landing_dir, scratch_folder(
        spark, "progress"
    ) as checkpoint_dir:
        writer = stream_folder(landing_dir, options, table, checkpoint_dir)
        for batch in split_into_batches(files, "arrived_at"):
            land_files(get_feed_files(batch, "tagged"), landing_dir)
            with limit_listing_parallelism(spark):
                run_available_now(writer)
    return table.scan()


def stream_upsert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert possibly late or duplicate queue records into the library; scan affected families."""
    table = create_dataset_backed_table(spark, data_dir, QUEUE_OPTIONS.spec.families)

    def build_writer(messages: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        records = from_source(messages, position="record_id", ts="ts")
        return stream_import(
            records, QUEUE_OPTIONS, table, checkpoint_dir, redelivered=True
        )

    backfill(read_dataset(spark, data_dir, "queue_records"), "arrived_at", build_writer)
    return table.scan().filter(col("family").isin(QUEUE_OPTIONS.spec.families))


def stream_replicate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the library table's writes to the standby replica, and scan the replica."""
    replica = create_dataset_backed_table(
        spark, data_dir, [REPLICATED_FAMILY], "replica_cells"
    )

    def build_writer(writes: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        replicated_writes = writes.filter(col("family") == REPLICATED_FAMILY)
        return stream_into_table(replicated_writes, replica, checkpoint_dir)

    backfill(read_dataset(spark, data_dir, "stored_cells"), "load_id", build_writer)
    return replica.scan("load_id")


def stream_bad_record_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the queue stream's bad record rate per sender and hour."""
    path = new_folder_path(spark, "rates")

    def build_writer(messages: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        records = split_fields(
            messages.filter(col("record").isNotNull()), QUEUE_OPTIONS.field_sep
        )
        return track_error_rates(
            classify_records(records, QUEUE_OPTIONS.spec), path, checkpoint_dir
        )

    backfill(read_dataset(spark, data_dir, "queue_records"), "arrived_at", build_writer)
    return read_error_rates(spark, path)


def stream_cut_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each upload record as soon as its blocks and terminating separator have arrived."""
    blocks = read_dataset(spark, data_dir, "upload_blocks")
    sink = UploadRecordSink(
        spark, new_folder_path(spark, "uploads"), UPLOAD_OPTIONS.record_sep
    )
    backfill(
        blocks.withColumnRenamed("upload_id", "source_id"), "arrived_at", sink.writer
    )
    return sink.records().withColumnRenamed("source_id", "upload_id")
