"""Jobs that expose the intermediate stages of parsing files into cells, without loading a table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode, size

from cellmill.jobs.inputs import (
    FEEDS,
    QUEUE_OPTIONS,
    read_feed_files,
    read_feed_mutations,
    read_queue_messages,
)
from cellmill.operators.joins import lookup_join
from cellmill.operators.mapping import (
    map_columns,
    positional_mapper,
    strip_labels,
    to_cells,
)
from cellmill.operators.records import split_records, split_fields
from cellmill.operators.validation import filter_valid_records
from cellmill.options import ReadOptions
from cellmill.runtime.session import repartition_small_scan
from cellmill.sources.datasets import read_dataset


def read_records_with_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each file on its feed's record separator, adding record numbers and byte offsets."""
    record_sep = coalesce("record_sep", lit(ReadOptions.record_sep)).alias("record_sep")
    feeds = read_dataset(spark, data_dir, "feeds").select("feed", record_sep)
    files = repartition_small_scan(
        read_dataset(spark, data_dir, "drop_files"), "file_id"
    )
    readable_files = lookup_join(
        files, feeds.filter("record_sep <> ''"), "feed", "file_id"
    )
    records = split_records(readable_files, col("record_sep"), offsets=True)
    return records.select(
        "file_id", "record_no", "start_offset", "end_offset", "record"
    )


def split_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode queue records into fields and their positions, without applying a column spec."""
    return split_fields(
        read_queue_messages(spark, data_dir), QUEUE_OPTIONS.field_sep
    ).select(
        "record_id",
        posexplode("fields").alias("pos", "field"),
        size("fields").alias("field_count"),
    )


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate queue records in a dry run, returning each record's row key or rejection reason."""
    mutations = positional_mapper(read_queue_messages(spark, data_dir), QUEUE_OPTIONS)
    return mutations.select(
        "record_id", size("fields").alias("field_count"), "reason", "row_key"
    )


def records_to_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid queue record into one row mutation containing all its cells."""
    mutations = positional_mapper(
        read_queue_messages(spark, data_dir, "ts"), QUEUE_OPTIONS
    )
    return filter_valid_records(mutations).select("record_id", "row_key", "ts", "cells")


def records_to_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid catalog records as named columns. Missing fields are null, not empty strings."""
    spec = FEEDS["catalog"].spec
    rows = map_columns(
        filter_valid_records(read_feed_mutations(spark, data_dir, "catalog")), spec
    )
    return rows.select(
        col("source_id").alias("file_id"),
        col("position").alias("record_no"),
        "row_key",
        *(column.label for column in spec.columns),
    )


def strip_field_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip field labels from the tagged feed, flagging values left empty by a missing marker."""
    options = FEEDS["tagged"]
    records = split_records(
        read_feed_files(spark, data_dir, "tagged"), options.record_sep
    )
    labeled_cells = to_cells(
        positional_mapper(records, replace(options, strip_until=None))
    )
    return strip_labels(labeled_cells, options.strip_until).select(
        col("source_id").alias("file_id"),
        *("record_no", "qualifier", "row_key", "value", "has_marker"),
    )
