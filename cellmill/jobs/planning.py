"""Jobs that compute exact or approximate statistics on tables and incoming data to plan loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from cellmill.jobs.inputs import (
    QUEUE_OPTIONS,
    read_feed_mutations,
    read_library_regions,
)
from cellmill.operators import profiles, regions, sketches
from cellmill.operators.mapping import positional_mapper
from cellmill.operators.validation import filter_valid_records
from cellmill.runtime.workspace import checkpoint
from cellmill.sources.datasets import read_dataset

CANDIDATE_SEPARATORS = ("\t", "\n", "\n\n", "|", "$", ".", "#", "$$$", "...", "###")
REGION_COUNT = 16


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fill rate and value sizes of each column present in the library table."""
    return profiles.profile_columns(read_dataset(spark, data_dir, "stored_cells"))


def largest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 largest rows by stored size, since a row can't be split across regions."""
    return profiles.find_largest_rows(
        read_dataset(spark, data_dir, "stored_cells"), 100
    )


def row_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row keys that differ only in padding, line breaks, case or Unicode normalization."""
    return profiles.find_key_variants(read_dataset(spark, data_dir, "stored_cells"))


def separator_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count separator collisions in the library table's values to find safe export separators."""
    writes = read_dataset(spark, data_dir, "stored_cells")
    return profiles.count_separator_collisions(writes, CANDIDATE_SEPARATORS)


def plan_region_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 16 key ranges of similar size to pre-split the target of a copy or bulk load."""
    return regions.compute_balanced_regions(
        read_dataset(spark, data_dir, "stored_cells"), REGION_COUNT
    )


def region_write_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution of queue records across the library table's regions."""
    writes = _read_valid_queue_records(spark, data_dir).select(
        "record_id",
        col("arrived_at").cast("date").alias("arrival_day"),
        "row_key",
        (size("fields") - 1).alias("cell_count"),
    )
    return regions.daily_write_load(
        writes.distinct(), read_library_regions(spark, data_dir)
    )


def approx_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate row, column and cell counts for each column family in the library table."""
    return sketches.estimate_counts(read_dataset(spark, data_dir, "stored_cells"))


def approx_value_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of value size for each column family."""
    writes = read_dataset(spark, data_dir, "stored_cells")
    return sketches.estimate_value_sizes(writes, [50, 90, 99])


def approx_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the split points that divide the catalog records into 16 balanced key ranges."""
    keys = filter_valid_records(read_feed_mutations(spark, data_dir, "catalog")).select(
        "row_key"
    )
    return sketches.estimate_split_points(checkpoint(keys), REGION_COUNT)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot row keys that account for at least 1% of the queue's writes."""
    return sketches.estimate_hot_keys(
        _read_valid_queue_records(spark, data_dir), min_share=0.01
    )


def _read_valid_queue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid queue records, including redelivered duplicates."""
    messages = read_dataset(spark, data_dir, "queue_records").filter(
        col("record").isNotNull()
    )
    return filter_valid_records(positional_mapper(messages, QUEUE_OPTIONS))
