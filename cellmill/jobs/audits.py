"""Jobs for pre-load validation and post-load reconciliation of feeds and their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from cellmill.jobs.inputs import FEEDS, create_empty_table, read_feed_mutations
from cellmill.operators import audits
from cellmill.operators.mapping import to_cells
from cellmill.operators.reads import in_columns
from cellmill.operators.validation import rejects
from cellmill.plans import feeds
from cellmill.plans.importing import load_mutations
from cellmill.plans.reconciliation import reconcile
from cellmill.runtime.workspace import new_folder_path, materialize_to_parquet
from cellmill.sources.datasets import read_dataset

SAMPLE_SIZE = 20


def check_feed_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed's options against the declared tables and report its pending input."""
    return feeds.validate_feeds(
        read_dataset(spark, data_dir, "drop_files"),
        feeds.read_feeds(read_dataset(spark, data_dir, "feeds")),
        feeds.read_families(read_dataset(spark, data_dir, "table_families")),
    )


def import_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, records, bad records by reason, and cells for each well-formed feed."""
    return feeds.count_deliveries(*_read_files_and_layouts(spark, data_dir))


def reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a reject log for data producers with each bad record's file, byte offset and reason."""
    records = feeds.classify_deliveries(
        *_read_files_and_layouts(spark, data_dir), offsets=True
    )
    rejected_records = rejects(records).select(
        "feed", "file_id", "end_offset", "reason", "record"
    )
    return materialize_to_parquet(rejected_records, new_folder_path(spark, "rejects"))


def field_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by feed, day and field count to detect upstream schema drift."""
    records = feeds.classify_deliveries(*_read_files_and_layouts(spark, data_dir))
    dated_records = records.withColumn("arrival_day", col("arrived_at").cast("date"))
    return audits.field_count_distribution(
        dated_records, ["feed", "arrival_day", "expected_fields"]
    ).select(
        *("feed", "arrival_day", "field_count", "expected_fields"),
        *("record_count", "file_count", "share"),
    )


def sample_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each feed's valid records, and its bad records per reject reason, for review."""
    records = feeds.classify_deliveries(*_read_files_and_layouts(spark, data_dir))
    validation_status = coalesce("reason", lit(feeds.OK)).alias("verdict")
    results = records.select(
        "file_id", "record_no", "feed", validation_status, "record"
    )
    return audits.sample_groups(
        results, ["feed", "verdict"], ["file_id", "record_no"], SAMPLE_SIZE
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate file deliveries and flag those whose timestamp has changed."""
    return audits.find_duplicate_deliveries(read_dataset(spark, data_dir, "drop_files"))


def load_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a catalog load, classifying each cell as inserted, updated, unchanged or stale."""
    stored = read_dataset(spark, data_dir, "stored_cells")
    incoming = to_cells(read_feed_mutations(spark, data_dir, "catalog"))
    return audits.preview_changes(
        stored.filter(in_columns(FEEDS["catalog"].spec.columns)), incoming
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notes feed cells with conflicting values at one timestamp; a load keeps only one."""
    return audits.find_conflicting_writes(
        to_cells(read_feed_mutations(spark, data_dir, "notes"))
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog and reconcile each file's rejected records and kept or superseded cells."""
    mutations = read_feed_mutations(spark, data_dir, "catalog")
    table = create_empty_table(spark, FEEDS["catalog"])
    load_mutations(table, mutations)
    files = read_dataset(spark, data_dir, "drop_files").filter(col("feed") == "catalog")
    reconciliation = reconcile(mutations, table).withColumnRenamed(
        "source_id", "file_id"
    )
    return files.select("file_id").join(reconciliation, "file_id", "left").fillna(0)


def _read_files_and_layouts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    feed_configs = feeds.read_feeds(read_dataset(spark, data_dir, "feeds"))
    return read_dataset(spark, data_dir, "drop_files"), feeds.build_feed_layouts(
        spark, feed_configs
    )
