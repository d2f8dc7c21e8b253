"""Table maintenance jobs: copy, backup, comparison, indexing and repair."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from cellmill.jobs.inputs import (
    FEEDS,
    bulk_import,
    read_library_regions,
    create_dataset_backed_table,
    create_materialized_table,
)
from cellmill.model import CELL_COLUMNS, VERSION_KEY, build_ddl_schema
from cellmill.operators.audits import diff_tables, preview_undo
from cellmill.operators.profiles import clean_key, load_history
from cellmill.operators.regions import compare_range_digests
from cellmill.plans.feeds import read_families
from cellmill.plans.text_export import export_text, read_text_export
from cellmill.runtime.session import repartition_small_scan
from cellmill.runtime.workspace import checkpoint, new_folder_path
from cellmill.sources.datasets import read_dataset
from cellmill.tables.indexes import build_index
from cellmill.tables.maintenance import (
    compact_table,
    last_load_id,
    rekey_table,
    rollback_load,
)
from cellmill.tables.purging import purge_table
from cellmill.tables.table import create_table, drop_table
from cellmill.tables.transfer import copy_table, export_table, put_rows, restore_table

log = logging.getLogger(__name__)

# Timestamps in epoch milliseconds: 1 February, 7 March and 15 March 2024.
CATCH_UP_FROM = 1_706_745_600_000
CATCH_UP_UNTIL = 1_709_769_600_000
COMPACTION_TIME = 1_710_460_800_000

REPLICATED_FAMILY = "m"
# Library row keys are "art-" followed by hex digits, so this prefix gives about 65,000 ranges.
DIGEST_PREFIX_CHARS = 8


def table_batch_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed rows of the orders dataset to a new table as cells, and scan it."""
    column_mapping = {
        "o:cust": "o_custkey",
        "o:status": "o_orderstatus",
        "o:prio": "o_orderpriority",
        "o:date": col("o_orderdate").cast("date"),
    }
    table = create_table(spark, new_folder_path(spark, "table"), ["o"])
    orders = repartition_small_scan(
        read_dataset(spark, data_dir, "orders"), "o_orderkey"
    )
    put_rows(table, orders, "o_orderkey", column_mapping, ts=1000)
    return table.scan()


def table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the library table's current cells into a new table, and scan the copy."""
    return copy_table(
        create_dataset_backed_table(spark, data_dir), new_folder_path(spark, "table")
    ).scan()


def table_export_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the library table, restore the backup into a new table, and scan it."""
    backup_path = new_folder_path(spark, "export")
    export_table(create_dataset_backed_table(spark, data_dir), backup_path)
    return restore_table(spark, backup_path, new_folder_path(spark, "table")).scan()


def export_delimited_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the library table's notes as delimited text, skipping rows that can't round-trip."""
    path = new_folder_path(spark, "text")
    export_text(read_dataset(spark, data_dir, "stored_cells"), path, FEEDS["notes"])
    return read_text_export(spark, path, FEEDS["notes"])


def table_compact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the library table by each family's retention policy, and list retained versions."""
    families = read_families(read_dataset(spark, data_dir, "table_families")).get(
        "library", {}
    )
    table = create_dataset_backed_table(spark, data_dir, families.values())
    compact_table(table, now=COMPACTION_TIME)
    return table.writes(extra=["version_no"]).select(*CELL_COLUMNS, "version_no")


def table_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each library load wrote and how much is still current, to plan compaction."""
    return load_history(read_dataset(spark, data_dir, "stored_cells"))


def undo_last_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the library table's latest load, and report what each affected cell reverts to."""
    table = create_dataset_backed_table(spark, data_dir)
    load_id = last_load_id(table)
    report = preview_undo(table.writes(), load_id)
    if load_id is not None:
        rollback_load(table, load_id)
    return report


def table_rekey_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all versions to a new table with normalized keys, merging rows that share a key."""
    table = rekey_table(
        create_dataset_backed_table(spark, data_dir),
        new_folder_path(spark, "table"),
        clean_key,
    )
    return table.writes().select(*CELL_COLUMNS, col("source").alias("old_key"))


def table_drop_and_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and purge a table with attached bulk output; count versions in each before and after."""
    table = create_materialized_table(spark, data_dir, FEEDS["pairs"].spec.families)
    bulk_output = bulk_import(spark, data_dir, "pairs")
    bulk_output.load_into(table)

    def count_versions(count_col: str) -> DataFrame:
        reader = spark.read.schema(build_ddl_schema(VERSION_KEY))
        table_versions, bulk_versions = (
            reader.parquet(path).select(lit(location).alias("place"), *VERSION_KEY)
            for location, path in (("table", table.path), ("bulk", bulk_output.path))
        )
        versions = table_versions.union(bulk_versions).fillna("", ["family"]).distinct()
        return versions.groupBy("place", "family").agg(count("*").alias(count_col))

    counts_before = checkpoint(count_versions("versions_before"))
    drop_table(spark, table.path)
    log.info("can be freed: %s", table.retired_folders())
    log.info("freed %d bytes", purge_table(spark, table.path).freed_bytes)
    return counts_before.join(
        count_versions("versions_after"), ["place", "family"], "left"
    ).fillna(0)


def replica_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that differ between the library table and its standby."""
    return diff_tables(*_read_source_and_standby(spark, data_dir)).drop("family")


def replica_region_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare digests of small key ranges to find where the standby differs from the library."""
    tables = _read_source_and_standby(spark, data_dir)
    return compare_range_digests(
        *tables, read_library_regions(spark, data_dir), DIGEST_PREFIX_CHARS
    )


def replica_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the standby from an export of the library's versions in a time range, and scan it."""
    ts = col("ts")
    is_missed = (
        (col("family") == REPLICATED_FAMILY)
        & (ts >= CATCH_UP_FROM)
        & (ts < CATCH_UP_UNTIL)
    )
    backup_path = new_folder_path(spark, "export")
    export_table(
        create_dataset_backed_table(spark, data_dir),
        backup_path,
        is_missed,
        all_versions=True,
    )
    standby = create_dataset_backed_table(
        spark, data_dir, [REPLICATED_FAMILY], "replica_cells"
    )
    is_restored = col("load_id") == standby.next_load_id()
    restore_table(spark, backup_path, standby)
    return standby.scan("load_id").select(*CELL_COLUMNS, is_restored.alias("restored"))


def build_secondary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a secondary index of works and their titles by author, and scan it."""
    writes = read_dataset(spark, data_dir, "stored_cells")
    return build_index(
        writes, new_folder_path(spark, "table"), "m:authors", ";", "m:title"
    ).scan()


def _read_source_and_standby(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_dataset(spark, data_dir, name).filter(col("family") == REPLICATED_FAMILY)
        for name in ("stored_cells", "replica_cells")
    ]
