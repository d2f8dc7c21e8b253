"""Jobs that write, verify and load bulk output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellmill.jobs.inputs import (
    FEEDS,
    bulk_import,
    read_library_regions,
    create_dataset_backed_table,
)
from cellmill.model import CELL_COLUMNS
from cellmill.operators.reads import get_cells_for_keys
from cellmill.runtime.workspace import new_folder_path
from cellmill.sources.datasets import read_dataset
from cellmill.tables.bulk import write_bulk


def import_bulk_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as sorted files per family and region, and number cells in file order."""
    return bulk_import(spark, data_dir, "catalog").numbered_cells()


def bulk_output_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the library table as bulk output, verify it, and summarize it by family and region."""
    writes = read_dataset(spark, data_dir, "stored_cells")
    output = write_bulk(
        writes, new_folder_path(spark, "bulk"), read_library_regions(spark, data_dir)
    )
    output.verify()
    return output.inventory()


def bulk_load_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the notes feed into the library table and return the affected rows."""
    output = bulk_import(spark, data_dir, "notes")
    table = create_dataset_backed_table(spark, data_dir, FEEDS["notes"].spec.families)
    load = output.load_into(table)
    affected = get_cells_for_keys(table.writes(), output.cells())
    return affected.select(
        *CELL_COLUMNS, (col("load_id") == load.load_id).alias("from_bulk")
    )
