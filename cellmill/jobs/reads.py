"""Jobs that run lookups and scans against the library table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, map_from_arrays

from cellmill.functions.arrays import literal_array
from cellmill.jobs.inputs import create_materialized_table
from cellmill.operators import reads
from cellmill.operators.versions import value_periods
from cellmill.sources.datasets import read_dataset

CACHED_ROWS = 20


def table_scan_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current cells, numbered in row key, family and qualifier order."""
    return reads.numbered_scan(_read_stored_cells(spark, data_dir))


def table_scan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan rows with all their columns, splitting very wide rows into chunks of 1000 cells."""
    return reads.scan_rows(_read_stored_cells(spark, data_dir), piece_size=1000)


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the table and in each column family."""
    return reads.count_rows(_read_stored_cells(spark, data_dir))


def table_get_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current title, year, authors and summary for each row key lookup."""
    columns = ["m:title", "m:year", "m:authors", "c:summary"]
    return reads.get_rows(
        _read_stored_cells(spark, data_dir),
        _read_requests(spark, data_dir, "get"),
        columns,
    )


def get_most_requested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the 20 most requested rows for cache warming, without a full table scan."""
    table = create_materialized_table(spark, data_dir, key_order=True)
    request_counts = (
        _read_requests(spark, data_dir, "get")
        .dropna(subset="row_key")
        .groupBy("row_key")
        .count()
    )
    top_counts = dict(
        request_counts.orderBy(desc("count"), "row_key").take(CACHED_ROWS)
    )
    count_by_key = map_from_arrays(
        literal_array(top_counts), literal_array(top_counts.values(), "bigint")
    )
    return table.get(top_counts).withColumn(
        "request_count", count_by_key[col("row_key")]
    )


def table_get_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested row's column family ``m`` as of the request's timestamp."""
    metadata = _read_stored_cells(spark, data_dir).filter(col("family") == "m")
    return reads.get_as_of(metadata, _read_requests(spark, data_dir, "get")).drop(
        "family"
    )


def table_range_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, cell count and first and last keys for each range scan request."""
    return reads.summarise_ranges(
        _read_stored_cells(spark, data_dir), _read_requests(spark, data_dir, "scan")
    )


def cell_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period of each value in every cell's history."""
    return value_periods(_read_stored_cells(spark, data_dir))


def _read_stored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stored_cells")


def _read_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_dataset(spark, data_dir, "read_requests").filter(col("kind") == kind)
