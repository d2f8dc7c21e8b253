"""Schemas and readers for the Parquet input datasets of the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_WRITES_SCHEMA = "row_key string, family string, qualifier string, ts bigint, value string, load_id bigint"

SCHEMAS = {
    "feeds": (
        "feed string, target_table string, column_spec string, record_sep string, "
        "field_sep string, label_marker string, skip_bad boolean"
    ),
    "table_families": "table_name string, family string, max_versions int, ttl_days int",
    "table_regions": "start_key string, node string",
    "drop_files": (
        "file_id bigint, feed string, file_name string, arrived_at timestamp_ntz, ts bigint, "
        "content string"
    ),
    "large_files": "file_id bigint, feed string, file_name string, ts bigint, content string",
    "byte_files": "blob_id bigint, kind string, file_name string, ts bigint, payload binary",
    "upload_blocks": "upload_id bigint, block_no bigint, arrived_at timestamp_ntz, payload binary",
    "queue_records": (
        "record_id bigint, sender string, arrived_at timestamp_ntz, ts bigint, record string"
    ),
    "revision_dumps": "dump_id bigint, arrived_at timestamp_ntz, ts bigint, content string",
    "stored_cells": _WRITES_SCHEMA,
    "replica_cells": _WRITES_SCHEMA,
    "read_requests": (
        "request_id bigint, kind string, row_key string, stop_key string, as_of bigint"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return a dataset's path under ``data_dir``. It may be a Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))
