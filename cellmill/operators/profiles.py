"""Exact data profiling statistics for a table."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    row_number,
    struct,
    when,
)

from cellmill.functions.text import byte_size, get_overlap_offsets
from cellmill.model import CELL_KEY
from cellmill.operators.joins import salted_join
from cellmill.operators.reads import count_cells_per_row
from cellmill.operators.versions import latest_cells
from cellmill.runtime.workspace import checkpoint

_TIMESTAMP_BYTES = 8
_WHITESPACE = " \t\r\n"


def cell_bytes() -> Column:
    """Return the size of a write in bytes: its key, family, qualifier, value and timestamp."""
    return sum(
        (byte_size(name) for name in (*CELL_KEY, "value")), lit(_TIMESTAMP_BYTES)
    )


def profile_columns(writes: DataFrame) -> DataFrame:
    """Compute the row count, fill rate and current-value statistics for each column present."""
    total_rows = writes.agg(count_distinct("row_key")).scalar()
    value_size = byte_size("value")
    frequency = col("uses")
    return (
        latest_cells(writes)
        .groupBy("family", "qualifier", "value")
        .agg(count("*").alias("uses"))
        .groupBy("family", "qualifier")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value_size == 0, frequency).otherwise(0)).alias("empty_count"),
            count("*").alias("distinct_values"),
            F.max(value_size).alias("max_bytes"),
            (F.sum(value_size * frequency) / F.sum(frequency)).alias("avg_bytes"),
        )
        .withColumn("fill_rate", col("row_count") / total_rows)
        .select(
            *("family", "qualifier", "row_count", "fill_rate"),
            *("empty_count", "distinct_values", "max_bytes", "avg_bytes"),
        )
    )


def find_largest_rows(writes: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by stored bytes, including old versions."""
    row_stats = (
        writes.groupBy(*CELL_KEY)
        .agg(F.sum(cell_bytes()).alias("stored_bytes"), count("*").alias("write_count"))
        .groupBy("row_key")
        .agg(
            F.sum("stored_bytes").alias("stored_bytes"),
            F.sum("write_count").alias("write_count"),
            count("*").alias("column_count"),
        )
    )
    sort_order = [desc("stored_bytes"), asc("row_key")]
    return (
        row_stats.orderBy(sort_order)
        .limit(limit)
        .select(
            "row_key",
            row_number().over(Window.orderBy(sort_order)).alias("place"),
            *row_stats.columns[1:],
            (col("stored_bytes") / writes.agg(F.sum(cell_bytes())).scalar()).alias(
                "share"
            ),
        )
    )


def load_history(writes: DataFrame) -> DataFrame:
    """Return write counts and bytes per load, both in total and for cells that are still current."""
    write_stats = writes.groupBy("load_id").agg(
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        count("*").alias("write_count"),
        F.sum(cell_bytes()).alias("stored_bytes"),
    )
    current_stats = (
        latest_cells(writes)
        .groupBy("load_id")
        .agg(
            count("*").alias("current_count"),
            F.sum(cell_bytes()).alias("current_bytes"),
        )
    )
    return write_stats.join(current_stats, "load_id", "left").fillna(0)


def clean_key(row_key: Column) -> Column:
    """Trim surrounding whitespace from a key, normalise it to Unicode NFC and lowercase it."""

    @pandas_udf("string")
    def normalise_keys(keys: pd.Series) -> pd.Series:
        return keys.str.normalize("NFC").str.lower()

    # Spark can't normalise Unicode. ASCII keys don't need it, so the UDF receives them as nulls.
    trimmed_key = btrim(row_key, lit(_WHITESPACE))
    non_ascii_key = when(octet_length(trimmed_key) > length(trimmed_key), trimmed_key)
    return coalesce(normalise_keys(non_ascii_key), lower(trimmed_key))


def find_key_variants(writes: DataFrame) -> DataFrame:
    """Return the row keys that have the same ``clean_key`` as another key."""
    # Checkpoint so the join's null filter isn't pushed down, which would clean every write's key.
    keys = checkpoint(
        count_cells_per_row(writes).withColumn("clean_key", clean_key(col("row_key")))
    )
    duplicate_keys = (
        keys.groupBy("clean_key")
        .agg(count("*").alias("variant_count"))
        .where(col("variant_count") > 1)
    )
    variants = salted_join(keys, duplicate_keys, "clean_key", "row_key", "inner")
    return variants.select("row_key", "clean_key", "variant_count", "cell_count")


def count_separator_collisions(
    writes: DataFrame, separators: Sequence[str]
) -> DataFrame:
    """Count, per family, the current values that would collide with each separator in an export.

    A value collides if it contains the separator or its suffix overlaps it, like ``a.`` and ``...``.
    """
    value = col("value")

    def count_collisions(separator: str) -> Column:
        sep_bytes = separator.encode()
        has_overlap = lit(False)
        for offset in get_overlap_offsets(sep_bytes):
            has_overlap |= value.endswith(sep_bytes[:offset].decode())
        return struct(
            lit(separator).alias("separator"),
            count("*").alias("cell_count"),
            count_if(value.contains(separator)).alias("contains_count"),
            count_if(has_overlap & ~value.contains(separator)).alias("run_on_count"),
        )

    return (
        latest_cells(writes)
        .groupBy("family")
        .agg(array(*map(count_collisions, separators)).alias("counts"))
        .select("family", inline("counts"))
        .withColumn("is_safe", col("contains_count") + col("run_on_count") == 0)
    )
