"""Secondary indexes: tables for looking up rows by value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    transform,
    trim,
)

from cellmill.functions.text import split_on
from cellmill.model import ColumnName
from cellmill.operators.reads import in_columns
from cellmill.operators.versions import aggregate_by, latest_write
from cellmill.tables.loads import mark_deduplicated
from cellmill.tables.table import CellTable, create_table

INDEX_FAMILY = "i"


def build_index(
    writes: DataFrame, path: str, list_col: str, sep: str, label_col: str
) -> CellTable:
    """Create an inverted index with one row per item in the latest values of ``list_col``.

    Items are trimmed of spaces. Each source row that lists an item becomes a qualifier in that
    item's row, with the list's timestamp and the latest value of ``label_col``. A very frequent
    item is therefore stored as many cells written by several tasks, never as one large value.
    """
    is_list, is_label = (
        in_columns([ColumnName.parse(name)]) for name in (list_col, label_col)
    )
    latest = aggregate_by(
        writes.filter(is_list | is_label),
        ["row_key"],
        latest_write(writes, is_list).alias("list"),
        latest_write(writes, is_label).alias("label"),
    )
    items = transform(split_on(col("list.value"), sep), lambda item: trim(item))
    entries = latest.select(
        col("row_key").alias("qualifier"),
        col("list.ts").alias("ts"),
        coalesce("label.value", lit("")).alias("value"),
        lit(INDEX_FAMILY).alias("family"),
        explode(array_distinct(array_remove(items, ""))).alias("item"),
    )
    index = create_table(writes.sparkSession, path, [INDEX_FAMILY])
    index.append(
        mark_deduplicated(entries.withColumnRenamed("item", "row_key")), key_order=True
    )
    return index
