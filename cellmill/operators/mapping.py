"""Convert records to row mutations, and mutations to cells.

A *mapper* takes a DataFrame of records and the import options. It returns the records with three
additional columns: ``row_key``; ``cells``, an array of (family, qualifier, value) structs; and
``reason``, which is null for valid records. It may also modify ``ts``.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    concat,
    get,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from cellmill.functions.arrays import literal_array
from cellmill.functions.text import after_marker, bytes_after_marker, is_binary
from cellmill.model import ColumnName, ColumnSpec, assign_wide_column_names
from cellmill.operators.records import split_fields
from cellmill.operators.validation import classify_records, storable_record
from cellmill.options import ImportOptions

Mapper = Callable[[DataFrame, ImportOptions], DataFrame]


def positional_mapper(records: DataFrame, options: ImportOptions) -> DataFrame:
    """Map each field to the column at the same position in the spec (the standard mapper)."""
    return to_mutations(split_fields(records, options.field_sep), options)


def lenient_mapper(records: DataFrame, options: ImportOptions) -> DataFrame:
    """Like ``positional_mapper``, but keep any extra fields unsplit in the last column."""
    return to_mutations(
        split_fields(records, options.field_sep, options.spec.width), options
    )


def to_mutations(records: DataFrame, options: ImportOptions) -> DataFrame:
    """Add ``row_key``, ``cells`` and ``reason`` to records already split into ``fields``.

    An empty field produces a cell with an empty value; a missing field produces no cell.
    """
    spec, fields = options.spec, F.col("fields")
    values = concat(
        F.slice(fields, 1, spec.key_position),
        F.slice(fields, spec.key_position + 2, len(spec.columns) - spec.key_position),
    )
    if options.strip_until is not None:
        strip = bytes_after_marker if is_binary(records, "record") else after_marker
        values = transform(values, lambda value: strip(value, options.strip_until))
    cells = arrays_zip(
        literal_array([column.family for column in spec.columns]).alias("family"),
        literal_array([column.qualifier for column in spec.columns]).alias("qualifier"),
        values.alias("value"),
    )
    keyed_df = with_row_key(classify_records(records, spec), spec)
    return keyed_df.withColumn("cells", F.slice(cells, 1, size(fields) - 1))


def with_row_key(classified_df: DataFrame, spec: ColumnSpec) -> DataFrame:
    """Add the unmodified key field as ``row_key``, or null for invalid records."""
    key = when(F.col("reason").isNull(), get("fields", spec.key_position))
    return classified_df.withColumn("row_key", key)


def map_columns(records: DataFrame, spec: ColumnSpec) -> DataFrame:
    """Add each spec column, named by ``assign_wide_column_names``. Missing fields become null.

    If the spec maps several fields to the same column, the rightmost field present is used.
    """
    sources: dict[ColumnName, list[Column]] = {}
    for index, column in enumerate(spec.columns):
        field = get("fields", index + (index >= spec.key_position))
        sources.setdefault(column, []).insert(0, field)
    aliases = assign_wide_column_names(sources, ["row_key", *records.columns])
    return records.select(
        "*", *(coalesce(*sources[col]).alias(aliases[col]) for col in aliases)
    )


def current_time_millis() -> int:
    """Return the current time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


def with_timestamp(
    df: DataFrame, ts: int | None = None, now: int | None = None
) -> DataFrame:
    """Set every row's timestamp to ``ts`` if given; otherwise fill missing ones with ``now``.

    ``now`` defaults to the current time, read once on the driver so all tasks and retries agree.
    """
    if ts is not None:
        return df.withColumn("ts", lit(ts).cast("bigint"))
    default_ts = lit(current_time_millis() if now is None else now).cast("bigint")
    return df.withColumn(
        "ts", coalesce("ts", default_ts) if "ts" in df.columns else default_ts
    )


def to_cells(mutations: DataFrame) -> DataFrame:
    """Explode valid mutations to one row per cell, with its index in the mutation as ``cell_no``."""
    return to_cells_and_rejects(mutations.filter(F.col("reason").isNull())).drop(
        "record", "reason"
    )


def to_cells_and_rejects(mutations: DataFrame) -> DataFrame:
    """Return the ``to_cells`` rows plus one per reject. Only rejects have a record and a reason.

    Combining them in one DataFrame lets a load write its cells and rejects in a single pass.
    """
    is_invalid = isnotnull("reason")
    columns = {
        name: F.col(name)
        for name in mutations.columns
        if name not in ("fields", "cells")
    }
    columns["record"] = when(is_invalid, storable_record(mutations)).alias("record")
    if "line_no" in columns:
        columns["line_no"] = when(is_invalid, columns["line_no"]).alias("line_no")
    cells = posexplode_outer(when(~is_invalid, F.col("cells"))).alias(
        "cell_no", "_cell"
    )
    return (
        mutations.select(*columns.values(), cells)
        .filter(is_invalid | isnotnull("cell_no"))
        .select(*columns, "cell_no", "_cell.*")
    )


def strip_labels(cells: DataFrame, marker: str) -> DataFrame:
    """Keep the text after the first marker in each ``value``, flagging matches in ``has_marker``."""
    value = F.col("value")
    return cells.withColumns(
        {"value": after_marker(value, marker), "has_marker": value.contains(marker)}
    )


def rows_to_cells(
    df: DataFrame,
    key: Column | str,
    columns: Mapping[str, Column | str],
    **extra_cols: Column,
) -> DataFrame:
    """Unpivot typed rows into string cells, dropping null values and rows with a null key.

    ``columns`` maps names like ``"m:title"`` to their values. Each keyword argument adds a column,
    such as ``ts``, to every cell of a row.
    """

    def cast_to_string(value: Column | str) -> Column:
        return (F.col(value) if isinstance(value, str) else value).cast("string")

    def build_cell(name: str, value: Column | str) -> Column:
        family, qualifier = ColumnName.parse(name)
        return struct(
            lit(family).alias("family"),
            lit(qualifier).alias("qualifier"),
            cast_to_string(value).alias("value"),
        )

    return df.select(
        cast_to_string(key).alias("row_key"),
        inline(array(*(build_cell(name, value) for name, value in columns.items()))),
        *(column.alias(name) for name, column in extra_cols.items()),
    ).dropna(subset=["row_key", "value"])
