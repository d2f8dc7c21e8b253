"""Scans, lookups and counts over a wide-column table's DataFrame of writes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from cellmill.model import CELL_COLUMNS, CELL_KEY, ColumnName, assign_wide_column_names
from cellmill.operators.joins import lookup_join, prefilter_by_keys, salted_join
from cellmill.operators.ordering import (
    RangeBuckets,
    with_row_number,
    with_window_columns,
)
from cellmill.operators.versions import (
    aggregate_by,
    latest_cells,
    versions,
    latest_write,
)
from cellmill.runtime.workspace import checkpoint

_MAX_TIMESTAMP = 2**63 - 1


def in_columns(columns: Iterable[ColumnName]) -> Column:
    """Build a predicate for cells in ``columns`` that can be pushed down to the Parquet scan."""
    predicate = lit(False)
    for family, qualifier in columns:
        predicate |= (col("family") == family) & (col("qualifier") == qualifier)
    return predicate


def numbered_scan(writes: DataFrame) -> DataFrame:
    """Return the current cells with a row number ``pos``, ordered by key, family and qualifier."""
    cells = checkpoint(latest_cells(writes).select(*CELL_COLUMNS))
    numbered_df = with_row_number(
        cells, RangeBuckets.sample(cells, [], CELL_KEY), "pos"
    )
    return numbered_df.select("pos", *CELL_COLUMNS)


def scan_rows(writes: DataFrame, piece_size: int = 1000) -> DataFrame:
    """Return rows as sorted arrays of current ``cells``, splitting wide rows into numbered pieces."""
    cells = checkpoint(latest_cells(writes).select(*CELL_COLUMNS))
    buckets = RangeBuckets.sample(cells, ["row_key"], ["family", "qualifier"])
    cell = struct("family", "qualifier", "ts", "value")
    return (
        with_window_columns(cells, buckets, sums={"cells_before": lit(1)})
        .withColumn("piece_no", expr(f"int(cells_before div {piece_size}) + 1"))
        .groupBy("row_key", "piece_no")
        .agg(sort_array(collect_list(cell)).alias("cells"))
    )


def to_wide(writes: DataFrame, columns: Sequence[str], **aggs: Column) -> DataFrame:
    """Pivot the current values of ``columns`` to one row per key, adding any ``aggs`` aggregates.

    ``"m:title"`` becomes ``m_title`` (see ``assign_wide_column_names``). Missing cells are null.
    """
    aliases = assign_wide_column_names(
        map(ColumnName.parse, columns), ["row_key", *aggs]
    )
    return _current_values(writes, aliases, *aggs.values()).toDF(
        "row_key", *aliases.values(), *aggs
    )


def _current_values(
    writes: DataFrame, columns: Iterable[ColumnName], *aggs: Column
) -> DataFrame:
    """Compute the ``to_wide`` columns, using positional aliases to avoid qualifier collisions."""
    values = [
        *(latest_write(writes, in_columns([column])).value for column in columns),
        *aggs,
    ]
    aliased_cols = (value.alias(f"value_{index}") for index, value in enumerate(values))
    return aggregate_by(writes, ["row_key"], *aliased_cols)


def get_cells_for_keys(writes: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all current cells whose ``row_key`` is in ``keys``, which may be arbitrarily large."""
    keys = checkpoint(keys.select("row_key").distinct())
    return lookup_join(
        latest_cells(prefilter_by_keys(writes, keys)), keys, "row_key", "qualifier"
    )


def get_rows(
    writes: DataFrame, requests: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Look up the current values of ``columns`` for each ``request_id`` and ``row_key``.

    ``found`` is true if the row has a cell in any column, requested or not.
    """
    requests = requests.select("request_id", "row_key")
    aliases = assign_wide_column_names(
        map(ColumnName.parse, columns), [*requests.columns, "found"]
    )
    requested_value = when(in_columns(aliases), col("value"))
    pruned_writes = prefilter_by_keys(writes, requests).withColumn(
        "value", requested_value
    )
    wide_df = _current_values(pruned_writes, aliases, lit(True))
    *value_cols, found_col = wide_df.columns[1:]
    result_df = salted_join(requests, wide_df, "row_key", "request_id", "left")
    result_df = result_df.select(*requests.columns, isnotnull(found_col), *value_cols)
    return result_df.toDF(*requests.columns, "found", *aliases.values())


def get_as_of(writes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the cells of each request's ``row_key`` at timestamp ``as_of`` (null means latest).

    Joining a hot key's requests to its versions would be quadratic. Instead, requests are sorted
    together with each cell's versions, and each request takes the preceding version.
    """
    requests = requests.filter(col("row_key").isNotNull()).select(
        "row_key",
        coalesce("as_of", lit(_MAX_TIMESTAMP)).alias("ts"),
        lit(True).alias("is_request"),
        "request_id",
    )
    placeholder_cols = {"is_request": lit(False), "request_id": lit(0).cast("bigint")}
    cell_versions = checkpoint(
        versions(prefilter_by_keys(writes, requests)).select(*CELL_COLUMNS)
    )
    buckets = RangeBuckets.sample(
        requests.union(
            cell_versions.withColumns(placeholder_cols).select(requests.columns)
        ),
        ["row_key"],
        ["ts", "is_request", "request_id"],
    )
    cells = cell_versions.groupBy(*CELL_KEY).agg(F.min("ts").alias("first_ts"))
    cell_requests = salted_join(requests, cells, "row_key", "request_id", "inner")
    timeline = cell_versions.withColumns(placeholder_cols).unionByName(
        cell_requests.filter("ts >= first_ts").drop("first_ts"),
        allowMissingColumns=True,
    )
    version = when(~col("is_request"), struct("ts", "value"))
    return (
        with_window_columns(
            timeline,
            buckets,
            previous={"seen": version},
            subgroup=["family", "qualifier"],
        )
        .filter("is_request")
        .select("request_id", "family", "qualifier", "seen.ts", "seen.value")
    )


def summarise_ranges(writes: DataFrame, scans: DataFrame) -> DataFrame:
    """Return row and cell counts and the first and last key of each scan ``[row_key, stop_key)``.

    A null or empty bound leaves that end unbounded. Overlapping ranges add no cost: their bounds
    are sorted together with the table's keys, and a range's counts are the difference between the
    running totals at its two bounds.
    """

    def build_point(
        key: Column, kind: str, request_id: Column, past_end: Column
    ) -> list[Column]:
        # On ties, "begin" and "end" sort before "row", so starts are inclusive and stops exclusive.
        fields = {
            "past_end": past_end,
            "key": key,
            "kind": lit(kind),
            "request_id": request_id,
        }
        return [column.alias(name) for name, column in fields.items()]

    start, stop = (coalesce(name, lit("")) for name in ("row_key", "stop_key"))
    begin_point = struct(*build_point(start, "begin", col("request_id"), lit(False)))
    end_point = struct(*build_point(stop, "end", col("request_id"), stop == ""))
    bounds = scans.select(inline(array(begin_point, end_point)))
    row_point = build_point(col("row_key"), "row", lit(0), lit(False))
    rows = checkpoint(count_cells_per_row(writes)).select(*row_point, "cell_count")

    row_key = when(col("kind") == "row", col("key"))
    running_totals = with_window_columns(
        bounds.unionByName(rows, allowMissingColumns=True),
        RangeBuckets.sample(bounds.union(rows.drop("cell_count")), [], bounds.columns),
        sums={"rows": row_key.isNotNull().cast("int"), "cells": col("cell_count")},
        previous={"key_before": row_key},
        following={"key_after": row_key},
    )

    def get_at_bound(kind: str, name: str) -> Column:
        return F.max(when(col("kind") == kind, col(name)))

    def count_in_range(name: str) -> Column:
        return greatest(get_at_bound("end", name) - get_at_bound("begin", name), lit(0))

    return (
        running_totals.filter(col("kind") != "row")
        .groupBy("request_id")
        .agg(
            count_in_range("rows").alias("row_count"),
            count_in_range("cells").alias("cell_count"),
            when(count_in_range("rows") > 0, get_at_bound("begin", "key_after")).alias(
                "first_key"
            ),
            when(count_in_range("rows") > 0, get_at_bound("end", "key_before")).alias(
                "last_key"
            ),
        )
    )


def count_cells_per_row(writes: DataFrame) -> DataFrame:
    """Return the ``cell_count`` per ``row_key``. Versions and duplicate writes count once."""
    cells = writes.select(*CELL_KEY).distinct()
    return cells.groupBy("row_key").agg(count("*").alias("cell_count"))


def count_rows(writes: DataFrame) -> DataFrame:
    """Count distinct row keys for the whole table and for each family."""
    row_families = writes.select("row_key", "family").distinct()
    total_df = row_families.select(
        lit("table").alias("scope"),
        lit("").alias("family"),
        count_distinct("row_key").alias("row_count"),
    )
    return total_df.union(
        row_families.groupBy(lit("family").alias("scope"), "family").count()
    )
