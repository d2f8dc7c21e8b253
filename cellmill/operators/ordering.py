"""Skew-tolerant window calculations over groups of any size.

A regular window processes each group in one task, which fails when a single row key, cell or page
holds a large share of the data, or when the group is the whole table. This module splits the sort
order into range *buckets* at sampled keys. Windows run within each bucket, and per-bucket aggregates
propagate results across boundaries. Sampling affects only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from cellmill.functions.arrays import bisect_right
from cellmill.functions.text import byte_size
from cellmill.runtime.session import get_shuffle_partitions

BUCKET_COLUMN = "_slice"
MAX_SAMPLE_BYTES = 16 * 2**20

_BUCKETS_PER_PARTITION = 4
_MAX_BUCKETS = 16384
_SAMPLES_PER_BUCKET = 24
_SEED = 1


def sample_quantiles(
    df: DataFrame, columns: Sequence[str], num_buckets: int, sample_size: int
) -> DataFrame:
    """Return one row with a ``quantiles`` array of keys that split ``df`` into near-equal buckets.

    Keys are structs of ``columns``, which may have any orderable type. The array is ascending, or
    null for empty input. Only a random sample of about ``sample_size`` rows is sorted, reduced
    further if it would exceed ``MAX_SAMPLE_BYTES``.
    """
    key_bytes = sum(byte_size(col(name).cast("string")) for name in columns)
    row_count, total_bytes = df.agg(count("*"), F.sum(key_bytes)).first()
    fraction = min(
        1.0, sample_size / (row_count or 1), MAX_SAMPLE_BYTES / (total_bytes or 1)
    )
    sample_df = df.select(struct(*columns).alias("key")).sample(fraction, _SEED)
    sample_count = size("sample").cast("bigint")

    def get_quantile(index: Column) -> Column:
        return get("sample", (index * sample_count / num_buckets).cast("int"))

    quantiles = transform(sequence(lit(1), lit(num_buckets - 1)), get_quantile)
    return sample_df.agg(sort_array(collect_list("key")).alias("sample")).select(
        when(sample_count > 0, quantiles).alias("quantiles")
    )


@dataclass(frozen=True)
class RangeBuckets:
    """A range partitioning by ``group`` and then ``order`` into buckets of similar size.

    Attributes:
        number: The row's bucket. It depends only on the row's values, so it is stable on retry.
        is_divided: True for all rows of the few groups that may span a bucket boundary.
    """

    group: tuple[str, ...]
    order: tuple[str, ...]
    number: Column
    is_divided: Column

    @classmethod
    def sample(
        cls, df: DataFrame, group: Sequence[str], order: Sequence[str]
    ) -> RangeBuckets:
        """Sample bucket boundaries. Any similarly distributed DataFrame works; use a cheap one."""
        columns = [*group, *order]
        num_buckets = min(
            _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
            _MAX_BUCKETS,
        )
        key_schema = df.select(columns).schema

        def parse_bounds(json_col: Column) -> Column:
            return sort_array(from_json(json_col, ArrayType(key_schema)))

        def hash_group(key: Column) -> Column:
            return xxhash64(lit(0), *(key[name] for name in group))

        bounds_json, group_hashes = (
            sample_quantiles(
                df, columns, num_buckets, num_buckets * _SAMPLES_PER_BUCKET
            )
            .select(to_json(array_distinct("quantiles")).alias("cuts"))
            .select("cuts", transform(parse_bounds(col("cuts")), hash_group))
            .first()
        )
        if bounds_json is None:
            return cls(tuple(group), tuple(order), lit(0), lit(False))
        number = bisect_right(
            parse_bounds(lit(bounds_json)), num_buckets - 1, struct(*columns)
        )
        # A SQL string sends thousands of hashes to the JVM in one call instead of one per hash.
        casts = (
            f"CAST(`{name}` AS {key_schema[name].dataType.simpleString()})"
            for name in group
        )
        hash_literals = ", ".join(f"{value}L" for value in set(group_hashes))
        is_divided = expr(f"xxhash64({', '.join(['0', *casts])}) IN ({hash_literals})")
        return cls(tuple(group), tuple(order), number, is_divided)


def with_window_columns(
    df: DataFrame,
    buckets: RangeBuckets,
    *,
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    subgroup: Sequence[str] = (),
) -> DataFrame:
    """Add window columns computed over each ordered group, excluding the current row.

    Each mapping pairs output column names with their input expressions. Group and order columns
    must be non-null, and together they must uniquely identify each row.

    Args:
        sums: Running total over all preceding rows, 0 for the first row.
        previous: Last non-null value among the preceding rows.
        following: First non-null value among the following rows.
        subgroup: Additional partition columns that subdivide the groups of ``buckets``.
    """
    sums, previous, following = sums or {}, previous or {}, following or {}
    group_cols = [*buckets.group, *subgroup]
    inputs = {**sums, **previous, **following}
    bucketed_df = df.withColumns({BUCKET_COLUMN: buckets.number, **inputs})

    def build_window_exprs(
        partition: Sequence[str], order: Sequence[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition).rowsBetween(
            Window.unboundedPreceding, -1
        )
        asc_window = window.orderBy(*order)
        desc_window = window.orderBy(*map(desc, order))
        return (
            {name: F.sum(name).over(asc_window) for name in sums}
            | {name: last(name, ignorenulls=True).over(asc_window) for name in previous}
            | {
                name: last(name, ignorenulls=True).over(desc_window)
                for name in following
            }
        )

    def sort_key_if_not_null(name: str) -> Column:
        return when(col(name).isNotNull(), struct(*buckets.order))

    cross_bucket_df = (
        bucketed_df.filter(buckets.is_divided)
        .groupBy(BUCKET_COLUMN, *group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            *(
                max_by(name, sort_key_if_not_null(name)).alias(name)
                for name in previous
            ),
            *(
                min_by(name, sort_key_if_not_null(name)).alias(name)
                for name in following
            ),
        )
        .withColumns(build_window_exprs(group_cols, [BUCKET_COLUMN]))
        .select(BUCKET_COLUMN, *group_cols, struct(*inputs).alias("_carried"))
    )

    def merge_results(name: str) -> Column:
        in_bucket = col(name)
        cross_bucket = col("_carried")[name]
        if name in sums:
            return coalesce(in_bucket, lit(0)) + coalesce(cross_bucket, lit(0))
        return coalesce(in_bucket, cross_bucket)

    return (
        bucketed_df.withColumns(
            build_window_exprs([BUCKET_COLUMN, *group_cols], buckets.order)
        )
        .join(cross_bucket_df, [BUCKET_COLUMN, *group_cols], "left")
        .select(*df.columns, *(merge_results(name).alias(name) for name in inputs))
    )


def with_row_number(df: DataFrame, buckets: RangeBuckets, name: str) -> DataFrame:
    """Add a consecutive, 1-based row number within each ordered group."""
    return with_window_columns(df, buckets, sums={name: lit(1)}).withColumn(
        name, col(name) + 1
    )
