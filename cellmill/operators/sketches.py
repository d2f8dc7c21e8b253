"""Cheap approximate statistics for planning a load, without sorting or shuffling the full data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from cellmill.functions.text import byte_size
from cellmill.operators.ordering import sample_quantiles

# A theta sketch with 2**14 entries has a standard error of 0.8%, and is exact below that size.
_THETA_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# At this sample size, the standard error of a quantile's rank is at most 0.2%.
_SPLIT_SAMPLE_SIZE = 2**16
# A frequent-items sketch of this size has a count error below 0.05% of the total row count.
_MAX_TRACKED_KEYS = 10_000


def estimate_counts(writes: DataFrame) -> DataFrame:
    """Return the exact write count and approximate row, qualifier and cell counts per family."""

    def estimate_distinct(*columns: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return theta_sketch_estimate(theta_sketch_agg(xxhash64(*columns), _THETA_BITS))

    return writes.groupBy("family").agg(
        count("*").alias("write_count"),
        estimate_distinct("row_key").alias("approx_rows"),
        estimate_distinct("qualifier").alias("approx_qualifiers"),
        estimate_distinct("row_key", "qualifier").alias("approx_cells"),
    )


def estimate_value_sizes(writes: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate value size percentiles per family, along with the exact count and maximum."""
    value_size = byte_size("value")
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        writes.groupBy("family")
        .agg(
            lit(list(percentiles)).alias("pct"),
            percentile_approx(value_size, fractions, _PERCENTILE_ACCURACY).alias(
                "value_bytes"
            ),
            count("*").alias("value_count"),
            F.max(value_size).alias("max_bytes"),
        )
        .select(
            "family",
            inline(arrays_zip("pct", "value_bytes")),
            "value_count",
            "max_bytes",
        )
    )


def estimate_split_points(keys: DataFrame, num_ranges: int) -> DataFrame:
    """Estimate ``row_key`` split points for ``num_ranges`` equal ranges. Scans the input twice."""
    return (
        sample_quantiles(keys, ["row_key"], num_ranges, _SPLIT_SAMPLE_SIZE)
        .select(posexplode("quantiles.row_key").alias("index", "split_key"))
        .select((col("index") + 1).alias("split_no"), "split_key")
    )


def estimate_hot_keys(keys: DataFrame, min_share: float) -> DataFrame:
    """Find the ``row_key`` values that account for at least ``min_share`` of the input rows.

    The threshold is lowered to 75% of ``min_share`` so that sketch error cannot cause false
    negatives. Keys somewhat below ``min_share`` are therefore reported too.
    """
    threshold = 0.75 * min_share
    k = math.ceil(1 / threshold)
    top_k = expr(f"approx_top_k(row_key, {k}, {max(_MAX_TRACKED_KEYS, 20 * k)})")
    return (
        keys.agg(top_k.alias("top"), count("*").alias("total"))
        .select(inline("top").alias("row_key", "approx_writes"), "total")
        .filter(col("approx_writes") >= threshold * col("total"))
        .drop("total")
    )
