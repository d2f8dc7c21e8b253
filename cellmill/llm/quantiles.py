"""A mergeable quantile sketch for non-negative numbers, stored as ``bucket`` and ``count`` rows.

Buckets grow geometrically, as in DDSketch (Masson, Rim and Lee, 2019), so every quantile has at most
1% relative error, and values from 1e-9 to 1e9 need about 2,000 rows. Merging sums the counts and is
lossless, so results do not depend on partitioning or row order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, log, when

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch per group of ``keys``. Zeros go in the null bucket, and nulls are ignored."""
    bucket = (
        ceil(log(value) / math.log(_BUCKET_GROWTH_FACTOR)).cast("int").alias("bucket")
    )
    return (
        df.groupBy(*keys, bucket).agg(count(value).alias("count")).filter("count > 0")
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches with the same ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total ``count`` and a quantile column per named probability in [0, 1]."""
    cumulative_window = Window.partitionBy(*keys).orderBy("bucket")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_value = coalesce(
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    cumulative_counts = sketches.withColumns(
        {
            "reached": F.sum("count").over(cumulative_window),
            "total": F.sum("count").over(full_window),
        }
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        *(
            F.min(
                when(col("reached") >= probability * col("total"), bucket_value)
            ).alias(name)
            for name, probability in probabilities.items()
        ),
    )
