"""Prefix sums over a seeded shuffle of each group, without sending a whole group to one task.

Rows have a ``group`` and a 64-bit hash, ``draw``, used as the sort key. The leading bits of the
hash split a group into equal ranges (``section``), and each range into buckets (``slice``). A row's
prefix sum adds up the preceding sections, the preceding buckets in its section, and the preceding
rows in its bucket. The number of sections and buckets does not affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    log2,
    struct,
    xxhash64,
)

from cellmill.llm.documents import row_digest
from cellmill.operators.joins import lookup_join
from cellmill.runtime.session import get_shuffle_partitions
from cellmill.runtime.workspace import checkpoint

_SLICES_PER_PARTITION = 4


def with_shuffle_keys(df: DataFrame, namespace: str, seed: int) -> DataFrame:
    """Add ``draw``, a seeded hash of ``doc_id``, to each packed row.

    Rows with a null id are hashed on all their columns to avoid skewing a single bucket. They are
    selected separately, so counting the other rows does not read the text column.
    """

    def filter_and_hash(condition: Column, key: Column) -> DataFrame:
        return df.filter(condition).withColumn(
            "draw", xxhash64(lit(namespace), lit(seed), key)
        )

    doc_id = col("row.doc_id")
    with_id = filter_and_hash(isnotnull(doc_id), doc_id.cast("string"))
    return with_id.union(filter_and_hash(isnull(doc_id), row_digest()))


def with_slices(df: DataFrame) -> DataFrame:
    """Add the ``slice`` bucket. Groups get buckets in proportion to their size, at least two."""
    group_sizes = checkpoint(df.groupBy("group").count())
    row_fraction = col("count") / (group_sizes.agg(F.sum("count")).first()[0] or 1)
    target_buckets = (
        row_fraction * _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    bits = greatest(ceil(log2(target_buckets)).cast("int"), lit(1))
    joined = lookup_join(
        df, group_sizes.select("group", bits.alias("bits")), "group", "draw", "left"
    )
    bucket_id = expr("shiftright(draw, 64 - bits)").alias("number")
    section_id = expr("shiftright(draw, 63 - int(bits div 2))").alias("section")
    return joined.withColumn("slice", struct("group", section_id, bucket_id)).drop(
        "bits"
    )


def compute_slice_totals(bucketed_df: DataFrame, amount: Column) -> DataFrame:
    """Sum ``amount`` per ``slice`` as ``total`` and checkpoint the result."""
    return checkpoint(bucketed_df.groupBy("slice").agg(F.sum(amount).alias("total")))


def with_preceding_total(
    bucketed_df: DataFrame, totals: DataFrame, amount: Column, tiebreaker: Column
) -> DataFrame:
    """Add ``before``, the group's exclusive prefix sum, ordered by ``draw`` and ``tiebreaker``."""
    total = col("total")
    section_keys = ["group", "section"]
    buckets = totals.select("slice", "slice.*", total)
    sections = buckets.groupBy(*section_keys).agg(F.sum(total).alias("total"))
    sections = sections.select(
        *section_keys, _exclusive_prefix_sum(total, ["group"], "section").alias("base")
    )
    offset = col("base") + _exclusive_prefix_sum(total, section_keys, "number")
    bucket_offsets = buckets.join(sections, section_keys).select(
        "slice", offset.alias("base")
    )
    # The join and the window both partition by slice, so they share one shuffle.
    joined = bucketed_df.join(bucket_offsets.hint("shuffle_hash"), "slice")
    prefix_sum = col("base") + _exclusive_prefix_sum(
        amount, ["slice"], "draw", tiebreaker
    )
    return joined.withColumn("before", prefix_sum).drop("base")


def _exclusive_prefix_sum(
    amount: Column, partition_by: list[str], *order_by: Column | str
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(amount).over(window), lit(0))
