"""Regions: the row key ranges that partition a table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    conv,
    count,
    explode,
    expr,
    get,
    lit,
    md5,
    octet_length,
    substring,
)

from cellmill.functions.arrays import literal_array, bisect_right
from cellmill.model import CELL_COLUMNS
from cellmill.operators.ordering import RangeBuckets, with_window_columns
from cellmill.operators.profiles import cell_bytes
from cellmill.operators.versions import latest_cells
from cellmill.runtime.session import collect_settings
from cellmill.runtime.workspace import checkpoint


class Regions:
    """A table's regions, defined by their start keys. The first always starts at the empty key.

    Region lookup is a binary search over a literal array, so it needs no join or shuffle.
    """

    def __init__(self, start_keys: Iterable[str] = ()):
        self.start_keys = sorted({"", *start_keys}, key=str.encode)

    @classmethod
    def from_frame(cls, regions_df: DataFrame) -> Regions:
        """Create regions from a DataFrame's ``start_key`` column."""
        return cls(
            row.start_key for row in collect_settings(regions_df.select("start_key"))
        )

    def number_of(self, row_key: Column) -> Column:
        """Return the 0-based number of the region containing a string or binary key."""
        start_keys = literal_array(self.start_keys).cast("array<binary>")
        return (
            bisect_right(start_keys, len(self.start_keys), row_key.cast("binary")) - 1
        )

    def start_of(self, region_no: Column) -> Column:
        """Return the start key of the given region."""
        return get(literal_array(self.start_keys), region_no)


def daily_write_load(writes: DataFrame, regions: Regions) -> DataFrame:
    """Compute the daily distribution of records across regions, with zeros for idle regions.

    ``writes`` has one row per record, with its ``arrival_day``, ``row_key`` and ``cell_count``.
    """
    count_cols = ["record_count", "cell_count", "key_count"]
    region_counts = (
        writes.groupBy("arrival_day", "row_key")
        .agg(count("*").alias("record_count"), F.sum("cell_count").alias("cell_count"))
        .withColumn("region_start", regions.start_of(regions.number_of(col("row_key"))))
        .withColumn("key_count", lit(1))
        .groupBy("arrival_day", "region_start")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    days = region_counts.select("arrival_day").distinct()
    daily_total = F.sum("record_count").over(Window.partitionBy("arrival_day"))
    return (
        days.withColumn("region_start", explode(literal_array(regions.start_keys)))
        .join(region_counts, ["arrival_day", "region_start"], "left")
        .fillna(0, count_cols)
        .withColumn("share", col("record_count") / daily_total)
    )


def compute_range_digests(
    writes: DataFrame, regions: Regions, prefix_chars: int
) -> DataFrame:
    """Compute the count and an order-independent ``digest`` of the current cells per key range.

    A range consists of the keys in one region that share their first ``prefix_chars`` characters.
    """
    region_start = regions.start_of(regions.number_of(col("row_key"))).alias(
        "region_start"
    )
    string_cols = [col(name).cast("string") for name in CELL_COLUMNS]
    encoded_cell = concat_ws(":", *map(octet_length, string_cols), *string_cols)
    digest = bit_xor(conv(substring(md5(encoded_cell), 1, 15), 16, 10).cast("bigint"))
    return (
        latest_cells(writes)
        .groupBy(
            region_start, substring("row_key", 1, prefix_chars).alias("key_prefix")
        )
        .agg(count("*").alias("cell_count"), digest.alias("digest"))
    )


def compare_range_digests(
    source: DataFrame, replica: DataFrame, regions: Regions, prefix_chars: int
) -> DataFrame:
    """Compare digests for each range with cells in either table, flagging matches as ``in_step``.

    Cells are never joined across tables, so each table can be hashed where it is stored. Only
    mismatched ranges need a longer prefix or a full comparison.
    """
    join_keys = ["region_start", "key_prefix"]

    def get_digests(writes: DataFrame, side: str) -> DataFrame:
        digests = compute_range_digests(writes, regions, prefix_chars)
        return digests.toDF(*join_keys, f"{side}_cells", f"{side}_digest")

    joined_df = (
        get_digests(source, "source")
        .join(get_digests(replica, "replica"), join_keys, "full")
        .fillna(0)
    )
    match_condition = "source_cells = replica_cells AND source_digest = replica_digest"
    return joined_df.withColumn("in_step", expr(match_condition))


def compute_balanced_regions(writes: DataFrame, num_regions: int) -> DataFrame:
    """Split a table's keys into ``num_regions`` ranges, balanced by the bytes of current cells.

    Rows are never split, so an oversized row leaves a gap in the region numbers after its own.
    """
    row_sizes = (
        latest_cells(writes).groupBy("row_key").agg(F.sum(cell_bytes()).alias("size"))
    )
    rows = checkpoint(row_sizes)
    total_bytes = rows.agg(F.sum("size")).scalar()
    buckets = RangeBuckets.sample(rows, [], ["row_key"])
    return (
        with_window_columns(rows, buckets, sums={"size_before": col("size")})
        .withColumn("total", total_bytes)
        .groupBy(expr(f"int(size_before * {num_regions} div total)").alias("region_no"))
        .agg(
            F.min("row_key").alias("first_key"),
            F.max("row_key").alias("last_key"),
            count("*").alias("row_count"),
            F.sum("size").alias("byte_count"),
        )
    )
