"""Deduplicate writes into current cells, versions and history, and apply retention.

The latest write is selected with an aggregation rather than a window function. Each task partially
aggregates its own rows, so even a cell written a billion times shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from cellmill.model import CELL_KEY, PRECEDENCE_COLUMNS, VERSION_KEY, Family
from cellmill.operators.joins import fits_broadcast
from cellmill.operators.ordering import BUCKET_COLUMN, RangeBuckets, with_row_number
from cellmill.runtime.workspace import checkpoint

_DAY_MILLIS = 86_400_000


def precedence_columns(writes: DataFrame) -> list[str]:
    """Return the columns of ``writes`` that rank writes to the same cell, in priority order."""
    return [name for name in PRECEDENCE_COLUMNS if name in writes.columns]


def latest_write(writes: DataFrame, condition: Column | None = None) -> Column:
    """Build an aggregate for a group's latest write, as a struct with ``ts`` and ``value``."""
    precedence = struct(*precedence_columns(writes))
    return F.max(precedence if condition is None else when(condition, precedence))


def aggregate_by(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by ``key_cols`` and compute sort-based aggregates such as ``latest_write``.

    Row keys often share a prefix and are slow to compare. Grouping by a hash first avoids most
    of those comparisons.
    """
    return (
        df.groupBy(F.hash(*key_cols).alias("_hash"), *key_cols)
        .agg(*aggregates)
        .drop("_hash")
    )


def latest_cells(writes: DataFrame) -> DataFrame:
    """Return the current cells: the latest write for each row key, family and qualifier."""
    return _get_latest_writes(writes, CELL_KEY)


def versions(writes: DataFrame) -> DataFrame:
    """Deduplicate writes by cell and timestamp, keeping the one with the highest precedence."""
    return _get_latest_writes(writes, VERSION_KEY)


def _get_latest_writes(writes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    latest = latest_write(writes.drop(*key_cols)).alias("_winner")
    return aggregate_by(writes, key_cols, latest).select(*key_cols, "_winner.*")


def apply_writes(current: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert ``writes`` into the current cells and return the result.

    If the row keys in ``writes`` are small enough to broadcast, only the affected rows are
    shuffled, regardless of the size of ``current``.
    """
    keys = writes.select("row_key").distinct()
    if not fits_broadcast(keys):
        return latest_cells(current.unionByName(writes))
    matched, unmatched = (
        current.join(broadcast(keys), "row_key", how)
        for how in ("left_semi", "left_anti")
    )
    return unmatched.unionByName(latest_cells(matched.unionByName(writes)))


def compare_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return every cell in either set of writes, with each side's latest timestamp and value."""
    combined = old.withColumn("_new", lit(False)).unionByName(
        new.withColumn("_new", lit(True)), allowMissingColumns=True
    )
    return compare_snapshots(combined, ~col("_new"), col("_new"))


def compare_snapshots(
    writes: DataFrame, old: Column, new: Column, *extra: Column
) -> DataFrame:
    """Return each cell's latest write matching the ``old`` filter and its latest matching ``new``.

    The result has ``old_ts``, ``old_value``, ``new_ts`` and ``new_value``, which are null where a
    snapshot has no write, plus any ``extra`` aggregates.
    """
    latest = latest_write(writes, old).alias("old"), latest_write(writes, new).alias(
        "new"
    )
    flat_cols = {
        f"{side}_{field}": col(side)[field]
        for side in ("old", "new")
        for field in ("ts", "value")
    }
    return (
        aggregate_by(writes, CELL_KEY, *latest, *extra)
        .withColumns(flat_cols)
        .drop("old", "new")
    )


def value_periods(writes: DataFrame) -> DataFrame:
    """Return the validity periods of each cell's values (SCD Type 2 history).

    The current period has a null ``valid_to``. Consecutive versions with equal values are merged,
    first within each range bucket and then across bucket boundaries.
    """
    deduplicated = checkpoint(versions(writes).select(*VERSION_KEY, "value"))
    buckets = RangeBuckets.sample(deduplicated, CELL_KEY, ["ts"])
    version_periods = deduplicated.select(
        buckets.number.alias(BUCKET_COLUMN),
        *CELL_KEY,
        col("ts").alias("valid_from"),
        lit(None).cast("bigint").alias("valid_to"),
        "value",
        lit(1).alias("version_count"),
    )
    periods = _merge_adjacent_periods(version_periods, [BUCKET_COLUMN, *CELL_KEY])
    at_boundary = buckets.is_divided & (
        (col("period_no") == 1) | col("valid_to").isNull()
    )
    merged = _merge_adjacent_periods(periods.filter(at_boundary), CELL_KEY)
    columns = version_periods.drop(BUCKET_COLUMN).columns
    return periods.filter(~at_boundary).select(columns).union(merged.select(columns))


def _merge_adjacent_periods(periods: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("valid_from")
    previous = lag(struct("valid_to", "value")).over(window)
    extends_previous = previous.eqNullSafe(struct("valid_from", "value"))
    return (
        periods.withColumn(
            "valid_to", coalesce("valid_to", lead("valid_from").over(window))
        )
        .withColumn("period_no", count_if(~extends_previous).over(window))
        .groupBy(*group_cols, "period_no", "value")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("version_count").alias("version_count"),
        )
    )


def apply_retention(
    writes: DataFrame, families: Iterable[Family], now: int
) -> DataFrame:
    """Return the versions within each family's TTL and version limit as of ``now``.

    Versions are numbered newest first. Families that aren't listed use the ``Family`` defaults.
    """
    family_limit = lit(Family.max_versions)
    within_ttl = lit(True)
    max_versions = Family.max_versions
    for family in families:
        in_family = col("family") == family.name
        family_limit = when(in_family, family.max_versions).otherwise(family_limit)
        max_versions = max(max_versions, family.max_versions)
        if family.ttl_days is not None:
            within_ttl &= ~in_family | (
                col("ts") >= now - family.ttl_days * _DAY_MILLIS
            )
    latest = get_latest_versions(versions(writes.filter(within_ttl)), max_versions)
    return latest.filter(col("version_no") <= family_limit)


def get_latest_versions(deduplicated: DataFrame, max_versions: int) -> DataFrame:
    """Return each cell's latest ``max_versions`` versions, with a 1-based ``version_no``.

    The input must already be deduplicated by cell and timestamp.
    """
    threshold = deduplicated.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if max_versions <= int(threshold):
        # Up to this threshold Spark applies the limit in every task before the shuffle.
        newest_first = Window.partitionBy(F.hash(*CELL_KEY), *CELL_KEY).orderBy(
            desc("ts")
        )
        ranked = deduplicated.withColumn("version_no", row_number().over(newest_first))
    else:
        with_sort_key = checkpoint(deduplicated.withColumn("_age", bitwise_not("ts")))
        buckets = RangeBuckets.sample(with_sort_key, CELL_KEY, ["_age"])
        ranked = with_row_number(with_sort_key, buckets, "version_no").drop("_age")
    latest = ranked.filter(col("version_no") <= max_versions)
    return latest.withColumn("version_no", col("version_no").cast("int"))
