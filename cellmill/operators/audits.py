"""Audits of deliveries and loads: import previews, applied changes, and overwritten data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    row_number,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from cellmill.functions.text import byte_size
from cellmill.model import CELL_KEY, VERSION_KEY
from cellmill.operators.joins import prefilter_by_keys, salted_join
from cellmill.operators.versions import (
    aggregate_by,
    compare_snapshots,
    compare_cells,
    latest_write,
)

_DIFF_COLUMNS = ("old_ts", "old_value", "new_ts", "new_value")


def preview_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``action`` that loading ``incoming`` would take on each cell it writes."""
    action = (
        when(col("old_ts").isNull(), "insert")
        .when(col("new_ts") < col("old_ts"), "stale")
        .when(col("new_value") == col("old_value"), "same")
        .otherwise("update")
    )
    affected = compare_cells(prefilter_by_keys(existing, incoming), incoming).filter(
        isnotnull("new_ts")
    )
    return affected.select(*CELL_KEY, action.alias("action"), *_DIFF_COLUMNS)


def preview_undo(writes: DataFrame, load_id: int | None) -> DataFrame:
    """Return the ``outcome`` of rolling back a load for each cell that the load wrote."""
    is_target_load = col("load_id").eqNullSafe(load_id)
    outcome = (
        when(col("new_ts").isNull(), "removed")
        .when(
            struct("old_ts", "old_value") == struct("new_ts", "new_value"), "unchanged"
        )
        .otherwise("reverted")
    )
    affected = prefilter_by_keys(writes, writes.filter(is_target_load))
    return (
        compare_snapshots(
            affected, lit(True), ~is_target_load, F.max(is_target_load).alias("touched")
        )
        .filter("touched")
        .select(*CELL_KEY, outcome.alias("outcome"), *_DIFF_COLUMNS)
    )


def diff_tables(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the current cells that differ between source and replica, each with a ``status``."""
    status = (
        when(col("replica_ts").isNull(), "missing")
        .when(col("source_ts").isNull(), "extra")
        .when(col("replica_ts") < col("source_ts"), "behind")
        .when(col("replica_ts") > col("source_ts"), "ahead")
        .when(col("replica_value") != col("source_value"), "differs")
    )
    comparison_columns = ("source_ts", "source_value", "replica_ts", "replica_value")
    return (
        compare_cells(source, replica)
        .withColumnsRenamed(dict(zip(_DIFF_COLUMNS, comparison_columns)))
        .select(*CELL_KEY, status.alias("status"), *comparison_columns)
        .filter(col("status").isNotNull())
    )


def find_conflicting_writes(writes: DataFrame) -> DataFrame:
    """Return the versions written with more than one distinct value, and the value retained."""
    per_value = aggregate_by(
        writes,
        [*VERSION_KEY, "value", "source_id"],
        count("*").alias("write_count"),
        F.max("position").alias("position"),
    )
    return aggregate_by(
        per_value,
        VERSION_KEY,
        F.sum("write_count").alias("write_count"),
        count_distinct("value").alias("value_count"),
        count_distinct("source_id").alias("file_count"),
        latest_write(per_value).value.alias("kept_value"),
    ).filter(col("value_count") > 1)


def count_surviving_writes(writes: DataFrame) -> DataFrame:
    """Count the ``kept`` writes per ``source_id``, and the same-source writes they supersede."""
    per_source = writes.groupBy(*CELL_KEY, "source_id").agg(
        count("*").alias("write_count"),
        latest_write(writes.drop("value")).alias("best"),
    )
    return (
        aggregate_by(
            per_source, CELL_KEY, F.max(struct("best", "write_count")).alias("won")
        )
        .groupBy(col("won.best.source_id").alias("source_id"))
        .agg(
            count("*").alias("kept"),
            F.sum(col("won.write_count") - 1).alias("lost_in_file"),
        )
    )


def find_duplicate_deliveries(files: DataFrame) -> DataFrame:
    """Return the files that are exact duplicates of an earlier delivery to the same feed.

    Files are compared by SHA-256 digest to avoid shuffling their contents.
    """
    fingerprints = files.filter(byte_size("content") > 0).select(
        "file_id",
        "feed",
        "arrived_at",
        "ts",
        byte_size("content").alias("byte_count"),
        struct(unhex(sha2("content", 256)).alias("digest"), "feed").alias("twin"),
    )
    originals = (
        fingerprints.groupBy("twin")
        .agg(
            F.min(struct("arrived_at", "file_id", "ts")).alias("original"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    return (
        salted_join(fingerprints, originals, "twin", "file_id", "inner")
        .filter(col("file_id") != col("original.file_id"))
        .select(
            "file_id",
            "feed",
            col("original.file_id").alias("original_id"),
            "byte_count",
            (col("ts") != col("original.ts")).alias("restamped"),
        )
    )


def field_count_distribution(records: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count records and files by number of ``fields`` within each group."""
    group_total = F.sum("record_count").over(Window.partitionBy(*group_by))
    return (
        records.groupBy(*group_by, size("fields").alias("field_count"))
        .agg(
            count("*").alias("record_count"),
            count_distinct("file_id").alias("file_count"),
        )
        .withColumn("share", col("record_count") / group_total)
    )


def sample_groups(
    df: DataFrame, group_by: Sequence[str], id_columns: Sequence[str], sample_size: int
) -> DataFrame:
    """Take a deterministic, uniform sample of ``sample_size`` rows from each group.

    Rows are ranked by a hash of ``id_columns``. Spark keeps only each task's top-ranked rows before
    the shuffle, so a very large group costs no more than a small one.
    """
    window = Window.partitionBy(*group_by).orderBy(xxhash64(*id_columns), *id_columns)
    ranked = df.withColumn("_draw", row_number().over(window))
    return ranked.filter(col("_draw") <= sample_size).drop("_draw")
