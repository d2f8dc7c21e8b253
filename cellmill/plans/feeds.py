"""Feeds: named file sources, each with its own import options and target table.

Deliveries are a DataFrame with ``file_id``, ``feed``, ``ts`` and the whole file as ``content``.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, count, lit

from cellmill.errors import BadRecordError, OptionsError
from cellmill.functions.arrays import literal_array
from cellmill.functions.text import byte_size
from cellmill.model import Family
from cellmill.operators.records import split_records, split_fields
from cellmill.operators.validation import bad_record_reason, import_stats
from cellmill.options import ImportOptions
from cellmill.plans.importing import ImportReport, load_mutations, map_records
from cellmill.runtime.session import (
    collect_settings,
    settings_frame,
    repartition_small_scan,
)
from cellmill.runtime.workspace import scratch_folder
from cellmill.sources.frames import records_from_contents
from cellmill.tables.table import CellTable

log = logging.getLogger(__name__)

OK = "ok"

_LAYOUT_SCHEMA = pa.schema(
    {
        "feed": pa.string(),
        "record_sep": pa.string(),
        "field_sep": pa.string(),
        "expected_fields": pa.int32(),
        "key_position": pa.int32(),
    }
)
_VERDICT_SCHEMA = pa.schema({"feed": pa.string(), "verdict": pa.string()})


@dataclass(frozen=True)
class Feed:
    """A feed's settings. If they are invalid, ``options`` is None and ``problem`` says why."""

    name: str
    target_table: str
    options: ImportOptions | None
    problem: str | None = None

    @classmethod
    def from_row(cls, row: Row) -> Feed:
        """Build a feed from a row of the feeds table, using the default for any null option."""
        overrides = {
            "record_sep": row.record_sep,
            "field_sep": row.field_sep,
            "strip_until": row.label_marker,
        }
        try:
            options = ImportOptions(
                row.column_spec,
                strict=row.skip_bad is False,
                **{
                    name: value
                    for name, value in overrides.items()
                    if value is not None
                },
            )
        except OptionsError as error:
            return cls(row.feed, row.target_table, None, error.verdict)
        return cls(row.feed, row.target_table, options)

    def verdict(self, table_families: Mapping[str, Collection[str]]) -> str:
        """Return ``"ok"`` or the reason the feed can't be loaded, given each table's families."""
        if self.options is None:
            return self.problem
        if self.target_table not in table_families:
            return "no table"
        if not set(self.options.spec.families) <= set(
            table_families[self.target_table]
        ):
            return "undeclared family"
        return OK


@dataclass(frozen=True)
class FeedOutcome:
    """The result of a feed import: ``"loaded"``, ``"refused"`` before reading, or ``"failed"``."""

    feed: str
    status: str
    reason: str | None = None
    report: ImportReport | None = None


def read_feeds(feeds: DataFrame) -> list[Feed]:
    """Read the feed definitions from a settings table."""
    return [Feed.from_row(row) for row in collect_settings(feeds)]


def read_families(table_families: DataFrame) -> dict[str, dict[str, Family]]:
    """Read the declared column families from a settings table, keyed by table and family name."""
    tables: dict[str, dict[str, Family]] = {}
    for row in collect_settings(table_families):
        max_versions = (
            Family.max_versions if row.max_versions is None else row.max_versions
        )
        tables.setdefault(row.table_name, {})[row.family] = Family(
            row.family, max_versions, row.ttl_days
        )
    return tables


def build_feed_layouts(spark: SparkSession, feeds: Iterable[Feed]) -> DataFrame:
    """Return one row of record parsing and validation settings per feed with valid options."""
    options_by_feed = {feed.name: feed.options for feed in feeds if feed.options}
    rows = [
        (
            name,
            options.record_sep,
            options.field_sep,
            options.spec.width,
            options.spec.key_position,
        )
        for name, options in options_by_feed.items()
    ]
    return settings_frame(spark, rows, _LAYOUT_SCHEMA)


def validate_feeds(
    deliveries: DataFrame,
    feeds: Iterable[Feed],
    table_families: Mapping[str, Collection[str]],
) -> DataFrame:
    """Return the ``verdict``, file count and byte count of each configured or delivered feed."""
    rows = [(feed.name, feed.verdict(table_families)) for feed in feeds]
    delivery_stats = (
        deliveries.filter(col("feed").isNotNull())
        .groupBy("feed")
        .agg(
            count("*").alias("file_count"),
            F.sum(byte_size("content")).alias("byte_count"),
        )
    )
    return (
        settings_frame(deliveries.sparkSession, rows, _VERDICT_SCHEMA)
        .join(delivery_stats, "feed", "full")
        .fillna({"verdict": "unknown feed", "file_count": 0, "byte_count": 0})
    )


def classify_deliveries(
    deliveries: DataFrame, layouts: DataFrame, offsets: bool = False
) -> DataFrame:
    """Parse and validate the records of all feeds in one pass, using each feed's own layout.

    ``layouts`` comes from ``build_feed_layouts``, so its size is bounded and it can be broadcast.
    """
    files = repartition_small_scan(deliveries, "file_id").join(
        broadcast(layouts), "feed"
    )
    records = split_fields(
        split_records(files, col("record_sep"), offsets), col("field_sep")
    )
    reason = bad_record_reason(
        col("fields"), col("expected_fields"), col("key_position")
    )
    return records.withColumn("reason", reason)


def count_deliveries(deliveries: DataFrame, layouts: DataFrame) -> DataFrame:
    """Count each feed's files, records, bad records by reason, and cells.

    Feeds without deliveries get zero counts.
    """
    file_counts = deliveries.groupBy("feed").agg(count("*").alias("file_count"))
    record_stats = import_stats(classify_deliveries(deliveries, layouts), "feed")
    feeds = layouts.select("feed")
    return (
        feeds.join(file_counts, "feed", "left")
        .join(record_stats, "feed", "left")
        .fillna(0)
    )


def get_feed_files(deliveries: DataFrame, feed_name: str) -> DataFrame:
    """Return one feed's deliveries as ``source_id``, ``ts`` and ``content``."""
    files = repartition_small_scan(deliveries, "file_id").filter(
        col("feed") == feed_name
    )
    return files.select(col("file_id").alias("source_id"), "ts", "content")


def import_feeds(
    deliveries: DataFrame,
    feeds: Sequence[Feed],
    tables: Mapping[str, CellTable],
    at_once: int = 4,
) -> list[FeedOutcome]:
    """Import each feed into its target table. A refused or failed feed doesn't stop the others.

    Feeds with the same target table share a load id, so ties between them are broken by file
    rather than by execution order, and up to ``at_once`` feeds can run concurrently. The deliveries
    are scanned once to stage the accepted feeds' files in a scratch folder, partitioned by feed.
    """
    table_families = {name: table.families for name, table in tables.items()}
    load_ids = {name: table.next_load_id() for name, table in tables.items()}
    accepted = [feed.name for feed in feeds if feed.verdict(table_families) == OK]

    def import_feed(feed: Feed, files: DataFrame) -> FeedOutcome:
        if (verdict := feed.verdict(table_families)) != OK:
            return FeedOutcome(feed.name, "refused", verdict)
        feed_files = files.filter(col("feed_no") == accepted.index(feed.name) + 1).drop(
            "feed_no"
        )
        records = records_from_contents(feed_files, feed.options.record_sep)
        lineage_cols = {
            "source": lit(feed.name),
            "load_id": lit(load_ids[feed.target_table]),
        }
        records = records.withColumns(lineage_cols)
        try:
            load = load_mutations(
                tables[feed.target_table], map_records(records, feed.options)
            )
        except BadRecordError as error:
            return FeedOutcome(feed.name, "failed", str(error))
        return FeedOutcome(feed.name, "loaded", report=ImportReport.of([load]))

    spark = deliveries.sparkSession
    with scratch_folder(spark, "feeds") as scratch_path, ThreadPoolExecutor(
        at_once
    ) as pool:
        files = _partition_by_feed(deliveries, accepted, f"{scratch_path}/files")
        wrap_thread_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(wrap_thread_target(import_feed), feed, files) for feed in feeds
        ]
        outcomes = [future.result() for future in futures]
    for outcome in outcomes:
        log.log(logging.INFO if outcome.report else logging.WARNING, "%s", outcome)
    return outcomes


def _partition_by_feed(
    deliveries: DataFrame, feed_names: Sequence[str], path: str
) -> DataFrame:
    """Write the given feeds' files partitioned by a 1-based ``feed_no``, and read them back."""
    feed_no = array_position(literal_array(feed_names), col("feed")).alias("feed_no")
    files = repartition_small_scan(deliveries, "file_id").select(
        col("file_id").alias("source_id"), "ts", "content", feed_no
    )
    files.filter("feed_no > 0").write.partitionBy("feed_no").parquet(path)
    return deliveries.sparkSession.read.schema(files.schema).parquet(path)
