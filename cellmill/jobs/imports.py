"""Jobs that import delimited files into tables."""

from __future__ import annotations

import logging
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from cellmill.errors import BadRecordError
from cellmill.functions.text import byte_size
from cellmill.jobs.inputs import (
    FEEDS,
    QUEUE_OPTIONS,
    UPLOAD_OPTIONS,
    read_feed_files,
    read_dump_files,
    create_empty_table,
    with_filename_metadata,
    import_feed,
    input_folder,
    create_dataset_backed_table,
)
from cellmill.model import CELL_COLUMNS, build_ddl_schema
from cellmill.operators.mapping import Mapper, positional_mapper
from cellmill.operators.reads import to_wide
from cellmill.options import ImportOptions
from cellmill.plans.feeds import (
    Feed,
    get_feed_files,
    import_feeds,
    read_families,
    read_feeds,
)
from cellmill.plans.importing import run_import
from cellmill.plans.quarantine import replay_quarantine
from cellmill.plans.resumable import import_in_loads
from cellmill.runtime.session import (
    empty_frame,
    session_setting,
    repartition_small_scan,
)
from cellmill.runtime.storage import write_json_atomic
from cellmill.runtime.workspace import new_folder_path, get_session_folder
from cellmill.sources.blocks import from_blocks
from cellmill.sources.datasets import read_dataset
from cellmill.sources.frames import from_source
from cellmill.sources.landing import LANDED_ID_PATTERN
from cellmill.tables.table import CellTable, create_table, drop_table
from cellmill.wiki.dumps import DUMP_OPTIONS, label_mapper

log = logging.getLogger(__name__)

EXTRACTS = {
    "lines": ImportOptions("HBASE_ROW_KEY,cf:cq", field_sep="$", reader="lines"),
    "legacy": ImportOptions(
        "HBASE_ROW_KEY,cf:cq", record_sep="#", field_sep="$", binary=True
    ),
}
# Full extracts are a few files of tens of megabytes each, too small for Spark's default split size.
EXTRACT_SPLIT_BYTES = 8 * 2**20


def import_default_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog feed's TSV files into a new table and scan it."""
    table = create_empty_table(spark, FEEDS["catalog"])
    import_feed(spark, data_dir, "catalog", table)
    return table.scan()


def import_single_char_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the pairs table, load its ``key.value#`` files, and scan it."""
    return _reload_feed(spark, data_dir, "pairs").scan()


def import_multi_char_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the notes table, load its multi-line ``key...a...b###`` records, and scan it."""
    return _reload_feed(spark, data_dir, "notes").scan()


def import_key_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the holdings feed. The third field is the row key, and the last overrides the second."""
    table = create_empty_table(spark, FEEDS["holdings"])
    import_feed(spark, data_dir, "holdings", table)
    return table.scan()


def import_labelled_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wiki dumps, mapping lines to columns by position and stripping their labels."""
    return _import_dumps(spark, data_dir, positional_mapper).scan()


def import_custom_mapper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wiki dumps with a mapper that builds the row key and uses labels as qualifiers."""
    return _import_dumps(spark, data_dir, label_mapper).scan()


def import_line_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plain and gzipped ``key$value`` lines with any line ending."""
    return _import_extracts(spark, data_dir, "lines").scan()


def locate_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the line files and report each rejected line's number and offset for data producers."""
    rejects = _import_extracts(spark, data_dir, "lines").rejects()
    return rejects.selectExpr(
        "source_id AS blob_id",
        "line_no",
        "position AS start_offset",
        "reason",
        "record",
    )


def import_raw_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load non-UTF-8 files into a binary table and return hex-encoded row keys and values."""
    cells = _import_extracts(spark, data_dir, "legacy").scan()
    return cells.select(
        F.hex("row_key").alias("row_key_hex"), "ts", F.hex("value").alias("value_hex")
    )


def import_custom_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pre-split records from the message queue instead of from files."""
    queue = read_dataset(spark, data_dir, "queue_records")
    records = from_source(queue, position="record_id", ts="ts").distinct()
    table = create_empty_table(spark, QUEUE_OPTIONS)
    run_import(spark, repartition_small_scan(records, "position"), QUEUE_OPTIONS, table)
    return table.scan()


def import_large_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a few very large uploads, each across many tasks, and return cells with lineage."""
    blocks = read_dataset(spark, data_dir, "upload_blocks")
    records = from_blocks(
        blocks.withColumnRenamed("upload_id", "source_id"), UPLOAD_OPTIONS.record_sep
    )
    table = create_empty_table(spark, UPLOAD_OPTIONS)
    run_import(spark, records, UPLOAD_OPTIONS, table)
    return table.scan("source_id", "position").toDF(
        *CELL_COLUMNS, "upload_id", "end_offset"
    )


def import_split_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load full extracts of the catalog and notes feeds, splitting each large file across tasks."""
    extracts = read_dataset(spark, data_dir, "large_files")
    table = create_table(spark, new_folder_path(spark, "table"), ["m", "c", "cf"])
    with session_setting(
        spark, "spark.sql.files.maxPartitionBytes", EXTRACT_SPLIT_BYTES
    ):
        for feed in ("catalog", "notes"):
            with input_folder(get_feed_files(extracts, feed)) as folder:
                run_import(spark, folder, with_filename_metadata(FEEDS[feed]), table)
    return table.scan()


def stamp_import_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pairs feed, using the import time instead of file timestamps for all cells."""
    options = replace(FEEDS["pairs"], id_pattern=LANDED_ID_PATTERN)
    table = create_empty_table(spark, options)
    with input_folder(read_feed_files(spark, data_dir, "pairs")) as folder:
        run_import(spark, folder, options, table)
    return table.scan().select("row_key", "ts", "value")


def import_upsert_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the catalog into the library table, replacing older cells and keeping all others."""
    table = create_dataset_backed_table(spark, data_dir, FEEDS["catalog"].spec.families)
    import_feed(spark, data_dir, "catalog", table)
    return table.scan()


def import_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the loans and returns feeds and report their status. Any bad record fails its feed."""

    def import_and_summarize(feed: str) -> DataFrame:
        table = create_empty_table(spark, FEEDS[feed])
        feed_col = lit(feed).alias("feed")
        try:
            import_feed(spark, data_dir, feed, table)
            loaded = True
        except BadRecordError as error:
            log.warning("feed %s failed: %s", feed, error)
            loaded = False
        metrics = {
            "row_count": count_distinct("row_key"),
            "cell_count": count("*"),
            "value_bytes": coalesce(F.sum(byte_size("value")), lit(0)),
        }
        return table.scan().select(
            feed_col,
            lit("loaded" if loaded else "failed").alias("status"),
            *(
                when(lit(loaded), metric).alias(name)
                for name, metric in metrics.items()
            ),
        )

    return import_and_summarize("loans").union(import_and_summarize("returns"))


def import_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the notes feed in three batches, stop and resume after the first, and scan all versions."""
    options = with_filename_metadata(FEEDS["notes"])
    table = create_empty_table(spark, options)
    with input_folder(read_feed_files(spark, data_dir, "notes")) as folder:
        import_in_loads(table, folder, options, loads=3, stop_after=1)
        import_in_loads(CellTable(spark, table.path), folder, options, loads=3)
    return table.scan("source_id", all_versions=True).withColumnRenamed(
        "source_id", "file_id"
    )


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog, then replay the records quarantined for tabs in their summary field."""
    table = create_empty_table(spark, FEEDS["catalog"])
    initial_report = import_feed(spark, data_dir, "catalog", table)
    replay_report = replay_quarantine(table, initial_report.load_id, FEEDS["catalog"])
    is_replayed = col("load_id") == replay_report.load_id
    return table.scan("load_id").select(*CELL_COLUMNS, is_replayed.alias("replayed"))


def import_configured_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each loadable feed into its target table and scan all tables."""
    families_by_table = read_families(read_dataset(spark, data_dir, "table_families"))
    tables = {
        name: create_table(spark, new_folder_path(spark, "table"), families.values())
        for name, families in families_by_table.items()
    }
    feeds = read_feeds(read_dataset(spark, data_dir, "feeds"))
    results = import_feeds(read_dataset(spark, data_dir, "drop_files"), feeds, tables)
    write_json_atomic(
        spark, f"{new_folder_path(spark, 'report')}/feeds.json", [*map(asdict, results)]
    )
    scans = (table.scan().select(lit(name), "*") for name, table in tables.items())
    empty_df = empty_frame(
        spark, f"target_table string, {build_ddl_schema(CELL_COLUMNS)}"
    )
    return reduce(DataFrame.union, scans, empty_df)


def merge_feeds_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three differently formatted feeds into one table and pivot to one wide row per key."""
    feeds = [
        Feed(name, "library", FEEDS[name]) for name in ("catalog", "tagged", "pairs")
    ]
    table = create_table(spark, new_folder_path(spark, "table"), ["m", "c", "cf"])
    import_feeds(read_dataset(spark, data_dir, "drop_files"), feeds, {"library": table})
    feed_flags = (F.max(col("source") == feed.name).cast("int") for feed in feeds)
    return to_wide(
        table.writes(),
        ["m:title", "m:year", "m:authors", "m:lang", "c:summary", "cf:cq"],
        last_ts=F.max("ts"),
        feed_count=sum(feed_flags),
    )


def _reload_feed(spark: SparkSession, data_dir: str, feed: str) -> CellTable:
    """Drop and recreate the session table named after a feed, then import the feed into it."""
    path = get_session_folder(spark, feed)
    drop_table(spark, path)
    table = create_table(spark, path, FEEDS[feed].spec.families)
    import_feed(spark, data_dir, feed, table)
    return table


def _import_dumps(spark: SparkSession, data_dir: str, mapper: Mapper) -> CellTable:
    table = create_empty_table(spark, DUMP_OPTIONS)
    with input_folder(read_dump_files(spark, data_dir)) as folder:
        run_import(
            spark, folder, with_filename_metadata(DUMP_OPTIONS), table, mapper=mapper
        )
    return table


def _import_extracts(spark: SparkSession, data_dir: str, kind: str) -> CellTable:
    files = (
        repartition_small_scan(read_dataset(spark, data_dir, "byte_files"), "blob_id")
        .filter(col("kind") == kind)
        .withColumnsRenamed({"blob_id": "source_id", "payload": "content"})
    )
    extension = when(col("file_name").endswith(".gz"), "gz").otherwise("dat")
    table = create_empty_table(spark, EXTRACTS[kind])
    with input_folder(files, extension) as folder:
        run_import(spark, folder, with_filename_metadata(EXTRACTS[kind]), table)
    return table
