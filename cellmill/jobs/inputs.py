"""Shared job inputs: import options for the known sources, and reader and table helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cellmill.model import Family
from cellmill.operators.mapping import positional_mapper
from cellmill.operators.records import split_records
from cellmill.operators.regions import Regions
from cellmill.options import ImportOptions
from cellmill.plans.feeds import get_feed_files
from cellmill.plans.importing import ImportReport, run_import
from cellmill.runtime.session import repartition_small_scan
from cellmill.runtime.workspace import new_folder_path, scratch_folder
from cellmill.sources.datasets import dataset_path, read_dataset
from cellmill.sources.landing import LANDED_ID_PATTERN, LANDED_TS_PATTERN, land_files
from cellmill.tables.bulk import BulkOutput
from cellmill.tables.loads import compute_load_stats
from cellmill.tables.table import CellTable, adopt_table, create_table
from cellmill.wiki.dumps import DUMP_OPTIONS

FEEDS = {
    "catalog": ImportOptions("HBASE_ROW_KEY,m:title,m:year,m:authors,c:summary"),
    "pairs": ImportOptions("HBASE_ROW_KEY,cf:cq", record_sep="#", field_sep="."),
    "notes": ImportOptions(
        "HBASE_ROW_KEY,cf:cqA,cf:cqB", record_sep="###", field_sep="..."
    ),
    "holdings": ImportOptions(
        "h:site, h:shelf,HBASE_ROW_KEY,c ,m:id:local,h:shelf",
        record_sep="###",
        field_sep="$$$",
    ),
    "tagged": ImportOptions(
        "HBASE_ROW_KEY,m:title,m:lang,m:year",
        record_sep="\n%%\n",
        field_sep="|",
        strip_until="::",
    ),
    "loans": ImportOptions("HBASE_ROW_KEY,l:site,l:event", field_sep=",", strict=True),
    "returns": ImportOptions(
        "HBASE_ROW_KEY,l:site,l:event", field_sep=",", strict=True
    ),
}
QUEUE_OPTIONS = ImportOptions(
    "h:site,h:status,HBASE_ROW_KEY,h:copies,c", field_sep="$$$"
)
UPLOAD_OPTIONS = replace(FEEDS["notes"], ts=1_709_251_200_000)


def read_feed_files(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's files as ``source_id``, ``ts`` and ``content`` columns."""
    return get_feed_files(read_dataset(spark, data_dir, "drop_files"), feed)


def read_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wiki dump files as ``source_id``, ``ts`` and ``content`` columns."""
    files = repartition_small_scan(
        read_dataset(spark, data_dir, "revision_dumps"), "dump_id"
    )
    return files.select(col("dump_id").alias("source_id"), "ts", "content")


def read_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wiki dump records, with the record number within each dump as ``position``."""
    records = split_records(read_dump_files(spark, data_dir), DUMP_OPTIONS.record_sep)
    return records.withColumnRenamed("record_no", "position")


def read_feed_mutations(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Map a feed to mutations without loading them. ``position`` is the per-file record number."""
    records = split_records(
        read_feed_files(spark, data_dir, feed), FEEDS[feed].record_sep
    )
    return positional_mapper(
        records.withColumnRenamed("record_no", "position"), FEEDS[feed]
    )


def read_queue_messages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated, non-null queue messages as ``record_id``, ``record`` and ``columns``."""
    messages = read_dataset(spark, data_dir, "queue_records").filter(
        col("record").isNotNull()
    )
    return messages.select("record_id", "record", *columns).distinct()


def read_library_regions(spark: SparkSession, data_dir: str) -> Regions:
    """Read the regions of the library table."""
    return Regions.from_frame(read_dataset(spark, data_dir, "table_regions"))


def create_empty_table(spark: SparkSession, options: ImportOptions) -> CellTable:
    """Create an empty table with the column families required by the import options."""
    return create_table(
        spark, new_folder_path(spark, "table"), options.spec.families, options.binary
    )


def create_dataset_backed_table(
    spark: SparkSession,
    data_dir: str,
    families: Iterable[Family | str] = (),
    dataset: str = "stored_cells",
) -> CellTable:
    """Create a table seeded with a dataset's writes, without copying or modifying the dataset."""
    return adopt_table(
        spark,
        new_folder_path(spark, "table"),
        dataset_path(data_dir, dataset),
        families,
    )


def create_materialized_table(
    spark: SparkSession,
    data_dir: str,
    families: Iterable[str] = (),
    key_order: bool = False,
) -> CellTable:
    """Create a table and copy all of the library table's writes into its own data files."""
    writes = read_dataset(spark, data_dir, "stored_cells")
    all_families = [*families, *sorted(compute_load_stats(writes).families)]
    table = create_table(spark, new_folder_path(spark, "table"), all_families)
    table.append(writes, key_order=key_order)
    return table


def with_filename_metadata(options: ImportOptions) -> ImportOptions:
    """Return options that parse each landed file's ID and timestamp from its filename."""
    return replace(options, id_pattern=LANDED_ID_PATTERN, ts_pattern=LANDED_TS_PATTERN)


@contextmanager
def input_folder(files: DataFrame, extension: Column | str = "dat") -> Iterator[str]:
    """Write the files to a temporary folder and yield its path. The folder is removed on exit."""
    with scratch_folder(files.sparkSession, "input") as folder:
        land_files(files, folder, extension)
        yield folder


def import_feed(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    table: CellTable | None = None,
    **kwargs,
) -> ImportReport:
    """Land a feed's files in a folder and import them, forwarding ``kwargs`` to ``run_import``."""
    with input_folder(read_feed_files(spark, data_dir, feed)) as folder:
        return run_import(
            spark, folder, with_filename_metadata(FEEDS[feed]), table, **kwargs
        )


def bulk_import(spark: SparkSession, data_dir: str, feed: str) -> BulkOutput:
    """Write a feed to a new folder as bulk output partitioned by the library table's regions."""
    path = new_folder_path(spark, "bulk")
    import_feed(
        spark,
        data_dir,
        feed,
        bulk_path=path,
        regions=read_library_regions(spark, data_dir),
    )
    return BulkOutput(spark, path)
