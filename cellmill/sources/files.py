"""Read records from files and directories.

Reads use Spark's built-in file sources, with the session's file systems and credentials. Files
too small to benefit from splitting are read whole in a single pass; see ``splits`` for the rest.
Both code paths produce the same records and positions.
"""

from __future__ import annotations

import gzip
import math
import re
import zlib
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
)

from cellmill.operators.records import split_lines
from cellmill.options import ReadOptions
from cellmill.runtime.session import (
    core_count,
    estimate_size_bytes,
    session_setting,
    estimate_task_count,
)
from cellmill.sources.frames import records_from_contents
from cellmill.sources.splits import COMPRESSED_PATTERN, SplitFiles, file_key

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Number of low bits in monotonically_increasing_id() that hold the row number within a partition.
_ROW_BITS = 33
# Files below this size share the smallest size bucket. Each larger bucket spans a factor of four.
_SMALL_FILE_BYTES = 4096


def read_records(
    spark: SparkSession, path: str | Sequence[str], options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Read records from a file, a glob, a directory (recursively), or a list of files.

    ``position`` is the record's position in its file. ``source`` is the file path, or just the file
    name if ``options.id_pattern`` is set. As usual in Spark, files whose names start with ``_`` or
    ``.`` are skipped.
    """
    paths = [path] if isinstance(path, str) else [*map(without_wildcards, path)]
    if options.reader == "text":
        with limit_listing_parallelism(spark):
            text_df = spark.read.text(
                paths, lineSep=options.record_sep, recursiveFileLookup=True
            )
        return _coalesce_by_size(_text_records(text_df, options), text_df)
    files = _scan_files(spark, paths)
    split_filter = _is_read_in_splits(options)
    file_columns = _file_columns(options)
    whole_files = _read_whole_files(files, options)
    listing = files.filter(split_filter).select(
        *file_columns, file_key(), "_metadata.file_size"
    )
    if options.reader == "lines":
        lines = split_lines(whole_files.mapInArrow(_gunzip, whole_files.schema))
        if not listing.isEmpty():
            lines = lines.unionByName(SplitFiles(paths, split_filter, listing).lines())
        return lines.withColumn("record", _typed("record", options))
    records = records_from_contents(whole_files, options.record_sep, options.binary)
    if listing.isEmpty():
        return records
    split_files = SplitFiles(paths, split_filter, listing)
    return records.unionByName(split_files.records(options.record_sep, options.binary))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed files as one record per line, accepting any line ending."""
    return read_records(spark, path, ReadOptions(reader="lines"))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits file listing to one task per core, not one per file."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return session_setting(spark, conf_key, core_count(spark))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` of every non-empty file that ``read_records`` would read."""
    files = _scan_files(spark, [path])
    return _coalesce_by_size(files.select("path"), files)


def without_wildcards(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def _scan_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    with limit_listing_parallelism(spark):
        return spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)


def _read_whole_files(scan: DataFrame, options: ReadOptions) -> DataFrame:
    """Read the unsplit files, balancing bytes and file counts across partitions.

    Spark sorts files by size, so ``_coalesce_by_size`` would put all the largest in one partition.
    To avoid that skew, each size bucket gets its own partitions, in proportion to its share of the
    files or bytes. File content is not shuffled.
    """
    files = scan.filter(~_is_read_in_splits(options))
    columns = [*_file_columns(options), "content"]
    size = col("_metadata.file_size")
    size_bucket = ceil(log(4.0, greatest(size / _SMALL_FILE_BYTES, lit(1))))
    bucket_stats = []
    if estimate_size_bytes(scan) > options.chunk_bytes:
        sizes = _coalesce_by_size(
            files.select(size_bucket.alias("number"), size.alias("size")), scan
        )
        bucket_stats = sorted(
            sizes.groupBy("number").agg(count("*"), F.sum("size")).collect()
        )
    if len(bucket_stats) < 2:
        return _coalesce_by_size(files.select(*columns), scan)
    _, total_files, total_bytes = map(sum, zip(*bucket_stats))
    task_count = estimate_task_count(scan.sparkSession, total_bytes)
    bucket_dfs = (
        files.filter(size_bucket == bucket_id)
        .select(*columns)
        .coalesce(
            math.ceil(
                task_count * max(file_count / total_files, byte_count / total_bytes)
            )
        )
        for bucket_id, file_count, byte_count in reversed(bucket_stats)
    )
    return reduce(DataFrame.union, bucket_dfs)


def _coalesce_by_size(df: DataFrame, scan: DataFrame) -> DataFrame:
    """Coalesce ``df`` to a partition count based on the scan's size in bytes, without a shuffle.

    Spark assigns only a few dozen files to a task however small they are, and each task of a load
    writes its own Parquet files.
    """
    return df.coalesce(
        estimate_task_count(scan.sparkSession, estimate_size_bytes(scan))
    )


def _is_read_in_splits(options: ReadOptions) -> Column:
    name = col("_metadata.file_name")
    is_large = col("_metadata.file_size") > options.chunk_bytes
    if options.reader == "lines":
        return is_large | (name.rlike(COMPRESSED_PATTERN) & ~name.endswith(".gz"))
    # The text source would decompress a compressed file, but the exact reader needs the raw bytes.
    return is_large & ~name.rlike(COMPRESSED_PATTERN)


def _gunzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress gzip files and pass others through, in batches of about the input's byte size."""
    for batch in batches:
        files, buffered_bytes = [], 0
        for row_no, file in enumerate(batch.to_pylist(), 1):
            if file["source"].endswith(".gz"):
                try:
                    file = file | {"content": gzip.decompress(file["content"])}
                except (OSError, EOFError, zlib.error) as error:
                    raise OSError(f"{file['source']} is a damaged archive") from error
            files.append(file)
            buffered_bytes += len(file["content"])
            if buffered_bytes > batch.nbytes or row_no == len(batch):
                yield pa.RecordBatch.from_pylist(files, batch.schema)
                files, buffered_bytes = [], 0


def _file_columns(options: ReadOptions) -> list[Column]:
    patterns = {"source_id": options.id_pattern, "ts": options.ts_pattern}
    source = "_metadata.file_name" if options.id_pattern else "_metadata.file_path"
    return [col(source).alias("source")] + [
        regexp_extract("_metadata.file_name", pattern, 1).try_cast("bigint").alias(name)
        for name, pattern in patterns.items()
        if pattern
    ]


def _typed(column: str, options: ReadOptions) -> Column:
    return col(column).cast("binary" if options.binary else "string")


def _text_records(lines: DataFrame, options: ReadOptions) -> DataFrame:
    """Build records positioned by split and row number, as the text source exposes no offsets."""
    split_no = least(
        expr("_metadata.file_block_start div _metadata.file_block_length"),
        lit(2 ** (63 - _ROW_BITS) - 1),
    )
    row_no = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    return lines.select(
        *_file_columns(options),
        _typed("value", options).alias("record"),
        (shiftleft(split_no, _ROW_BITS) + row_no).alias("position"),
    )
