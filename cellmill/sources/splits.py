"""Read records with exact byte offsets from files that Spark's text source splits across tasks.

The text source supports any storage the session can access, but it exposes no offsets and silently
strips a byte-order mark (BOM). A first pass therefore computes the size of each split. This gives
the split offsets, and comparing the total with the file size shows whether a BOM was stripped.
Only these statistics are shuffled.

The text source is unreliable with self-overlapping separators: a task that starts inside ``#####``
can't tell which three characters are the separator. Such files are tokenised on a single byte and
then reassembled. A match that no earlier match overlaps is a separator regardless of what precedes
it, so each task parses records from its first such *unambiguous* separator onwards. The fragments
at split boundaries are captured in the first pass and concatenated into records.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    isnotnull,
    least,
    lit,
    raise_error,
    regexp_count,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from cellmill.functions.text import (
    byte_size,
    compile_unambiguous_separator,
    concat_binary,
)
from cellmill.operators.joins import lookup_join
from cellmill.operators.records import split_lines
from cellmill.runtime.session import core_count
from cellmill.runtime.workspace import checkpoint
from cellmill.sources.frames import records_from_contents

# File extensions that Spark recognises as compressed. Only bzip2 is splittable.
_UNSPLITTABLE_PATTERN = r"(?i)\.(gz|gzip|deflate|lz4|snappy|zst|zstd)\z"
COMPRESSED_PATTERN = rf"{_UNSPLITTABLE_PATTERN}|\.bz2\z"

_BOM = codecs.BOM_UTF8
_PIECES_SCHEMA = "file bigint, split bigint, content binary, size bigint, lines bigint"
_PARTS_SCHEMA = (
    "file bigint, split bigint, is_head boolean, bytes_before bigint, content binary"
)


def file_key() -> Column:
    """Hash a scanned row's file path into a compact key."""
    return xxhash64("_metadata.file_path").alias("file")


class SplitFiles:
    """Split-based reader for the files under ``paths`` whose metadata matches ``file_filter``.

    ``listing`` holds each file's ``file_key``, ``file_size``, and the columns its records inherit.
    """

    def __init__(self, paths: Sequence[str], file_filter: Column, listing: DataFrame):
        self._spark = listing.sparkSession
        self._paths = list(paths)
        self._chosen = file_filter
        self._listing = listing
        self._inherited = listing.drop("file", "file_size").columns
        _pin_split_size(self._spark)

    def records(self, record_sep: str, binary: bool) -> DataFrame:
        """Return each ``record`` with its end offset as ``position``. Any BOM is preserved."""
        separator = record_sep.encode()
        end_offset = col("bytes_before") + byte_size("content") + len(separator)

        def select_records(df: DataFrame, record: Column) -> DataFrame:
            typed_record = record.cast("binary" if binary else "string").alias("record")
            position = least(end_offset, "file_size").alias("position")
            return df.select(*self._inherited, typed_record, position)

        # The text source can also miss matches if the separator's first byte recurs within it.
        # And file size alone can't distinguish a BOM from a trailing separator of the same length.
        if separator[0] not in separator[1:] and len(separator) != len(_BOM):
            tokens = self._scan(separator).withColumn("lines", lit(1).cast("bigint"))
            layout = self._layout(_sum_by_split(tokens), len(separator))
            return select_records(
                _to_file_offsets(_with_split_offsets(tokens), layout),
                _content_with_bom(),
            )
        complete_records, boundary_chunks = self._rejoined(separator)
        # The byte appended after a file's last token may have completed a spurious separator.
        partial_separator = when(
            end_offset > col("file_size"), separator[:-1]
        ).otherwise(b"")
        interior = select_records(
            complete_records, concat("content", partial_separator)
        )
        return interior.unionByName(
            records_from_contents(boundary_chunks, record_sep, binary)
        )

    def lines(self) -> DataFrame:
        """Read plain and compressed files as lines, in the output format of ``split_lines``."""
        inner_cr_count = regexp_count(col("content").cast("string"), lit(r"\r(?!\z)"))
        line_counts = {"lines": inner_cr_count.cast("bigint") + 1}
        # An unsplittable file has a single split at offset zero, so it can skip the sizing pass.
        splittable = self._scan(
            b"\n", ~col("_metadata.file_name").rlike(_UNSPLITTABLE_PATTERN)
        )
        unsplittable = self._listing.filter(col("source").rlike(_UNSPLITTABLE_PATTERN))
        totals = _sum_by_split(splittable.withColumns(line_counts)).unionByName(
            unsplittable.selectExpr("file", "0L AS split"), allowMissingColumns=True
        )
        layout = self._layout(totals, 1, self._marked_archives())
        with_offsets = _to_file_offsets(
            _with_split_offsets(self._scan(b"\n").withColumns(line_counts)), layout
        )
        return split_lines(
            with_offsets.select(
                *self._inherited,
                concat(_content_with_bom(), lit(b"\n")).alias("content"),
                _bytes_before_bom().alias("bytes_before"),
                "records_before",
            )
        )

    def _scan(
        self, separator: bytes, extra_filter: Column | None = None, **options: str
    ) -> DataFrame:
        raw_byte_options = {
            "encoding": "ISO-8859-1",
            "lineSep": separator.decode("ISO-8859-1"),
        }
        reader = self._spark.read.options(**raw_byte_options, **options)
        text_df = reader.text(self._paths, recursiveFileLookup=True)
        return text_df.filter(
            self._chosen if extra_filter is None else self._chosen & extra_filter
        ).select(
            file_key(),
            col("_metadata.file_block_start").alias("split"),
            col("value").cast("binary").alias("content"),
            (byte_size("value") + len(separator)).alias("size"),
        )

    def _marked_archives(self) -> DataFrame:
        """Find compressed files with a BOM: splitting them on the BOM yields an empty token."""
        length_limit = {
            "mapreduce.input.linerecordreader.line.maxlength": str(len(_BOM) + 1)
        }
        tokens = self._scan(
            _BOM, col("_metadata.file_name").rlike(COMPRESSED_PATTERN), **length_limit
        )
        return tokens.filter(byte_size("content") == 0).select("file").distinct()

    def _layout(
        self,
        totals: DataFrame,
        separator_size: int,
        compressed_with_bom: DataFrame | None = None,
    ) -> DataFrame:
        """Compute each split's byte and record offsets, and whether its file has a BOM."""
        file_window = Window.partitionBy("file")
        preceding_splits = file_window.orderBy("split").rowsBetween(
            Window.unboundedPreceding, -1
        )
        splits = totals.join(self._listing, "file")
        # The sizes include a separator after the last token, whether or not the file has one.
        missing_bytes = col("file_size") - F.sum("size").over(file_window)
        has_bom = missing_bytes.isin(len(_BOM), len(_BOM) - separator_size)
        if compressed_with_bom is not None:
            splits = splits.join(
                compressed_with_bom.withColumn("found", lit(True)), "file", "left"
            )
            is_compressed = col("source").rlike(COMPRESSED_PATTERN)
            has_bom = when(is_compressed, isnotnull("found")).otherwise(has_bom)
        return checkpoint(
            splits.select(
                xxhash64("file", "split").alias("place"),
                *self._inherited,
                "file_size",
                when(has_bom, len(_BOM)).otherwise(0).alias("mark_size"),
                coalesce(F.sum("size").over(preceding_splits), lit(0)).alias(
                    "split_bytes"
                ),
                coalesce(F.sum("lines").over(preceding_splits), lit(0)).alias(
                    "split_records"
                ),
            )
        )

    def _rejoined(self, separator: bytes) -> tuple[DataFrame, DataFrame]:
        """Return the complete records within splits and the chunks spanning split boundaries."""
        tokens = self._scan(separator[:1]).drop("size")

        def extract_parts(*kinds: str) -> DataFrame:
            parts = tokens.mapInArrow(
                lambda batches: _extract_split_parts(batches, separator, kinds),
                _PARTS_SCHEMA,
            )
            return parts.withColumn("records_before", lit(0))

        fragments = checkpoint(extract_parts("head", "tail"))
        totals = fragments.groupBy("file", "split").agg(
            F.max(col("bytes_before") + byte_size("content")).alias("size"),
            lit(0).alias("lines"),
        )
        layout = self._layout(totals, 1)
        remaining_bytes = least(col("file_size") - _bytes_before_bom(), lit(2**31 - 1))
        restored_columns = {
            "content": substring(_content_with_bom(), 1, remaining_bytes.cast("int")),
            "bytes_before": _bytes_before_bom(),
        }
        file_window = Window.partitionBy("file").orderBy("split", desc("is_head"))
        sorted_fragments = sort_array(collect_list(struct("bytes_before", "content")))
        boundary_chunks = (
            _to_file_offsets(fragments, layout)
            .withColumns(restored_columns)
            .withColumn(
                "seam",
                count_if("is_head").over(file_window) - col("is_head").cast("int"),
            )
            .groupBy("file", "seam", *self._inherited)
            .agg(
                F.min("bytes_before").alias("bytes_before"),
                concat_binary(sorted_fragments["content"]).alias("content"),
            )
        )
        return _to_file_offsets(extract_parts("whole"), layout), boundary_chunks.drop(
            "file", "seam"
        )


def _pin_split_size(spark: SparkSession) -> None:
    """Keep split boundaries stable across passes, even if executors are added or removed."""
    conf_key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, core_count(spark))


def _sum_by_split(tokens: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("size", "lines"))
    return tokens.groupBy("file", "split").agg(*sums)


def _to_file_offsets(df: DataFrame, layout: DataFrame) -> DataFrame:
    """Convert split-relative byte and record offsets to file-relative offsets."""
    keyed = df.withColumn("place", xxhash64("file", "split"))
    unknown_split_error = raise_error(
        "a file or the size of splits changed while it was being read"
    )
    split_offset = coalesce(col("split_bytes") + col("mark_size"), unknown_split_error)
    return lookup_join(keyed, layout, "place", "bytes_before", "left").withColumns(
        {
            "bytes_before": col("bytes_before") + split_offset,
            "records_before": col("records_before") + col("split_records"),
        }
    )


def _follows_bom() -> Column:
    return (col("mark_size") > 0) & (col("bytes_before") == col("mark_size"))


def _content_with_bom() -> Column:
    return when(_follows_bom(), concat(lit(_BOM), "content")).otherwise(col("content"))


def _bytes_before_bom() -> Column:
    return when(_follows_bom(), 0).otherwise(col("bytes_before"))


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator]]:
    """Slice a partition's batches and group consecutive slices by ``file`` and ``split``."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            files = batch["file"].to_numpy()
            splits = batch["split"].to_numpy()
            boundaries = (
                np.flatnonzero((files[1:] != files[:-1]) | (splits[1:] != splits[:-1]))
                + 1
            )
            for start, end in zip([0, *boundaries], [*boundaries, len(batch)]):
                yield batch[start:end]

    return groupby(
        iter_slices(),
        lambda batch: (batch["file"][0].as_py(), batch["split"][0].as_py()),
    )


def _with_split_offsets(tokens: DataFrame) -> DataFrame:
    """Add each token's byte and line offsets within its split, avoiding a window's shuffle."""
    offset_columns = {"bytes_before": "size", "records_before": "lines"}

    def add_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, slices in _group_by_split(batches):
            running_totals = dict.fromkeys(offset_columns, 0)
            for batch in slices:
                for offset_col, value_col in offset_columns.items():
                    values = batch[value_col].to_numpy()
                    offsets = running_totals[offset_col] + np.cumsum(values) - values
                    batch = batch.append_column(offset_col, pa.array(offsets))
                    running_totals[offset_col] += values.sum()
                yield batch

    return tokens.mapInArrow(
        add_offsets, f"{_PIECES_SCHEMA}, bytes_before bigint, records_before bigint"
    )


def _extract_split_parts(
    batches: Iterator[pa.RecordBatch], separator: bytes, kinds: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Emit a row per head, tail or whole record in a partition's splits, filtered by ``kinds``."""

    def concat_tokens(batch: pa.RecordBatch) -> bytes:
        tokens = pa.ListArray.from_arrays(
            [0, len(batch)], batch["content"].cast(pa.binary())
        )
        return pc.binary_join(tokens, separator[:1])[0].as_py() + separator[:1]

    names = ["file", "split", "is_head", "bytes_before", "content"]
    for split_key, slices in _group_by_split(batches):
        offset = 0
        for kind, content in divide_split(map(concat_tokens, slices), separator):
            if kind in kinds:
                parts = pa.array([content], pa.binary())
                if kind == "whole":
                    parts = pc.split_pattern(parts, separator).flatten()[:-1]
                sizes = pc.binary_length(parts).to_numpy() + np.int64(len(separator))
                constants = [
                    pa.repeat(value, len(parts))
                    for value in (*split_key, kind == "head")
                ]
                yield pa.record_batch(
                    [*constants, offset + np.cumsum(sizes) - sizes, parts], names
                )
            offset += len(content)


def divide_split(
    blocks: Iterator[bytes], separator: bytes
) -> Iterator[tuple[str, bytes]]:
    """Divide a file split into a ``head``, runs of ``whole`` records, and a ``tail``.

    The head ends with the first unambiguous separator. If there is none, the entire split is the
    tail.
    """
    separator_pattern = compile_unambiguous_separator(separator)
    overlap = len(separator) - 1
    buffer, is_aligned = bytearray(), False
    for block in blocks:
        search_start = max(overlap, len(buffer) - overlap)
        buffer += block
        if not is_aligned and (match := separator_pattern.search(buffer, search_start)):
            yield "head", bytes(buffer[: match.end()])
            buffer, is_aligned = buffer[match.end() :], True
        if is_aligned and len(remainder := buffer.split(separator)[-1]) < len(buffer):
            yield "whole", bytes(buffer[: len(buffer) - len(remainder)])
            buffer = remainder
    yield "tail", bytes(buffer)
