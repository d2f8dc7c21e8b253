"""Split text into records, and records into fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    btrim,
    col,
    expr,
    is_valid_utf8,
    least,
    length,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    substr,
    transform,
    when,
)

from cellmill.functions.arrays import cumulative_sums
from cellmill.functions.text import (
    bytes_as_text,
    is_binary,
    split_bytes_on,
    split_on,
    text_as_bytes,
)

PROGRESS_COLUMNS = ("bytes_before", "records_before")

_LINE_PATTERN = r"[^\r\n]*+(?:\r\n?|\n)|[^\r\n]+"
_BOM_BYTES = "\xef\xbb\xbf"


def split_records(
    chunks: DataFrame,
    record_sep: Column | str,
    offsets: bool = False,
    outer: bool = False,
) -> DataFrame:
    """Explode each row's ``content`` into one row per ``record``, numbered by ``record_no``.

    Consecutive separators produce an empty record; a trailing separator does not. Null or empty
    content produces no records. An input row may be a whole file or a chunk aligned to record
    boundaries. A chunk gives its position in the optional columns ``bytes_before`` and
    ``records_before``. All other columns are passed through, and no shuffle is required.

    Args:
        offsets: Add each record's byte offset as ``start_offset``, and the offset just past its
            separator as ``end_offset``.
        outer: Keep rows that have no records, with a null ``record``.
    """
    explode = posexplode_outer if outer else posexplode
    passthrough_cols, bytes_before, records_before = _chunk_context(chunks)
    segments = _split_content(chunks, record_sep, keep_sizes=offsets)
    split_df = chunks.withColumns(
        {"_pieces": segments, "_size": octet_length("content")}
    )
    record_count = expr(
        "size(_pieces) - int(octet_length(element_at(_pieces, -1)) = 0)"
    )
    items = col("_pieces")
    output_cols = [col("_item").alias("record")]
    if offsets:
        sep_size = octet_length(lit(record_sep))
        sizes = transform("_pieces", lambda segment: octet_length(segment) + sep_size)
        split_df = split_df.withColumn("_ends", cumulative_sums(sizes))
        record = col("_item._pieces")
        end = col("_item._ends")
        items = arrays_zip("_pieces", "_ends")
        output_cols = [
            record.alias("record"),
            (bytes_before + end - sep_size - octet_length(record)).alias(
                "start_offset"
            ),
            (bytes_before + least(end, "_size")).alias("end_offset"),
        ]
    exploded_df = split_df.select(
        "*", explode(F.slice(items, 1, record_count)).alias("_index", "_item")
    )
    record_no = records_before + col("_index") + 1
    return exploded_df.select(
        *passthrough_cols, record_no.alias("record_no"), *output_cols
    )


def split_lines(chunks: DataFrame) -> DataFrame:
    """Like ``split_records``, but for binary content with LF, CRLF or CR line endings.

    Each binary ``record`` has a 1-based ``line_no`` and its byte offset as ``position``. A
    byte-order mark is stripped from a file's first line, but still counts towards later offsets.
    """
    passthrough_cols, bytes_before, records_before = _chunk_context(chunks)
    lines = regexp_extract_all(bytes_as_text(col("content")), lit(_LINE_PATTERN), 0)
    offsets = cumulative_sums(
        array_prepend(transform("_lines", lambda line: length(line)), 0)
    )
    split_df = chunks.withColumn("_lines", lines).withColumn("_starts", offsets)
    items = F.slice(arrays_zip("_lines", "_starts"), 1, size("_lines"))
    line = col("_item._lines")
    line_no = records_before + col("_index") + 1
    has_bom = (line_no == 1) & line.startswith(_BOM_BYTES)
    line_without_bom = when(has_bom, substr(line, lit(len(_BOM_BYTES) + 1))).otherwise(
        line
    )
    return (
        split_df.select("*", posexplode(items).alias("_index", "_item"))
        .filter(line_without_bom != "")
        .select(
            *passthrough_cols,
            line_no.alias("line_no"),
            (bytes_before + col("_item._starts")).alias("position"),
            text_as_bytes(btrim(line_without_bom, lit("\r\n"))).alias("record"),
        )
    )


def _chunk_context(chunks: DataFrame) -> tuple[list[str], Column, Column]:
    """Return the pass-through column names and each chunk's byte and record offsets."""
    passthrough_cols = [
        name for name in chunks.columns if name not in ("content", *PROGRESS_COLUMNS)
    ]
    offsets = (
        col(name) if name in chunks.columns else expr("0L") for name in PROGRESS_COLUMNS
    )
    return passthrough_cols, *offsets


def _split_content(
    chunks: DataFrame, record_sep: Column | str, keep_sizes: bool
) -> Column:
    content = col("content")
    if is_binary(chunks, "content"):
        return split_bytes_on(content, record_sep)
    if not keep_sizes:
        return split_on(content, record_sep)
    # Splitting text replaces invalid UTF-8, which would shift all subsequent offsets.
    byte_split = split_bytes_on(content, record_sep).cast("array<string>")
    return when(is_valid_utf8(content), split_on(content, record_sep)).otherwise(
        byte_split
    )


def split_fields(
    records: DataFrame, field_sep: Column | str, limit: int = -1
) -> DataFrame:
    """Split ``record`` into a ``fields`` array, with at most ``limit`` elements if given."""
    split = split_bytes_on if is_binary(records, "record") else split_on
    # Spark pushes filters through a projection by inlining its expressions, which would re-split
    # each record for every predicate on its fields. A generator blocks that pushdown.
    fields = F.explode(array(split(col("record"), field_sep, limit)))
    return records.withColumn("fields", fields)
