"""The wiki dump format, with support for positional and label-based imports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    count,
    count_distinct,
    get,
    lit,
    lpad,
    posexplode,
    regexp_extract,
    struct,
    substring_index,
    transform,
    when,
)

from cellmill.functions.arrays import literal_array
from cellmill.functions.text import after_marker
from cellmill.model import ROW_KEY_ENTRY
from cellmill.operators.records import split_fields
from cellmill.operators.validation import classify_records, filter_valid_records
from cellmill.options import ImportOptions

# Maps a revision's line labels, in order, to their target columns in a positional import.
LINE_COLUMNS = {
    "REVISION": ROW_KEY_ENTRY,
    "CATEGORY": "m:cat",
    "IMAGE": "m:im",
    "MAIN": "m:main",
    "TALK": "m:talk",
    "USER": "m:us",
    "USER_TALK": "m:us_talk",
    "OTHER": "m:oth",
    "EXTERNAL": "m:exter",
    "TEMPLATE": "m:templ",
    "COMMENT": "m:comm",
    "MINOR": "m:minor",
    "TEXTDATA": "m:textdata",
}
LABELS = list(LINE_COLUMNS)

DUMP_OPTIONS = ImportOptions(
    ",".join(LINE_COLUMNS.values()), record_sep="\n\n", field_sep="\n", strip_until=" "
)

NO_REVISION_LINE = "No revision line"

_REVISION_IDS_PATTERN = r"\AREVISION ([0-9]{1,18}) ([0-9]{1,18}) "


def label_mapper(records: DataFrame, options: ImportOptions) -> DataFrame:
    """Map lines to cells using their labels as qualifiers, tolerating missing or reordered lines.

    The row key combines the page and revision IDs, zero-padded so that a page's revisions sort
    contiguously and in order.
    """
    first_line = get("lines", 0)
    padded_ids = (
        lpad(regexp_extract(first_line, _REVISION_IDS_PATTERN, n), 18, "0")
        for n in (1, 2)
    )
    is_valid = first_line.rlike(_REVISION_IDS_PATTERN)

    def build_cell(line: Column) -> Column:
        return struct(
            lit(options.spec.families[0]).alias("family"),
            extract_label(line).alias("qualifier"),
            after_marker(line, " ").alias("value"),
        )

    return (
        split_fields(records, options.field_sep)
        .withColumn("lines", array_remove("fields", ""))
        .withColumn("reason", when(is_valid, None).otherwise(NO_REVISION_LINE))
        .withColumn("row_key", when(is_valid, concat_ws(":", *padded_ids)))
        .withColumn("cells", transform("lines", build_cell))
        .drop("lines")
    )


def extract_label(line: Column) -> Column:
    """Return the text before the first space, or the whole line if it has no space."""
    return substring_index(line, " ", 1)


def count_misplaced_labels(records: DataFrame) -> DataFrame:
    """Count the misplaced labels that a positional import would accept, by position and label."""
    split_records = split_fields(records, DUMP_OPTIONS.field_sep)
    valid_records = filter_valid_records(
        classify_records(split_records, DUMP_OPTIONS.spec)
    )
    return (
        valid_records.select("source_id", posexplode("fields").alias("pos", "line"))
        .withColumn("found_label", extract_label(col("line")))
        .withColumn("expected_label", get(literal_array(LABELS), "pos"))
        .filter(col("found_label") != col("expected_label"))
        .groupBy("pos", "found_label", "expected_label")
        .agg(
            count("*").alias("line_count"),
            count_distinct("source_id").alias("dump_count"),
            F.min("source_id").alias("first_dump_id"),
        )
    )
