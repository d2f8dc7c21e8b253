"""Telling good records from bad ones, and what to do with the bad."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    raise_error,
    size,
    struct,
    to_json,
    when,
)

from cellmill.errors import BadRecordError
from cellmill.functions.text import is_binary
from cellmill.model import MAX_KEY_BYTES, RECORD_ORIGIN_COLUMNS, ColumnSpec

# The reasons for which a record is bad, in the order in which they are tested.
NO_DELIMITER = "No delimiter"
EXCESSIVE_COLUMNS = "Excessive columns"
NO_ROW_KEY = "No row key"
KEY_TOO_LONG = "Row key too long"

_REASON_COUNTERS = {
    "no_delimiter": NO_DELIMITER,
    "excessive_columns": EXCESSIVE_COLUMNS,
    "no_row_key": NO_ROW_KEY,
    "key_too_long": KEY_TOO_LONG,
}
_STRICT_ERROR_PREFIX = "Bad record in strict import: "
_STRICT_ERROR_PATTERN = re.compile(
    rf"\[USER_RAISED_EXCEPTION\] {_STRICT_ERROR_PREFIX}(.*?)(?: SQLSTATE|\n|$)"
)


def bad_record_reason(
    fields: Column, width: Column | int, key_position: Column | int
) -> Column:
    """Why a record with these fields is bad, or null. Short records and empty keys are good."""
    count = size(fields)
    return (
        when(count == 1, NO_DELIMITER)
        .when(count > width, EXCESSIVE_COLUMNS)
        .when(count <= key_position, NO_ROW_KEY)
        .when(octet_length(get(fields, key_position)) > MAX_KEY_BYTES, KEY_TOO_LONG)
    )


def classify_records(records: DataFrame, spec: ColumnSpec) -> DataFrame:
    """Add the ``reason`` for which each record's ``fields`` don't fit the spec, or null."""
    reason = bad_record_reason(col("fields"), spec.width, spec.key_position)
    return records.withColumn("reason", reason)


def filter_valid_records(classified: DataFrame, strict: bool = False) -> DataFrame:
    """The good records. If ``strict``, the first bad one fails whatever action runs the frame."""
    good = col("reason").isNull()
    if not strict:
        return classified.filter(good)
    origin = [name for name in RECORD_ORIGIN_COLUMNS if name in classified.columns]
    place = concat(lit(" at "), to_json(struct(*origin))) if origin else lit("")
    failure = raise_error(concat(lit(_STRICT_ERROR_PREFIX), "reason", place))
    # The error has to sit in the filter: as a column that nothing reads it would be pruned.
    return classified.filter(when(good, True).otherwise(failure))


@contextmanager
def raising_bad_records() -> Iterator[None]:
    """Turn the task failure that a strict ``keep_valid`` causes into a ``BadRecordError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        found = _STRICT_ERROR_PATTERN.search(str(error))
        if found is None:
            raise
        raise BadRecordError(found[1]) from error


def rejects(classified: DataFrame) -> DataFrame:
    """The bad records, fit to be written out."""
    bad = classified.filter(col("reason").isNotNull())
    return bad.withColumn("record", storable_record(classified))


def storable_record(records: DataFrame) -> Column:
    """A record's bytes, or its text made valid UTF-8, as a Parquet string has to be."""
    return col("record") if is_binary(records, "record") else make_valid_utf8("record")


def import_stats(classified: DataFrame, *by: str) -> DataFrame:
    """Count records, bad records by reason, and the cells that the good ones would give."""
    reason = col("reason")
    cells = when(reason.isNull(), size("fields") - 1)
    return classified.groupBy(*by).agg(
        F.count("*").alias("record_count"),
        F.count(reason).alias("bad_count"),
        *(
            count_if(reason == text).alias(name)
            for name, text in _REASON_COUNTERS.items()
        ),
        coalesce(F.sum(cells), lit(0)).alias("cell_count"),
    )
