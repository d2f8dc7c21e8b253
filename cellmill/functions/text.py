"""Column expressions that split strings and binary data on literal separators.

Matches are leftmost and non-overlapping. No quoting, escaping or trimming is applied.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    decode,
    encode,
    instr,
    length,
    lit,
    octet_length,
    regexp_replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import BinaryType

_SINGLE_BYTE_CHARSET = "ISO-8859-1"
_REGEX_METACHARACTERS = r"[\\.\[\]{}()*+?^$|]"


def is_binary(df: DataFrame, column: str) -> bool:
    """Return whether a column's data type is ``BinaryType``."""
    return isinstance(df.schema[column].dataType, BinaryType)


def get_overlap_offsets(separator: bytes) -> list[int]:
    """Return the offsets at which a separator can overlap itself, e.g. 1 and 2 for ``###``."""
    return [
        shift
        for shift in range(1, len(separator))
        if separator.startswith(separator[shift:])
    ]


def compile_unambiguous_separator(separator: bytes) -> re.Pattern[bytes]:
    """Compile a regex that matches separator occurrences not overlapped by an earlier one.

    Each match is a valid split point regardless of the preceding data.
    """
    lookbehinds = (
        b"(?<!%b)" % re.escape(separator[:i]) for i in get_overlap_offsets(separator)
    )
    return re.compile(b"".join(lookbehinds) + re.escape(separator))


def split_on(text: Column, separator: Column | str, limit: int = -1) -> Column:
    """Split ``text``, keeping empty parts. With a ``limit``, the last part holds the remainder."""
    return split(
        text, regexp_replace(lit(separator), _REGEX_METACHARACTERS, r"\\$0"), limit
    )


def split_bytes_on(data: Column, separator: Column | str, limit: int = -1) -> Column:
    """Apply ``split_on`` to binary data, which need not be valid in any encoding."""
    parts = split_on(bytes_as_text(data), bytes_as_text(lit(separator)), limit)
    return transform(parts, text_as_bytes)


def after_marker(text: Column, marker: Column | str) -> Column:
    """Return the substring after the first ``marker``, or an empty string if it is not found."""
    position = instr(text, lit(marker))
    return when(position == 0, "").otherwise(
        substr(text, position + length(lit(marker)))
    )


def bytes_after_marker(data: Column, marker: str) -> Column:
    """Apply ``after_marker`` to binary data."""
    return text_as_bytes(after_marker(bytes_as_text(data), bytes_as_text(lit(marker))))


def split_on_spaces(text: Column) -> Column:
    """Split ``text`` on spaces into non-empty tokens, preserving order and duplicates."""
    return array_remove(split_on(text, " "), "")


def parse_bigint(text: Column) -> Column:
    """Cast ``text`` to bigint if it consists of 1 to 18 ASCII digits, otherwise return null."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def byte_size(value: Column | str) -> Column:
    """Return the byte length of a binary value or UTF-8 string as a bigint."""
    return octet_length(value).cast("bigint")


def bytes_as_text(data: Column) -> Column:
    """Decode each byte as one character so that string functions work on arbitrary bytes."""
    return decode(data.cast("binary"), _SINGLE_BYTE_CHARSET)


def text_as_bytes(text: Column) -> Column:
    """Encode each character as one byte, reversing ``bytes_as_text``."""
    return encode(text, _SINGLE_BYTE_CHARSET)


def concat_binary(parts: Column) -> Column:
    """Concatenate an array of binary values. Casting to string and back is lossless."""
    return array_join(parts.cast("array<string>"), "").cast("binary")
