"""The two word tokenizers used by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, split

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, preserving case and punctuation."""
    return array_remove(split(text, WHITESPACE_PATTERN), "")


def tokenize_normalized(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()
