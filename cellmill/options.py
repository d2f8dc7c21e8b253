"""Import options, validated on construction before any data is read."""

from __future__ import annotations

from dataclasses import dataclass

from cellmill.errors import OptionsError
from cellmill.functions.text import get_overlap_offsets
from cellmill.model import ColumnSpec

READERS = ("exact", "text", "lines")


@dataclass(frozen=True, kw_only=True)
class ReadOptions:
    """Options for splitting files into records.

    Attributes:
        record_sep: The literal record separator.
        reader: ``"exact"`` reads raw bytes, supports any separator and tracks each record's end
            offset. ``"lines"`` splits on LF, CRLF and CR, and tracks each line's number and start
            offset. ``"text"`` uses Spark's text source directly and is fastest; its positions
            preserve record order but aren't file offsets. The last two decompress files and strip
            a byte-order mark.
        binary: Treat keys and values as raw bytes rather than UTF-8 text.
        id_pattern: A regular expression whose first group extracts a numeric id from the file name.
            Timestamp ties between files are broken by that id, or by path if there is none.
        ts_pattern: Like ``id_pattern``, but extracts a timestamp for all of the file's cells.
        chunk_bytes: Files up to this size are read as one chunk. Doesn't affect the records.
    """

    record_sep: str = "\n"
    reader: str = "exact"
    binary: bool = False
    id_pattern: str | None = None
    ts_pattern: str | None = None
    chunk_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        if not self.record_sep:
            raise OptionsError("empty separator", "the record separator can't be empty")
        if self.reader not in READERS:
            raise OptionsError(
                "unknown reader", f"{self.reader!r} is none of {READERS}"
            )
        if self.reader == "text" and get_overlap_offsets(self.record_sep.encode()):
            raise OptionsError(
                "unsafe separator",
                f"{self.record_sep!r} can overlap itself, so only the exact reader can split on it",
            )
        if self.chunk_bytes < 1:
            raise OptionsError("bad chunk size", "chunk_bytes must be positive")


@dataclass(frozen=True)
class ImportOptions(ReadOptions):
    """Options for mapping records to cells, in addition to ``ReadOptions``.

    Attributes:
        columns: The column spec, such as ``"HBASE_ROW_KEY,m:title,c"``.
        field_sep: The literal field separator.
        strip_until: A marker that ends the label prefix of each non-key field. Only the text after
            it is kept, and a field without it yields an empty value.
        ts: The timestamp for every cell. Defaults to the record's own timestamp if it has one,
            otherwise the import time in epoch milliseconds.
        strict: Fail on the first bad record instead of skipping, counting and logging it.
    """

    columns: str
    field_sep: str = "\t"
    strip_until: str | None = None
    ts: int | None = None
    strict: bool = False

    def __post_init__(self) -> None:
        ColumnSpec.parse(self.columns)
        if not self.field_sep or self.strip_until == "":
            raise OptionsError(
                "empty separator", "a field separator or marker can't be empty"
            )
        super().__post_init__()

    @property
    def spec(self) -> ColumnSpec:
        """The column spec parsed from ``columns``."""
        return ColumnSpec.parse(self.columns)
