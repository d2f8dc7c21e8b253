"""The data model: column specs, column families, and the schema of cell DataFrames.

A *cell* is addressed by row key, family and qualifier. Each put to a cell is a *write*. Writes to a
cell with the same timestamp ``ts`` form one *version*, and the version with the latest timestamp is
the *current* cell.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain, count
from typing import NamedTuple

from cellmill.errors import OptionsError

# The spec entry that marks the row key, and the maximum key length that wide-column stores accept.
ROW_KEY_ENTRY = "HBASE_ROW_KEY"
MAX_KEY_BYTES = 32767

CELL_KEY = ("row_key", "family", "qualifier")
VERSION_KEY = (*CELL_KEY, "ts")
CELL_COLUMNS = (*VERSION_KEY, "value")

# Record lineage: the source id or name, and the record's position within that source.
RECORD_ORIGIN_COLUMNS = ("source_id", "source", "position")

# Last-write-wins ordering for writes to the same cell: the latest timestamp, then the latest load,
# source, record and field. Columns missing from a DataFrame are skipped.
PRECEDENCE_COLUMNS = ("ts", "load_id", *RECORD_ORIGIN_COLUMNS, "cell_no", "value")


def column_types(binary: bool = False) -> dict[str, str]:
    """Return the Spark SQL type of every column a stored write or rejected record can have."""
    content_type = "binary" if binary else "string"
    return {
        "row_key": content_type,
        "family": "string",
        "qualifier": "string",
        "ts": "bigint",
        "value": content_type,
        "load_id": "bigint",
        "source_id": "bigint",
        "source": "string",
        "position": "bigint",
        "line_no": "bigint",
        "cell_no": "int",
        "version_no": "int",
        "record": content_type,
        "reason": "string",
    }


def build_ddl_schema(columns: tuple[str, ...] | list[str], binary: bool = False) -> str:
    """Build the DDL schema string for the given model columns."""
    types = column_types(binary)
    return ", ".join(f"{name} {types[name]}" for name in columns)


@dataclass(frozen=True)
class Family:
    """A column family and its retention policy for compaction. ``ttl_days=None`` never expires."""

    name: str
    max_versions: int = 3
    ttl_days: int | None = None


class ColumnName(NamedTuple):
    """A table column, identified by family and qualifier."""

    family: str
    qualifier: str

    @classmethod
    def parse(cls, text: str) -> ColumnName:
        """Split ``family:qualifier`` on the first colon. A bare family has qualifier ``""``."""
        family, _, qualifier = text.partition(":")
        return cls(family, qualifier)

    @property
    def label(self) -> str:
        """The column's default name in a wide DataFrame, such as ``m_title``."""
        return f"{self.family}_{self.qualifier}" if self.qualifier else self.family


def assign_wide_column_names(
    columns: Iterable[ColumnName], reserved_names: Iterable[str]
) -> dict[ColumnName, str]:
    """Assign each distinct column a unique name that is not in ``reserved_names``.

    Uses the column's label, suffixed with ``_2``, ``_3`` and so on if it collides. Spark names are
    case-insensitive, so ``m:title`` and ``m:Title`` become ``m_title`` and ``m_Title_2``.
    """
    used = {name.casefold() for name in reserved_names}
    names = {}
    for column in dict.fromkeys(columns):
        candidates = chain(
            [column.label], (f"{column.label}_{suffix}" for suffix in count(2))
        )
        names[column] = next(name for name in candidates if name.casefold() not in used)
        used.add(names[column].casefold())
    return names


@dataclass(frozen=True)
class ColumnSpec:
    """A record's field mapping: one field is the row key and the rest map to ``columns``."""

    key_position: int
    columns: tuple[ColumnName, ...]

    @classmethod
    def parse(cls, text: str | None) -> ColumnSpec:
        """Parse a spec such as ``"m:title, HBASE_ROW_KEY, c"``. Duplicate columns are allowed."""
        if not text:
            raise OptionsError("no columns", "a column spec is required")
        entries = [entry.strip() for entry in text.split(",")]
        if entries.count(ROW_KEY_ENTRY) != 1:
            raise OptionsError(
                "row key count", f"{text!r} must name {ROW_KEY_ENTRY} exactly once"
            )
        if len(entries) == 1:
            raise OptionsError(
                "no value column", f"{text!r} names nothing but the row key"
            )
        columns = tuple(
            ColumnName.parse(entry) for entry in entries if entry != ROW_KEY_ENTRY
        )
        return cls(entries.index(ROW_KEY_ENTRY), columns)

    @property
    def width(self) -> int:
        """The number of fields in a complete record, including the row key."""
        return len(self.columns) + 1

    @property
    def families(self) -> list[str]:
        """The column families that the spec writes to, in order of first appearance."""
        return list(dict.fromkeys(column.family for column in self.columns))
