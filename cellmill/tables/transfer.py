"""Table put, copy, export and restore operations that don't go through delimited text."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession

from cellmill.errors import TableError
from cellmill.model import CELL_COLUMNS, Family, build_ddl_schema
from cellmill.operators.mapping import rows_to_cells, with_timestamp
from cellmill.operators.versions import latest_cells, versions
from cellmill.runtime.storage import write_json_atomic, read_json
from cellmill.tables.loads import Load, mark_deduplicated
from cellmill.tables.table import CellTable, create_table

_METADATA_FILE = "_export.json"


def put_rows(
    table: CellTable,
    df: DataFrame,
    key: Column | str,
    columns: Mapping[str, Column | str],
    ts: int | None = None,
) -> Load:
    """Append typed rows to a table as string cells. See ``rows_to_cells`` for ``columns``."""
    return table.append(with_timestamp(rows_to_cells(df, key, columns), ts))


def copy_table(source: CellTable, target: CellTable | str) -> CellTable:
    """Copy the latest cells to ``target``, preserving their timestamps.

    If ``target`` is a path, a new table is created there.
    """
    if isinstance(target, str):
        target = create_table(
            source.spark, target, source.families.values(), source.binary
        )
    target.append(mark_deduplicated(source.scan()))
    return target


def export_table(
    table: CellTable, path: str, where: Column | None = None, all_versions: bool = False
) -> None:
    """Export the latest cells, or all versions, to a new directory as Parquet plus a metadata file.

    ``where`` filters the writes to export, for example by column family or timestamp range.
    """
    if where is None:
        cells = table.scan(all_versions=all_versions)
    else:
        cells = (versions if all_versions else latest_cells)(
            table.writes().filter(where)
        )
    cells.select(*CELL_COLUMNS).write.parquet(path)
    metadata = {
        "families": [asdict(family) for family in table.families.values()],
        "binary": table.binary,
        "all_versions": all_versions,
    }
    write_json_atomic(table.spark, f"{path}/{_METADATA_FILE}", metadata)


def restore_table(spark: SparkSession, path: str, target: CellTable | str) -> CellTable:
    """Restore an export as the latest load of ``target``, preserving its timestamps.

    If ``target`` is a path, a new table is created there.
    """
    metadata = read_json(spark, f"{path}/{_METADATA_FILE}")
    if metadata is None:
        raise TableError(f"{path} isn't a complete export")
    binary = metadata["binary"]
    if isinstance(target, str):
        families = (Family(**family) for family in metadata["families"])
        target = create_table(spark, target, families, binary)
    cells = spark.read.schema(build_ddl_schema(CELL_COLUMNS, binary)).parquet(path)
    target.append(cells if metadata["all_versions"] else mark_deduplicated(cells))
    return target
