"""Table rewrites. New files replace the old ones atomically, so a rewrite is safe to interrupt."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, translate

from cellmill.model import CELL_COLUMNS, VERSION_KEY
from cellmill.operators.mapping import current_time_millis
from cellmill.operators.versions import (
    aggregate_by,
    precedence_columns,
    apply_retention,
)
from cellmill.tables.loads import Load
from cellmill.tables.table import CellTable, create_table


def compact_table(table: CellTable, now: int | None = None) -> Load:
    """Replace all loads with the versions retained as of ``now``, sorted by key.

    After compaction, scans need no shuffle and lookups skip all but a few files. Retained versions
    keep their load id and origin, so later tie-breaking is unaffected.
    """
    now = current_time_millis() if now is None else now
    loads = table.live_loads()
    retained = apply_retention(table.writes(loads), table.families.values(), now)
    return table.append(
        retained, replaces=[load.cells_folder for load in loads], key_order=True
    )


def last_load_id(table: CellTable) -> int | None:
    """Return the highest load id among a table's writes, or None if the table is empty."""
    return max((load.load_id for load in table.live_loads()), default=None)


def rollback_load(table: CellTable, load_id: int) -> None:
    """Remove a load's writes and rejected records from a table, so its input can be reloaded.

    Directories that contain only this load are simply retired. Only those shared with other loads,
    as after a compaction, are rewritten.
    """
    if not table.has_had(load_id):
        return
    matched = [
        load
        for load in table.live_loads()
        if load.first_load_id <= load_id <= load.load_id
    ]
    loads_to_rewrite = [load for load in matched if load.first_load_id < load.load_id]
    paths = [load.cells_folder for load in matched]
    paths += [
        load.rejects_folder
        for load in table.quarantined_loads()
        if load.load_id == load_id
    ]
    remaining_writes = table.writes(loads_to_rewrite).filter(col("load_id") != load_id)
    table.append(remaining_writes, replaces=paths, undoes=load_id)


def rekey_table(
    source: CellTable, path: str, key_fn: Callable[[Column], Column]
) -> CellTable:
    """Copy every version into a new table, transforming its row key with ``key_fn``.

    Rows that map to the same key are merged. Version conflicts are resolved by the usual precedence
    and then by the smallest old key. Each version keeps its load id, and its old key as ``source``.
    """
    writes = source.writes()
    # Complement the hex digits and append a high sentinel, so that max() picks the smallest key.
    digits = "0123456789ABCDEF"
    tiebreaker = concat(translate(F.hex("old_key"), digits, digits[::-1]), lit("Z"))
    winner = F.max(
        struct(*precedence_columns(writes.drop("ts")), tiebreaker, "old_key")
    ).alias("best")
    rekeyed = writes.withColumns(
        {"old_key": col("row_key"), "row_key": key_fn(col("row_key"))}
    )
    merged = aggregate_by(rekeyed, VERSION_KEY, winner).select(*VERSION_KEY, "best.*")
    target = create_table(source.spark, path, source.families.values(), source.binary)
    target.append(
        merged.select(*CELL_COLUMNS, "load_id", col("old_key").alias("source"))
    )
    return target
