"""Wide-column tables, stored as directories of Parquet loads.

An upsert is a plain append that neither shuffles nor reads existing data. Conflicting writes are
merged on read, and compaction removes that overhead.

Dropping a table or replacing loads only appends to the journal, so concurrent readers are safe.
``retired_folders`` lists the directories that can then be deleted, and ``purging`` deletes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    regexp_substr,
    substr,
)

from cellmill.errors import TableError
from cellmill.functions.arrays import literal_array
from cellmill.functions.text import is_binary
from cellmill.model import (
    CELL_COLUMNS,
    CELL_KEY,
    RECORD_ORIGIN_COLUMNS,
    Family,
    column_types,
    build_ddl_schema,
)
from cellmill.operators.joins import row_key_in
from cellmill.operators.reads import get_cells_for_keys
from cellmill.operators.versions import apply_writes, latest_cells, versions
from cellmill.runtime.session import empty_frame, scan_by_rows
from cellmill.runtime.storage import exists, glob_paths, qualify_path
from cellmill.runtime.workspace import own_folder
from cellmill.sources.files import list_files, without_wildcards
from cellmill.tables.journal import Journal
from cellmill.tables.loads import (
    LOAD_SCHEMA,
    LoadStats,
    Load,
    compute_load_stats,
    write_load,
)

REJECT_COLUMNS = (*RECORD_ORIGIN_COLUMNS, "line_no", "ts", "reason", "record")

_LOAD_PREFIX = "batch="
_PART_PATTERN = f"^{_LOAD_PREFIX}[^/]*/[^/]+"
_WRITE_COLUMNS = (*CELL_COLUMNS, "load_id")
_ORIGIN_COLUMNS = (*RECORD_ORIGIN_COLUMNS, "cell_no")


def create_table(
    spark: SparkSession,
    path: str,
    families: Iterable[Family | str],
    binary: bool = False,
) -> CellTable:
    """Create an empty table. If ``binary`` is set, keys and values are stored as bytes."""
    journal = Journal(spark, path)
    if _Snapshot(journal).definition:
        raise TableError(f"there is a table at {path} already")
    family_defs = {}
    for spec in families:
        family = Family(spec) if isinstance(spec, str) else spec
        family_defs.setdefault(family.name, asdict(family))
    definition = {
        "id": uuid.uuid4().hex,
        "families": list(family_defs.values()),
        "binary": binary,
    }
    journal.append({"create": definition})
    return CellTable(spark, path)


def drop_table(spark: SparkSession, path: str) -> bool:
    """Drop the table at ``path`` so the path can be reused. Return False if there is no table."""
    journal = Journal(spark, path)
    table_exists = bool(_Snapshot(journal).definition)
    if table_exists:
        journal.append({"drop": True})
    return table_exists


def retired_folders(spark: SparkSession, path: str) -> list[str]:
    """List the unreferenced directories written by current or dropped tables at ``path``.

    These belong to replaced, rolled-back, dropped or uncommitted loads, including any load that is
    still being written. Attached and adopted directories are never listed.
    """
    path = qualify_path(spark, path)
    if not exists(spark, path):
        return []
    snapshot = _Snapshot(Journal(spark, path))
    pattern = without_wildcards(path)
    # Spark's file listing skips the staging directories of uncommitted writes.
    staging_dirs = literal_array(
        glob_paths(spark, f"{pattern}/{_LOAD_PREFIX}*/_temporary")
    )
    listing = list_files(spark, pattern).union(
        spark.range(1).select(explode(staging_dirs))
    )
    part = regexp_substr(substr("path", lit(len(path) + 2)), lit(_PART_PATTERN))
    used = snapshot.live().select("part").union(snapshot.quarantined().select("part"))
    unused = (
        listing.select(part.alias("part"))
        .dropna()
        .distinct()
        .join(used, "part", "left_anti")
    )
    folder = concat(lit(f"{path}/"), "part", lit("/"))
    attached = snapshot.entries.filter("load.attached").selectExpr(
        "load.folder || '/' AS other"
    )
    overlaps = col("other").startswith(folder) | folder.startswith(col("other"))
    retired = unused.join(attached, overlaps, "left_anti")
    return sorted(f"{path}/{row.part}" for row in retired.collect())


def adopt_table(
    spark: SparkSession,
    path: str,
    writes_path: str,
    families: Iterable[Family | str] = (),
) -> CellTable:
    """Create a table over existing Parquet writes that have load ids, without moving the files.

    Families found in the data are declared with default settings unless listed in ``families``.
    """
    folder = qualify_path(spark, writes_path)
    writes = spark.read.schema(build_ddl_schema(_WRITE_COLUMNS)).parquet(folder)
    stats = compute_load_stats(writes.select(*_WRITE_COLUMNS))
    table = create_table(spark, path, [*families, *sorted(stats.families)])
    if stats.cell_count:
        table.commit(Load(**asdict(stats), folder=folder, attached=True))
    return table


class CellTable:
    """A handle to an existing table. Its methods always see the latest committed load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self._journal = Journal(spark, self.path)
        self._snapshot = _Snapshot(self._journal)
        definition = self._snapshot.definition
        if not definition:
            raise TableError(f"there is no table at {self.path}")
        self._id = definition["id"]
        self.families = {
            spec["name"]: Family(**spec) for spec in definition["families"]
        }
        self.binary: bool = definition["binary"]

    def scan(
        self, *extra: str, ordered: bool = False, all_versions: bool = False
    ) -> DataFrame:
        """Return the latest cells, or all versions.

        Filters on key, family and qualifier are pushed down to the file scan.

        Args:
            extra: Additional columns of each returned write, such as ``load_id`` or ``position``.
            ordered: Sort by key, family and qualifier.
        """
        loads = self.live_loads()
        deduplicated_loads = [load for load in loads if load.is_settled]
        if all_versions or not deduplicated_loads:
            cells = (versions if all_versions else latest_cells)(
                self.writes(loads, extra)
            )
        else:
            base_load = max(deduplicated_loads, key=lambda load: load.cell_count)
            ranked = self.writes([base_load], [*extra, "version_no"])
            cells = ranked.filter("version_no = 1").drop("version_no")
            if delta_loads := [load for load in loads if load is not base_load]:
                cells = apply_writes(cells, self.writes(delta_loads, extra))
        cells = cells.select(*CELL_COLUMNS, *extra)
        return cells.orderBy(*CELL_KEY, desc("ts")) if ordered else cells

    def get(
        self, keys: Iterable[str | bytes | None] | DataFrame, *extra: str
    ) -> DataFrame:
        """Return the latest cells for the given row keys, across all columns.

        A list of keys is pushed down to the Parquet scans, which skips all but a few pages in loads
        sorted by key, such as compacted ones. A DataFrame may hold any number of ``row_key`` rows.
        """
        writes = self.writes(extra=extra)
        if isinstance(keys, DataFrame):
            cells = get_cells_for_keys(writes, keys)
        else:
            row_keys = [keys] if isinstance(keys, str | bytes) else keys
            cells = latest_cells(
                writes.filter(row_key_in(row_keys, dict(writes.dtypes)["row_key"]))
            )
        return cells.select(*CELL_COLUMNS, *extra)

    def writes(
        self, loads: Sequence[Load] | None = None, extra: Sequence[str] = ()
    ) -> DataFrame:
        """Return all writes in the table or in ``loads``, including old versions and duplicates.

        The result includes the load id, every origin column recorded by any load, and any ``extra``
        model columns. Columns missing from a load are null.
        """
        loads = self.live_loads() if loads is None else loads
        recorded_columns = self._current().columns
        origin_columns = (name for name in _ORIGIN_COLUMNS if name in recorded_columns)
        columns = list(dict.fromkeys([*_WRITE_COLUMNS, *origin_columns, *extra]))
        dfs = [self._read_attached(load, columns) for load in loads if load.attached]
        managed = [load for load in loads if not load.attached]
        if managed or not dfs:
            cell_count = sum(load.cell_count for load in managed)
            dfs.append(
                self._read([load.cells_folder for load in managed], columns, cell_count)
            )
        writes = reduce(DataFrame.union, dfs)
        # Partition directories do not distinguish an empty string from null.
        return writes.fillna("", ["family"]) if "" in self.families else writes

    def rejects(self, loads: Sequence[Load] | None = None) -> DataFrame:
        """Return the quarantined records with their origin, timestamp, reason and load id."""
        loads = self.quarantined_loads() if loads is None else loads
        folders = [load.rejects_folder for load in loads]
        bad_count = sum(load.bad_count for load in loads)
        return self._read(folders, [*REJECT_COLUMNS, "load_id"], bad_count)

    def append(
        self,
        rows: DataFrame,
        *,
        run: str | None = None,
        step: str | None = None,
        key_order: bool = False,
        **load_fields,
    ) -> Load:
        """Append cells as a single atomic load.

        Rows with a ``reason`` are quarantined. Rows that already have a ``load_id`` keep it.
        With ``key_order``, files hold disjoint key ranges, at the cost of a shuffle. See ``Load``
        for the other keyword arguments.
        """
        if existing_load := self.finished(run, step):
            return existing_load
        if is_binary(rows, "value") and not self.binary:
            raise TableError(f"{self.path} holds text and can't take binary cells")
        load_id = self.next_load_id(run)
        columns = [
            name for name in column_types() if name in (*rows.columns, "load_id")
        ]
        typed_df = self._typed(rows, columns, load_id)
        with own_folder(self.spark, self.path, _LOAD_PREFIX) as folder:
            stats = write_load(typed_df, f"{self.path}/{folder}", key_order)
            self.require_families(stats.families)
        return self._add(
            stats, load_id, folder=folder, run=run, step=step, **load_fields
        )

    def attach(self, path: str) -> Load:
        """Register a Parquet directory of cells as a load without copying it. It must not be moved.

        Attaching the same directory again is a no-op, unless its load has been rolled back.
        """
        folder = qualify_path(self.spark, path)
        if existing_load := self.finished(folder):
            return existing_load
        load_id = self.next_load_id()
        cells = self.spark.read.schema(
            build_ddl_schema(CELL_COLUMNS, self.binary)
        ).parquet(folder)
        stats = compute_load_stats(self._typed(cells, _WRITE_COLUMNS, load_id))
        self.require_families(stats.families)
        stats = replace(stats, columns=list(CELL_COLUMNS))
        return self._add(stats, load_id, folder=folder, attached=True, run=folder)

    def commit(self, load: Load) -> Load:
        """Record a load in the journal, making its files part of the table."""
        self._journal.append({"load": asdict(load)})
        return load

    def require_families(self, names: Iterable[str]) -> None:
        """Raise ``TableError`` if any of the given families is not declared."""
        if missing := sorted(set(names) - set(self.families)):
            raise TableError(f"families {missing} aren't declared in {self.path}")

    def loads(self, run: str | None = None) -> list[Load]:
        """Return committed loads, oldest first: all of them, or those of ``run`` not rolled back."""
        snapshot = self._current()
        return _collect_loads(snapshot.loads if run is None else snapshot.steps(run))

    def live_loads(self) -> list[Load]:
        """Return the loads whose cells are currently part of the table."""
        return _collect_loads(self._current().live())

    def quarantined_loads(self) -> list[Load]:
        """Return the loads that currently have quarantined records."""
        return _collect_loads(self._current().quarantined())

    def has_had(self, load_id: int) -> bool:
        """Return whether ``load_id`` is in the id range of any committed load, live or not."""
        in_range = lit(load_id).between(col("load.first_load_id"), col("load.load_id"))
        return not self._current().loads.filter(in_range).isEmpty()

    def finished(self, run: str | None, step: str | None = None) -> Load | None:
        """Return the load committed by a step of a run, or None if there is none."""
        if run is None:
            return None
        return _get_oldest_load(
            self._current().steps(run).filter(col("load.step").eqNullSafe(step))
        )

    def next_load_id(self, run: str | None = None) -> int:
        """Return the run's existing load id, or else the highest id the table has used plus one."""
        snapshot = self._current()
        if run is not None and (existing_load := _get_oldest_load(snapshot.steps(run))):
            return existing_load.load_id
        return snapshot.last_load_id + 1

    def retired_folders(self) -> list[str]:
        """List the unreferenced directories under the table path, even after a drop."""
        return retired_folders(self.spark, self.path)

    def _current(self) -> _Snapshot:
        snapshot = self._snapshot
        if snapshot.entry_count != self._journal.count():
            snapshot = self._snapshot = _Snapshot(self._journal)
        if snapshot.definition.get("id") != self._id:
            raise TableError(f"the table at {self.path} has been dropped")
        return snapshot

    def _add(self, found: LoadStats, load_id: int, **load_fields) -> Load:
        if found.load_id is None:
            found = replace(found, first_load_id=load_id, load_id=load_id)
        return self.commit(Load(**asdict(found), **load_fields))

    def _typed(
        self, rows: DataFrame, columns: Sequence[str], load_id: int
    ) -> DataFrame:
        """Select ``columns`` and cast them to the table's types.

        A missing load id column is filled with ``load_id``; other missing columns are null.
        """
        types = column_types(self.binary)
        exprs = {"load_id": str(load_id)} | {name: name for name in rows.columns}
        return rows.selectExpr(
            *(
                f"CAST({exprs.get(name, 'NULL')} AS {types[name]}) AS {name}"
                for name in columns
            )
        )

    def _read(
        self, folders: Sequence[str], columns: Sequence[str], row_count: int
    ) -> DataFrame:
        schema = build_ddl_schema(columns, self.binary)
        if not folders:
            return empty_frame(self.spark, schema)

        def read_parquet(reader: DataFrameReader) -> DataFrame:
            reader = reader.schema(f"{schema}, batch string, part string")
            paths = (f"{self.path}/{folder}" for folder in folders)
            return reader.option("basePath", self.path).parquet(*paths).select(*columns)

        return scan_by_rows(self.spark, row_count, read_parquet)

    def _read_attached(self, load: Load, columns: Sequence[str]) -> DataFrame:
        schema = build_ddl_schema(load.columns, self.binary)
        cells = scan_by_rows(
            self.spark,
            load.cell_count,
            lambda reader: reader.schema(schema).parquet(load.folder),
        )
        return self._typed(cells, columns, load.load_id)


class _Snapshot:
    """A point-in-time view of a journal. Only query results are collected to the driver.

    ``definition`` and ``loads`` describe the current table, and are empty if there is none.
    """

    def __init__(self, journal: Journal):
        self.entry_count = journal.count()
        self.entries = journal.entries(f"create string, load struct<{LOAD_SCHEMA}>")
        ddl_entries = self.entries.filter("load IS NULL").orderBy(desc("entry_no"))
        ddl_entry_no, create_json = ddl_entries.select(
            "entry_no", "create"
        ).first() or (0, None)
        self.definition: dict = json.loads(create_json or "{}")
        in_current_table = isnotnull("load") & (col("entry_no") > ddl_entry_no)
        self.loads = self.entries.filter(in_current_table).select("entry_no", "load")

    @cached_property
    def columns(self) -> set[str]:
        """The union of the columns recorded by all loads."""
        names = self.loads.select(explode("load.columns").alias("name"))
        return set(names.agg(collect_set("name")).first()[0])

    @cached_property
    def last_load_id(self) -> int:
        """The highest load id so far, or 0."""
        return self.loads.agg(F.max("load.load_id")).first()[0] or 0

    def steps(self, run: str) -> DataFrame:
        """Return the loads of a run that have not been rolled back by a later load."""
        rollbacks = self.loads.selectExpr(
            "load.undoes AS undone", "entry_no AS undone_at"
        )
        run_loads = self.loads.filter(col("load.run") == run)
        is_rolled_back = expr("load.load_id = undone AND entry_no < undone_at")
        return run_loads.join(rollbacks, is_rolled_back, "left_anti")

    def live(self) -> DataFrame:
        """Return the loads that have live cells, with their cells directory as ``part``."""
        folder_expr = "if(load.attached, load.folder, load.folder || '/part=cells')"
        return self._unreplaced(folder_expr).filter("load.cell_count > 0")

    def quarantined(self) -> DataFrame:
        """Return the loads that have live rejects, with their rejects directory as ``part``."""
        return self._unreplaced("load.folder || '/part=rejects'").filter(
            "load.bad_count > 0"
        )

    def _unreplaced(self, folder_expr: str) -> DataFrame:
        """Return the loads whose directory has not been replaced by a later load.

        A replaced directory may be reattached later.
        """
        loads = self.loads.withColumn("part", expr(folder_expr))
        superseded = loads.selectExpr(
            "explode(array_append(load.replaces, part)) AS ended",
            "entry_no AS ended_at",
        )
        return loads.join(
            superseded, expr("part = ended AND entry_no < ended_at"), "left_anti"
        )


def _collect_loads(loads: DataFrame) -> list[Load]:
    return [
        Load(**load.asDict())
        for _, load in sorted(loads.select("entry_no", "load").collect())
    ]


def _get_oldest_load(loads: DataFrame) -> Load | None:
    return next(iter(_collect_loads(loads.orderBy("entry_no").limit(1))), None)
