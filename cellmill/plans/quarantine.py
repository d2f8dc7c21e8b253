"""Reprocess quarantined records."""

from __future__ import annotations

from cellmill.operators.mapping import Mapper, lenient_mapper
from cellmill.options import ImportOptions
from cellmill.plans.importing import (
    ImportReport,
    validate_target,
    load_mutations,
    map_records,
)
from cellmill.tables.table import CellTable


def replay_quarantine(
    table: CellTable,
    load_id: int,
    options: ImportOptions,
    mapper: Mapper = lenient_mapper,
) -> ImportReport:
    """Re-import a load's rejected records with different options or a different mapper.

    The input files aren't needed, and records keep their lineage and timestamp. Recovered records
    move atomically from quarantine into the table's newest load. The rest stay quarantined.
    """
    validate_target(table, options)
    loads = [load for load in table.quarantined_loads() if load.load_id == load_id]
    mutations = map_records(
        table.rejects(loads).drop("reason", "load_id"), options, mapper
    )
    replay = load_mutations(
        table, mutations, replaces=[load.rejects_folder for load in loads]
    )
    return ImportReport.of([replay])
