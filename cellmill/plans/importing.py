"""Import records as cells, either skipping bad records or failing on them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr

from cellmill.errors import TableError
from cellmill.operators.mapping import (
    Mapper,
    positional_mapper,
    to_cells_and_rejects,
    with_timestamp,
)
from cellmill.operators.regions import Regions
from cellmill.operators.validation import filter_valid_records, raising_bad_records
from cellmill.options import ImportOptions
from cellmill.runtime.storage import exists
from cellmill.runtime.workspace import scratch_tables
from cellmill.sources.files import read_records
from cellmill.tables.bulk import write_bulk
from cellmill.tables.loads import Load
from cellmill.tables.table import CellTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImportReport:
    """Summary counts for a successful import. ``load_id`` is None for bulk output."""

    record_count: int
    bad_count: int
    cell_count: int
    load_id: int | None = None

    @classmethod
    def of(cls, loads: Sequence[Load]) -> ImportReport:
        """Build a report by summing the counts of one import's loads."""
        return cls(
            sum(load.record_count for load in loads),
            sum(load.bad_count for load in loads),
            sum(load.cell_count for load in loads),
            loads[0].load_id if loads else None,
        )


def run_import(
    spark: SparkSession,
    source: str | DataFrame,
    options: ImportOptions,
    table: CellTable | str | None = None,
    *,
    bulk_path: str | None = None,
    regions: Regions = Regions(),
    mapper: Mapper = positional_mapper,
) -> ImportReport:
    """Import files or a DataFrame of records into an existing table or as bulk output.

    A table import parses records once and never shuffles them. Bad records are counted and
    quarantined in the table or the bulk folder.

    Args:
        source: A file, glob or folder, or records from one of ``cellmill.sources``.
        table: The target table or its path. With ``bulk_path``, it is validated but not written.
        bulk_path: A new folder for sorted output files, partitioned by ``regions``.
        mapper: Overrides the positional field mapping; see ``cellmill.operators.mapping``.

    Raises:
        TableError: The table is missing or incompatible with the options. No input has been read.
        BadRecordError: A strict import found a bad record. The table is unchanged.
    """
    if table is None and bulk_path is None:
        raise ValueError("an import needs a table or a bulk_path")
    if table is not None:
        table = CellTable(spark, table) if isinstance(table, str) else table
        validate_target(table, options)
    if bulk_path is not None and exists(spark, bulk_path):
        raise TableError(f"{bulk_path} exists already")
    records = (
        read_records(spark, source, options) if isinstance(source, str) else source
    )
    mutations = map_records(records, options, mapper)
    if bulk_path is None:
        report = ImportReport.of([load_mutations(table, mutations)])
    else:
        report = _bulk_import(mutations, bulk_path, regions)
    log.info("imported into %s: %s", bulk_path or table.path, report)
    return report


def validate_target(table: CellTable, options: ImportOptions) -> None:
    """Raise ``TableError`` if the table is incompatible with the import options."""
    table.require_families(options.spec.families)
    if options.binary and not table.binary:
        raise TableError(f"{table.path} holds text and can't take a binary import")


def map_records(
    records: DataFrame, options: ImportOptions, mapper: Mapper = positional_mapper
) -> DataFrame:
    """Timestamp records and map them to mutations, applying the configured bad-record policy."""
    mutations = mapper(with_timestamp(records, options.ts), options)
    return filter_valid_records(mutations, strict=True) if options.strict else mutations


def load_mutations(table: CellTable, mutations: DataFrame, **load_options) -> Load:
    """Append cells and bad records as one load. ``load_options`` go to ``CellTable.append``."""
    with raising_bad_records():
        load = table.append(to_cells_and_rejects(mutations), **load_options)
    if load.bad_count:
        log.info(
            "%d bad records are in %s/%s",
            load.bad_count,
            table.path,
            load.rejects_folder,
        )
    return load


def _bulk_import(mutations: DataFrame, path: str, regions: Regions) -> ImportReport:
    """Write cells and rejects as bulk output, staging them so the input is parsed only once."""
    observation = Observation()
    rows = to_cells_and_rejects(mutations).observe(
        observation,
        expr("count_if(reason IS NOT NULL OR cell_no = 0) AS record_count"),
        count("reason").alias("bad_count"),
        count("cell_no").alias("cell_count"),
    )
    with scratch_tables(mutations.sparkSession, "parsed") as materialize:
        with raising_bad_records():
            parsed = materialize(rows)
        cells = parsed.filter("reason IS NULL").drop("record", "reason")
        write_bulk(cells, path, regions, parsed.filter("reason IS NOT NULL"))
    return ImportReport(**observation.get)
