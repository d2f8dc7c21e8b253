"""Resumable imports that load a folder in batches."""

from __future__ import annotations

import logging
import uuid
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cellmill.operators.mapping import (
    Mapper,
    current_time_millis,
    positional_mapper,
    with_timestamp,
)
from cellmill.operators.ordering import sample_quantiles
from cellmill.options import ImportOptions
from cellmill.plans.importing import (
    ImportReport,
    validate_target,
    load_mutations,
    map_records,
)
from cellmill.runtime.session import collect_settings
from cellmill.runtime.storage import qualify_path
from cellmill.runtime.workspace import checkpoint, materialize_to_parquet
from cellmill.sources.files import list_files, read_records
from cellmill.tables.table import CellTable

log = logging.getLogger(__name__)

_SAMPLES_PER_LOAD = 1000


def import_in_loads(
    table: CellTable,
    folder: str,
    options: ImportOptions,
    loads: int,
    *,
    stop_after: int | None = None,
    mapper: Mapper = positional_mapper,
) -> ImportReport:
    """Import a folder in approximately ``loads`` batches, skipping files loaded by earlier calls.

    Each load's files are listed in a Parquet manifest, which is committed to the table's journal
    atomically with the load. After a stop or crash, no file is missed or loaded twice, and newly
    arrived files are loaded regardless of name. All loads share one load id and import time, so
    ties resolve as they would in a single import. After a rollback the import starts over.

    Each load's paths are collected to the driver; see ``collect_settings`` for the limit.

    Args:
        stop_after: The maximum number of loads in this call, e.g. to fit a maintenance window.

    Returns:
        The cumulative totals of all calls so far.
    """
    validate_target(table, options)
    spark = table.spark
    run_name = f"import of {qualify_path(spark, folder)}"
    completed = table.loads(run_name)
    start_time = completed[0].started if completed else current_time_millis()
    # Checkpoint first, or Spark would push the join into the scan and set it up every few files.
    pending = checkpoint(list_files(spark, folder))
    if completed:
        manifest_paths = (f"{table.path}/{load.step}" for load in completed)
        loaded = spark.read.schema(pending.schema).parquet(*manifest_paths)
        pending = checkpoint(pending.join(loaded.hint("merge"), "path", "left_anti"))
    for lower, upper in pairwise(
        ["", *_find_boundary_paths(pending, loads - len(completed))[:stop_after]]
    ):
        manifest_folder = f"_manifests/{uuid.uuid4().hex}"
        files = pending.filter((col("path") > lower) & (col("path") <= upper))
        manifest = collect_settings(
            materialize_to_parquet(files, f"{table.path}/{manifest_folder}")
        )
        records = read_records(spark, [file.path for file in manifest], options)
        mutations = map_records(
            with_timestamp(records, now=start_time), options, mapper
        )
        load_mutations(
            table, mutations, run=run_name, step=manifest_folder, started=start_time
        )
        log.info("%s has loaded %d more files", run_name, len(manifest))
    return ImportReport.of(table.loads(run_name))


def _find_boundary_paths(files: DataFrame, num_batches: int) -> list[str]:
    """Split a file listing into about ``num_batches`` equal ranges and return their last paths."""
    max_path = files.agg(F.max("path")).first()[0]
    if max_path is None:
        return []
    if num_batches < 2:
        return [max_path]
    quantiles = sample_quantiles(
        files, ["path"], num_batches, num_batches * _SAMPLES_PER_LOAD
    )
    return sorted({*quantiles.select("quantiles.path").first()[0], max_path})
