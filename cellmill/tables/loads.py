"""Loads: the Parquet directories that make up a table, and their metadata.

A load stores its writes in ``part=cells/family=<name>`` and its rejected records in
``part=rejects``, so both are written in a single pass over the input.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import desc, expr, lit

from cellmill.errors import TableError
from cellmill.model import CELL_COLUMNS
from cellmill.runtime.session import session_setting

# Maximum concurrent output files per task. With more families, Spark sorts the remaining rows.
MAX_OPEN_FILES = 32
# The buffer size per open file, and the smallest unit a task can read. Cells compress so well that
# a row group of Parquet's default size would decompress to gigabytes.
ROW_GROUP_BYTES = 4 * 2**20

# Per session: the number of threads in ``unsorted_writes``, and the stack that restores its config.
_writer_counts: Counter[str] = Counter()
_writer_settings: dict[str, ExitStack] = {}
_writer_lock = threading.Lock()

# The schema used to read a ``Load`` from the journal.
LOAD_SCHEMA = (
    "columns array<string>, families array<string>, first_load_id bigint, load_id bigint, "
    "cell_count bigint, record_count bigint, bad_count bigint, folder string, attached boolean, "
    "run string, step string, replaces array<string>, undoes bigint, started bigint"
)


@dataclass(frozen=True, kw_only=True)
class LoadStats:
    """Statistics for a directory of writes.

    Attributes:
        columns: The model columns present in its files.
        first_load_id, load_id: The minimum and maximum load id of its rows, or None if it is empty.
            They differ only when the writes already had load ids, as in a compaction.
        record_count, bad_count: For an import, the total and rejected record counts.
    """

    columns: list[str]
    families: list[str]
    first_load_id: int | None
    load_id: int | None
    cell_count: int
    record_count: int = 0
    bad_count: int = 0


@dataclass(frozen=True, kw_only=True)
class Load(LoadStats):
    """The journal entry for one committed write to a table.

    Attributes:
        folder: The data directory: relative to the table, or any location if ``attached``.
        run, step: Caller-supplied names. All steps of a run share one load id, and a committed
            step is not written again.
        replaces: The cell or reject directories that this load supersedes.
        undoes: The load id that this load rolls back. Steps with that id may be rerun.
        started: The import timestamp shared by all steps of the run.
    """

    folder: str
    attached: bool = False
    run: str | None = None
    step: str | None = None
    replaces: list[str] = field(default_factory=list)
    undoes: int | None = None
    started: int | None = None

    @property
    def cells_folder(self) -> str:
        """The directory containing this load's writes."""
        return self.folder if self.attached else f"{self.folder}/part=cells"

    @property
    def rejects_folder(self) -> str:
        """The directory containing this load's rejected records."""
        return f"{self.folder}/part=rejects"

    @property
    def is_settled(self) -> bool:
        """Whether the writes are deduplicated versions ranked by ``version_no``, newest first."""
        return "version_no" in self.columns


def mark_deduplicated(df: DataFrame) -> DataFrame:
    """Mark a DataFrame as having one row per cell, so a table can scan it without a shuffle."""
    return df.withColumn("version_no", lit(1))


def write_load(df: DataFrame, path: str, key_order: bool = False) -> LoadStats:
    """Write cells and rejects (rows with a ``reason``), collecting statistics in the same pass."""
    columns = df.columns
    is_cell = "reason IS NULL" if "reason" in columns else "true"
    is_first_cell = "cell_no = 0" if {"reason", "cell_no"} <= set(columns) else "false"
    has_null = " OR ".join(f"{name} IS NULL" for name in CELL_COLUMNS)
    sort_columns = ["family", "row_key", "qualifier", desc("ts")] if key_order else []
    if key_order:
        df = df.repartitionByRange(*sort_columns)
    # Metrics are observed after the last shuffle, so retried tasks are not double-counted.
    observation = Observation()
    observed = df.observe(
        observation,
        *_stats_aggregates(is_cell),
        expr(f"count_if(NOT ({is_cell})) AS bad_count"),
        expr(f"count_if(NOT ({is_cell}) OR {is_first_cell}) AS record_count"),
        expr(f"count_if({is_cell} AND ({has_null})) AS incomplete"),
    )
    output = observed.selectExpr("*", f"if({is_cell}, 'cells', 'rejects') AS part")
    if key_order:
        output = output.sortWithinPartitions("part", *sort_columns)
    writer = output.write.partitionBy("part", "family")
    with unsorted_writes(df.sparkSession):
        writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    metrics = observation.get
    if incomplete_count := metrics.pop("incomplete"):
        raise TableError(
            f"{incomplete_count} cells have a null in one of {CELL_COLUMNS}"
        )
    return LoadStats(columns=columns, **metrics)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so tasks need not buffer and sort their rows.

    A write fails if the config is restored between planning and execution, so only the last thread
    to exit restores it.
    """
    session_id = spark._jsparkSession.sessionUUID()
    key = "spark.sql.maxConcurrentOutputFileWriters"
    with _writer_lock:
        if not _writer_counts[session_id]:
            _writer_settings[session_id] = ExitStack()
            _writer_settings[session_id].enter_context(
                session_setting(spark, key, MAX_OPEN_FILES)
            )
        _writer_counts[session_id] += 1
    try:
        yield
    finally:
        with _writer_lock:
            _writer_counts[session_id] -= 1
            if not _writer_counts[session_id]:
                del _writer_counts[session_id]
                _writer_settings.pop(session_id).close()


def compute_load_stats(writes: DataFrame) -> LoadStats:
    """Compute statistics for ``writes``, reading only the family and load id columns."""
    return LoadStats(
        columns=writes.columns,
        **writes.agg(*_stats_aggregates("true")).first().asDict(),
    )


def _stats_aggregates(is_cell: str) -> list[Column]:
    return [
        expr(f"count_if({is_cell}) AS cell_count"),
        expr("min(load_id) AS first_load_id"),
        expr("max(load_id) AS load_id"),
        expr("collect_set(family) AS families"),
    ]
