"""Helpers for Spark session creation, configuration and task sizing."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.functions import lit

from cellmill.errors import CellmillError

TASK_BYTES = 128 * 2**20
# Approximate number of cells that fill ``TASK_BYTES`` in a sort, including keys and lineage.
TASK_ROWS = 500_000

# Config key for the row limit on settings tables collected to the driver.
MAX_SETTINGS_ROWS = "spark.cellmill.maxSettingsRows"


def create_local_session(
    cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a local session for tests and experiments. On a cluster, use ``spark-submit``."""
    defaults = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("cellmill")
    return builder.config(map=defaults | (settings or {})).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    original = spark.conf.get(name, None)
    if original == str(value):
        # Another thread may hold the same override. Restoring its value would make it permanent.
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original)


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a file scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_task_count(spark: SparkSession, byte_count: int) -> int:
    """Return a task count that uses every core and limits each task to about ``TASK_BYTES``."""
    return max(core_count(spark), math.ceil(byte_count / TASK_BYTES))


def scan_by_rows(
    spark: SparkSession, row_count: int, read_fn: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Read files totaling ``row_count`` rows in splits of about ``TASK_ROWS``, without a shuffle.

    Spark sizes splits by bytes on disk, a poor proxy for row count when data compresses well. It
    reads the split count at execution time from the session that opened the files, so a large scan
    sets it on a cloned session. The returned DataFrame still belongs to ``spark``.
    """
    conf_key = "spark.sql.files.minPartitionNum"
    num_tasks = math.ceil(row_count / TASK_ROWS)
    if num_tasks <= int(spark.conf.get(conf_key, None) or core_count(spark)):
        return read_fn(spark.read)
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        if scan_session.conf.isModifiable(name) or not name.startswith("spark."):
            scan_session.conf.set(name, value)
    scan_session.conf.set(conf_key, num_tasks)
    df = read_fn(scan_session.read)
    return empty_frame(spark, df.schema.toDDL()).union(df)


def repartition_small_scan(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition a small scan across all cores by a unique key before expensive per-row work.

    A scan that is already large enough to use every core is returned without a shuffle.
    """
    cores = core_count(df.sparkSession)
    if estimate_size_bytes(df) >= cores * TASK_BYTES:
        return df
    return df.repartition(cores, key_col)


def collect_settings(df: DataFrame, max_rows: int | None = None) -> list[Row]:
    """Collect a settings table, such as feeds or regions, raising if it exceeds ``max_rows``.

    ``max_rows`` defaults to ``spark.cellmill.maxSettingsRows``, or one million if that is unset.
    """
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get(MAX_SETTINGS_ROWS, "1000000"))
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise CellmillError(
            f"the settings {df.columns} may have at most {max_rows} rows"
        )
    return rows


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from any plan."""
    row = lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(0).limit(0).select(row).select("row.*")


def settings_frame(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the plan and need no task to read."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)
