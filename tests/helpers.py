"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import codecs
import json
import os
import tempfile
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from cellmill.sources.datasets import SCHEMAS, dataset_path

WRITES_SCHEMA = SCHEMAS["stored_cells"]
CELLS_SCHEMA = (
    "row_key string, family string, qualifier string, ts bigint, value string"
)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows and a Spark DDL schema."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_files(directory: Path, contents: dict[str, str | bytes]) -> str:
    """Write files to a directory, creating it if needed, and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def reference_split_records(
    content: bytes, separator: bytes
) -> list[tuple[int, bytes]]:
    """Return each record's end offset and bytes (naive reference implementation)."""
    chunks = content.split(separator)
    end_offsets = accumulate(len(chunk) + len(separator) for chunk in chunks)
    records = [
        (min(end, len(content)), chunk) for end, chunk in zip(end_offsets, chunks)
    ]
    return records if chunks[-1] else records[:-1]


def reference_split_lines(content: bytes) -> list[tuple[int, int, str]]:
    """Return each line's number, start offset and text (naive reference implementation)."""
    without_bom = content.removeprefix(codecs.BOM_UTF8)
    lines = without_bom.splitlines(keepends=True)
    start_offsets = accumulate(map(len, lines), initial=len(content) - len(without_bom))
    return [
        (line_number, start if line_number > 1 else 0, line.rstrip(b"\r\n").decode())
        for line_number, (start, line) in enumerate(zip(start_offsets, lines), 1)
    ]


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows, plus an accumulator that counts them as Spark computes them."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run an action and return its per-task metrics from the Spark event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            action()
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_duckdb_query(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB with the datasets in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = dataset_path(data_dir, name)
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.read_parquet(files).create_view(name)
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match a DuckDB query, comparing floats with a tolerance."""
    expected = run_duckdb_query(sql, data_dir).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    actual_rows, actual_floats = _separate_floats(df.toArrow())
    expected_rows, expected_floats = _separate_floats(expected)
    unexpected = set(actual_rows) - set(expected_rows)
    missing = set(expected_rows) - set(actual_rows)
    assert (_preview_rows(unexpected), _preview_rows(missing)) == ([], [])
    assert len(actual_rows) == len(expected_rows)
    assert actual_rows == expected_rows
    assert actual_floats == pytest.approx(expected_floats, rel=1e-9)


def _separate_floats(table: pa.Table) -> tuple[list[str], list[float]]:
    rows = sorted(
        (
            repr([value for value in row.values() if not isinstance(value, float)]),
            [value for value in row.values() if isinstance(value, float)],
        )
        for row in table.to_pylist()
    )
    return [non_floats for non_floats, _ in rows], [
        value for _, floats in rows for value in floats
    ]


def _preview_rows(rows: set[str]) -> list[str]:
    return [row[:300] for row in sorted(rows)[:3]]
