"""Bulk output: sorted files, partitioned by family and region, that a table can attach as is.

The layout is ``family=<name>/region=<number>/*.parquet``. Each file holds a contiguous range of
cells sorted by row key, qualifier and descending timestamp. ``_bulk.json`` lists the regions and
is written last, as a completion marker.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, desc, lag, struct, when

from cellmill.errors import IntegrityError, TableError
from cellmill.functions.text import byte_size, is_binary
from cellmill.model import CELL_COLUMNS, build_ddl_schema
from cellmill.operators.regions import Regions
from cellmill.operators.versions import versions
from cellmill.runtime.session import empty_frame
from cellmill.runtime.storage import exists, write_json_atomic, read_json
from cellmill.tables.loads import Load
from cellmill.tables.table import REJECT_COLUMNS, CellTable

MAX_CELLS_PER_FILE = 5_000_000

_METADATA_FILE = "_bulk.json"
_REJECTS_PATH = "_quarantine/rejects"
_FILE_KEY = ["family", "region", "file"]


def write_bulk(
    writes: DataFrame,
    path: str,
    regions: Regions = Regions(),
    rejects: DataFrame | None = None,
    num_ranges: int | None = None,
) -> BulkOutput:
    """Write every version in ``writes`` to a new directory, along with any ``rejects``.

    Data is range-partitioned on the sort key rather than by region, so a skewed region or a very
    wide row is spread across many tasks.
    """
    spark = writes.sparkSession
    if exists(spark, path):
        raise TableError(f"{path} exists already")
    if rejects is not None:
        reject_columns = (name for name in REJECT_COLUMNS if name in rejects.columns)
        rejects.select(*reject_columns).write.parquet(f"{path}/{_REJECTS_PATH}")
    sort_columns = ["row_key", "qualifier", desc("ts")]
    (
        versions(writes)
        .select(*CELL_COLUMNS)
        .repartitionByRange(
            *([num_ranges] if num_ranges else []), "family", *sort_columns
        )
        .withColumn("region", regions.number_of(col("row_key")))
        .sortWithinPartitions("family", "region", *sort_columns)
        .write.mode("append")
        .option("maxRecordsPerFile", MAX_CELLS_PER_FILE)
        .partitionBy("family", "region")
        .parquet(path)
    )
    metadata = {"start_keys": regions.start_keys, "binary": is_binary(writes, "value")}
    write_json_atomic(spark, f"{path}/{_METADATA_FILE}", metadata)
    return BulkOutput(spark, path)


class BulkOutput:
    """A fully written bulk output directory."""

    def __init__(self, spark: SparkSession, path: str):
        metadata = read_json(spark, f"{path}/{_METADATA_FILE}")
        if metadata is None:
            raise TableError(f"{path} isn't a complete bulk output folder")
        self.spark = spark
        self.path = path
        self.regions = Regions(metadata["start_keys"])
        self.binary: bool = metadata["binary"]

    def cells(self) -> DataFrame:
        """Return each version with its ``region`` number, ``file`` and ``index`` in that file."""
        schema = f"{build_ddl_schema(CELL_COLUMNS, self.binary)}, region int"
        df = self.spark.read.schema(schema).parquet(self.path)
        return df.select(
            *CELL_COLUMNS,
            "region",
            col("_metadata.file_name").alias("file"),
            col("_metadata.row_index").alias("index"),
        ).fillna("", ["family"])

    def rejects(self) -> DataFrame:
        """Return the records rejected by the import that produced this output."""
        path = f"{self.path}/{_REJECTS_PATH}"
        schema = build_ddl_schema(REJECT_COLUMNS, self.binary)
        if not exists(self.spark, path):
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path)

    def numbered_cells(self) -> DataFrame:
        """Return each version with its ``pos`` within its family and region, in stored order."""
        cells = self.cells()
        first_key = F.min(when(col("index") == 0, _sort_key()))
        files = cells.groupBy(_FILE_KEY).agg(
            count("*").alias("size"), first_key.alias("first")
        )
        region_window = Window.partitionBy("family", "region").orderBy("first")
        row_offset = F.sum("size").over(region_window) - col("size")
        return cells.join(
            files.select(*_FILE_KEY, row_offset.alias("before")), _FILE_KEY
        ).select(
            "family",
            self.regions.start_of(col("region")).alias("region_start"),
            (col("before") + col("index") + 1).alias("pos"),
            *("row_key", "qualifier", "ts", "value"),
        )

    def verify(self) -> None:
        """Raise ``IntegrityError`` if files are unsorted, overlap or violate region boundaries."""
        keys = self.cells().drop("value")
        file_window = Window.partitionBy(_FILE_KEY).orderBy("index")
        files = (
            keys.mapInArrow(_sorted_run_boundaries, keys.schema)
            .withColumn("descends", lag(_sort_key()).over(file_window) >= _sort_key())
            .groupBy(_FILE_KEY)
            .agg(
                F.max("descends").alias("unsorted"),
                F.min(_sort_key()).alias("first"),
                F.max(_sort_key()).alias("last"),
            )
        )
        starts_outside, ends_outside = (
            self.regions.number_of(col(bound).row_key) != col("region")
            for bound in ("first", "last")
        )
        region_window = Window.partitionBy("family", "region").orderBy("first")
        error = (
            when(col("unsorted"), "is out of key order")
            .when(starts_outside | ends_outside, "crosses a region boundary")
            .when(
                lag("last").over(region_window) >= col("first"), "overlaps another file"
            )
        )
        violation = (
            files.select(*_FILE_KEY, error.alias("fault"))
            .dropna(subset="fault")
            .first()
        )
        if violation is not None:
            family, region, file, msg = violation
            raise IntegrityError(
                f"{self.path}: family {family!r}, region {region}: {file} {msg}"
            )

    def inventory(self) -> DataFrame:
        """Return summary statistics for each family and region."""
        by_row_key = self.cells().groupBy("family", "region", "row_key")
        return (
            by_row_key.agg(
                count("*").alias("versions"),
                F.min("ts").alias("min_ts"),
                F.max("ts").alias("max_ts"),
                F.sum(byte_size("value")).alias("value_bytes"),
            )
            .groupBy(
                "family", self.regions.start_of(col("region")).alias("region_start")
            )
            .agg(
                F.sum("versions").alias("version_count"),
                count("*").alias("row_count"),
                F.min("row_key").alias("first_key"),
                F.max("row_key").alias("last_key"),
                F.min("min_ts").alias("min_ts"),
                F.max("max_ts").alias("max_ts"),
                F.sum("value_bytes").alias("value_bytes"),
            )
        )

    def load_into(self, table: CellTable) -> Load:
        """Attach the files as a table's latest load. No cell value is read, moved or rewritten."""
        if table.binary != self.binary:
            raise TableError(
                f"only one of {self.path} and {table.path} holds binary cells"
            )
        return table.attach(self.path)


def read_bulk(spark: SparkSession, path: str) -> DataFrame:
    """Read the cell versions from a bulk output directory; see ``BulkOutput.cells``."""
    return BulkOutput(spark, path).cells()


def _sort_key() -> Column:
    return struct("row_key", "qualifier", bitwise_not("ts").alias("age"))


def _sorted_run_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep only the first and last row of each sorted run in a batch, to reduce shuffle size."""
    for batch in batches:
        if batch.num_rows < 3:
            yield batch
            continue
        previous, current = batch[:-1], batch[1:]
        is_sorted = pc.greater(previous["ts"], current["ts"])
        for name in ("qualifier", "row_key"):
            left, right = previous[name], current[name]
            is_sorted = pc.if_else(
                pc.equal(left, right), is_sorted, pc.less(left, right)
            )
        for name in _FILE_KEY:
            is_sorted = pc.and_(is_sorted, pc.equal(previous[name], current[name]))
        is_boundary = pc.invert(pc.and_(is_sorted[:-1], is_sorted[1:]))
        yield batch.filter(
            pa.concat_arrays([pa.array([True]), is_boundary, pa.array([True])])
        )
