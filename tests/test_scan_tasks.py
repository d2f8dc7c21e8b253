"""Tests for how table scans partition cells across tasks."""

from pyspark.sql.functions import expr, spark_partition_id

from cellmill import create_table
from cellmill.tables.table import adopt_table
from tests.helpers import physical_plan, rows_of

CELL_COUNT = 3_000_000


def generate_cells(spark, num_partitions):
    return spark.range(0, CELL_COUNT, 1, num_partitions).selectExpr(
        "string(id div 10) AS row_key",
        "'f' AS family",
        "string(id % 10) AS qualifier",
        "1L AS ts",
        "string(hash(id)) AS value",
    )


def assert_read_in_small_partitions(spark, table):
    writes = table.writes()
    partition_sizes = [
        count for _, count in writes.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == CELL_COUNT
    assert max(partition_sizes) <= CELL_COUNT / 3
    assert writes.sparkSession is spark
    assert spark.conf.get("spark.sql.files.minPartitionNum") == "1"
    row_cells = table.scan().filter("row_key = '7'")
    assert "EqualTo(row_key,7)" in physical_plan(row_cells)
    assert rows_of(row_cells, "qualifier") == [(str(number),) for number in range(10)]


def test_large_single_file_load_is_partitioned_by_cell_count(spark, tmp_path, setting):
    setting("spark.sql.files.minPartitionNum", 1)
    table = create_table(spark, str(tmp_path / "table"), ["f"])
    table.append(generate_cells(spark, 1))
    assert_read_in_small_partitions(spark, table)


def test_adopted_table_is_partitioned_by_cell_count(spark, tmp_path, setting):
    setting("spark.sql.files.minPartitionNum", 1)
    writes_dir = str(tmp_path / "writes")
    generate_cells(spark, 8).withColumn("load_id", expr("1L")).write.parquet(writes_dir)
    assert_read_in_small_partitions(
        spark, adopt_table(spark, str(tmp_path / "table"), writes_dir)
    )
