"""Tests for bulk output: file layout, verification and loading."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from cellmill import (
    BadRecordError,
    BulkOutput,
    ImportOptions,
    ImportReport,
    IntegrityError,
    Regions,
    TableError,
    create_table,
    read_bulk,
    run_import,
    write_bulk,
)
from tests.helpers import CELLS_SCHEMA, make_arrow_table, make_df, rows_of, write_files

REGIONS = Regions(["😀", "h", "ｚ"])


def test_regions_follow_byte_order(spark):
    keys = make_df(spark, zip(["", "Z", "h", "é", "ｚ", "😀"]), "row_key string")
    start_keys = keys.select(
        "row_key", REGIONS.start_of(REGIONS.number_of(col("row_key")))
    )
    assert dict(rows_of(start_keys)) == {
        "": "",
        "Z": "",
        "h": "h",
        "é": "h",
        "ｚ": "ｚ",
        "😀": "😀",
    }


def test_files_are_sorted_disjoint_and_within_one_region(spark, tmp_path):
    rng = random.Random(4)
    keys = ["", "a", "b", "hot", "hot", "hot", "ｚz", "😀"]
    cells = {
        (rng.choice(keys), "", str(rng.randrange(99)), n % 5, "v") for n in range(2000)
    }
    writes = make_df(spark, cells, CELLS_SCHEMA).withColumn("family", lit("007"))
    write_bulk(writes, str(tmp_path / "out"), REGIONS, num_ranges=8).verify()

    total = 0
    for region, expected_keys in enumerate([{"", "a", "b"}, {"hot"}, {"ｚz"}, {"😀"}]):
        paths = (tmp_path / "out" / "family=007" / f"region={region}").glob("*.parquet")
        files = sorted(
            [(row["row_key"], row["qualifier"], -row["ts"]) for row in rows]
            for rows in (pq.ParquetFile(path).read().to_pylist() for path in paths)
        )
        region_cells = [cell for file in files for cell in file]
        assert region_cells == sorted(region_cells)
        assert {key for key, _, _ in region_cells} == expected_keys
        assert max(map(len, files)) < len(cells) / 4
        total += len(region_cells)
    assert total == len(cells)


@pytest.mark.parametrize(
    ("keys", "fault"),
    [
        ("fe", "out of key order"),
        ("ex", "crosses a region boundary"),
        ("b", "overlaps"),
    ],
)
def test_verify_detects_invalid_file(spark, tmp_path, keys, fault):
    writes = make_df(spark, [(key, "f", "q", 1, "v") for key in "ac"], CELLS_SCHEMA)
    output = write_bulk(writes, str(tmp_path / "out"), REGIONS, num_ranges=1)
    # Add a synthetic file that is deliberately invalid.
    invalid_cells = make_arrow_table(
        [(key, "f", "q", 1, "v") for key in keys], CELLS_SCHEMA
    ).drop(["family"])
    pq.write_table(
        invalid_cells, Path(output.path) / "family=f" / "region=0" / "stray.parquet"
    )
    with pytest.raises(IntegrityError, match=fault):
        output.verify()


def test_bulk_import_does_not_modify_table_until_loaded(spark, tmp_path):
    table = create_table(spark, str(tmp_path / "table"), ["f", "g"], binary=True)
    folder = write_files(tmp_path / "in", {"a": b"\xff\t1\t2\nbad\xfe\n\xff\t3\n"})
    options = ImportOptions("HBASE_ROW_KEY,f,g", ts=1, binary=True)
    path = str(tmp_path / "out")
    report = run_import(spark, folder, options, table, bulk_path=path, regions=REGIONS)
    assert report == ImportReport(record_count=3, bad_count=1, cell_count=3)
    assert table.loads() == []
    assert rows_of(read_bulk(spark, path), "family", "region") == [("f", 3), ("g", 3)]

    output = BulkOutput(spark, path)
    assert rows_of(output.rejects(), "position", "record") == [(11, b"bad\xfe")]
    assert output.load_into(table) == output.load_into(table)
    assert rows_of(table.scan(), "row_key", "value") == [
        (b"\xff", b"2"),
        (b"\xff", b"3"),
    ]
    with pytest.raises(TableError, match="exists already"):
        run_import(spark, folder, options, bulk_path=path)


def test_failed_import_output_cannot_be_opened(spark, tmp_path):
    folder = write_files(tmp_path / "in", {"a": "k\t1\nbad"})
    path = str(tmp_path / "out")
    with pytest.raises(BadRecordError):
        run_import(
            spark, folder, ImportOptions("HBASE_ROW_KEY,f", strict=True), bulk_path=path
        )
    with pytest.raises(TableError, match="complete"):
        BulkOutput(spark, path)
