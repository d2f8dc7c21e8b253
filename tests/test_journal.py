"""Tests for the journal, which stores one JSON file per entry and reads them with Spark."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cellmill.tables.journal import Journal
from tests.helpers import physical_plan, rows_of, write_files

ENTRY_SCHEMA = "number bigint"


def write_entries(spark, path, numbers):
    for number in numbers:
        Journal(spark, path).append({"number": number})


@pytest.mark.parametrize("count", [0, 4, 5, 14, 130])
def test_each_entry_is_one_file_read_by_json_source(spark, tmp_path, count):
    write_entries(spark, str(tmp_path), range(count))
    entries = Journal(spark, str(tmp_path)).entries(ENTRY_SCHEMA)
    assert len(list(tmp_path.glob("_journal/*.json"))) == count
    assert rows_of(entries) == [(number, number) for number in range(count)]
    assert ("Scan json" in physical_plan(entries)) == bool(count)


def test_unrelated_files_and_open_readers_do_not_affect_entries(spark, tmp_path):
    path = str(tmp_path)
    write_entries(spark, path, range(6))
    reader = Journal(spark, path)
    assert reader.entries(ENTRY_SCHEMA).count() == 6
    # Synthetic files that the journal should ignore.
    unrelated_files = {
        "0000000000.bundle.json": '[{"number": 0}]',
        "0000000006.json.1.draft": "{",
    }
    write_files(tmp_path / "_journal", unrelated_files)
    write_entries(spark, path, range(6, 14))
    for journal in reader, Journal(spark, path):
        assert rows_of(journal.entries(ENTRY_SCHEMA)) == [
            (number, number) for number in range(14)
        ]


def test_corrupt_entry_fails_the_read(spark, tmp_path, setting):
    setting("spark.sql.files.ignoreCorruptFiles", "true")
    # Synthetic entry with deliberately truncated JSON.
    write_files(tmp_path / "_journal", {"0000000000.json": '{"number": '})
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        Journal(spark, str(tmp_path)).entries(ENTRY_SCHEMA).collect()
