"""Tests for scratch folders, the journal and settings tables."""

import pytest

from cellmill import CellmillError, TableError
from cellmill.runtime import session
from cellmill.runtime.storage import exists, write_json_atomic, read_json
from cellmill.runtime.workspace import scratch_folder, get_shared_root
from cellmill.tables.journal import Journal
from cellmill.tables.loads import MAX_OPEN_FILES, unsorted_writes


def test_scratch_folder_cleanup_preserves_other_folders(spark):
    with scratch_folder(spark, "kept") as outer_dir:
        with pytest.raises(ZeroDivisionError), scratch_folder(
            spark, "kept"
        ) as inner_dir:
            write_json_atomic(spark, f"{inner_dir}/note.json", 1)
            raise ZeroDivisionError
        assert inner_dir.startswith(get_shared_root(spark))
        assert exists(spark, outer_dir) and not exists(spark, inner_dir)


def test_concurrent_writer_cannot_overwrite_journal_entry(spark, tmp_path, monkeypatch):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    first_writer.append({"by": "first"})
    monkeypatch.setattr(second_writer, "count", lambda: 0)
    with pytest.raises(TableError, match="another process"):
        second_writer.append({"by": "second"})
    assert read_json(spark, f"{tmp_path}/_journal/0000000000.json") == {"by": "first"}


def test_collect_settings_enforces_row_limit(spark, setting):
    setting(session.MAX_SETTINGS_ROWS, 5)
    assert len(session.collect_settings(spark.range(7), max_rows=7)) == 7
    assert len(session.collect_settings(spark.range(5))) == 5
    with pytest.raises(CellmillError, match="at most 5"):
        session.collect_settings(spark.range(6))


def test_writer_config_is_restored_only_after_last_concurrent_load(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(config_key)
    first_context = unsorted_writes(spark)
    first_context.__enter__()
    with unsorted_writes(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == str(MAX_OPEN_FILES)
    assert spark.conf.get(config_key) == original_value
