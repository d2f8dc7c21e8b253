"""Tests for table creation, upserts, copies, backups and compaction."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from cellmill import (
    CellTable,
    Family,
    ImportOptions,
    IntegrityError,
    PurgeReport,
    Regions,
    TableError,
    adopt_table,
    copy_table,
    create_table,
    drop_table,
    export_table,
    purge_table,
    restore_table,
    retired_folders,
    write_bulk,
)
from cellmill.model import CELL_COLUMNS, build_ddl_schema
from cellmill.operators import joins
from cellmill.operators.mapping import positional_mapper
from cellmill.operators.reads import get_as_of, get_rows, numbered_scan, scan_rows
from cellmill.operators.regions import compare_range_digests
from cellmill.operators.versions import value_periods
from cellmill.plans.importing import load_mutations
from cellmill.plans.reconciliation import reconcile
from cellmill.plans.text_export import export_text, read_text_export
from cellmill.runtime import storage, workspace
from cellmill.tables.maintenance import compact_table, last_load_id, rollback_load
from tests.helpers import (
    CELLS_SCHEMA,
    WRITES_SCHEMA,
    with_read_counter,
    make_df,
    physical_plan,
    rows_of,
    write_files,
)


@pytest.fixture
def table(spark, tmp_path):
    return create_table(
        spark, str(tmp_path / "a table"), [Family("f", max_versions=2), "007", ""]
    )


def append_cells(table, *cells):
    return table.append(make_df(table.spark, cells, CELLS_SCHEMA).coalesce(1))


def test_scan_returns_latest_version_by_timestamp_then_load_id(table):
    append_cells(
        table,
        ("k", "f", "a", 10, "1"),
        ("k", "f", "b", 10, "2"),
        ("k", "f", "c", 10, "9"),
    )
    append_cells(table, ("k", "f", "a", 20, "3"), ("k", "f", "c", 10, ""))
    append_cells(table, ("k", "f", "a", 5, "4"))
    assert [
        tuple(row)[2:] for row in table.scan("load_id", ordered=True).collect()
    ] == [
        ("a", 20, "3", 2),
        ("b", 10, "2", 1),
        ("c", 10, "", 2),
    ]


def test_drop_removes_table_without_deleting_data_files(spark, table):
    append_cells(table, ("k", "f", "a", 1, "old"))
    with pytest.raises(TableError, match="already"):
        create_table(spark, table.path, ["g"])
    assert drop_table(spark, table.path) and not drop_table(spark, table.path)
    with pytest.raises(TableError, match="no table"):
        CellTable(spark, table.path)
    recreated = create_table(spark, table.path, ["g"])
    with pytest.raises(TableError, match="dropped"):
        table.scan()
    assert (list(recreated.families), recreated.scan().count()) == (["g"], 0)
    (retired_folder,) = recreated.retired_folders()
    assert list(Path(retired_folder.removeprefix("file:")).rglob("*.parquet"))


def list_data_files(folder):
    return sorted(Path(folder.removeprefix("file:")).rglob("*.parquet"))


def test_purge_deletes_only_files_written_by_table(spark, tmp_path):
    adopted_path = str(tmp_path / "writes")
    bulk_path = str(tmp_path / "table" / "batch=bulk")
    writes_df = make_df(spark, [("k", "f", "a", 1, "x", 1)], WRITES_SCHEMA)
    writes_df.write.parquet(adopted_path)
    table = adopt_table(spark, str(tmp_path / "table"), adopted_path)
    write_bulk(writes_df, bulk_path).load_into(table)
    external_files = list_data_files(str(tmp_path))
    append_cells(table, ("l", "f", "a", 1, "own"))
    assert purge_table(spark, table.path) == PurgeReport([], 0, [])

    drop_table(spark, table.path)
    (retired_folder,) = table.retired_folders()
    size_bytes = sum(file.stat().st_size for file in list_data_files(retired_folder))
    assert purge_table(spark, table.path) == PurgeReport(
        [retired_folder], size_bytes, []
    )
    assert list_data_files(str(tmp_path)) == external_files
    assert purge_table(spark, table.path) == PurgeReport([], 0, [])
    assert create_table(spark, table.path, ["f"]).scan().count() == 0


def test_purge_skips_live_loads_and_loads_from_other_processes(
    spark, table, monkeypatch
):
    append_cells(table, ("k", "f", "a", 1, "earlier"))
    monkeypatch.setattr(workspace, "_own_folders", set())
    append_cells(table, ("l", "f", "a", 1, "now"))
    compact_table(table)
    report = purge_table(spark, table.path)
    assert len(report.removed) == len(report.left) == 1
    assert retired_folders(spark, table.path) == report.left and list_data_files(
        report.left[0]
    )
    assert rows_of(table.scan(), "value") == [("earlier",), ("now",)]


def test_retired_folders_avoids_per_load_filesystem_calls(spark, table, monkeypatch):
    first_load = append_cells(table, ("k", "f", "a", 1, "x"))
    root = Path(table.path.removeprefix("file:"))
    loads = [replace(first_load, folder=f"batch={i}") for i in range(80)]
    for load in loads:
        # Placeholder file; its contents are never read.
        write_files(root / load.cells_folder / "family=f", {"cells.parquet": "x"})
        table.commit(load)
    replaced_folders = [load.cells_folder for load in loads[1:]]
    table.commit(
        replace(
            first_load, folder="batch=last", cell_count=0, replaces=replaced_folders
        )
    )
    calls, hadoop_path = [], storage.hadoop_path
    monkeypatch.setattr(
        storage, "hadoop_path", lambda *args: calls.append(args) or hadoop_path(*args)
    )
    assert table.retired_folders() == sorted(
        f"{table.path}/{folder}" for folder in replaced_folders
    )
    assert len(calls) < 30
    assert CellTable(spark, table.path).live_loads() == [first_load, loads[0]]


def test_retired_folders_includes_incomplete_loads(spark, tmp_path):
    root = tmp_path / "100% [a] {table}"
    assert retired_folders(spark, str(root)) == []
    table = create_table(spark, str(root), ["f"])
    assert table.retired_folders() == []
    # Simulate files left behind by two incomplete writes.
    write_files(root / "batch=a/_temporary/0/_temporary/attempt", {"cells.parquet": ""})
    write_files(root / "batch=b/part=cells/family=f", {"cells.parquet": "x"})
    expected_folders = ["batch=a/_temporary", "batch=b/part=cells"]
    assert table.retired_folders() == [
        f"{table.path}/{folder}" for folder in expected_folders
    ]


def test_append_rejects_invalid_cells_and_leaves_no_data(table):
    with pytest.raises(TableError, match="aren't declared"):
        append_cells(table, ("k", "f", "a", 1, "x"), ("k", "F", "a", 1, "x"))
    with pytest.raises(TableError, match="null"):
        append_cells(table, ("k", "f", "a", 1, None))
    with pytest.raises(TableError, match="binary"):
        table.append(
            make_df(
                table.spark,
                [(b"k", "f", "a", 1, b"x")],
                build_ddl_schema(CELL_COLUMNS, True),
            )
        )
    assert table.writes().count() == 0
    assert list_data_files(table.path) == []


def test_get_rows_supports_arbitrary_qualifiers(spark, table):
    append_cells(table, ("k", "f", "a.b c", 1, "x"), ("l", "007", "", 1, "y"))
    requests_df = make_df(spark, enumerate("klm"), "request_id long, row_key string")
    actual = rows_of(get_rows(table.writes(), requests_df, ["f:a.b c"]))
    assert actual == [(0, "k", True, "x"), (1, "l", True, None), (2, "m", False, None)]


def test_get_rows_disambiguates_colliding_column_names(spark):
    columns = ["a_b:c", "a:b_c", "row:key", "m:title", "m:Title", "found", ":salt"]
    cells = [("k", *name.partition(":")[::2], 1, name) for name in columns]
    requests_df = make_df(spark, [(1, "k")], "request_id long, row_key string")
    result_df = get_rows(make_df(spark, cells, CELLS_SCHEMA), requests_df, columns)
    assert (
        result_df.columns[3:]
        == "a_b_c a_b_c_2 row_key_2 m_title m_Title_2 found_2 _salt".split()
    )
    assert rows_of(result_df) == [(1, "k", True, *columns)]


def test_get_pushes_down_key_filter(spark, table):
    cells = [(key, "f", "a", 2, "new") for key in ("", "it's\\", "k", "other")]
    append_cells(table, ("k", "f", "a", 1, "old"), *cells)
    keys = ["k", "it's\\", "", None, "missing"]
    for lookup_keys in keys, make_df(spark, zip(keys), "row_key string"):
        assert (
            "In(row_key, ["
            in physical_plan(table.get(lookup_keys)).split("PushedFilters")[1]
        )
        assert rows_of(table.get(lookup_keys)) == cells[:3]
    assert (rows_of(table.get("other")), rows_of(table.get([]))) == (cells[3:], [])


def test_get_with_many_keys_prefilters_before_shuffle(spark, table, monkeypatch):
    for limit, value in {
        "PUSHED_KEYS": 5,
        "FILTER_WORDS": 8,
        "BROADCAST_BYTES": 0,
    }.items():
        monkeypatch.setattr(joins, f"MAX_{limit}", value)
    append_cells(table, *((str(i), "f", "a", 1, "x") for i in range(2000)))
    keys_df = spark.range(0, 2000, 40).selectExpr("string(id) AS row_key")
    assert 50 < joins.prefilter_by_keys(table.writes(), keys_df).count() < 250
    assert rows_of(table.get(keys_df), "row_key") == rows_of(keys_df)


@pytest.mark.parametrize("read", [get_as_of, numbered_scan, scan_rows, value_periods])
def test_ordered_reads_scan_the_table_once(spark, read):
    cells = [(key, "f", "a", ts, str(ts)) for key in "kl" for ts in range(20)]
    writes_df, read_counter = with_read_counter(make_df(spark, cells, CELLS_SCHEMA))
    requests_df = make_df(
        spark, [(1, "k", 5)], "request_id long, row_key string, as_of long"
    )
    assert read(writes_df, *[requests_df] * (read is get_as_of)).collect()
    assert read_counter.value == len(cells)


@pytest.mark.parametrize(
    ("changed", "flagged"),
    [
        ([("57x", "f", "a", 1, "v")], []),
        ([("57x", "f", "a", 1, "w")], [("5", "57")]),
        ([("57x", "f", "a", 2, "v")], [("5", "57")]),
        ([], [("5", "57")]),
    ],
    ids=["equal", "value", "stamp", "missing"],
)
def test_digests_flag_only_mismatched_ranges(spark, changed, flagged):
    cells = [(f"{i:03}", "f", "a", 1, "v") for i in range(1000)]
    source_df = make_df(spark, [*cells, ("57x", "f", "a", 1, "v")], CELLS_SCHEMA)
    replica_df = make_df(
        spark, [*changed, *cells[::-1], ("000", "f", "a", 0, "old")], CELLS_SCHEMA
    )
    ranges = compare_range_digests(
        source_df, replica_df, Regions(["5"]), prefix_chars=2
    ).collect()
    assert len(ranges) == 100
    assert [row[:2] for row in ranges if not row.in_step] == flagged


def test_scan_prunes_family_partitions_and_pushes_down_key_filter(table):
    append_cells(table, ("k", "f", "a", 1, "x"), ("k", "007", "a", 1, "y"))
    filtered_df = table.scan().filter("family = '007' AND row_key = 'k'")
    scan_plan = physical_plan(filtered_df).split("FileScan")[1]
    assert "EqualTo(row_key,k)" in scan_plan
    assert "= 007)" in scan_plan.split("PartitionFilters")[1]


def test_copy_and_restore_preserve_latest_cells_and_families(spark, table, tmp_path):
    cells = [
        ("", "", "", -1, ""),
        ("k\n", "007", "Q", 2, " a#\t"),
        ("k\n", "007", "q", 3, "ż"),
    ]
    append_cells(table, ("k\n", "007", "q", 1, "older"), *cells)
    backup_path = str(tmp_path / "backup")
    export_table(table, backup_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_table(table, backup_path)
    restored = restore_table(spark, backup_path, str(tmp_path / "restored"))
    restore_table(spark, backup_path, restored)
    copied = copy_table(table, str(tmp_path / "copy"))
    assert rows_of(restored.scan()) == rows_of(copied.scan()) == cells
    assert restored.families == copied.families == table.families


def test_export_can_include_all_versions_in_time_range(spark, table, tmp_path):
    append_cells(table, *(("k", "f", "a", ts, str(ts)) for ts in range(5)))
    backup_path = str(tmp_path / "backup")
    export_table(table, backup_path, col("ts").between(1, 3), all_versions=True)
    assert rows_of(spark.read.parquet(backup_path), "ts") == [(1,), (2,), (3,)]


def test_compaction_is_atomic_and_retains_max_versions(spark, table, monkeypatch):
    append_cells(table, *(("k", "f", "a", ts, "first") for ts in (1, 2, 3)))
    append_cells(table, ("k", "f", "a", 3, "again"))

    def fail_commit(_):
        raise ConnectionError("the job was killed")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(table, "commit", fail_commit)
        compact_table(table)
    assert CellTable(spark, table.path).writes().count() == 4

    for _ in range(2):
        compact_table(table)
        retained_versions = rows_of(table.writes(), "ts", "value", "load_id")
        assert retained_versions == [(2, "first", 1), (3, "again", 2)]
    # Retired folders: two loads, the failed compaction and the first successful compaction.
    assert (len(table.live_loads()), len(table.retired_folders())) == (1, 4)


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_compacted_table_scans_without_shuffle_and_accepts_appends(
    table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    append_cells(
        table, *((key, "f", "a", ts, f"old {ts}") for key in "jkl" for ts in (1, 2))
    )
    compact_table(table)
    assert "Exchange" not in physical_plan(table.scan())
    append_cells(
        table,
        ("k", "f", "a", 2, "new"),
        ("l", "f", "a", 0, "stale"),
        ("m", "f", "a", 0, "added"),
    )
    actual = rows_of(table.scan(), "row_key", "value")
    assert actual == [("j", "old 2"), ("k", "new"), ("l", "old 2"), ("m", "added")]
    assert table.scan(all_versions=True).count() == 8


def test_rollback_removes_one_load_and_preserves_adopted_files(spark, tmp_path):
    source_path = str(tmp_path / "writes")
    make_df(
        spark, [("k", "f", "a", 1, f"v{n}", n) for n in (3, 7, 7)], WRITES_SCHEMA
    ).write.parquet(source_path)
    table = adopt_table(spark, str(tmp_path / "table"), source_path)
    assert (
        append_cells(table, ("k", "f", "a", 1, "mistake")).load_id
        == last_load_id(table)
        == 8
    )
    rollback_load(table, 8)
    assert rows_of(table.writes(), "value") == [("v3",), ("v7",), ("v7",)]
    rollback_load(table, last_load_id(table))
    assert rows_of(CellTable(spark, table.path).writes(), "value", "load_id") == [
        ("v3", 3)
    ]
    assert spark.read.parquet(source_path).count() == 3


def test_reconciliation_detects_cells_missing_from_source(spark, table):
    records_df = make_df(
        spark, [(1, 5, "k\t1")], "source_id long, ts long, record string"
    )
    mutations = positional_mapper(records_df, ImportOptions("HBASE_ROW_KEY,f"))
    load_mutations(table, mutations)
    append_cells(table, ("stray", "f", "a", 1, "x"))
    with pytest.raises(IntegrityError):
        reconcile(mutations, table)


def test_text_export_rejects_rows_that_cannot_round_trip(spark, tmp_path):
    rows = {
        "#ok": ("1", "."),
        "short": ("", None),
        "gap": (None, "2"),
        "runs on": ("1.", "2"),
    }
    rows |= {"inside": ("a###b", None), "ends": ("1", "2#")}
    cells = [
        (key, "f", qualifier, 1, value)
        for key, values in rows.items()
        for qualifier, value in zip("ab", values)
        if value is not None
    ]
    options = ImportOptions("f:a,HBASE_ROW_KEY,f:b", record_sep="###", field_sep="...")
    export_text(make_df(spark, cells, CELLS_SCHEMA), str(tmp_path / "out"), options)
    result_df = read_text_export(spark, str(tmp_path / "out"), options)
    assert rows_of(result_df.filter("exported"), "record") == [
        ("...short",),
        ("1...#ok....",),
    ]
    assert result_df.count() == len(rows)
