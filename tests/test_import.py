"""End-to-end import tests, from input files to table cells."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, upper, when

from cellmill import (
    BadRecordError,
    BulkOutput,
    CellTable,
    ImportOptions,
    ImportReport,
    TableError,
    create_table,
    from_source,
    read_records,
    run_import,
)
from cellmill.__main__ import main
from cellmill.operators.mapping import positional_mapper, to_cells_and_rejects
from cellmill.plans.feeds import Feed, import_feeds
from cellmill.plans.importing import map_records
from cellmill.plans.quarantine import replay_quarantine
from cellmill.plans.resumable import import_in_loads
from cellmill.tables.maintenance import compact_table, rollback_load
from tests.helpers import (
    with_read_counter,
    make_df,
    physical_plan,
    rows_of,
    collect_task_metrics,
    write_files,
)

PAIRS_OPTIONS = ImportOptions(
    "HBASE_ROW_KEY,f:a,f:b", record_sep="#", field_sep=".", ts=10
)


@pytest.fixture
def table(spark, tmp_path):
    return create_table(spark, str(tmp_path / "table"), ["f"])


def values(table):
    return rows_of(table.scan(), "row_key", "qualifier", "value")


@pytest.mark.parametrize(
    ("record_sep", "field_sep"), [("#", "$"), ("###", "$$$"), ("#", "...")]
)
def test_newlines_are_preserved_with_custom_separators(
    spark, tmp_path, table, record_sep, field_sep
):
    records = [("one", "x\ny", "z\n"), ("two", "2"), ("\nthree", "\n3", "end\n")]
    folder = write_files(
        tmp_path / "in", {"a": record_sep.join(map(field_sep.join, records))}
    )
    options = replace(PAIRS_OPTIONS, record_sep=record_sep, field_sep=field_sep)
    assert run_import(spark, folder, options, table.path) == ImportReport(3, 0, 5, 1)
    assert values(table) == [
        *(("\nthree", "a", "\n3"), ("\nthree", "b", "end\n")),
        *(("one", "a", "x\ny"), ("one", "b", "z\n"), ("two", "a", "2")),
    ]


def test_labels_are_stripped_from_values_but_not_from_keys(spark, tmp_path, table):
    folder = write_files(
        tmp_path / "in", {"a": "ID 1\nTAGS x y\nNOTE\n\nID 2\nTAGS\n\n"}
    )
    options = replace(PAIRS_OPTIONS, record_sep="\n\n", field_sep="\n", strip_until=" ")
    run_import(spark, folder, options, table)
    assert values(table) == [("ID 1", "a", "x y"), ("ID 1", "b", ""), ("ID 2", "a", "")]


def test_bad_records_are_skipped_counted_and_logged(spark, tmp_path, table):
    folder = write_files(tmp_path / "in", {"a": "k.1#é##l.1.2.3"})
    assert run_import(spark, folder, PAIRS_OPTIONS, table) == ImportReport(4, 3, 1, 1)
    assert values(table) == [("k", "a", "1")]
    source = f"file:{folder}/a"
    assert rows_of(table.rejects(), "source", "position", "ts", "reason", "record") == [
        (source, 7, 10, "No delimiter", "é"),
        (source, 8, 10, "No delimiter", ""),
        (source, 15, 10, "Excessive columns", "l.1.2.3"),
    ]


@pytest.mark.parametrize("chunk_bytes", [4, 1000])
def test_positions_use_raw_byte_offsets_for_invalid_utf8(
    spark, tmp_path, table, chunk_bytes
):
    # The invalid UTF-8 bytes are deliberate test data.
    folder = write_files(tmp_path / "in", {"a": b"k.\xfe\xff#b\xe9d#l.1"})
    run_import(spark, folder, replace(PAIRS_OPTIONS, chunk_bytes=chunk_bytes), table)
    assert values(table) == [("k", "a", "\ufffd\ufffd"), ("l", "a", "1")]
    assert table.rejects().select("position", "record").toArrow().to_pylist() == [
        {"position": 9, "record": "b\ufffdd"}
    ]


def test_failed_strict_import_leaves_table_unchanged(spark, tmp_path, table):
    folder = write_files(tmp_path / "in", {"a": "k.1#" * 50, "b": "k.1#l"})
    with pytest.raises(BadRecordError, match='No delimiter at .*/b","position":5'):
        run_import(spark, folder, replace(PAIRS_OPTIONS, strict=True), table)
    assert (table.loads(), values(table)) == ([], [])


def test_invalid_target_is_rejected_before_reading(spark, tmp_path, table):
    missing_path = str(tmp_path / "nowhere")
    with pytest.raises(TableError, match="no table"):
        run_import(spark, missing_path, PAIRS_OPTIONS, str(tmp_path / "other"))
    with pytest.raises(TableError, match="aren't declared"):
        run_import(spark, missing_path, ImportOptions("HBASE_ROW_KEY,F:a"), table)
    with pytest.raises(TableError, match="binary"):
        run_import(spark, missing_path, replace(PAIRS_OPTIONS, binary=True), table)


@pytest.mark.parametrize("reader", ["exact", "text"])
def test_timestamp_ties_resolve_to_last_file_record_and_field(
    spark, tmp_path, table, reader
):
    folder = write_files(tmp_path / "in", {"1": "pad.0#k.9", "2": "k.8#k.7#l.6.5"})
    run_import(
        spark,
        folder,
        replace(PAIRS_OPTIONS, columns="HBASE_ROW_KEY,f,f", reader=reader),
        table,
    )
    assert values(table) == [("k", "", "7"), ("l", "", "5"), ("pad", "", "0")]


def test_import_plan_has_no_shuffle_or_python_udfs(spark, tmp_path):
    folder = write_files(tmp_path, {"a": "key.value#" * 100_000})
    mutations = map_records(read_records(spark, folder, PAIRS_OPTIONS), PAIRS_OPTIONS)
    plan = physical_plan(to_cells_and_rejects(mutations))
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_timestamp_and_strict_mode_apply_to_custom_mapper(spark, table):
    def reject_lowercase_keys(records, options):
        mapped = positional_mapper(records, options)
        return mapped.withColumn(
            "reason", when(upper("row_key") != col("row_key"), "Lower")
        )

    records = from_source(
        make_df(spark, [("K.1",), ("k.2",), (None,)], "line string"), "line"
    )
    assert (
        run_import(
            spark, records, PAIRS_OPTIONS, table, mapper=reject_lowercase_keys
        ).bad_count
        == 1
    )
    assert rows_of(table.scan()) == [("K", "f", "a", 10, "1")]
    with pytest.raises(BadRecordError, match="Lower"):
        run_import(
            spark,
            records,
            replace(PAIRS_OPTIONS, strict=True),
            table,
            mapper=reject_lowercase_keys,
        )


def test_replay_loads_recoverable_records_and_keeps_others_quarantined(
    spark, tmp_path, table
):
    folder = write_files(tmp_path / "in", {"a": "k.1.2.3.4#k.5.6#hopeless"})
    report = run_import(spark, folder, PAIRS_OPTIONS, table)
    assert replay_quarantine(table, report.load_id, PAIRS_OPTIONS) == ImportReport(
        2, 1, 2, 2
    )
    assert values(table) == [("k", "a", "1"), ("k", "b", "2.3.4")]
    assert rows_of(table.rejects(), "position", "record") == [(24, "hopeless")]


def test_import_resumes_after_crash_before_commit(spark, tmp_path, table, monkeypatch):
    folder = write_files(
        tmp_path / "in", {f"{n}": f"k.{9 - n}#k{n}.x#bad" for n in range(9)}
    )
    original_commit = table.commit

    def fail_on_second_commit(load):
        if table.loads():
            raise ConnectionError("the job was killed")
        return original_commit(load)

    monkeypatch.setattr(table, "commit", fail_on_second_commit)
    with pytest.raises(ConnectionError):
        import_in_loads(table, folder, PAIRS_OPTIONS, loads=3)
    (committed_load,) = table.loads()

    reopened = CellTable(spark, table.path)
    assert import_in_loads(reopened, folder, PAIRS_OPTIONS, loads=3) == ImportReport(
        27, 9, 18, 1
    )
    assert import_in_loads(reopened, folder, PAIRS_OPTIONS, loads=5) == ImportReport(
        27, 9, 18, 1
    )
    assert reopened.loads()[0] == committed_load and len(reopened.loads()) == 3
    assert (reopened.writes().count(), reopened.rejects().count()) == (18, 9)
    assert values(reopened)[0] == ("k", "a", "1")


def test_resumed_import_includes_new_files_that_sort_before_loaded_files(
    spark, tmp_path, table
):
    folder = write_files(tmp_path / "in", {f"{n}_x": f"k{n}.v" for n in range(5, 10)})
    import_in_loads(table, folder, PAIRS_OPTIONS, loads=2, stop_after=1)
    write_files(tmp_path / "in", {"10_x [1]{a,b}* 100%": "k10.v"})
    assert import_in_loads(table, folder, PAIRS_OPTIONS, loads=2) == ImportReport(
        6, 0, 6, 1
    )
    assert values(table) == sorted((f"k{n}", "a", "v") for n in range(5, 11))


def test_resumed_import_reuses_original_timestamp(spark, tmp_path, table):
    folder = write_files(tmp_path / "in", {f"{n}_x": f"k.{n}" for n in range(7, 13)})
    options = replace(PAIRS_OPTIONS, ts=None, id_pattern=r"^(\d+)_")
    import_in_loads(table, folder, options, loads=3, stop_after=1)
    import_in_loads(CellTable(spark, table.path), folder, options, loads=3)
    assert rows_of(table.scan(all_versions=True), "value") == [("12",)]


@pytest.mark.parametrize("compacted", [False, True])
@pytest.mark.parametrize("way", ["in loads", "bulk"])
def test_same_input_is_reloaded_only_after_rollback(
    spark, tmp_path, table, way, compacted
):
    folder, bulk_path = write_files(tmp_path / "in", {"a": "k.1#bad"}), str(
        tmp_path / "bulk"
    )
    if way == "bulk":
        run_import(spark, folder, PAIRS_OPTIONS, bulk_path=bulk_path)

    def run_load():
        if way == "bulk":
            return BulkOutput(spark, bulk_path).load_into(table).load_id
        return import_in_loads(table, folder, PAIRS_OPTIONS, loads=1).load_id

    first_load_id = run_load()
    if compacted:
        compact_table(table)
    assert run_load() == first_load_id
    rollback_load(table, first_load_id)
    assert values(table) == []
    assert run_load() > first_load_id
    assert rows_of(table.writes(), "row_key", "value") == [("k", "1")]
    assert table.rejects().count() == (way == "in loads")


def test_feed_failures_are_isolated(spark, table):
    files = [
        (2, "good", 0, "k.good#bad"),
        (3, "strict", 0, "k.strict#bad"),
        (1, "late", 0, "k.z"),
    ]
    feeds = [
        Feed("strict", "t", replace(PAIRS_OPTIONS, strict=True)),
        Feed("homeless", "elsewhere", PAIRS_OPTIONS),
        Feed("good", "t", PAIRS_OPTIONS),
        Feed("late", "t", PAIRS_OPTIONS),
    ]
    schema = "file_id long, feed string, ts long, content string"
    files_df, read_counter = with_read_counter(make_df(spark, files, schema))
    outcomes = import_feeds(files_df, feeds, {"t": table}, at_once=1)
    assert read_counter.value == len(files)
    assert [outcome.status for outcome in outcomes] == [
        "failed",
        "refused",
        "loaded",
        "loaded",
    ]
    assert outcomes[2].report.bad_count == 1
    assert values(table) == [("k", "a", "good")]


def test_command_line(spark, tmp_path, capsys):
    table = str(tmp_path / "table")
    bulk_path = str(tmp_path / "bulk")
    folder = write_files(tmp_path / "in", {"a": "k...one###bad"})
    import_args = [
        "import",
        table,
        folder,
        "--columns=HBASE_ROW_KEY,f",
        "--record-sep=###",
    ]
    assert main(import_args) == 1
    assert main(["create", table, "f"]) == 0
    assert (
        main(["import", table, f"{folder}/missing", "--columns=HBASE_ROW_KEY,f"]) == 1
    )
    assert main([*import_args, "--field-sep=...", "--strict"]) == 1
    assert "No delimiter" in capsys.readouterr().err
    assert (
        main(
            [
                *import_args,
                "--field-sep=...",
                "--bulk-output",
                bulk_path,
                "--region-start=h",
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["bad_count"] == 1
    assert (
        main(["load-bulk", table, bulk_path])
        == main(["scan", table])
        == main(["count", table])
        == 0
    )
    assert "|one" in capsys.readouterr().out
    assert main(["get", table, "k", "unknown"]) == 0
    assert "|one" in capsys.readouterr().out
    assert (main(["drop", table]), main(["scan", table]), main(["retired", table])) == (
        0,
        1,
        0,
    )


def test_resume_peak_task_memory_does_not_scale_with_file_count(
    spark, tmp_path, setting
):
    setting("spark.sql.files.openCostInBytes", "128m")

    def measure_peak_memory(file_count):
        files = {f"{file_no}.dat": f"k{file_no}.v#" for file_no in range(file_count)}
        folder = write_files(tmp_path / f"in{file_count}", files)
        table = create_table(spark, str(tmp_path / f"table{file_count}"), ["f"])
        import_in_loads(table, folder, PAIRS_OPTIONS, loads=2, stop_after=1)
        tasks = collect_task_metrics(
            spark, lambda: import_in_loads(table, folder, PAIRS_OPTIONS, loads=2)
        )
        assert rows_of(table.writes(), "row_key") == sorted(
            (f"k{n}",) for n in range(file_count)
        )
        return max(task["Peak Execution Memory"] for task in tasks)

    cores = spark.sparkContext.defaultParallelism
    assert measure_peak_memory(20 * cores) < 2 * measure_peak_memory(2 * cores)


def write_task_peak_memory(spark, action):
    tasks = collect_task_metrics(spark, action)
    write_tasks = (task for task in tasks if task["Output Metrics"]["Records Written"])
    return {task["Peak Execution Memory"] for task in write_tasks}


def test_import_writes_without_buffering_cells(spark, tmp_path):
    options = ImportOptions("HBASE_ROW_KEY,f:a,g:b", record_sep="#", field_sep=".")
    table = create_table(spark, str(tmp_path / "table"), ["f", "g"])
    folder = write_files(tmp_path / "in", {"a": "k.1.2#bad#l.3.4#"})
    assert write_task_peak_memory(
        spark, lambda: run_import(spark, folder, options, table)
    ) == {0}
    assert values(table) == [
        ("k", "a", "1"),
        ("k", "b", "2"),
        ("l", "a", "3"),
        ("l", "b", "4"),
    ]
    assert rows_of(table.rejects(), "record") == [("bad",)]


def test_import_supports_more_families_than_concurrent_writers(spark, tmp_path):
    families = [f"f{number:02}" for number in range(40)]
    options = ImportOptions(",".join(["HBASE_ROW_KEY", *families]))
    table = create_table(spark, str(tmp_path / "table"), families)
    content = "\n".join("\t".join([key, *families]) for key in "kl")
    run_import(spark, write_files(tmp_path / "in", {"a": content}), options, table)
    actual = rows_of(table.scan(), "row_key", "family", "value")
    assert actual == [(key, family, family) for key in "kl" for family in families]


def test_replay_writes_without_buffering_cells(spark, tmp_path, table):
    report = run_import(
        spark, write_files(tmp_path / "in", {"a": "k.1.2.3#bad#"}), PAIRS_OPTIONS, table
    )
    peak_memory = write_task_peak_memory(
        spark, lambda: replay_quarantine(table, report.load_id, PAIRS_OPTIONS)
    )
    assert peak_memory == {0}
    assert values(table) == [("k", "a", "1"), ("k", "b", "2.3")]
    assert rows_of(table.rejects(), "record") == [("bad",)]
