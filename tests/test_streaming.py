"""Tests for exactly-once stream processing across restarts and crashes."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from cellmill import CellTable, ImportOptions, create_table, from_source
from cellmill.jobs import streams, streams_sql
from cellmill.sources.datasets import SCHEMAS
from cellmill.streaming.backfill import run_available_now
from cellmill.streaming.error_rates import read_error_rates, track_error_rates
from cellmill.streaming.folders import MAX_BATCH_BYTES
from cellmill.streaming.loading import stream_folder, stream_import
from cellmill.streaming.uploads import UploadRecordSink
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    make_df,
    rows_of,
    write_files,
)
from tests.odd_data import edge_case_datasets

OPTIONS = ImportOptions(
    "HBASE_ROW_KEY,f", record_sep="##", field_sep=".", chunk_bytes=12
)
BLOCKS_SCHEMA = "source_id long, block_no long, payload binary"


@pytest.fixture
def table(spark, tmp_path):
    return create_table(spark, str(tmp_path / "table"), ["f"])


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


@pytest.fixture(scope="module")
def scattered_dir(spark, tmp_path_factory):
    """Split each edge-case dataset across several files so every streaming run reads multiple files."""
    folder = tmp_path_factory.mktemp("scattered")
    for name, rows in edge_case_datasets().items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            path = folder / f"{name}.parquet" / f"{part}.parquet"
            pq.write_table(make_arrow_table(rows[part::3], SCHEMAS[name]), path)
    return str(folder)


class QueueStream:
    """A Parquet-backed streaming source that tests can append rows to."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.path = write_files(folder, {})
        self.schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self.path)

    def send(self, *rows):
        make_df(self.spark, rows, self.schema).coalesce(1).write.mode("append").parquet(
            self.path
        )


def test_stream_folder_ingests_small_and_large_files(spark, tmp_path, table, progress):
    start_ms = int(time.time() * 1000)
    input_dir = write_files(tmp_path / "inbox", {"b": "k.9##bad"})
    writer = stream_folder(input_dir, OPTIONS, table, progress)
    run_available_now(writer)
    write_files(tmp_path / "inbox", {"a": "l.1###m.2##k.3##worse##"})
    run_available_now(writer)
    run_available_now(writer)
    assert rows_of(table.scan(), "row_key", "value") == [
        ("#m", "2"),
        ("k", "3"),
        ("l", "1"),
    ]
    assert rows_of(table.rejects(), "position", "record") == [(8, "bad"), (23, "worse")]
    (first_ts,), (second_ts,) = rows_of(table.writes().select("ts").distinct())
    assert start_ms <= first_ts < second_ts


def test_files_are_ingested_regardless_of_age(spark, tmp_path, table, progress):
    input_dir = write_files(tmp_path / "inbox", {"first": "a.1"})
    run_available_now(stream_folder(input_dir, OPTIONS, table, progress))
    write_files(
        tmp_path / "inbox", {"fresh": "b.2", "moved in": "c.3", "ancient": "d.4"}
    )
    os.utime(f"{input_dir}/moved in", (0, time.time() - 30 * 86_400))
    os.utime(f"{input_dir}/ancient", (0, 0))
    for _ in range(2):
        run_available_now(stream_folder(input_dir, OPTIONS, table, progress))
    assert rows_of(table.writes(), "row_key") == [("a",), ("b",), ("c",), ("d",)]


def test_backlog_is_processed_in_bounded_batches(tmp_path, table, progress, setting):
    setting(MAX_BATCH_BYTES, 7)
    input_dir = write_files(tmp_path / "inbox", {str(n): f"{n}.v" for n in range(5)})
    run_available_now(stream_folder(input_dir, OPTIONS, table, progress))
    assert [load.cell_count for load in table.loads()] == [2, 2, 1]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (streams.stream_import_folder, streams_sql.TAGGED_TABLE),
        (streams.stream_upsert_records, streams_sql.LIBRARY_WITH_QUEUE),
        (streams.stream_replicate_table, streams_sql.REPLICATED_STANDBY),
        (streams.stream_bad_record_rates, streams_sql.HOURLY_BAD_RECORDS),
        (streams.stream_cut_uploads, streams_sql.CLOSED_UPLOAD_RECORDS),
    ],
    ids=["folder", "queue", "replica", "rates", "uploads"],
)
def test_jobs_match_reference_sql_with_small_batches(
    spark, scattered_dir, setting, job, sql
):
    setting(MAX_BATCH_BYTES, 1)
    setting("spark.sql.shuffle.partitions", 2)
    assert_matches_sql(job(spark, scattered_dir), sql, scattered_dir)


def test_batch_replay_after_crash_is_idempotent(
    spark, tmp_path, table, progress, monkeypatch
):
    queue = QueueStream(spark, tmp_path / "queue", "id long, ts long, record string")
    records = from_source(queue.stream, position="id", ts="ts")
    original_commit = table.commit

    def fail_after_commit(load):
        original_commit(load)
        raise ConnectionError("the job was killed")

    monkeypatch.setattr(table, "commit", fail_after_commit)
    queue.send((5, 1, "k.later"), (6, 1, "bad"), (6, 1, "bad"))
    with pytest.raises(StreamingQueryException, match="killed"):
        run_available_now(
            stream_import(records, OPTIONS, table, progress, redelivered=True)
        )

    reopened = CellTable(spark, table.path)
    queue.send((4, 1, "k.z"), (6, 1, "bad"), (7, 1, "bad"))
    for _ in range(2):
        run_available_now(
            stream_import(records, OPTIONS, reopened, progress, redelivered=True)
        )
    assert rows_of(reopened.scan(), "value") == [("later",)]
    assert rows_of(reopened.writes(), "position") == [(4,), (5,)]
    assert rows_of(reopened.rejects(), "position") == [(6,), (7,)]


def test_new_stream_is_not_treated_as_replay(spark, tmp_path, table):
    for name, record in [("first", "k.z"), ("second", "k.a")]:
        queue = QueueStream(spark, tmp_path / name, "ts long, record string")
        queue.send((1, record))
        checkpoint_dir = str(tmp_path / f"{name} progress")
        run_available_now(
            stream_import(
                from_source(queue.stream, ts="ts"), OPTIONS, table, checkpoint_dir
            )
        )
    assert rows_of(table.scan("load_id"), "value", "load_id") == [("a", 2)]


def test_error_rates_are_up_to_date_after_every_batch(spark, tmp_path, progress):
    schema = "record_id long, sender string, ts long, reason string"
    queue = QueueStream(spark, tmp_path / "queue", schema)
    path = str(tmp_path / "rates")
    queue.send((1, None, -1, "No delimiter"), (2, "desk", 10**12, None))
    run_available_now(track_error_rates(queue.stream, path, progress))
    assert rows_of(read_error_rates(spark, path))[0] == (None, -3_600_000, 1, 1, 1.0)
    queue.send((1, None, -1, "No delimiter"), (3, None, -2, None))
    run_available_now(track_error_rates(queue.stream, path, progress))
    assert rows_of(read_error_rates(spark, path))[0] == (None, -3_600_000, 2, 1, 0.5)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "progress" / "offsets" / "0").read_text()
    )


def test_upload_records_are_emitted_in_the_batch_that_completes_them(spark, tmp_path):
    def process_batch(*blocks):
        sink = UploadRecordSink(spark, str(tmp_path / "uploads"), "###")
        sink.add(make_df(spark, blocks, BLOCKS_SCHEMA))
        return rows_of(sink.records(), "record_no", "end_offset", "record")

    assert process_batch((1, 0, b"a###\xc5"), (1, 2, b"###c#")) == [(1, 4, "a")]
    assert process_batch((1, 1, b"\xbc#"), (1, 0, b"a###\xc5")) == [
        (1, 4, "a"),
        (2, 9, "ż"),
    ]
    assert process_batch((1, 2, b"###c#"), (1, 3, b"##d"))[1:] == [
        (2, 9, "ż"),
        (3, 14, "#c"),
    ]


def test_buffered_out_of_order_blocks_are_written_once(spark, tmp_path):
    sink = UploadRecordSink(spark, str(tmp_path / "uploads"), "#")
    for block_no in (3, 2, 0, 1):
        sink.add(make_df(spark, [(1, block_no, b"%d#" % block_no)], BLOCKS_SCHEMA))
    assert rows_of(sink.records(), "record_no", "record") == [
        (n + 1, str(n)) for n in range(4)
    ]
    stored_df = spark.read.parquet(str(tmp_path / "uploads"))
    assert rows_of(stored_df.filter("part = 'early'"), "block_no") == [(2,), (3,)]


def test_uploads_are_split_with_adaptive_execution_disabled(spark, tmp_path, setting):
    setting("spark.sql.adaptive.enabled", False)
    blocks = make_df(spark, [(1, 0, b"a#b")], BLOCKS_SCHEMA).withColumn(
        "sender", lit("desk")
    )
    sink = UploadRecordSink(spark, str(tmp_path / "uploads"), "#")
    # A checkpointed DataFrame has the same kind of plan as a streaming micro-batch.
    sink.add(blocks.checkpoint())
    assert rows_of(sink.records()) == [(1, 1, 2, "a")]
