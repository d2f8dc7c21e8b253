"""Tests for reading records from files, regardless of how the files are split across tasks."""

import bz2
import gzip
import random
import uuid
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from cellmill import ReadOptions, read_lines, read_records
from cellmill.sources.landing import LANDED_ID_PATTERN, LANDED_TS_PATTERN, land_files
from cellmill.sources.splits import divide_split
from tests.helpers import (
    reference_split_records,
    make_df,
    reference_split_lines,
    physical_plan,
    rows_of,
    write_files,
)


def collect_record_texts(records):
    return [record for _, _, record in rows_of(records, "source", "position", "record")]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.text("ab#", max_size=50),
    st.text("ab#", min_size=1, max_size=4),
    st.integers(1, 20),
)
def test_divide_split_preserves_content_and_record_boundaries(
    text, separator_text, split_bytes
):
    content = text.encode()
    separator = separator_text.encode()
    chunks = [b""]
    for start in range(0, len(content), split_bytes):
        split = content[start : start + split_bytes]
        blocks = (split[offset : offset + 3] for offset in range(0, len(split), 3))
        for kind, part in divide_split(blocks, separator):
            chunks[-1] += part
            chunks += [b""] * (kind != "tail")
    assert b"".join(chunks) == content
    actual = [
        record
        for chunk in chunks
        for _, record in reference_split_records(chunk, separator)
    ]
    assert actual == [
        record for _, record in reference_split_records(content, separator)
    ]


def test_long_separator_run_is_read_in_bounded_chunks():
    content = b"key" + b"#" * 300_001 + b"b"
    blocks = (
        content[offset : offset + 1000] for offset in range(0, len(content), 1000)
    )
    chunks = [chunk for _, chunk in divide_split(blocks, b"###")]
    assert b"".join(chunks) == content
    assert max(map(len, chunks)) < 2100


@pytest.mark.parametrize(
    ("separator", "split_bytes"),
    [
        *(("\n\n", 7), ("###", 16), ("\n\n", 16), ("###", 5)),
        *(("###", 2**20), ("\n", 16), ("<>", 7), ("€", 29)),
    ],
)
def test_records_and_offsets_are_independent_of_split_size(
    spark, tmp_path, setting, separator, split_bytes
):
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    rng = random.Random(2)
    bom = "\ufeff".encode()
    sep_bytes = separator.encode()
    # The invalid UTF-8 byte is deliberate test data.
    fragments = [sep_bytes, sep_bytes[:1], "ż".encode(), b"\xfe"]
    files = {
        "b.dat": b"x",
        "c.dat": b"",
        "d.gz": b"taken as it is" * 3,
        "e": sep_bytes[:1] * 50,
    }
    suffixes = [b"z", sep_bytes, b"zzz" + sep_bytes + b"z" + sep_bytes[:-1]]
    for file_no, (prefix, suffix) in enumerate(product([b"", bom], suffixes)):
        files[f"large 100% {file_no}"] = (
            prefix + b"".join(rng.choices(fragments, k=70)) + suffix
        )
    folder = write_files(tmp_path / "in put" / "deeper", files)
    options = ReadOptions(record_sep=separator, chunk_bytes=split_bytes, binary=True)
    actual = rows_of(
        read_records(spark, folder, options), "source", "position", "record"
    )
    expected = [
        record
        for name in sorted(files)
        for record in reference_split_records(files[name], sep_bytes)
    ]
    assert [row[1:] for row in actual] == expected


@pytest.mark.parametrize("separator", ["###", "\n\n"])
def test_large_local_files_use_text_source(spark, tmp_path, setting, separator):
    setting("spark.sql.files.maxPartitionBytes", 500)
    content = f"key...value{separator}{separator[0]}".encode() * 200
    options = ReadOptions(record_sep=separator, chunk_bytes=100, binary=True)
    records = read_records(
        spark, write_files(tmp_path, {"large.dat": content}), options
    )
    assert "Scan text" in physical_plan(records)
    assert rows_of(records, "position", "record") == reference_split_records(
        content, separator.encode()
    )


@pytest.mark.parametrize("separator", ["\n", "###"])
def test_large_file_is_split_across_partitions(spark, tmp_path, setting, separator):
    setting("spark.sql.files.maxPartitionBytes", 5000)
    folder = write_files(tmp_path, {"large.dat": f"key...value{separator}" * 5000})
    options = ReadOptions(record_sep=separator, chunk_bytes=1000)
    records = read_records(spark, folder, options)
    partition_sizes = [
        count for _, count in records.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 5000
    assert max(partition_sizes) < max(
        500, 5000 * 2 / spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    "options",
    [ReadOptions(), ReadOptions(record_sep="###"), ReadOptions(reader="lines")],
)
def test_reads_small_and_large_files_from_hadoop_filesystem(spark, tmp_path, options):
    record = "k" * 997 + options.record_sep
    write_files(tmp_path, {"small": record, "large": record * 9500})
    mount = f"mount{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount}.link./in"
    spark.sparkContext._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    landed = make_df(spark, [(1, 1, record)], "source_id long, ts long, content string")
    land_files(landed, f"viewfs://{mount}/in/landed")
    records = read_records(spark, f"viewfs://{mount}/in", options)
    assert rows_of(records.groupBy("record").count()) == [("k" * 997, 9502)]


def test_small_files_are_packed_into_partitions_without_shuffle(spark, tmp_path):
    records = read_records(
        spark, write_files(tmp_path, {str(n): "a\nb" for n in range(600)})
    )
    assert "Exchange" not in physical_plan(records)
    assert records.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("reader", ["exact", "text"])
def test_default_separator_is_lf_only(spark, tmp_path, reader):
    folder = write_files(
        tmp_path, {"a.dat": "a\r\n\nb\n", "_notes": "x", ".hidden": "x"}
    )
    assert collect_record_texts(
        read_records(spark, folder, ReadOptions(reader=reader))
    ) == ["a\r", "", "b"]


@pytest.mark.parametrize("split_bytes", [23, 200])
def test_text_reader_positions_preserve_record_order(
    spark, tmp_path, setting, split_bytes
):
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    records = [str(number) for number in range(150)]
    folder = write_files(tmp_path, {"a.dat": "<>".join(records)})
    options = ReadOptions(record_sep="<>", reader="text")
    assert collect_record_texts(read_records(spark, folder, options)) == records


def test_read_lines_handles_mixed_line_endings_and_gzip(spark, tmp_path):
    content = "\ufeffa\r\nb\rc\u2028d\n\ne".encode()
    folder = write_files(
        tmp_path, {"a.txt": content, "b.txt.gz": gzip.compress(content)}
    )
    assert (
        collect_record_texts(read_lines(spark, folder))
        == ["a", "b", "c\u2028d", "", "e"] * 2
    )


@pytest.mark.parametrize("split_bytes", [19, 2**20])
def test_line_positions_are_independent_of_compression_and_split_size(
    spark, tmp_path, setting, split_bytes
):
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    setting("spark.sql.files.openCostInBytes", 1)
    rng = random.Random(4)
    compressors = {"bz2": bz2.compress, "gz": gzip.compress, "txt": bytes}
    files, expected = {}, []
    for file_no, (prefix, suffix) in enumerate(
        product(["", "\ufeff"], ["z", "\r", "\n"])
    ):
        lines = "".join(rng.choices(["\r\n", "\r", "\n", "ż", "x\ufeff"], k=40))
        content = f"{prefix}{lines}{suffix}".encode()
        files |= {
            f"{file_no}.{ext}": compress(content)
            for ext, compress in compressors.items()
        }
        expected += reference_split_lines(content) * len(compressors)
    options = ReadOptions(reader="lines", chunk_bytes=split_bytes)
    lines = read_records(spark, write_files(tmp_path, files), options)
    actual = rows_of(lines, "source", "line_no", "position", "record")
    assert [row[1:] for row in actual] == expected


@pytest.mark.parametrize(
    ("chunk_bytes", "error"), [(9, "FAILED_READ_FILE"), (999, "damaged")]
)
def test_read_fails_on_truncated_gzip(spark, tmp_path, chunk_bytes, error):
    # The gzip file is synthetic and deliberately truncated.
    folder = write_files(tmp_path, {"a.gz": gzip.compress(b"key$value\n" * 100)[:-12]})
    with pytest.raises((PySparkException, Py4JJavaError), match=error):
        read_records(
            spark, folder, ReadOptions(reader="lines", chunk_bytes=chunk_bytes)
        ).collect()


def test_landed_files_preserve_content_source_id_and_timestamp(spark, tmp_path):
    rows = [(-3, -(2**63), b"\xef\xbb\xbf\xfe#\x00"), (4, 5, b""), (2**63 - 1, 6, b"x")]
    folder = str(tmp_path / "new folder")
    land_files(make_df(spark, rows, "source_id long, ts long, content binary"), folder)
    options = ReadOptions(
        record_sep="#",
        binary=True,
        id_pattern=LANDED_ID_PATTERN,
        ts_pattern=LANDED_TS_PATTERN,
    )
    assert rows_of(
        read_records(spark, folder, options), "source_id", "ts", "record"
    ) == [
        (-3, -(2**63), b"\x00"),
        (-3, -(2**63), b"\xef\xbb\xbf\xfe"),
        (2**63 - 1, 6, b"x"),
    ]


@pytest.mark.parametrize("options", [ReadOptions(), ReadOptions(reader="lines")])
def test_largest_files_are_spread_across_partitions(
    spark, tmp_path, monkeypatch, options
):
    monkeypatch.setattr("cellmill.runtime.session.core_count", lambda _: 8)
    line_counts = [1] * 600 + [4, 5, 16, 17, 64, 65] + [100] * 256 + [2] * 1500
    line = "x" * 1023 + "\n"
    folder = write_files(
        tmp_path, {f"{n}.dat": line * c for n, c in enumerate(line_counts)}
    )
    records = read_records(spark, folder, options)
    partition_sizes = rows_of(records.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes)[0] < sum(line_counts) / 3
    assert rows_of(records.groupBy("source").count(), "count") == sorted(
        zip(line_counts)
    )
    assert "Exchange" not in physical_plan(records)
