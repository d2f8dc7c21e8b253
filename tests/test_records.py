"""Tests for record and field splitting, using Python's ``split`` as the reference."""

import random

import pytest
from pyspark.sql.functions import col

from cellmill.operators.records import split_records, split_fields
from tests.helpers import (
    reference_split_records,
    make_df,
    sort_rows,
    physical_plan,
    rows_of,
)

SEPARATORS = [
    "\n",
    "#",
    "###",
    "\n\n",
    "ab",
    "aab",
    "aba",
    "\n%%\n",
    ".",
    "$|",
    "\\E",
    "[é",
    "😀",
]


def random_files(count: int) -> list[tuple[int, str, str]]:
    rng = random.Random(1)
    files = []
    for file_id in range(count):
        separator = rng.choice(SEPARATORS)
        alphabet = [separator, *separator, "x", "ż", "\r"]
        files.append(
            (file_id, separator, "".join(rng.choices(alphabet, k=rng.randrange(40))))
        )
    return files


def test_records_and_offsets_match_reference_for_any_separator(spark):
    files = random_files(1500)
    expected = []
    for file_id, separator, content in files:
        start = 0
        for record_no, (end, record) in enumerate(
            reference_split_records(content.encode(), separator.encode()), 1
        ):
            expected.append(
                (file_id, separator, record_no, record.decode(), start, end)
            )
            start = end
    chunks = make_df(
        spark, [*files, (-1, "#", None)], "id int, sep string, content string"
    )
    assert rows_of(split_records(chunks, col("sep"), offsets=True)) == sort_rows(
        expected
    )


def test_fields_match_reference_for_any_separator(spark):
    files = random_files(500)
    fields = split_fields(
        make_df(spark, files, "id int, sep string, record string"), col("sep")
    )
    assert rows_of(fields, "id", "fields") == [
        (file_id, text.split(sep)) for file_id, sep, text in files
    ]


@pytest.mark.parametrize("count", [1, 2, 8, 9, 4096, 50_001])
def test_offsets_are_correct_for_any_record_count(spark, count):
    records = split_records(
        make_df(spark, [("ab#" * count,)], "content string"), "#", offsets=True
    )
    assert records.filter("end_offset = 3 * record_no").count() == count


def test_binary_content_is_split_without_decoding(spark):
    chunks = make_df(spark, [(b"\xfe\xc3\xa9\x00#\xc3\xc3\xa9\xff",)], "content binary")
    fields = split_fields(split_records(chunks, "#", offsets=True), "é")
    assert rows_of(fields, "end_offset", "fields") == [
        (5, [b"\xfe", b"\x00"]),
        (9, [b"\xc3", b"\xff"]),
    ]


def test_record_numbers_and_offsets_continue_from_previous_chunks(spark):
    chunk = make_df(
        spark,
        [("a#b", 100, 7)],
        "content string, bytes_before long, records_before long",
    )
    assert rows_of(split_records(chunk, "#", offsets=True)) == [
        (8, "a", 100, 102),
        (9, "b", 102, 103),
    ]


def test_field_filters_do_not_recompute_split(spark):
    records = spark.range(3).selectExpr("string(id) AS record")
    filtered_df = split_fields(records, "...").filter(
        "size(fields) > 1 AND get(fields, 0) <> 'x'"
    )
    assert physical_plan(filtered_df).count("split(") == 1
