"""Tests for mapping records to cells or rejection reasons."""

import time

import pytest
from pyspark.sql.functions import col

from cellmill import BadRecordError, ImportOptions
from cellmill.operators import mapping
from cellmill.operators.validation import (
    import_stats,
    filter_valid_records,
    raising_bad_records,
)
from tests.helpers import make_df, rows_of


def make_mutations(spark, records, columns="HBASE_ROW_KEY,f:a,f:b", **options):
    record_type = "binary" if isinstance(records[0], bytes) else "string"
    records_df = make_df(spark, zip(records), f"record {record_type}")
    return mapping.positional_mapper(
        records_df, ImportOptions(columns, field_sep="...", **options)
    )


@pytest.mark.parametrize(
    ("record", "options", "key", "cells"),
    [
        ("k...1", {}, "k", [("f", "a", "1")]),
        ("k......2", {}, "k", [("f", "a", ""), ("f", "b", "2")]),
        ("k....1", {}, "k", [("f", "a", ".1")]),
        ('k..."1...2"', {}, "k", [("f", "a", '"1'), ("f", "b", '2"')]),
        ("...1", {}, "", [("f", "a", "1")]),
        (
            "...k...2",
            {"columns": "f,HBASE_ROW_KEY,g:x:y"},
            "k",
            [("f", "", ""), ("g", "x:y", "2")],
        ),
        ("1...k", {"columns": "f:a,HBASE_ROW_KEY"}, "k", [("f", "a", "1")]),
        (
            "i::k...A::x::y...B",
            {"strip_until": "::"},
            "i::k",
            [("f", "a", "x::y"), ("f", "b", "")],
        ),
        (
            b"\xfe...\xff\xc3\xa9\xfe",
            {"strip_until": "é"},
            b"\xfe",
            [("f", "a", b"\xfe")],
        ),
    ],
)
def test_valid_records_map_to_cells(spark, record, options, key, cells):
    actual = rows_of(
        make_mutations(spark, [record], **options), "reason", "row_key", "cells"
    )
    assert actual == [(None, key, cells)]


def test_bad_records_get_first_matching_rejection_reason(spark):
    expected_reasons = {
        "": "No delimiter",
        "k": "No delimiter",
        "1...2": "No row key",
        "1...2...k...": "Excessive columns",
        "1...2..." + "é" * 16384: "Row key too long",
        "1...2..." + "é" * 16383 + "k": None,
    }
    mutations = make_mutations(spark, list(expected_reasons), "f:a,f:b,HBASE_ROW_KEY")
    assert dict(rows_of(mutations, "record", "reason")) == expected_reasons
    assert rows_of(import_stats(mutations)) == [(6, 5, 2, 1, 1, 1, 2)]


def test_strict_mode_fails_even_if_no_column_is_read(spark):
    valid_df = filter_valid_records(make_mutations(spark, ["k...1", "k"]), strict=True)
    with pytest.raises(BadRecordError, match="No delimiter"), raising_bad_records():
        valid_df.count()


def test_wide_columns_distinguish_missing_from_empty(spark):
    options = ImportOptions("f:a,HBASE_ROW_KEY,c,f:a")
    mutations = make_mutations(spark, ["1...k", "1...l......"], options.columns)
    wide_df = mapping.map_columns(mutations, options.spec)
    assert rows_of(wide_df, "row_key", "f_a", "c") == [("k", "1", None), ("l", "", "")]


@pytest.mark.parametrize(
    ("columns", "names"),
    [
        ("a_b:c,a:b_c", ["a_b_c", "a_b_c_2"]),
        ("row:key,record", ["row_key_2", "record_2"]),
        ("m:title,m:Title", ["m_title", "m_Title_2"]),
    ],
)
def test_wide_column_name_collisions_preserve_all_values(spark, columns, names):
    options = ImportOptions(f"HBASE_ROW_KEY,{columns}")
    wide_df = mapping.map_columns(
        make_mutations(spark, ["k...1...2"], options.columns), options.spec
    )
    assert rows_of(wide_df, "row_key", "record", *names) == [
        ("k", "k...1...2", "1", "2")
    ]


def test_timestamp_precedence_is_option_then_record_then_current_time(spark):
    records = make_df(spark, [(5,), (None,), (None,)], "ts bigint")
    assert rows_of(mapping.with_timestamp(records, 0)) == [(0,)] * 3
    start_ms = int(time.time() * 1000)
    (record_ts,), (first_default_ts,), (second_default_ts,) = rows_of(
        mapping.with_timestamp(records)
    )
    assert record_ts == 5
    assert start_ms <= first_default_ts == second_default_ts <= time.time() * 1000


def test_rows_to_cells_skips_nulls(spark):
    rows = [(1, None, ""), (2, 7, None), (None, 1, "x")]
    df = make_df(spark, rows, "id int, n int, value string")
    cells = mapping.rows_to_cells(df, "id", {"f:n": col("n") + 1, "g": "value"})
    assert rows_of(cells) == [("1", "g", "", ""), ("2", "f", "n", "8")]
