"""Tests for column spec parsing and import option validation."""

import pytest

from cellmill import ColumnSpec, ImportOptions, OptionsError


def test_spec_entries_are_trimmed_and_split_on_first_colon():
    spec = ColumnSpec.parse("f, HBASE_ROW_KEY ,g:x:y,f:")
    assert spec == ColumnSpec(1, (("f", ""), ("g", "x:y"), ("f", "")))
    assert (spec.width, spec.families) == (4, ["f", "g"])


@pytest.mark.parametrize(
    ("columns", "more", "verdict"),
    [
        (None, {}, "no columns"),
        ("", {"field_sep": ""}, "no columns"),
        ("f:a,f:b", {}, "row key count"),
        ("hbase_row_key,f:a", {}, "row key count"),
        ("HBASE_ROW_KEY,HBASE_ROW_KEY,f:a", {}, "row key count"),
        ("HBASE_ROW_KEY", {}, "no value column"),
        ("HBASE_ROW_KEY,f", {"record_sep": ""}, "empty separator"),
        ("HBASE_ROW_KEY,f", {"field_sep": ""}, "empty separator"),
        ("HBASE_ROW_KEY,f", {"strip_until": ""}, "empty separator"),
        ("HBASE_ROW_KEY,f", {"reader": "csv"}, "unknown reader"),
        (
            "HBASE_ROW_KEY,f",
            {"reader": "text", "record_sep": "\n%%\n"},
            "unsafe separator",
        ),
    ],
)
def test_invalid_options_are_rejected(columns, more, verdict):
    with pytest.raises(OptionsError) as exc_info:
        ImportOptions(columns, **more)
    assert exc_info.value.verdict == verdict
