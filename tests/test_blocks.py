"""Tests that files delivered as blocks split into the same records as whole files."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from cellmill.operators.records import split_records
from cellmill.sources.blocks import align_blocks
from tests.helpers import with_read_counter, reference_split_records, make_df, rows_of

BLOCKS_SCHEMA = "source_id long, block_no long, payload binary"


@pytest.mark.parametrize(
    ("separator", "segment_blocks"),
    [("###", 1), ("###", 4), ("#", 2), ("a#a", 1), ("##a", None)],
)
def test_records_are_independent_of_block_boundaries(spark, separator, segment_blocks):
    rng = random.Random(3)
    blocks, expected = [], []
    for source_id in range(80):
        payloads = [
            bytes(rng.choices(b"###a\xc5", k=rng.randrange(6)))
            for _ in range(rng.randrange(30))
        ]
        blocks += [
            (source_id, block_no, payload) for block_no, payload in enumerate(payloads)
        ]
        records = reference_split_records(b"".join(payloads), separator.encode())
        expected += [
            (source_id, n, end, record) for n, (end, record) in enumerate(records, 1)
        ]
    blocks += rng.choices(blocks, k=100)
    rng.shuffle(blocks)
    chunks = align_blocks(
        make_df(spark, blocks, BLOCKS_SCHEMA), separator, segment_blocks
    )
    actual = split_records(chunks, separator, offsets=True)
    assert rows_of(actual, "source_id", "record_no", "end_offset", "record") == expected


def test_separator_only_file_yields_bounded_chunks(spark):
    blocks = make_df(
        spark, [(1, block_no, b"#" * 10) for block_no in range(301)], BLOCKS_SCHEMA
    )
    chunks = align_blocks(blocks, "###", segment_blocks=2).withColumn(
        "size", length("content")
    )
    records = split_records(chunks, "###")
    assert tuple(records.agg(F.max("size"), F.max("record_no")).first()) == (18, 1004)


def test_blocks_are_read_once(spark):
    blocks, read_counter = with_read_counter(
        make_df(spark, [(1, n, b"a###b") for n in range(30)], BLOCKS_SCHEMA)
    )
    assert (
        split_records(align_blocks(blocks, "###", segment_blocks=4), "###").count()
        == 31
    )
    assert read_counter.value == 30
