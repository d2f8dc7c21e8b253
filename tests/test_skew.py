"""Tests for the correctness and partition balance of skew-handling operators."""

import random
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from cellmill.jobs import bulk, bulk_sql, reads, reads_sql, records, records_sql
from cellmill.operators import bloom, joins, ordering
from cellmill.operators.audits import sample_groups
from cellmill.operators.ordering import RangeBuckets, with_window_columns
from cellmill.operators.versions import latest_cells, get_latest_versions, versions
from cellmill.streaming.repeats import distinct_within_batches
from tests.helpers import (
    CELLS_SCHEMA,
    assert_matches_sql,
    make_df,
    sort_rows,
    physical_plan,
    rows_of,
)

EVENTS_SCHEMA = "key string, time int, amount int"


@pytest.fixture(scope="module")
def events():
    rng = random.Random(5)
    amounts = [None] * 30 + [2, 5]
    return [
        (rng.choice(["hot", "", f"k{rng.randrange(40)}"]), time, rng.choice(amounts))
        for time in range(3000)
    ]


@pytest.mark.parametrize("grouped", [True, False])
@pytest.mark.parametrize("sampled_from", ["all rows", "a few rows", "no rows"])
def test_window_columns_are_independent_of_bucket_boundaries(
    spark, events, grouped, sampled_from
):
    expected = []
    for _, group in groupby(sort_rows(events), key=lambda event: grouped and event[0]):
        rows = list(group)
        amounts = [
            (index, row[2]) for index, row in enumerate(rows) if row[2] is not None
        ]
        for index, row in enumerate(rows):
            before = [amount for position, amount in amounts if position < index]
            after = [amount for position, amount in amounts if position > index]
            expected.append(
                (*row, sum(before), *(before[-1:] or [None]), *(after[:1] or [None]))
            )

    sample = events[: {"all rows": None, "a few rows": 7, "no rows": 0}[sampled_from]]
    keys = (["key"], ["time"]) if grouped else ([], ["key", "time"])
    amount = col("amount")
    result = with_window_columns(
        make_df(spark, events, EVENTS_SCHEMA),
        RangeBuckets.sample(make_df(spark, sample, EVENTS_SCHEMA), *keys),
        sums={"total": amount},
        previous={"last": amount},
        following={"next": amount},
    )
    assert rows_of(result) == sort_rows(expected)


def test_range_buckets_split_hot_key_evenly(spark):
    df = spark.range(100_000).selectExpr(
        "if(id < 50000, 'hot', string(id)) AS key", "id"
    )
    buckets = RangeBuckets.sample(df, ["key"], ["id"])
    assert (
        df.groupBy(buckets.number).count().agg(F.max("count")).first()[0] < 100_000 / 12
    )


def test_long_keys_reduce_sample_size(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_SAMPLE_BYTES", 5000)
    df = spark.range(5000).selectExpr("rpad(id, 1000, 'k') AS key")
    assert (
        1
        < df.select(RangeBuckets.sample(df, [], ["key"]).number).distinct().count()
        < 16
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, events, setting, how
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = make_df(spark, [*events, (None, -1, 0)], EVENTS_SCHEMA)
    lookup_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)], "key string, tag int"
    )
    joined_df = joins.salted_join(skewed_df, lookup_df, "key", "time", how)
    assert rows_of(joined_df) == rows_of(skewed_df.join(lookup_df, "key", how))
    assert (
        joined_df.filter("key = 'hot'").select(spark_partition_id()).distinct().count()
        > 3
    )


def test_prefilter_falls_back_to_bloom_filter_above_pushdown_limit(spark, monkeypatch):
    cells = make_df(spark, [(key, "f", "q", 1, "v") for key in "abc"], CELLS_SCHEMA)
    keys = make_df(spark, [("a",), ("a",), (None,)], "row_key string")
    assert rows_of(joins.prefilter_by_keys(cells, keys), "row_key") == [("a",)]
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", 1)
    filtered_df = joins.prefilter_by_keys(cells, keys)
    assert "bit_or" in physical_plan(filtered_df)
    assert rows_of(filtered_df, "row_key") == [("a",)]


@pytest.mark.parametrize(("key_count", "words"), [(0, 64), (50, 64), (500, 1)])
def test_bloom_filter_of_any_size_splits_rows_without_loss(spark, key_count, words):
    df = spark.range(1000)
    keys = spark.range(key_count)
    candidates, unmatched = map(rows_of, bloom.divide(df, keys, xxhash64("id"), words))
    assert candidates[:key_count] == rows_of(keys)
    assert sort_rows(candidates + unmatched) == rows_of(df)


@pytest.mark.parametrize("most", [3, 1500])
def test_latest_versions_below_and_above_window_group_limit_threshold(spark, most):
    writes = make_df(
        spark,
        [("k", "f", "q", ts // 2, str(ts)) for ts in range(-2000, 2000)],
        CELLS_SCHEMA,
    )
    actual = rows_of(get_latest_versions(versions(writes), most), "version_no", "ts")
    assert actual == [
        (version_no, 1000 - version_no) for version_no in range(1, most + 1)
    ]


def test_hot_keys_are_reduced_before_shuffle(spark):
    writes = make_df(
        spark, [("k", "f", "q", ts, "v") for ts in range(10)], CELLS_SCHEMA
    )
    assert "partial_max" in physical_plan(latest_cells(writes))
    for limited_df in get_latest_versions(writes, 3), sample_groups(
        writes, ["family"], ["ts"], 3
    ):
        assert "row_number(), 3, Partial" in physical_plan(limited_df)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (reads.table_get_rows, reads_sql.REQUESTED_ROWS),
        (bulk.bulk_load_into_table, bulk_sql.BULK_LOADED_ROWS),
        (records.read_records_with_offsets, records_sql.RECORDS_WITH_OFFSETS),
    ],
    ids=["lookups", "whole rows", "feed settings"],
)
def test_jobs_match_reference_sql_with_broadcast_disabled(
    spark, odd_dir, monkeypatch, setting, job, sql
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_batches_are_deduplicated_before_reaching_state_store():
    batch = pa.record_batch(
        {"id": [2**62 + 1] * 5000 + [2], "sender": [None] * 5000 + ["desk"]}
    )
    deduplicated = pa.Table.from_batches(
        distinct_within_batches(iter([batch]))
    ).sort_by("id")
    assert deduplicated.to_pydict() == {"id": [2, 2**62 + 1], "sender": ["desk", None]}
