"""Tests for weighted shard placement, rebalancing after topology changes and slot assignment."""

from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from cellmill.llm import jobs
from cellmill.llm.sharding import (
    RESULT_COLUMNS,
    Shard,
    assign_shards,
    even_tree,
    compute_placement,
    write_shards,
)
from tests.helpers import make_df, sort_rows, rows_of
from tests.llm import corpus
from tests.llm.corpus import CONFLICTING_COLUMNS, TEXTS_SCHEMA

KEY_COUNT = 40_000


def count_shard_moves(spark, old_tree, new_tree):
    """Return the key count for each (old shard, new shard) pair across two shard trees."""
    shards = [
        compute_placement(col("id"), tree)["shard"] for tree in (old_tree, new_tree)
    ]
    counts_df = (
        spark.range(KEY_COUNT)
        .select(*shards)
        .toDF("old", "new")
        .groupBy("old", "new")
        .count()
    )
    return {(old, new): count for old, new, count in counts_df.collect()}


def assert_gapless(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_placement_is_proportional_to_weight_and_order_independent(spark):
    tree = [shard._replace(weight=shard.number) for shard in even_tree(7)]
    expected = {
        (shard_id, shard_id): KEY_COUNT * shard_id / 21 for shard_id in range(1, 7)
    }
    assert count_shard_moves(spark, tree, tree[::-1]) == pytest.approx(
        expected, rel=0.07
    )


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    counts = count_shard_moves(spark, even_tree(8), even_tree(9))
    moved = {(old, new): count for (old, new), count in counts.items() if old != new}
    assert set(moved) == {(old, 8) for old in range(8)}
    assert sum(moved.values()) == pytest.approx(KEY_COUNT / 9, rel=0.07)


def test_reweighting_within_rack_does_not_affect_other_racks(spark):
    tree = even_tree(8)
    reweighted = [tree[0]._replace(weight=0.5), tree[1]._replace(weight=1.5), *tree[2:]]
    assert [
        (old, new)
        for old, new in count_shard_moves(spark, tree, reweighted)
        if old != new
    ] == [(0, 1)]


def test_rows_move_only_to_subtrees_with_increased_weight(spark):
    tree = even_tree(12)
    for old, new in count_shard_moves(
        spark, tree, [tree[0]._replace(weight=3), *tree[1:]]
    ):
        divergence_level = next(
            (level for level in range(3) if tree[old][level] != tree[new][level]), None
        )
        assert (
            divergence_level is None
            or tree[new][divergence_level] == tree[0][divergence_level]
        )


@pytest.mark.parametrize("tree", [[], [Shard("r", "a", 0, -1)], even_tree(1) * 2])
def test_invalid_tree_raises(spark, tree):
    with pytest.raises(ValueError):
        compute_placement(lit(1), tree)


def test_edge_case_slots_are_contiguous_and_independent_of_partitioning(spark, setting):
    rows = corpus.edge_case_texts() + [(i % 400, f"text {i % 500}") for i in range(700)]
    docs = corpus.with_conflicting_columns(spark, rows, TEXTS_SCHEMA, "shard", "slot")
    sharded_df = assign_shards(docs, even_tree(8))
    assert sharded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        *RESULT_COLUMNS,
    ]
    actual = rows_of(sharded_df, "doc_id", "text", "shard", "slot")
    assert [row[:2] for row in actual] == sort_rows(rows)
    assert len({(row[0], row[2]) for row in actual}) == len({row[0] for row in rows})
    assert_gapless(row[2:] for row in actual)
    setting("spark.sql.shuffle.partitions", 37)
    repartitioned_df = assign_shards(docs.repartition(5), even_tree(8))
    assert rows_of(repartitioned_df, "doc_id", "text", "shard", "slot") == actual


def test_slot_assignment_for_single_shard_spans_multiple_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = spark.range(4000).selectExpr("id AS doc_id", "'same' AS text")
    sharded_df = assign_shards(docs, even_tree(8), key="text")
    partition_sizes = Counter(
        rows_of(sharded_df.select("shard", spark_partition_id(), col("slot") >= 0))
    )
    assert len({shard for shard, *_ in partition_sizes}) == 1
    assert max(partition_sizes.values()) < 2000


def test_write_shards_preserves_rows_and_limits_file_count(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    sharded_df = assign_shards(
        make_df(spark, [(n, "x") for n in range(900)], TEXTS_SCHEMA), even_tree(30)
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.rglob("*.parquet"))) <= 2 * 30
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows_of(written_df, *sharded_df.columns) == rows_of(sharded_df)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_df(spark, [], TEXTS_SCHEMA), even_tree(8)).collect() == []


def test_job_shards_every_document_by_key(spark, sample_dir):
    actual = jobs.sharding(spark, sample_dir).collect()
    assert sorted(row[:4] for row in actual) == [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "key")
        for doc_id, text in sorted(
            corpus.read_sample_rows(sample_dir, "documents", "doc_id", "text")
        )
    ]
    assert {row.shard for row in actual} == set(range(8))
    assert all(row.grown_shard in (row.shard, 8) for row in actual)
    assert_gapless((row.shard, row.slot) for row in actual)
