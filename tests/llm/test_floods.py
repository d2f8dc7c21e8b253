"""Tests on skewed corpora where many rows are duplicates of one row or have a null ID."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cellmill import llm
from cellmill.llm import documents
from cellmill.llm.shuffling import with_shuffle_keys, with_slices
from tests.helpers import make_df, sort_rows, physical_plan, rows_of
from tests.llm.corpus import TEXTS_SCHEMA, random_text

DUPLICATE_COUNT = 300


@pytest.fixture(scope="module")
def distinct():
    rng = random.Random(4)
    return [
        (doc_id, "\n".join(random_text(rng, 12) for _ in range(4)))
        for doc_id in range(200)
    ]


@pytest.fixture(scope="module")
def flooded(spark, distinct):
    """Return the distinct documents plus many duplicates of the first text, all with null IDs."""
    return make_df(
        spark, distinct + [(None, distinct[0][1])] * DUPLICATE_COUNT, TEXTS_SCHEMA
    )


@pytest.fixture(scope="module")
def half_without_ids(spark):
    columns = (
        "if(id % 2 = 0, id, NULL) AS doc_id",
        "string(id) AS text",
        "'web' AS source",
    )
    return spark.range(6000).selectExpr(*columns)


def test_near_dedup_pre_aggregates_duplicate_rows(spark, distinct):
    deduplicated = llm.drop_near_copies(
        make_df(spark, distinct + distinct[:1] * DUPLICATE_COUNT, TEXTS_SCHEMA)
    )
    assert "partial_min_by" in physical_plan(deduplicated)
    assert rows_of(deduplicated) == distinct


@pytest.mark.parametrize(
    "remove", [llm.remove_repeated_lines, llm.remove_repeated_strings]
)
def test_duplicate_rows_have_the_same_spans_removed(flooded, distinct, remove):
    doc_length = 4 if remove is llm.remove_repeated_lines else len(distinct[0][1])
    expected = [(None, doc_length)] * DUPLICATE_COUNT + [
        (doc_id, 0) for doc_id, _ in distinct
    ]
    assert rows_of(remove(flooded), "doc_id", "n_removed") == expected


def test_saturated_filter_does_not_drop_clean_documents(
    spark, flooded, distinct, monkeypatch
):
    monkeypatch.setattr(documents, "MAX_FILTER_WORDS", 1)
    benchmark = make_df(spark, distinct[:60], "item_id bigint, text string")
    assert rows_of(llm.drop_contaminated(flooded, benchmark)) == distinct[60:]


def test_null_id_rows_are_distributed_across_slices(half_without_ids):
    keyed_rows = with_shuffle_keys(
        documents.pack_rows(half_without_ids, [], group=lit(1)), "test", 0
    )
    slice_sizes = with_slices(keyed_rows).groupBy("slice").count()
    assert slice_sizes.agg(F.max("count")).first()[0] < 300


def test_null_id_rows_get_contiguous_slots(half_without_ids):
    slots = rows_of(
        llm.assign_shards(half_without_ids, llm.even_tree(4)), "shard", "slot"
    )
    shard_sizes = Counter(shard for shard, _ in slots)
    assert shard_sizes.total() == 6000
    assert slots == sort_rows(
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    )


def test_full_mix_includes_each_null_id_row_once(half_without_ids):
    mixed = llm.mix_documents(half_without_ids, llm.Mix({"web": 1}))
    assert rows_of(mixed) == rows_of(half_without_ids)
