"""Tests that apportionment matches sequential allocation and source mixes approximate their targets."""

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmill import CellmillError
from cellmill.llm import jobs
from cellmill.llm.apportionment import allocate_capped_budget, allocate_sainte_lague
from cellmill.llm.mixing import RESULT_COLUMNS, Mix, mix_documents, plan_mix
from tests.helpers import make_df, sort_rows, rows_of
from tests.llm import corpus
from tests.llm.corpus import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA

DOC_SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
MIX = Mix({"web": 1, "books": 2, "rare": 3, None: 1, "void": 5}, shards=4)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = (
        ["web"] * 600
        + ["books"] * 200
        + ["rare"] * 20
        + [None] * 150
        + ["unnamed"] * 30
    )
    base_rows = [
        (doc_id, source, rng.randrange(400)) for doc_id, source in enumerate(sources)
    ]
    edge_cases = [(None, "web", 9), (1, "web", None), (2, "void", 0), (3, None, 40_000)]
    return base_rows + base_rows[:5] + edge_cases


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 40)), max_size=6),
    st.integers(0, 90),
)
def test_sainte_lague_allocates_by_highest_quotient(parties, seats):
    votes = [Fraction(n_votes) for n_votes, _ in parties]
    limits = [limit for _, limit in parties]
    allocated = [0] * len(votes)
    for _ in range(seats):
        if eligible := [
            i for i, n_votes in enumerate(votes) if n_votes and allocated[i] < limits[i]
        ]:
            allocated[
                max(eligible, key=lambda i: votes[i] / (2 * allocated[i] + 1))
            ] += 1
    assert allocate_sainte_lague(votes, seats, limits) == allocated


def test_excess_budget_is_redistributed_within_caps():
    weights = [Fraction(weight) for weight in (1, 2, 3, 4, 0)]
    assert allocate_capped_budget(Fraction(100), weights, [99, 99, 36, 10, 99]) == [
        18,
        36,
        36,
        10,
        0,
    ]
    assert allocate_capped_budget(Fraction(100), weights, [1, 2, 3, 4, 5]) == [
        1,
        2,
        3,
        4,
        0,
    ]


def test_source_and_shard_sizes_approximate_targets(spark, rows):
    plan_df = plan_mix(
        corpus.with_conflicting_columns(spark, rows, DOC_SIZES_SCHEMA, "taken"), MIX
    )
    assert plan_df.columns == [
        "doc_id",
        "source",
        "size",
        *CONFLICTING_COLUMNS,
        *RESULT_COLUMNS,
    ]
    actual = plan_df.collect()
    assert sort_rows(row[:3] for row in actual) == sort_rows(rows)
    sizes = Counter()
    sampled_sizes = Counter()
    whole_doc_sizes = Counter()
    for row in actual:
        size = row.size or 0
        assert (
            row.taken
            == sum(piece.end - piece.start for piece in row.pieces)
            <= 3 * size
        )
        sizes[row.source] += size
        whole_doc_sizes[row.source] += size * row.copies
        for piece in row.pieces:
            sampled_sizes[row.source, piece.shard] += piece.end - piece.start
    remaining = sizes.total() - 3 * sizes["rare"]
    targets = {
        "web": remaining / 4,
        "books": remaining / 2,
        None: remaining / 4,
        "rare": 3 * sizes["rare"],
    }
    assert {(row.source, row.source_size, row.target) for row in actual} == {
        (source, size, targets.get(source, 0)) for source, size in sizes.items()
    }
    shard_targets = {
        (source, shard): target / 4
        for source, target in targets.items()
        for shard in range(4)
    }
    assert sampled_sizes == pytest.approx(shard_targets, rel=0.02)
    assert whole_doc_sizes["books"] == pytest.approx(targets["books"], abs=450)


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, rows, setting):
    def collect_plan(docs, mix):
        return rows_of(plan_mix(docs, mix), "doc_id", "source", "size", "taken")

    baseline = collect_plan(make_df(spark, rows, DOC_SIZES_SCHEMA), MIX)
    setting("spark.sql.shuffle.partitions", 29)
    assert (
        collect_plan(make_df(spark, rows[::-1], DOC_SIZES_SCHEMA).repartition(3), MIX)
        == baseline
    )
    assert (
        collect_plan(make_df(spark, rows, DOC_SIZES_SCHEMA), replace(MIX, seed=1))
        != baseline
    )


def test_mix_repeats_or_drops_whole_documents(spark):
    rows = [(doc_id, text, None, "odd") for doc_id, text in corpus.edge_case_texts()]
    docs = corpus.with_conflicting_columns(
        spark, [*rows, (1, "a b", None, "other")], DOCUMENTS_SCHEMA, "size"
    )
    mixed_df = mix_documents(
        docs, Mix({"odd": 1}, budget=9, max_epochs=2, block_words=1)
    )
    assert mixed_df.columns == docs.columns
    nonblank_rows = [row for row in rows if corpus.whitespace_tokens(row[1])]
    assert rows_of(mixed_df, "doc_id", "text", "lang", "source") == sort_rows(
        nonblank_rows * 2
    )


def test_empty_or_zero_size_input_returns_empty_mix(spark):
    assert plan_mix(make_df(spark, [], DOC_SIZES_SCHEMA), MIX).collect() == []
    plan_df = plan_mix(make_df(spark, [(1, "web", 0)], DOC_SIZES_SCHEMA), MIX)
    assert rows_of(plan_df, *RESULT_COLUMNS) == [(0, 0, [], 0, 0)]


def test_exceeding_max_sources_raises(spark, rows):
    with pytest.raises(CellmillError, match="at most 3"):
        plan_mix(make_df(spark, rows, DOC_SIZES_SCHEMA), replace(MIX, max_sources=3))


def test_job_weights_sources_by_sort_order(spark, sample_dir):
    rows = corpus.read_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    sizes = {doc_id: len(corpus.whitespace_tokens(text)) for doc_id, text, _ in rows}
    weights = {
        source: n % 3 + 1 for n, source in enumerate(sorted({row[2] for row in rows}))
    }
    unit_size = sum(sizes.values()) / sum(weights.values())
    actual = jobs.source_mix(spark, sample_dir).collect()
    sampled_sizes = Counter()
    assert {row.doc_id: row.size for row in actual} == sizes
    for row in actual:
        assert row.target == pytest.approx(weights[row.source] * unit_size)
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(
        {name: weight * unit_size for name, weight in weights.items()}, rel=0.002
    )
