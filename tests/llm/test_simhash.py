"""Tests for SimHash fingerprints, the pivot join and near-duplicate clusters against all-pairs comparison."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from cellmill.llm import jobs
from cellmill.llm.pivot_join import (
    find_close_pairs,
    build_distance_table,
    partition_into_cells,
)
from cellmill.llm.simhash import drop_near_copies, simhash_components
from cellmill.runtime.workspace import checkpoint
from tests.helpers import make_df, sort_rows, rows_of
from tests.llm import corpus
from tests.llm.corpus import TEXTS_SCHEMA

FINGERPRINT_SCHEMA = "fingerprint bigint"


def to_signed_int64(bits):
    return bits - 2**64 if bits >= 2**63 else bits


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    words = corpus.whitespace_tokens(corpus.ascii_lower(text))
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(words[i : i + 3]), 42):064b}" for i in starts
    ]
    bits = [
        "1" if 2 * column.count("1") > len(hashes) else "0" for column in zip(*hashes)
    ]
    return to_signed_int64(int("".join(bits) or "0", 2))


def reference_clusters(rows):
    fingerprints = {row: reference_simhash(row[1]) for row in rows}
    clusters = []
    for row, fingerprint in fingerprints.items():
        matching = [
            c
            for c in clusters
            if any(
                hamming_distance(fingerprint, fingerprints[other]) <= 2 for other in c
            )
        ]
        clusters = [c for c in clusters if c not in matching] + [sum(matching, [row])]
    return fingerprints, [
        sorted(cluster, key=corpus.precedence) for cluster in clusters
    ]


def reference_simhash_dedup(rows):
    fingerprints, clusters = reference_clusters(rows)
    component_ids = {row: cluster[0][0] for cluster in clusters for row in cluster}
    return sort_rows((row[0], fingerprints[row], component_ids[row]) for row in rows)


def family(rng, size, max_flips):
    base_fingerprint = rng.getrandbits(64)
    bit_flips = [rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(size)]
    return {
        to_signed_int64(base_fingerprint ^ sum(2**bit for bit in bits))
        for bits in bit_flips
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = corpus.random_text(rng, 900).split()
    edited_rows = []
    for i in range(40):
        words[rng.randrange(len(words))] = f"Edit{i}"
        edited_rows.append((100 - i, " ".join(words)))
    return [
        *corpus.edge_case_texts(),
        *edited_rows,
        (1, "TWO\twords"),
        (2, "two words"),
        (3, "two É"),
    ]


@pytest.mark.parametrize(
    ("max_distance", "cell_rows"), [(0, 9), (1, 1), (2, 12), (3, 256)]
)
def test_pivot_join_finds_all_pairs_within_max_distance(spark, max_distance, cell_rows):
    rng = random.Random(max_distance)
    fingerprints = sorted(
        {0, -1, -(2**63), *family(rng, 400, 3), *family(rng, 100, 30)}
    )
    pairs_df = find_close_pairs(
        make_df(spark, zip(fingerprints), FINGERPRINT_SCHEMA), max_distance, cell_rows
    )
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert rows_of(pairs_df) == expected


def test_large_cluster_is_split_into_cells_within_size_limit(spark):
    distance_df = build_distance_table(
        make_df(spark, zip(family(random.Random(1), 5000, 5)), FINGERPRINT_SCHEMA)
    )
    cell_sizes = (
        partition_into_cells(checkpoint(distance_df), 2, 50, checkpoint)
        .groupBy("cell")
        .count()
    )
    assert cell_sizes.agg(F.max("count")).first()[0] <= 50


def test_components_of_edge_case_and_edited_texts_match_brute_force(spark, rows):
    result = simhash_components(
        corpus.with_conflicting_columns(spark, rows, TEXTS_SCHEMA, "fingerprint")
    )
    assert rows_of(result) == reference_simhash_dedup(rows)


def test_dedup_keeps_one_row_per_component(spark, rows):
    docs = corpus.with_conflicting_columns(spark, rows, TEXTS_SCHEMA, "number")
    deduped_df = drop_near_copies(docs)
    assert deduped_df.columns == docs.columns
    assert rows_of(deduped_df, "doc_id", "text") == sort_rows(
        cluster[0] for cluster in reference_clusters(rows)[1]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash_components(make_df(spark, [], TEXTS_SCHEMA)).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    expected = reference_simhash_dedup(
        corpus.read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert rows_of(jobs.simhash_dedup(spark, sample_dir)) == [
        (doc_id, f"{fingerprint % 2**64:016x}", component)
        for doc_id, fingerprint, component in expected
    ]
