"""Tests for Burrows-Wheeler transform merging and substring deduplication against brute force."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellmill.llm import burrows_wheeler, jobs, substring_dedup
from cellmill.llm.substring_dedup import RESULT_COLUMNS, remove_repeated_strings
from tests.helpers import make_df, sort_rows, rows_of
from tests.llm import corpus
from tests.llm.corpus import CONFLICTING_COLUMNS, TEXTS_SCHEMA

SHARDS = st.lists(
    st.lists(st.sampled_from(b"\x00a\xff"), min_size=6, max_size=40).map(bytes),
    min_size=1,
    max_size=5,
)


def reference_substring_dedup(rows, length):
    seen, results = set(), {}
    for row in sorted(set(rows), key=corpus.precedence):
        content = (row[1] or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            window = content[start : start + length]
            if window in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(window)
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        kept_bytes = b"".join(
            content[slice(*run.span())] for run in re.finditer(b"\0+", removal_mask)
        )
        results[row] = (len(content), removal_mask.count(b"x"), spans, kept_bytes)
    return sort_rows((row[0], *results[row]) for row in rows)


@settings(deadline=None)
@given(SHARDS, st.integers(1, 12))
def test_merged_suffix_order_and_lcp_match_full_sort(shards, depth):
    texts = [np.frombuffer(shard, np.uint8) for shard in shards]
    suffix_arrays = [burrows_wheeler.build_suffix_array(text) for text in texts]
    suffixes = [
        shard[i : i + depth]
        for shard, suffix_array in zip(shards, suffix_arrays)
        for i in suffix_array
    ]
    transforms = list(map(burrows_wheeler.transform, texts, suffix_arrays))
    interleave, lcp = burrows_wheeler.merge_transforms(transforms, depth)
    merged = [suffixes[row] for row in interleave]
    assert merged == sorted(suffixes)
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])
    ]


@pytest.mark.parametrize(("length", "home_bytes"), [(1, 2**20), (7, 60), (20, 2**20)])
def test_periodic_texts_match_brute_force(spark, length, home_bytes):
    rng = random.Random(length)
    rows = [
        (
            doc_id,
            "".join(rng.choices(["a", "ab", "é", "è", "a" * 9], k=rng.randrange(40))),
        )
        for doc_id in range(150)
    ]
    result = remove_repeated_strings(
        make_df(spark, rows, TEXTS_SCHEMA), length, home_bytes
    )
    assert rows_of(result, "doc_id", *RESULT_COLUMNS) == reference_substring_dedup(
        rows, length
    )


def test_edge_case_texts_match_brute_force(spark):
    min_length_text = corpus.random_text(random.Random(3), 30)[:100]
    rows = [
        *corpus.edge_case_texts(),
        (1, min_length_text),
        (2, f"<{min_length_text}>"),
        (3, min_length_text[1:]),
        (4, "z" * 70_000),
    ]
    result = remove_repeated_strings(
        corpus.with_conflicting_columns(spark, rows, TEXTS_SCHEMA, "n_bytes")
    )
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, *RESULT_COLUMNS]
    assert rows_of(result, "doc_id", *RESULT_COLUMNS) == reference_substring_dedup(
        rows, 100
    )


def test_phrase_in_every_document_does_not_skew_merge_buckets(spark, monkeypatch):
    rng, bucket_sizes = random.Random(4), []
    phrase = corpus.random_text(rng, 20)
    rows = [
        (n, f"{corpus.random_text(rng, 20)} {phrase} {corpus.random_text(rng, 20)}")
        for n in range(900)
    ]
    original_merge = substring_dedup._merge_homes

    def record_sizes_and_merge(passages, window):
        bucket_sizes.extend(
            row[1] for row in passages.groupBy("home").agg(F.sum("size")).collect()
        )
        return original_merge(passages, window)

    monkeypatch.setattr(substring_dedup, "_merge_homes", record_sizes_and_merge)
    result = remove_repeated_strings(
        make_df(spark, rows, TEXTS_SCHEMA), home_bytes=20_000
    )
    assert rows_of(result, "doc_id", *RESULT_COLUMNS) == reference_substring_dedup(
        rows, 100
    )
    assert max(bucket_sizes) <= 20_000


@pytest.mark.parametrize(
    "rows", [[], [(1, "short"), (2, corpus.random_text(random.Random(1), 99))]]
)
def test_input_without_duplicates_is_unchanged(spark, rows):
    result = remove_repeated_strings(make_df(spark, rows, TEXTS_SCHEMA))
    assert rows_of(result, "doc_id", "kept_bytes") == [
        (n, text.encode()) for n, text in rows
    ]


def test_job_matches_brute_force(spark, sample_dir):
    expected = reference_substring_dedup(
        corpus.read_sample_rows(sample_dir, "documents", "doc_id", "text"), 100
    )
    assert rows_of(jobs.substring_dedup(spark, sample_dir)) == [
        (*counts, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *counts, spans, kept_bytes in expected
    ]
