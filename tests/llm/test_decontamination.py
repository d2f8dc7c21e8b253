"""Tests that the prefix-filtered join exactly matches a brute-force n-gram search."""

import hashlib
import random
from collections import defaultdict

import pytest

from cellmill.llm import decontamination, jobs
from cellmill.llm.decontamination import drop_contaminated, find_contamination
from cellmill.operators import joins
from tests.helpers import make_df, sort_rows, rows_of
from tests.llm import corpus
from tests.llm.corpus import TEXTS_SCHEMA, normalized_tokens

ITEMS_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")


def reference_contamination(rows, items, max_changed=0):
    ngrams_by_length = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = normalized_tokens(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ngram = tuple(words[start : start + 10])
            ngrams_by_length[len(item_ngram)][item_ngram].add(
                "" if item_id is None else str(item_id)
            )

    def find_matching_items(ngram):
        index = ngrams_by_length[len(ngram)]
        max_mismatches = min(max_changed, max(0, len(ngram) - 3) // 3)
        if not max_mismatches:
            return index.get(ngram, ())
        return {
            i
            for candidate in index
            if sum(a != b for a, b in zip(candidate, ngram)) <= max_mismatches
            for i in index[candidate]
        }

    results = []
    for doc_id, text in rows:
        words = tuple(normalized_tokens(text))
        matched_positions = set()
        item_ids = set()
        for length in list(ngrams_by_length):
            for start in range(len(words) - length + 1):
                if matched_ids := find_matching_items(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    item_ids.update(matched_ids)
        results.append((doc_id, len(words), len(matched_positions), sorted(item_ids)))
    return sort_rows(results)


def random_repetitive_text(rng, word_count):
    return " ".join(rng.choices(["A", "b,", "é"], k=word_count))


@pytest.fixture(scope="module")
def items():
    rng = random.Random(1)
    passage = corpus.edge_case_texts()[3][1]
    short_items = [
        (9, "ONE!"),
        (10, "same id"),
        (11, "a a a a"),
        (12, ""),
        (13, None),
        (14, "..."),
    ]
    long_items = [
        (None, passage),
        (2, passage[40:]),
        (2, passage[40:]),
        (2, random_repetitive_text(rng, 10)),
    ]
    return [
        *short_items,
        *long_items,
        *((item_id, random_repetitive_text(rng, 30)) for item_id in range(20, 30)),
    ]


@pytest.fixture(scope="module")
def babbling(items):
    rng = random.Random(2)
    rows = [
        (doc_id, random_repetitive_text(rng, rng.randrange(90))) for doc_id in range(60)
    ]
    words = items[-1][1].split()
    return rows + [
        (60, " ".join(words[:9])),
        (61, "-".join(words[:10])),
        (62, " ".join(words[5:])),
    ]


@pytest.mark.parametrize("fits_in_memory", [True, False])
def test_edge_case_texts_and_items_match_brute_force(
    spark, items, babbling, monkeypatch, fits_in_memory
):
    if not fits_in_memory:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", 2)
    rows = corpus.edge_case_texts() + babbling
    docs = corpus.with_conflicting_columns(
        spark, rows, TEXTS_SCHEMA, "n_words", "item_id"
    )
    result = find_contamination(
        docs, corpus.with_conflicting_columns(spark, items, ITEMS_SCHEMA, "doc_id")
    )
    assert rows_of(result, *RESULT_COLUMNS) == reference_contamination(rows, items)


def test_longer_prefix_finds_ngrams_with_one_substitution(spark, items, babbling):
    docs = make_df(spark, babbling, TEXTS_SCHEMA)
    benchmark = make_df(spark, items, ITEMS_SCHEMA)
    actual = rows_of(
        find_contamination(docs, benchmark, max_changed=1), *RESULT_COLUMNS
    )
    assert (
        actual
        == reference_contamination(babbling, items, 1)
        != reference_contamination(babbling, items)
    )


def test_drop_contaminated_keeps_exactly_the_clean_rows(spark, items, babbling):
    rows = corpus.edge_case_texts(100) + babbling * 2
    docs = corpus.with_conflicting_columns(spark, rows, TEXTS_SCHEMA)
    result = drop_contaminated(docs, make_df(spark, items, ITEMS_SCHEMA))
    assert result.columns == docs.columns
    clean_rows = [
        row for row in rows if not reference_contamination([row], items)[0][2]
    ]
    assert rows_of(result, "doc_id", "text") == sort_rows(clean_rows)


def test_empty_inputs_produce_no_matches(spark, items):
    result = find_contamination(
        make_df(spark, [(1, "a b")], TEXTS_SCHEMA), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert rows_of(result) == [(1, 2, 0, [], [])]
    assert (
        find_contamination(
            make_df(spark, [], TEXTS_SCHEMA), make_df(spark, items, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_decontaminate_job_matches_brute_force(spark, sample_dir):
    expected = reference_contamination(
        corpus.read_sample_rows(sample_dir, "documents", "doc_id", "text"),
        corpus.read_sample_rows(sample_dir, "benchmark", "item_id", "text"),
    )
    assert any(ids for *_, ids in expected)
    assert rows_of(jobs.decontaminate(spark, sample_dir)) == [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(ids),
        )
        for *counts, ids in expected
    ]
