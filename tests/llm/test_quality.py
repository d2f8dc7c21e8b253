"""Tests for quality metrics against reference counts, quantile sketches and adaptive thresholds."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from cellmill.llm import jobs, quality, quantiles
from cellmill.operators import joins
from tests.helpers import make_df, sort_rows, rows_of
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    TEXTS_SCHEMA,
    random_text,
    whitespace_tokens,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = whitespace_tokens(text)
    lines = [line for line in (text or "").split("\n") if whitespace_tokens(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len({*lines}),
        n_repeat_words,
        failed,
    )


@pytest.fixture(scope="module")
def rows():
    """Return synthetic rows: symbol-free news, symbol-heavy code forum posts and six probes (IDs 1000-1005)."""
    rng = random.Random(7)

    def make_code_text():
        return " ".join(
            f"{word}{rng.choice('|&*')}" for word in random_text(rng, 80).split()
        )

    news_rows = [(n, random_text(rng, 80), "aa", "news") for n in range(400)]
    forum_rows = [(n, make_code_text(), "bb", None) for n in range(400, 460)]
    groups = [
        ("aa", "news"),
        ("bb", None),
        ("aa", "tiny"),
        ("bb", "tiny"),
        (None, None),
    ]
    probe_rows = [
        (doc_id, make_code_text(), *group) for doc_id, group in enumerate(groups, 1000)
    ]
    return [
        *news_rows,
        *forum_rows,
        *probe_rows,
        (1005, random_text(rng, 80).upper(), "aa", "news"),
    ]


def test_metrics_for_edge_case_texts_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b\n", "<#>\x0b", "\n", "😀 "]
    texts = corpus.edge_case_texts()
    texts += [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(200)
    ]
    docs = corpus.with_conflicting_columns(
        spark, [(*row, None, None) for row in texts], DOCUMENTS_SCHEMA, "kept"
    )
    result = quality.assess_quality(docs)
    assert rows_of(result, "doc_id", *BASE_METRIC_COLUMNS) == sort_rows(
        (n, *reference_metrics(t)) for n, t in texts
    )
    assert result.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    assert not corpus.runs_python(quality.sketch_quality(quality.measure_quality(docs)))


def test_merged_sketches_approximate_global_quantiles(spark):
    values = [0.0] * 300 + np.random.default_rng(1).lognormal(0, 4, 2700).tolist()
    rows = [("all", index % 7, value) for index, value in enumerate([*values, None])]
    values_df = make_df(spark, rows, "k string, part int, v double")
    sketches = quantiles.build_sketches(values_df, ["k", "part"], col("v"))
    probabilities = {"a": 0.05, "b": 0.25, "c": 0.5, "d": 1.0}
    actual = quantiles.estimate_quantiles(
        quantiles.merge_sketches(sketches, ["k"]), ["k"], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert actual["count"] == len(values)
    assert actual[2:] == pytest.approx(exact, rel=quantiles.RELATIVE_ERROR)


@pytest.mark.parametrize("fits_broadcast", [True, False])
def test_uses_group_thresholds_with_language_fallback(
    spark, rows, monkeypatch, fits_broadcast
):
    if not fits_broadcast:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rejected_df = quality.assess_quality(make_df(spark, rows, DOCUMENTS_SCHEMA)).filter(
        "NOT kept"
    )
    assert rows_of(rejected_df, "doc_id", "failed_rules") == [
        (1000, ["symbols"]),
        (1002, ["symbols"]),
        (1004, ["symbols"]),
        (1005, ["capitals"]),
    ]


def test_thresholds_from_multiple_batches_filter_new_rows(spark, rows):
    batch_metrics = [
        quality.measure_quality(make_df(spark, rows[n::2], DOCUMENTS_SCHEMA))
        for n in (0, 1)
    ]
    first_sketch, second_sketch = map(quality.sketch_quality, batch_metrics)
    thresholds = quality.fit_thresholds(first_sketch.union(second_sketch))
    unseen_rows = [(2000, rows[-2][1], "new", "new"), (2001, "too short", "new", "new")]
    docs = corpus.with_conflicting_columns(
        spark, rows[-6:] + unseen_rows, DOCUMENTS_SCHEMA, "kept", "n_words"
    )
    filtered_df = quality.keep_good(docs, thresholds)
    assert filtered_df.columns == docs.columns
    assert rows_of(filtered_df, "doc_id") == [(1001,), (1003,), (2000,)]


def test_measure_quality_overwrites_only_metric_columns(spark):
    result = quality.measure_quality(
        corpus.with_conflicting_columns(spark, [(1, "É a1")], TEXTS_SCHEMA, "n_words")
    )
    actual = rows_of(result, "n_words", "n_capitals", "n_non_letters", "words.k")
    assert actual == [(2, 1, 1, "v")]


def test_empty_input_returns_no_rows(spark):
    assert quality.assess_quality(make_df(spark, [], DOCUMENTS_SCHEMA)).collect() == []


def test_job_matches_reference_metrics_and_held_out_labels(spark, sample_dir):
    texts = corpus.read_sample_rows(sample_dir, "documents", "doc_id", "text")
    quality_labels = dict(
        corpus.read_sample_rows(sample_dir, "labels", "doc_id", "quality")
    )
    actual = jobs.quality_rules(spark, sample_dir).collect()
    assert sorted(row[:7] for row in actual) == sorted(
        (n, *reference_metrics(text)) for n, text in texts
    )
    eval_rows = [
        row for row in actual if row.doc_id in quality_labels and not row.base_failed
    ]
    assert np.mean([row.kept for row in eval_rows if quality_labels[row.doc_id]]) > 0.98
    assert (
        np.mean([row.kept for row in eval_rows if not quality_labels[row.doc_id]])
        < 0.15
    )
