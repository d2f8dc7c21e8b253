"""Tests for the suffix automaton against brute-force search, and licence scans of synthetic files."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmill.llm import jobs
from cellmill.llm.license_texts import PHRASES, TEMPLATES
from cellmill.llm.licenses import scan_licenses
from cellmill.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import make_df, sort_rows, rows_of
from tests.llm import corpus
from tests.llm.corpus import CONFLICTING_COLUMNS, TEXTS_SCHEMA, normalized_tokens

MIT = dict(TEMPLATES)["mit"]


def reference_mentions(text):
    words = normalized_tokens(text)
    phrases = [(label, normalized_tokens(phrase)) for label, phrase in PHRASES]
    return [
        (label, start)
        for start in range(len(words))
        for label, phrase in phrases
        if words[start : start + len(phrase)] == phrase
    ]


def scan_notices(spark, text, **options):
    return (
        scan_licenses(make_df(spark, [(1, text)], TEXTS_SCHEMA), **options)
        .first()
        .notices
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=9), max_size=4),
    st.text("abcd", max_size=20),
)
def test_automaton_finds_all_match_positions(sequences, text):
    automaton = SuffixAutomaton(sequences)
    actual = {
        (end, seq_index, seq_end): length
        for end, longest, state in automaton.matching_statistics(text)
        for seq_index, seq_end, length in automaton.places(state, longest, 1)
    }
    assert actual == {
        (end, seq_index, seq_end): length
        for end in range(len(text) + 1)
        for seq_index, sequence in enumerate(sequences)
        for seq_end in range(len(sequence) + 1)
        for length in range(1, min(end, seq_end) + 1)
        if text[end - length : end] == sequence[seq_end - length : seq_end]
    }


def test_mentions_in_edge_case_texts_match_brute_force(spark):
    rows = [
        (doc_id, text and f"{text} mit_LICENSE")
        for doc_id, text in corpus.edge_case_texts()
    ]
    rows += [
        (
            1,
            "MIT MIT\nLicense; Apache-License, submit license, mit licensed, mit license",
        ),
        (2, "general general public license apache license"),
        *enumerate((text for _, text in TEMPLATES), 3),
    ]
    result = scan_licenses(
        corpus.with_conflicting_columns(spark, rows, TEXTS_SCHEMA, "mentions")
    )
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_words",
        "mentions",
        "notices",
    ]
    assert rows_of(result, "doc_id", "n_words", "mentions") == sort_rows(
        (doc_id, len(normalized_tokens(text)), reference_mentions(text))
        for doc_id, text in rows
    )


def test_each_template_matches_only_itself_with_full_coverage(spark):
    docs = make_df(spark, enumerate(text for _, text in TEMPLATES), TEXTS_SCHEMA)
    for row in scan_licenses(docs).collect():
        assert row.notices == [
            (TEMPLATES[row.doc_id][0], 0, row.n_words, 0, row.n_words, 1.0)
        ]


def test_matches_are_chained_across_edits(spark):
    length = len(normalized_tokens(MIT))
    edited = MIT.replace("any person", "any single firm").replace(" publish,", "")
    (notice,) = scan_notices(spark, "// Header\n// " + edited.replace(", ", ",\n// "))
    assert notice == (
        "mit",
        1,
        1 + length,
        0,
        length,
        pytest.approx((length - 2) / length),
    )


def test_reordered_or_distant_fragments_do_not_form_a_notice(spark):
    words = MIT.split()
    first = " ".join(words[:24])
    second = " ".join(words[24:])
    assert scan_notices(spark, f"{second} {first}") == []
    assert scan_notices(spark, f"{first} {'filler ' * 13} {second}") == []
    assert len(scan_notices(spark, f"{first} {'filler ' * 12} {second}")) == 1


def test_repeated_notices_are_reported_separately(spark):
    assert [notice.coverage for notice in scan_notices(spark, f"{MIT}\n" * 300)] == [
        1.0
    ] * 300


def test_supports_custom_templates(spark):
    notices = scan_notices(
        spark, "x Staff only!", phrases=[], templates=[("staff", "staff only")]
    )
    assert notices == [("staff", 1, 3, 0, 2, 1.0)]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_df(spark, [], TEXTS_SCHEMA)).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    texts = dict(corpus.read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    actual = jobs.license_scan(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        text = texts[row.doc_id]
        mentions = reference_mentions(text)
        labels = {label for label, _ in mentions}
        starts = [start for _, start in mentions]
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (
            len(normalized_tokens(text)),
            len(starts),
            *start_bounds,
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(","))
        assert ("cc-by-nc" in row.labels) == (
            "cc by nc 4 0" in " ".join(normalized_tokens(text))
        )
        assert 0 < row.score <= 1 if row.labels else row.score == 0
