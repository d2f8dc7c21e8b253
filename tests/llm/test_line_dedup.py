"""Tests that winnowing finds the same duplicate line runs as a brute-force window comparison."""

import random

import pytest

from cellmill.llm import jobs
from cellmill.llm.line_dedup import (
    RESULT_COLUMNS,
    remove_repeated_lines,
    select_fingerprints,
)
from tests.helpers import make_df, sort_rows, rows_of
from tests.llm import corpus
from tests.llm.corpus import CONFLICTING_COLUMNS, TEXTS_SCHEMA


def reference_line_dedup(rows, min_lines):
    seen, results = set(), {}
    for row in sorted(set(rows), key=corpus.precedence):
        lines = row[1].split("\n") if row[1] else []
        nonblank_indices = [
            index for index, line in enumerate(lines) if corpus.whitespace_tokens(line)
        ]
        removed = set()
        for start in range(
            max(len(nonblank_indices) - min_lines + 1, bool(nonblank_indices))
        ):
            window = nonblank_indices[start : start + min_lines]
            run = tuple(lines[index] for index in window)
            if run in seen:
                removed.update(window)
            seen.add(run)
        for prev_index, next_index in zip(nonblank_indices, nonblank_indices[1:]):
            if {prev_index, next_index} <= removed:
                removed.update(range(prev_index, next_index))
        kept_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results[row] = (len(lines), len(removed), kept_text if removed else row[1])
    return sort_rows((row[0], *results[row]) for row in rows)


@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_edge_case_and_random_texts_match_brute_force(spark, min_lines):
    rng = random.Random(min_lines)
    rows = corpus.edge_case_texts() + [
        (
            doc_id,
            "\n".join(
                rng.choices(["a", "b", "c", "d\r", "", " "], k=rng.randrange(14))
            ),
        )
        for doc_id in range(200)
    ]
    result = remove_repeated_lines(
        corpus.with_conflicting_columns(spark, rows, TEXTS_SCHEMA, "N_LINES"), min_lines
    )
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, *RESULT_COLUMNS]
    actual = rows_of(result, "doc_id", "n_lines", "n_removed", "kept_text")
    assert actual == reference_line_dedup(rows, min_lines)


def test_detects_duplicate_run_when_lines_first_appear_separately(spark):
    rows = [(1, "a\nx\nb\ny\nc"), (2, "p\na\nb\nc\nq"), (3, "r\na\n\nb\nc\nq\ns")]
    result = remove_repeated_lines(make_df(spark, rows, TEXTS_SCHEMA))
    assert rows_of(result, "doc_id", "removed_runs", "kept_text")[1:] == [
        (2, [], rows[1][1]),
        (3, [(1, 6)], "r\ns"),
    ]


def test_selects_about_half_of_lines_as_fingerprints(spark):
    text = "\n".join(map(str, range(2000)))
    assert (
        900
        < select_fingerprints(make_df(spark, [(1, text)], TEXTS_SCHEMA), 3).count()
        < 1100
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_df(spark, [], TEXTS_SCHEMA)).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    actual = rows_of(jobs.line_dedup(spark, sample_dir).drop("n_runs"))
    assert actual == reference_line_dedup(
        corpus.read_sample_rows(sample_dir, "documents", "doc_id", "text"), 1
    )


def test_job_removes_one_and_two_line_duplicates(spark, tmp_path):
    rng = random.Random(7)
    paragraph, first_line, second_line = (
        corpus.random_text(rng, n_words) for n_words in (60, 30, 30)
    )
    rows = [
        (1, f"a\n{paragraph}\nb\n{first_line}\n{second_line}\nc\nshort line"),
        (2, f"d\n{paragraph}\ne"),
        (3, f"f\n{first_line}\n\n{second_line}\ng"),
        (4, "h\nshort line\ni\nh"),
    ]
    make_df(spark, rows, TEXTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows_of(jobs.line_dedup(spark, str(tmp_path)).drop("n_lines")) == [
        (1, 0, 0, rows[0][1]),
        (2, 1, 1, "d\ne"),
        (3, 3, 1, "f\ng"),
        (4, 2, 2, "h\ni"),
    ]
