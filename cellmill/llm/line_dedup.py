"""Corpus-wide deduplication of repeated line runs using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum line hash in each window as a
fingerprint. Identical windows select the same line, so no window-length duplicate is missed.
Positions are joined on fingerprint and extended in both directions. The extensions are grouped
rather than compared pairwise, so a line in a million documents costs only a million rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_position,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cellmill.functions.arrays import evaluate_once
from cellmill.llm.documents import pack_rows, doc_key, unpack_rows, text_or_empty
from cellmill.llm.spans import covered, gaps_between, merge_spans, spans_or_empty, span
from cellmill.llm.words import WORD_PATTERN
from cellmill.operators.joins import salted_join
from cellmill.runtime.workspace import checkpoint, scratch_tables

RESULT_COLUMNS = ("n_lines", "n_removed", "removed_runs", "kept_text")


def remove_repeated_lines(docs: DataFrame, min_lines: int = 3) -> DataFrame:
    """Remove every run of ``min_lines`` or more lines that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the document. Lines are split on LF
    and compared by a 64-bit hash. Blank lines are ignored for matching and removed only between
    removed lines. A text with fewer than ``min_lines`` lines is treated as a single run, so exact
    duplicates are removed regardless of length.

    Adds ``n_lines``, ``n_removed``, ``removed_runs`` (spans of zero-based line numbers) and
    ``kept_text`` to every row. Null and empty texts have no lines and are unchanged; long texts are
    not truncated. Null ids sort last, id ties are broken by a hash of the text, and duplicate rows
    count as one document and get the same result. Empty input produces empty output.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    with scratch_tables(docs.sparkSession, "lines") as materialize:
        positions = materialize(select_fingerprints(docs, min_lines))
        duplicate_runs = checkpoint(
            _find_duplicate_runs(
                _extend(_filter_shared_fingerprints(positions), min_lines)
            )
        )
    joined = pack_rows(docs, RESULT_COLUMNS, doc=doc_key()).join(
        duplicate_runs.hint("shuffle_hash"), "doc", "left"
    )
    return _delete_runs(joined)


def select_fingerprints(docs: DataFrame, window_size: int) -> DataFrame:
    """Return one row per ``position`` whose line hash (``fingerprint``) is a window minimum.

    ``around`` holds the hashes of all windows containing the position, starting at line ``first``.
    """

    def winnow(hashes: Column) -> Column:
        def find_min_position(start: Column) -> Column:
            return start + _leftmost_argmin(F.slice(hashes, start + 1, window_size))

        def build_fingerprint(position: Column) -> Column:
            context_start = greatest(position - window_size + 1, lit(0))
            return struct(
                hashes[position].alias("fingerprint"),
                position.alias("position"),
                context_start.alias("first"),
                F.slice(
                    hashes, context_start + 1, position + window_size - context_start
                ).alias("around"),
            )

        min_positions = array_distinct(
            transform(_window_starts(hashes, window_size), find_min_position)
        )
        return when(size(hashes) > 0, transform(min_positions, build_fingerprint))

    lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    fingerprints = evaluate_once(transform(lines, lambda line: xxhash64(line)), winnow)
    return docs.select(doc_key().alias("doc"), "text").select(
        "doc", inline(fingerprints)
    )


def _window_starts(hashes: Column, window_size: int) -> Column:
    return sequence(lit(0), greatest(size(hashes) - window_size, lit(0)))


def _leftmost_argmin(hashes: Column) -> Column:
    return (array_position(hashes, array_min(hashes)) - 1).cast("int")


def _filter_shared_fingerprints(positions: DataFrame) -> DataFrame:
    """Return the positions whose fingerprint was selected more than once."""
    shared_fingerprints = (
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    return salted_join(positions, shared_fingerprints, "fingerprint", "doc", "inner")


def _extend(positions: DataFrame, window_size: int) -> DataFrame:
    """Expand each position into one row per window (``run``) that selected it."""
    return (
        positions.withColumn(
            "skipped", explode(_window_starts(col("around"), window_size))
        )
        .withColumn("start", col("first") + col("skipped"))
        .withColumn("run", F.slice("around", col("skipped") + 1, window_size))
        .filter(col("start") + _leftmost_argmin(col("run")) == col("position"))
        .select("doc", "start", "run")
    )


def _find_duplicate_runs(windows: DataFrame) -> DataFrame:
    """Exclude each window's first occurrence and merge the rest into maximal ``runs`` per document."""
    first_occurrences = (
        windows.groupBy("run")
        .agg(F.min(struct("doc", "start")).alias("at"))
        .select("at.*")
    )
    line_span = span(col("start"), col("start") + size("run"))
    return (
        windows.join(first_occurrences, ["doc", "start"], "left_anti")
        .groupBy("doc")
        .agg(merge_spans(collect_set(line_span)).alias("runs"))
    )


def _delete_runs(df: DataFrame) -> DataFrame:
    text = col("row.text").cast("string")
    lines = col("lines")
    removed_runs = col("removed_runs")

    def to_original_line_spans(line_numbers: Column) -> Column:
        return transform(
            "runs",
            lambda run: span(
                line_numbers[run["start"]], line_numbers[run["end"] - 1] + 1
            ),
        )

    def slice_lines(gap: Column) -> Column:
        return F.slice(lines, gap["start"] + 1, gap["end"] - gap["start"])

    non_blank_indices = array_compact(
        transform(lines, lambda line, i: when(line.rlike(WORD_PATTERN), i))
    )
    runs = when(
        isnotnull("runs"), evaluate_once(non_blank_indices, to_original_line_spans)
    )
    remaining_lines = flatten(
        transform(gaps_between(removed_runs, size(lines)), slice_lines)
    )
    df = df.withColumn("lines", when(text != "", split(text, "\n")).otherwise(array()))
    return unpack_rows(
        df.withColumn("removed_runs", spans_or_empty(runs)),
        size(lines).cast("bigint").alias("n_lines"),
        covered(removed_runs).alias("n_removed"),
        removed_runs,
        when(isnull("runs"), text)
        .otherwise(array_join(remaining_lines, "\n"))
        .alias("kept_text"),
    )
