"""Exact substring deduplication across a corpus (Lee et al., 2022).

No corpus-wide suffix array is built. ``passages`` routes candidate passages to buckets (the
``home`` column) so that equal substrings are co-located. Identical passages are deduplicated to
their first occurrence, since heavy duplication would overload a task. ``burrows_wheeler`` then
builds the transforms of small shards of the distinct passages, merges them, and finds the repeats
in the merged order.

A skewed bucket with too many distinct passages, such as one for a very common phrase, is routed
again with whole windows as anchors and very small chunks as buckets. Every passage in such a bucket
consists of windows from one chunk, which limits it to a few thousand distinct passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    struct,
    substring,
    transform,
)

from cellmill.functions.arrays import evaluate_once
from cellmill.llm.burrows_wheeler import find_repeated_windows
from cellmill.llm.documents import pack_rows, doc_key, unpack_rows, text_or_empty
from cellmill.llm.passages import RoutingConfig, route_passages
from cellmill.llm.spans import covered, gaps_between, merge_spans, spans_or_empty, span
from cellmill.operators.joins import lookup_join
from cellmill.runtime.session import get_shuffle_partitions
from cellmill.runtime.workspace import checkpoint, scratch_tables

RESULT_COLUMNS = ("n_bytes", "n_removed", "removed_spans", "kept_bytes")
MAX_WINDOW_BYTES = 10_000

_ORIGIN_COLUMNS = ["id", "digest", "offset"]
_MERGE_BATCH_BYTES = 2**17


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 100, home_bytes: int = 2 * _MERGE_BATCH_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that has an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id``, or a lower offset in the same document.
    Substrings are matched against the original input, may overlap, and never span documents. The
    result is exact: hashes only select candidates. ``home_bytes`` limits the size of a single merge
    and does not affect the result.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` and ``kept_bytes`` to every row. All are in
    UTF-8 bytes, so a span boundary may split a character. Null text is treated as empty, and long
    text is split across tasks. Null ids sort last, ties on id are broken by a hash of the text, and
    duplicate rows are treated as one document and get the same result. Empty input returns an empty
    result.
    """
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {MAX_WINDOW_BYTES}")
    texts = docs.select(
        doc_key().alias("doc"), text_or_empty().cast("binary").alias("content")
    )
    texts = texts.select("doc.*", lit(0).cast("bigint").alias("offset"), "content")
    with scratch_tables(docs.sparkSession, "strings") as materialize:
        removed_spans = checkpoint(
            _find_repeated_spans(texts, min_bytes, home_bytes, materialize)
            .groupBy(struct("id", "digest").alias("doc"))
            .agg(
                merge_spans(collect_set(span(col("start"), col("end")))).alias("spans")
            )
        )
    joined = pack_rows(docs, RESULT_COLUMNS, doc=doc_key()).join(
        removed_spans.hint("shuffle_hash"), "doc", "left"
    )
    content = coalesce(col("row.text").cast("string"), lit("")).cast("binary")
    spans = spans_or_empty(col("spans"))
    return unpack_rows(
        joined,
        octet_length(content).cast("bigint").alias("n_bytes"),
        covered(spans).alias("n_removed"),
        spans.alias("removed_spans"),
        evaluate_once(content, lambda value: _remove_spans(value, spans)).alias(
            "kept_bytes"
        ),
    )


def _find_repeated_spans(
    texts: DataFrame,
    window_bytes: int,
    home_bytes: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the document key, ``start`` and ``end`` of each run of repeated windows."""
    size = octet_length("content")
    coarse_routing = RoutingConfig(
        window_bytes, anchor=max(1, window_bytes * 2 // 5), piece=2**15
    )
    distinct, duplicate_spans = _deduplicate_passages(
        texts, _collect_sum(texts, size), coarse_routing, materialize
    )
    bucket_sizes = distinct.groupBy("home").agg(F.sum("size").alias("load"))
    skewed_buckets = materialize(bucket_sizes.filter(col("load") > home_bytes))
    if skewed_bytes := _collect_sum(skewed_buckets, col("load")):
        flagged = lookup_join(distinct, skewed_buckets, "home", "digest", "left")
        fine_routing = RoutingConfig(window_bytes, anchor=window_bytes, piece=64)
        rerouted, extra_spans = _deduplicate_passages(
            flagged.filter("load > 0"), skewed_bytes, fine_routing, materialize
        )
        distinct = flagged.filter("load IS NULL").drop("load").unionByName(rerouted)
        duplicate_spans = duplicate_spans.union(extra_spans)
    return _merge_homes(distinct, window_bytes).union(duplicate_spans)


def _collect_sum(df: DataFrame, amount: Column) -> int:
    return df.agg(F.sum(amount)).first()[0] or 0


def _deduplicate_passages(
    texts: DataFrame,
    total_bytes: int,
    routing: RoutingConfig,
    materialize: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each passage per bucket, and the spans of its duplicates."""
    size = octet_length("content").alias("size")
    passages = materialize(
        route_passages(texts, total_bytes, routing).select("*", size)
    )
    first_occurrences = passages.groupBy("home", "content").agg(
        F.min(struct(*_ORIGIN_COLUMNS)).alias("first")
    )
    distinct = materialize(first_occurrences.select("home", "first.*", "content", size))
    duplicates = passages.join(distinct, _ORIGIN_COLUMNS, "left_anti")
    return distinct, duplicates.select(*_ORIGIN_COLUMNS, col("offset") + col("size"))


def _merge_homes(passages: DataFrame, window_bytes: int) -> DataFrame:
    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_by_partition(batches):
            _, ids, digests, offsets, contents = zip(*rows)
            passage_indexes, first_starts, last_starts = find_repeated_windows(
                contents, window_bytes
            )
            id_, digest, offset = np.array([ids, digests, offsets], np.int64)[
                :, passage_indexes
            ]
            yield pa.record_batch(
                [
                    id_,
                    digest,
                    offset + first_starts,
                    offset + last_starts + window_bytes,
                ],
                ["id", "digest", "start", "end"],
            )

    return (
        passages.select("home", *_ORIGIN_COLUMNS, "content")
        .repartition(get_shuffle_partitions(passages.sparkSession), "home")
        .sortWithinPartitions("home", *_ORIGIN_COLUMNS)
        .mapInArrow(find_repeats, "id bigint, digest bigint, start bigint, end bigint")
    )


def _batch_by_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Group sorted passages into batches sized for the CPU cache, never splitting a bucket."""
    rows: list[tuple] = []
    buffered_bytes = 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if buffered_bytes >= _MERGE_BATCH_BYTES and row[0] != rows[-1][0]:
                yield rows
                rows, buffered_bytes = [], 0
            rows.append(row)
            buffered_bytes += len(row[-1])
    if rows:
        yield rows


def _remove_spans(content: Column, spans: Column) -> Column:
    def extract_segment(gap: Column) -> Column:
        # Casts between binary and string do not validate UTF-8, so split characters are preserved.
        return substring(content, gap["start"] + 1, gap["end"] - gap["start"]).cast(
            "string"
        )

    segments = transform(gaps_between(spans, octet_length(content)), extract_segment)
    return array_join(segments, "").cast("binary")
