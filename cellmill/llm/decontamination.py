"""Find benchmark passages in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles. Under any ordering of those shingles, a text
that contains the window must contain one of the first few (Chaudhuri, Ganti and Kaushik, 2006).
Only this prefix is joined, and ordering by ascending corpus frequency minimises the number of
candidates. A positional filter checks that the window fits in the document on both sides of the
shingle (based on Xiao et al., 2008), and the remaining candidates are verified word by word.

Texts are scanned twice and never shuffled. A bounded-size Bloom filter drops non-matching shingles
before the shuffles, so the benchmark itself does not need to fit in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from cellmill.llm.documents import (
    pack_rows,
    doc_key,
    apply_text_udf,
    split_by_bloom_filter,
    text_or_empty,
)
from cellmill.llm.spans import covered, merge_spans, spans_or_empty, span
from cellmill.llm.words import tokenize_normalized
from cellmill.operators.bloom import build_bloom_probe
from cellmill.operators.joins import lookup_join
from cellmill.runtime.workspace import checkpoint

_SHINGLE_WORDS = 3
_MAX_FILTER_WORDS = 2**22
_HASH_BATCH_SIZE = 2**18
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_WINDOWS_TYPE = "array<struct<words: array<binary>, shingles: array<bigint>>>"
_PROBES_SCHEMA = """
    n_words bigint,
    probes array<struct<shingle: bigint, position: int, first: int, around: array<binary>>>
"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, max_changed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans`` and sorted ``item_ids`` per row.

    A window is ``window_words`` consecutive words of a benchmark ``text``, or the whole text if it
    is shorter. It matches wherever a document has the same words with at most ``max_changed``
    substitutions; the limit is lowered for short windows so that one shingle stays intact. Case and
    punctuation are ignored. Words inside any match count as hits. Spans use 0-based word offsets.

    Texts are not truncated, and null or empty texts have no words. Item IDs are cast to strings,
    with null treated as empty, and deduplicated. Ties in shingle frequency are broken by hash,
    which does not affect results. Document IDs may be null or duplicated, and duplicate rows produce
    duplicate results. Other columns are ignored, and an empty benchmark produces no hits.
    """
    probed_docs, hits = _match_benchmark(docs, benchmark, window_words, max_changed)
    spans = spans_or_empty(col("hit_spans"))
    return probed_docs.join(hits, "doc", "left").select(
        "doc_id",
        "n_words",
        covered(spans).alias("n_hit"),
        spans.alias("hit_spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, max_changed: int = 0
) -> DataFrame:
    """Drop rows for which ``find_contamination`` reports a hit, leaving the rest unchanged.

    Only rows that pass a Bloom filter of the contaminated documents are shuffled.
    """
    _, hits = _match_benchmark(docs, benchmark, window_words, max_changed)
    contaminated = checkpoint(hits.select("doc"))
    candidates, clean = split_by_bloom_filter(
        pack_rows(docs, [], doc=doc_key()), contaminated
    )
    false_positives = candidates.join(
        contaminated.hint("shuffle_hash"), "doc", "left_anti"
    )
    return clean.select("row").union(false_positives.select("row")).select("row.*")


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_changed: int
) -> tuple[DataFrame, DataFrame]:
    """Return all documents with their probes, and the hits for each matching document."""
    if window_words < 1 or max_changed < 0:
        raise ValueError("a window needs a word, and max_changed can't be negative")
    windows = checkpoint(_build_benchmark_windows(benchmark, window_words, max_changed))
    width = least(size("words"), lit(_SHINGLE_WORDS))
    widths = sorted(windows.agg(collect_set(width)).first()[0])
    shingle_counts = checkpoint(_count_shingle_occurrences(docs, windows, widths))
    prefixes = checkpoint(_select_prefix_shingles(windows, shingle_counts))
    probed_docs = checkpoint(_build_probes(docs, prefixes, widths, window_words))
    probes = probed_docs.select("doc", "n_words", inline("probes"))
    return probed_docs, _aggregate_hits(
        _verify_candidates(lookup_join(probes, prefixes, "shingle", "doc"))
    )


def _hash_shingles(
    words: Sequence[bytes], widths: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield an array of shingle hashes, indexed by start word, for each width in ``widths``."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    ).view(np.int64)
    hashes = word_hashes
    for width in range(1, _SHINGLE_WORDS + 1):
        if width > 1:
            hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[width - 1 :]
        if width in widths:
            yield hashes


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, max_changed: int
) -> DataFrame:
    """Return distinct windows: ``words``, ``shingles``, ``item_ids`` and ``allowed`` mismatches."""

    def extract_windows(text: bytes) -> list[tuple]:
        words = tokenize_normalized(text)
        length = min(window_words, len(words))
        width = min(_SHINGLE_WORDS, length)
        return [
            (
                words[start : start + length],
                hashes[start : start + length - width + 1].tolist(),
            )
            for hashes in _hash_shingles(words, [width])
            for start in range(len(words) - length + 1)
        ]

    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    mismatch_limit = floor((size("shingles") - 1) / _SHINGLE_WORDS).cast("int")
    return (
        benchmark.select(
            item_id, apply_text_udf(extract_windows, _WINDOWS_TYPE).alias("windows")
        )
        .select("item_id", inline("windows"))
        .groupBy("words", "shingles")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("allowed", least(mismatch_limit, lit(max_changed)))
    )


def _build_shingle_filter(shingles: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    filter_words = min(4 * shingles.count() + 1, _MAX_FILTER_WORDS)
    return build_bloom_probe(shingles, col("shingle"), filter_words)


def _count_shingle_occurrences(
    docs: DataFrame, windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the corpus frequency of each benchmark ``shingle`` as ``uses``."""
    bloom_probe = _build_shingle_filter(
        windows.select(explode("shingles").alias("shingle")).distinct()
    )

    def count_hashes(buffer: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.concatenate(buffer)
        shingles, counts = np.unique(hashes[bloom_probe(hashes)], return_counts=True)
        return pa.record_batch({"shingle": shingles, "uses": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for text in (text for batch in batches for text in batch[0]):
            for hashes in _hash_shingles(tokenize_normalized(text.as_py()), widths):
                buffer.append(hashes)
                buffer_size += len(hashes) + 1
            if buffer_size >= _HASH_BATCH_SIZE:
                yield count_hashes(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield count_hashes(buffer)

    partial_counts = docs.select(text_or_empty().cast("binary")).mapInArrow(
        count_partition, "shingle long, uses long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))


def _select_prefix_shingles(windows: DataFrame, uses: DataFrame) -> DataFrame:
    """Select each window's rarest shingles, one more than its allowed mismatches could affect."""
    tokens = windows.select("words", posexplode("shingles").alias("offset", "shingle"))
    token = struct(coalesce("uses", lit(0)).alias("uses"), "shingle", "offset")
    sorted_tokens = (
        lookup_join(tokens, uses, "shingle", "words", "left")
        .groupBy("words")
        .agg(sort_array(collect_list(token)).alias("tokens"))
    )
    prefix = F.slice("tokens", 1, col("allowed") * _SHINGLE_WORDS + 1)
    indexed = windows.join(sorted_tokens, "words")
    return indexed.select("words", "item_ids", "allowed", inline(prefix)).drop("uses")


def _build_probes(
    docs: DataFrame, prefixes: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Find candidate prefix shingle positions per document, with context words in ``around``."""
    bloom_probe = _build_shingle_filter(prefixes)

    def extract_probes(text: bytes) -> tuple:
        words, probes = tokenize_normalized(text), []
        for hashes in _hash_shingles(words, widths):
            for position in bloom_probe(hashes).tolist():
                context_start = max(0, position - window_words + 1)
                context = words[context_start : position + window_words]
                probes.append((int(hashes[position]), position, context_start, context))
        return len(words), probes

    probed_docs = docs.select(
        "doc_id",
        doc_key().alias("doc"),
        apply_text_udf(extract_probes, _PROBES_SCHEMA).alias("found"),
    )
    return probed_docs.select("doc_id", "doc", "found.*")


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose window fits in the document with at most ``allowed`` mismatches."""
    start = col("position") - col("offset")
    length = size("words")
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    doc_words = F.slice("around", start - col("first") + 1, length)
    n_mismatches = size(
        array_remove(zip_with(doc_words, "words", lambda a, b: a == b), True)
    )
    verified = candidates.filter(when(in_bounds, n_mismatches <= col("allowed")))
    return verified.select(
        "doc", "item_ids", sequence(start, start + length - 1).alias("hit")
    )


def _aggregate_hits(occurrences: DataFrame) -> DataFrame:
    positions = array_distinct(flatten(collect_set("hit")))
    return occurrences.groupBy("doc").agg(
        merge_spans(transform(positions, lambda pos: span(pos, pos + 1))).alias(
            "hit_spans"
        ),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
