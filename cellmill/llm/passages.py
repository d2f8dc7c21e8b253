"""Co-locate all occurrences of a substring without shuffling one row per byte.

Each text window has an *anchor*: its minimum-hash substring, or minimizer (Roberts et al., 2004).
Identical windows have identical anchors, and adjacent windows usually share one. A window whose
anchor is unique in the corpus cannot be a duplicate. Every other anchor is assigned a logical
partition (``home``), identified by one of the text chunks containing it. Anchors in a duplicated
region usually get the same partition, so the region is shuffled as a single *passage* and
co-located with all of its candidate matches.

Chunks are shuffled once into batches (``lot``). Each batch emits packed arrays of *claims*, or
(anchor, proposed partition) pairs. A batch emits each anchor at most twice, so a phrase that
appears in every document does not cause task skew.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cellmill.llm.burrows_wheeler import run_start_mask
from cellmill.runtime.session import get_shuffle_partitions

PASSAGE_SCHEMA = "home bigint, id bigint, digest bigint, offset bigint, content binary"

_BATCH_BYTES = 2**22
_ANCHORS_PER_GROUP = 2**19
_SCAN_BLOCK_BYTES = 2**16
_CLAIM_DTYPE = np.dtype([("anchor", "<u8"), ("home", "<u4")])
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)


class RoutingConfig(NamedTuple):
    """Window and anchor sizes in bytes, and the maximum number of windows per chunk (``piece``)."""

    window: int
    anchor: int
    piece: int


def route_passages(
    texts: DataFrame, total_bytes: int, config: RoutingConfig
) -> DataFrame:
    """Return the passages that may contain duplicates. Identical windows get the same ``home``.

    Each row of ``texts`` holds the ``content`` at ``offset`` in the document identified by ``id``
    and ``digest``. No window appears in two passages. ``total_bytes`` is used only to size tasks.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    estimated_anchors = 2 * total_bytes / (config.window - config.anchor + 2)
    num_buckets = max(num_partitions, math.ceil(estimated_anchors / _ANCHORS_PER_GROUP))
    num_batches = max(num_buckets, math.ceil(total_bytes / _BATCH_BYTES))
    chunk_hash = xxhash64("id", "digest", "offset")
    chunks = texts.select(
        "id", "digest", inline(_split_into_chunks(config))
    ).withColumns(
        {
            "lot": pmod(chunk_hash, lit(num_batches)),
            "home": shiftrightunsigned(chunk_hash, 32),
        }
    )

    def propose_partitions(batch: pa.Table) -> pa.Table:
        return _propose_anchor_partitions(batch, config, num_buckets)

    def extract_passages(batch: pa.Table, assignments: pa.Table) -> pa.Table:
        return _extract_passages(batch, assignments, config)

    claims = chunks.groupBy("lot").applyInArrow(
        propose_partitions, "bucket long, claims binary, lot long"
    )
    assignments = claims.groupBy("bucket").applyInArrow(
        _resolve_anchor_partitions, "lot long, claims binary"
    )
    return (
        chunks.groupBy("lot")
        .cogroup(assignments.groupBy("lot"))
        .applyInArrow(extract_passages, PASSAGE_SCHEMA)
    )


def _split_into_chunks(config: RoutingConfig) -> Column:
    """Split content into overlapping chunks so that exactly one fully contains each window."""

    def build_chunk(start: Column) -> Column:
        content = substring("content", start + 1, config.piece + config.window - 1)
        return struct((col("offset") + start).alias("offset"), content.alias("content"))

    last_start = octet_length("content") - config.window
    return when(
        last_start >= 0,
        transform(sequence(lit(0), last_start, lit(config.piece)), build_chunk),
    )


def _propose_anchor_partitions(
    batch: pa.Table, config: RoutingConfig, num_buckets: int
) -> pa.Table:
    """Emit each anchor's minimum partition in the batch, twice if the anchor repeats within it."""
    chunk_indices, _, _, anchors = _find_anchor_runs(
        batch["content"].to_pylist(), config
    )
    order = np.argsort(anchors)
    claims, anchor_counts = _min_partition_per_anchor(
        anchors[order], batch["home"].to_numpy()[chunk_indices[order]]
    )
    claims = claims.repeat(np.minimum(anchor_counts, 2))
    bucket_ids = (claims["anchor"] >> _HALF_WORD_BITS) * np.uint64(
        num_buckets
    ) >> _HALF_WORD_BITS
    serialized = _serialize_claims("bucket", bucket_ids.astype(np.int64), claims)
    return serialized.append_column("lot", pa.repeat(batch["lot"][0], len(serialized)))


def _resolve_anchor_partitions(bucket: pa.Table) -> pa.Table:
    """For each batch, return the global minimum partition of its anchors with multiple claims."""
    claims, claims_per_row = _deserialize_claims(bucket)
    order = np.argsort(claims["anchor"])
    resolved, anchor_counts = _min_partition_per_anchor(
        claims["anchor"][order], claims["home"][order]
    )
    batch_ids = (
        bucket["lot"]
        .to_numpy()
        .repeat(claims_per_row)[order[(anchor_counts > 1).repeat(anchor_counts)]]
    )
    batch_order = np.argsort(batch_ids)
    return _serialize_claims(
        "lot",
        batch_ids[batch_order],
        resolved.repeat(anchor_counts * (anchor_counts > 1))[batch_order],
    )


def _extract_passages(
    batch: pa.Table, assignments: pa.Table, config: RoutingConfig
) -> pa.Table:
    """Extract each maximal run of windows whose anchors are assigned to the same partition."""
    contents = batch["content"].to_pylist()
    chunk_indices, starts, ends, anchors = _find_anchor_runs(contents, config)
    resolved, _ = _deserialize_claims(assignments)
    match_indices = pc.index_in(pa.array(anchors), pa.array(resolved["anchor"]))
    partition_ids = resolved["home"][match_indices.drop_null().to_numpy()].astype(
        np.int64
    )
    is_shared = match_indices.is_valid().to_numpy(zero_copy_only=False)
    chunk_indices = chunk_indices[is_shared]
    starts = starts[is_shared]
    ends = ends[is_shared]
    is_start = (
        run_start_mask(partition_ids)
        | run_start_mask(chunk_indices)
        | (starts != np.roll(ends, 1))
    )
    chunk_indices = chunk_indices[is_start]
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)]
    bounds = zip(
        chunk_indices.tolist(), starts.tolist(), (ends + config.window - 1).tolist()
    )
    passages = [contents[chunk_index][start:end] for chunk_index, start, end in bounds]
    return pa.table(
        {
            "home": partition_ids[is_start],
            "id": batch["id"].to_numpy()[chunk_indices],
            "digest": batch["digest"].to_numpy()[chunk_indices],
            "offset": batch["offset"].to_numpy()[chunk_indices] + starts,
            "content": pa.array(passages, pa.binary()),
        }
    )


def _find_anchor_runs(
    contents: list[bytes], config: RoutingConfig
) -> tuple[np.ndarray, ...]:
    """Return the chunk index, window start range and anchor hash of each run sharing an anchor."""
    sizes = np.array([len(content) for content in contents], np.int64)
    chunk_offsets = np.cumsum(sizes) - sizes
    data = b"".join([*contents, bytes(config.window + 8)])
    minimizers = np.empty(int(sizes.sum()), np.int32)
    for start in range(0, len(minimizers), _SCAN_BLOCK_BYTES):
        block = minimizers[start : start + _SCAN_BLOCK_BYTES]
        block[:] = _find_minimizers(data, start, len(block), config)
    # Windows that cross a chunk boundary have no anchor.
    lengths = np.column_stack(
        [sizes - config.window + 1, np.full_like(sizes, config.window - 1)]
    )
    minimizers[np.tile([False, True], len(sizes)).repeat(lengths.ravel())] = -1
    run_bounds = np.append(np.flatnonzero(run_start_mask(minimizers)), len(minimizers))
    has_anchor = minimizers[run_bounds[:-1]] >= 0
    starts = run_bounds[:-1][has_anchor]
    ends = run_bounds[1:][has_anchor]
    anchors = np.zeros(len(starts), np.uint64)
    positions = minimizers[starts].astype(np.int64)
    for offset in range(0, config.anchor, 8):
        anchors = (
            anchors
            ^ _read_uint64_prefixes(data, positions + offset, config.anchor - offset)
        ) * _HASH_MULTIPLIER
        anchors ^= anchors >> _HALF_WORD_BITS
    chunk_indices = np.searchsorted(chunk_offsets, starts, "right") - 1
    return (
        chunk_indices,
        starts - chunk_offsets[chunk_indices],
        ends - chunk_offsets[chunk_indices],
        anchors,
    )


def _find_minimizers(
    data: bytes, start: int, count: int, config: RoutingConfig
) -> np.ndarray:
    """Return the anchor positions of ``count`` windows from ``start``, taking the leftmost on ties."""
    num_candidates = config.window - config.anchor + 1
    end = start + count + num_candidates - 1
    ranks = (
        _read_uint64_prefixes(data, slice(start, end), config.anchor) * _HASH_MULTIPLIER
        >> _HALF_WORD_BITS
        << _HALF_WORD_BITS
    )
    ranks |= np.arange(start, end, dtype=np.uint64)
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        width += step
    return ranks.astype(np.int32)


def _read_uint64_prefixes(
    data: bytes, positions: np.ndarray | slice, size: int
) -> np.ndarray:
    """Read ``min(size, 8)`` bytes at each position as a little-endian unsigned integer."""
    strided_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    return strided_view[positions] & np.uint64(256 ** min(size, 8) - 1)


def _min_partition_per_anchor(
    anchors: np.ndarray, partition_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-partition claim and count per distinct anchor. Requires sorted anchors."""
    run_starts = np.flatnonzero(run_start_mask(anchors))
    claims = np.empty(len(run_starts), _CLAIM_DTYPE)
    claims["anchor"], claims["home"] = anchors[run_starts], np.minimum.reduceat(
        partition_ids, run_starts
    )
    return claims, np.diff(run_starts, append=len(anchors))


def _serialize_claims(
    key_column: str, keys: np.ndarray, claims: np.ndarray
) -> pa.Table:
    """Serialize claims to bytes, with one row per distinct key. ``keys`` must be sorted."""
    run_starts = np.flatnonzero(run_start_mask(keys))
    offsets = (np.append(run_starts, len(claims)) * _CLAIM_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(claims.tobytes())]
    payloads = pa.Array.from_buffers(pa.binary(), len(run_starts), buffers)
    return pa.table({key_column: keys[run_starts], "claims": payloads})


def _deserialize_claims(table: pa.Table) -> tuple[np.ndarray, list[int]]:
    """Return all deserialized claims and the number of claims in each row."""
    payloads = table["claims"].to_pylist()
    return np.frombuffer(b"".join(payloads), _CLAIM_DTYPE), [
        len(payload) // _CLAIM_DTYPE.itemsize for payload in payloads
    ]
