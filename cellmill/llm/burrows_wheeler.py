"""Find repeated substrings within one task by merging per-shard Burrows-Wheeler transforms (BWTs).

Suffixes are only sorted within each small shard. The order across shards comes from iterative
interleave refinement (Holt and McMillan, 2014): pass ``h`` orders the rows of all BWTs by their
first ``h`` bytes, using the order from the previous pass. The pass that separates two adjacent rows
gives the length of their longest common prefix, or LCP (Egidi and Manzini, 2017). Rows that are
never separated form the interval of a repeated substring.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

SHARD_BYTES = 2**15


class BurrowsWheelerTransform(NamedTuple):
    """The BWT of a text.

    Attributes:
        before: The byte preceding each suffix, in sorted suffix order.
        whole: The primary index, i.e. the row of the full text, which has no preceding byte.
    """

    before: np.ndarray
    whole: int


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text`` by prefix doubling. The empty suffix comes first."""
    num_suffixes = len(text) + 1
    index_bits = num_suffixes.bit_length()
    if 3 * index_bits > 63:
        raise ValueError("a shard must be smaller than 2 MB")
    codes = np.cumsum(np.bincount(text, minlength=256) > 0)
    code_bits = max(1, int(codes[-1]).bit_length())
    prefix_length = (63 - index_bits) // code_bits
    padded = np.concatenate([codes.take(text), np.zeros(prefix_length, np.int64)])
    keys = np.zeros(num_suffixes, np.int64)
    for offset in range(prefix_length):
        keys <<= code_bits
        keys |= padded[offset : offset + num_suffixes]
    suffix_array = np.empty(num_suffixes, np.int64)
    rank = np.empty(num_suffixes, np.int64)
    slots = starts = np.arange(num_suffixes)
    while len(slots):
        packed = np.sort(keys << index_bits | starts)
        starts = packed & (2**index_bits - 1)
        is_run_start = run_start_mask(packed >> index_bits)
        suffix_array[slots] = starts
        rank[starts] = np.maximum.accumulate(slots * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        slots, starts = slots[tied], starts[tied]
        keys = rank[starts] << index_bits | rank[starts + prefix_length]
        prefix_length *= 2
    return suffix_array


def transform(text: np.ndarray, suffix_array: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of a non-empty text from its suffix array."""
    return BurrowsWheelerTransform(text[suffix_array - 1], int(suffix_array.argmin()))


def merge_transforms(
    transforms: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs by the first ``depth`` bytes of their suffixes.

    Rows are numbered consecutively across BWTs. Returns the row numbers in merged order and the
    LCP array: each row's common prefix length with the previous row, capped at ``depth``.

    A block is a run of rows that no pass has separated yet. It can only split if the block holding
    its suffixes minus their first byte split in the previous pass, so only those rows are visited.
    """
    bwt_bytes = np.concatenate([bwt.before for bwt in transforms])
    empty_suffix_rows = np.cumsum([0, *(len(bwt.before) for bwt in transforms[:-1])])
    lf = np.concatenate(
        [_lf_mapping(bwt, offset) for bwt, offset in zip(transforms, empty_suffix_rows)]
    )
    block_starts = np.full(len(bwt_bytes), len(empty_suffix_rows))
    block_starts[empty_suffix_rows] = np.arange(len(empty_suffix_rows))
    lcp = np.full(len(bwt_bytes), depth)
    lcp[: len(empty_suffix_rows) + 1] = 0
    rows = np.arange(len(bwt_bytes))
    for length in range(depth):
        rows = rows[lf[rows] >= 0]
        if not len(rows):
            break
        rows = rows[np.argsort(bwt_bytes[rows], kind="stable")]
        lf_rows = lf[rows]
        split_rows = _split_blocks(
            lf_rows,
            block_starts[rows] if length else bwt_bytes[rows],
            block_starts,
            lcp,
            length,
        )
        rows = split_rows if length else np.concatenate([empty_suffix_rows, lf_rows])
    return np.argsort(block_starts, kind="stable"), lcp


def _lf_mapping(bwt: BurrowsWheelerTransform, first_row: int) -> np.ndarray:
    """Map each row to the row of the suffix starting one byte earlier, or -1 if there is none."""
    order = np.argsort(bwt.before, kind="stable")
    lf = np.full(len(order), -1)
    lf[order[order != bwt.whole]] = np.arange(first_row + 1, first_row + len(order))
    return lf


def _split_blocks(
    rows: np.ndarray,
    keys: np.ndarray,
    block_starts: np.ndarray,
    lcp: np.ndarray,
    length: int,
) -> np.ndarray:
    """Split blocks where ``keys`` change, and return the rows of the blocks that split.

    ``rows`` must list complete blocks in their new order. ``block_starts`` holds the merged
    position at which each row's block starts. Both it and ``lcp`` are updated in place.
    """
    old_starts = block_starts[rows]
    is_block_start = run_start_mask(old_starts)
    boundaries = np.flatnonzero(is_block_start | run_start_mask(keys))
    sizes = np.append(boundaries[1:], len(rows)) - boundaries
    is_first = is_block_start[boundaries]
    new_starts = (
        old_starts[boundaries]
        + boundaries
        - np.maximum.accumulate(boundaries * is_first)
    )
    lcp[new_starts[~is_first]] = length
    block_starts[rows] = new_starts.repeat(sizes)
    return rows[~(is_first & np.append(is_first[1:], True)).repeat(sizes)]


def find_repeated_windows(
    texts: Sequence[bytes], length: int
) -> tuple[np.ndarray, ...]:
    """Find runs of start offsets whose ``length``-byte window duplicates an earlier window.

    ``texts`` must be in order of precedence, each at least ``length`` bytes long. Returns arrays
    of each run's text index, first start offset and last start offset (inclusive).
    """
    sizes = np.array([len(text) for text in texts])
    offsets = np.concatenate([[1], 1 + np.cumsum(sizes + 1)])
    sentinel = offsets[-1]
    transforms, shard_positions = [], []
    for shard in _assign_balanced_shards(sizes):
        text = np.frombuffer(b"".join([texts[text_id] for text_id in shard]), np.uint8)
        suffix_array = build_suffix_array(text)
        transforms.append(transform(text, suffix_array))
        # Windows that would cross into the shard's next text get the sentinel position.
        text_sizes = sizes[shard]
        remaining = np.cumsum(text_sizes).repeat(text_sizes) - np.arange(len(text))
        positions = np.where(
            remaining >= length,
            (offsets[shard] + text_sizes).repeat(text_sizes) - remaining,
            sentinel,
        )
        shard_positions.append(np.append(positions, sentinel)[suffix_array])
    interleave, lcp = merge_transforms(transforms, length)
    positions = np.concatenate(shard_positions)[interleave]
    interval_ids = np.cumsum(lcp < length)
    first_positions = np.full(interval_ids[-1] + 1, sentinel)
    np.minimum.at(first_positions, interval_ids, positions)
    is_repeated = np.zeros(sentinel + 1, bool)
    is_repeated[positions[positions > first_positions[interval_ids]]] = True
    boundaries = np.flatnonzero(run_start_mask(is_repeated[:-1]))[1:]
    text_ids = np.searchsorted(offsets, boundaries[::2], "right") - 1
    return (
        text_ids,
        boundaries[::2] - offsets[text_ids],
        boundaries[1::2] - 1 - offsets[text_ids],
    )


def _assign_balanced_shards(sizes: np.ndarray) -> list[list[int]]:
    """Assign each text to the least-loaded shard to balance shard sizes.

    Adjacent texts, which are the most similar, tend to end up in different shards.
    """
    num_shards = min(len(sizes), max(2, int(sizes.sum()) // SHARD_BYTES))
    shards: list[list[int]] = [[] for _ in range(num_shards)]
    load_heap = [(0, shard_id) for shard_id in range(num_shards)]
    for text_id, size in enumerate(sizes.tolist()):
        load, shard_id = load_heap[0]
        shards[shard_id].append(text_id)
        heapq.heapreplace(load_heap, (load + size, shard_id))
    return shards
