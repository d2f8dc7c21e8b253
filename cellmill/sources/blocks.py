"""Read records from files stored as numbered byte blocks.

A block boundary can fall inside a separator or a multi-byte character, and a single file may be
too large for one task. Consecutive blocks are therefore concatenated into *segments* of bounded
size and processed in three steps:

1. Summarise each segment for every possible start state. The state is the length in bytes of the
   partial separator match that precedes the segment.
2. Run a window over these small summaries to resolve each segment's actual start state and its
   byte and record offsets.
3. Split each segment after its first and last separator. The middle holds complete records and is
   not shuffled. Only the two boundary fragments are shuffled to reassemble their records.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    first,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    octet_length,
    pandas_udf,
    sort_array,
    struct,
    substr,
    try_divide,
    when,
)

from cellmill.functions.text import byte_size, concat_binary
from cellmill.operators.joins import lookup_join
from cellmill.operators.records import PROGRESS_COLUMNS
from cellmill.runtime.session import core_count
from cellmill.runtime.workspace import checkpoint
from cellmill.sources.frames import records_from_contents

MAX_SEGMENT_BYTES = 2 * 2**20

_SEGMENT_KEY = ["source_id", "segment"]
_OUTCOMES_SCHEMA = (
    "array<struct<matches: int, first_end: int, last_end: int, next_state: int>>"
)


def from_blocks(
    blocks: DataFrame,
    record_sep: str,
    binary: bool = False,
    segment_blocks: int | None = None,
) -> DataFrame:
    """Extract records from blocks with ``source_id``, ``block_no`` and ``payload`` columns."""
    chunks = align_blocks(blocks, record_sep, segment_blocks).drop(
        "closed", "last_block"
    )
    return records_from_contents(chunks, record_sep, binary)


def align_blocks(
    blocks: DataFrame,
    record_sep: str,
    segment_blocks: int | None = None,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Regroup blocks into record-aligned chunks, in the input format of ``split_records``.

    Blocks are deduplicated. Each file has exactly one chunk that isn't ``closed``: the possibly
    empty remainder from its last separator to the end of block ``last_block``. To resume later,
    pass that chunk as the file's first block, with its ``bytes_before`` and ``records_before``.

    ``segment_blocks`` is the number of blocks per segment. Setting it avoids an extra pass to
    compute block sizes. ``materialize`` persists the segments so they are computed only once.
    """
    if segment_blocks is None:
        segment_blocks = blocks.agg(blocks_per_segment(blocks.sparkSession)).first()[0]
    segments = materialize(_build_segments(blocks, segment_blocks))
    join_key = struct(*_SEGMENT_KEY).alias("place")
    layout = materialize(
        _layout(segments, record_sep.encode()).select(join_key, "*").drop(*_SEGMENT_KEY)
    )
    with_layout = lookup_join(
        segments.select(join_key, "*"), layout, "place", "segment"
    )
    first_end = col("first_end")
    last_end = col("last_end")
    matches = col("matches")

    def slice_segment(
        start: Column, stop: Column, record_offset: Column, closed: bool
    ) -> Column:
        return struct(
            (col("bytes_before") + start).alias("bytes_before"),
            (col("records_before") + record_offset).alias("records_before"),
            substr("data", start + 1, stop - start).alias("content"),
            lit(closed).alias("closed"),
        )

    def explode_slices(*slices: Column) -> DataFrame:
        exploded = with_layout.select("source_id", "last_block", inline(array(*slices)))
        return exploded.where("closed IS NOT NULL")

    interior = explode_slices(
        when(matches > 1, slice_segment(first_end, last_end, lit(1), closed=True))
    )
    fragments = explode_slices(
        when(matches > 0, slice_segment(lit(0), first_end, lit(0), closed=True)),
        slice_segment(last_end, octet_length("data"), matches, closed=False),
    )
    sorted_fragments = sort_array(collect_list(struct("bytes_before", "content")))
    reassembled = fragments.groupBy("source_id", "records_before").agg(
        F.min("bytes_before").alias("bytes_before"),
        concat_binary(sorted_fragments["content"]).alias("content"),
        F.max("closed").alias("closed"),
        F.max("last_block").alias("last_block"),
    )
    return reassembled.unionByName(interior)


def blocks_per_segment(spark: SparkSession) -> Column:
    """Return an aggregate expression for the number of blocks per segment.

    It assumes the largest block size, and keeps segments small enough to use every core.
    """
    size = byte_size("payload")
    segment_bytes = least(F.sum(size) / (4 * core_count(spark)), lit(MAX_SEGMENT_BYTES))
    return greatest(floor(try_divide(segment_bytes, F.max(size))), lit(1))


def _build_segments(blocks: DataFrame, segment_blocks: int) -> DataFrame:
    """Group blocks into segments with ``data``, ``last_block`` and the first block's offsets."""
    default_offsets = {
        name: lit(0) for name in PROGRESS_COLUMNS if name not in blocks.columns
    }
    block = struct("block_no", col("payload").alias("content"), *PROGRESS_COLUMNS)
    return (
        blocks.withColumns(
            {"segment": expr(f"block_no div {segment_blocks}"), **default_offsets}
        )
        .groupBy(_SEGMENT_KEY)
        .agg(sort_array(collect_set(block)).alias("blocks"))
        .select(
            *_SEGMENT_KEY,
            concat_binary(col("blocks.content")).alias("data"),
            array_max("blocks.block_no").alias("last_block"),
            *(
                get(f"blocks.{name}", 0).alias(f"stated_{name}")
                for name in PROGRESS_COLUMNS
            ),
        )
    )


def _layout(segments: DataFrame, separator: bytes) -> DataFrame:
    """Compute each segment's separator count, first and last separator end, and file offsets."""

    @pandas_udf(_OUTCOMES_SCHEMA)
    def outcomes_udf(data: pd.Series) -> pd.Series:
        return data.map(lambda segment: compute_segment_outcomes(segment, separator))

    file_window = Window.partitionBy("source_id").orderBy("segment")
    chain_window = Window.partitionBy("source_id", "chain").orderBy("segment")

    # A segment's end state rarely depends on its start state, so most segments start a new chain.
    # State only has to propagate across several segments in a long run of separator characters.
    starts_chain = F.size(array_distinct("step")) == 1
    start_state = aggregate(
        "steps", lit(0), lambda state, transition: get(transition, state)
    )

    def running_offset(name: str, value_col: str) -> Column:
        base_offset = coalesce(first(f"stated_{name}").over(file_window), lit(0))
        return (
            base_offset + F.sum(value_col).over(file_window) - col(value_col)
        ).alias(name)

    return (
        segments.withColumns(
            {"size": byte_size("data"), "outcomes": outcomes_udf("data")}
        )
        .drop("data")
        .withColumn("step", lag("outcomes.next_state").over(file_window))
        .withColumn("chain", count_if(starts_chain).over(file_window))
        .withColumn("steps", collect_list("step").over(chain_window))
        .withColumn("outcome", get("outcomes", start_state))
        .select(
            *_SEGMENT_KEY,
            "outcome.*",
            running_offset("bytes_before", "size"),
            running_offset("records_before", "outcome.matches"),
        )
    )


def compute_segment_outcomes(segment: bytes, separator: bytes) -> list[dict[str, int]]:
    """Compute how a segment splits for each start state (0, 1, ... preceding separator bytes)."""
    states = range(len(separator))
    outcomes = []
    for state in states:
        parts = (separator[:state] + segment).split(separator)
        matches = len(parts) - 1
        outcomes.append(
            {
                "matches": matches,
                "first_end": len(parts[0]) + len(separator) - state if matches else 0,
                "last_end": len(segment) - len(parts[-1]) if matches else 0,
                "next_state": max(
                    n for n in states if parts[-1].endswith(separator[:n])
                ),
            }
        )
    return outcomes
