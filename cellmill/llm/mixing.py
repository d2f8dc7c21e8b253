"""Weighted source mixing that gives every output shard the same proportions.

Each source's documents are shuffled with a seed and treated as a circular sequence of words. The
mix consists of equal-length blocks, allocated to sources shard by shard using the Sainte-Laguë
method. Each source fills its quotas with consecutive blocks, starting from a seeded random block.
No data is repeated until the source is exhausted, and documents are split only at quota boundaries.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_repeat,
    col,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
)

from cellmill.llm.apportionment import allocate_capped_budget, allocate_sainte_lague
from cellmill.llm.documents import pack_rows, row_digest, unpack_rows, text_or_empty
from cellmill.llm.shuffling import (
    compute_slice_totals,
    with_shuffle_keys,
    with_slices,
    with_preceding_total,
)
from cellmill.llm.spans import covered
from cellmill.llm.words import WORD_PATTERN
from cellmill.operators.joins import lookup_join
from cellmill.runtime.session import collect_settings, settings_frame

RESULT_COLUMNS = ("source_size", "target", "pieces", "taken", "copies")

_QUOTA_SCHEMA = pa.schema(
    {
        "group": pa.struct({"source": pa.string()}),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "origin": pa.int64(),
        "bounds": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Mix:
    """Configuration for a data mix.

    ``weights`` maps sources to weights; unlisted sources default to zero. It may also be a function
    that takes all sources, sorted by code point with null last, and returns their weights.
    ``budget`` is the mix size as a fraction of the corpus, and ``max_epochs`` limits the number of
    passes over a source. The block size is ``block_words``, reduced if the smallest target would
    otherwise get fewer than ``min_blocks`` blocks, which bounds the rounding error. One total per
    source is collected to the driver, and inputs with more than ``max_sources`` are rejected.
    """

    weights: Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]
    budget: float = 1.0
    max_epochs: int = 3
    shards: int = 8
    block_words: int = 2048
    min_blocks: int = 500
    seed: int = 0
    max_sources: int = 100_000

    def __post_init__(self):
        counts = self.max_epochs, self.shards, self.block_words, self.min_blocks
        if self.budget < 0 or min(counts) < 1:
            raise ValueError(
                "the budget can't be negative, and all counts must be at least 1"
            )

    def weights_of(self, sources: list[str | None]) -> list[Fraction]:
        """Return the validated weight of each source."""
        if callable(self.weights):
            weights = self.weights(sources)
        else:
            weights = [self.weights.get(source, 0) for source in sources]
        if len(weights) != len(sources) or any(weight < 0 for weight in weights):
            raise ValueError("each source needs a weight that isn't negative")
        return [Fraction(weight) for weight in weights]


def word_count() -> Column:
    """Count the words in a row's text, delimited by ASCII whitespace."""
    return F.size(regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)).cast(
        "bigint"
    )


def plan_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Compute the sampling plan for rows with ``doc_id``, ``source`` and ``size`` columns.

    Adds the ``source_size`` and ``target`` of each row's source, plus:

    - ``pieces``: the sampled word spans, each with its output ``shard``;
    - ``taken``: their total length, at most ``max_epochs`` times the row's size;
    - ``copies``: the number of times the middle word is sampled, used for whole-document mixing.

    Null is treated as a regular source, and a null size as zero. Rows with zero size or zero source
    weight are not sampled. Rows with duplicate or null ids, including identical rows, are separate
    documents ordered by row hash. Allocation ties go to the source that sorts first. Empty input
    produces empty output.
    """
    size = col("size")
    group_key = struct(col("source").cast("string").alias("source"))
    packed = pack_rows(
        docs,
        RESULT_COLUMNS,
        group=group_key,
        size=greatest(size.cast("bigint"), lit(0)),
    )
    packed = with_slices(with_shuffle_keys(packed, "mix", mix.seed))
    slice_totals = compute_slice_totals(packed, size)
    source_sizes = collect_settings(
        slice_totals.groupBy("slice.group.source").sum("total"), mix.max_sources
    )
    quotas = settings_frame(
        docs.sparkSession, compute_source_quotas(dict(source_sizes), mix), _QUOTA_SCHEMA
    )
    with_offsets = with_preceding_total(packed, slice_totals, size, row_digest())
    planned = lookup_join(with_offsets, quotas, "group", "draw")
    planned = planned.withColumn(
        "starts", _epoch_start_offsets(mix.max_epochs)
    ).withColumn("pieces", _split_across_shards())

    def is_midpoint_sampled(start: Column) -> Column:
        return (size > 0) & (start + floor(size / 2)).between(
            0, array_max("bounds") - 1
        )

    return unpack_rows(
        planned,
        "source_size",
        "target",
        "pieces",
        covered(col("pieces")).alias("taken"),
        F.size(F.filter("starts", is_midpoint_sampled)).alias("copies"),
    )


def mix_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Sample whole, unchanged rows, using ``plan_mix`` on word counts to set the number of copies.

    Null and empty texts have no words and are never sampled.
    """
    key_columns = {name: col(name) for name in ("doc_id", "source")}
    planned = plan_mix(pack_rows(docs, [], **key_columns, size=word_count()), mix)
    return planned.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def compute_source_quotas(
    source_sizes: Mapping[str | None, int], mix: Mix
) -> list[tuple]:
    """Return each source's size, target, starting block offset and shard bounds.

    The bounds are the source's cumulative word counts before each shard and after the last one.
    """
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    word_caps = [mix.max_epochs * source_sizes[source] for source in sources]
    budget = Fraction(mix.budget) * sum(source_sizes.values())
    targets = allocate_capped_budget(budget, mix.weights_of(sources), word_caps)
    min_target = min((target for target in targets if target), default=0)
    block_size = max(1, min(mix.block_words, min_target // mix.min_blocks))
    num_blocks = round(Fraction(sum(targets), block_size))
    block_caps = [cap // block_size for cap in word_caps]
    cumulative_blocks = [
        allocate_sainte_lague(targets, num_blocks * shard // mix.shards, block_caps)
        for shard in range(mix.shards + 1)
    ]
    return [
        (
            {"source": source},
            source_sizes[source],
            float(target),
            random.Random(f"{mix.seed}:{source!r}").randrange(
                0, max(1, source_sizes[source]), block_size
            ),
            [block_size * count for count in block_counts],
        )
        for source, target, block_counts in zip(
            sources, targets, zip(*cumulative_blocks)
        )
    ]


def _epoch_start_offsets(max_epochs: int) -> Column:
    """Return a document's offset in each epoch, relative to its source's starting block."""
    base_offset = col("before") - col("origin")
    epochs = sequence(lit(0), lit(max_epochs))
    return transform(epochs, lambda epoch: base_offset + epoch * col("source_size"))


def _split_across_shards() -> Column:
    bounds = col("bounds")

    def split_at_bounds(doc_offset: Column) -> Column:
        def clip_to_shard(upper_bound: Column, shard: Column) -> Column:
            start = greatest(bounds[shard] - doc_offset, lit(0))
            end = least(upper_bound - doc_offset, col("size"))
            shard_span = struct(
                shard.alias("shard"), start.alias("start"), end.alias("end")
            )
            return when(start < end, shard_span)

        return array_compact(
            transform(F.slice(bounds, 2, F.size(bounds)), clip_to_shard)
        )

    return flatten(transform("starts", split_at_bounds))
