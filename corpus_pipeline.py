"""A five-stage pipeline that turns raw documents into a sharded training mix.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
but the last return the same columns as their input. Every stage processes long texts without
truncation, passes extra columns through and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellmill import llm
from cellmill.llm.documents import read_table
from cellmill.llm.jobs import SHARD_COUNT, DEFAULT_MIX
from cellmill.runtime.workspace import (
    new_folder_path,
    scratch_tables,
    materialize_to_parquet,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labels and drop texts with no letters or dominant language.

    This also drops null and empty texts. Rows with a null ``lang`` are excluded from training but
    still classified. Each row is classified independently, including duplicates.
    """
    return llm.keep_identified(docs, llm.fit_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates.

    The document with the smallest ID is kept (nulls last), with ties broken by a hash of the text.
    Identical rows are deduplicated, and texts without words count as duplicates of each other.
    """
    return llm.drop_near_copies(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Shorter items must appear in full to match. Null and empty documents are kept, and null and
    empty items match nothing. Duplicate rows are either all kept or all dropped.
    """
    return llm.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source reaches its target weight.

    Null is treated as its own source. Texts without words are excluded, and rows with null or
    duplicate IDs count as separate documents.
    """
    return llm.mix_documents(docs, DEFAULT_MIX)


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add region, rack, shard and slot columns, replacing any existing columns with those names.

    No rows are dropped. Rows with duplicate or null IDs share a shard but get separate slots.
    """
    return llm.assign_shards(docs, llm.even_tree(SHARD_COUNT))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet to the shared directory.

    Only the final result is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (final_name, final_stage) = STAGES
    with scratch_tables(spark, "corpus") as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_to_parquet(
            final_stage(spark, docs, sf_dir), new_folder_path(spark, final_name)
        )
