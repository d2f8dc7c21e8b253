"""Predefined jobs that each apply one operator to the ``documents`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    greatest,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from cellmill.llm.decontamination import find_contamination
from cellmill.llm.documents import read_table, text_or_empty
from cellmill.llm.language_id import fit_languages, identify_languages
from cellmill.llm.licenses import scan_licenses
from cellmill.llm.line_dedup import remove_repeated_lines
from cellmill.llm.mixing import Mix, plan_mix, word_count
from cellmill.llm.quality import assess_quality
from cellmill.llm.sharding import assign_shards, even_tree, compute_placement
from cellmill.llm.simhash import simhash_components
from cellmill.llm.substring_dedup import remove_repeated_strings
from cellmill.runtime.workspace import checkpoint

SHARD_COUNT = 8
# Weights cycle through 1, 2, 3 in source order.
DEFAULT_MIX = Mix(lambda sources: [index % 3 + 1 for index in range(len(sources))])


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines seen earlier in the corpus, even single ones, as a line may be a paragraph."""
    return remove_repeated_lines(_read_documents(spark, data_dir), min_lines=1).select(
        "doc_id",
        "n_lines",
        "n_removed",
        _count("removed_runs").alias("n_runs"),
        "kept_text",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, holding out a quarter of them from training."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", bucket.eqNullSafe(2)
    )
    return identify_languages(docs, fit_languages(docs.filter("NOT held_out"))).select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        array_join("languages.lang", ",").alias("languages"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate cluster."""
    components = simhash_components(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences each document mentions or quotes. ``score`` is the highest coverage."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    mention_score = (size("mentions") > 0).cast("double")
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _count("mentions").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        greatest(mention_score, array_max("notices.coverage")).alias("score"),
    )


def decontaminate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match ten-word ``benchmark`` passages, and the items hit."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus and summarise each remaining text."""
    return remove_repeated_strings(
        _read_documents(spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _count("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards and report their shard after a third region adds a ninth."""
    content = text_or_empty().cast("binary")
    return assign_shards(
        _read_documents(spark, data_dir), even_tree(SHARD_COUNT)
    ).select(
        "doc_id",
        (octet_length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        compute_placement(col("doc_id"), even_tree(SHARD_COUNT + 1))["shard"].alias(
            "grown_shard"
        ),
        "region",
        "rack",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and apply the rules for its language and source."""
    return assess_quality(_read_documents(spark, data_dir, "lang", "source")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words the default mix samples from each document."""
    docs = _read_documents(spark, data_dir, "source")
    doc_sizes = checkpoint(docs.select("doc_id", "source", word_count().alias("size")))
    mix_plan = plan_mix(doc_sizes, DEFAULT_MIX)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def _count(array_col: str) -> Column:
    return size(array_col).cast("bigint")
