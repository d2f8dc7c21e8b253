"""Jobs that predict metadata missing from incoming files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cellmill.jobs.inputs import read_dump_records
from cellmill.learning.file_feed import predict_feeds
from cellmill.learning.layouts import propose_options
from cellmill.learning.minor_edits import score_minor_edits
from cellmill.operators.validation import import_stats
from cellmill.plans.feeds import (
    Feed,
    classify_deliveries,
    build_feed_layouts,
    read_feeds,
)
from cellmill.runtime.session import repartition_small_scan
from cellmill.runtime.workspace import checkpoint
from cellmill.sources.datasets import read_dataset


def learn_file_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the feed for files with no known feed, and for holdout files to measure accuracy."""
    files = _read_non_empty_files(spark, data_dir)
    feeds = read_feeds(read_dataset(spark, data_dir, "feeds"))
    is_training = _is_in_feeds(feeds) & ~_is_holdout("file_id")
    predictions = predict_feeds(files.filter(is_training), files.filter(~is_training))
    return predictions.select(
        "file_id", col("feed").alias("given_feed"), "predicted_feed"
    )


def route_unnamed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a feed for each file with no known feed, and count its invalid records in a dry run.

    If there is no training data, the suggestion and the counts are null.
    """
    files = _read_non_empty_files(spark, data_dir)
    feeds = read_feeds(read_dataset(spark, data_dir, "feeds"))
    training_files = files.filter(
        _is_in_feeds([feed for feed in feeds if feed.options])
    )
    predictions = predict_feeds(training_files, files.filter(~_is_in_feeds(feeds)))
    routed_files = checkpoint(
        predictions.selectExpr("file_id", "content", "predicted_feed AS feed")
    )
    records = classify_deliveries(routed_files, build_feed_layouts(spark, feeds))
    suggestions = routed_files.select("file_id", col("feed").alias("suggested_feed"))
    return suggestions.join(import_stats(records, "file_id"), "file_id", "left")


def learn_minor_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a minor edit for unlabeled and holdout revisions."""
    return score_minor_edits(read_dump_records(spark, data_dir), _is_holdout("rev_id"))


def infer_import_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's separators, label marker and row key position from its content alone."""
    return propose_options(_read_non_empty_files(spark, data_dir))


def _is_in_feeds(feeds: list[Feed]) -> Column:
    return col("feed").isin([feed.name for feed in feeds]).eqNullSafe(True)


def _is_holdout(id_column: str) -> Column:
    """Flag IDs divisible by 5 as holdout rows, excluded from training to evaluate the model."""
    return col(id_column) % 5 == 0


def _read_non_empty_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_dataset(spark, data_dir, "drop_files"), "file_id"
    ).filter("content <> ''")
