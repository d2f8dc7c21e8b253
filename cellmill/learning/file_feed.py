"""Classify files into feeds based on their content."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
)

from cellmill.functions.arrays import literal_array
from cellmill.runtime.session import collect_settings

_PUNCTUATION = r"[^\p{L}\p{M}\p{N} ]+"
_NUM_FEATURES = 2**12


def predict_feeds(training_files: DataFrame, files: DataFrame) -> DataFrame:
    """Train on ``content`` and ``feed`` of ``training_files``; add ``predicted_feed`` to ``files``.

    Feeds differ in layout rather than vocabulary, so the features are unigrams and bigrams of
    punctuation runs. Naive Bayes trains in one pass, is deterministic, and tolerates some label
    noise. Predictions are null if there are no training examples.
    """
    feed_names = sorted(
        row.feed for row in collect_settings(training_files.select("feed").distinct())
    )
    if len(feed_names) < 2:
        return files.withColumn("predicted_feed", get(literal_array(feed_names), 0))
    feed_array = literal_array(feed_names)
    label = array_position(feed_array, col("feed")) - 1
    model = NaiveBayes(smoothing=0.05).fit(
        _with_features(training_files).withColumn("label", label)
    )
    predicted_feed = get(feed_array, col("prediction").cast("int")).alias(
        "predicted_feed"
    )
    return model.transform(_with_features(files)).select(*files.columns, predicted_feed)


def _with_features(files: DataFrame) -> DataFrame:
    tokenized = files.withColumn(
        "marks", regexp_extract_all("content", lit(_PUNCTUATION), 0)
    )
    with_bigrams = NGram(n=2, inputCol="marks", outputCol="pairs").transform(tokenized)
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(
        with_bigrams.withColumn("terms", concat("marks", "pairs"))
    )
