"""Estimate the probability that a wiki edit is minor."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_size,
    col,
    concat,
    count,
    count_if,
    exp,
    format_string,
    lit,
    log2,
    lower,
    size,
    unwrap_udt,
)

from cellmill.functions.arrays import literal_array
from cellmill.functions.text import split_on_spaces
from cellmill.runtime.workspace import checkpoint
from cellmill.wiki.revisions import with_previous_revision

_NUM_FEATURES = 2**15
# L2 regularization strength (a zero-mean prior on the weights), as a number of examples.
_PRIOR_EXAMPLES = 10


def score_minor_edits(records: DataFrame, held_out: Column) -> DataFrame:
    """Train on revisions that have a MINOR flag and aren't ``held_out``, and score the rest.

    The model is a logistic regression on the editor, the comment tokens, and the changes in word
    count and links since the page's previous revision. MINOR flags are never used as features.
    """
    edits = with_previous_revision(
        records, ["word_count", "links"], "editor", "comment", "minor"
    )
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="terms", outputCol="features"
    )
    is_training = col("minor").isNotNull() & ~held_out
    featurized_edits = checkpoint(
        hashing_tf.transform(edits.withColumn("terms", _feature_terms())).select(
            "rev_id", "minor", "features", is_training.alias("is_example")
        )
    )
    training_set = featurized_edits.filter("is_example").withColumn(
        "label", col("minor").cast("double")
    )
    scoring_set = featurized_edits.filter("NOT is_example")

    num_examples, num_minor = training_set.agg(count("*"), count_if("minor")).first()
    if num_minor in (0, num_examples):
        scored = scoring_set.withColumn(
            "score", lit((num_minor + 1) / (num_examples + 2))
        )
    else:
        estimator = LogisticRegression(
            regParam=_PRIOR_EXAMPLES / num_examples,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        scored = scoring_set.withColumn(
            "score", _predict_probability(estimator.fit(training_set))
        )
    return scored.select("rev_id", col("minor").alias("given_minor"), "score")


def _predict_probability(model: LogisticRegressionModel) -> Column:
    # model.transform would send the session to the tasks along with the model's training summary,
    # and a session that has used an Observation can't be serialized.
    weights = literal_array(model.coefficients.toArray().tolist(), "double")
    active_indices = unwrap_udt("features").indices
    margin = aggregate(
        active_indices, lit(model.intercept), lambda acc, i: acc + weights[i]
    )
    return 1 / (1 + exp(-margin))


def _feature_terms() -> Column:
    def to_log_bucket(value: Column) -> Column:
        return log2(F.abs(value) + 1).cast("int")

    comment_tokens = split_on_spaces(lower("comment"))
    links = col("links")
    previous_links = col("before.links")
    features = {
        "editor": col("editor"),
        "bot": lower("editor").endswith("bot"),
        "anonymous": col("editor").startswith("ip:"),
        "first": col("before").isNull(),
        "comment_words": to_log_bucket(size(comment_tokens)),
        "word_change": to_log_bucket(col("word_count") - col("before.word_count")),
        "links_added": to_log_bucket(array_size(array_except(links, previous_links))),
        "links_removed": to_log_bucket(array_size(array_except(previous_links, links))),
    }
    # The space distinguishes these terms from comment tokens, which never contain one.
    named_terms = (
        format_string(f"{name} %s", feature) for name, feature in features.items()
    )
    return concat(array(*named_terms), comment_tokens)
