"""Quality filtering with adaptive thresholds per language and source, entirely in Spark SQL.

Typical values vary by group: German has long words, and a code forum has many symbols. Each metric
is therefore sketched per language and source, and a document fails if it falls far outside its
group's interquartile range (Tukey, 1977). Unlike a fixed percentile cutoff, this drops nothing from
a group that has no outliers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    max_by,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cellmill.functions.arrays import evaluate_once
from cellmill.llm.documents import pack_rows, row_digest, unpack_rows, text_or_empty
from cellmill.llm.quantiles import merge_sketches, estimate_quantiles, build_sketches
from cellmill.llm.words import WORD_PATTERN, split_on_whitespace
from cellmill.operators.joins import lookup_join
from cellmill.runtime.workspace import checkpoint

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# The low bits of an n-gram hash are replaced by its start index, so both sort as a single integer.
_START_MASK = 2**30 - 1


class QualityRule(NamedTuple):
    """A rule that flags high outliers in a ratio of two metrics, and low ones if ``two_sided``.

    ``min_spread`` is a lower bound on a group's interquartile range (IQR). Without it, a single
    symbol would fail a document in a group where most documents have none.
    """

    name: str
    part: str
    whole: str
    min_spread: float
    two_sided: bool = False

    def ratio(self) -> Column:
        """Return ``part / whole``, or null if the denominator is zero."""
        return try_divide(self.part, self.whole)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 1.0, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.04),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.06),
    QualityRule("capitals", "n_capitals", "word_chars", 0.1),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.08),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_docs: int = 50,
) -> DataFrame:
    """Compute quality metrics, fit thresholds on all rows and apply them. Texts are read once.

    Returns ``doc_id``, ``lang``, ``source`` and the columns added by ``measure_quality`` and
    ``apply_thresholds``. A null language or source is treated as a regular group. Null and empty
    texts have no words and fail; long texts are not truncated. A value equal to a threshold passes.
    Ids may be null, duplicate rows are counted and evaluated individually, and other columns are
    ignored. Empty input produces empty output.
    """
    metrics = measure_quality(docs.select("doc_id", "lang", "source", "text")).drop(
        "text"
    )
    metrics = checkpoint(metrics)
    thresholds = fit_thresholds(
        sketch_quality(metrics, rules), rules, iqr_multiplier, min_docs
    )
    return apply_thresholds(metrics, thresholds, rules)


def keep_good(
    docs: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows that pass previously fitted thresholds, unchanged."""
    packed = pack_rows(
        docs, [], lang=col("lang"), source=col("source"), text=text_or_empty()
    )
    return (
        apply_thresholds(measure_quality(packed), thresholds, rules)
        .filter("kept")
        .select("row.*")
    )


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add word, character, line and repetition counts to every row.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_repeat_words`` is the
    number of words covered by 5-grams that occur more than once in the text.
    """
    words = col("words")
    lines = col("lines")
    joined = col("joined")
    metric_exprs = {
        "n_words": size(words),
        "word_chars": length(joined),
        "n_symbols": regexp_count("others", lit("[#*$%&|<>]")),
        "n_capitals": regexp_count("others", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("others", lit(r"[^\p{L}\p{M}]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    non_blank_lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = struct(
        *(count.cast("bigint").alias(name) for name, count in metric_exprs.items())
    )
    metrics = (
        pack_rows(
            docs,
            metric_exprs,
            words=split_on_whitespace(text_or_empty()),
            lines=non_blank_lines,
        )
        .withColumn("joined", array_join(words, ""))
        .withColumn("others", regexp_replace(joined, "[a-z]+", ""))
        # The generator blocks predicate pushdown, which would recompute the metrics in later filters.
        .select("row", inline(array(counts)))
    )
    return unpack_rows(metrics, *metric_exprs)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams exactly, building and sorting text only for duplicate hashes."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def decode_entry(entry: Column) -> Column:
        start = entry.bitwiseAND(_START_MASK).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(hashes: Column) -> Column:
        entries = transform(
            hashes,
            lambda ngram_hash, start: ngram_hash.bitwiseAND(~_START_MASK) + start,
        )
        candidates = _filter_duplicates_by_key(
            entries, lambda entry: entry.bitwiseAND(~_START_MASK)
        )
        duplicate_starts = _filter_duplicates_by_key(
            transform(candidates, decode_entry), lambda ngram: ngram["text"]
        )["start"]
        word_indices = transform(
            duplicate_starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
        )
        num_covered = size(array_distinct(flatten(word_indices)))
        return when(size(array_distinct(hashes)) < size(hashes), num_covered).otherwise(
            0
        )

    last_start = size(words) - REPEAT_WINDOW
    ngram_hashes = transform(
        sequence(lit(0), last_start), lambda start: xxhash64(*get_ngram(start))
    )
    return when(
        last_start > 0, evaluate_once(ngram_hashes, count_covered_words)
    ).otherwise(0)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a non-unique ``key``, which must be a prefix of their sort order."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return evaluate_once(sort_array(items), filter_sorted)


def _group_key() -> Column:
    return struct(
        *(col(name).cast("string").alias(name) for name in ("lang", "source"))
    )


def sketch_quality(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per ``group`` and ``rule``. Per-batch sketches can be unioned."""
    ratios = [
        struct(lit(rule.name).alias("rule"), rule.ratio().alias("ratio"))
        for rule in rules
    ]
    values = metrics.select(_group_key().alias("group"), inline(array(*ratios)))
    return build_sketches(values, ["group", "rule"], col("ratio"))


def fit_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_docs: int = 50,
) -> DataFrame:
    """Return a ``limits`` map per ``group``, from rule name to ``low`` and ``high`` thresholds.

    Thresholds are ``iqr_multiplier`` IQRs beyond the quartiles. A group with fewer than ``min_docs``
    documents falls back to the merged sketch for its language, then to the global sketch.
    """

    def build_scope(level: int, *names: str) -> Column:
        group_columns = [col(f"group.{name}") for name in names]
        return struct(lit(level).alias("level"), array(*group_columns).alias("names"))

    scopes = explode(
        array(build_scope(0), build_scope(1, "lang"), build_scope(2, "lang", "source"))
    )
    scoped = checkpoint(sketches).withColumn("scope", scopes)
    keys = ["scope", "rule"]
    quartiles = estimate_quantiles(
        merge_sketches(scoped, keys), keys, {"lower": 0.25, "upper": 0.75}
    )

    def compute_limits(rule: QualityRule) -> Column:
        margin = iqr_multiplier * greatest(
            col("upper") - col("lower"), lit(rule.min_spread)
        )
        low = col("lower") - margin if rule.two_sided else lit(0.0)
        limits = struct(low.alias("low"), (col("upper") + margin).alias("high"))
        return when(col("rule") == rule.name, limits)

    entry = struct("rule", coalesce(*map(compute_limits, rules)))
    scope_limits = (
        quartiles.groupBy("scope")
        .agg(
            map_from_entries(collect_list(entry)).alias("limits"),
            F.max("count").alias("n"),
        )
        .filter((col("n") >= min_docs) | (col("scope.level") == 0))
    )
    group_scopes = scoped.select("group", "scope").distinct()
    candidate_limits = lookup_join(
        group_scopes, checkpoint(scope_limits), "scope", "group"
    )
    most_specific_limits = max_by("limits", "scope.level").alias("limits")
    return checkpoint(candidate_limits.groupBy("group").agg(most_specific_limits))


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Join metrics to their group's thresholds and add ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed`` uses the same check for every group: fewer than ten words, or more than 20% of
    words in repeated n-grams. Groups without thresholds are subject only to this check.
    """

    def flag_violation(rule: QualityRule) -> Column:
        limits = col("limits")[rule.name]
        ratio = col("ratios")[rule.name]
        return when(~ratio.between(limits["low"], limits["high"]), rule.name)

    num_words = col("n_words")
    num_repeat_words = col("n_repeat_words")
    packed = pack_rows(
        metrics,
        ["base_failed", "failed_rules", "kept"],
        group=_group_key(),
        ratios=struct(*(rule.ratio().alias(rule.name) for rule in rules)),
        base_failed=(num_words < MIN_WORDS)
        | (100 * num_repeat_words > MAX_REPEAT_PERCENT * num_words),
    )
    failed_rules = array_compact(array(*map(flag_violation, rules)))
    joined = lookup_join(
        packed.withColumn("salt", row_digest()), thresholds, "group", "salt", "left"
    )
    return unpack_rows(
        joined,
        "base_failed",
        failed_rules.alias("failed_rules"),
        (~col("base_failed") & (size(failed_rules) == 0)).alias("kept"),
    )
