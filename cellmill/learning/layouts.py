"""Infer import options for files delivered without them.

No fixed set of separators is assumed. Any run of punctuation or control characters is a candidate
separator (the ``marks`` column), and a *layout* pairs a record separator with a field separator.
The correct layout gives many records the same field count, even if its separators are rare in the
file, so every pair is scored. A short file can fit several layouts, so each file's scores are
weighted by votes from all files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_compact,
    array_max,
    array_remove,
    array_union,
    avg,
    coalesce,
    col,
    count,
    element_at,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    log1p,
    max_by,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from cellmill.functions.arrays import element_counts
from cellmill.functions.text import split_on, split_on_spaces
from cellmill.operators.joins import salted_join
from cellmill.operators.records import split_records, split_fields
from cellmill.options import ReadOptions
from cellmill.runtime.workspace import checkpoint

# Letters, digits, spaces and the punctuation that occurs inside words, dates and identifiers.
_TEXT_CHARS = r"\p{L}\p{M}\p{N} _\-/@'\"()"
_LABEL_PATTERN = rf"\A(?:[A-Z_]{{2,}}(?= )|[A-Za-z_]+(?! ))( |[^{_TEXT_CHARS}]+)"

# Minimum fraction of a file's non-key fields that must be labelled to propose a label marker.
_MIN_LABELLED_FRACTION = 0.6
# Length cap when scoring candidate keys; longer values don't score any higher.
_KEY_LENGTH = 16


def propose_options(files: DataFrame) -> DataFrame:
    """Infer import options for each ``file_id`` from its full ``content``.

    Returns:
        ``record_sep``, ``field_sep``, ``label_marker``, the zero-based ``key_position``, the most
        common ``field_count``, and ``agreement``, the fraction of records with that field count.
        All are null for a file that has no separators.
    """
    files = files.select("file_id", "content")
    layouts = checkpoint(_select_best_layouts(files))
    records = split_records(files.join(layouts, "file_id"), col("layout.record_sep"))
    fields = (
        split_fields(records, col("layout.field_sep"))
        .filter(size("fields") == col("layout.field_count"))
        .select("file_id", "layout", posexplode("fields").alias("pos", "field"))
    )
    layouts_with_keys = salted_join(
        layouts, _infer_key_positions(fields), "layout", "file_id", "left"
    )
    return (
        files.select("file_id")
        .join(layouts_with_keys, "file_id", "left")
        .join(_infer_label_markers(fields), "file_id", "left")
        .select(
            "file_id",
            "layout.record_sep",
            "layout.field_sep",
            "label_marker",
            "key_position",
            "layout.field_count",
            "agreement",
        )
    )


def _select_best_layouts(files: DataFrame) -> DataFrame:
    scores = checkpoint(_score_layouts(files))
    # Prefer the shorter record separator on ties, so a full stop ending every line is excluded.
    tiebreaker = -length("pair.record_sep")
    best_pair = F.max(struct("fit", tiebreaker, "pair")).pair
    best_pairs = scores.groupBy("file_id").agg(best_pair.alias("pair"))
    votes = best_pairs.groupBy("pair").agg(count("*").alias("votes"))
    weighted_score = col("fit") * sqrt(coalesce("votes", lit(0)) + 1)
    layout = struct("pair.record_sep", "pair.field_sep", "field_count").alias("layout")
    return (
        salted_join(scores, votes, "pair", "file_id", "left")
        .groupBy("file_id")
        .agg(
            F.max(struct(weighted_score, tiebreaker, layout, "agreement")).alias("best")
        )
        .select("file_id", "best.layout", "best.agreement")
    )


def _generate_separator_pairs(files: DataFrame) -> DataFrame:
    """Return each candidate ``pair`` with its ``records`` and field separator count (``uses``)."""
    # Collapse each run of text to a space. The result splits at the same separators as the
    # original content but is much shorter.
    collapsed_content = regexp_replace("content", f"[{_TEXT_CHARS}]+", " ")
    # A single-record file may have no record separator, so the default is always a candidate.
    record_seps = array_union("marks.item", array(lit(ReadOptions.record_sep)))
    return (
        files.select("file_id", collapsed_content.alias("skeleton"))
        .withColumn(
            "marks", explode(array(element_counts(split_on_spaces(col("skeleton")))))
        )
        .withColumn("record_sep", explode(record_seps))
        .withColumn(
            "records", array_remove(split_on(col("skeleton"), col("record_sep")), "")
        )
        .select("file_id", "record_sep", "records", inline("marks"))
        .selectExpr(
            "file_id",
            "struct(record_sep, item AS field_sep) AS pair",
            "records",
            "uses",
        )
    )


def _score_layouts(files: DataFrame) -> DataFrame:
    """Compute a positive ``fit`` score for each file and candidate separator ``pair``."""

    def count_fields(record: Column) -> Column:
        sep_bytes = octet_length(record) - octet_length(
            replace(record, "pair.field_sep")
        )
        return (sep_bytes / octet_length("pair.field_sep")).cast("int") + 1

    num_records = size("widths")
    num_matching = col("usual.uses")
    field_count = col("usual.item")
    mode = array_max(
        F.filter(element_counts(col("widths")), lambda entry: entry.item > 1)
    )
    num_short = size(
        F.filter("widths", lambda width: width.between(2, field_count - 1))
    )
    consistency = (num_matching + num_short / 4 - 0.5) / (num_records + 1)
    # Penalize a separator that mostly occurs inside longer ones, such as "." inside "...".
    num_splits = aggregate("widths", -num_records, lambda acc, width: acc + width)
    purity = col("uses") / greatest("uses", num_splits)
    support = log1p(num_matching * (field_count - 1) * purity) * F.pow(purity, 0.25)
    # Alternating separators also fit when swapped. A file starts and ends with a complete record,
    # so penalize pairs that leave the first or last record with a single field.
    start_weight, end_weight = (
        when(element_at("widths", i) > 1, 1.0).otherwise(0.25) for i in (1, -1)
    )
    return (
        _generate_separator_pairs(files)
        .withColumn("widths", transform("records", count_fields))
        .withColumn("usual", explode(array_compact(array(mode))))
        .select(
            "file_id",
            "pair",
            field_count.alias("field_count"),
            (num_matching / num_records).alias("agreement"),
            (consistency * support * start_weight * end_weight).alias("fit"),
        )
    )


def _infer_key_positions(fields: DataFrame) -> DataFrame:
    """Infer each layout's key position, preferring long, high-cardinality values without spaces."""
    field = col("field")
    capped_length = least(length(field), lit(_KEY_LENGTH))
    key_score = when(field.contains(" "), capped_length / 4).otherwise(capped_length)
    return (
        fields.groupBy("layout", "pos")
        .agg((approx_count_distinct(field) * avg(key_score)).alias("score"))
        .groupBy("layout")
        .agg(max_by("pos", struct("score", -col("pos"))).alias("key_position"))
    )


def _infer_label_markers(fields: DataFrame) -> DataFrame:
    """Infer each file's label marker, if any: the separator after a leading word in most fields."""
    marker_counts = fields.groupBy(
        "file_id",
        col("layout.field_count").alias("width"),
        regexp_extract("field", _LABEL_PATTERN, 1).alias("marker"),
    ).agg(count("*").alias("uses"))
    most_common = F.max(when(col("marker") != "", struct("uses", "marker")))
    non_key_count = F.sum("uses") * (1 - 1 / col("width"))
    marker = when(
        most_common.uses >= _MIN_LABELLED_FRACTION * non_key_count, most_common.marker
    )
    return (
        marker_counts.groupBy("file_id", "width")
        .agg(marker.alias("label_marker"))
        .drop("width")
    )
