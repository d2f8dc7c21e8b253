"""Column expressions for arrays of spans. A span is the half-open interval ``[start, end)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from cellmill.functions.arrays import evaluate_once

SPANS_TYPE = "array<struct<start: int, end: int>>"


def span(start: Column, end: Column) -> Column:
    """Build a span struct with integer ``start`` and ``end`` fields."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def spans_or_empty(spans: Column) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge overlapping or adjacent ones. No span may be nested in another."""

    def merge_sorted(sorted_spans: Column) -> Column:
        def is_run_start(current: Column, index: Column) -> Column:
            return coalesce(
                current["start"] > get(sorted_spans, index - 1)["end"], lit(True)
            )

        def is_run_end(current: Column, index: Column) -> Column:
            return coalesce(
                current["end"] < get(sorted_spans, index + 1)["start"], lit(True)
            )

        return zip_with(
            F.filter(sorted_spans, is_run_start)["start"],
            F.filter(sorted_spans, is_run_end)["end"],
            span,
        )

    return evaluate_once(sort_array(spans), merge_sorted)


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted, disjoint spans. Gaps may be empty."""
    starts = array_prepend(spans["end"], 0)
    return zip_with(starts, array_append(spans["start"], length), span)


def covered(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    zero = lit(0).cast("bigint")
    return aggregate(spans, zero, lambda acc, x: acc + x["end"] - x["start"])
