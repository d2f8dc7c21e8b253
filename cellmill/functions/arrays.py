"""Column expressions for arrays."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    from_json,
    get,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)


def literal_array(values: Sequence, element_type: str = "string") -> Column:
    """Build a possibly empty array literal, sent to the JVM in one call regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def cumulative_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty array.

    Appending to an array inside ``aggregate`` copies it, which would take quadratic time. Instead,
    this adds the array to itself shifted by 1, 2, 4, ... positions (Hillis and Steele, 1986).
    """

    def add_shifted(sums: Column, shift: Column) -> Column:
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - shift), lit(0)))

    exponents = sequence(lit(0), log2(F.size(numbers)).cast("int"))
    shifts = transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
    return aggregate(shifts, numbers.cast("array<bigint>"), add_shifted)


def bisect_right(sorted_array: Column, size: int, key: Column) -> Column:
    """Count the elements <= ``key`` in a sorted array of length ``size``, using binary search."""
    steps = literal_array([2**bit for bit in reversed(range(size.bit_length()))], "int")

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            candidate = count + step
            return when(
                get(sorted_array, candidate - 1) <= target, candidate
            ).otherwise(count)

        return aggregate(steps, lit(0), advance)

    return evaluate_once(key, binary_search)


def element_counts(items: Column) -> Column:
    """Count the occurrences of each distinct array element, as ``(uses, item)`` structs."""

    def count_runs(sorted_items: Column) -> Column:
        def get_run_end(item: Column, index: Column) -> Column:
            return when(~item.eqNullSafe(get(sorted_items, index + 1)), index)

        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, run_index: Column) -> Column:
                run_length = end - coalesce(get(run_ends, run_index - 1), lit(-1))
                return struct(
                    run_length.alias("uses"), get(sorted_items, end).alias("item")
                )

            return transform(run_ends, encode_run)

        return evaluate_once(
            array_compact(transform(sorted_items, get_run_end)), encode_runs
        )

    return evaluate_once(sort_array(items), count_runs)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas in ``func`` reuse it."""
    return transform(array(value), func)[0]
