"""Hamming-distance similarity join on 64-bit fingerprints using a pivot distance table.

By the triangle inequality, the largest difference between two fingerprints' distances to any pivot
is a lower bound on the distance between them (Micó, Oncina and Vidal, 1994). Candidate pairs are
pruned with this bound, and the remaining pairs are verified exactly.

The same table is used to generate candidates. One pivot is the origin, and 32 others each differ
from it in a disjoint pair of bits. The distance to such a pivot minus the distance to the origin
is a coordinate that depends only on those two bits. Fingerprints within ``d`` bits therefore differ
in at most ``d`` coordinates, so with the coordinates split into ``d + 2`` groups, at least two
groups match exactly. A *cell* holds the rows that match on a given choice of groups. Oversized
cells, such as those from large near-duplicate clusters, are split recursively on their remaining
free coordinates.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, explode, expr, lit, map_from_arrays

from cellmill.functions.arrays import literal_array
from cellmill.operators.joins import lookup_join
from cellmill.runtime.workspace import checkpoint, scratch_tables

MAX_DISTANCE = 8

_ALL_BITS = -1


def _to_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


_NEAR_PIVOTS = [_to_int64(0b11 << shift) for shift in range(0, 64, 2)]
_FAR_PIVOTS = [_to_int64(random.Random(seed).getrandbits(64)) for seed in range(15)]
PIVOTS = [0, *_NEAR_PIVOTS, *_FAR_PIVOTS]


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, split_threshold: int = 256
) -> DataFrame:
    """Return all pairs ``src < dst`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    ``split_threshold`` is the row count above which a cell is split. It does not affect the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    with scratch_tables(fingerprints.sparkSession, "pivots") as materialize:
        distance_table = materialize(build_distance_table(fingerprints))
        partitioned = partition_into_cells(
            distance_table, max_distance, split_threshold, materialize
        )
        left = partitioned.toDF("cell", "src", "a")
        right = partitioned.toDF("cell", "dst", "b")
        differences_sql = ", ".join(f"abs(a[{i}] - b[{i}])" for i in range(len(PIVOTS)))
        return checkpoint(
            left.join(right, "cell")
            .filter(f"src < dst AND greatest({differences_sql}) <= {max_distance}")
            .filter(f"bit_count(src ^ dst) <= {max_distance}")
            .select("src", "dst")
            .distinct()
        )


def build_distance_table(fingerprints: DataFrame) -> DataFrame:
    """Return each ``fingerprint`` with its pivot ``distances`` and two-bit ``coordinates``."""
    distances_sql = ", ".join(
        f"tinyint(bit_count(fingerprint ^ {pivot}L))" for pivot in PIVOTS
    )
    coordinates_sql = " | ".join(
        f"shiftleft((distances[{i + 1}] - distances[0] + 2) div 2, {2 * i})"
        for i in range(len(_NEAR_PIVOTS))
    )
    distance_table = fingerprints.selectExpr(
        "fingerprint", f"array({distances_sql}) AS distances"
    )
    return distance_table.withColumn("coordinates", expr(coordinates_sql))


def partition_into_cells(
    distance_table: DataFrame,
    max_distance: int,
    split_threshold: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replicate rows across cells so that every pair within ``max_distance`` shares a ``cell``."""
    pending = distance_table.withColumn("free", lit(_ALL_BITS).cast("bigint"))
    child_masks = {_ALL_BITS: _remaining_coordinate_masks(_ALL_BITS, max_distance)}
    finalized = []
    while child_masks:
        pending = pending.withColumn(
            "free", explode(_lookup_by_mask(child_masks, col("free")))
        )
        if finalized:
            # Deduplicate because different oversized cells can produce the same child cell.
            pending = pending.distinct()
        pending = pending.withColumn(
            "cell", expr("struct(free, coordinates & ~free AS fixed)")
        )
        splittable = pending.filter(bit_count("free") >= 2 * (max_distance + 2))
        oversized_cells = materialize(
            splittable.groupBy("cell").count().filter(col("count") > split_threshold)
        )
        # Safe to collect: the number of possible masks depends on max_distance, not on data volume.
        masks = [
            row.free for row in oversized_cells.select("cell.free").distinct().collect()
        ]
        child_masks = {
            free_mask: _remaining_coordinate_masks(free_mask, max_distance)
            for free_mask in masks
        }
        if child_masks:
            with_counts = lookup_join(
                pending, oversized_cells, "cell", "fingerprint", "left"
            )
            finalized.append(with_counts.filter("count IS NULL"))
            pending = materialize(
                with_counts.filter("count IS NOT NULL").drop("cell", "count")
            )
    cell_dfs = [
        df.select("cell", "fingerprint", "distances") for df in (*finalized, pending)
    ]
    return reduce(DataFrame.union, cell_dfs)


def _remaining_coordinate_masks(free_mask: int, max_distance: int) -> list[int]:
    """Group the free coordinates and return the remaining mask for each choice of two fixed groups."""
    coordinates = [pivot for pivot in _NEAR_PIVOTS if pivot & free_mask]
    num_groups = max_distance + 2
    group_masks = [sum(coordinates[i::num_groups]) for i in range(num_groups)]
    return [sum(free_groups) for free_groups in combinations(group_masks, max_distance)]


def _lookup_by_mask(child_masks: dict[int, list[int]], free_mask: Column) -> Column:
    parent_masks = literal_array(child_masks.keys(), "bigint")
    return map_from_arrays(
        parent_masks, literal_array(child_masks.values(), "array<bigint>")
    )[free_mask]
