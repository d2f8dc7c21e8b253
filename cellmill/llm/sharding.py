"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored as ``ln(u) / weight``, where ``u`` comes from a hash of the key
and the child's name, and the highest score is selected (Weil et al., 2006; Schindelhauer and
Schomaker, 2005). Selection probability is proportional to weight, and each score is independent of
its siblings. When a weight changes, rows therefore move only into or out of the subtrees containing
it, never between two unchanged subtrees.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from cellmill.functions.arrays import literal_array, evaluate_once
from cellmill.llm.documents import pack_rows, row_digest, unpack_rows
from cellmill.llm.shuffling import (
    compute_slice_totals,
    with_shuffle_keys,
    with_slices,
    with_preceding_total,
)

RESULT_COLUMNS = ("region", "rack", "shard", "slot")

_NODE_TYPE_TEMPLATE = "struct<name: string, weight: double, children: array<{}>>"


class Shard(NamedTuple):
    """A leaf of the placement tree. A rack's or region's weight is the sum of its shard weights."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(
    shard_count: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions sequentially."""
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            f"region-{number // shards_per_region}",
            f"rack-{number // shards_per_rack}",
            number,
        )
        for number in range(shard_count)
    ]


def compute_placement(key: Column, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return the ``region``, ``rack`` and ``shard`` for a key, which is cast to string and may be null.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    also increases the region's weight, so some rows move from other regions to its existing shards.
    """
    active_shards = [shard for shard in tree if shard.weight > 0]
    if not active_shards or any(shard.weight < 0 for shard in tree):
        raise ValueError(
            "a tree needs a shard of positive weight, and none of negative weight"
        )
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("each shard needs a number of its own")

    def select_child(children: Column, path_hash: Column) -> Column:
        def score_child(child: Column, index: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(path_hash, child["name"]), 11) + 1
            ) / 2.0**53
            return struct(
                (log(uniform) / child["weight"]).alias("draw"), index.alias("index")
            )

        return children[array_max(transform(children, score_child))["index"]]

    def descend(children: Column, path_hash: Column, names: list[Column]) -> Column:
        if len(names) == 3:
            return struct(*names).cast(
                "struct<region: string, rack: string, shard: int>"
            )

        def visit_node(node: Column) -> Column:
            return descend(
                node["children"],
                xxhash64(path_hash, node["name"]),
                [*names, node["name"]],
            )

        return evaluate_once(select_child(children, path_hash), visit_node)

    regions = literal_array(
        _build_tree_nodes(active_shards, 0),
        _NODE_TYPE_TEMPLATE.format(
            _NODE_TYPE_TEMPLATE.format(_NODE_TYPE_TEMPLATE.format("int"))
        ),
    )
    return evaluate_once(
        xxhash64(lit(seed), key.cast("string")),
        lambda key_hash: descend(regions, key_hash, []),
    )


def _build_tree_nodes(shards: Sequence[Shard], level: int) -> list[dict]:
    shards_by_node = defaultdict(list)
    for shard in shards:
        shards_by_node[str(shard[level])].append(shard)
    return [
        {
            "name": name,
            "weight": float(sum(shard.weight for shard in node_shards)),
            "children": _build_tree_nodes(node_shards, level + 1) if level < 2 else [],
        }
        for name, node_shards in sorted(shards_by_node.items())
    ]


def assign_shards(
    docs: DataFrame, tree: Sequence[Shard], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, a contiguous zero-based index per shard.

    The shard depends only on the ``key`` column, so ``key="text"`` co-locates exact duplicates.
    Slots follow a seeded shuffle by ``doc_id``, and each shard is numbered across multiple tasks.

    Null is treated as a regular key. Rows with the same id, including identical rows, each get a
    slot, ordered by row hash. The same hash distributes rows with a null id across their shard's
    slots. Texts pass through unchanged, and empty input produces empty output.
    """
    placed = with_shuffle_keys(
        pack_rows(docs, RESULT_COLUMNS, place=compute_placement(col(key), tree, seed)),
        "slot",
        seed,
    )
    sliced = with_slices(placed.withColumn("group", col("place.shard")))
    numbered = with_preceding_total(
        sliced, compute_slice_totals(sliced, lit(1)), lit(1), row_digest()
    )
    return unpack_rows(numbered, "place.*", col("before").alias("slot"))


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write rows as Parquet, partitioned by region, rack and shard, with each file sorted by slot."""
    sharded_docs.sortWithinPartitions(*RESULT_COLUMNS).write.partitionBy(
        *RESULT_COLUMNS[:3]
    ).parquet(path)
