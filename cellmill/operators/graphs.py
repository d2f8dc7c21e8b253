"""Graph algorithms over edge DataFrames with ``src`` and ``dst`` columns.

Each iteration is materialized to shared storage, which truncates lineage and tolerates executor
loss. Only the final result is retained. Skew from high-degree nodes is handled by aggregating
before shuffles and by salting joins.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    min_by,
    size,
    xxhash64,
)

from cellmill.operators.joins import lookup_join
from cellmill.runtime.workspace import (
    checkpoint,
    scratch_folder,
    scratch_tables,
    materialize_to_parquet,
)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add a PageRank ``score`` to ``nodes``, which must have an ``id`` column. Scores sum to 1.

    A dangling node distributes its score across all nodes. Each node's outgoing edges must fit in
    one row. In-degree is unbounded, since contributions are summed before the shuffle.
    """
    node_count = max(1, nodes.count())
    contribution_sums = nodes.select("id", lit(0.0).alias("received")).limit(0)
    damped_sum = damping * coalesce("received", lit(0.0))
    base_score = 1 / node_count
    # Shuffle and sort the edges once, so that each iteration only shuffles scores.
    adjacency = edges.groupBy(col("src").alias("id")).agg(
        collect_list("dst").alias("targets")
    )
    adjacency = adjacency.sortWithinPartitions("id").persist()
    with scratch_tables(nodes.sparkSession, "ranks") as materialize:
        try:
            for _ in range(iterations):
                contribution = (damped_sum + base_score) / size("targets")
                observation = Observation()
                contribution_sums = materialize(
                    adjacency.join(contribution_sums.hint("merge"), "id", "left")
                    .select(explode("targets").alias("id"), contribution.alias("part"))
                    .groupBy("id")
                    .agg(F.sum("part").alias("received"))
                    .observe(observation, F.sum("received").alias("total"))
                )
                # Redistribute the teleport and dangling-node mass evenly across all nodes.
                base_score = (
                    1 - damping * (observation.get["total"] or 0.0)
                ) / node_count
        finally:
            adjacency.unpersist()
        score = (damped_sum + base_score).alias("score")
        return checkpoint(
            nodes.join(contribution_sums, "id", "left").select(*nodes.columns, score)
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node ``id`` in ``edges`` with a ``label`` unique to its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into the node with the smallest hash in its neighbourhood. The graph shrinks by a constant
    factor, so the number of iterations is logarithmic even for a single long path.
    """
    with scratch_tables(edges.sparkSession, "components") as materialize:
        contractions: list[DataFrame] = []
        while not contractions or not edges.isEmpty():
            contractions.append(
                materialize(_min_hash_neighbours(edges, seed=len(contractions)))
            )
            edges = materialize(
                relabel_edges(edges, contractions[-1]).filter("src <> dst").distinct()
            )
        labels = contractions.pop()
        while contractions:
            final_labels = labels.toDF("label", "final")
            labels = lookup_join(
                contractions.pop(), final_labels, "label", "id", "left"
            )
            labels = labels.select("id", coalesce("final", "label").alias("label"))
            if contractions:
                labels = materialize(labels)
        return checkpoint(labels)


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = array("src", "dst")
    return (
        edges.select(explode(endpoints).alias("id"), explode(endpoints).alias("near"))
        .groupBy("id")
        .agg(min_by("near", xxhash64("near", lit(seed))).alias("label"))
    )


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Map both endpoints of each edge from ``id`` to ``label``, ordered so that ``src <= dst``."""
    with_src_label = lookup_join(edges, labels.toDF("src", "a"), "src", "dst")
    with_both_labels = lookup_join(
        with_src_label, labels.toDF("dst", "b"), "dst", "src"
    )
    return with_both_labels.select(
        least("a", "b").alias("src"), greatest("a", "b").alias("dst")
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return each ``dst`` reachable from another node ``src``, with the minimum hops as ``depth``.

    Runs a breadth-first search from all nodes at once, with one iteration per depth. Each pair is
    extended only once, by a single edge, so even on a dense cyclic graph the join output is bounded
    by the result size times the out-degree.

    Visited pairs are never broadcast. Edges are broadcast only until their cumulative size across
    iterations reaches the limit for a single broadcast.
    """
    spark = edges.sparkSession
    with scratch_folder(spark, "closure") as scratch:
        direct_edges = edges.filter("src <> dst").select("src", "dst").distinct()
        frontier = materialize_to_parquet(direct_edges, f"{scratch}/depth=1")
        next_hops = frontier.toDF("via", "dst")
        schema = direct_edges.withColumn("depth", lit(1)).schema
        for depth in itertools.count(2):
            visited = spark.read.schema(schema).parquet(scratch)
            if frontier.isEmpty():
                return checkpoint(visited)
            # Without the merge hints, Spark would broadcast anything small on disk every iteration.
            paths = frontier.toDF("src", "via").hint("merge")
            extended_paths = lookup_join(
                paths, next_hops, "via", "src", "inner", depth - 1
            )
            pairs = extended_paths.filter("src <> dst").select("src", "dst").distinct()
            new_pairs = pairs.join(visited.hint("merge"), ["src", "dst"], "left_anti")
            frontier = materialize_to_parquet(new_pairs, f"{scratch}/depth={depth}")
