"""Tests for the graph algorithms, using breadth-first search as a reference implementation."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from cellmill.operators import graphs, joins
from cellmill.operators.graphs import (
    connected_components,
    page_rank,
    relabel_edges,
    transitive_closure,
)
from tests.helpers import make_df, rows_of, collect_task_metrics

EDGES_SCHEMA = "src long, dst long"


def reference_distances(edges, start):
    distances, frontier = {start: 0}, {start}
    while frontier:
        frontier = {dst for src, dst in edges if src in frontier} - set(distances)
        distances |= dict.fromkeys(frontier, max(distances.values()) + 1)
    return distances


def test_connected_components_of_long_path_star_and_pair(spark):
    path = [(node, node + 1) for node in range(3000)]
    star = [(node, 5000) for node in range(5001, 5500)]
    components = defaultdict(set)
    edges = make_df(spark, [*path, *star, (-1, -2)], EDGES_SCHEMA)
    for node, label in connected_components(edges).collect():
        components[label].add(node)
    assert sorted(components.values(), key=min) == [
        {-1, -2},
        {*range(3001)},
        {*range(5000, 5500)},
    ]


def test_closure_finds_shortest_distances_in_cyclic_graph(spark):
    rng = random.Random(6)
    edges = [(node, node + 1) for node in range(70)]
    edges += [(rng.randrange(30), rng.randrange(30)) for _ in range(12)]
    assert rows_of(transitive_closure(make_df(spark, edges, EDGES_SCHEMA))) == sorted(
        (start, node, depth)
        for start in range(71)
        for node, depth in reference_distances(edges, start).items()
        if depth
    )


def test_closure_join_output_is_linear_in_result_size_for_dense_cyclic_graph(
    spark, monkeypatch
):
    rng, join_row_counts = random.Random(7), []
    edges = [(node, rng.randrange(150)) for node in range(150) for _ in range(3)]

    def lookup_join_spy(*args):
        result = joins.lookup_join(*args)
        join_row_counts.append(result.count())
        return result

    monkeypatch.setattr(graphs, "lookup_join", lookup_join_spy)
    actual = rows_of(transitive_closure(make_df(spark, edges, EDGES_SCHEMA)))
    assert actual == sorted(
        (start, node, depth)
        for start in range(150)
        for node, depth in reference_distances(edges, start).items()
        if depth
    )
    assert 0 < sum(join_row_counts) <= 3 * len(actual)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_high_degree_node_does_not_skew_partitions(
    spark, setting, monkeypatch, broadcast_bytes
):
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    star = spark.range(1, 4001, 1, 8).selectExpr("id AS src", "id div 5000 AS dst")
    relabelled = relabel_edges(star, spark.range(4001).selectExpr("id", "id AS label"))
    assert (
        max(n for _, n in relabelled.groupBy(spark_partition_id()).count().collect())
        < 2000
    )
    assert rows_of(connected_components(star).groupBy("label").count(), "count") == [
        (4001,)
    ]


def test_page_rank_redistributes_dangling_node_scores(spark):
    ranks = page_rank(
        spark.range(3),
        make_df(spark, [(0, 1)], EDGES_SCHEMA),
        iterations=1,
        damping=0.5,
    )
    assert dict(rows_of(ranks)) == pytest.approx({0: 5 / 18, 1: 8 / 18, 2: 5 / 18})


@pytest.mark.parametrize(("broadcast_bytes", "copies"), [(0, 0), (8 * 2**20, 1)])
def test_closure_does_not_collect_edges_to_driver_on_every_iteration(
    spark, monkeypatch, broadcast_bytes, copies
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng, results = random.Random(8), []
    chains = [[rng.randbytes(500).hex() for _ in range(5)] for _ in range(750)]
    edge_rows = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges = make_df(spark, edge_rows, "src string, dst string")
    tasks = collect_task_metrics(
        spark, lambda: results.append(transitive_closure(edges))
    )
    edge_bytes = sum(len(src + dst) for src, dst in edge_rows)
    assert sum(task["Result Size"] for task in tasks) < (copies + 1) * edge_bytes
    assert rows_of(results[0]) == sorted(
        (chain[start], chain[end], end - start)
        for chain in chains
        for end in range(5)
        for start in range(end)
    )
