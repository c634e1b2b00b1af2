"""Shortest distances from a source in an undirected graph with non-negative edge lengths."""

import heapq
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.graph.forest import build_ancestry_paths, contract
from gridloom.graph.pieces import (
    MIN_PARTITIONS,
    ROWS_PER_PARTITION,
    symmetrize_edges,
    get_partition_count,
)
from gridloom.operators.joins import skew_safe_join, union_by_name
from gridloom.storage import LoopCheckpoint, materialize, materialize_measuring

# Recurse on the reduced graph only if it has less than this fraction of the original edges.
_WORTH_REDUCING = 0.75


def shortest_distances(
    edges: DataFrame,
    sources: DataFrame,
    group: Sequence[str] = (),
    piece_rows: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Return the shortest `distance` to every `node` reachable from `sources` via `edges` (`node`, `other`, `length`).

    Edges are partitioned into blocks of neighbouring nodes, and Dijkstra's algorithm runs in each block, seeded
    with the distances of its boundary nodes. To find those in a large graph, each block is reduced to shortcuts
    between its boundary nodes and the smaller graph is solved recursively, so a long chain takes a few levels rather
    than one iteration per block. The base case takes one iteration per boundary node on a shortest path, and only
    reprocesses blocks where a boundary distance improved.
    """
    node_key = ["node", *group]
    deduplicated_edges = edges.groupBy(*node_key, "other").agg(
        expr("min(length) AS length")
    )
    edges, n_edges = materialize_measuring(deduplicated_edges, "count(*)")
    source_distances = sources.selectExpr(*node_key, "0D AS distance")
    blocks = materialize(
        skew_safe_join(
            edges,
            build_ancestry_paths(contract(edges, group, piece_rows), group),
            node_key,
        )
        .repartitionByRange(
            get_partition_count(n_edges, piece_rows),
            *group,
            "top",
            "ancestry",
            "other",
            "length"
        )
        .selectExpr(*edges.columns, "spark_partition_id() AS block")
    )
    block_nodes = materialize(
        symmetrize_edges(blocks).select(*node_key, "block").distinct()
    )
    boundary_nodes = materialize(
        block_nodes.groupBy(*node_key).count().where("count > 1").select(*node_key)
    )
    shortcuts, n_shortcuts = None, n_edges
    if n_edges > MIN_PARTITIONS * piece_rows:
        retained_nodes = skew_safe_join(
            block_nodes,
            boundary_nodes.union(sources.select(*node_key)),
            node_key,
            "left_semi",
        )
        shortcuts, n_shortcuts = materialize_measuring(
            _reduce_blocks(blocks, retained_nodes, group), "count(*)"
        )
    if n_shortcuts < _WORTH_REDUCING * n_edges:
        seed_distances = materialize(
            shortest_distances(shortcuts, sources, group, piece_rows)
        )
    else:
        seed_distances = _solve_boundary_distances(
            blocks, block_nodes, boundary_nodes, source_distances, group
        )
    seeds = seed_distances.join(block_nodes, node_key)
    distances = union_by_name([source_distances, _sweep(blocks, seeds, group)])
    return distances.groupBy(*node_key).agg(expr("min(distance) AS distance"))


def _reduce_blocks(
    blocks: DataFrame, kept: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Reduce each block, preserving distances between its `kept` nodes and never increasing its edge count."""
    schema = blocks.select(*group, "node", "other", "length").schema.toNullable()
    by_block = union_by_name([blocks, kept]).groupBy("block", *group)
    return by_block.applyInArrow(
        lambda block: _reduce_block_locally(block, group), schema
    )


def _reduce_block_locally(block: pa.Table, group: Sequence[str]) -> pa.Table:
    """Repeatedly replace non-retained nodes of degree three or less with shortcuts between their neighbours."""
    adjacency = defaultdict(dict)
    retained_nodes = set()

    def add_edge(node: int, other: int, length: float) -> None:
        if node != other and length <= adjacency[node].get(other, inf):
            adjacency[node][other] = adjacency[other][node] = length

    for node, other, length in zip(
        *block.select(["node", "other", "length"]).to_pydict().values()
    ):
        if other is None:
            retained_nodes.add(node)
        else:
            add_edge(node, other, length)
    pending = list(adjacency)
    while pending:
        node = pending.pop()
        if (
            node in adjacency
            and node not in retained_nodes
            and len(adjacency[node]) <= 3
        ):
            neighbours = adjacency.pop(node)
            for other in neighbours:
                del adjacency[other][node]
            for first, second in combinations(neighbours, 2):
                add_edge(first, second, neighbours[first] + neighbours[second])
            pending += neighbours

    group_values = {name: block[name][0].as_py() for name in group}
    projected = block.select([*group, "node", "other", "length"])
    edges = (
        (node, other, length)
        for node, neighbours in adjacency.items()
        for other, length in neighbours.items()
    )
    rows = [
        dict(group_values, node=node, other=other, length=length)
        for node, other, length in edges
        if node < other
    ]
    return pa.Table.from_pylist(rows, projected.schema)


def _solve_boundary_distances(
    blocks: DataFrame,
    block_nodes: DataFrame,
    boundary_nodes: DataFrame,
    distances: DataFrame,
    group: Sequence[str],
) -> DataFrame:
    """Return the final distances of the sources and of all reachable nodes shared by multiple blocks."""
    node_key = ["node", *group]
    checkpoint = LoopCheckpoint()
    frontier = distances
    n_improved = 1
    while n_improved:
        seeds = frontier.join(block_nodes, node_key)
        active_blocks = skew_safe_join(
            blocks, seeds.select("block").distinct(), ["block"], "left_semi"
        )
        candidates = (
            _sweep(active_blocks, seeds, group)
            .join(boundary_nodes, node_key, "left_semi")
            .withColumnRenamed("distance", "offer")
        )
        merged = (
            union_by_name([distances, candidates])
            .groupBy(*node_key)
            .agg(
                expr("least(min(distance), min(offer)) AS distance"),
                expr("min(distance) IS NULL OR min(offer) < min(distance) AS closer"),
            )
        )
        merged, n_improved = checkpoint.advance(merged, "count_if(closer)")
        distances = merged.drop("closer")
        frontier = merged.where("closer").drop("closer")
    return distances


def _sweep(blocks: DataFrame, seeds: DataFrame, group: Sequence[str]) -> DataFrame:
    rows = union_by_name([blocks, seeds])
    schema = rows.select(*group, "node", "distance").schema.toNullable()
    return rows.groupBy("block", *group).applyInArrow(
        lambda block: _run_local_dijkstra(block, group), schema
    )


def _run_local_dijkstra(block: pa.Table, group: Sequence[str]) -> pa.Table:
    adjacency = defaultdict(list)
    for node, other, length in zip(
        *block.select(["node", "other", "length"]).drop_null().to_pydict().values()
    ):
        adjacency[node].append((length, other))
        adjacency[other].append((length, node))
    queue = sorted(
        zip(*block.select(["distance", "node"]).drop_null().to_pydict().values())
    )
    distances = {}
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for length, other in adjacency[node]:
                if other not in distances:
                    heapq.heappush(queue, (distance + length, other))
    group_columns = {name: pa.repeat(block[name][0], len(distances)) for name in group}
    result_columns = {
        "node": pa.array(distances.keys(), pa.int64()),
        "distance": pa.array(distances.values(), pa.float64()),
    }
    return pa.table(group_columns | result_columns)
