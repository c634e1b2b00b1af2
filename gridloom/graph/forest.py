"""Multilevel graph contraction using a spanning forest of each partition."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.graph.pieces import map_graph_partitions, index_nodes
from gridloom.operators.joins import skew_safe_join
from gridloom.storage import materialize, materialize_measuring

_LEVELS_PER_CHECKPOINT = 3


def spanning_forest(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum node in each node's component and a mask of the spanning forest's edges. Runs in a task."""
    root = np.arange(n_nodes)
    edge_ids = np.arange(len(src))
    is_tree_edge = np.zeros(len(src), bool)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        edge_ids = edge_ids[roots_differ]
        low = np.minimum(src, dst)
        high = np.maximum(src, dst)
        low_order = np.argsort(low, kind="stable")
        merge_edges = low_order[np.unique(high[low_order], return_index=True)[1]]
        root[high[merge_edges]], is_tree_edge[edge_ids[merge_edges]] = (
            low[merge_edges],
            True,
        )
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root, is_tree_edge


def euler_tour(
    root: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Traverse each tree of a forest with no isolated nodes, visiting every edge once in each direction.

    Returns a step at which the tour exits each node, and the steps at which it traverses each edge from `src` and
    from `dst`. The subtree below an edge holds the nodes exited after its earlier step, up to its later one.
    """
    tails = np.concatenate([src, dst])
    arc_ids = np.arange(2 * len(src))
    tail_order = np.argsort(tails, kind="stable")
    offsets = np.searchsorted(tails[tail_order], np.arange(len(root) + 1))
    first_arcs = tail_order[offsets[:-1]]
    next_sibling = np.empty_like(arc_ids)
    next_sibling[tail_order] = np.roll(tail_order, -1)
    next_sibling[tail_order[offsets[1:] - 1]] = first_arcs
    successor = np.roll(next_sibling, len(src))
    is_last = successor == first_arcs[root[tails]]
    successor = np.where(is_last, arc_ids, successor)
    steps_to_end = (~is_last).astype(np.int64)
    for _ in range(len(arc_ids).bit_length()):
        successor, steps_to_end = (
            successor[successor],
            steps_to_end + steps_to_end[successor],
        )
    steps = np.cumsum(np.bincount(root[tails]))[root[tails]] - 1 - steps_to_end
    return steps[first_arcs], steps[: len(src)], steps[len(src) :]


@dataclass(frozen=True)
class ContractionLevel:
    """One level of contraction. Each partition has its own copy of a node, and its connected copies form a cluster.

    `edges` holds the level's edges with their partition ID (`piece`). `homes` maps each `node` to its first `copy`,
    with that copy's partition (`home_piece`) and cluster (`home`). `links` holds the next level's edges: each
    connects the cluster of another copy, in `piece`, to the home cluster of the same node (`at`). Copies are numbered
    in Euler tour order, so neighbours tend to have nearby IDs.
    """

    edges: DataFrame
    homes: DataFrame
    links: DataFrame


def contract(
    edges: DataFrame, group: Sequence[str], piece_rows: int, keep_edges: bool = False
) -> list[ContractionLevel]:
    """Contract the graph until every component is a single cluster. Levels retain `edges` only with `keep_edges`."""
    node_key, levels = ["node", *group], []
    edges = edges.where("node <> other").selectExpr(
        *node_key, "other", "edge" if keep_edges else "0L AS edge"
    )
    edges, n_edges = materialize_measuring(edges, "count(*)")
    schema = edges.selectExpr("*", "0L AS piece", "0L AS cluster").schema

    def cluster_partition(partition: pa.Table, partition_id: int) -> pa.Table:
        nodes, src, dst = index_nodes(partition, group)
        root, is_tree_edge = spanning_forest(len(nodes), src, dst)
        copy_ids = partition_id + np.argsort(
            np.argsort(euler_tour(root, src[is_tree_edge], dst[is_tree_edge])[0])
        )
        nodes = nodes.append_column("edge", [copy_ids]).append_column(
            "cluster", [copy_ids[root]]
        )
        rows = pa.concat_tables(
            [partition if keep_edges else partition[:0], nodes],
            promote_options="default",
        )
        return rows.append_column("piece", [np.full(len(rows), partition_id)]).select(
            schema.names
        )

    while n_edges or not levels:
        partitions = materialize(
            map_graph_partitions(
                edges,
                n_edges,
                group,
                len(levels),
                piece_rows,
                cluster_partition,
                schema,
            )
        )
        copies = partitions.where("other IS NULL")
        home_exprs = map(
            expr,
            ("min(cluster) AS home", "min(piece) AS home_piece", "min(edge) AS copy"),
        )
        homes = copies.groupBy(*node_key).agg(
            *home_exprs, expr("count(*) > 1 AS is_shared")
        )
        links, n_edges = materialize_measuring(
            skew_safe_join(copies, homes.where("is_shared"), node_key)
            .where("cluster <> home")
            .selectExpr(
                *group,
                "edge",
                "node AS at",
                "cluster AS node",
                "home AS other",
                "piece",
                "home_piece",
            ),
            "count(*)",
        )
        levels.append(
            ContractionLevel(
                partitions.where("other IS NOT NULL").drop("cluster"),
                homes.drop("is_shared"),
                links,
            )
        )
        edges = links.select(*edges.columns)
    return levels


def build_ancestry_paths(
    levels: Sequence[ContractionLevel], group: Sequence[str]
) -> DataFrame:
    """Return each non-isolated `node` with the `top` cluster that identifies its component and its `ancestry`.

    The ancestry lists the node's copies from the highest level down. Nodes that sort together by ancestry are close
    in the graph.
    """
    paths = None
    for depth, level in reversed(list(enumerate(levels))):
        top_expr = f"struct({depth} AS depth, home AS cluster)"
        ancestry_expr = "array(copy)"
        homes = level.homes
        if paths is not None:
            paths = (
                materialize(paths)
                if (len(levels) - 1 - depth) % _LEVELS_PER_CHECKPOINT == 0
                else paths
            )
            homes = skew_safe_join(
                homes, paths.withColumnRenamed("node", "home"), ["home", *group], "left"
            )
            top_expr = f"coalesce(top, {top_expr})"
            ancestry_expr = f"concat(coalesce(ancestry, array()), {ancestry_expr})"
        paths = homes.selectExpr(
            "node", *group, f"{top_expr} AS top", f"{ancestry_expr} AS ancestry"
        )
    return paths
