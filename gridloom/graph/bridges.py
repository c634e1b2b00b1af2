"""Bridge detection: find the edges whose individual removal disconnects a graph.

Uses cycle-space sampling (Pritchard and Thurimella, 2011). Each edge outside a spanning forest is assigned a
pseudo-random 128-bit tag, and each tree edge the XOR of the tags of the cycles containing it. A bridge is not
part of any cycle, so its tag is zero; any other edge has a zero tag with probability 2^-128.

The tags incident to each node XOR to zero, so a tree edge's tag is the XOR of all other edges leaving its subtree.
Once the links between clusters are solved, each partition can therefore independently compute the tags of its
edges and the node counts on either side of them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gridloom.graph.forest import (
    ContractionLevel,
    contract,
    euler_tour,
    spanning_forest,
)
from gridloom.graph.pieces import ROWS_PER_PARTITION, index_nodes
from gridloom.operators.joins import union_by_name
from gridloom.storage import materialize

_TAG_COLUMNS = ("tag_high", "tag_low")
# Side counts are undefined for non-tree edges, so both are set to zero.
_SOLUTION_COLUMNS = ("edge", "node", "other", *_TAG_COLUMNS, "node_side", "other_side")


def find_bridges(edges: DataFrame, piece_rows: int = ROWS_PER_PARTITION) -> DataFrame:
    """Find the bridges in `edges` (unique id `edge`, endpoints `node` and `other`), with node counts for each side.

    `node_side` and `other_side` are the sizes of each endpoint's component after removal, including the endpoint.
    """
    levels = contract(edges, (), piece_rows, keep_edges=True)
    weighted_nodes = [levels[0].homes.withColumn("weight", expr("1L"))]
    for level in levels[1:]:
        clusters = (
            weighted_nodes[-1]
            .groupBy(col("home").alias("node"))
            .agg(expr("sum(weight) AS weight"))
        )
        weighted_nodes.append(materialize(level.homes.join(clusters, "node")))

    solution = None
    for depth in reversed(range(len(levels))):
        solution = _solve_level(
            levels[depth],
            depth,
            weighted_nodes[depth],
            solution and materialize(solution),
        )
    return solution.where("tag_high = 0 AND tag_low = 0 AND node_side > 0").drop(
        *_TAG_COLUMNS
    )


def _solve_level(
    level: ContractionLevel,
    depth: int,
    nodes: DataFrame,
    solved_links: DataFrame | None,
) -> DataFrame:
    """Compute tags and side counts for one level's edges from its node weights and solved cross-partition links."""
    node_attrs = nodes.selectExpr(
        "home_piece AS piece",
        "node",
        "weight",
        *(f"0L AS {tag}" for tag in _TAG_COLUMNS),
    )
    if solved_links is not None:
        remote_weights = (
            "stack(2, piece, other_side, home_piece, node_side) AS (piece, weight)"
        )
        link_attrs = level.links.join(solved_links, "edge").selectExpr(
            "at AS node", *_TAG_COLUMNS, remote_weights
        )
        tag_aggs = (expr(f"bit_xor({tag}) AS {tag}") for tag in _TAG_COLUMNS)
        node_attrs = (
            union_by_name([node_attrs, link_attrs])
            .groupBy("piece", "node")
            .agg(expr("sum(weight) AS weight"), *tag_aggs)
        )
    random_tags = (f"xxhash64('{tag}', {depth}, edge) AS {tag}" for tag in _TAG_COLUMNS)
    edges = level.edges.selectExpr("*", "0L AS weight", *random_tags)
    schema = ", ".join(f"{name} BIGINT" for name in _SOLUTION_COLUMNS)
    return (
        union_by_name([edges, node_attrs])
        .groupBy("piece")
        .applyInArrow(_solve_partition, schema)
    )


def _solve_partition(rows: pa.Table) -> pa.Table:
    nodes, src, dst = index_nodes(rows, ())
    root, in_forest = spanning_forest(len(nodes), src, dst)
    departure_pos, forward_pos, reverse_pos = euler_tour(
        root, src[in_forest], dst[in_forest]
    )
    is_edge = src != dst
    result = {name: rows[name] for name in ("edge", "node", "other")}

    def accumulate_over_tour(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Combine node attribute and non-tree edge values per node, then prefix-scan them in Euler tour order."""
        tour_values = np.zeros(2 * len(forward_pos), np.int64)
        ufunc.at(tour_values, departure_pos[src[~in_forest]], values[~in_forest])
        ufunc.at(
            tour_values,
            departure_pos[dst[is_edge & ~in_forest]],
            values[is_edge & ~in_forest],
        )
        return ufunc.accumulate(tour_values)

    for name in _TAG_COLUMNS:
        result[name] = rows[name].to_numpy().copy()
        prefix = accumulate_over_tour(np.bitwise_xor, result[name])
        result[name][in_forest] = prefix[forward_pos] ^ prefix[reverse_pos]

    weights = np.asarray(rows["weight"])
    component_weights = np.zeros(len(nodes), np.int64)
    np.add.at(component_weights, root[src], weights)
    prefix = accumulate_over_tour(np.add, weights)
    total = component_weights[root[src[in_forest]]]
    result["node_side"], result["other_side"] = np.zeros((2, len(rows)), np.int64)
    result["other_side"][in_forest] = (
        prefix[reverse_pos] - prefix[forward_pos] + total * (reverse_pos < forward_pos)
    )
    result["node_side"][in_forest] = total - result["other_side"][in_forest]
    return pa.table(result).filter(is_edge)
