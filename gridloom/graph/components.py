"""Connected components, with node weights summed per component."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.graph.forest import build_ancestry_paths, contract
from gridloom.graph.pieces import ROWS_PER_PARTITION
from gridloom.operators.joins import skew_safe_join
from gridloom.storage import materialize


def connected_components(
    nodes: DataFrame,
    edges: DataFrame,
    group: Sequence[str] = (),
    piece_rows: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Label every node with its `component`, the minimum node ID in its connected component.

    `nodes` has one row per group and `node`. Its other columns are non-null weights, which are replaced by
    their sums over the component. `edges` has `node` and `other`, which must both exist in `nodes`.
    The number of contraction levels does not depend on the graph's diameter.
    """
    node_key = ["node", *group]
    component_key = ["cluster", "depth", *group]
    top_clusters = build_ancestry_paths(contract(edges, group, piece_rows), group).drop(
        "ancestry"
    )
    labelled = nodes.join(top_clusters, node_key, "left").selectExpr(
        *nodes.columns,
        "coalesce(top.cluster, node) AS cluster",
        "coalesce(top.depth, -1) AS depth",
    )
    labelled = materialize(labelled)
    sum_exprs = (
        expr(f"sum({name}) AS {name}") for name in nodes.columns if name not in node_key
    )
    totals = labelled.groupBy(*component_key).agg(
        expr("min(node) AS component"), *sum_exprs
    )
    return skew_safe_join(
        labelled.select("node", *component_key), totals, component_key
    ).select(*nodes.columns, "component")
