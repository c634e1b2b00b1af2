"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so adjacency lists are never collected, and neither step increases the edge
count. The worst case is O(log^2 n) iterations for a component of n nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.scratch import step_settings
from gridloom.operators.joins import skew_safe_join
from gridloom.storage import LoopCheckpoint


def _find_min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .toDF(node_column, "lowest")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("high", "low", "moved")
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_safe_join(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_safe_join(edges, _find_min_neighbours(edges, "high"), ["high"])
    return _deduplicate_edges(
        joined.selectExpr(
            "if(low = lowest, high, low)", "lowest", "moved OR low != lowest"
        )
    )


def find_star_components(input_edges: DataFrame) -> DataFrame:
    """Return each `node` with the smallest node in its component as `label`, omitting the smallest nodes themselves.

    `input_edges` is a two-column undirected edge list. Self-loops, duplicates and edges with a null node are ignored.
    """
    edges = (
        input_edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    checkpoint = LoopCheckpoint()
    with step_settings(input_edges.sparkSession):
        edges, n_changed = checkpoint.advance(edges, "count(*)")
        while n_changed:
            edges, n_changed = checkpoint.advance(
                _small_star(_large_star(edges.select("high", "low"))), "count_if(moved)"
            )
    return edges.selectExpr("high AS node", "low AS label")
