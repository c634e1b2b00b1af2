"""Downstream sums in a graph where each node has at most one successor, such as a cascade of hydro turbines.

Pairing every node with all of its downstream nodes takes quadratic space on a long chain. This module uses pointer
jumping instead: each iteration doubles the path length that a node's sum covers, and only processes nodes that have
not reached the end of their chain. A cycle has no terminal node, so it is first contracted to a single node.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from gridloom.operators.joins import skew_safe_join, union_by_name
from gridloom.storage import LoopCheckpoint, materialize, materialize_measuring


def _join_successors(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Inner-join each edge to its successor, adding the successor's `next` and `extra_columns` prefixed `then_`."""
    successors = edges.selectExpr(
        "node AS next",
        *(f"{column} AS then_{column}" for column in ("next", *extra_columns)),
    )
    return skew_safe_join(edges, successors, ["next"])


def find_cycle_members(edges: DataFrame) -> DataFrame:
    """Return every `node` on a cycle of the `node` -> `next` edges, with the cycle's minimum node as its `head`.

    Each iteration doubles the jump length and drops nodes with no incoming edge. Once no more nodes are dropped,
    only cycles remain.
    """
    checkpoint = LoopCheckpoint()
    n_previous = None
    n_remaining = None
    n_updated = 1
    remaining = edges.withColumn("head", col("node"))
    while n_remaining != 0 and (n_updated or n_remaining != n_previous):
        reached = skew_safe_join(
            _join_successors(remaining, "head"),
            remaining.selectExpr("next AS node").distinct(),
            ["node"],
        )
        jumps = reached.selectExpr(
            "node",
            "then_next AS next",
            "least(head, then_head) AS head",
            "then_head < head",
        )
        n_previous = n_remaining
        remaining, (n_remaining, n_updated) = checkpoint.advance(
            jumps.toDF("node", "next", "head", "is_lowered"),
            "struct(count(*), count_if(is_lowered))",
        )
    return remaining.select("node", "head")


def chain_sums(edges: DataFrame, values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each `node` and `keys`, sum the other columns of `values` over the node and all of its downstream nodes.

    `edges` has one `next` for each `node` that has a successor. Each node is counted once, even on a cycle. The
    result has a row wherever any node in the chain has one. Null keys are grouped like any other value.
    """
    sum_exprs = [
        F.sum(column).alias(column)
        for column in values.columns
        if column not in ("node", *keys)
    ]

    def sum_by_node(df: DataFrame) -> DataFrame:
        return materialize(df.groupBy("node", *keys).agg(*sum_exprs))

    def map_to_cycle_heads(df: DataFrame, column: str) -> DataFrame:
        with_heads = skew_safe_join(
            df, cycles.withColumnRenamed("node", column), [column], "left"
        )
        return with_heads.withColumn(column, coalesce("head", column)).drop("head")

    cycles = find_cycle_members(edges)
    completed_sums = []
    jumps, n_jumps = materialize_measuring(
        map_to_cycle_heads(edges.join(cycles, "node", "left_anti"), "next"), "count(*)"
    )
    partial_sums = sum_by_node(map_to_cycle_heads(values, "node"))
    while n_jumps:
        successor_sums = union_by_name(
            [partial_sums, *completed_sums]
        ).withColumnRenamed("node", "next")
        completed_sums.append(
            skew_safe_join(partial_sums, jumps, ["node"], "left_anti")
        )
        active_sums = skew_safe_join(partial_sums, jumps, ["node"], "left_semi")
        partial_sums = sum_by_node(
            active_sums.unionByName(
                skew_safe_join(jumps, successor_sums, ["next"]).drop("next")
            )
        )
        jumps, n_jumps = materialize_measuring(
            _join_successors(jumps).selectExpr("node", "then_next AS next"), "count(*)"
        )

    members = cycles.selectExpr("head AS node", "node AS member")
    expanded = skew_safe_join(
        union_by_name([partial_sums, *completed_sums]), members, ["node"], "left"
    )
    return expanded.withColumn("node", coalesce("member", "node")).drop("member")
