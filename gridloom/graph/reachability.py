"""Transitive closure of a directed graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.operators.joins import skew_safe_join
from gridloom.storage import LoopCheckpoint


def transitive_closure(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Return every pair of distinct nodes (`source`, `target`) connected by a path, with its minimum `steps`.

    Each iteration doubles the maximum path length covered. Only paths of exactly that maximum length are
    extended, so a pair along a chain is generated once rather than once per intermediate node.
    """
    checkpoint = LoopCheckpoint()

    def checkpoint_shortest_paths(candidates: DataFrame) -> tuple[DataFrame, int]:
        pairs = (
            candidates.where("source <> target")
            .groupBy("source", "target", *group)
            .agg(expr("min(steps) AS steps"))
        )
        return checkpoint.advance(pairs, "max(steps)")

    paths, max_steps = checkpoint_shortest_paths(
        edges.selectExpr(*group, "source", "target", "1 AS steps")
    )
    search_depth = 1
    while max_steps == search_depth:
        prefixes = paths.where(f"steps = {search_depth}").selectExpr(
            *group, "source", "target AS via"
        )
        suffixes = paths.selectExpr(
            *group, "source AS via", "target", f"steps + {search_depth} AS steps"
        )
        paths, max_steps = checkpoint_shortest_paths(
            paths.unionByName(
                skew_safe_join(prefixes, suffixes, ["via", *group]).drop("via")
            )
        )
        search_depth *= 2
    return paths
