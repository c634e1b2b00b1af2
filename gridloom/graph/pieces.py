"""Split a graph into partitions ("pieces") of bounded size. An edge is a row with the columns `node` and `other`."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from gridloom.operators.joins import skew_safe_join

# Maximum number of rows that a task holds in memory at once.
ROWS_PER_PARTITION = 250_000
MIN_PARTITIONS = 4


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    endpoints_expr = (
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    return edges.selectExpr(
        *(column for column in edges.columns if column not in ("node", "other")),
        endpoints_expr,
    )


def between(edges: DataFrame, nodes: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the edges whose endpoints are both in `nodes`."""
    for endpoint in ("node", "other"):
        edges = skew_safe_join(
            edges,
            nodes.selectExpr(*group, f"node AS {endpoint}"),
            [endpoint, *group],
            "left_semi",
        )
    return edges


def get_partition_count(n_rows: int, piece_rows: int) -> int:
    """Return the number of partitions for a graph with `n_rows` rows."""
    return max(ceil(n_rows / piece_rows), MIN_PARTITIONS)


def map_graph_partitions(
    rows: DataFrame,
    n_rows: int,
    group: Sequence[str],
    level: int,
    piece_rows: int,
    func: Callable[[pa.Table, int], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply `func` to each graph partition and its ID, which starts a reserved range of `2 * piece_rows` IDs.

    An edge is partitioned by the endpoint with the lower hash at this level, and a row with null `other` by its node.
    This colocates all edges of a sizeable fraction of the nodes, regardless of their IDs. The key is salted with the
    opposite endpoint to spread out the edges of high-degree nodes.
    """
    is_owner = f"other IS NULL OR xxhash64(node, {level}) < xxhash64(other, {level})"
    neighbour = expr(f"if({is_owner}, other, node)")
    keys = [
        *group,
        expr(f"if({is_owner}, node, other)"),
        pmod(xxhash64(neighbour), lit(n_rows // piece_rows + 1)),
    ]
    partitioned = (
        rows.repartitionByRange(*keys)
        if level
        else rows.repartitionByRange(get_partition_count(n_rows, piece_rows), *keys)
    )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, partition in enumerate(_tables(batches, piece_rows)):
            yield from func(
                partition,
                (TaskContext.get().partitionId() << 40) + 2 * piece_rows * index,
            ).to_batches()

    return partitioned.sortWithinPartitions(*keys, neighbour).mapInArrow(
        process_batches, schema.toNullable()
    )


def _tables(batches: Iterable[pa.RecordBatch], max_rows: int) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while table.num_rows >= max_rows:
            yield table[:max_rows]
            table = table[max_rows:]
        pending = table.to_batches()
    if any(map(len, pending)):
        yield pa.Table.from_batches(pending)


def index_nodes(
    rows: pa.Table, group: Sequence[str]
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the distinct nodes with their groups, and the indices of each row's `node` and `other` in that table.

    Runs in a task. A row with null `other` gets the index of its node for both.
    """
    endpoints = np.concatenate([rows["node"], rows["other"].fill_null(rows["node"])])
    codes = np.unique(endpoints, return_inverse=True)[1]
    for name in group:
        group_codes = np.asarray(
            rows[name].combine_chunks().dictionary_encode().indices
        ).astype(np.int64)
        codes = np.unique(
            np.tile(group_codes, 2) * len(endpoints) + codes, return_inverse=True
        )[1]
    first_indices = np.unique(codes, return_index=True)[1]
    nodes = pa.table(
        {name: rows[name].take(first_indices % rows.num_rows) for name in group}
        | {"node": endpoints[first_indices]}
    )
    return nodes, codes[: rows.num_rows], codes[rows.num_rows :]
