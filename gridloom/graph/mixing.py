"""Proportional sharing: the fraction of each node's supply in a flow network that comes from tagged sources.

A node's share is (tagged input + sum of incoming flows times their senders' shares) / supply, following Bialek
(1996). Two complementary methods are used:

- Node elimination redistributes a node's inputs to its receivers in proportion to their flows. Any resulting
  self-loop cancels out of that node's equation, and a cycle with no input ends up with zero supply and a share
  of 0. This is exact and resolves chains and cycles in a few passes, but causes fill-in (new edges) in a mesh.
  Each pass removes an independent set of nodes with the least fill-in, so a high-degree node remains until its
  neighbours have been eliminated.
- Jacobi iteration from shares of 0 converges quickly in a mesh, but not on a long chain or in a cycle whose
  flow is much larger than its input. The result is only used if it has converged.

At each level, every partition eliminates its interior nodes (those whose edges are all in that partition), until
the network is empty or only a mesh remains, which is solved iteratively with joins. Back substitution then solves
each partition's eliminated nodes from the shares of the other nodes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.graph.forest import spanning_forest
from gridloom.graph.pieces import ROWS_PER_PARTITION, map_graph_partitions, index_nodes
from gridloom.operators.joins import skew_safe_join, union_by_name
from gridloom.storage import LoopCheckpoint, materialize, materialize_measuring

# Shares have converged when none grows by more than this factor. After _MAX_SWEEPS, fall back to elimination.
_CONVERGENCE_RATIO = 1 + 1e-14
_MAX_SWEEPS = 300
_SWEEPS_PER_CHECKPOINT = 4
_PASSES_BETWEEN_SWEEPS = 8


def proportional_shares(
    nodes: DataFrame,
    flows: DataFrame,
    group: Sequence[str] = (),
    piece_rows: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Compute the `supply` and tagged `share` of every node.

    `nodes` has one row per group and `node`, with its own non-negative `tagged` and `untagged` inputs.
    `flows` carry a positive `amount` from `other` to `node`. Self-loops and flows with an unknown endpoint are ignored.
    """
    node_key, (network, n_rows) = ["node", *group], _build_initial_network(
        nodes, flows, group
    )
    marker_exprs = "0L AS piece", "false AS from_outside"
    schema = network.selectExpr(
        *node_key, "other", "tagged", "untagged", "amount", "supply", *marker_exprs
    ).schema

    levels, shares, tried_jacobi = [], None, False
    while shares is None:
        reduce_func = partial(
            _reduce_partition, group=group, columns=schema.names, may_grow=tried_jacobi
        )
        partitions = map_graph_partitions(
            network, n_rows, group, len(levels), piece_rows, reduce_func, schema
        )
        partitions, n_remaining = materialize_measuring(
            partitions, "count_if(piece IS NULL)"
        )
        levels.append(partitions)
        if not n_remaining:
            break
        network, (n_rows, fill_in) = _merge_network_with_stats(
            partitions.where("piece IS NULL"), group
        )
        if fill_in > 0 and not tried_jacobi:
            shares = _sweep_until_settled(network, group)
            tried_jacobi = True

    shares = shares and materialize(shares)
    for partitions in reversed(levels[1:]):
        solved = _back_substitute(
            partitions.where("piece IS NOT NULL"), shares, group
        ).drop("supply")
        shares = materialize(union_by_name([shares, solved]) if shares else solved)
    # Only the first level has the original supplies. Most nodes get theirs in back substitution; the rest need a join.
    solved = _back_substitute(levels[0].where("piece IS NOT NULL"), shares, group)
    if shares:
        remaining_supplies = (
            levels[0]
            .where("piece IS NULL AND other IS NULL")
            .select(*node_key, "supply")
        )
        solved = union_by_name([solved, remaining_supplies.join(shares, node_key)])
    return solved.where("supply IS NOT NULL").select(*node_key, "supply", "share")


def _build_initial_network(
    nodes: DataFrame, flows: DataFrame, group: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the input network with each node's `supply` and `degree`, and its row count.

    Only senders are checked against `nodes`. An unknown receiver then has no outgoing flows, so it can remain as a
    node with null supply. Parallel edges also remain, and are summed later within each partition.
    """
    node_key = ["node", *group]
    nodes = materialize(nodes)
    senders = nodes.selectExpr(*group, "node AS other")
    edges = skew_safe_join(
        flows.where("node <> other"), senders, ["other", *group], "left_semi"
    )
    edges, n_edges = materialize_measuring(
        edges.select(*node_key, "other", "amount"), "count(*)"
    )
    endpoints = edges.selectExpr(
        *group, "stack(2, node, amount, other, 0D) AS (node, amount)"
    )
    sum_exprs = (
        expr(f"sum({name}) AS {name}") for name in ("tagged", "untagged", "amount")
    )
    node_stats = (
        union_by_name([nodes, endpoints])
        .groupBy(*node_key)
        .agg(*sum_exprs, expr("count(amount) AS degree"))
        .selectExpr(
            *node_key,
            "tagged",
            "untagged",
            "tagged + untagged + coalesce(amount, 0) AS supply",
            "degree",
        )
    )
    node_stats, n_nodes = materialize_measuring(node_stats, "count(*)")
    return union_by_name([node_stats, edges]), n_nodes + n_edges


def _merge_network_with_stats(
    subnetworks: DataFrame, group: Sequence[str]
) -> tuple[DataFrame, tuple[int, float]]:
    """Merge the per-partition networks into one, computing each node's `supply` and `degree`.

    Also returns the row count and the 25th percentile of fill-in, an upper bound on the net number of edges added
    by eliminating a node. The network is treated as a mesh if that percentile is positive.
    """
    node_key = ["node", *group]
    edges = (
        subnetworks.where("other IS NOT NULL")
        .groupBy(*node_key, "other")
        .agg(expr("sum(amount) AS amount"))
    )
    endpoints = edges.selectExpr(
        *group,
        "stack(2, node, amount, true, other, 0D, false) AS (node, amount, arrives)",
    )
    in_degree = "double(count_if(arrives))"
    out_degree = "double(count_if(NOT arrives))"
    nodes = (
        union_by_name([subnetworks.where("other IS NULL"), endpoints])
        .groupBy(*node_key)
        .agg(
            expr("sum(tagged) AS tagged"),
            expr("sum(untagged) AS untagged"),
            expr("sum(coalesce(amount, tagged + untagged)) AS supply"),
            expr("count(arrives) AS degree"),
            expr(
                f"greatest({in_degree} * {out_degree} - {in_degree} - {out_degree}, 0) AS growth"
            ),
        )
    )
    return materialize_measuring(
        union_by_name([nodes, edges]),
        "struct(count(*), percentile_approx(growth, 0.25))",
    )


def _reduce_partition(
    rows: pa.Table,
    number: int,
    group: Sequence[str],
    columns: list[str],
    may_grow: bool,
) -> pa.Table:
    """Return the eliminated nodes' rows, labelled with partition ID `number`, and the equivalent reduced network."""
    nodes, receiver, sender = index_nodes(rows, group)
    network = _SmallNetwork.of(rows, len(nodes), receiver, sender)
    global_degrees = np.full(len(nodes), -1)
    global_degrees[receiver[receiver == sender]] = rows["degree"].drop_null()
    eliminated = network.reduce(global_degrees == network.degrees(), may_grow)

    eliminated_rows = rows.append_column("from_outside", [~eliminated[sender]]).filter(
        eliminated[receiver]
    )
    inputs = nodes.append_column("tagged", [network.tagged]).append_column(
        "untagged", [network.untagged]
    )
    inputs = inputs.append_column(
        "supply", _get_node_supplies(rows, len(nodes), receiver)
    )
    edges = nodes.take(network.receiver).append_column(
        "other", nodes["node"].take(network.sender)
    )
    tables = [
        eliminated_rows.append_column("piece", [np.full(len(eliminated_rows), number)]),
        inputs.filter(~eliminated),
        edges.append_column("amount", [network.amount]),
    ]
    return pa.concat_tables(tables, promote_options="default").select(columns)


def _get_node_supplies(
    rows: pa.Table, n_nodes: int, receiver: np.ndarray
) -> pa.ChunkedArray:
    """Return each node's `supply` by node index, or null if its node row is missing from `rows`."""
    row_indices = np.full(n_nodes, -1)
    non_null_indices = np.flatnonzero(rows["supply"].is_valid())
    row_indices[receiver[non_null_indices]] = non_null_indices
    return rows["supply"].take(pa.array(row_indices, mask=row_indices < 0))


def _back_substitute(
    eliminated: DataFrame, known_shares: DataFrame | None, group: Sequence[str]
) -> DataFrame:
    """Compute `supply` and `share` for a level's eliminated nodes, treating flows with `known_shares` as inputs."""

    def solve_partition(rows: pa.Table) -> pa.Table:
        nodes, receiver, sender = index_nodes(rows, group)
        shares = _SmallNetwork.of(rows, len(nodes), receiver, sender).solve()
        return nodes.append_column(
            "supply", _get_node_supplies(rows, len(nodes), receiver)
        ).append_column("share", [shares])

    rows, schema = (
        eliminated,
        eliminated.selectExpr(*group, "node", "supply", "amount AS share").schema,
    )
    if known_shares is not None:
        senders = known_shares.withColumnRenamed("node", "other")
        inputs = skew_safe_join(
            eliminated.where("from_outside"), senders, ["other", *group]
        ).selectExpr(
            *group,
            "node",
            "piece",
            "amount * share AS tagged",
            "amount * (1 - share) AS untagged",
        )
        rows = union_by_name([eliminated.where("NOT from_outside"), inputs])
    return (
        rows.drop("from_outside").groupBy("piece").applyInArrow(solve_partition, schema)
    )


def _sweep_until_settled(network: DataFrame, group: Sequence[str]) -> DataFrame | None:
    node_key = ["node", *group]
    nodes = network.where("other IS NULL").select(*node_key, "supply", "tagged")
    edges = network.where("other IS NOT NULL")
    checkpoint = LoopCheckpoint()
    shares = nodes.selectExpr(*node_key, "0D AS share")
    for _ in range(0, _MAX_SWEEPS, _SWEEPS_PER_CHECKPOINT):
        previous_shares = shares.selectExpr(*node_key, "share AS before")
        for _ in range(_SWEEPS_PER_CHECKPOINT):
            inflows = skew_safe_join(
                edges,
                shares.selectExpr(*group, "node AS other", "share"),
                ["other", *group],
            )
            terms = union_by_name(
                [nodes, inflows.selectExpr(*node_key, "amount * share AS tagged")]
            ).groupBy(*node_key)
            shares = terms.agg(
                expr(
                    "least(coalesce(try_divide(sum(tagged), max(supply)), 0), 1) AS share"
                )
            )
        shares, n_unconverged = checkpoint.advance(
            shares.join(previous_shares, node_key),
            f"count_if(share > before * {_CONVERGENCE_RATIO}D)",
        )
        if not n_unconverged:
            return shares.drop("before")
    return None


@dataclass
class _SmallNetwork:
    """An in-memory network within a task: inputs by node index, and each edge's endpoints and amount."""

    tagged: np.ndarray
    untagged: np.ndarray
    sender: np.ndarray
    receiver: np.ndarray
    amount: np.ndarray

    @classmethod
    def of(
        cls, rows: pa.Table, n_nodes: int, receiver: np.ndarray, sender: np.ndarray
    ) -> "_SmallNetwork":
        inputs = (
            np.bincount(receiver, rows[name].fill_null(0), n_nodes)
            for name in ("tagged", "untagged")
        )
        is_edge = receiver != sender
        return cls(
            *inputs,
            sender[is_edge],
            receiver[is_edge],
            np.asarray(rows["amount"])[is_edge],
        )

    def degrees(self) -> np.ndarray:
        return self._by_node(self.receiver) + self._by_node(self.sender)

    def reduce(self, eligible: np.ndarray, may_grow: bool) -> np.ndarray:
        """Eliminate `eligible` nodes and return a mask of those eliminated.

        Unless `may_grow` is set, skip nodes whose elimination would exceed twice the initial edge count.
        """
        root, _ = spanning_forest(len(eligible), self.sender, self.receiver)
        eliminated = ~np.isin(root, root[~eligible])
        remaining = ~eliminated[self.sender]
        self.sender, self.receiver, self.amount = (
            self.sender[remaining],
            self.receiver[remaining],
            self.amount[remaining],
        )
        rng = np.random.default_rng(0)
        max_edges = np.inf if may_grow else 2 * len(self.amount)
        while (
            newly_eliminated := self._eliminate(
                rng, eligible, max_edges - len(self.amount)
            )[0]
        ).any():
            eliminated |= newly_eliminated
        return eliminated

    def supply(self) -> np.ndarray:
        return self.tagged + self.untagged + self._by_node(self.receiver, self.amount)

    def solve(self) -> np.ndarray:
        rng, passes = np.random.default_rng(0), []
        while (shares := self._sweep_until_settled()) is None:
            passes += [
                self._eliminate(rng)
                for _ in range(_PASSES_BETWEEN_SWEEPS)
                if len(self.amount)
            ]
        for eliminated, sender, receiver, fraction in reversed(passes):
            shares = np.where(
                eliminated,
                self.tagged + self._by_node(receiver, fraction * shares[sender]),
                shares,
            )
        return np.minimum(shares, 1)

    def _by_node(
        self, nodes: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(nodes, values, len(self.tagged))

    def _sweep_until_settled(self) -> np.ndarray | None:
        supply = self.supply()
        supply[supply == 0] = 1
        shares = self.tagged / supply
        for _ in range(_MAX_SWEEPS):
            tagged_inflow = self._by_node(
                self.receiver, self.amount * shares[self.sender]
            )
            shares, previous_shares = (self.tagged + tagged_inflow) / supply, shares
            if not (shares > previous_shares * _CONVERGENCE_RATIO).any():
                return shares
        return None

    def _eliminate(
        self,
        rng: np.random.Generator,
        eligible: np.ndarray | bool = True,
        max_fill_in: float = np.inf,
    ) -> tuple[np.ndarray, ...]:
        """Run one pass. Return a mask of eliminated nodes and their incoming edges as fractions of their supply."""
        n_nodes = len(self.tagged)
        edge_ids, edge_indices = np.unique(
            self.receiver * n_nodes + self.sender, return_inverse=True
        )
        (receiver, sender), amount = np.divmod(edge_ids, n_nodes), np.bincount(
            edge_indices, self.amount
        ).astype(float)
        in_degree = self._by_node(receiver)
        out_degree = self._by_node(sender)
        fill_in = np.maximum(in_degree * out_degree - in_degree - out_degree, 0)
        eliminated = eligible & (in_degree + out_degree > 0) & (fill_in <= max_fill_in)
        if eliminated.any():
            eliminated &= fill_in <= np.quantile(fill_in[eliminated], 0.25)
        rank = np.where(
            eliminated,
            fill_in * n_nodes + rng.permutation(n_nodes),
            np.iinfo(np.int64).max,
        )
        eliminated[np.where(rank[sender] > rank[receiver], sender, receiver)] = False

        # Normalize each eliminated node's inputs by its supply. A node with zero supply counts as fully untagged.
        supply = self.supply()
        scale = np.where(eliminated & (supply > 0), supply, 1)
        tagged = self.tagged / scale
        untagged = np.where(eliminated & (supply == 0), 1, self.untagged / scale)
        amount = amount / scale[receiver]
        is_incoming = eliminated[receiver]
        is_outgoing = eliminated[sender]
        pivot = sender[is_outgoing]
        out_receiver = receiver[is_outgoing]
        out_amount = amount[is_outgoing]
        self.tagged = tagged + self._by_node(out_receiver, out_amount * tagged[pivot])
        self.untagged = untagged + self._by_node(
            out_receiver, out_amount * untagged[pivot]
        )

        # Edges are sorted by receiver, so each eliminated node's incoming edges are contiguous.
        fan_in = in_degree[pivot]
        in_edges = np.arange(fan_in.sum()) + np.repeat(
            np.cumsum(in_degree)[pivot] - np.cumsum(fan_in), fan_in
        )
        new_receiver = np.repeat(out_receiver, fan_in)
        new_amount = np.repeat(out_amount, fan_in) * amount[in_edges]
        is_unchanged = ~(is_incoming | is_outgoing)
        not_self_loop = sender[in_edges] != new_receiver
        self.sender = np.concatenate(
            [sender[is_unchanged], sender[in_edges][not_self_loop]]
        )
        self.receiver = np.concatenate(
            [receiver[is_unchanged], new_receiver[not_self_loop]]
        )
        self.amount = np.concatenate([amount[is_unchanged], new_amount[not_self_loop]])
        return (
            eliminated,
            sender[is_incoming],
            receiver[is_incoming],
            amount[is_incoming],
        )
