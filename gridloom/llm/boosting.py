"""Gradient-boosted decision trees for binary classification, evaluated in NumPy or as a Spark expression."""

import json
from dataclasses import dataclass
from math import ceil

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, from_json, lit, sequence

from gridloom.llm.columns import let
from gridloom.llm.fitting import sigmoid

_BINS = 32
_FEATURE_FRACTION = 0.7
_NO_SPLIT_THRESHOLD = 1e300
_ROWS_PER_BATCH = 512


def _array_literal(values: np.ndarray, element_type: str) -> Column:
    return from_json(lit(json.dumps(values.ravel().tolist())), f"array<{element_type}>")


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row, whose leaf values sum to the log-odds.

    Nodes are numbered from 1. At node `i`, values above the threshold go to node `2i + 1` and all others to `2i`.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of a feature matrix."""
        n_trees, n_leaves = self.leaves.shape
        tree_offsets = n_leaves * np.arange(n_trees)
        margins = np.zeros(len(samples))
        for start in range(0, len(samples), _ROWS_PER_BATCH):
            batch = np.ascontiguousarray(samples[start : start + _ROWS_PER_BATCH])
            row_offsets = batch.shape[1] * np.arange(len(batch))[:, None]
            nodes = np.ones((len(batch), n_trees), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                indices = tree_offsets + nodes
                nodes = 2 * nodes + (
                    batch.take(row_offsets + self.features.take(indices))
                    > self.thresholds.take(indices)
                )
            margins[start : start + len(batch)] = self.leaves.take(
                tree_offsets + nodes - n_leaves
            ).sum(axis=1)
        return margins

    def margin_column(self, feature_vector: Column) -> Column:
        """Compute `margins` for an array of doubles using Spark built-ins. The trees are literals in the query plan."""
        n_trees, n_leaves = self.leaves.shape
        features = _array_literal(self.features, "int")
        thresholds = _array_literal(self.thresholds, "double")
        tree_offsets = sequence(lit(0), lit((n_trees - 1) * n_leaves), lit(n_leaves))

        def predict_tree(values: Column, offset: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return 2 * node + (
                    values[features[offset + node]] > thresholds[offset + node]
                ).cast("int")

            leaf_node = aggregate(
                array_repeat(lit(0), n_leaves.bit_length() - 1), lit(1), descend
            )
            return _array_literal(self.leaves, "double")[offset + leaf_node - n_leaves]

        def compute_margin(values: Column) -> Column:
            return aggregate(
                tree_offsets,
                lit(0.0),
                lambda acc, offset: acc + predict_tree(values, offset),
            )

        return let(feature_vector, compute_margin)


def _find_best_splits(
    bin_indices: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    n_nodes: int,
    l2_reg: float,
):
    """Return each node's highest-gain split as (feature, last bin of the left child). The final bin means no split."""
    shape = n_nodes, bin_indices.shape[1], _BINS
    left_gradient, left_hessian = (
        np.bincount(bin_indices.ravel(), np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (gradients, hessians)
    )
    right_gradient = left_gradient[..., -1:] - left_gradient
    right_hessian = left_hessian[..., -1:] - left_hessian
    scores = left_gradient**2 / (left_hessian + l2_reg) + right_gradient**2 / (
        right_hessian + l2_reg
    )
    gains = (scores - scores[..., -1:]).reshape(n_nodes, -1)
    features, bins = np.divmod(gains.argmax(axis=1), _BINS)
    return features, np.where(gains.max(axis=1) > 1e-6, bins, _BINS - 1)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    *,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
    subsample: float = 0.5,
    l2_reg: float = 1.0,
) -> BoostedTrees:
    """Fit trees to the logistic loss by Newton boosting on binned features, subsampling rows and features per tree."""
    bin_edges = np.full((samples.shape[1], _BINS), _NO_SPLIT_THRESHOLD)
    binned = np.zeros(samples.shape, np.uint8)
    for feature, values in enumerate(samples.T):
        levels = np.unique(values)
        if len(levels) > _BINS:
            levels = np.unique(
                np.quantile(values, np.linspace(0, 1, _BINS), method="nearest")
            )
        bin_edges[feature, : len(levels[1:])] = (levels[1:] + levels[:-1]) / 2
        binned[:, feature] = np.searchsorted(bin_edges[feature], values)

    n_leaves = 1 << depth
    rng = np.random.default_rng(0)
    all_rows = np.arange(len(samples))
    trees = BoostedTrees(
        np.zeros((n_trees, n_leaves), np.int64),
        np.zeros((n_trees, n_leaves)),
        np.zeros((n_trees, n_leaves)),
    )
    margins = np.zeros(len(samples))
    for tree in range(n_trees):
        in_bag = np.flatnonzero(rng.random(len(samples)) < subsample)
        probabilities = sigmoid(margins[in_bag])
        gradients = probabilities - labels[in_bag]
        hessians = probabilities * (1 - probabilities)
        sampled_features = rng.permutation(samples.shape[1])[
            : ceil(_FEATURE_FRACTION * samples.shape[1])
        ]
        bin_indices = binned[in_bag].take(sampled_features, axis=1) + _BINS * np.arange(
            len(sampled_features)
        )
        nodes = np.zeros(len(samples), np.int64)
        for n_nodes in 1 << np.arange(depth):
            offsets = nodes[in_bag, None] * (_BINS * len(sampled_features))
            best_features, bins = _find_best_splits(
                bin_indices + offsets, gradients, hessians, n_nodes, l2_reg
            )
            trees.features[tree, n_nodes : 2 * n_nodes] = features = sampled_features[
                best_features
            ]
            trees.thresholds[tree, n_nodes : 2 * n_nodes] = bin_edges[features, bins]
            nodes = 2 * nodes + (binned[all_rows, features[nodes]] > bins[nodes])
        steps = np.bincount(nodes[in_bag], gradients, n_leaves) / (
            np.bincount(nodes[in_bag], hessians, n_leaves) + l2_reg
        )
        trees.leaves[tree] = -learning_rate * steps
        margins += trees.leaves[tree, nodes]
    return trees
