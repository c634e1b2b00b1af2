"""Pairwise statistics between the components of a vector column.

The components are split into tiles. Each task aggregates its rows for a tile pair into a few small matrices, so
rows are never exploded into component pairs, and memory use does not grow with vector length.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.session import get_task_count

TILE_SIZE = 64

# Entry [a, b] of each matrix describes component a over the rows where both a and b are non-null.
_MATRICES = (
    "n",
    "mean",
    "spread",
    "low",
    "high",
    "comoment",
    "squared_gap",
    "widest_gap",
)
_ONE_SIDED = ("mean", "spread", "low", "high")
_PARTIAL_COLUMNS = (*_MATRICES, *(f"{name}_b" for name in _ONE_SIDED))

Moments = dict[str, np.ndarray]


def compute_pairwise_statistics(
    vectors: DataFrame, column: str, n_components: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Compute statistics for each pair of components `a` < `b` (1-based) in arrays of length `n_components`.

    Returns `rms_difference`, `max_difference` and Pearson `correlation` over the `n_points` rows where both are
    non-null. The correlation is null if either is constant. Pairs that never occur together are omitted.
    """
    schema = ", ".join(
        ["a INT", "b INT", *(f"{name} DOUBLE" for name in _PARTIAL_COLUMNS)]
    )
    n_tiles = max(ceil(n_components / tile), 1)
    n_tasks = get_task_count(vectors.sparkSession)
    slice_tile = f"slice({column}, {{}} * {tile} + 1, {tile})".format
    partial_stats = (
        vectors.selectExpr(
            column,
            "xxhash64(*) AS draw",
            f"explode(sequence(0, {n_tiles - 1})) AS first",
        )
        .selectExpr("*", f"explode(sequence(first, {n_tiles - 1})) AS second")
        .selectExpr(
            "first",
            "second",
            f"concat({slice_tile('first')}, if(first = second, array(), {slice_tile('second')})) AS components",
            f"pmod(draw, {ceil(4 * n_tasks / n_tiles**2)}) AS share",
        )
        .repartition(n_tasks, "first", "second", "share")
        .sortWithinPartitions("first", "second")
        .mapInArrow(partial(_aggregate_partition, tile), schema)
    )
    window = "OVER (PARTITION BY a, b)"
    offsets = (
        f"{mean} - sum(n * {mean}) {window} / sum(n) {window} AS {mean}_offset"
        for mean in ("mean", "mean_b")
    )
    correlation = """try_divide(
        sum(comoment + n * mean_offset * mean_b_offset),
        sqrt(sum(spread + n * pow(mean_offset, 2))) * sqrt(sum(spread_b + n * pow(mean_b_offset, 2))))"""
    return (
        partial_stats.selectExpr("*", *offsets)
        .groupBy("a", "b")
        .agg(
            expr("bigint(sum(n)) AS n_points"),
            expr("sqrt(sum(squared_gap) / sum(n)) AS rms_difference"),
            expr("max(widest_gap) AS max_difference"),
            expr(
                f"if(min(low) < max(high) AND min(low_b) < max(high_b), {correlation}, NULL) AS correlation"
            ),
        )
    )


def _iter_tile_pair_matrices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Yield (tile pair, matrix) for each run of consecutive rows in a batch that share a tile pair."""
    for batch in filter(len, batches):
        tile_pairs = np.column_stack([batch["first"], batch["second"]])
        boundaries = [
            0,
            *np.flatnonzero((tile_pairs[1:] != tile_pairs[:-1]).any(axis=1)) + 1,
            len(batch),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            values = (
                batch["components"][start:stop].flatten().to_numpy(zero_copy_only=False)
            )
            yield tuple(tile_pairs[start]), values.reshape(stop - start, -1)


def _aggregate_partition(
    tile: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (tile_a, tile_b), chunks in groupby(
        _iter_tile_pair_matrices(batches), key=itemgetter(0)
    ):
        moments = reduce(
            _merge_moments, (_compute_moments(matrix) for _, matrix in chunks)
        )
        a, b = np.nonzero(
            np.triu(moments["n"], 1) if tile_a == tile_b else moments["n"][:tile, tile:]
        )
        indices = {
            "a": pa.array(tile_a * tile + a + 1, pa.int32()),
            "b": pa.array(tile_b * tile + b + 1, pa.int32()),
        }
        b = b if tile_a == tile_b else tile + b
        yield pa.record_batch(
            indices
            | {name: moments[name][a, b] for name in _MATRICES}
            | {f"{name}_b": moments[name][b, a] for name in _ONE_SIDED}
        )


def _compute_moments(matrix: np.ndarray) -> Moments:
    values = np.ascontiguousarray(matrix.T)
    is_present = ~np.isnan(values)
    moments = {name: np.zeros((len(values), len(values))) for name in _MATRICES}
    for a, component in enumerate(values):
        both_present = is_present & is_present[a]
        n = both_present.sum(axis=1)
        values_a = np.where(both_present, component, 0)
        values_b = np.where(both_present, values, 0)
        mean_a = values_a.sum(axis=1) / n.clip(1)
        mean_b = values_b.sum(axis=1) / n.clip(1)
        centred_a = np.where(both_present, values_a - mean_a[:, None], 0)
        abs_diffs = np.abs(values_a - values_b)
        moments["n"][a] = n
        moments["mean"][a] = mean_a
        moments["spread"][a] = (centred_a**2).sum(axis=1)
        moments["low"][a] = values_a.min(axis=1, where=both_present, initial=np.inf)
        moments["high"][a] = values_a.max(axis=1, where=both_present, initial=-np.inf)
        moments["comoment"][a] = (centred_a * (values_b - mean_b[:, None])).sum(axis=1)
        moments["squared_gap"][a] = (abs_diffs**2).sum(axis=1)
        moments["widest_gap"][a] = abs_diffs.max(axis=1, initial=0)
    return moments


def _merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge central moments with the Chan-Golub-LeVeque update, which is numerically stable for large means."""
    n = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    weight = right["n"] / n.clip(1)
    return {
        "n": n,
        "mean": left["mean"] + delta * weight,
        "spread": left["spread"] + right["spread"] + delta**2 * left["n"] * weight,
        "low": np.minimum(left["low"], right["low"]),
        "high": np.maximum(left["high"], right["high"]),
        "comoment": left["comoment"]
        + right["comoment"]
        + delta * delta.T * left["n"] * weight,
        "squared_gap": left["squared_gap"] + right["squared_gap"],
        "widest_gap": np.maximum(left["widest_gap"], right["widest_gap"]),
    }
