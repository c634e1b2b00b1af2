"""k-means that gives the same clusters however the rows are partitioned.

MLlib seeds its centres from per-partition random draws, so its answer changes with the cluster's size, and
it may leave a centre without members. Here k-means++ draws the seeds from all rows, by lots that depend on a
row's content alone, and Lloyd's passes then run until hardly any row would change cluster.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, log, shiftrightunsigned, struct, xxhash64

from gridloom.errors import ConvergenceError

_MAX_PASSES = 1000


def kmeans(
    points: DataFrame, column: str, k: int, unsettled_share: float = 0.001
) -> DataFrame:
    """Replace the vector `column` by its `cluster` and its Euclidean `distance` from that cluster's mean.

    At most `unsettled_share` of the rows are nearer to another cluster's mean, or else the job fails. All `k`
    clusters are used if that many vectors differ. `points` is read once per pass, so it should be materialized.
    """
    vectors = points.select(column)
    schema = (
        points.drop(column)
        .selectExpr("*", "0 AS cluster", "0D AS distance")
        .schema.toNullable()
    )
    centres = _init_centres(vectors, k)
    if not len(centres):
        return points.sparkSession.createDataFrame([], schema)

    sizes, means, _ = _run_lloyd_iteration(vectors, centres, centres)
    for _ in range(_MAX_PASSES):
        new_sizes, new_means, moved = _run_lloyd_iteration(vectors, means, centres)
        if sizes.all() and moved <= unsettled_share * sizes.sum():
            return points.mapInArrow(
                partial(_assign_clusters, column, centres, means), schema
            )
        centres = means
        sizes = new_sizes
        means = new_means
    raise ConvergenceError(
        f"{moved} rows still change cluster after {_MAX_PASSES} passes"
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([((rows - centre) ** 2).sum(axis=1) for centre in centres], axis=1)


def _find_nearest_centres(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _squared_distances(rows, centres).argmin(axis=1)


def _init_centres(vectors: DataFrame, k: int) -> np.ndarray:
    """Up to `k` different rows, each drawn with a chance in proportion to its squared distance from those before.

    Every row waits an exponential time at that rate and the first one wins, so a draw is one aggregate.
    """
    centres = []
    while len(centres) < k:
        lot = (
            shiftrightunsigned(xxhash64(vectors[0], lit(len(centres))), 12) + 0.5
        ) / 2.0**52
        raced = vectors.withColumn("wait", -log(lot))
        raced = raced.mapInArrow(
            partial(_sample_centre_candidates, np.array(centres)),
            "wait DOUBLE, vector ARRAY<DOUBLE>",
        )
        winner = raced.agg(F.min(struct("wait", "vector"))).first()[0]
        if winner is None:
            break
        centres.append(winner.vector)
    return np.array(centres)


def _sample_centre_candidates(
    centres: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        rates = (
            _squared_distances(_to_matrix(batch[0]), centres).min(axis=1)
            if len(centres)
            else np.ones(len(batch))
        )
        if rates.any():
            waits = np.divide(
                batch[1], rates, out=np.full(len(batch), np.inf), where=rates > 0
            )
            yield pa.record_batch(
                {"wait": [waits.min()], "vector": [batch[0][waits.argmin()].as_py()]}
            )


def _run_lloyd_iteration(
    vectors: DataFrame, centres: np.ndarray, previous: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Each centre's number of rows and their mean, and how many rows had another centre among `previous`.

    A centre without rows moves to the row that is farthest from its own.
    """
    schema = "cluster INT, size BIGINT, moved BIGINT, total ARRAY<DOUBLE>, reach DOUBLE, outlier ARRAY<DOUBLE>"
    tallies = (
        vectors.mapInArrow(
            partial(_compute_partial_cluster_stats, centres, previous), schema
        )
        .withColumn("remoteness", expr("struct(reach, xxhash64(outlier))"))
        .selectExpr(
            "* EXCEPT (total, outlier)",
            "posexplode(arrays_zip(total, outlier)) AS (axis, along)",
        )
        .groupBy("cluster", "axis")
        .agg(
            expr("sum(size) AS size"),
            expr("sum(moved) AS moved"),
            expr("sum(along.total) / sum(size) AS mean"),
            expr("max(reach) AS reach"),
            expr("max_by(along.outlier, remoteness) AS outlier"),
        )
        .collect()
    )
    sizes, moved, reach = np.zeros((3, len(centres)))
    means, outliers = np.zeros((2, *centres.shape))
    for row in tallies:
        sizes[row.cluster], moved[row.cluster], reach[row.cluster] = (
            row.size,
            row.moved,
            row.reach,
        )
        means[row.cluster, row.axis], outliers[row.cluster, row.axis] = (
            row.mean,
            row.outlier,
        )
    means[sizes == 0] = outliers[reach.argmax()]
    return sizes, means, int(moved.sum())


def _compute_partial_cluster_stats(
    centres: np.ndarray, previous: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        rows = _to_matrix(batch[0])
        distances = _squared_distances(rows, centres)
        labels, gaps = distances.argmin(axis=1), distances.min(axis=1)
        moved = labels != _find_nearest_centres(rows, previous)
        members = {cluster: labels == cluster for cluster in np.unique(labels).tolist()}
        yield pa.record_batch(
            {
                "cluster": pa.array(members.keys(), pa.int32()),
                "size": [own.sum() for own in members.values()],
                "moved": [moved[own].sum() for own in members.values()],
                "total": [rows[own].sum(axis=0) for own in members.values()],
                "reach": [gaps[own].max() for own in members.values()],
                "outlier": [rows[own][gaps[own].argmax()] for own in members.values()],
            }
        )


def _assign_clusters(
    column: str,
    centres: np.ndarray,
    means: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        rows = _to_matrix(batch[column])
        labels = _find_nearest_centres(rows, centres)
        labelled = batch.drop_columns([column]).append_column(
            "cluster", pa.array(labels, pa.int32())
        )
        yield labelled.append_column(
            "distance", pa.array(np.linalg.norm(rows - means[labels], axis=1))
        )
