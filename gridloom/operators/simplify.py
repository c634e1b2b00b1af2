"""Downsample series for charting using line simplification."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def simplify_series(
    points_df: DataFrame,
    keys: Sequence[str],
    x_column: str,
    y_column: str,
    tolerance: float,
) -> DataFrame:
    """Downsample each series so that every dropped point is vertically within `tolerance` of the simplified line.

    `x_column` must be unique within a series. Both endpoints are retained. Each segment extends to the farthest
    point the tolerance allows, so no retained point can be removed on its own.
    """
    series_df = points_df.groupBy(*keys).agg(
        expr(f"sort_array(collect_list(struct({x_column}, {y_column}))) AS points")
    )
    return series_df.mapInArrow(
        partial(_simplify_batches, tolerance),
        points_df.select(*keys, x_column, y_column).schema.toNullable(),
    )


def _simplify_batches(
    tolerance: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = pa.RecordBatch.from_struct_array(batch["points"].flatten())
        lengths = batch["points"].value_lengths().to_numpy()
        keep_mask = _compute_keep_mask(
            points[0].to_numpy().astype(float), points[1].to_numpy(), lengths, tolerance
        )
        keys = batch.drop_columns(["points"]).take(
            np.repeat(np.arange(len(lengths)), lengths)[keep_mask]
        )
        yield pa.record_batch(
            [*keys.columns, *points.filter(keep_mask).columns],
            [*keys.schema.names, *points.schema.names],
        )


def _compute_keep_mask(
    x: np.ndarray, y: np.ndarray, lengths: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a boolean mask of the points to retain, vectorized across concatenated series.

    Each series tracks an anchor, a cursor, and the range of slopes within `tolerance` of all points between them.
    """
    last = np.cumsum(lengths) - 1
    anchor = last - lengths + 1
    keep_mask = np.zeros(len(x), bool)
    keep_mask[anchor] = True
    cursor = farthest = anchor + 1
    min_slope, max_slope = np.full(len(last), -np.inf), np.full(len(last), np.inf)
    while (is_active := anchor < last).any():
        last, anchor, cursor, farthest, min_slope, max_slope = (
            state[is_active]
            for state in (last, anchor, cursor, farthest, min_slope, max_slope)
        )
        dx = x[cursor] - x[anchor]
        dy = y[cursor] - y[anchor]
        farthest = np.where(
            (min_slope <= dy / dx) & (dy / dx <= max_slope), cursor, farthest
        )
        min_slope, max_slope = np.maximum(min_slope, (dy - tolerance) / dx), np.minimum(
            max_slope, (dy + tolerance) / dx
        )
        segment_done = (min_slope > max_slope) | (cursor == last)
        keep_mask[farthest[segment_done]] = True
        anchor = np.where(segment_done, farthest, anchor)
        cursor = np.where(segment_done, anchor, cursor) + 1
        farthest = np.where(segment_done, cursor, farthest)
        min_slope[segment_done], max_slope[segment_done] = -np.inf, np.inf
    return keep_mask
