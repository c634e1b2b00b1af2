"""A global sort that evaluates its input only once.

`orderBy` runs its upstream plan twice, first to sample range partition bounds, which doubles the cost of a join.
Here the bounds are precomputed: the join's large input is counted and sampled, and only the sample is joined.
Each row of the full result is then assigned to a range by a binary search over the bounds.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, get, lit, struct, when, xxhash64
from pyspark.sql.types import ArrayType

RANGE_COLUMN = "_range"
ROWS_PER_RANGE = 2_000_000
_SAMPLES_PER_RANGE = 100
_MAX_SAMPLES = 500_000


def compute_range_bounds(
    source: DataFrame,
    get_sort_keys: Callable[[DataFrame], DataFrame],
    rows_per_range: int | None = None,
) -> list[tuple]:
    """Return the ascending lower bounds of roughly equal-sized ranges, excluding the first range.

    `get_sort_keys` maps any subset of `source` to the sort columns of its output rows. `source` must have a unique
    `row_no`. Without `rows_per_range`, small tables get one range per core. The range count is capped at the number
    of shuffle partitions. The bounds only affect partition balance; any bounds give the correct sort order.
    """
    spark = source.sparkSession
    n_rows = source.count()
    n_ranges = -(-n_rows // (rows_per_range or ROWS_PER_RANGE))
    n_ranges = max(
        n_ranges, 1 if rows_per_range else spark.sparkContext.defaultParallelism
    )
    n_ranges = min(
        n_ranges, n_rows, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    if n_ranges < 2:
        return []
    n_samples = min(_SAMPLES_PER_RANGE * n_ranges, _MAX_SAMPLES)
    sample = get_sort_keys(
        source.where(f"pmod(xxhash64(row_no), {-(-n_rows // n_samples)}) = 0")
    )
    # Cap the sample before collecting it, since a join may fan out the sampled rows.
    keys = sample.orderBy(xxhash64(*sample.columns)).limit(2 * n_samples).collect()
    keys.sort(key=lambda key: [(value is not None, value) for value in key])
    return list(
        dict.fromkeys(
            tuple(keys[len(keys) * i // n_ranges]) for i in range(1, n_ranges) if keys
        )
    )


def align_bounds_to_groups(bounds: Sequence[tuple], n_columns: int) -> list[tuple]:
    """Truncate each bound to its group key (the first `n_columns` values), unless that group has multiple bounds."""
    bounds_per_group = Counter(bound[:n_columns] for bound in bounds)
    return [
        bound if bounds_per_group[bound[:n_columns]] > 1 else bound[:n_columns]
        for bound in bounds
    ]


def range_partition_and_sort(
    df: DataFrame, sort_cols: Sequence[str], bounds: Sequence[tuple]
) -> DataFrame:
    """Range-partition by `bounds` and sort by the string or integer `sort_cols`, ascending with nulls first.

    Partition n holds the rows whose `RANGE_COLUMN` is n.
    """
    keyed = df.withColumns({"_key": struct(*sort_cols), RANGE_COLUMN: lit(0)})
    pivots_schema = ArrayType(keyed.schema["_key"].dataType)
    for level in reversed(range(len(bounds).bit_length())):
        pivots = [
            dict(zip(sort_cols, bound))
            for bound in bounds[(1 << level) - 1 :: 2 << level]
        ]
        pivot = get(from_json(lit(json.dumps(pivots)), pivots_schema), RANGE_COLUMN)
        keyed = keyed.withColumn(
            RANGE_COLUMN,
            2 * col(RANGE_COLUMN) + when(pivot <= col("_key"), 1).otherwise(0),
        )
    return (
        keyed.drop("_key")
        .repartitionById(len(bounds) + 1, RANGE_COLUMN)
        .sortWithinPartitions(*sort_cols)
    )
